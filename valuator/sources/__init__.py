"""Sources: the stored tables, raw CSV export lines and raw JSON request bodies."""
