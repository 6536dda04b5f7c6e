"""Operators for preparing language-model training data: search, dedup, filters, tokenizers."""
