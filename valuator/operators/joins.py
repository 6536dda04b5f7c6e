"""Joins against small fitted tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest fitted lookup table (rows) shipped to every executor instead of shuffling the big
# side.  Lookup rows here are a key and one or two numbers, so this stays well under 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def lookup_join(
    big: DataFrame, small: DataFrame, key: str, small_rows: int, limit_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Left-join ``big`` to a lookup table keyed by ``key`` and keep ``big``'s column order first.

    ``small_rows`` is the counted size of ``small`` (known when it was fitted).  Under the
    limit, the lookup is broadcast and ``big`` is never shuffled; over it, Spark plans a
    shuffle join, with AQE splitting any skewed key.  Null keys never match.
    """
    right = F.broadcast(small) if small_rows <= limit_rows else small
    extra = [c for c in small.columns if c != key]
    joined = big.join(right, on=key, how="left")
    return joined.select(*[F.col(c) for c in big.columns], *[F.col(c) for c in extra])
