"""Seeded, repeatable row hashes for sampling and splitting.

``randomSplit`` and ``rand`` depend on partitioning and row order. These hashes
depend only on a seed and the row's key columns, so a selection is the same
whatever the partitioning, the row order or the engine (DuckDB's md5 gives the
same values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hex digits of the md5 digest used: 15 digits = 60 bits, a non-negative bigint.
HASH_HEX_DIGITS = 15
HASH_BITS = 4 * HASH_HEX_DIGITS


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """A 60-bit non-negative bigint from md5('seed:key1:key2...')."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")


def seeded_unit(seed: int | str, *keys: str | Column) -> Column:
    """The seeded hash scaled to [0, 1)."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(float(2 ** HASH_BITS))
