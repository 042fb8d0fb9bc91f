"""Repeatable sampling and splitting: class counts, undersampling, holdout splits.

Every selection ranks rows by a seeded hash of their key columns
(:mod:`delaykit.functions.hashing`) and takes exactly the wanted number of
lowest-ranked rows. The result depends only on the seed and the keys, never
on partitioning or row order.

Exact "n lowest" without a global sort: the hash range is cut into 65,536
buckets, a per-bucket histogram (a small partial aggregate) locates the
bucket holding the n-th row, and the search narrows into that bucket until
it holds few rows; only those are ranked. Each pass reads the input once;
no pass shuffles rows, only bucket counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaykit.functions.hashing import HASH_BITS, seeded_hash

BUCKET_BITS = 16
MAX_BOUNDARY_ROWS = 100_000

# Seeds for the class-wise holdout split: label 0.0 and label 1.0.
STRATIFIED_SEEDS = {0.0: 7464681154782325311, 1.0: 978951451735623534}


def _lex_le(cols: list[Column], values: list) -> Column:
    """(c1, c2, ...) <= (v1, v2, ...) in lexicographic order."""
    cond = cols[-1] <= F.lit(values[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(values[:-1])):
        cond = (c < F.lit(v)) | ((c == F.lit(v)) & cond)
    return cond


def flag_lowest(df: DataFrame, n: int, seed: int | str, keys: list[str],
                flag: str = "selected", max_boundary_rows: int = MAX_BOUNDARY_ROWS) -> DataFrame:
    """Add boolean ``flag``: true for exactly the ``n`` rows with the lowest seeded hash.

    Ties on the hash are broken by the key columns, so keys must be unique
    for the count to be exact. Reads ``df`` a few times; pass a stored or
    cached frame.
    """
    h = F.col("_h")
    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    if n <= 0:
        return hashed.withColumn(flag, F.lit(False)).drop("_h")
    lo, width = 0, 1 << HASH_BITS
    taken = 0
    cut = None
    while True:
        shift = max(width.bit_length() - 1 - BUCKET_BITS, 0)
        window = hashed.where((h >= F.lit(lo)) & (h < F.lit(lo + width)))
        hist = (window.groupBy(F.shiftright(h - F.lit(lo), shift).alias("b"))
                .agg(F.count(F.lit(1)).alias("c")).collect())
        hist.sort(key=lambda r: r["b"])
        need = n - taken
        total = sum(r["c"] for r in hist)
        if total <= need:
            lo, width = lo + width, 0
            break
        running = 0
        for r in hist:
            if running + r["c"] >= need:
                b, c = r["b"], r["c"]
                break
            running += r["c"]
        taken += running
        lo, width = lo + (b << shift), 1 << shift
        need = n - taken
        if c == need:
            lo, width = lo + width, 0
            break
        if c <= max_boundary_rows or shift == 0:
            boundary = hashed.where((h >= F.lit(lo)) & (h < F.lit(lo + width)))
            row = (boundary.select("_h", *keys).orderBy("_h", *keys)
                   .offset(need - 1).limit(1).collect()[0])
            cut = [row["_h"]] + [row[k] for k in keys]
            break
    below = h < F.lit(lo)
    if cut is not None:
        inside = (h >= F.lit(lo)) & _lex_le([h] + [F.col(k) for k in keys], cut)
        below = below | inside
    return hashed.withColumn(flag, below).drop("_h")


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label and which label is the minority (ties: the lower label).

    Exactly two label values are required; anything else is an error.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    seen = counts.limit(3).collect()
    if len(seen) != 2:
        raise ValueError(f"class counts need exactly two labels, found {len(seen)}")
    minority = min(seen, key=lambda r: (r["rows"], r[label]))[label]
    return counts.select(label, "rows", (F.col(label) == F.lit(minority)).alias("is_minority"))


def balance_by_undersampling(df: DataFrame, seed: int = 42, keys: list[str] | None = None,
                             label: str = "label", positive: float = 1.0,
                             negative: float = 0.0) -> DataFrame:
    """All ``positive`` rows plus exactly min(n_pos, n_neg) ``negative`` rows.

    Positive rows are never trimmed. Negatives are chosen by the seeded hash
    of ``keys``. Rows of other labels are dropped.
    """
    keys = keys or ["record_id", "review_id"]
    counts = {r[label]: r["c"] for r in
              df.where(F.col(label).isin(positive, negative)).groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    n_pos, n_neg = counts.get(positive, 0), counts.get(negative, 0)
    negatives = flag_lowest(df.where(F.col(label) == negative), min(n_pos, n_neg), seed, keys, "_keep")
    return (df.where(F.col(label) == positive)
            .unionByName(negatives.where("_keep").drop("_keep")))


def holdout_split(df: DataFrame, fraction: float = 0.3, seed: int = 11,
                  keys: list[str] | None = None, split_col: str = "split") -> DataFrame:
    """Mark exactly round(fraction * rows) rows 'holdout' (halves round up) and the rest 'fit'."""
    keys = keys or ["record_id", "review_id"]
    n = int(math.floor(fraction * df.count() + 0.5))
    flagged = flag_lowest(df, n, seed, keys, "_hold")
    return flagged.withColumn(split_col, F.when(F.col("_hold"), "holdout").otherwise("fit")).drop("_hold")


def stratified_split(df: DataFrame, fraction: float = 0.3, seeds: dict | None = None,
                     label: str = "label", keys: list[str] | None = None,
                     split_col: str = "split") -> DataFrame:
    """Holdout split within each label, each label with its own seed."""
    seeds = seeds or STRATIFIED_SEEDS
    parts = []
    for value, seed in seeds.items():
        parts.append(holdout_split(df.where(F.col(label) == value), fraction, seed, keys, split_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
