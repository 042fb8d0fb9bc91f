"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors. Equal parts are counted once, and the
distinct ones are kept in lexicographic order, which is the depth-first order
of a trie with one level for each dimension. Its leaves are visited in that
order, a block at a time. A node of the trie holds the squared distances of
its prefix to all entries, computed once and shared by everything below it.
Each leaf takes its nearest entry and adds its weighted sum to that entry.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.rows import store
from delaykit.sources.tables import bounded_broadcast, read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors with a larger component get no code: sums of squares would leave the range of a long.
LARGEST_COMPONENT = 4096.0
#: Leaves of the trie that are visited together.
BLOCK = 8192

Codebooks = list[np.ndarray]


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and ``numbers``, the components times ``scale``, floored; null where a component is too large.

    Rows without a vector, or with a null or non-finite component, are left out.
    """
    whole = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    small = F.forall("embedding", lambda x: F.abs(x) <= LARGEST_COMPONENT)
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(whole).select("vec_id", "label", F.when(small, numbers).alias("numbers"))


def part_bounds(dimensions: int, parts: int = PARTS) -> list[tuple[int, int]]:
    return [(i * dimensions // parts, (i + 1) * dimensions // parts) for i in range(parts)]


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of parts in lexicographic order; ties go to the lower entry."""
    entries, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(leaves), BLOCK):
        block = leaves[start:start + BLOCK]
        node, sums = np.zeros(len(block), np.int64), np.zeros((1, len(codebook)), np.int64)
        begins = np.arange(len(block)) == 0
        for values, entry_values in zip(block.T, codebook.T):
            begins[1:] |= values[1:] != values[:-1]  # a leaf begins a node where its prefix differs from the leaf before
            first = np.flatnonzero(begins)
            sums = sums[node[first]] + (values[first, None] - entry_values) ** 2
            node = np.cumsum(begins) - 1
        best = sums.argmin(axis=1)
        entries.append(best[node])
        distances.append(sums[np.arange(len(sums)), best][node])
    return np.concatenate(entries), np.concatenate(distances)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), width)


def distinct_parts(numbers: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Each distinct part once with its number of copies, in lexicographic order within each task."""
    cut = F.array(*[F.slice("numbers", start + 1, end - start) for start, end in bounds])
    counted = numbers.select(F.posexplode(cut).alias("part", "numbers")).groupBy("part", "numbers").agg(
        F.count("*").alias("copies"))
    return counted.repartitionByRange("part", "numbers").sortWithinPartitions("part", "numbers")


def _refit(parts: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry replaced by the floored mean of the parts nearest to it; unused entries stay."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            part = batch.column("part").to_numpy()
            for p in np.unique(part).tolist():
                rows = batch.filter(pa.array(part == p))
                leaves = _matrix(rows.column("numbers"), codebooks[p].shape[1])
                copies = rows.column("copies").to_numpy()
                nearest, _ = nearest_entries(leaves, codebooks[p])
                weighted = np.column_stack([copies, leaves * copies[:, None]])
                sums = np.zeros((len(codebooks[p]), weighted.shape[1]), np.int64)
                np.add.at(sums, nearest, weighted)
                totals[p] = totals[p] + sums
        for p, sums in totals.items():
            entry, place = np.indices(sums.shape)
            yield pa.record_batch([pa.array(np.full(sums.size, p), pa.int32()), pa.array(entry.ravel(), pa.int32()),
                                   pa.array(place.ravel(), pa.int32()), pa.array(sums.ravel(), pa.int64())],
                                  ["part", "entry", "place", "total"])

    sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
    found = parts.mapInArrow(add_up, "part int, entry int, place int, total long")
    for part, entry, place, total in found.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
        sums[part][entry, place] = total
    return [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), c) for s, c in zip(sums, codebooks)]


def fit_codebooks(numbers: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """A codebook for each part position, begun with the vectors of the smallest ids.

    ``numbers`` is a stored table with columns vec_id and numbers. Only sums
    for each entry reach the driver.
    """
    first = numbers.where("numbers is not null").orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries)
    begin = [r.numbers for r in first.select("numbers").collect()]
    if not begin or not begin[0]:
        return [np.zeros((0, 0), np.int64)] * parts
    width = len(begin[0])
    begin = np.array([n for n in begin if len(n) == width], np.int64)
    bounds = part_bounds(width, parts)
    codebooks = [begin[:, start:end] for start, end in bounds]
    leaves = store(distinct_parts(numbers.where(F.size("numbers") == width), bounds), "distinct-parts")
    for _ in range(rounds):
        codebooks = _refit(leaves, codebooks)
    return codebooks


def encode(numbers: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``numbers`` with code and error in place of the vector, both null where it doesn't fit the codebooks."""
    width = sum(c.shape[1] for c in codebooks)
    bounds = part_bounds(width, len(codebooks))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("numbers"), width)
            codes, errors = np.zeros((len(vectors), len(bounds)), np.uint8), np.zeros(len(vectors), np.int64)
            for p, (start, end) in enumerate(bounds):
                part = vectors[:, start:end]
                order = np.lexsort(part.T[::-1]) if end > start else np.arange(len(part))
                nearest, distance = nearest_entries(part[order], codebooks[p])
                codes[order, p] = nearest
                errors[order] += distance
            text, digits = codes.tobytes().hex(), 2 * len(bounds)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array([text[i:i + digits] for i in range(0, len(text), digits)], pa.string()),
                                   pa.array(errors)], ["vec_id", "label", "code", "error"])

    ids = ", ".join(f"{c} {numbers.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    fits = F.coalesce(F.size("numbers") == width, F.lit(False)) & F.lit(width > 0)
    others = numbers.where(~fits).selectExpr("vec_id", "label", "cast(null as string) code", "cast(null as long) error")
    return numbers.where(fits).mapInArrow(encoded, f"{ids}, code string, error long").unionByName(others)


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' components, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors, with their errors.

    Columns: vec_id, code (two hexadecimal digits for each part), error (the
    squared distance to the decoded vector, in floored units), label_error (the
    sum of errors over equal labels) and codebooks_sha256.

    Rows without a vector, or with null or non-finite components, are left
    out. Vectors of another length than that of the smallest id, or with
    components beyond 4096, are returned without code and error. Repeated ids
    are separate vectors, null labels count as equal, and an empty table gives
    an empty result. Other columns are not read.
    """
    numbers = store(integer_vectors(vectors), "integer-vectors")
    codebooks = fit_codebooks(numbers, parts, entries, rounds)
    coded = store(encode(numbers, codebooks), "vector-codes")
    totals = store(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
