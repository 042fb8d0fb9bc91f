"""Packing documents into training sequences by fitted length patterns.

Only the histogram of piece lengths decides how sequences are filled. All
patterns of up to three lengths that fill a sequence exactly are enumerated,
and non-negative least squares finds how often to use each one so that they
add up to the histogram. The fitted counts are rounded to what is there. What
is left over goes, longest first, into the fullest open sequences that still
have room. The plan has a size that depends on the sequence length alone; every
piece then finds its place in it by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaykit.llm.rows import store
from delaykit.llm.word_tokens import read_vocabulary, slices, tokenizer_of
from delaykit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Token that ends each document.
END_ID = 0
FIT_ROUNDS = 120


def document_pieces(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                    vocabulary_path: str | None = None) -> DataFrame:
    """The tokens of each document and an end token, cut where they exceed a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, and part, the task that made the row.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary)
        for batch in slices(batches, "text"):
            rows, found = [], []
            for row, ids in enumerate(tokenizer.token_ids(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4", copy=False)
                for start in range(0, len(ids), sequence_tokens):
                    own = ids[start:start + sequence_tokens]
                    rows.append(row)
                    found.append((start // sequence_tokens, start, len(own), zlib.crc32(own)))
            pieces, starts, lengths, sums = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")
            .withColumn("part", F.spark_partition_id()))


def exact_patterns(lengths: np.ndarray, total: int) -> np.ndarray:
    """All ways to reach ``total`` with one, two or three of the given lengths, as rows padded with 0."""
    present = np.zeros(total + 1, bool)
    present[lengths] = True
    found = [np.array([[total, 0, 0]])] if present[total] else []
    for a in np.flatnonzero(present[:total]):
        b = np.arange(a, (total - a) // 2 + 1)  # the third is at least as long
        b = b[present[b] & present[total - a - b]]
        found.append(np.stack([total - a - b, b, np.full(len(b), a)], 1))
        if total - a >= a and present[total - a]:
            found.append(np.array([[total - a, a, 0]]))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative least squares: how often each pattern is used, by accelerated projected gradients."""
    def lengths_used(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(column, x, len(histogram)) for column in patterns.T)
        used[0] = 0
        return used

    def gradient(residual: np.ndarray) -> np.ndarray:
        return residual[patterns].sum(1)

    x = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        x = gradient(lengths_used(x))
        norm = np.linalg.norm(x)
        x /= norm
    step = 0.95 / norm
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * gradient(lengths_used(ahead) - histogram))
        next_speed = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / next_speed * (new - x)
        x, speed = new, next_speed
    return x


def pack_histogram(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in them, number of such sequences); ``histogram[n]`` pieces have length n.

    The last index of the histogram is the length of a sequence.
    """
    total, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    left[0] = 0
    packed = [((total,), int(left[total]))] if left[total] else []
    left[total] = 0
    patterns = exact_patterns(np.flatnonzero(left), total)
    if len(patterns):
        fitted = fit_counts(patterns, left.astype(float))
        for at in np.argsort(-fitted, kind="stable"):
            if fitted[at] <= 0:
                break
            lengths = patterns[at][patterns[at] > 0]
            values, times = np.unique(lengths, return_counts=True)
            n = int(min(np.ceil(fitted[at]), (left[values] // times).min()))
            if n:
                left[values] -= n * times
                packed.append((tuple(lengths.tolist()), n))
    return packed + _best_fit(left, total)


def _best_fit(left: np.ndarray, total: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining pieces, longest first, each into the fullest sequence with room for it.

    Sequences that hold the same lengths are one group, so the work grows with
    the number of lengths and not with the number of pieces.
    """
    groups: list[tuple[int, tuple[int, ...], int]] = []  # room left, lengths, number; ordered by room
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(groups, (length,))
            if at == len(groups):
                each = total // length
                full, rest = divmod(n, each)
                for size, number in ((each, full), (rest, min(rest, 1))):
                    if number:
                        insort(groups, (total - size * length, (length,) * size, number))
                break
            room, lengths, number = groups.pop(at)
            each = min(room // length, max(1, n // number))
            used = min(number, n // each)
            if used < number:
                insort(groups, (room, lengths, number - used))
            insort(groups, (room - each * length, lengths + (length,) * each, used))
            n -= used * each
    return [(lengths, number) for _, lengths, number in groups]


def _places(packed: list[tuple[tuple[int, ...], int]], total: int) -> np.ndarray:
    """Runs of places by length: length, first rank, first sequence, offset; ordered by length and rank."""
    taken, sequence, runs = [0] * (total + 1), 0, []
    for lengths, number in packed:
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a gapless rank from 0 among those of the same length.

    Each task's pieces are ranked on their own, after as many as the tasks
    before it have, so a length that most pieces share is no single group.
    """
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (pieces.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("own")))


def pack_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                   vocabulary_path: str | None = None) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``sequence_tokens``.

    One row for each piece: doc_id, piece, start (tokens of the document before
    it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset. The pieces of a sequence leave no gap.

    A null or empty text is one piece, its end token. Rows that repeat a doc_id
    are packed as documents of their own. An empty table gives an empty result.
    Other columns are not read.
    """
    pieces = store(document_pieces(docs, sequence_tokens, vocabulary_path), "pieces")
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length at most
        histogram[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_histogram(histogram), sequence_tokens))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = places.value
        bounds = np.searchsorted(runs[:, 0], np.arange(sequence_tokens + 2))
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                own, first = lengths == length, bounds[length]
                at[own] = first + np.searchsorted(runs[first:bounds[length + 1], 1], ranks[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(runs[at, 2] + ranks - runs[at, 1]), pa.array(runs[at, 3])],
                [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _ranked(pieces).select(*names, "rank").mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents", spread_rows=True))
