"""Drawing documents so that they resemble a target collection.

Words and word pairs are hashed into buckets. A bucket's gain says how much
more often the target uses it than the documents do, and a document's weight
is the mean gain of its features, looked up in one array. Gumbel noise from
the document's id turns the highest scores into a weighted draw without
replacement.

Exact ranks come from parallel sorting by regular sampling: every task sorts
its rows into a run, rows at regular steps of all runs give the splitters,
the segments between splitters are exchanged and merged, and the counts of
the segments before give each rank. Segments below the draw are not exchanged.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaykit.llm.rows import store
from delaykit.sources.tables import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT, SEED = 25, 7
#: Bytes of a text whose words are held at once.
STRETCH_BYTES = 1_000_000
#: Regular samples for each segment of the sort; more of them make segments more equal.
SAMPLES_PER_SEGMENT = 64

#: Lower-cases A to Z, keeps digits, letters and all bytes of other characters, and blanks the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, for one stretch of the text after the other."""
    data = (text or b"").translate(WORD_BYTES)
    start, last = 0, None
    while start < len(data):
        end = data.find(b" ", start + STRETCH_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if words:
            single = list(map(crc32, words))
            firsts = single if last is None else [last, *single]
            seconds = words[1:] if last is None else words
            pairs = map(crc32, seconds, map(crc32, repeat(b" "), firsts))  # goes on from the checksum of "first "
            yield np.fromiter(chain(single, pairs), np.int64, len(words) + len(seconds)) % BUCKETS
            last = single[-1]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket; at most BUCKETS rows reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for buckets in feature_buckets(text.as_py()):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": used, "n": totals[used]})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed shares in the target and in the documents, floored."""
    up, down = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * up / ((s + 1.0) * down)))
                     for t, s in zip(target.tolist(), docs.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight and score of each document."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, features, weights = batch.column("doc_id").to_pylist(), [], []
            for text in batch.column("text"):
                n = total = 0
                for buckets in feature_buckets(text.as_py()):
                    n += len(buckets)
                    total += int(gains[buckets].sum())
                features.append(n)
                weights.append(total // n if n else 0)
            scores = [w + noise(i, seed) for i, w in zip(ids, weights)]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in (ids, features, weights, scores)],
                                  ["doc_id", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, n_features long, weight long, score long")


def _key(score: int, doc_id: int | None, at: int) -> tuple:
    """Sorts high scores first, then small ids, null ids last; ``at`` tells equal rows apart."""
    return -score, doc_id is None, doc_id or 0, at


def _in_segments(runs: DataFrame, n: int, segments: int) -> DataFrame:
    """Sorted runs with the segment of the whole order that each row belongs to."""
    step = max(1, n // (SAMPLES_PER_SEGMENT * segments))
    place = F.col("at").bitwiseAND((1 << 33) - 1)
    # A run gives one row in ``step``, and its first: the number of tasks and segments bounds them.
    samples = sorted(_key(*r) for r in runs.where(place % step == 0).select("score", "doc_id", "at").collect())
    every = max(1, len(samples) // segments)
    splitters = samples[every::every]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, *(batch.column(c).to_pylist() for c in ("score", "doc_id", "at")))
            yield batch.append_column("segment", pa.array([bisect_right(splitters, k) for k in keys], pa.int32()))

    return runs.mapInArrow(assign, f"{', '.join(f'{c} long' for c in runs.columns)}, segment int")


def rank_highest(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows of the stored table ``scored`` with rank 1, 2, 3 and so on for the drawn share, null for others.

    Only documents of ``least_words`` words or more count and are drawn. Rows
    that repeat an id are separate documents.
    """
    long_enough = F.col("n_features") >= max(1, 2 * least_words - 1)  # n words have n - 1 pairs
    runs = store(scored.where(long_enough).sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"))
                 .withColumn("at", F.monotonically_increasing_id()), "sorted-runs")
    n = runs.count()
    drawn = n * percent // 100
    unranked = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    if not n:
        return unranked
    segments = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = store(_in_segments(runs, n, segments), "sorted-segments")
    starts, start = [], 0
    for segment, count in sorted(split.groupBy("segment").count().collect()):  # one row a segment
        starts.append((segment, start))
        start += count
    reached = [s for s in starts if s[1] < drawn]
    first = F.broadcast(scored.sparkSession.createDataFrame(reached, "segment int, first long"))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "at")
    rank = F.col("first") + F.row_number().over(order)
    merged = split.join(first, "segment").withColumn("rank", F.when(rank <= drawn, rank))
    below = split.where(F.col("segment") > (reached[-1][0] if reached else -1)).withColumn("rank", F.lit(None).cast("long"))
    columns = [*scored.columns, "rank"]
    return merged.select(*columns).unionByName(below.select(*columns)).unionByName(unranked.select(*columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score all documents by their likeness to the texts of ``target`` and draw a share of them.

    Columns: doc_id, n_features, weight, score, and rank among the drawn ones,
    null for others. Words are runs of digits, letters and characters beyond
    ASCII. Null and empty texts have no features and weight 0. Null ids share
    their noise, and ties go to the smaller id. An empty table gives an empty
    result, an empty target one where rare features gain. Other columns of both
    tables are not read.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    return rank_highest(store(score_documents(docs, gains, seed), "scored-texts"), percent)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn to resemble the ``benchmark`` texts; all rows are returned."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
