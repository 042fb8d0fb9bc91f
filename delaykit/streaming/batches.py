"""Exactly-once micro-batch outputs that never delete anything.

A ``foreachBatch`` function can run more than once for the same batch id (a
restart replays the last batch that was not committed to the checkpoint).
Each run writes its tables under a fresh attempt folder,
``<out>/<table>/stream=<stream>/batch=<id>/attempt=<attempt>``, and records that
attempt under ``<out>/commits`` last. Readers keep only committed attempts, and
a batch that is already committed is skipped, so each batch's rows count once
and earlier files are never overwritten.

Every SUMMARY_EVERY batches, a commit lists all earlier ones of its stream and
begins a new folder. A batch reads the newest folder only, so however long a
stream has run, it opens no more than SUMMARY_EVERY + 1 commits.

Batch ids start at 0 in every new checkpoint. The stream's id lives in its
checkpoint and tells its batches from those of other streams with the same
output folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

KEYS = ["stream", "batch", "attempt"]
COMMITS = "stream string, batch bigint, attempt string"
SUMMARY_EVERY = 32


def sums_up(batch_id: int) -> bool:
    """Whether this batch repeats what later batches need of all earlier ones."""
    return (batch_id + 1) % SUMMARY_EVERY == 0


def last_summary(batch_id: int) -> int:
    """The batch before ``batch_id`` that summed up last, or 0 where none did."""
    return max(0, batch_id // SUMMARY_EVERY * SUMMARY_EVERY - 1)


def _stored(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """The Parquet files under ``path``; empty when there are none."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_of(batch: DataFrame) -> str:
    """The id of the stream that runs this ``foreachBatch`` call; it survives restarts from the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


class BatchStore:
    """Tables of micro-batches under ``out_dir``, written by ``stream`` (see :func:`stream_of`)."""

    def __init__(self, out_dir: str, stream: str = "none"):
        self.out_dir, self.stream = out_dir.rstrip("/"), stream

    def commits(self, spark: SparkSession, near: int | None = None) -> DataFrame:
        """Committed batches of all streams, or those of the own stream up to batch ``near``."""
        folder = f"{self.out_dir}/commits"
        if near is None:
            return _stored(spark, folder, COMMITS, recursiveFileLookup="true").distinct()
        found = _stored(spark, f"{folder}/{self.stream}/{near // SUMMARY_EVERY}", COMMITS, recursiveFileLookup="true")
        if sums_up(near):  # its own commit begins the next folder
            found = found.unionByName(_stored(spark, f"{folder}/{self.stream}/{near // SUMMARY_EVERY + 1}", COMMITS,
                                              recursiveFileLookup="true"))
        return found.where(F.col("batch") <= near).distinct()

    def path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.out_dir}/{table}/stream={self.stream}/batch={batch_id}/attempt={attempt}"

    def streams(self, spark: SparkSession) -> int:
        """How many streams have committed batches here."""
        return self.commits(spark).select("stream").distinct().count()

    def committed_attempt(self, spark: SparkSession, batch_id: int) -> str | None:
        """The attempt that committed this batch of the own stream, if any."""
        row = self.commits(spark, batch_id).where(F.col("batch") == batch_id).select("attempt").first()
        return row[0] if row else None

    @staticmethod
    def new_attempt() -> str:
        """A new name; names sort by the time they were made."""
        return f"a{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, table: str, batch_id: int, attempt: str,
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, batch_id, attempt))

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        done = spark.range(1).select(F.lit(self.stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch"),
                                     F.lit(attempt).alias("attempt"))
        if sums_up(batch_id):
            done = done.unionByName(self.commits(spark, batch_id - 1))
        folder = f"{self.out_dir}/commits/{self.stream}/{(batch_id + 1) // SUMMARY_EVERY}"
        done.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{attempt}")

    def read(self, spark: SparkSession, table: str, schema: StructType | str, upto: int | None = None) -> DataFrame:
        """Committed rows of ``table`` of all streams, with their stream, batch and attempt.

        With ``upto``, only rows of batches up to that one of the own stream.
        ``schema`` may be a DDL string.
        """
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        rows = _stored(spark, f"{self.out_dir}/{table}", StructType([*schema.fields, *StructType.fromDDL(COMMITS).fields]))
        if upto is not None:
            rows = rows.where((F.col("stream") == self.stream) & (F.col("batch") <= upto))
        return rows.join(self.commits(spark, upto), KEYS, "left_semi")

    def read_batches(self, spark: SparkSession, table: str, schema: str, first: int, last: int) -> DataFrame:
        """Committed rows of a few batches of the own stream, from ``first`` to ``last``; no other folder is listed."""
        wanted = self.commits(spark, last).where(F.col("batch") >= first).collect() if last >= first else []
        paths = [self.path(table, row["batch"], row["attempt"]) for row in wanted]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest attempt for each key, from what :meth:`BatchStore.read` returns."""
    w = Window.partitionBy(*keys).orderBy(F.col("attempt").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", *KEYS)
