"""Streaming CSV ingest: typed flights and rejects as delivered lines land.

Lines may arrive in any order, including a file's header (its line 1) after
other lines of the file. Each micro-batch:

1. records the first lines it brings (table ``headers``), and now and then
   those of all earlier batches with them, so that later ones read few files;
2. takes its lines plus the lines held back by the previous batch, and splits
   them into lines of files whose header is known and lines still waiting;
3. parses the known ones exactly as the batch ingest does (table ``judged``,
   read as flights and rejects);
4. holds the waiting lines for the next batch (table ``pending``).

Outputs go through a :class:`~delaykit.streaming.batches.BatchStore`, so a
batch replayed after a failure or restart counts once and nothing written
earlier is overwritten. The stream's progress lives in its checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaykit.sources import flight_csv as fc
from delaykit.streaming.batches import BatchStore, last_summary, newest, stream_of, sums_up

LINE_SCHEMA = "file_name string, line_no bigint, line string"
LINES = LINE_SCHEMA
HEADERS = "file_name string, line string"


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, prefix: str = fc.MODERN_PREFIX) -> None:
    """Process one micro-batch of delivered lines (see the module notes)."""
    spark = batch.sparkSession
    store = BatchStore(out_dir, stream_of(batch))
    if store.committed_attempt(spark, batch_id) is not None:
        return
    attempt = store.new_attempt()
    lines = batch.where(F.col("file_name").startswith(prefix)).select("file_name", "line_no", "line").persist()
    earlier = store.read_batches(spark, "headers", HEADERS, last_summary(batch_id), batch_id - 1)
    headers = fc.file_headers(lines)
    if sums_up(batch_id):
        headers = headers.unionByName(earlier).distinct()
    store.write(headers, "headers", batch_id, attempt)
    known = spark.read.schema(HEADERS).parquet(store.path("headers", batch_id, attempt)).unionByName(earlier).distinct()
    waiting = store.read_batches(spark, "pending", LINES, batch_id - 1, batch_id - 1)
    candidates = lines.unionByName(waiting)
    known_files = known.select("file_name").distinct()
    ready = candidates.join(known_files, "file_name", "left_semi")
    held = candidates.join(known_files, "file_name", "left_anti")
    store.write(fc.judge_modern(ready, known), "judged", batch_id, attempt)
    store.write(held, "pending", batch_id, attempt)
    store.commit(spark, batch_id, attempt)
    lines.unpersist()


def start_flight_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = False,
                        schema: str = LINE_SCHEMA) -> StreamingQuery:
    """Start the ingest stream over Parquet files of (file_name, line_no, line) landing in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


JUDGED = ("file_name string, line_no bigint, year int, month int, day_of_month int, day_of_week int, "
          "op_carrier string, origin string, dest string, dep_delay_new double, arr_delay_new double, "
          "cancelled double, diverted double, distance double, label double, reason string")


def _ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each judged line once; only streams with different checkpoints can have read a line twice."""
    store = BatchStore(out_dir)
    lines = store.read(spark, "judged", JUDGED)
    return newest(lines, ["file_name", "line_no"]) if store.streams(spark) > 1 else lines


def ingested_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """All flights committed so far (each accepted line once)."""
    return fc.split_judged(_ingested_lines(spark, out_dir))[0]


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rejected lines committed so far, with the reason."""
    return fc.split_judged(_ingested_lines(spark, out_dir))[1]
