"""Streaming aggregates kept current as flight records arrive: daily origin
traffic and per-carrier training mean delays.

Flight records arrive roughly by load time, some months after the flight.
No watermark is set: a late record must still update its day, and the state
is bounded anyway (one entry per calendar day and airport, or per carrier).
The streams run in update mode; each micro-batch writes the groups it changed
to the table ``updates`` of a :class:`~delaykit.streaming.batches.BatchStore`
(a replayed batch counts once, nothing is overwritten), and the current table
is the newest version of every group.

Every part of the state is loaded, stored and written out in every micro-batch,
however few groups it holds, so a new stream gets no more parts than the
session has cores. A restarted stream keeps the number of its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaykit.functions.columns import date_origin_key, log_scale
from delaykit.operators import features as ft
from delaykit.plans.feature_jobs import SCORING_YEAR
from delaykit.streaming.batches import BatchStore, newest, stream_of


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = BatchStore(out_dir, stream_of(batch))
        if store.committed_attempt(spark, batch_id) is not None:
            return
        attempt = store.new_attempt()
        store.write(batch, "updates", batch_id, attempt)
        store.commit(spark, batch_id, attempt)
    return write


TRAFFIC_UPDATES = "year int, month int, day_of_month int, origin_id int, origin_code string, flights_count bigint"
MEAN_UPDATES = "carrier_id int, n_rows bigint, n_values bigint, total double"


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The newest committed version of every group.

    A stream with a new checkpoint counts from the start of its source, so it
    replaces the groups of the stream before it as it reaches them.
    """
    return newest(BatchStore(out_dir).read(spark, "updates", schema), keys)


def _start(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(_write_updates(out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = agg.sparkSession
    setting = "spark.sql.shuffle.partitions"
    tasks = spark.conf.get(setting)
    # A stream copies the session's settings when it starts.
    spark.conf.set(setting, min(int(tasks), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, tasks)


def flight_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_daily_traffic(spark: SparkSession, flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                        reviews: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep flights per origin airport and day current over a stream of flight records."""
    prepared = ft.prepare_flights(flights, carriers, airports, reviews)
    counts = (prepared.groupBy(*ft.DAY_KEYS, "origin_code")
              .agg(F.count(F.lit(1)).alias("flights_count")))
    return _start(counts, out_dir, checkpoint, available_now)


def daily_traffic_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_versions(spark, out_dir, ft.DAY_KEYS, TRAFFIC_UPDATES)
    return latest.select(*ft.DAY_KEYS,
                         date_origin_key("day_of_month", "month", "year", "origin_id", "origin_code")
                         .alias("date_origin_id"), "flights_count")


def start_carrier_means(spark: SparkSession, flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                        reviews: DataFrame, out_dir: str, checkpoint: str, scoring_year: int = SCORING_YEAR,
                        available_now: bool = False) -> StreamingQuery:
    """Keep per-carrier training mean arrival delays current over a stream of flight records."""
    prepared = ft.prepare_flights(flights, carriers, airports, reviews)
    sums = (prepared.where(F.col("year") < scoring_year).groupBy("carrier_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("arr_delay").alias("n_values"),
                 F.sum("arr_delay").alias("total")))
    return _start(sums, out_dir, checkpoint, available_now)


def carrier_means_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_versions(spark, out_dir, ["carrier_id"], MEAN_UPDATES)
    mean = F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values"))
    return latest.select("carrier_id", "n_rows", "n_values", mean.alias("mean_delay")) \
        .withColumn("scaled", log_scale("mean_delay"))
