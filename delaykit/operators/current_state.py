"""One current record per flight, kept up to date while deliveries repeat, correct or arrive late.

The stored table has two parts, both split by month. ``records`` holds every
delivered record once. ``flights`` holds the newest record of each flight and
how often the flight was delivered. An update reads and rewrites only the
months that its records belong to, so its cost follows the delivery and not
the history. Each update writes new files and then a small table, ``months``,
that names the newest version of every month. It is committed last. Readers
take the newest one and open only the files it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.functions.columns import clean_text
from delaykit.streaming.batches import BatchStore

MONTH = ["year", "month"]
FLIGHT_KEYS = [*MONTH, "day_of_month", "op_carrier", "flight_number", "origin", "dest"]
STATE = ["dep_delay_new", "arr_delay_new", "cancelled", "diverted", "distance"]

RECORD_SCHEMA = ("year int, month int, day_of_month int, op_carrier string, flight_number int, origin string, "
                 "dest string, record_id bigint, loaded_at timestamp, " + ", ".join(f"{c} double" for c in STATE))
CURRENT_SCHEMA = RECORD_SCHEMA + ", deliveries bigint"
MONTHS_SCHEMA = "year int, month int, version string"
CURRENT_COLUMNS = [*FLIGHT_KEYS, "record_id", "loaded_at", *STATE, "deliveries"]


def newest_records(records: DataFrame) -> DataFrame:
    """The record loaded last for each flight (ties: the largest record_id), with the sum of ``deliveries``."""
    newest = F.max(F.struct("loaded_at", "record_id", *STATE)).alias("newest")
    return (records.groupBy(*FLIGHT_KEYS).agg(newest, F.sum("deliveries").alias("deliveries"))
            .select(*FLIGHT_KEYS, "newest.*", "deliveries"))


def _month_versions(spark: SparkSession, store: BatchStore) -> DataFrame:
    """The version that holds the current flights of each month."""
    newest = store.commits(spark).agg(F.max("attempt")).first()[0]
    if newest is None:
        return spark.createDataFrame([], MONTHS_SCHEMA)
    return spark.read.schema(MONTHS_SCHEMA).parquet(store.path("months", 0, newest))


def read_current_flights(spark: SparkSession, path: str) -> DataFrame:
    """The current record of each flight stored at ``path``; empty when nothing is stored."""
    store = BatchStore(path)
    months = _month_versions(spark, store).collect()  # twelve rows a year
    folders = [f"{store.path('flights', 0, m['version'])}/year={m['year']}/month={m['month']}" for m in months]
    if not folders:
        return spark.createDataFrame([], CURRENT_SCHEMA).select(*CURRENT_COLUMNS)
    return (spark.read.schema(CURRENT_SCHEMA).option("basePath", f"{store.out_dir}/flights").parquet(*folders)
            .select(*CURRENT_COLUMNS))


def update_current_flights(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Merge delivered flight records into the table at ``path`` and return the new state.

    Codes are cleaned; unknown ones are kept. Values come from one record and
    are never filled from an older one. The result does not depend on the order
    or the size of the deliveries, and a record that was loaded before changes
    nothing. Year, month and record_id are never null. Run one update at a time.
    """
    store = BatchStore(path)
    attempt = store.new_attempt()
    delivered = records.select(
        *MONTH, "day_of_month", clean_text("op_carrier").alias("op_carrier"), "flight_number",
        clean_text("origin").alias("origin"), clean_text("dest").alias("dest"), "record_id",
        F.col("loaded_at").cast("timestamp").alias("loaded_at"), *STATE).dropDuplicates(["record_id"])
    months = F.broadcast(delivered.select(*MONTH).distinct())  # twelve rows a year
    known = store.read(spark, "records", RECORD_SCHEMA).join(months, MONTH, "left_semi").select("record_id")
    store.write(delivered.join(known, "record_id", "left_anti").hint("rebalance", *MONTH), "records", 0, attempt, MONTH)

    new = spark.read.schema(RECORD_SCHEMA).parquet(store.path("records", 0, attempt)).withColumn("deliveries", F.lit(1))
    changed = new.select(*MONTH).distinct()
    before = read_current_flights(spark, path).join(F.broadcast(changed), MONTH, "left_semi")
    merged = newest_records(before.unionByName(new))
    store.write(merged.hint("rebalance", *MONTH), "flights", 0, attempt, MONTH)
    unchanged = _month_versions(spark, store).join(changed, MONTH, "left_anti")
    store.write(changed.withColumn("version", F.lit(attempt)).unionByName(unchanged).coalesce(1), "months", 0, attempt)
    store.commit(spark, 0, attempt)
    return read_current_flights(spark, path)
