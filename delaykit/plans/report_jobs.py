"""Operational reports over the flight records: carrier disruption trends and hub load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.functions.columns import clean_text, disruption_label
from delaykit.plans.feature_jobs import load_inputs
from delaykit.session import new_folder
from delaykit.sources.flight_csv import DELAY_CAUSES, judge_delay_causes
from delaykit.sources.tables import bounded_broadcast, read_table


def carrier_disruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, disrupted flights, disruption rate and mean arrival delay per carrier and month.

    Every flight record whose cleaned carrier code is in the carrier list counts
    (repeated deliveries each time); the trend behind the carrier mean-delay feature.
    """
    inp = load_inputs(spark, data_dir)
    carriers = bounded_broadcast(inp.carriers.select(F.col("iata_code").alias("code"), "carrier_id"))
    flights = inp.flights.select("year", "month", clean_text("op_carrier").alias("code"),
                                 disruption_label("cancelled", "arr_delay_new").alias("label"),
                                 "arr_delay_new")
    return (flights.join(carriers, "code")
            .groupBy("carrier_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("label").cast("bigint").alias("disrupted"),
                 F.avg("arr_delay_new").alias("mean_arr_delay"))
            .select("carrier_id", "year", "month", "flights", "disrupted",
                    (F.col("disrupted") / F.col("flights")).alias("disruption_rate"), "mean_arr_delay"))


def origin_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and origin airport: flights and their share of the day's flights from known origins."""
    inp = load_inputs(spark, data_dir)
    airports = bounded_broadcast(inp.airports.select(F.col("iata_code").alias("code"),
                                                     F.col("airport_id").alias("origin_id")))
    flights = inp.flights.select("year", "month", "day_of_month", clean_text("origin").alias("code"))
    per_origin = (flights.join(airports, "code")
                  .groupBy("year", "month", "day_of_month", "origin_id")
                  .agg(F.count(F.lit(1)).alias("flights")))
    per_day = per_origin.groupBy("year", "month", "day_of_month").agg(F.sum("flights").alias("day_flights"))
    return (per_origin.join(per_day, ["year", "month", "day_of_month"])
            .select("year", "month", "day_of_month", "origin_id", "flights",
                    (F.col("flights") / F.col("day_flights")).alias("share")))


def delay_cause_breakdown(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Delay minutes per cause, carrier and month from the legacy files: five rows for each carrier and month.

    Delayed flights without a year or with an unknown cause are left out whole;
    they are written beside the others, with their file and line number.
    """
    folder = folder or new_folder(spark, "delay-causes")
    judged = judge_delay_causes(read_table(spark, data_dir, "flight_csv_lines", spread_rows=True))
    judged.write.partitionBy("accepted").parquet(folder)
    minutes = [f"{cause}_minutes" for cause, _ in DELAY_CAUSES]
    sums = (spark.read.schema(judged.schema).parquet(folder).where("accepted").groupBy("year", "month", "airline")
            .agg(*(F.sum(c).alias(c) for c in minutes)))
    return (sums.unpivot(["year", "month", "airline"], minutes, "cause", "minutes")
            .withColumn("cause", F.replace("cause", F.lit("_minutes"), F.lit(""))))
