"""Evaluation jobs over a rule-based stand-in model, so metrics can be checked exactly.

The stand-in classifier predicts a disruption when the departure delay is
missing or above 15 minutes; the stand-in regressor predicts the arrival
delay as the departure delay. Both run over every flight record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.functions.columns import disruption_label
from delaykit.operators import metrics as mt
from delaykit.session import new_folder
from delaykit.sources.tables import read_table, write_parquet


def departure_rule(flights: DataFrame) -> DataFrame:
    """label as the disruption label; prediction 1.0 when dep_delay_new is NULL or above 15."""
    d = F.col("dep_delay_new")
    return flights.select(
        "record_id",
        disruption_label("cancelled", "arr_delay_new").alias("label"),
        F.when(d.isNull() | (d > 15.0), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def departure_copy(flights: DataFrame) -> DataFrame:
    """label = arr_delay_new, prediction = dep_delay_new, where both are known."""
    return (flights.where(F.col("arr_delay_new").isNotNull() & F.col("dep_delay_new").isNotNull())
            .select("record_id", F.col("arr_delay_new").alias("label"),
                    F.col("dep_delay_new").alias("prediction")))


def _rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_rule(read_table(spark, data_dir, "flight_legs"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the stand-in classifier."""
    return mt.confusion_counts(_rule(spark, data_dir))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.accuracy(mt.stored_confusion(_rule(spark, data_dir)))


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.per_label_metrics(mt.stored_confusion(_rule(spark, data_dir)))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weighted_metrics(mt.per_label_metrics(mt.stored_confusion(_rule(spark, data_dir))))


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.rmse(departure_copy(read_table(spark, data_dir, "flight_legs")))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long metrics table for both stand-in models, written and read back."""
    flights = read_table(spark, data_dir, "flight_legs")
    report = (mt.classification_report("departure_rule", departure_rule(flights))
              .unionByName(mt.regression_report("departure_copy", departure_copy(flights))))
    return write_parquet(report.coalesce(1), new_folder(spark, "metrics_report"))
