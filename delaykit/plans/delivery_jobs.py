"""Scoring newly delivered flight files with what earlier jobs stored."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.operators import features as ft
from delaykit.operators import metrics as mt
from delaykit.plans import feature_jobs as fj
from delaykit.plans import models as md
from delaykit.plans.file_jobs import flight_csv_ingest
from delaykit.session import new_folder
from delaykit.sources.tables import write_parquet


def score_delivery(spark: SparkSession, data_dir: str, flights: DataFrame, means_path: str, model_path: str,
                   folder: str | None = None) -> md.TrainedModel:
    """Disruption predictions for delivered flights (see :func:`~delaykit.plans.file_jobs.flight_csv_ingest`).

    The classifier and the mean delays are read from where earlier jobs stored
    them; nothing is fitted on the delivery. Only the daily traffic is counted
    on the delivered flights. A line is one flight, known by its file and line
    number. Flights without a complete set of features are left out.
    """
    folder = folder or new_folder(spark, "scored-delivery")
    means = fj.read_stored_means(spark, means_path)
    if means is None:
        raise FileNotFoundError(f"no mean delays are stored at {means_path}")
    inp = fj.load_inputs(spark, data_dir)
    inp.flights = flights.withColumn("record_id", F.struct("file_name", "line_no"))
    rows = fj.prepared_rows(inp)
    counts = write_parquet(ft.daily_origin_counts(rows), f"{folder}/daily_origin_traffic")
    features = md.complete_rows(ft.attach_features(rows, counts, *fj.split_means(means)))
    scored = PipelineModel.load(model_path).transform(features).select(
        "record_id.*", "review_id", "label", "flights_count", "airline_mean_delay", "origin_avg_dep_delay", "prediction")
    predictions = write_parquet(scored, f"{folder}/predictions")
    report = write_parquet(mt.classification_report("random_forest", predictions), f"{folder}/metrics")
    return md.TrainedModel("random_forest", model_path, predictions, report)


def score_with_stored_means(spark: SparkSession, data_dir: str, means_path: str, model_path: str,
                            folder: str | None = None) -> md.TrainedModel:
    """Disruption predictions for the scoring year of the flight table, with a saved classifier and stored mean delays.

    Earlier flights play no part. Flights whose carrier or origin has no stored
    mean are left out, but count for the daily traffic. The predictions carry
    the features that depend on other flights, as the model saw them.
    """
    if fj.read_stored_means(spark, means_path) is None:
        raise FileNotFoundError(f"no mean delays are stored at {means_path}")
    folder = folder or new_folder(spark, "scored-with-stored-means")
    features = md.complete_rows(fj.build_scoring_features(spark, data_dir, means_path))
    scored = PipelineModel.load(model_path).transform(features).select(
        *md.IDS, "label", "flights_count", "airline_mean_delay", "origin_avg_dep_delay", "prediction")
    predictions = write_parquet(scored, f"{folder}/predictions")
    report = write_parquet(mt.classification_report("random_forest", predictions), f"{folder}/metrics")
    return md.TrainedModel("random_forest", model_path, predictions, report)


def delivery_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and store the mean delays on the flight table, then score the delivered files with both."""
    tables = fj.training_tables(spark, data_dir)
    trained = md.train_classifier_job(spark, tables, "random_forest")
    return score_delivery(spark, data_dir, flight_csv_ingest(spark, data_dir), f"{tables.folder}/means",
                          trained.path).predictions
