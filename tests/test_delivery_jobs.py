"""Scoring delivered files with a stored model and stored means."""

from __future__ import annotations

from pyspark.sql import functions as F

from delaykit.operators import metrics as mt
from delaykit.plans import delivery_jobs as dj
from delaykit.plans import feature_jobs as fj
from delaykit.plans import models as md
from delaykit.plans.file_jobs import flight_csv_ingest


def test_outcomes_change_labels_only(spark, sf001):
    tables = fj.training_tables(spark, sf001)
    trained = md.train_classifier_job(spark, tables, "random_forest", numTrees=5, maxDepth=6)
    flights = flight_csv_ingest(spark, sf001)
    all_late = flights.withColumns({"arr_delay_new": F.lit(99.0), "cancelled": F.lit(1.0), "label": F.lit(1.0)})
    found = [dj.score_delivery(spark, sf001, f, f"{tables.folder}/means", trained.path).predictions
             for f in (flights, all_late)]
    key = ["file_name", "line_no", "review_id"]
    both = found[0].join(found[1].select(*key, F.col("prediction").alias("again"), F.col("label").alias("late")), key)
    assert both.count() == found[0].count() == found[1].count() == both.where("prediction = again and late = 1").count()
    assert mt.balanced_accuracy(found[0]) > 0.5
