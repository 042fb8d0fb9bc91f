"""Quarterly refits, probabilities at face value and scoring with stored means: what later outcomes may not change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from delaykit.plans import delivery_jobs as dj
from delaykit.plans import feature_jobs as fj
from delaykit.plans import models as md

IDS = ["record_id", "review_id"]


@pytest.fixture(scope="module")
def late_summer(spark, sf001, tmp_path_factory):
    """The same tables, with every flight from July 2019 on cancelled."""
    folder = tmp_path_factory.mktemp("late-summer")
    for name in ("carriers", "airports", "carrier_reviews"):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    changed = (F.col("year") == 2019) & (F.col("month") >= 7)
    flights.withColumns({
        "cancelled": F.when(changed, 1.0).otherwise(F.col("cancelled")).cast(flights.schema["cancelled"].dataType),
        "arr_delay_new": F.when(~changed, F.col("arr_delay_new")), "dep_delay_new": F.when(~changed, F.col("dep_delay_new")),
    }).write.parquet(str(folder / "flight_legs.parquet"))
    return str(folder)


def test_stored_means_are_used_as_they_are(spark, sf001, tmp_path):
    model = md.train_classifier_job(spark, fj.training_tables(spark, sf001), numTrees=5, maxDepth=6)
    with pytest.raises(FileNotFoundError):
        dj.score_with_stored_means(spark, sf001, f"{tmp_path}/none", model.path)
    inp = fj.load_inputs(spark, sf001)
    means = inp.carriers.selectExpr("'carrier' entity", "carrier_id entity_id").unionByName(
        inp.airports.selectExpr("'origin' entity", "airport_id entity_id")).where("entity_id % 10 != 5").withColumn(
        "mean_delay", F.lit(15.0))
    fj.store_means(means, f"{tmp_path}/means")
    scored = dj.score_with_stored_means(spark, sf001, f"{tmp_path}/means", model.path).predictions
    rows = fj.scoring_rows(fj.prepared_rows(inp))
    assert scored.count() == rows.where("carrier_id % 10 != 5 and origin_id % 10 != 5 and num_of_airline_reviews is not null "
                                        "and airline_rating is not null").count() > 0
    assert {tuple(r) for r in scored.select(F.round("airline_mean_delay", 9), F.round("origin_avg_dep_delay", 9)).distinct().collect()} == {(1.0, 1.0)}
    assert fj.read_stored_means(spark, f"{tmp_path}/means").exceptAll(means).count() == 0
