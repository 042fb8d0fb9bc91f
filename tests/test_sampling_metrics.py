"""Sampling, splitting and metrics: exact counts, repeatability, reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_results import check_against_sql
from delaykit.operators import metrics as mt
from delaykit.operators import sampling as sp
from delaykit.plans import evaluation_jobs as ev
from delaykit.plans import evaluation_sql as esql
from delaykit.plans import model_sql as msql
from delaykit.plans import models as md


def test_flag_lowest_is_exact_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    for n in (0, 1, 37, 2500, 4999, 5000, 7000):
        a = sp.flag_lowest(df, n, 7, ["k"], max_boundary_rows=10)
        b = sp.flag_lowest(df.repartition(13).orderBy(F.rand(3)), n, 7, ["k"], max_boundary_rows=10)
        chosen_a = {r.k for r in a.where("selected").collect()}
        chosen_b = {r.k for r in b.where("selected").collect()}
        assert len(chosen_a) == min(n, 5000)
        assert chosen_a == chosen_b


def test_flag_lowest_matches_full_ranking(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    from delaykit.functions.hashing import seeded_hash
    ranked = df.withColumn("h", seeded_hash(5, "k")).orderBy("h", "k").limit(900)
    expected = {r.k for r in ranked.collect()}
    got = {r.k for r in sp.flag_lowest(df, 900, 5, ["k"], max_boundary_rows=3).where("selected").collect()}
    assert got == expected


def test_class_counts_needs_two_labels(spark):
    three = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "label double")
    with pytest.raises(ValueError):
        sp.class_counts(three).collect()
    one = spark.createDataFrame([(1.0,), (1.0,)], "label double")
    with pytest.raises(ValueError):
        sp.class_counts(one).collect()
    tie = spark.createDataFrame([(0.0,), (1.0,)], "label double")
    assert {r.label: r.is_minority for r in sp.class_counts(tie).collect()} == {0.0: True, 1.0: False}


def test_undersampling_keeps_all_positives(spark):
    rows = [(i, 0, 1.0 if i < 3 else 0.0) for i in range(13)]
    df = spark.createDataFrame(rows, "record_id long, review_id int, label double")
    out = sp.balance_by_undersampling(df, seed=1)
    labels = sorted(r.label for r in out.collect())
    assert labels == [0.0] * 3 + [1.0] * 3
    flipped = df.withColumn("label", 1.0 - F.col("label"))
    out2 = sp.balance_by_undersampling(flipped, seed=1)
    assert sorted(r.label for r in out2.collect()) == [0.0] * 3 + [1.0] * 10


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return md.build_feature_tables(spark, sf001)


def test_sampling_queries_match_sql(spark, sf001, tables):
    check_against_sql(sp.class_counts(tables.training), sf001, msql.CLASS_COUNTS_SQL)
    check_against_sql(md.balanced_rows(tables.training).select("record_id", "review_id", "label"),
                      sf001, msql.BALANCED_TRAINING_SET_SQL)
    check_against_sql(md.feature_vectors_of(tables.training), sf001, msql.FEATURE_VECTORS_SQL)
    held = sp.holdout_split(md.regression_rows(tables.training), 0.3, 11).select("record_id", "review_id", "split")
    check_against_sql(held, sf001, msql.HOLDOUT_SPLIT_SQL)
    strat = sp.stratified_split(md.balanced_rows(tables.training)).select("record_id", "review_id", "label", "split")
    check_against_sql(strat, sf001, msql.STRATIFIED_HOLDOUT_SPLIT_SQL)


def test_split_shares(tables):
    held = sp.holdout_split(md.regression_rows(tables.training), 0.3, 11)
    counts = {r.split: r["count"] for r in held.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert abs(counts["holdout"] / total - 0.3) < 0.001


def test_evaluation_queries_match_sql(spark, sf001):
    check_against_sql(ev.confusion_counts(spark, sf001), sf001, esql.CONFUSION_COUNTS_SQL)
    check_against_sql(ev.classification_accuracy(spark, sf001), sf001, esql.CLASSIFICATION_ACCURACY_SQL)
    check_against_sql(ev.per_label_metrics(spark, sf001), sf001, esql.PER_LABEL_METRICS_SQL)
    check_against_sql(ev.weighted_metrics(spark, sf001), sf001, esql.WEIGHTED_METRICS_SQL)
    check_against_sql(ev.regression_rmse(spark, sf001), sf001, esql.REGRESSION_RMSE_SQL)
    check_against_sql(ev.metrics_report(spark, sf001), sf001, esql.METRICS_REPORT_SQL)


def test_metrics_zero_denominators_and_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rows = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] * 3 + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 7 + [(2.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    per = {r.label: r for r in mt.per_label_metrics(mt.confusion_counts(df)).collect()}
    assert per[2.0].precision == 0.0 and per[2.0].recall == 0.0 and per[2.0].f1 == 0.0
    acc = mt.accuracy(mt.confusion_counts(df)).first()
    assert acc.total == 18 and acc.correct == 12
    wtd = mt.weighted_metrics(mt.per_label_metrics(mt.confusion_counts(df))).first()
    for metric, value in [("accuracy", acc.accuracy), ("weightedPrecision", wtd.weighted_precision),
                          ("weightedRecall", wtd.weighted_recall), ("weightedFMeasure", wtd.weighted_f1)]:
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert abs(expected - value) < 1e-12, metric
    empty = spark.createDataFrame([], "label double, prediction double")
    e = mt.accuracy(mt.confusion_counts(empty)).first()
    assert (e.total, e.correct, e.accuracy) == (0, 0, 0.0)
    assert mt.rmse(empty.select(F.col("label"), F.col("prediction"))).first().rmse is None


def test_undersampling_ignores_other_labels_however_many(spark):
    rows = [(i, 0, float(i)) for i in range(2, 1300)] + [(i, 1, float(i % 3 == 0)) for i in range(30)]
    df = spark.createDataFrame(rows, "record_id long, review_id int, label double")
    kept = sp.balance_by_undersampling(df).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in kept} == {0.0: 10, 1.0: 10}
