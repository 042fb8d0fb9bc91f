"""Feature jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_results import check_against_sql
from delaykit.plans import feature_jobs as fj
from delaykit.plans import feature_sql as sql


@pytest.fixture(scope="module", params=["sf001", "odd"])
def built(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, fj.build_feature_tables(spark, data_dir)


def test_training_features(built):
    data_dir, t = built
    check_against_sql(t.training, data_dir, sql.TRAINING_FEATURES_SQL)


def test_scoring_features(built):
    data_dir, t = built
    check_against_sql(t.scoring, data_dir, sql.SCORING_FEATURES_SQL)


def test_feature_key_is_unique(built):
    _, t = built
    assert t.training.groupBy("record_id", "review_id").count().where("count > 1").count() == 0


def test_fallback_keeps_rows(spark, built):
    data_dir, _ = built
    check_against_sql(fj.build_scoring_features_with_fallback(spark, data_dir), data_dir,
                      sql.SCORING_FEATURES_WITH_FALLBACK_SQL)


def test_daily_traffic(spark, built):
    data_dir, _ = built
    check_against_sql(fj.daily_origin_traffic(spark, data_dir), data_dir, sql.DAILY_ORIGIN_TRAFFIC_SQL)


def test_means(spark, built):
    data_dir, _ = built
    check_against_sql(fj.carrier_mean_delay(spark, data_dir), data_dir, sql.CARRIER_MEAN_DELAY_SQL)
    check_against_sql(fj.origin_mean_delay(spark, data_dir), data_dir, sql.ORIGIN_MEAN_DELAY_SQL)


def test_labels_rejects_audit(spark, built):
    data_dir, _ = built
    check_against_sql(fj.flight_labels(spark, data_dir), data_dir, sql.FLIGHT_LABELS_SQL)
    check_against_sql(fj.flight_rejects(spark, data_dir), data_dir, sql.FLIGHT_REJECTS_SQL)
    check_against_sql(fj.code_mapping_audit(spark, data_dir), data_dir, sql.CODE_MAPPING_AUDIT_SQL)


def test_materialized_means_reused_and_refreshed(spark, tmp_path, built):
    data_dir, _ = built
    path = str(tmp_path / "means")
    first = fj.materialized_delay_means(spark, data_dir, path)
    check_against_sql(first, data_dir, sql.MATERIALIZED_DELAY_MEANS_SQL)
    # A second call reuses the stored file, even when it is told nothing changed.
    again = fj.materialized_delay_means(spark, data_dir, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    # Stored means win over the flights until a refresh is asked for: store doctored means.
    doctored = first.withColumn("mean_delay", F.lit(99.0))
    doctored.coalesce(1).write.option("header", "true").csv(path + "_x/version=000000000000001-test")
    kept = fj.materialized_delay_means(spark, data_dir, path + "_x")
    assert {r.mean_delay for r in kept.collect()} == {99.0}
    refreshed = fj.materialized_delay_means(spark, data_dir, path + "_x", refresh=True)
    check_against_sql(refreshed, data_dir, sql.MATERIALIZED_DELAY_MEANS_SQL)
    # The refresh added a version; the doctored one is still stored.
    versions = spark.read.option("header", "true").csv(path + "_x").select("version").distinct().count()
    assert versions == 2


def test_views_and_feature_sets(spark, built):
    data_dir, t = built
    names = fj.register_views(spark, fj.load_inputs(spark, data_dir), t)
    assert "training_features" in names
    n = spark.sql("SELECT count(*) FROM training_features t JOIN carrier_dim c USING (carrier_id)").first()[0]
    assert n == t.training.count()
    from delaykit.functions.columns import feature_set
    assert feature_set("classification")[:3] == ["month", "day_of_month", "day_of_week"]
    assert "diverted" not in feature_set("pre_flight") and "arr_delay_new" not in feature_set("pre_flight")
    with pytest.raises(ValueError):
        feature_set("everything")
