"""Plan checks: the feature plans stay in the JVM, prune and push down, and never
shuffle flight rows for the reference-list lookups."""

from __future__ import annotations

from delaykit.operators import features as ft
from delaykit.plans import feature_jobs as fj
from delaykit.sources import flight_csv as fc
from delaykit.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepared_rows_plan(spark, sf001):
    inp = fj.load_inputs(spark, sf001)
    counts = ft.daily_origin_counts(fj.prepared_rows(inp))
    plan = plan_text(counts)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "SinglePartition"):
        assert banned not in plan
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan
    assert "IsNotNull(distance)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "flight_legs" in line][0]
    for unused in ("tail_num", "wheels_off", "taxi_in", "source_file", "loaded_at"):
        assert unused not in scan


def test_feature_table_plan_broadcasts_aggregates(spark, sf001):
    inp = fj.load_inputs(spark, sf001)
    tables = fj.build_feature_tables(spark, sf001)
    carrier_means, origin_means = fj.split_means(tables.means)
    features = ft.attach_features(fj.training_rows(fj.prepared_rows(inp)), tables.daily_counts,
                                  carrier_means, origin_means)
    plan = plan_text(features)
    assert plan.count("BroadcastHashJoin") == 7
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_csv_parse_stays_in_jvm(spark, sf001):
    flights, rejects = fc.parse_modern(read_table(spark, sf001, "flight_csv_lines"))
    for df in (flights, rejects):
        plan = plan_text(df)
        assert "Python" not in plan and "CartesianProduct" not in plan
