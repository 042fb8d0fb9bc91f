"""Leak-free means, route quantiles, delay shifts and the route network against plain computations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sql_results import check_against_sql
from delaykit.operators import delay_history as dh
from delaykit.operators import features as ft
from delaykit.operators.route_network import network_rank
from delaykit.plans import history_jobs as hj
from delaykit.plans import history_sql
from delaykit.plans.feature_jobs import load_inputs, prepared_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leak_free_means(spark, request, which):
    d = request.getfixturevalue(which)
    check_against_sql(hj.point_in_time_delay_means(spark, d), d, history_sql.POINT_IN_TIME_DELAY_MEANS_SQL)
    check_against_sql(hj.cross_fitted_delay_means(spark, d), d, history_sql.CROSS_FITTED_DELAY_MEANS_SQL)


def test_later_delays_change_no_earlier_mean(spark):
    rows = [(0, 1, "A", 2018, 1, 1, 10.0), (1, 1, "A", 2018, 1, 1, 20.0), (2, 1, "A", 2018, 1, 9, None),
            (3, 1, "A", 2018, 2, 1, 60.0), (4, 1, "A", 2019, 1, 1, 0.0)]
    schema = "record_id int, carrier_id int, origin_code string, year int, month int, day_of_month int, arr_delay double"

    def means(values):
        df = spark.createDataFrame(values, schema).selectExpr("*", "1 origin_id", "arr_delay dep_delay")
        return {r.record_id: r.prior_arr_delay for r in dh.attach_earlier_means(df, ft.grain_totals(df)).collect()}

    assert means(rows) == {0: None, 1: None, 2: 15.0, 3: 15.0, 4: 30.0}
    changed = means([*rows[:3], (*rows[3][:-1], 999.0), rows[4]])
    assert {i: changed[i] for i in range(4)} == {0: None, 1: None, 2: 15.0, 3: 15.0} and changed[4] == 343.0


def test_quantiles_from_any_months_stay_within_the_bound(spark, sf001, tmp_path):
    store = f"{tmp_path}/store"
    rng = np.random.default_rng(4)
    rows = [(2018, int(m), 1, int(rng.integers(2, 4)), float(x)) for m, x in
            zip(rng.integers(1, 7, 9000), np.round(rng.exponential(20, 9000) * rng.integers(0, 2, 9000)))]
    flights = spark.createDataFrame(rows, "year int, month int, origin_id int, dest_id int, arr_delay_new double")
    for month in (4, 1, 6, 2, 3, 5):  # in any order
        hj.add_route_summaries(flights.where(F.col("month") == month), store)
    sizes = spark.read.parquet(store).select(F.max(F.size("values"))).first()[0]
    assert sizes <= 1 / dh.QUANTILE_STEP + 2
    for months in (None, [(2018, 2), (2018, 5)]):
        for r in hj.stored_route_quantiles(spark, store, months).collect():
            x = np.array([v for y, m, _, dest, v in rows if dest == r.dest_id and (months is None or (y, m) in months)])
            assert r.n_values == len(x) and r.p50 <= r.p90 <= r.p99
            for name, q in hj.QUANTILES.items():
                assert r[name] in x and (x < r[name]).mean() <= q + 0.01 and (x <= r[name]).mean() >= q - 0.01
    found = hj.delay_quantiles_by_route(spark, sf001).agg(F.sum("n_values")).first()[0]
    assert found == hj.route_flights(load_inputs(spark, sf001)).where("arr_delay_new is not null").count()


def power_iteration(pairs, damping):
    ids = sorted({i for p in pairs for i in p[:2]})
    flow = np.zeros((len(ids), len(ids)))
    for a, b, n in pairs:
        flow[ids.index(b), ids.index(a)] += n
    leaving = flow.sum(axis=0)
    step = np.where(leaving > 0, flow / np.maximum(leaving, 1), 1 / len(ids))
    rank = np.full(len(ids), 1 / len(ids))
    for _ in range(500):
        rank = (1 - damping) / len(ids) + damping * step @ rank
    return dict(zip(ids, rank))


def test_network_rank_equals_power_iteration(spark, tmp_path):
    rng = np.random.default_rng(0)
    pairs = [(int(a), int(b), int(n)) for a, b, n in rng.integers(1, 9, (25, 3))] + [(1, 20, 4), (2, 21, 1), (3, 3, 5)]
    routes = spark.createDataFrame(pairs, "origin_id int, dest_id int, n long").groupBy("origin_id", "dest_id").agg(F.sum("n").alias("n"))
    rows = {r.airport_id: r for r in network_rank(routes, f"{tmp_path}/a", 0.85).collect()}
    expected = power_iteration(pairs, 0.85)
    assert {i: r.network_rank for i, r in rows.items()} == pytest.approx(expected, abs=1e-10)
    assert sum(r.departures for r in rows.values()) == sum(r.arrivals for r in rows.values()) == sum(n for _, _, n in pairs)
    assert rows[20].departures == 0
    assert network_rank(routes.limit(0), f"{tmp_path}/b").count() == 0


def cut_costs(n, excess, squares):
    """The cost of every possible cut, by trying them all."""
    penalty = 2 * squares / (n.sum() - len(n)) * np.log(n.sum())
    for k in range(len(n)):
        for inner in itertools.combinations(range(1, len(n)), k):
            bounds = [0, *inner, len(n)]
            runs = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
            yield penalty * len(runs) + sum((n[r] * (excess[r] - np.average(excess[r], weights=n[r])) ** 2).sum() for r in runs), bounds[:-1]


def test_runs_are_the_best_of_all_cuts():
    rng = np.random.default_rng(1)
    for trial in range(40):
        n = rng.integers(1, 30, 9)
        excess = np.repeat(rng.normal(0, 3, 3), 3) + rng.normal(0, 0.5, 9)
        squares = float(rng.uniform(1, 9) * n.sum())
        assert dh.best_runs(n, excess, squares) == min(cut_costs(n, excess, squares))[1]
    assert dh.best_runs(np.full(6, 5), np.full(6, 0.1), 0.0) == [0]
    assert dh.best_runs(np.ones(4), np.arange(4.0), 0.0) == [0]


def test_planted_shifts_are_found_and_flat_series_give_none(spark, sf001):
    rng = np.random.default_rng(2)
    rows = [(c, 2017 + m // 12, m % 12 + 1, float(20 + 9 * (m % 5) + rng.normal(0, 4) + (12 if c == 1 and m >= 17 else 0)))
            for c in range(40) for m in range(30) for _ in range(40)]
    flights = spark.createDataFrame(rows, "carrier_id int, year int, month int, arr_delay double")
    found = {}
    for r in dh.delay_shifts(dh.monthly_excess(flights)).collect():
        found.setdefault(r.carrier_id, []).append((r.from_year, r.from_month, r.n_values))
    assert sorted(found.pop(1)) == [(2017, 1, 680), (2018, 6, 520)]
    assert sum(len(runs) == 1 for runs in found.values()) >= 37
    total = hj.delay_shift_detection(spark, sf001).agg(F.sum("n_values")).first()[0]
    assert total == prepared_rows(load_inputs(spark, sf001)).where("arr_delay is not null").count()
