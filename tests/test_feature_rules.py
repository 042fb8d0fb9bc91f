"""Feature rules on three made-up flights whose features are worked out by hand."""

from __future__ import annotations

import math

import pytest

from delaykit.plans import feature_jobs as fj
from delaykit.sources.tables import read_table

FLIGHTS = [  # record_id, year, arrival delay, departure delay, cancelled
    (1, 2018, 16.0, 10.0, 0.0), (2, 2018, 15.0, 20.0, 0.0), (3, 2019, None, None, 1.0)]


@pytest.fixture(scope="module")
def data_dir(spark, tiny, tmp_path_factory):
    """One carrier with two review rows, two airports and the flights above, all on the fifth of March."""
    folder = str(tmp_path_factory.mktemp("flights"))
    rows = {
        "carriers": [dict(carrier_id=0, iata_code="C1", carrier_name="One")],
        "airports": [dict(airport_id=i, iata_code=c, airport_name=c) for i, c in ((1, "AAA"), (2, "BBB"))],
        "carrier_reviews": [dict(review_id=i, iata_code="C1", carrier_name="One", rating_text="4 of 5 bubbles",
                                 review_count_text="9.700") for i in (7, 8)],
        "flight_legs": [dict(record_id=i, year=year, month=3, day_of_month=5, day_of_week=1, op_carrier=' "C1"',
                             origin="AAA", dest="BBB", arr_delay_new=arr, dep_delay_new=dep, cancelled=cancelled,
                             diverted=0.0, distance=100.0) for i, year, arr, dep, cancelled in FLIGHTS]}
    for name, table in rows.items():
        schema = read_table(spark, tiny, name).schema
        (spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in table], schema)
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


def test_training_features_by_hand(spark, data_dir):
    found = {(r.record_id, r.review_id): r for r in fj.build_training_features(spark, data_dir).collect()}
    assert set(found) == {(1, 7), (1, 8), (2, 7), (2, 8)}  # a row for each review of the carrier
    assert {k[0]: r.label for k, r in found.items()} == {1: 1.0, 2: 0.0}  # 15 minutes are still on time
    for r in found.values():
        assert r.date_origin_id == "5-3-2018/1-AAA"
        assert (r.airline_rating, r.num_of_airline_reviews) == (0.8, 9700)
        assert r.airline_mean_delay == pytest.approx(math.log(15) / math.log(15.5))
        assert r.origin_avg_dep_delay == pytest.approx(1.0)  # the mean is 15 minutes


def test_scoring_uses_stored_means(spark, data_dir, tmp_path):
    means = spark.createDataFrame([("carrier", 0, 225.0), ("origin", 1, 225.0)], "entity string, entity_id int, mean_delay double")
    means.coalesce(1).write.option("header", "true").csv(f"{tmp_path}/means/version=000000000000001-test")
    for build in (fj.build_scoring_features, fj.build_scoring_features_with_fallback):
        found = build(spark, data_dir, f"{tmp_path}/means").collect()
        assert {(r.record_id, r.label) for r in found} == {(3, 1.0)}
        assert {round(x, 9) for r in found for x in (r.airline_mean_delay, r.origin_avg_dep_delay)} == {0.5}
