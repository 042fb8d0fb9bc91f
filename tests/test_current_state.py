"""The table of current flights on a few made-up records."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from delaykit.operators.current_state import CURRENT_COLUMNS, read_current_flights, update_current_flights
from delaykit.sources.tables import read_table

RECORDS = [  # record_id, month, carrier, hour it was loaded, arrival delay
    (1, 3, '"C1"', 10, 5.0), (2, 3, " C1", 12, None),  # corrected later, with the delay withdrawn
    (3, 3, "C2", 9, 7.0), (4, 3, "C2", 9, 8.0),  # loaded at the same time
    (5, 4, "C1", 8, 1.0), (6, 4, "C1", 7, 2.0)]  # the older one arrives last
EXPECTED = {(3, "C1"): (2, None, 2), (3, "C2"): (4, 8.0, 2), (4, "C1"): (5, 1.0, 2)}


@pytest.fixture(scope="module")
def records(spark, tiny):
    schema = read_table(spark, tiny, "flight_legs").schema
    rows = [dict(record_id=i, year=2018, month=month, day_of_month=1, op_carrier=carrier, flight_number=1, origin="AAA",
                 dest="BBB", loaded_at=datetime(2020, 1, 1, hour), arr_delay_new=delay) for i, month, carrier, hour, delay in RECORDS]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def state(df):
    return {(r.month, r.op_carrier): (r.record_id, r.arr_delay_new, r.deliveries) for r in df.collect()}


@pytest.mark.parametrize("batches", [[[1, 2, 3, 4, 5, 6]], [[2, 4, 5], [1, 3, 6]], [[6, 1], [1, 2, 3], [5, 4, 6]]])
def test_any_order_gives_the_same_table(spark, records, tmp_path, batches):
    for ids in batches:
        found = update_current_flights(spark, records.where(F.col("record_id").isin(ids)), str(tmp_path))
    assert found.columns == CURRENT_COLUMNS
    assert state(found) == EXPECTED == state(read_current_flights(spark, str(tmp_path)))


def test_empty_delivery(spark, records, tmp_path):
    assert state(update_current_flights(spark, records.limit(0), str(tmp_path))) == {}
    assert state(update_current_flights(spark, records, str(tmp_path))) == EXPECTED
    assert state(update_current_flights(spark, records.limit(0), str(tmp_path))) == EXPECTED
