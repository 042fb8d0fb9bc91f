"""Table helpers: size-checked broadcast, spreading small inputs, the work folder."""

from __future__ import annotations

from delaykit.session import new_folder, work_root
from delaykit.sources.tables import bounded_broadcast, read_csv, spread, write_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        within = big.join(bounded_broadcast(small, max_rows=10), "k")
        beyond = big.join(bounded_broadcast(small, max_rows=9), "k")
        known = big.join(bounded_broadcast(small, max_rows=100, known_rows=5), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert "BroadcastHashJoin" in _plan(known)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_when_short_of_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 100, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(many) is many


def test_work_folders_are_fresh(spark):
    root = work_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_texts_survive_a_csv_round_trip(spark, tmp_path):
    rows = [(1, 'one\ntwo, "three" \\'), (2, "\\"), (3, " 'x' "), (4, None), (5, 'a""b\\"\n\nc'), (6, '"')]  # names made up for the test
    names = spark.createDataFrame(rows, "id int, name string")
    write_csv(names, f"{tmp_path}/names")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/names", "id int, name string").collect())) == rows
