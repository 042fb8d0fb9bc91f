"""Streaming jobs on small delivered batches, with a stop and a restart in between.

The CSV lines and flight rows here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F

from delaykit.plans import feature_jobs
from delaykit.sources import flight_csv as fc
from delaykit.sources.tables import read_table
from delaykit.streaming import aggregates, batches, ingest, scoring

HEADER = "YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,OP_CARRIER,TAIL_NUM,FL,ORIGIN,DEST,a,b,c,d,e,f,g,h,i,j,k,DISTANCE,"


def _line(day, carrier, arr):
    return f'2018,3,{day},5,"{carrier}","N1",10,"A1","A2",4.00,9,"0900","1100",5,{arr},0.00,"",0.00,120,1.00,800.00,'


def _land(spark, rows, folder):
    spark.createDataFrame(rows, ingest.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart_and_late_headers(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, cp = f"{base}/src", f"{base}/out", f"{base}/cp"
    f1, f2 = "landing/modern/a.csv", "landing/modern/b.csv"
    first = [(f1, 2, _line(1, "C1", "16.00")), (f1, 3, HEADER), (f2, 1, HEADER), (f2, 2, _line(2, "C2", "")),
             (f1, 4, "EOF")]
    second = [(f1, 1, HEADER), (f1, 5, _line(3, "C3", "3.00")), (f2, 3, '2018,3,4,5,"C4"')]
    _land(spark, first, src)
    ingest.start_flight_ingest(spark, src, out, cp, max_files_per_trigger=1, available_now=True).awaitTermination()
    early = {(r.file_name, r.line_no) for r in ingest.ingested_flights(spark, out).collect()}
    assert early == {(f2, 2)}            # a.csv waits for its header
    _land(spark, second, src)
    ingest.start_flight_ingest(spark, src, out, cp, max_files_per_trigger=1, available_now=True).awaitTermination()
    streamed = sorted(map(tuple, ingest.ingested_flights(spark, out).collect()))
    lines = spark.createDataFrame(first + second, ingest.LINE_SCHEMA)
    flights, rejects = fc.parse_modern(lines)
    assert streamed == sorted(map(tuple, flights.collect()))
    assert {(r.file_name, r.line_no) for r in ingest.ingested_rejects(spark, out).collect()} == {(f2, 3)}


def test_traffic_stream_counts_late_rows(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, cp = f"{base}/src", f"{base}/out", f"{base}/cp"
    flights = read_table(spark, tiny, "flight_legs")
    order = F.unix_timestamp("loaded_at")
    cut = flights.approxQuantile("record_id", [0.5], 0.0)[0]
    flights.where(F.col("record_id") <= cut).coalesce(1).write.parquet(src)
    inp = feature_jobs.load_inputs(spark, tiny)

    def run():
        stream = aggregates.flight_stream(spark, src, flights.schema, 1)
        aggregates.start_daily_traffic(spark, stream, inp.carriers, inp.airports, inp.reviews, out, cp,
                                       available_now=True).awaitTermination()

    run()
    flights.where(F.col("record_id") > cut).orderBy(order).coalesce(1).write.mode("append").parquet(src)
    run()
    streamed = sorted(map(tuple, aggregates.daily_traffic_result(spark, out).collect()))
    batch = feature_jobs.daily_origin_traffic(spark, tiny)
    assert streamed == sorted(map(tuple, batch.collect()))


def test_traffic_state_has_no_more_parts_than_cores(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inp, setting = feature_jobs.load_inputs(spark, tiny), "spark.sql.shuffle.partitions"
    inp.flights.write.parquet(f"{base}/src")
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    spark.conf.set(setting, cores + 5)
    try:
        query = aggregates.start_daily_traffic(
            spark, aggregates.flight_stream(spark, f"{base}/src", inp.flights.schema), inp.carriers, inp.airports, inp.reviews,
            f"{base}/out", f"{base}/cp", available_now=True)
        query.awaitTermination()
        assert spark.conf.get(setting) == str(cores + 5)
    finally:
        spark.conf.set(setting, before)
    assert {s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators} == {cores}


def test_scoring_stores_a_day_of_a_batch_as_one_file(spark, tiny):
    out, inp = tempfile.mkdtemp(prefix="run-", dir="/tmp"), feature_jobs.load_inputs(spark, tiny)
    model = SimpleNamespace(transform=lambda rows: rows.withColumn("prediction", F.lit(0.0)))
    means = spark.createDataFrame([], "entity string, entity_id int, mean_delay double")
    # All flights are moved to two days, made up for the test.
    days = {"year": F.lit(2019), "month": F.lit(1), "day_of_month": (F.col("record_id") % 2 + 1).cast("int")}
    scoring.score_batch(inp.flights.withColumns(days).repartition(4), 0, inp, model, means, out)
    stored = spark.read.parquet(f"{out}/rows")
    assert stored.select("month", "day_of_month").distinct().count() == len(stored.inputFiles()) == 2


def test_batch_store_counts_a_replayed_batch_once(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = batches.BatchStore(out)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    schema = rows.schema
    # An attempt that wrote its rows but died before committing is never read.
    lost = store.new_attempt()
    store.write(rows, "t", 0, lost)
    assert store.read(spark, "t", schema).count() == 0
    # The replay writes under a new attempt and commits it.
    attempt = store.new_attempt()
    store.write(rows, "t", 0, attempt)
    store.commit(spark, 0, attempt)
    assert store.committed_attempt(spark, 0) == attempt
    assert sorted(r.k for r in store.read(spark, "t", schema).collect()) == [1, 2]


def test_ingest_batch_replay_is_skipped(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    f = "landing/modern/c.csv"
    batch = spark.createDataFrame([(f, 1, HEADER), (f, 2, _line(5, "C5", "1.00"))], ingest.LINE_SCHEMA)
    ingest.ingest_batch(batch, 0, out)
    ingest.ingest_batch(batch, 0, out)
    assert ingest.ingested_flights(spark, out).count() == 1


def test_new_checkpoint_on_used_output_folder_loses_no_row(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = "landing/modern/a.csv", "landing/modern/b.csv"
    _land(spark, [(a, 1, HEADER), (a, 2, _line(1, "C1", "1.00"))], f"{base}/first")
    _land(spark, [(a, 1, HEADER), (a, 2, _line(1, "C1", "1.00")), (b, 1, HEADER), (b, 2, _line(2, "C2", "2.00"))],
          f"{base}/second")
    for source in ("first", "second", "second"):  # the last run goes on from its checkpoint and finds nothing new
        ingest.start_flight_ingest(spark, f"{base}/{source}", f"{base}/out", f"{base}/{source}-checkpoint",
                                   available_now=True).awaitTermination()
    assert sorted((r.file_name, r.line_no) for r in ingest.ingested_flights(spark, f"{base}/out").collect()) == [(a, 2), (b, 2)]


def test_a_batch_opens_few_commits_however_long_the_stream(spark):
    store = batches.BatchStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "long")
    for batch_id in range(70):
        assert batch_id % 16 or store.committed_attempt(spark, batch_id) is None
        store.commit(spark, batch_id, f"a{batch_id}")
    for batch_id in (0, 30, 31, 32, 62, 63, 64, 69):
        commits = store.commits(spark, batch_id)
        assert sorted(map(tuple, commits.collect())) == sorted(("long", i, f"a{i}") for i in range(batch_id + 1))
        assert store.committed_attempt(spark, batch_id) == f"a{batch_id}"
    assert len(store.commits(spark, 62).inputFiles()) <= batches.SUMMARY_EVERY + 1
    assert store.commits(spark).count() == 70 and store.streams(spark) == 1


def test_headers_are_known_after_many_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "SUMMARY_EVERY", 3)
    out, names = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [f"landing/modern/{x}.csv" for x in "ab"]
    for batch_id in range(8):
        rows = [(name, batch_id + 2, _line(1, "C1", "1.00")) for name in names]
        if batch_id in (0, 4):  # the second file's header is late
            rows.append((names[batch_id // 4], 1, HEADER))
        ingest.ingest_batch(spark.createDataFrame(rows, ingest.LINE_SCHEMA), batch_id, out)
        flights = {(r.file_name, r.line_no) for r in ingest.ingested_flights(spark, out).collect()}
        assert flights == {(name, i + 2) for i in range(batch_id + 1) for name in names[:1 + (batch_id >= 4)]}
