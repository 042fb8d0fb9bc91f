"""Reference lists, CSV ingest, compaction and CSV exports.

The ingest jobs are compared with small, plain-Python parsers that follow the
same rules line by line (standard CSV quoting from the csv module).
"""

from __future__ import annotations

import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from sql_results import check_against_sql, duck
from delaykit.plans import file_jobs as fjobs
from delaykit.plans import file_sql
from delaykit.plans import models as md
from delaykit.sources import flight_csv as fc

INT_RE = re.compile(r"^[+-]?\d+$")
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _int(s):
    s = s.strip()
    return int(s) if INT_RE.match(s) else None


def _num(s):
    s = s.replace('"', "").strip()
    return float(s) if NUM_RE.match(s) else None


def _code(s):
    v = s.strip().replace('"', "").replace("'", "")
    return v if v != "" else None


def _kept_lines(rows, prefix):
    first = {f: line for f, no, line in rows if no == 1}
    for f, no, line in rows:
        if f.startswith(prefix) and line != first.get(f) and len(line) > 10:
            yield f, no, line


def modern_by_hand(rows):
    out = {}
    for f, no, line in _kept_lines(rows, fc.MODERN_PREFIX):
        fields = next(csv.reader([line]))
        if len(fields) < 21:
            continue
        year, month, dom, dow = (_int(fields[i].replace('"', "")) for i in range(4))
        carrier, origin, dest = _code(fields[4]), _code(fields[7]), _code(fields[8])
        dep, arr = _num(fields[9]), _num(fields[14])
        canc, div, dist = _num(fields[15]), _num(fields[17]), _num(fields[20])
        if None in (year, month, dom, dow, carrier, origin, dest, canc, div, dist):
            continue
        label = 1.0 if canc == 1 or arr is None or arr > 15 else 0.0
        out[(f, no)] = (year, month, dom, dow, carrier, origin, dest, dep, arr, canc, div, dist, label)
    return out


def legacy_by_hand(rows):
    out = {}
    for f, no, line in _kept_lines(rows, fc.LEGACY_PREFIX):
        fields = re.sub(",+$", "", line).split(",")
        n = len(fields)
        if n not in (25, 26, 31):
            continue
        ints = [_int(fields[i]) for i in (1, 2, 3, 17)]
        delay = {25: 0, 26: 9999999}.get(n, _int(fields[22]) if n == 31 else None)
        if None in ints or delay is None:
            continue
        status = {25: 0, 26: 2, 31: 1}[n]
        out[(f, no)] = (ints[0], ints[1], ints[2], fields[4].strip(), fields[7].strip(), fields[8].strip(),
                        ints[3], delay, status)
    return out


def _lines(data_dir):
    return [tuple(r) for r in duck(data_dir).execute(
        "SELECT file_name, line_no, line FROM flight_csv_lines").fetchall()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reference_lists(spark, request, which):
    d = request.getfixturevalue(which)
    check_against_sql(fjobs.carrier_dimension(spark, d), d, file_sql.CARRIER_DIMENSION_SQL)
    check_against_sql(fjobs.airport_dimension(spark, d), d, file_sql.AIRPORT_DIMENSION_SQL)
    check_against_sql(fjobs.reviews_scan(spark, d), d, file_sql.REVIEWS_SCAN_SQL)
    check_against_sql(fjobs.carrier_review_export(spark, d), d, file_sql.CARRIER_REVIEW_EXPORT_SQL)
    check_against_sql(fjobs.review_code_conflicts(spark, d), d, file_sql.REVIEW_CODE_CONFLICTS_SQL)


def test_review_text_edge_cases(spark):
    # Made-up review rows covering the odd texts.
    rows = [(1, " C1 ", "Foo, Ltd", "3.5 of 5 bubbles", "9.700"),
            (2, "C1", "'Bar'", "-1 of 5 bubbles", "1,234 reviews"),
            (3, "C2", "Baz", None, ""),
            (4, "C2", "Qux", "no rating", None)]
    df = spark.createDataFrame(rows, "review_id int, iata_code string, carrier_name string, "
                                     "rating_text string, review_count_text string")
    from delaykit.sources.dimensions import reviews_scan
    got = {r.review_id: (r.iata_code, r.carrier_name, r.rating, r.num_of_reviews)
           for r in reviews_scan(df).collect()}
    assert got == {1: ("C1", "Foo, Ltd", 0.7, 9700), 2: ("C1", "Bar", -0.2, 1234),
                   3: ("C2", "Baz", None, 0), 4: ("C2", "Qux", None, 0)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_modern_ingest_matches_hand_parser(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r[0], r[1]): tuple(r[2:]) for r in fjobs.flight_csv_ingest(spark, d).collect()}
    assert got == modern_by_hand(_lines(d))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_legacy_ingest_matches_hand_parser(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r[0], r[1]): tuple(r[2:]) for r in fjobs.legacy_flight_ingest(spark, d).collect()}
    assert got == legacy_by_hand(_lines(d))


def test_ingest_edge_lines(spark):
    # The lines below are made up for the test, with deliberately broken ones.
    header = "YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,OP_CARRIER,TAIL_NUM,FL,ORIGIN,DEST,a,b,c,d,e,f,g,h,i,j,k,DISTANCE,"
    good = '2018,3,9,5,"C1","N1",10,"A1","A2",4.00,9,"0900","1100",5,,0.00,"",0.00,120,1.00,800.00,'
    quoted_comma = '2018,3,9,5,"C,1","N1",10,"A1","A2",4.00,9,"0900","1100",5,16.00,0.00,"",0.00,120,1.00,800.00,'
    truncated = '2018,3,9,5,"C1","N1",10,"A1'
    bad_distance = '2018,3,9,5,"C1","N1",10,"A1","A2",4.00,9,"0900","1100",5,3.00,0.00,"",0.00,120,1.00,N/A,'
    rows = [("landing/modern/x.csv", 1, header), ("landing/modern/x.csv", 2, good),
            ("landing/modern/x.csv", 3, ",,,,"), ("landing/modern/x.csv", 4, header),
            ("landing/modern/x.csv", 5, quoted_comma), ("landing/modern/x.csv", 6, truncated),
            ("landing/modern/x.csv", 7, bad_distance), ("landing/modern/x.csv", 8, "EOF")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    flights, rejects = fc.parse_modern(lines)
    got = {r.line_no: (r.op_carrier, r.arr_delay_new, r.label) for r in flights.collect()}
    assert got == {2: ("C1", None, 1.0), 5: ("C,1", 16.0, 1.0)}
    assert {r.line_no for r in rejects.collect()} == {6, 7}


def test_legacy_status_by_field_count(spark):
    # A made-up legacy line, varied in its trailing fields.
    base = ["2019", "3", "12", "2", "L6", "4414", "N203N", "ZTC", "BBT", "0845", "0838", "-7", "28", "0906",
            "124", "123", "94", "575", "1040", "6", "1049", "1041", "-8", "0", "0"]
    on_time = ",".join(base) + ",,,,,,"
    cancelled = ",".join(base) + ",B,,,,,"
    delayed = ",".join(base[:22] + ["42"] + base[23:]) + ",,3,0,39,0,0"
    odd = ",".join(base) + ",B,1,,,,"
    rows = [("landing/legacy/y.csv", 1, "YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,..."),
            ("landing/legacy/y.csv", 2, on_time), ("landing/legacy/y.csv", 3, cancelled),
            ("landing/legacy/y.csv", 4, delayed), ("landing/legacy/y.csv", 5, odd)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    flights, rejects = fc.parse_legacy(lines)
    got = {r.line_no: (r.arrival_delay, r.status, r.distance) for r in flights.collect()}
    assert got == {2: (0, 0, 575), 3: (9999999, 2, 575), 4: (42, 1, 575)}
    assert [(r.line_no, r.n_fields) for r in rejects.collect()] == [(5, 27)]


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compaction(spark, request, tmp_path, which, single_file):
    d = request.getfixturevalue(which)
    out = str(tmp_path / "compacted")
    rows = fjobs.csv_compact(spark, d, out, single_file)
    check_against_sql(rows, d, file_sql.CSV_COMPACT_SQL)
    expected = {r.folder: r.line for r in rows.where("is_header").collect()}
    for folder, header in expected.items():
        part_dir = os.path.join(out, "folder=" + folder.replace("/", "%2F"))
        parts = sorted(p for p in os.listdir(part_dir) if p.startswith("part-"))
        assert len(parts) == 1 or not single_file
        with open(os.path.join(part_dir, parts[0]), encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == header
    back = spark.read.text(out)
    assert back.count() == rows.count()
    assert {r.folder for r in back.select("folder").distinct().collect()} == set(expected)


def test_feature_csv_round_trip(spark, sf001, tmp_path):
    tables = md.build_feature_tables(spark, sf001)
    path = str(tmp_path / "features_csv")
    back = fjobs.export_feature_table(tables.training, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tables.training.collect()))
    with pytest.raises(Exception):
        fjobs.export_feature_table(tables.training, path)
    one = fjobs.export_feature_table(tables.training, str(tmp_path / "one"), single_file=True)
    assert one.count() == tables.training.count()
    assert len([p for p in os.listdir(tmp_path / "one") if p.startswith("part-")]) == 1


def test_reduced_dataset_round_trip(spark, sf001, tmp_path):
    tables = md.build_feature_tables(spark, sf001)
    path = str(tmp_path / "reduced")
    written = fjobs.write_reduced_dataset(fjobs.reduced_dataset(tables.training), path)
    back = fjobs.read_reduced_dataset(spark, path)
    assert [t.simpleString() for t in (f.dataType for f in back.schema.fields)] == ["double"] * 8
    assert back.columns == fjobs.REDUCED_COLUMNS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, written.collect()), key=str)
    assert back.where(F.col("arr_delay").isNull()).count() == \
        md.complete_rows(tables.training).where(F.col("arr_delay").isNull()).count()


def test_ingest_without_any_acceptable_line_is_empty(spark, tmp_path):
    spark.createDataFrame([("landing/other/a.csv", 1, "x")], "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "flight_csv_lines.parquet"))
    assert fjobs.flight_csv_ingest(spark, str(tmp_path)).count() == 0
    assert fjobs.legacy_flight_ingest(spark, str(tmp_path)).count() == 0
