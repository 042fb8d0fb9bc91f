"""Delivered CSV files, held as one row per physical line (file_name, line_no, line).

Three jobs read them:

* :func:`compact_folders` merges each folder into one file with one header,
  dropping short junk lines.
* :func:`parse_modern` types the 21-field on-time layout (quoted codes,
  trailing empty field) into flights plus a rejects table.
* :func:`parse_legacy` types the 31-field layout, where the count of filled
  trailing fields tells on time (25), cancelled (26) or delayed (31).

Parsing is built-in column expressions (from_csv, split, try_cast), so it
runs inside the JVM. Header lines are found without shuffling the lines: the
distinct header texts (one per layout in practice) are broadcast after a size
check, and only lines equal to one of them are checked against their own
file's first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaykit.functions.columns import clean_text, disruption_label, no_null

# Lines of at most this many characters are junk (empty, ',,,,', 'EOF', control characters).
SHORT_LINE = 10

# A double-quoted section; removing these leaves only the separating commas.
QUOTED_SECTION = '"[^"]*"'

MODERN_PREFIX = "landing/modern/"
LEGACY_PREFIX = "landing/legacy/"

# Modern layout: output column, field position, type. Codes are cleaned strings.
MODERN_FIELDS = [
    ("year", 0, "int"), ("month", 1, "int"), ("day_of_month", 2, "int"), ("day_of_week", 3, "int"),
    ("op_carrier", 4, "code"), ("origin", 7, "code"), ("dest", 8, "code"),
    ("dep_delay_new", 9, "double"), ("arr_delay_new", 14, "double"), ("cancelled", 15, "double"),
    ("diverted", 17, "double"), ("distance", 20, "double"),
]
MODERN_REQUIRED = ["year", "month", "day_of_month", "day_of_week", "op_carrier", "origin", "dest",
                   "cancelled", "diverted", "distance"]
MODERN_MIN_FIELDS = 21

# Legacy layout: output column and field position.
LEGACY_INT_FIELDS = [("month", 1), ("day", 2), ("day_of_week", 3), ("distance", 17)]
LEGACY_TEXT_FIELDS = [("airline", 4), ("origin_airport", 7), ("destination_airport", 8)]
LEGACY_ARRIVAL_DELAY = 22
# Field count once trailing blanks are dropped -> (arrival delay, status); 31 takes field 22.
LEGACY_STATUS = {25: (0, 0), 26: (9999999, 2), 31: (None, 1)}
CANCELLED_DELAY = 9999999


def folder_of(file_name: str | Column) -> Column:
    """The folder of a file: its path up to (not including) the last '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, line) of each file's first line."""
    return lines.where(F.col("line_no") == 1).select("file_name", "line")


def drop_headers(lines: DataFrame, firsts: DataFrame | None = None,
                 max_header_texts: int = 100_000) -> DataFrame:
    """Lines without each file's first line and without copies of it in the same file.

    ``firsts`` (file_name, line) gives the first lines when they are not all
    among ``lines`` (a stream, for example); by default they are taken from it.
    """
    firsts = file_headers(lines) if firsts is None else firsts
    texts = firsts.select("line").distinct()
    n = texts.limit(max_header_texts + 1).count()
    if n > max_header_texts:
        return lines.join(firsts, ["file_name", "line"], "left_anti")
    texts = F.broadcast(texts)
    plain = lines.join(texts, "line", "left_anti")
    candidates = lines.join(texts, "line", "left_semi")
    kept = candidates.join(firsts, ["file_name", "line"], "left_anti")
    return plain.unionByName(kept)


def data_lines(lines: DataFrame, prefix: str, firsts: DataFrame | None = None) -> DataFrame:
    """Lines of files under ``prefix``, without headers and short junk lines."""
    scoped = lines.where(F.col("file_name").startswith(prefix))
    return drop_headers(scoped, firsts).where(F.length("line") > SHORT_LINE)


def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside double quotes, plus one."""
    bare = F.regexp_replace(line, QUOTED_SECTION, "")
    return F.length(bare) - F.length(F.translate(bare, ",", "")) + 1


def _num(field: Column, kind: str) -> Column:
    return F.trim(F.translate(field, '"', "")).try_cast(kind)


MODERN_FLIGHT_COLUMNS = ["file_name", "line_no", *[n for n, _, _ in MODERN_FIELDS], "label"]


def judge_modern(lines: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Every modern data line, typed and labelled, with ``reason`` NULL when accepted.

    Fields are read with Spark's CSV parser (double quotes honoured); codes
    are then trimmed and stripped of quotes. A line is rejected when it
    has fewer than 21 fields or a required field is blank or not a number.
    Blank delays become NULL. The label is 1.0 when cancelled or the arrival
    delay is missing or above 15 minutes.

    Write this frame once (for example partitioned by ``accepted``) rather
    than filtering it twice: a filter on the parsed fields would be pushed
    below the parse and run the CSV parser once per field it reads.
    """
    width = max(pos for _, pos, _ in MODERN_FIELDS) + 1
    schema = ", ".join(f"f{i} string" for i in range(width))
    src = data_lines(lines, MODERN_PREFIX, firsts).select(
        "file_name", "line_no", field_count(F.col("line")).alias("n_fields"),
        F.from_csv("line", schema, {"mode": "PERMISSIVE"}).alias("f"))
    cols = []
    for name, pos, kind in MODERN_FIELDS:
        field = F.col("f").getField(f"f{pos}")
        if kind == "code":
            value = F.when(clean_text(field) != "", clean_text(field))
        else:
            value = _num(field, kind)
        cols.append(value.alias(name))
    typed = src.select("file_name", "line_no", "n_fields", *cols)
    problem = F.when(F.col("n_fields") < MODERN_MIN_FIELDS,
                     F.concat(F.lit("too_few_fields:"), F.col("n_fields").cast("string")))
    for name in MODERN_REQUIRED:
        problem = problem.when(F.col(name).isNull(), F.lit(f"invalid:{name}"))
    return typed.select(*MODERN_FLIGHT_COLUMNS[:-1],
                        disruption_label("cancelled", "arr_delay_new").alias("label"),
                        problem.alias("reason"))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flights, rejects) from judged lines."""
    flights = judged.where(F.col("reason").isNull()).select(*MODERN_FLIGHT_COLUMNS)
    rejects = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return flights, rejects


def parse_modern(lines: DataFrame, firsts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(flights, rejects) from modern on-time lines (see :func:`judge_modern`)."""
    return split_judged(judge_modern(lines, firsts))


LEGACY_FLIGHT_COLUMNS = ["file_name", "line_no", "month", "day", "day_of_week", "airline", "origin_airport",
                         "destination_airport", "distance", "arrival_delay", "status"]


def judge_legacy(lines: DataFrame, more_ints: list[tuple[str, int]] | None = None) -> DataFrame:
    """Every legacy data line, typed, with its field count and ``accepted``.

    Split on commas (no quoting), trailing empty fields dropped. 25 fields: on
    time (delay 0, status 0); 26: cancelled (delay 9999999, status 2); 31:
    delayed (delay = field 22, status 1). Other counts, or a non-integer in a
    needed field, are not accepted. ``more_ints`` names further integer fields
    to return; they may be NULL.
    """
    src = data_lines(lines, LEGACY_PREFIX).select(
        "file_name", "line_no",
        F.split(F.regexp_replace("line", ",+$", ""), ",").alias("f"))
    n = F.size("f")
    ints = [F.trim(F.get(F.col("f"), pos)).try_cast("int").alias(name) for name, pos in [*LEGACY_INT_FIELDS, *(more_ints or [])]]
    texts = [F.trim(F.get(F.col("f"), pos)).alias(name) for name, pos in LEGACY_TEXT_FIELDS]
    late = F.trim(F.get(F.col("f"), LEGACY_ARRIVAL_DELAY)).try_cast("int")
    typed = src.select(
        "file_name", "line_no", n.alias("n_fields"), *ints, *texts,
        F.when(n == 25, F.lit(0)).when(n == 26, F.lit(CANCELLED_DELAY)).when(n == 31, late)
         .alias("arrival_delay"),
        F.when(n == 25, F.lit(0)).when(n == 26, F.lit(2)).when(n == 31, F.lit(1)).alias("status"))
    bad = ~F.col("n_fields").isin(*LEGACY_STATUS) | F.col("arrival_delay").isNull()
    for name, _ in LEGACY_INT_FIELDS:
        bad = bad | F.col(name).isNull()
    return typed.withColumn("accepted", ~bad)


def parse_legacy(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flights, rejects with field counts) from legacy 31-field lines (see :func:`judge_legacy`)."""
    judged = judge_legacy(lines)
    flights = judged.where("accepted").select(*LEGACY_FLIGHT_COLUMNS)
    rejects = judged.where(~F.col("accepted")).select("file_name", "line_no", "n_fields")
    return flights, rejects


# Delay minutes by cause in a legacy line, and their field positions.
DELAY_CAUSES = [("air_system", 26), ("security", 27), ("airline", 28), ("late_aircraft", 29), ("weather", 30)]


def judge_delay_causes(lines: DataFrame) -> DataFrame:
    """Delayed legacy flights with their minutes per cause: year, month, airline and a <cause>_minutes column each.

    ``accepted`` is false where the year or any cause is blank or not an integer.
    """
    minutes = [(f"{cause}_minutes", pos) for cause, pos in DELAY_CAUSES]
    delayed = judge_legacy(lines, [("year", 0), *minutes]).where("accepted and status = 1")
    known = no_null(["year", *(name for name, _ in minutes)])
    return delayed.select("file_name", "line_no", "year", "month", "airline", *(name for name, _ in minutes),
                          known.alias("accepted"))


def compact_folders(lines: DataFrame) -> DataFrame:
    """Rows of the merged file of each folder: (folder, line, is_header), with the file_name and line_no they had.

    The header is line 1 of the alphabetically first file of the folder; then
    every other line longer than 10 characters, except each file's line 1.
    Header copies inside a file are kept as ordinary lines.
    """
    with_folder = lines.withColumn("folder", folder_of("file_name"))
    first_file = with_folder.groupBy("folder").agg(F.min("file_name").alias("file_name"))
    header = (with_folder.where(F.col("line_no") == 1)
              .join(first_file, ["folder", "file_name"], "left_semi")
              .select("folder", "line", F.lit(True).alias("is_header"), "file_name", "line_no"))
    body = (with_folder.where((F.col("line_no") != 1) & (F.length("line") > SHORT_LINE))
            .select("folder", "line", F.lit(False).alias("is_header"), "file_name", "line_no"))
    return header.unionByName(body)


def write_compacted(compacted: DataFrame, path: str, single_file: bool = False) -> None:
    """One CSV per folder under ``path/folder=<name>/``, its lines in order and the header first.

    The folder name is escaped in the directory name ('/' becomes '%2F');
    reading ``path`` back with Spark restores it as the ``folder`` column.

    A large folder is written by many tasks as parts, which make up its CSV when
    read in the order of their names; only the first has the header. With
    ``single_file`` one task writes each folder as one file.
    """
    order = [F.col("folder"), F.col("is_header").desc(), F.col("file_name"), F.col("line_no")]
    dealt = compacted.repartition("folder") if single_file else compacted.repartitionByRange(*order)
    (dealt.sortWithinPartitions(*order)
     .select("folder", "line")
     .write.mode("errorifexists").partitionBy("folder").text(path))
