"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of cells. Every shard stands on it many times, and a
document belongs to the first shard at or clockwise after the cell that its id
hashes to. No shard takes more than its capacity: what overflows a full shard
goes on clockwise to the next one that has room. So sizes are balanced, and
when a shard is added, most documents stay where they were.

Only the loads of the cells are walked around the ring. Their number depends
on the number of shards, not on the documents. A cell that several shards
share, however many documents it holds, is cut by running sums within the
scan tasks' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaykit.llm.rows import store, text_or_empty
from delaykit.sources.tables import bounded_broadcast, read_table

#: How often each shard stands on the ring, and how many cells the ring has at least for each such place.
PLACES, CELLS_PER_PLACE = 1024, 8
#: Part of the mean size by which a shard may exceed it.
SLACK = 0.002


def _cell(hashed: Column, cells: int) -> Column:
    """The leading bits of a hash, so that a finer ring has the same order."""
    return F.shiftrightunsigned(hashed, 65 - cells.bit_length())


def _ring(spark: SparkSession, shards: int, places: int, cells: int) -> DataFrame:
    """The shard at each occupied cell; places that meet in a cell are settled by hash."""
    at = spark.range(shards * places).select((F.col("id") % shards).cast("int").alias("shard"), "id")
    place = F.xxhash64(F.lit("place"), "shard", (F.col("id") / shards).cast("long"))
    return at.select("shard", place.alias("hash")).groupBy(_cell(F.col("hash"), cells).alias("cell")).agg(
        F.min_by("shard", "hash").alias("shard"))


def _next_shards(ring: DataFrame, cells: int) -> DataFrame:
    """For each cell the first shard of ``ring`` at or clockwise after it."""
    twice = ring.unionByName(ring.withColumn("cell", F.col("cell") + cells))  # the second turn closes the circle
    circle = ring.sparkSession.range(2 * cells).withColumnRenamed("id", "cell").join(twice, "cell", "left")
    clockwise = F.last("shard", ignorenulls=True).over(Window.orderBy(F.desc("cell")))
    return circle.select("cell", clockwise.alias("shard")).where(F.col("cell") < cells)


def _stretches(loads: DataFrame, shards: int, places: int, slack: float, cells: int) -> DataFrame:
    """Which shard takes which stretch (``first`` to ``end``, exclusive) of each cell's load."""
    ring = store(_ring(loads.sparkSession, shards, places, cells), "ring")
    total = loads.agg(F.sum("load")).first()[0] or 0
    capacity = -int(-total * (1 + slack) // shards)
    pending = loads.select("cell", F.lit(0).cast("long").alias("first"), F.col("load").alias("end"))
    placed = None
    while not pending.isEmpty():  # every turn places all or fills a shard
        if placed is None:
            offers = pending.join(_next_shards(ring, cells), "cell").withColumn("used", F.lit(0).cast("long"))
        else:
            used = store(placed.groupBy("shard").agg(F.sum(F.col("cut") - F.col("first")).alias("used")), "shard-loads")
            open_ring = ring.join(used.where(F.col("used") >= capacity), "shard", "left_anti")
            offers = (pending.join(_next_shards(open_ring, cells), "cell").join(used, "shard", "left")
                      .withColumn("used", F.coalesce("used", F.lit(0))))
        length = F.col("end") - F.col("first")
        before = F.sum(length).over(Window.partitionBy("shard").orderBy("cell", "first")) - length
        room = F.greatest(F.lit(0), F.lit(capacity) - F.col("used") - before)
        turn = store(offers.withColumn("cut", F.col("first") + F.least(length, room)), "ring-turn")
        taken = turn.where("cut > first").select("cell", "first", "cut", "shard")
        placed = taken if placed is None else placed.unionByName(taken)
        pending = turn.where("cut < end").select("cell", F.col("cut").alias("first"), "end")
    if placed is None:
        return loads.selectExpr("cell", "0L first", "load end", "0 shard")
    return store(placed.withColumnRenamed("cut", "end"), "ring-stretches")


def _with_running(rows: DataFrame, key: str, value: str, name: str, order: list[str]) -> DataFrame:
    """Rows with the sum of ``value`` over the rows of the same ``key`` before them, however many these are.

    ``task`` splits each key, so no window holds more of it than one scan task's rows.
    """
    sums = rows.groupBy(key, "task").agg(F.sum(value).alias("task_sum"))
    before = F.sum("task_sum").over(Window.partitionBy(key).orderBy("task")) - F.col("task_sum")
    within = F.sum(value).over(Window.partitionBy(key, "task").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)) - F.col(value)
    return (rows.withColumn("within", within).join(sums.select(key, "task", before.alias("before")), [key, "task"])
            .withColumn(name, F.col("before") + F.col("within")).drop("before", "within"))


def shard_documents(docs: DataFrame, shards: int, places: int = PLACES, slack: float = SLACK) -> DataFrame:
    """One row for each document with its shard and its place there.

    A document's size is its text's UTF-8 bytes plus 1. No shard exceeds the
    mean size by more than the part ``slack`` and one document. Less slack
    balances better and moves more documents when ``shards`` changes. Columns:
    doc_id, size, text_crc32, shard, slot (0, 1, 2 and so on in each shard).

    A null text counts as empty. Rows that repeat a doc_id, or have none, meet
    in one cell of the ring and are spread clockwise like others. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    cells = 1 << (shards * places * CELLS_PER_PLACE - 1).bit_length()
    rows = store(docs.select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        _cell(F.xxhash64("doc_id"), cells).alias("cell"), F.spark_partition_id().alias("task")), "sized-texts")
    loads = store(rows.groupBy("cell").agg(F.sum("size").alias("load")), "cell-loads")
    stretches = _stretches(loads, shards, places, slack, cells)
    cut_cells = store(stretches.groupBy("cell").count().where("count > 1").select("cell"), "cut-cells")
    # The ring's cells bound all three tables, and they are broadcast only while they are few.
    whole = bounded_broadcast(stretches.join(cut_cells, "cell", "left_anti").select("cell", "shard"), known_rows=cells)
    parts = bounded_broadcast(stretches.join(cut_cells, "cell", "left_semi"), known_rows=cells)
    in_cut = _with_running(rows.join(bounded_broadcast(cut_cells, known_rows=cells), "cell", "left_semi"),
                           "cell", "size", "start", ["doc_id", "size", "text_crc32"])
    columns = ["doc_id", "size", "text_crc32", "task", "shard"]
    placed = store(rows.join(whole, "cell").select(*columns).unionByName(
        in_cut.join(parts, "cell").where("start >= first and start < end").select(*columns)), "sharded-texts")
    numbered = _with_running(placed.withColumn("one", F.lit(1).cast("long")), "shard", "one", "slot",
                             ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Balanced shards of the whole ``documents`` table.

    ``law`` names what holds: sizes in bytes are near equal. ``grown_shard`` is
    null, since documents may also move between old shards when one is added.
    """
    found = shard_documents(read_table(spark, data_dir, "documents"), shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
