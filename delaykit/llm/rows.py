"""Choosing whole rows of a table by the ids that an operator decided on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaykit.session import new_folder
from delaykit.sources.tables import write_parquet

#: Bits of the filter for ids; its size doesn't depend on the data.
FILTER_BITS = 1 << 24


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps start from stored files, so a lost executor costs only the
    step that was running, and nothing is computed twice.
    """
    return write_parquet(df, new_folder(df.sparkSession, name))


def may_contain(ids: DataFrame, column: Column) -> tuple[DataFrame, Column]:
    """A table to broadcast, and a condition that holds for every ``column`` value in the stored ``ids.doc_id``.

    The table has a bit for each hash and FILTER_BITS / 64 rows at most. The
    condition also holds for a few other values, more as the bits fill up. It
    keeps rows out of a shuffle, and an exact join has to follow.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = (ids.select(F.shiftright(slot, 6).alias("block"), (slot % 64).cast("int").alias("bit")).distinct()
            .groupBy("block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    return F.broadcast(bits), (bits["block"] == F.shiftright(slot, 6)) & (
        F.getbit(bits["bits"], (slot % 64).cast("int")) == 1)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in the stored table ``ids``; few others are shuffled."""
    bits, possible = may_contain(ids, docs["doc_id"])
    return docs.join(bits, possible, "left_semi").join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in the stored table ``kept``, each id once.

    ``docs`` keeps all its columns, whatever their names. A null id counts as
    an id of its own. Where several rows share an id, one of them is returned.
    Only rows that may have to go are shuffled, all others pass where they are.
    """
    kept = kept.select("doc_id").distinct()
    ids = docs.select("doc_id").groupBy("doc_id").count()
    doubtful = store(ids.join(kept, ids["doc_id"].eqNullSafe(kept["doc_id"]), "left_anti").select("doc_id")
                     .unionByName(ids.where("count > 1").select("doc_id")), "doubtful-ids")
    bits, possible = may_contain(doubtful, docs["doc_id"])
    rest = docs.join(bits, possible, "left_semi").join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return docs.join(bits, possible, "left_anti").unionByName(rest.dropDuplicates(["doc_id"]))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
