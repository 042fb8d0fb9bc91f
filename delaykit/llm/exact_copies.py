"""Exact duplicates by a tree merge of sorted digest runs.

Every scan task turns its documents into runs: sorted lists of digests, each
with the ids that carry it. The runs then meet in rounds. In each round
``fan_in`` neighbouring runs merge into one, and a digest that occurs in
several of them keeps one row with the winning id and the summed count. The
last round leaves one row for each digest of the corpus. The winners then
travel down the same tree to the documents.

A digest that a third of the corpus shares therefore has at most ``fan_in``
rows to merge in any group of any round, on the way up as on the way down.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.rows import keep_rows, store, text_or_empty
from delaykit.sources.tables import read_table

#: Rows of a scan task that one run takes in; it bounds the ids kept in one row.
RUN_ROWS_LOG2 = 12
FAN_IN_LOG2 = 4


def _digest_runs(docs: DataFrame) -> DataFrame:
    """One row for each run and digest: its documents, the winner and the count."""
    text = F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    at = F.monotonically_increasing_id()  # the task in the upper 31 bits, the row below
    rows = docs.select(F.sha2(text, 256).alias("digest"), F.struct(F.col("doc_id"), at.alias("at")).alias("doc"))
    task, row = F.shiftright("doc.at", 33), F.col("doc.at").bitwiseAND((1 << 33) - 1)
    return (rows.groupBy(task.alias("run"), F.shiftright(row, RUN_ROWS_LOG2).alias("part"), "digest")
            .agg(F.collect_list("doc").alias("docs"), F.max("doc").alias("winner"), F.count("*").alias("copies"))
            .sortWithinPartitions("run", "digest"))


def copy_groups(docs: DataFrame, fan_in_log2: int = FAN_IN_LOG2) -> DataFrame:
    """One row for each document, with the group of equal texts it belongs to.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty. Digests are SHA-256, so equal digests mean equal
    texts. The largest doc_id of a group stays. Columns: doc_id, keep_id,
    group_size, kept, text_sha256 (of the lower-cased text).

    Rows that repeat a doc_id are separate members of their group, and one of
    them is marked kept. A null doc_id loses against any other. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    levels = [store(_digest_runs(docs), "digest-runs")]
    last_run = levels[0].agg(F.max("run")).first()[0] or 0
    merge = (F.max("winner").alias("winner"), F.sum("copies").alias("copies"))
    levels.append(store(levels[0].groupBy("run", "digest").agg(*merge), "merged-runs"))
    while last_run > 0:
        up = levels[-1].withColumn("run", F.shiftright("run", fan_in_log2))
        levels.append(store(up.groupBy("run", "digest").agg(*merge), "merged-runs"))
        last_run >>= fan_in_log2

    winners = levels[-1]
    for level in levels[-2:0:-1]:
        below = level.select("run", "digest", F.shiftright("run", fan_in_log2).alias("up"))
        above = winners.withColumnRenamed("run", "up")
        winners = below.join(above, ["up", "digest"]).select("run", "digest", "winner", "copies")
    members = levels[0].select("run", "digest", "docs").join(winners, ["run", "digest"])
    doc = F.col("doc")
    return (members.select("digest", "winner", "copies", F.explode("docs").alias("doc"))
            .select(doc["doc_id"].alias("doc_id"), F.col("winner.doc_id").alias("keep_id"),
                    F.col("copies").alias("group_size"), (doc["at"] == F.col("winner.at")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without exact copies: of equal texts the largest doc_id stays."""
    groups = copy_groups(docs)
    return keep_rows(docs, store(groups.where("kept").select("doc_id"), "distinct-texts"))


def document_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table."""
    return copy_groups(read_table(spark, data_dir, "documents"))
