"""Mixing sources to target weights by hierarchical budgets.

Documents hang in a tree of domain, language and source. A token budget at the
root is split by weight at every node. A node that holds less than its share
passes the shortage to its siblings, and only what they cannot take either goes
up to the siblings of its parent. Each leaf then fills its budget from the
start of a seeded order of its documents, over as many epochs as it takes.

The order of a leaf is by a hash. Its tokens are summed by hash range first,
so the place where the budget ends is found without sorting a leaf as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaykit.llm.rows import keep_rows, store, text_or_empty
from delaykit.sources.tables import bounded_broadcast, read_table

LEVELS = ("domain", "lang", "source")
#: Target share of each node among its siblings, by its path; others weigh 1.
WEIGHTS = {("prose",): 3.0, ("tables",): 1.0, ("prose", "en"): 2.0, ("tables", "en"): 2.0}
#: Tokens to select, as a share of those there are, and how often a document may be used.
BUDGET_SHARE, EPOCHS = 0.9, 2
SEED = 17
#: Hash ranges that a leaf's order is summed by.
RANGE_BITS = 12


def with_leaf(docs: DataFrame) -> DataFrame:
    """doc_id, the path of each document in the tree, and its size in tokens of four bytes.

    Texts that are mostly cells between bars are tables, others are prose. A
    missing language or source is a node of its own, named unknown.
    """
    text = text_or_empty()
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return docs.select(
        "doc_id", F.when(bars * 50 > F.length(text), "tables").otherwise("prose").alias("domain"),
        *(F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in LEVELS[1:]),
        F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4)).cast("long").alias("tokens"))


def _weight(levels: tuple[str, ...], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of the node at the end of a path of columns."""
    own = {path: w for path, w in weights.items() if len(path) == len(levels)}
    found = F.lit(1.0)
    for path, weight in own.items():
        same = F.lit(True)
        for column, name in zip(levels, path):
            same = same & (F.col(column) == name)
        found = F.when(same, float(weight)).otherwise(found)
    return found


def _share_out(nodes: DataFrame, parent: tuple[str, ...]) -> DataFrame:
    """Split each parent's budget over its children by weight, none above its capacity.

    With children in order of capacity for their weight, the first ones are
    full and the others share the rest by weight. The share for one unit of
    weight, if all children before were full, is highest where that is true.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"))
    full = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("share", (F.col("budget") - full) / open_weight)
            .withColumn("share", F.max("share").over(siblings))
            .withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("share") * F.col("weight"))).drop("share"))


def leaf_budgets(leaves: DataFrame, total: float, epochs: int, weights: dict[tuple[str, ...], float]) -> DataFrame:
    """Tokens to take from each leaf, given the tokens it has: columns of LEVELS, tokens and budget."""
    level = None
    for depth in range(1, len(LEVELS) + 1):
        own, parent = LEVELS[:depth], LEVELS[:depth - 1]
        nodes = (leaves.groupBy(*own).agg((F.sum("tokens") * epochs).alias("capacity"))
                 .withColumn("weight", _weight(own, weights)))
        nodes = nodes.join(level, list(parent)) if parent else nodes.withColumn("budget", F.lit(float(total)))
        level = _share_out(nodes, parent).select(*own, "budget")
    return leaves.join(level, list(LEVELS))


def mix(docs: DataFrame, budget_share: float = BUDGET_SHARE, epochs: int = EPOCHS,
        weights: dict[tuple[str, ...], float] | None = None, seed: int = SEED) -> DataFrame:
    """How often each document is used in a mixture of ``budget_share`` of all tokens.

    One row for each document: doc_id, domain, lang, source, tokens and uses,
    which is 0 for those left out and ``epochs`` at most. A leaf never exceeds
    its budget; less than one document of it stays unused. The same seed gives
    the same choice however the table is partitioned.

    An empty text counts one token. Missing languages and sources form nodes of
    their own. Rows that repeat a doc_id are chosen or left out together. An
    empty table gives an empty result. Other columns are not read.
    """
    sized = store(with_leaf(docs), "leaves")
    leaves = sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * budget_share
    budgets = store(leaf_budgets(leaves, total, epochs, WEIGHTS if weights is None else weights), "budgets").select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("rest"))
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    placed = store(sized.join(bounded_broadcast(budgets), list(LEVELS)).withColumn("place", place)
                   .withColumn("range", F.shiftright("place", 64 - RANGE_BITS)), "placed")

    before = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("in_range"))
              .withColumn("before", F.coalesce(F.sum("in_range").over(before), F.lit(0))))
    known = placed.join(ranges, [*LEVELS, "range"])
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_range") > F.col("rest"))
    result = ["doc_id", *LEVELS, "tokens"]
    clear = known.where(~ends_here).select(*result, (F.col("whole") + (
        F.col("before") + F.col("in_range") <= F.col("rest")).cast("long")).alias("uses"))
    own = Window.partitionBy(*LEVELS, "range").orderBy("place", "doc_id")
    partly = known.where(ends_here).withColumn("so_far", F.sum("tokens").over(own)).select(*result, (F.col("whole") + (
        F.col("before") + F.col("so_far") <= F.col("rest")).cast("long")).alias("uses"))
    return clear.unionByName(partly)


def keep_mixed(docs: DataFrame, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """Rows of ``docs`` that belong to a mixture in which no document is used twice."""
    return keep_rows(docs, store(mix(docs, budget_share, epochs=1).where("uses > 0").select("doc_id"), "mixed"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of the whole ``documents`` table."""
    return mix(read_table(spark, data_dir, "documents"))
