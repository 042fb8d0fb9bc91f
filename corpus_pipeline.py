"""From raw documents to packed training sequences.

STAGES names the steps in order. Each takes the session, the documents that the
step before kept, and the folder with the other tables, and returns a
DataFrame. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaykit.llm.exact_copies import drop_copies
from delaykit.llm.mixing import keep_mixed
from delaykit.llm.near_copies import drop_near_copies
from delaykit.llm.packing import pack_documents
from delaykit.llm.rows import store
from delaykit.llm.toxicity import drop_toxic
from delaykit.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that bring domains, languages and sources to their target weights."""
    return keep_mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every result but the last is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
