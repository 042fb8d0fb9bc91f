"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The upper bits of the hash name one
of 128 bins, and every bin keeps the smallest hash that fell into it. A bin
that stays empty borrows the value of a filled bin, drawn for each empty bin
on its own and alike in every document, which keeps the estimate unbiased.
Of every bin eight low bits are stored. Two unrelated bins agree in them once
in 256 times, and :func:`likeness` corrects for that.

All steps are built-in functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaykit.llm.rows import store, text_or_empty
from delaykit.sources.tables import read_table

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8


def _with(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    words = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    return _with(words, lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WORDS)))),
        F.lit(1), F.greatest(F.size(h) - (WORDS - 1), F.lit(1))))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each filled bin, by bin."""
    return _with(F.sort_array(hashes), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _densified(smallest: Column) -> Column:
    """A value for each bin; each empty bin ranks the filled ones in its own random order and takes the first."""
    def fill(smallest: Column, bins: Column) -> Column:
        def value(b: Column) -> Column:
            ranked = F.transform(bins, lambda k, i: F.shiftleft(F.hash(b, k).cast("long"), BIN_BITS) + i)
            at = F.array_position(bins, b)
            return F.get(smallest, F.when(at > 0, at - 1)
                         .otherwise(F.array_min(ranked).bitwiseAND(BINS - 1)).cast("int"))
        return F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), value)
    return _with(smallest, lambda s: _with(F.transform(s, _bin), lambda bins: fill(s, bins)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as 256 hexadecimal digits, two for each bin.

    Equal texts have equal fingerprints. A null gives null; an empty text has
    a fingerprint of its own.
    """
    values = _densified(_smallest_by_bin(_shingles(text)))
    return F.lower(F.array_join(F.transform(
        values, lambda v: F.lpad(F.hex(v.bitwiseAND((1 << STORED_BITS) - 1)), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1."""
    digits = STORED_BITS // 4
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i:
                           F.substr(a, i * digits + 1, F.lit(digits)) == F.substr(b, i * digits + 1, F.lit(digits))))
    by_chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (same / BINS - by_chance) / (1 - by_chance))


def following_ids(docs: DataFrame) -> DataFrame:
    """Each doc_id with the next one in ascending order; the first follows the last.

    Ids are dealt out by range, so each task orders its own range and only the
    first id of each range crosses to the range before.
    """
    ranges = store(docs.select("doc_id").distinct().repartitionByRange("doc_id")
                   .select("doc_id", F.spark_partition_id().alias("part")), "id-ranges")
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first"),
                                        F.count_if(F.col("doc_id").isNull()).alias("nulls"))
    firsts = firsts.withColumn("first", F.when(F.col("nulls") == 0, F.col("first")))
    by_part = Window.orderBy("part")  # one row for each range
    wraps = F.first("first").over(by_part)
    after = firsts.select("part", F.when(F.lead("part").over(by_part).isNull(), wraps)
                          .otherwise(F.lead("first").over(by_part)).alias("after"))
    own = Window.partitionBy("part").orderBy("doc_id")
    return (ranges.withColumn("next_id", F.lead("doc_id").over(own))
            .withColumn("last", F.lead("part").over(own).isNull())
            .join(F.broadcast(after), "part")
            .select("doc_id", F.when(F.col("last"), F.col("after")).otherwise(F.col("next_id")).alias("next_id")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, with their likeness.

    The edited copy has its last quarter replaced by the start of the next
    document, which shows how a fingerprint answers to a known change. Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.

    A null text counts as empty. A null doc_id sorts first. Of rows that share
    a doc_id one is used. A single document is its own successor, and an empty
    table gives an empty result. Other columns are not read.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    order = store(following_ids(docs), "following-ids")
    if order.count() < docs.count():
        texts = store(texts.dropDuplicates(["doc_id"]), "single-texts")
    sizes = store(texts.select("doc_id", F.length("text").alias("n_chars")), "text-sizes")
    sized = order.join(sizes, order["doc_id"].eqNullSafe(sizes["doc_id"])).select(
        order["doc_id"], "next_id", "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("cut"))
    wanted = sized.select(F.col("doc_id").alias("for_id"), "next_id", "n_chars", "cut")
    starts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("next_id"))).select(
        "for_id", "next_id", "n_chars", "cut", F.substr("text", F.lit(1), F.col("cut")).alias("start"))
    edited = F.concat(F.substr("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), "start")
    both = (texts.join(starts, F.col("doc_id").eqNullSafe(F.col("for_id")))
            .select("doc_id", "next_id", F.col("n_chars").cast("long").alias("n_chars"), "text", edited.alias("edited")))
    printed = store(both.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                                fingerprint(F.col("text")).alias("fingerprint"),
                                fingerprint(F.col("edited")).alias("edited_fingerprint")), "fingerprints")
    others = printed.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("next_fingerprint"))
    return printed.join(others, F.col("next_id").eqNullSafe(F.col("other_id"))).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
