"""Near duplicates by ProbMinHash signatures, banding and verification.

A document is its runs of five words, each weighted by how often it occurs.
Every shingle is a Poisson process whose rate is its weight; its arrivals fall
into random registers, and a register keeps the shingle that arrived first.
Shingles whose next arrival is later than all registers of their document have
nothing left to change and stop. Two documents agree in a register with the
probability Jaccard similarity of their weighted shingles.

Documents that agree in all registers of a band meet in a bucket. A bucket is
read in order of doc_id, and each document is compared with the first one and
with the one before it, which settles a bucket of near copies. Where documents
of a bucket are still in different classes after that, those that share one of
their rarest shingles with another class are compared with each other too. Pairs are verified on the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.exact_copies import copy_groups
from delaykit.llm.rows import keep_rows, rows_of, store
from delaykit.llm.word_tokens import forget_tokenizers, slices
from delaykit.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers find a pair of similarity 0.8 with probability 0.9999.
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Documents in a part of a crowded bucket (about), and shingles that are counted at once when two parts meet.
PART_DOCUMENTS, PART_SHINGLES = 256, 4096
#: Slots in which shingles are counted, and bytes of text whose shingles are held at once.
SLOTS, SLICE_BYTES = 1 << 20, 1_500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct run of five lower-case words.

    A text of fewer words is one shingle. Results are ordered by text and hash.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    bounds = words.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(text))  # words from here to the end of the text
    word = np.concatenate([hashes[coded.indices.to_numpy()], np.zeros(WORDS, np.uint64)])
    shingle = np.zeros(len(text), np.uint64)
    for k in range(WORDS):
        shingle = _mixed(shingle * np.uint64(31) + np.where(left > k, word[k:k + len(text)], np.uint64(0)))
    used = (left >= WORDS) | (left == np.repeat(sizes, sizes))
    text, shingle = text[used], shingle[used]
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int,
                 registers: int = REGISTERS) -> np.ndarray:
    """Signatures: for each text and register, the shingle with the earliest arrival."""
    earliest = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    last_needed = np.full(n_texts, np.inf)
    time, state = np.zeros(len(text)), shingle
    rounds = 0
    while len(text):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        busy = time < last_needed[text]
        text, shingle, weight, time, state = (x[busy] for x in (text, shingle, weight, time, state))
        at = text * registers + (_mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = shingle[won]
        rounds += 1
        if rounds < 8 or rounds % 16 == 0:
            open_texts = np.unique(text)
            last_needed[open_texts] = earliest.reshape(-1, registers)[open_texts].max(1)
    return winner.reshape(n_texts, registers)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """The hash of each text's registers in each band."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_REGISTERS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_REGISTERS):
        key = _mixed(key * np.uint64(31) + bands[:, :, k])
    return key


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and band: the hash of the band's registers.

    Texts that repeat some shingles more than others have a second signature,
    with equal weights, so that texts whose plain sets are similar meet as well.
    For all other texts the two signatures are the same.
    """
    forget_tokenizers()
    for batch in slices(batches, "text", SLICE_BYTES):
        text, shingle, weight = weighted_shingles(batch.column("text"))
        keys = _band_keys(prob_minhash(text, shingle, weight, len(batch)))
        least, most = np.full(len(batch), np.iinfo(np.int64).max), np.zeros(len(batch), np.int64)
        np.minimum.at(least, text, weight)
        np.maximum.at(most, text, weight)
        uneven = np.flatnonzero(least < most)
        used = np.isin(text, uneven)
        plain = _band_keys(prob_minhash(np.searchsorted(uneven, text[used]), shingle[used], np.ones(used.sum()), len(uneven)))
        new = plain != keys[uneven]
        rows = np.concatenate([np.repeat(np.arange(len(batch)), BANDS), np.repeat(uneven, BANDS)[new.reshape(-1)]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys.reshape(-1), plain[new]]).view(np.int64)),
                                          batch.column("doc_id").take(pa.array(rows))], ["bucket", "doc_id"])


def _pairs_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) from rows ordered by bucket and doc_id: with the first of the bucket, and with the one before.

    A bucket may go on in the next task. The rows with a bucket name the first
    document that this task saw of its outermost buckets, to link them up.
    """
    first_of = before = None  # of the last row so far: (bucket, doc_id)
    begun = False
    for batch in batches:
        if not len(batch):
            continue
        bucket, doc = (batch.column(c).to_numpy() for c in ("bucket", "doc_id"))
        if before:
            bucket = np.concatenate([[first_of[0], before[0]], bucket])
            doc = np.concatenate([[first_of[1], before[1]], doc])
        new = np.concatenate([[True], bucket[1:] != bucket[:-1]])
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        old = np.flatnonzero(~new)
        pairs = np.unique(np.concatenate([np.stack([first[old], doc[old]], 1), np.stack([doc[old - 1], doc[old]], 1)]), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        edges = [] if begun else [(bucket[0], first[0])]
        begun = True
        first_of, before = (bucket[-1], first[-1]), (bucket[-1], doc[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([None] * len(pairs) + [int(b) for b, _ in edges], pa.int64()),
             pa.array(np.concatenate([pairs[:, 0], [d for _, d in edges]]).astype(np.int64)),
             pa.array([*pairs[:, 1].tolist(), *[None] * len(edges)], pa.int64())], ["bucket", "a", "b"])
    if before:
        yield pa.RecordBatch.from_arrays([pa.array([int(first_of[0])]), pa.array([int(first_of[1])]),
                                          pa.array([None], pa.int64())], ["bucket", "a", "b"])


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Distinct pairs a < b of documents to compare, from a stored table of bucket and doc_id."""
    found = store(buckets.repartitionByRange("bucket", "doc_id").sortWithinPartitions("bucket", "doc_id")
                  .mapInArrow(_pairs_in_order, "bucket long, a long, b long"), "bucket-pairs")
    edges = found.where("bucket is not null").select("bucket", "a")  # two rows for each task at most
    firsts = edges.groupBy("bucket").agg(F.min("a").alias("first"))
    across = edges.join(firsts, "bucket").where("first < a").select(F.col("first").alias("a"), F.col("a").alias("b"))
    return found.where("bucket is null").select("a", "b").unionByName(across).distinct()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the probability Jaccard of two weighted sets and the Jaccard of the plain sets.

    Each set is given as its sorted distinct hashes and their weights.
    """
    union = np.union1d(a[0], b[0])
    x, y = np.zeros(len(union)), np.zeros(len(union))
    x[np.searchsorted(union, a[0])] = a[1]
    y[np.searchsorted(union, b[0])] = b[1]
    both = (x > 0) & (y > 0)
    if not both.any():
        return 0.0
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, both = x[order], y[order], both[order]
    from_here, before = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    weighted = (1 / (from_here[both] / x[both] + before[both] / y[both])).sum()
    return float(max(weighted, both.mean()))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar enough."""
    forget_tokenizers()
    for whole in batches:
        for batch in slices(iter([whole]), "text_b", SLICE_BYTES):
            firsts = batch.column("text_a").dictionary_encode()  # a text that many are compared with is taken apart once
            sets = []
            for texts in (firsts.dictionary, batch.column("text_b")):
                text, shingle, weight = weighted_shingles(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                sets.append([(shingle[i:j], weight[i:j]) for i, j in zip(bounds, bounds[1:])])
            similar = [similarity(sets[0][i], b) >= SIMILARITY for i, b in zip(firsts.indices.to_pylist(), sets[1])]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def similar_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts have a similarity of at least 0.8."""
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = store(rows_of(texts, wanted), "candidate-texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _verified, "a long, b long")


def rare_shingles(texts: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rarest shingles of each text, so many that two similar texts have one in common.

    Shingles are ordered by how common they are. If two texts are similar, the
    first one that they share has few others before it: a fifth of either text
    at most, and a ninth of the text with fewer shingles. ``short`` marks the
    shingles within that ninth. Texts that repeat some shingles more than others
    go by weight, and all their rows are short. How common a shingle is comes
    from a table of fixed size; a coarse count costs time but loses no pair.
    """

    def slot(shingle: np.ndarray) -> np.ndarray:
        return (shingle % np.uint64(slots)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(slots, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            found += np.bincount(slot(weighted_shingles(batch.column("text"))[1]), minlength=slots)
        used = np.flatnonzero(found)
        yield pa.record_batch({"slot": used, "n": found[used]})

    counts = np.zeros(slots, np.int64)
    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            text, shingle, weight = weighted_shingles(batch.column("text"))
            order = np.lexsort((shingle, shared.value[slot(shingle)], text))
            shingle, weight = shingle[order], weight[order]
            first = np.searchsorted(text, np.arange(len(batch) + 1))
            size, sums = np.diff(first), np.concatenate([[0], np.cumsum(weight)])
            place, before = np.arange(len(text)) - first[text], sums[:-1] - sums[first[text]]
            uneven = (np.bincount(text, weight == weight[first[text]], len(batch)) < size)[text]
            spare = 1 - SIMILARITY + 1e-9
            used = (place <= spare * size[text]) | (uneven & (before <= spare * (sums[first[1:]] - sums[first[:-1]])[text]))
            short = uneven | (place <= size[text] * (1 - 2 * SIMILARITY / (1 + SIMILARITY) + 1e-9))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(text[used])), pa.array(shingle[used].view(np.int64)),
                                   pa.array(size[text[used]]), pa.array(uneven[used]), pa.array(short[used])],
                                  ["doc_id", "shingle", "size", "uneven", "short"])

    return texts.select("doc_id", "text").mapInArrow(choose, "doc_id long, shingle long, size long, uneven boolean, short boolean")


def _links_within(rows: pa.Table) -> pa.Table:
    """Links a, b that join documents of different classes, from all pairs of the given documents.

    The shingles that texts share are counted for all pairs together. No
    probability Jaccard exceeds the weight that either text has in common with
    the other, so few pairs need it worked out. Pairs that earlier links have
    joined are left out.
    """
    n, ids, roots = len(rows), rows["doc_id"].to_pylist(), rows["root"].to_numpy()
    found, seen = [], 0
    for batch in slices(rows.select(["text"]).to_batches(), "text", SLICE_BYTES):
        text, shingle, weight = weighted_shingles(batch.column("text"))
        found.append((text + seen, shingle, weight))
        seen += len(batch)
    text, shingle, weight = map(np.concatenate, zip(*found))
    bounds = np.searchsorted(text, np.arange(n + 1))
    size = np.diff(bounds)
    share = weight / np.bincount(text, weight, n)[text]
    uneven = np.array([len(set(weight[i:j].tolist())) > 1 for i, j in zip(bounds, bounds[1:])])
    _, column, texts_with = np.unique(shingle, return_inverse=True, return_counts=True)
    order = np.flatnonzero(texts_with[column] > 1)
    order = order[np.argsort(column[order], kind="stable")]
    column = np.unique(column[order], return_inverse=True)[1]
    common, weight_in = np.zeros((n, n)), np.zeros((n, n))
    for low in range(0, int(column.max(initial=-1)) + 1, PART_SHINGLES):
        here = slice(*np.searchsorted(column, [low, low + PART_SHINGLES]))
        at = text[order[here]], column[here] - low
        has, shares = np.zeros((2, n, PART_SHINGLES), np.float32)
        has[at], shares[at] = 1, share[order[here]]
        common += has @ has.T
        if uneven.any():
            weight_in += shares @ has.T
    plain = common / np.maximum(1, size[:, None] + size - common) >= SIMILARITY
    weighted = (uneven[:, None] | uneven) & (np.minimum(weight_in, weight_in.T) >= SIMILARITY - 0.001)  # rounding
    apart = np.triu(roots[:, None] != roots, 1)
    class_of = {r: r for r in roots.tolist()}

    def top(root: int) -> int:
        while class_of[root] != root:
            class_of[root] = root = class_of[class_of[root]]
        return root

    links = []
    for pairs, sure in ((plain & apart, True), (weighted & ~plain & apart, False)):
        for i, j in np.argwhere(pairs).tolist():
            a, b = top(int(roots[i])), top(int(roots[j]))
            if a != b and (sure or similarity(*((shingle[bounds[k]:bounds[k + 1]], weight[bounds[k]:bounds[k + 1]])
                                                for k in (i, j))) >= SIMILARITY):
                class_of[a] = b
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def may_be_similar(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Ids of the documents that share a rare shingle with a document of another class.

    ``classes`` is a stored table of doc_id and root. Texts that have only a
    template in common share none, so they are left out, however many they are.
    """
    rare = store(rare_shingles(store(rows_of(texts, classes), "unsettled-texts")).join(classes, "doc_id"), "rare-shingles")
    short = F.when(F.col("short"), F.col("root"))
    met = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                      F.min(short).alias("low_short"), F.max(short).alias("high_short")).where("low < high")
    # One of two similar texts has the shared shingle among its short ones, whichever it is.
    return rare.join(met, "shingle").where("low_short != root or high_short != root or short").select("doc_id").distinct()


def remaining_links(texts: DataFrame, buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between documents that share a bucket but no class so far.

    ``roots`` has the class of each linked document. All pairs of such a bucket
    are looked at, but for documents whose rare shingles rule them out. A large
    bucket is dealt out in parts, and any two parts meet in a group of their own.
    """
    crowded = buckets.groupBy("bucket").count().where("count > 2")
    placed = store(buckets.join(crowded, "bucket").join(roots, F.col("doc_id") == F.col("id"), "left")
                   .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")), "crowded-buckets")
    several = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    classes = store(placed.join(several, "bucket", "left_semi").select("doc_id", "root").distinct(), "unsettled-classes")
    placed = store(placed.join(store(may_be_similar(texts, classes), "similar-ids"), "doc_id", "left_semi"), "doubtful-buckets")
    unsettled = (placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low < high").select("bucket", F.ceil(F.col("n") / PART_DOCUMENTS).alias("parts")))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    groups = store(placed.join(unsettled, "bucket")
                   .select("bucket", "doc_id", "root", "parts", part.alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
                   .where("part != other or parts = 1")
                   .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                           "doc_id", "root"), "unsettled-buckets")
    texts = rows_of(texts, store(groups.select("doc_id").distinct(), "unsettled-ids"))
    return (groups.join(texts, "doc_id").groupBy("bucket", "low", "high")
            .applyInArrow(_links_within, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id and root.

    In turn every node passes its smallest neighbour to its larger ones, and to
    its smaller ones, until nothing changes; long chains shorten by half each time.
    """
    links = store(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least")).withColumn("least", F.least("id", "least"))
        larger = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = larger.distinct()
        least = links.groupBy("id").agg(F.min("root").alias("least"))
        smaller = links.join(least, "id").where("root > least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = store(smaller.unionByName(least.select("id", F.col("least").alias("root"))).distinct(), "links")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row for each document with the class of near copies it belongs to.

    Two documents are linked when their similarity (see :func:`similarity`) is
    0.8 or more, and linked documents share a class. Columns: doc_id, class_id
    (the smallest id among its distinct texts), kept (one document of each class).

    Equal texts are in one class without being compared. All texts without words
    are equal in this sense only if they are the same text. A null text counts
    as empty. doc_id is an integer; rows with a null id are classes of their
    own texts only. Of rows that repeat an id all are returned. An empty table
    gives an empty result. Other columns are not read.
    """
    copies = store(copy_groups(docs), "copy-groups")
    distinct = copies.where("kept and doc_id is not null").select("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = store(texts.mapInArrow(_buckets, "bucket long, doc_id long").join(distinct, "doc_id", "left_semi"), "buckets")
    pairs = store(candidate_pairs(buckets), "candidate-pairs")
    links = store(similar_pairs(texts, pairs), "similar-pairs")
    roots = components(links)
    more = store(remaining_links(texts, buckets, roots), "remaining-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    return (copies.join(roots, F.col("keep_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("root", "keep_id").alias("class_id"), "kept")
            .withColumn("kept", F.col("kept") & F.col("doc_id").eqNullSafe(F.col("class_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with one document of each class of near copies."""
    return keep_rows(docs, store(near_copy_classes(docs).where("kept").select("doc_id"), "distinct-documents"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy classes of the whole ``documents`` table."""
    return near_copy_classes(read_table(spark, data_dir, "documents", spread_rows=True))
