"""Removing personal data together with the words that would give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. A word
near one of them can identify the same person all the same, wherever else it
stands in a text with that entity. How much it tells
is measured over the whole corpus: the bits that are still missing to know the
entity once the word is known. A word that leaves hardly any is removed, one
that leaves few is replaced by its general form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.rows import store
from delaykit.llm.spans import SPANS_SQL, Span, count_of, of_kinds, overlaps, span_array, span_text
from delaykit.llm.word_tokens import letter_words, slices
from delaykit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: From "@" on; what stands before it is looked up backwards, which keeps long texts linear.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NAME_REACH = 320

#: Words on either side of an entity that are weighed, and letters a word needs.
CONTEXT_WORDS, WORD_LETTERS = 8, 3
WORD = re.compile(r"[^\W\d_]{%d,}" % WORD_LETTERS)
#: Standard errors taken off the share of a word's documents that have the entity, so that few meetings are weak evidence.
CAUTION = 1.64
#: Bits missing to the entity up to which a word is removed, and generalised.
REMOVE_UP_TO, GENERALISE_UP_TO = 1.0, 2.0
#: A word must make its entity this many times likelier than it is in any document, and their meetings must be less
#: likely than this to be chance. The second only matters in tables of some hundred documents or fewer.
LEAST_LIFT, LARGEST_CHANCE = 2.0, 0.01
#: Bits of the filter that tells which words are near any entity; its size is fixed.
FILTER_BITS = 1 << 24


def _up_to_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for host in EMAIL_HOST.finditer(text):
        start = at = host.start()
        while start > free:  # step back in blocks until the name ends
            block = text[max(free, start - NAME_REACH):start]
            name = len(EMAIL_NAME.search(block)[0])
            start -= name
            if name < len(block):
                break
        if start < at:
            yield start, host.end()
            free = host.end()


def personal_spans(text: str) -> list[Span]:
    """Spans found by pattern, by kind and then start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_up_to_255(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _context(text: str, span: Span, spans: list[Span]) -> list[str]:
    """Words close to a span that no span covers, in lower case."""
    _, start, end = span
    reach = CONTEXT_WORDS * 16
    low = max(0, start - reach)
    before = [m for m in WORD.finditer(text, low, start)][-CONTEXT_WORDS:]
    after = [m for m in WORD.finditer(text, end, end + reach)][:CONTEXT_WORDS]
    return [m[0].lower() for m in before + after if not overlaps(*m.span(), spans)]


def _slot(word: str) -> int:
    """The bit of the word filter that stands for ``word``."""
    return xxhash.xxh3_64_intdigest(word) % FILTER_BITS


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text, the entities in them, the words near those, and the text itself if it has any."""
    near_type = pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.string()), ("slot", pa.int32())]))
    for batch in slices(batches, "text"):
        known, entities, near, texts = [], [], [], []
        for text in batch.column("text").to_pylist():
            spans = personal_spans(text or "")
            own = [xxhash.xxh3_64_intdigest(text[start:end]) - (1 << 63) for _, start, end in spans]
            words = {(entity, w) for entity, span in zip(own, spans) for w in _context(text, span, spans)}
            known.append(spans)
            entities.append(sorted(set(own)))
            near.append([{"entity": entity, "word": w, "slot": _slot(w)} for entity, w in sorted(words)])
            texts.append(text if spans else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), span_array(known), pa.array(entities, pa.list_(pa.int64())), pa.array(near, near_type),
             pa.array(texts, pa.string())], ["doc_id", "known", "entities", "near", "text"])


def _word_filter(words: DataFrame) -> Broadcast:
    """A filter of fixed size that tells which slots the given words have."""
    bits = (words.groupBy(F.shiftright("slot", 6).alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")).toPandas())  # FILTER_BITS / 64 rows at most
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[bits["block"].to_numpy(int)] = bits["bits"].to_numpy(np.int64)
    return words.sparkSession.sparkContext.broadcast(filled)


def _places_of(found: DataFrame, words: DataFrame) -> DataFrame:
    """Where the given words stand in the whole texts of ``found``: row, word, start and end.

    Other words of the same slot are returned as well and fall away in a later join.
    """
    wanted = _word_filter(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            places = []
            for row, text, known in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "known"))):
                covered = bytearray(len(text))
                for span in known:
                    covered[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
                for m in WORD.finditer(text):
                    slot = _slot(m[0].lower())
                    if int(wanted.value[slot >> 6]) >> (slot & 63) & 1 and not any(covered[m.start():m.end()]):
                        places.append((row, m[0].lower(), *m.span()))
            columns = zip(*places) if places else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                ["row", "word", "start", "end"])

    return found.where("text is not null").select("row", "text", "known").mapInArrow(
        search, "row long, word string, start int, end int")


def _documents_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """In how many documents each of the given words occurs, over all of ``docs``.

    The words are known to the tasks as a filter of fixed size, so other words
    of the same slot are counted as well and fall away in a later join.
    """
    wanted = _word_filter(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, codes, text = letter_words(batch.column("text"))
            slot = np.fromiter(map(_slot, names), np.int64, len(names))
            near = (wanted.value[slot >> 6] >> (slot & 63)) & 1 == 1
            used = near[codes]
            own = np.unique(text[used] * len(names) + codes[used]) % max(1, len(names))
            found, n = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in found], pa.string()), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("documents"))


def revealing_words(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of entity and word whose word gives the entity away, with what to do about the word.

    ``near`` has the words close to entities, with the row of their document.
    The chance that a document with the word has the entity is the lower end of
    its confidence interval (Wilson). It rests on the documents with the word
    alone, so a corpus of any size judges the same meetings alike.
    """
    entities = near.select("entity", "row").distinct().groupBy("entity").agg(F.count("*").alias("of_entity"))
    pairs = store(near.select("entity", "word", "slot", "row").distinct().groupBy("entity", "word", "slot")
                  .agg(F.count("*").alias("together")), "word-pairs")
    documents = docs.count()
    spread = _documents_with(docs, pairs.select("slot").distinct())
    of_word = F.greatest("documents", "together")
    of_entity = F.col("of_entity") / documents
    seen, slack = F.col("together") / of_word, CAUTION ** 2 / of_word
    chance = (seen + slack / 2 - CAUTION * F.sqrt((seen * (1 - seen) + slack / 4) / of_word)) / (1 + slack)
    missing = -F.log2(chance)
    return (pairs.join(spread, "word").join(entities, "entity")
            .where((chance >= LEAST_LIFT * of_entity) & (F.pow(of_entity, "together") <= LARGEST_CHANCE))
            .select("entity", "word", "slot", F.when(missing <= REMOVE_UP_TO, "remove").when(missing <= GENERALISE_UP_TO, "generalise")
                    .alias("kind")).where("kind is not null"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text: doc_id and personal (kind, start, end).

    Kinds are email, ip, card and phone, in this order, then generalise and
    remove for words that reveal one of them, wherever they stand in a text with it.

    A null or empty text has no spans. Rows that repeat a doc_id are searched
    one by one. An empty table gives an empty result. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = store(docs.select("doc_id", "text").mapInArrow(
        _found, f"doc_id {id_type}, known {SPANS_SQL}, entities array<long>, "
                "near array<struct<entity:long,word:string,slot:int>>, text string")
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    near = found.where("size(near) > 0").select("row", F.explode("near").alias("near")).select("row", "near.*")
    revealing = store(revealing_words(docs, near), "revealing-words")
    entities = found.select("row", F.explode("entities").alias("entity"))
    more = (_places_of(found, revealing.select("slot")).join(revealing, "word").join(entities, ["row", "entity"], "left_semi")
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("more")))
    return found.join(more, "row", "left").select("doc_id", F.concat(
        "known", F.coalesce("more", F.array().cast(SPANS_SQL))).alias("personal"))


def sanitised(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` with entities replaced by their kind, revealing words generalised or removed."""
    if text is None:
        return None
    parts, at = [], 0
    for span in sorted(spans if spans is not None else [], key=lambda s: (s["start"], -s["end"])):
        if span["start"] < at:
            continue
        word = text[span["start"]:span["end"]]
        general = "[NAME]" if word[:1].isupper() else "[WORD]"
        parts += [text[at:span["start"]],
                  {"remove": "", "generalise": general}.get(span["kind"], f"[{span['kind'].upper()}]")]
        at = span["end"]
    return "".join(parts) + text[at:]


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of its text; all rows and columns stay, also rows that repeat a doc_id."""
    rows = store(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("at")), "numbered-texts")
    spans = find_personal_data(rows.select(F.col("at").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "at")
    clean = F.udf(sanitised, "string", useArrow=True)
    return rows.join(store(spans, "personal-spans"), "at").select(
        *(clean("doc.text", "personal").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, with counts and a digest of what was found by pattern."""
    found = find_personal_data(read_table(spark, data_dir, "documents", spread_rows=True))
    personal = F.col("personal")
    return found.select("doc_id", *(count_of(personal, k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(span_text(of_kinds(personal, *KINDS)), 256).alias("base_sha256"),
                        span_text(personal).alias("spans"))
