"""Toxicity scores by weak supervision.

Many simple voters each say "toxic" when a text holds a certain word, a word
with a certain beginning, or a pattern such as shouting. No voter is right all
the time, and many repeat each other. A generative label model estimates how
often each one fires on toxic and on clean texts and how far it merely echoes
others, and gives each example a probability in place of a hard label. A
linear classifier trained on these probabilities then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.rows import keep_rows, store
from delaykit.llm.word_tokens import Remembered, forget_tokenizers, laid_out, letter_words, slices
from delaykit.sources.tables import read_table

#: Labelled documents to learn from at most, the first by a hash of their id.
EXAMPLES = 12_000
#: Documents that vote without a label at most, drawn from all by a hash of their id.
UNLABELLED = 4_000
#: Terms that become voters at most, the strongest first.
VOTERS = 512
#: Share of labels that are taken to be wrong at least.
LABEL_ERROR = 0.03
#: Toxic examples that a voter has to fire on.
LEAST_HITS = 2
#: Log-likelihood that a voter has to explain, so that chance alone makes none.
LEAST_GAIN = 6.0
BEGINNINGS = (3, 4, 5)
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{4,}\b\W+){3}",
    "exclaiming": r"!{3,}|[!?]{4,}",
    "masked letters": r"\b[A-Za-z]+[*@#$]+[A-Za-z]+\b",
    "stretched letters": r"(?i)a{4}|e{4}|i{4}|o{4}|u{4}",
    "personal attack": r"(?i)\byou(?:'re| are) (?:a|an|so|such)\b",
}
HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for checking: its labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def _term(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _word_terms(word: str) -> list[int]:
    """The word itself and its beginnings."""
    return [_term(t) for t in (word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k))] if word else []


def text_terms(texts: pa.Array, terms_of: Remembered, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term of all distinct terms in each text, as ``terms_of`` gives them for a word or pattern."""
    names, codes, text = letter_words(texts)
    items, ends = laid_out([terms_of[n] for n in names], codes, kind)
    text = np.repeat(text, np.diff(ends))
    for name, pattern in PATTERNS.items():
        hits = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_numpy(zero_copy_only=False))
        for term in np.frombuffer(terms_of[f"<{name}>"], kind):
            items, text = np.append(items, np.full(len(hits), term, items.dtype)), np.append(text, hits)
    order = np.lexsort((items, text))
    items, text = items[order], text[order]
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1])
    return text[new], items[new]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_tokenizers()
    terms_of = Remembered(lambda word: np.array(_word_terms(word), "<i8").tobytes())
    for batch in slices(batches, "text"):
        text, terms = text_terms(batch.column("text"), terms_of, "<i8")
        offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(terms))], ["toxic", "terms"])


@dataclass
class ToxicityModel:
    """Voters by the term they look for, their weights in the classifier, and its bias."""

    voters: dict[int, int]
    weights: np.ndarray
    bias: float

    def scores(self, text: np.ndarray, voter: np.ndarray, n_texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + np.bincount(text, self.weights[voter], n_texts))))


def choose_voters(examples: DataFrame, toxic: int, clean: int, voters: int = VOTERS) -> list[int]:
    """Terms that are much more common in toxic examples, by the likelihood ratio of the difference."""
    hits = (examples.where("toxic is not null").select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where(F.col("a") >= LEAST_HITS))
    a, b = F.col("a"), F.col("b")
    share = (a + b) / F.lit(toxic + clean)
    gain = a * F.log(a / toxic / share) + F.when(b > 0, b * F.log(b / clean / share)).otherwise(0.0)
    rows = (hits.where((a / toxic > 3 * (b + 1) / clean) & (gain >= LEAST_GAIN)).orderBy(gain.desc(), "term").limit(voters)).collect()
    return [r["term"] for r in rows]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Probability that each example is toxic, from the votes and how reliable and how independent voters are.

    A given label (0 or 1; -1 where there is none) is one more vote, whose
    reliability is estimated like that of the others. Labels only start the
    estimate, and enough votes against one overturn it.
    """
    known, toxic = labels >= 0, labels == 1
    belief, counts = np.where(toxic, 0.95, 0.02), known.astype(float)  # the first round sees labelled examples alone
    for _ in range(rounds):
        yes, no = belief * counts, (1 - belief) * counts
        on_toxic = (votes.T @ yes + 0.1) / (yes.sum() + 1)
        on_clean = (votes.T @ no + 0.1) / (no.sum() + 10)
        rest = (votes - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)) * counts[:, None]
        rest /= np.sqrt((rest ** 2).sum(0)) + 1e-9
        echo = np.sqrt(np.maximum(1, np.maximum(0, rest.T @ rest).sum(0)))  # voters that say the same lose weight
        present = np.log(on_toxic / on_clean) / echo
        absent = np.log((1 - on_toxic) / (1 - on_clean)) / echo
        odds = np.log(yes.sum() / no.sum()) + votes @ present + (1 - votes) @ absent
        label_on_toxic = min(yes[toxic].sum() / yes[known].sum(), 1 - LABEL_ERROR)
        label_on_clean = max(no[toxic].sum() / no[known].sum(), LABEL_ERROR)
        odds += np.where(toxic, np.log(label_on_toxic / label_on_clean), np.log((1 - label_on_toxic) / (1 - label_on_clean))) * known
        belief, counts = 1 / (1 + np.exp(-np.clip(odds, -7, 7))), np.ones(len(labels))
    return belief


def fit_linear(votes: np.ndarray, belief: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    shrink = np.full(x.shape[1], penalty)
    shrink[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - belief) + shrink * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(shrink), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that separate toxic from clean examples with the best F1 score."""
    order = np.argsort(-odds, kind="stable")
    found = np.cumsum(labels[order])
    at = int(np.argmax(2 * found / (np.arange(1, len(order) + 1) + labels.sum())))
    return float(odds[order[at:at + 2]].mean())


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, unlabelled: int = UNLABELLED,
          voters: int = VOTERS) -> ToxicityModel:
    """Learn from at most ``examples`` labelled and ``unlabelled`` other documents outside the held-out fold.

    ``labels`` has doc_id and toxic (0 or 1; null means not labelled). Without
    toxic examples the model has no voters and calls everything clean.
    """
    own = F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    by_hash = [F.xxhash64("example"), "example"]
    labelled = (labels.where(F.col("toxic").isin(0, 1) & own)
                .select(F.col("doc_id").alias("example"), F.col("toxic").cast("int").alias("toxic")).orderBy(*by_hash).limit(examples))
    others = (docs.where(own).select(F.col("doc_id").alias("example"), F.lit(None).cast("int").alias("toxic"))
              .orderBy(*by_hash).limit(unlabelled))
    chosen = labelled.unionByName(others).groupBy("example").agg(F.max("toxic").alias("toxic"))
    sample = store(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("example"))
                   .select("toxic", "text").mapInArrow(_example_terms, "toxic int, terms array<long>"), "toxicity-examples")
    total, toxic = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = choose_voters(sample, toxic, total - toxic, voters) if 0 < toxic < total else []
    if not terms:
        return ToxicityModel({}, np.zeros(0), -6.0)
    wanted = F.array_intersect("terms", F.array(*map(F.lit, terms)))
    # One row for each example, with ``voters`` terms at most.
    rows = sample.select(F.coalesce("toxic", F.lit(-1)).alias("toxic"), wanted.alias("terms")).toPandas()
    place = {term: i for i, term in enumerate(terms)}
    votes = np.zeros((len(rows), len(place)))
    for i, found in enumerate(rows["terms"]):
        votes[i, [place[t] for t in found]] = 1
    given = rows["toxic"].to_numpy()
    weights, bias = fit_linear(votes, label_model(votes, given))
    known = given >= 0
    return ToxicityModel(place, weights, bias - best_cut(votes[known] @ weights + bias, given[known]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5) of each text.

    Only the text enters the score. A null or empty text gets the score of a
    text on which no voter fires. Rows that repeat a doc_id are scored one by
    one. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        voters = shared.value.voters
        votes_of = Remembered(lambda word: np.array([voters[t] for t in _word_terms(word) if t in voters], "<i2").tobytes())
        for batch in slices(batches, "text"):
            scores = shared.value.scores(*text_terms(batch.column("text"), votes_of, "<i2"), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not predicted to be toxic."""
    return keep_rows(docs, store(score(docs, train(docs, labels)).where("predicted = 0").select("doc_id"), "clean"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents", spread_rows=True)
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))
