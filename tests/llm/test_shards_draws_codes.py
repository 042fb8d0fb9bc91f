"""Shards, weighted draws and vector codes against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from delaykit.llm import ring_shards, target_resampling, vector_codes

#: Columns that clash with names the operators use inside.
DOCUMENTS = "doc_id long, text string, shard int, cell long, rank int, segment int, at long"
VECTORS = "vec_id long, embedding array<float>, label int, part int, numbers string, code string"


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, 1, 2, 3, 4, 5) for i, t in zip(ids or range(len(texts)), texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def made_up_texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeinorst") for _ in range(rnd.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(5, 90))) for _ in range(400)]
    return [*texts, None, "", texts[3], texts[3].upper(), "Ärger, d'été & 日本 x_y-z 42" * 9, "x" * 3000, "\0 \x7f  ;"]


# ---------------------------------------------------------------- shards

def shards_of(spark, docs, shards, **options):
    return ring_shards.shard_documents(docs, shards, places=32, **options).collect()


def test_shards_hold_every_document_once_and_are_near_equal(spark, made_up_texts):
    ids = [None, 7, 7, *range(3, len(made_up_texts))]
    rows = shards_of(spark, documents(spark, made_up_texts, ids).repartition(5), 4)
    data = [(t or "").encode() for t in made_up_texts]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len(d) + 1, zlib.crc32(d)) for i, d in zip(ids, data))
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    limit = sum(loads.values()) / 4 * (1 + ring_shards.SLACK) + 1
    assert all(load < limit + max(r.size for r in rows) for load in loads.values())


def test_one_id_on_all_rows_is_spread(spark):
    rows = shards_of(spark, documents(spark, ["abc"] * 900, [5] * 900).repartition(7), 3, slack=0.0)
    assert sorted(Counter(r.shard for r in rows).values()) == [300, 300, 300]


def test_another_shard_moves_few_documents(spark):
    docs = documents(spark, ["abcdefghi"] * 4000)
    few, more = ({r.doc_id: r.shard for r in ring_shards.shard_documents(docs, n, slack=0.05).collect()} for n in (8, 9))
    moved = [i for i in few if few[i] != more[i]]
    assert len(moved) < 0.25 * len(few)  # a plain remainder of the id would move eight of nine
    assert sum(more[i] == 8 for i in moved) > 0.5 * len(moved)


def test_no_documents_give_no_shards(spark):
    assert shards_of(spark, documents(spark, ["a"]).limit(0), 4) == []


# ---------------------------------------------------------------- weighted draws

def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, Counter(zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def plain_draw(docs, target, percent):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(plain_features(text)[1])
    for text in target:
        t.update(plain_features(text)[1])
    ns, nt = sum(s.values()), sum(t.values())
    rows = {}
    for i, text in docs:
        words, buckets = plain_features(text)
        n = sum(buckets.values())
        gain = sum(c * math.floor(1000 * math.log((t[b] + 1) * (ns + 10_000) / ((s[b] + 1) * (nt + 10_000)))) for b, c in buckets.items())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = gain // n if n else 0
        rows[i] = [n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)]
    able = sorted((-r[2], i) for i, r in rows.items() if r[3] >= 20)
    ranks = {i: place for place, (_, i) in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*r[:3], ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize(("percent", "stretch"), [(25, 1_000_000), (100, 40), (0, 40)])
def test_draw_equals_plain_version(spark, made_up_texts, monkeypatch, percent, stretch):
    for text in made_up_texts:
        monkeypatch.setattr(target_resampling, "STRETCH_BYTES", stretch)
        found = Counter(b for a in target_resampling.feature_buckets((text or "").encode()) for b in a.tolist())
        assert found == plain_features(text)[1]
    target = made_up_texts[50:90] + [None]
    docs = documents(spark, made_up_texts)
    rows = target_resampling.resample(docs.repartition(6), documents(spark, target), percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_draw(list(enumerate(made_up_texts)), target, percent)


def test_repeated_ids_get_ranks_of_their_own(spark, made_up_texts):
    long = max(made_up_texts[:50], key=len)
    docs = documents(spark, [long] * 300, [1] * 250 + [None] * 50).repartition(5)
    rows = target_resampling.resample(docs, documents(spark, [long]), 50).collect()
    assert len(rows) == 300 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 151))


def test_draw_without_documents_or_target(spark, made_up_texts):
    docs = documents(spark, made_up_texts)
    assert target_resampling.resample(docs.limit(0), docs).count() == 0
    assert target_resampling.resample(docs, docs.limit(0)).count() == len(made_up_texts)


# ---------------------------------------------------------------- vector codes

def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for i in cut:
                members[nearest(cut[i][p], book)[1]].append(cut[i][p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    errors, by_label = {i: sum(d for d, _ in f) for i, f in found.items()}, Counter()
    for i, _, label in kept:
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in found[i]), errors[i], by_label[label], digest) for i, _, label in kept}


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x", "y") for i, v, label in rows], VECTORS)


def made_up_vectors(n, seed=2):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in v], int(i % 3) if i % 7 else None)
            for i, v in enumerate(rng.normal(0, 0.01, (n, 16)).astype(np.float32))]
    rows += [(n + i, rows[i % 3][1], 1) for i in range(60)]  # many copies
    return rows + [(-5, None, 1), (-4, [None] + [0.1] * 15, 1), (-3, [float("nan")] * 16, 1), (-2, [float("inf")] * 16, None)]


@pytest.mark.parametrize("n", [3, 500])
def test_codes_equal_plain_version(spark, monkeypatch, n):
    rows = made_up_vectors(n)
    monkeypatch.setattr(vector_codes, "BLOCK", 64)
    found = vector_codes.compress_vectors(vectors(spark, rows).repartition(4)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_codes(rows)


def test_shared_prefixes_change_no_distance():
    rng = np.random.default_rng(1)
    leaves = np.array(sorted(map(tuple, rng.integers(-3, 4, (3000, 5)))), np.int64)
    book = rng.integers(-3, 4, (6, 5))
    entry, distance = vector_codes.nearest_entries(leaves, book)
    plain = ((leaves[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_vectors_that_fit_no_codebook(spark):
    rows = [(1, [0.5] * 16, 1), (2, [0.5] * 8, 1), (3, [1e30] * 16, 2), (None, [0.25] * 16, None)]
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.compress_vectors(vectors(spark, rows)).collect()}
    assert found == {1: ("00" * 8, 0), 2: (None, None), 3: (None, None), None: ("01" * 8, 0)}
    assert vector_codes.compress_vectors(vectors(spark, rows).limit(0)).count() == 0
    assert vector_codes.compress_vectors(vectors(spark, [(1, [], 1)])).first().code is None
