"""The corpus pipeline from documents to packed sequences, on the smallest tables."""

from __future__ import annotations

import string

import corpus_pipeline
from delaykit.sources.tables import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_pipeline_packs_each_kept_text_once(spark, tiny):
    texts = {r["doc_id"]: (r["text"] or "").translate(LOWER) for r in read_table(spark, tiny, "documents").collect()}
    pieces = corpus_pipeline.run(spark, tiny).collect()
    kept = {r["doc_id"] for r in pieces}
    assert 0.5 * len(set(texts.values())) < len(kept) < len(texts)
    assert len({texts[i] for i in kept}) == len(kept)
    assert len({(r["doc_id"], r["piece"]) for r in pieces}) == len(pieces)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
