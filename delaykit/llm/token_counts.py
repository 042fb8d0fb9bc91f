"""Exact token counts at every prefix of a text, by dynamic programming.

A text cut after any character is tokenized differently from the whole only in
its last word. Within a word the encoding of each prefix follows from those of
shorter prefixes: a byte-pair encoding that ends in token ``t`` is the encoding
of what comes before ``t``, followed by ``t``, provided that the vocabulary
would leave ``t`` and the token before it apart. So one pass over a word finds
the last token and the count of each of its prefixes, and one table of counts
answers every question about lengths, truncation and budgets of the text
without encoding anything again.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from delaykit.llm.word_tokens import (
    SPACES, Remembered, WordTokenizer, read_vocabulary, slices, tokenizer_of,
)
from delaykit.sources.tables import read_table

#: Tokens a document may have before it counts as over the limit.
TOKEN_LIMIT = 2048
WORD_END = "</w>"
#: Pieces whose prefix counts a worker process remembers; they take longer to work out than token ids.
REMEMBERED_PIECES = 800_000
#: Whether a token may stand within a word, at its end, or both.
INNER, FINAL = 1, 2


class PrefixCounter(WordTokenizer):
    """Counts the tokens of each prefix of a text."""

    def __init__(self, vocabulary: str):
        from tokenizers import models

        super().__init__(vocabulary)
        model = json.loads(vocabulary)["model"]
        tokens = model["vocab"]
        self.kinds = {t: INNER for t in tokens if not t.endswith(WORD_END)}
        for token in tokens:
            if token.endswith(WORD_END):
                end = token.removesuffix(WORD_END)
                self.kinds[end] = self.kinds.get(end, 0) | FINAL
        self.longest = max(map(len, self.kinds))
        self.latest = "", [None], [0], []
        self.inner_apart = self._apart_in(models.BPE(vocab=tokens, merges=[tuple(m) for m in model["merges"]]))
        self.final_apart = self._apart_in(self.model)
        self.piece_steps = Remembered(self._piece_steps, REMEMBERED_PIECES)
        words = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACES)
        self.parts_of = regex.compile(f"{words}|[{SPACES}]+").findall
        self.blank = regex.compile(f"[{SPACES}]").match
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    @staticmethod
    def _apart_in(model):
        """Tells whether ``model`` keeps two neighbouring tokens apart."""
        def apart(pair: tuple[str, str]) -> bool:
            found = model.tokenize(pair[0] + pair[1])
            return len(found) == 2 and len(found[0].value) == len(pair[0])
        return Remembered(apart)

    def word_counts(self, word: str) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]`` and so on, each taken as a whole word.

        What the word before this one had in common with it is not worked out
        again, so words are best asked for in alphabetical order.
        """
        symbols = self.as_symbols(word)
        before, last, count, whole = self.latest
        shared = 0
        for a, b in zip(before, symbols):
            if a != b:
                break
            shared += 1
        del last[shared + 1:], count[shared + 1:], whole[shared:]
        self.latest = symbols, last, count, whole
        kind_of, inner_apart, final_apart = self.kinds.get, self.inner_apart, self.final_apart
        for end in range(shared + 1, len(symbols) + 1):
            missing = INNER | FINAL
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end]
                fits = kind_of(token, 0) & missing
                if fits & INNER and (not start or inner_apart[last[start], token]):
                    inner, missing = start, missing - INNER
                if fits & FINAL and (not start or final_apart[last[start], token]):
                    final, missing = start, missing - FINAL
                if not missing:
                    break
            last.append(symbols[inner:end])
            count.append(count[inner] + 1)
            whole.append(count[final] + 1)
        if word.isascii():
            return whole.copy()
        return [whole[e - 1] for e in np.cumsum([len(c.encode()) for c in word]).tolist()]

    def counts(self, text: str) -> list[int]:
        """Tokens of each prefix of a text that is lower-cased, composed and free of special strings."""
        found, before = [], 0
        for part in self.parts_of(text):
            if self.blank(part):
                counts = [0] * len(part)
            elif part[0] == "'" and part[-1].isalpha():  # an ending such as 're falls apart when cut
                counts = [sum(len(self.word_ids(w)) for w in self.words_of(part[:k])) for k in range(1, len(part) + 1)]
            else:
                counts = self.word_counts(part)
            found += [before + c for c in counts]
            before = found[-1]
        return found

    def composed_counts(self, text: str) -> list[int]:
        """The same for a text in any form; a prefix that ends inside a combined character counts without it."""
        characters = [unicodedata.normalize("NFC", x) for x in regex.findall(r"\X", text)]
        lower = ["".join(c.lower() for c in x) for x in characters]
        counts = [0, *self.counts("".join(lower))]
        found, end = [], 0
        for raw, part in zip(regex.findall(r"\X", text), lower):
            found += [counts[end]] * (len(raw) - 1)
            end += len(part)
            found.append(counts[end])
        return found

    def text_steps(self, text: str) -> np.ndarray:
        """The steps of any text; special strings are one token each once they are complete."""
        found, before = [0], 0
        parts = self.cut_special(text)
        for ordinary, special in zip(parts[::2], [*parts[1::2], ""]):
            counts = self.composed_counts(ordinary + special)
            if special:
                complete = self.composed_counts(ordinary)[-1] if ordinary else 0
                counts[-1] = complete + 1
            found += [before + c for c in counts]
            before = found[-1]
        return np.diff(found, prepend=0).astype("<i2")

    def _piece_steps(self, piece: str) -> bytes:
        joined = piece.startswith(self.JOINED)
        counts = [0, *self.counts(piece.lstrip(self.JOINED))]
        steps = [b - a for a, b in zip(counts, counts[1:])]
        return array("h", steps if joined else [0, *steps]).tobytes()

    def prefix_steps(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """By how much the count changes with each character, after a 0 for the empty prefix."""
        return self.by_text(texts, self.piece_steps, "<i2", self.text_steps)


def prefix_token_counts(docs: DataFrame, limit: int = TOKEN_LIMIT, vocabulary_path: str | None = None,
                        with_steps: bool = True) -> DataFrame:
    """Token counts of each document at its end and, as a table, at every prefix.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit, fits_chars (length
    in characters of the longest prefix of at most ``limit`` tokens) and, with
    ``with_steps``, prefix_steps: little-endian 16-bit changes of the count,
    whose running sum at index k is the exact count of the first k characters.

    A null text counts as empty: no tokens, one step of 0. A prefix that ends
    inside a combined character counts like the one before that character.
    Rows that repeat a doc_id are counted one by one. Other columns are not read.
    """
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokenizer_of(vocabulary, PrefixCounter)
        for batch in slices(batches, "text"):
            totals, fits, kept = [], [], []
            for steps in counter.prefix_steps(batch.column("text")):
                total = int(steps.sum())
                totals.append(total)
                fits.append(len(steps) - 1 if total <= limit else int(np.flatnonzero(np.cumsum(steps) <= limit)[-1]))
                if with_steps:
                    kept.append(steps.tobytes())
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            columns = [batch.column("doc_id"), pc.cast(sizes, pa.int64()), pa.array(totals, pa.int64()),
                       pa.array([t > limit for t in totals], pa.bool_()), pa.array(fits, pa.int64())]
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"]
            if with_steps:
                columns.append(pa.array(kept, pa.binary()))
                names.append("prefix_steps")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean, fits_chars long"
    return docs.select("doc_id", "text").mapInArrow(count, schema + (", prefix_steps binary" if with_steps else ""))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return prefix_token_counts(read_table(spark, data_dir, "documents", spread_rows=True), with_steps=False)
