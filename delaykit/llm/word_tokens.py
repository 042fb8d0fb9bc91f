"""Tokenizing many texts word by word.

The vocabulary this module serves splits texts at white space and never merges
across it. So the tokens of a text are the tokens of its words, and each
distinct word has to be encoded only once in a worker process. Results equal
those of the ``tokenizers`` library for the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

#: Distinct words that a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Bytes of text that are worked on at once.
SLICE_BYTES = 3_000_000
#: White space as Unicode defines it; Python adds four control characters.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of letters, then for each word in the texts its number there and its text.

    The empty word may be among them.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    lists = pc.split_pattern(letters, " ")
    coded = lists.flatten().dictionary_encode()
    return (coded.dictionary.to_pylist(), coded.indices.to_numpy(),
            np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())))


def laid_out(values: list[bytes], codes: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The items of ``values[c]`` for each code c in a row, and where those of each code begin (and the last end)."""
    items = np.frombuffer(b"".join(values), kind)
    lengths = np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(kind).itemsize
    each = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    begins = np.cumsum(lengths) - lengths
    return items[np.repeat(begins[codes] - ends[:-1], each) + np.arange(ends[-1])], ends


def read_vocabulary(spark: SparkSession, path: str | None = None):
    """The tokenizer file as a broadcast string; by default the word vocabulary in TOKENIZER_DIR.

    Such a file holds a vocabulary of fixed size, a few MB at most.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class Remembered(dict):
    """Results by key, computed on first use and forgotten together at ``limit`` keys."""

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Encodes texts with a vocabulary that marks word ends.

    Texts are lower-cased and split at spaces, and a full stop or comma that
    ends a word is split off too, since the vocabulary keeps it apart anyway.
    That leaves few distinct pieces. JOINED marks a piece that followed the
    one before it without a space.
    """

    JOINED = "\x00"

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.model = self.library.model
        config = json.loads(vocabulary)
        self.special = [t["content"] for t in config["added_tokens"]]
        splits = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACES)
        self.words_of = regex.compile(splits).findall
        self.symbols = dict(enumerate(byte_symbols()))
        self.piece_ids = Remembered(self._piece_ids)

    def plain(self, text: str) -> bool:
        """Whether the library only lower-cases ``text`` character by character before it splits it."""
        return self.JOINED not in text and "<|" not in text and (
            text.isascii() or ("\u0130" not in text and unicodedata.is_normalized("NFC", text)))

    def as_symbols(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.symbols)

    def word_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(self.as_symbols(word))]

    def _piece_ids(self, piece: str) -> bytes:
        piece = piece.lstrip(self.JOINED)
        if piece.isalpha():
            return array("I", self.word_ids(piece)).tobytes()
        return array("I", [i for w in self.words_of(piece) for i in self.word_ids(w)]).tobytes()

    def token_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a null has none."""
        def whole(text: str) -> np.ndarray:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.by_text(texts, self.piece_ids, "<u4", whole)

    def by_text(self, texts: pa.Array, values: Remembered, kind: str, whole) -> Iterator[np.ndarray]:
        """For each text the values of its pieces in a row, or ``whole(text)`` where it isn't plain."""
        texts = pc.fill_null(texts, "")
        odd = {i: t for i, t in enumerate(texts.to_pylist()) if not self.plain(t)}
        if odd:
            texts = pc.if_else(pa.array([i in odd for i in range(len(texts))]), "", texts)
        lists = pc.split_pattern(pc.replace_substring_regex(
            pc.utf8_lower(texts), r"(\pL)([.,])(\s)", f"\\1 {self.JOINED}\\2\\3"), " ")
        pieces = lists.flatten().dictionary_encode()
        names = pieces.dictionary.to_pylist()
        for name in sorted(n for n in names if n not in values):
            values[name]
        blobs = list(map(values.__getitem__, names))
        items, ends = laid_out(blobs, pieces.indices.to_numpy(), kind)
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            yield whole(odd[i]) if i in odd else items[start:end]


_TOKENIZERS: dict[tuple, object] = {}


def tokenizer_of(vocabulary, kind: type = WordTokenizer):
    """The worker's own tokenizer for a broadcast vocabulary, built once in a process."""
    key = (kind, hash(vocabulary.value))
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = kind(vocabulary.value)
    return _TOKENIZERS[key]


def forget_tokenizers() -> None:
    """Free the tokenizers of an earlier job in this worker process, with all words that they remember."""
    _TOKENIZERS.clear()


def slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``slice_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
