"""Finding credentials by known patterns and by the formats those reveal.

Assignments to names such as ``token``, access keys and long hexadecimal
strings are found by pattern. The strings they hold are labelled examples of
what credentials look like here. From a prefix tree of such examples, states
whose futures can't be told apart statistically are merged (ALERGIA), which
leaves a probabilistic automaton of the format. Every other string of a text
that could be a credential is then scored by its likelihood under these
automata. It is marked when the examples themselves score no better, and when
it is far likelier as a credential than as one of the ordinary strings here.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.llm.rows import store
from delaykit.llm.spans import SPANS_SQL, Span, count_of, of_kinds, overlaps, span_array, span_text
from delaykit.llm.word_tokens import Remembered, slices
from delaykit.sources.tables import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_NAMES = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_WORTH_A_LOOK = re.compile(r"[0-9a-f]{32}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
KINDS = ("assign", "access", "hex")

#: Labelled examples that an automaton learns from, and the length up to which they serve.
EXAMPLES, EXAMPLE_LENGTH = 400, 1024
#: Strings up to this length are judged once and remembered.
REMEMBERED_LENGTH = 64
#: Chance of keeping two states apart that behave alike; smaller merges more.
SIGNIFICANCE = 0.01
#: Probability of a character that a state has never seen.
UNSEEN = 1e-6
#: Bits by which a string must be likelier as a credential: about one string in a thousand is taken to be one.
LEAST_EVIDENCE = 10.0
#: Characters that a candidate is made of, and how often they count as seen after each other without any text.
ALPHABET, ASSUMED_PAIRS = 67, 100


def known_credentials(text: str) -> list[tuple[Span, str]]:
    """Spans found by pattern and the credential in each, by start and then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(("assign", *m.span()), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(("access", *m.span()), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if HEX_WORTH_A_LOOK.search(text):
        found += [(("hex", *m.span()), m[0]) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found, key=lambda x: (x[0][1], KINDS.index(x[0][0])))


class FormatAutomaton:
    """A probabilistic automaton learnt from example strings.

    ``states[i]`` maps a character to (next state, probability), and None to
    the probability of ending there.
    """

    def __init__(self, examples: list[str]):
        self.count, self.ends, self.next = [0], [0], [{}]
        for example in examples:
            self._add(example)
        self._merge_compatible()
        self.states = [{None: self.ends[i] / max(1, self.count[i])} | {
            c: (t, self.uses[i][c] / self.count[i]) for c, t in self.next[i].items()} for i in range(len(self.next))]
        scores = sorted(self.score(e) for e in examples)
        self.threshold = scores[len(scores) // 50] if scores else math.inf

    def _add(self, example: str) -> None:
        state = 0
        for c in example:
            self.count[state] += 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                self.next.append({})
                self.count.append(0)
                self.ends.append(0)
            state = self.next[state][c]
        self.count[state] += 1
        self.ends[state] += 1

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether shares a/n and b/m differ by more than chance allows (Hoeffding)."""
        bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return abs(a / n - b / m) > bound

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.count[a], self.count[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                if self._differ(self.uses[a].get(c, 0), n, self.uses[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to the states that its strings now pass."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            for c, child in self.next[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + self.uses[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def _merge_compatible(self) -> None:
        self.uses = [{c: self.count[t] for c, t in own.items()} for own in self.next]
        kept, waiting, settled = [0], deque((0, c) for c in sorted(self.next[0])), {0}
        while waiting:
            parent, c = waiting.popleft()
            state = self.next[parent][c]
            if state in settled:
                continue
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                settled.add(state)
                waiting.extend((state, x) for x in sorted(self.next[state]))
            else:
                self.next[parent][c] = match
                before = {k: set(self.next[k]) for k in kept}
                self._fold(match, state)
                waiting.extend((k, x) for k in kept for x in sorted(set(self.next[k]) - before[k]))

    def bits(self, text: str) -> float:
        """Log2 probability of ``text`` and its end."""
        state, total = 0, 0.0
        for c in text:
            target, p = self.states[state].get(c, (state, 0.0))
            total += math.log2(p or UNSEEN)
            state = target
        return total + math.log2(self.states[state][None] or UNSEEN)

    def score(self, text: str) -> float:
        """Mean log2 probability of the characters of ``text`` and of its end."""
        return self.bits(text) / (len(text) + 1)


def _pairs(text: str) -> list[str]:
    """Each character with the one before it; a blank stands before the first and after the last."""
    return [a + b for a, b in zip(f" {text}", f"{text} ")]


class OrdinaryStrings:
    """How likely the corpus makes a string that is no credential, by pairs of neighbouring characters."""

    def __init__(self, pairs: dict[str, int]):
        self.pairs, self.firsts = pairs, Counter()
        for pair, n in pairs.items():
            self.firsts[pair[0]] += n

    def bits(self, text: str) -> float:
        """Log2 probability of ``text`` and its end."""
        return sum(math.log2((self.pairs.get(p, 0) + ASSUMED_PAIRS / ALPHABET) / (self.firsts[p[0]] + ASSUMED_PAIRS))
                   for p in _pairs(text))


class Formats:
    """Automata of the credentials found by pattern, and the ordinary strings they are told from."""

    def __init__(self, automata: dict[str, FormatAutomaton], ordinary: OrdinaryStrings):
        self.automata, self.ordinary = automata, ordinary

    def follows(self, text: str) -> bool:
        """Whether ``text`` looks like a credential."""
        fits = [a.bits(text) for a in self.automata.values() if a.score(text) >= a.threshold]
        return bool(fits) and max(fits) - self.ordinary.bits(text) >= LEAST_EVIDENCE


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Credentials found by pattern that can serve as examples, and character pairs of all other candidates, with counts."""
    for batch in slices(batches, "text"):
        found, others = Counter(), Counter()
        for text in batch.column("text").to_pylist():
            known = known_credentials(text or "")
            found.update((span[0], value) for span, value in known if len(value) <= EXAMPLE_LENGTH)
            spans = [span for span, _ in known]
            others.update(m[0] for m in CANDIDATE.finditer(text or "") if not (spans and overlaps(*m.span(), spans)))
        for string, n in others.items():
            for pair in _pairs(string):
                found["pair", pair] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string()),
             pa.array(found.values(), pa.int64())], ["kind", "value", "n"])


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> Formats:
    """An automaton for each kind, from ``examples`` distinct credentials of it, the first by a hash.

    Ordinary strings are counted over all texts.
    """
    strings = store(docs.select("text").mapInArrow(_strings, "kind string, value string, n long")
                    .groupBy("kind", "value").agg(F.sum("n").alias("n")), "credentials")
    learnt = {}
    for kind in KINDS:
        rows = strings.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        if rows:
            learnt[kind] = FormatAutomaton([r["value"] for r in rows])
    pairs = strings.where("kind = 'pair'").collect()  # ALPHABET squared rows at most
    return Formats(learnt, OrdinaryStrings({r["value"]: r["n"] for r in pairs}))


def find_credentials(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Spans of credentials in each text: doc_id and secrets (kind, start, end).

    Kinds are assign, access and hex for those found by pattern, and format for
    strings that follow a learnt format. A format span never overlaps another.
    Spans are ordered by start.

    A null or empty text has no spans. Without any labelled credential only the
    patterns apply. Rows that repeat a doc_id are searched one by one. Other
    columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, examples))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = formats.value.follows
        remembered = Remembered(follows)
        for batch in slices(batches, "text"):
            spans = []
            for text in batch.column("text").to_pylist():
                known = [span for span, _ in known_credentials(text or "")]
                own = [("format", *m.span()) for m in CANDIDATE.finditer(text or "")
                       if (remembered[m[0]] if len(m[0]) <= REMEMBERED_LENGTH else follows(m[0])) and not overlaps(*m.span(), known)]
                spans.append(sorted(known + own, key=lambda s: s[1]))  # stable: known ones keep their order
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), span_array(spans)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, secrets {SPANS_SQL}")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in the whole ``documents`` table, with counts and a digest of those found by pattern."""
    found = find_credentials(read_table(spark, data_dir, "documents", spread_rows=True))
    secrets = F.col("secrets")
    return found.select("doc_id", *(count_of(secrets, k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(span_text(of_kinds(secrets, *KINDS)), 256).alias("base_sha256"),
                        span_text(secrets).alias("spans"))
