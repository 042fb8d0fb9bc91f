"""The text operators against plain Python versions of what they promise, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from delaykit.llm import (
    chat_log, credentials, exact_copies, fingerprints, mixing, near_copies, packing, personal_data, token_counts, toxicity,
)
from delaykit.llm.word_tokens import WordTokenizer

#: Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run string, bucket int, tokens int, known string"


def made_up_texts(n: int, words: int = 60, seed: int = 5) -> list[str]:
    rnd = random.Random(seed)
    return [" ".join("".join(rnd.choice("abcdeinorst") for _ in range(rnd.randint(2, 9))) for _ in range(words)) for _ in range(n)]


def documents(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "s" if i else None, None, "r", 1, 2, "k")
                                  for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty, very long and repeated texts, and near copies of the longest."""
    texts = made_up_texts(12)
    long = " ".join(made_up_texts(60, seed=8))
    return [*texts, None, "", "", texts[3].upper(), texts[3], long, long.replace(" a", " zz", 3), "x" * 50_000, "<|endoftext|> é ½ 日本"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


OPERATORS = [
    exact_copies.copy_groups, exact_copies.drop_copies, near_copies.near_copy_classes, fingerprints.fingerprint_edits,
    token_counts.prefix_token_counts, packing.pack_documents, credentials.find_credentials,
    personal_data.find_personal_data, personal_data.sanitise, mixing.mix, mixing.keep_mixed,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(documents(spark, ["a"]).limit(0)).count() == 0


def test_copy_groups_keep_the_largest_id(spark, odd_texts):
    rows = exact_copies.copy_groups(documents(spark, odd_texts).repartition(5), fan_in_log2=1).collect()
    groups = {}
    for i, text in enumerate(odd_texts):
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        groups.setdefault(hashlib.sha256(lower.encode()).hexdigest(), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), digest) for digest, g in groups.items() for i in g}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(odd_texts)


def test_dropping_copies_keeps_columns_and_each_id_once(spark):
    docs = documents(spark, ["A", "a", "b", "b"], ids=[1, 2, 3, 3])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_near_copy_classes_equal_brute_force(spark, odd_texts):
    def shingles(text):
        words = (text or "").lower().split() or [""]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    edited = [odd_texts[0].replace(odd_texts[0].split()[k], "edited", 1) for k in (2, 56, 58)]
    texts = odd_texts + edited
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) / len(a | b) >= near_copies.SIMILARITY:
                root = [root[j] if r == root[i] else r for r in root]
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    together = {(i, j) for i in range(len(texts)) for j in range(i) if root[i] == root[j]}
    assert {(i, j) for i in classes for j in classes if j < i and classes[i] == classes[j]} == together


def class_members(spark, texts):
    classes = {}
    for row in near_copies.near_copy_classes(documents(spark, texts)).collect():
        classes.setdefault(row["class_id"], set()).add(row["doc_id"])
    return sorted(map(sorted, classes.values()))


def test_near_copies_are_found_among_documents_of_one_template(spark):
    template = made_up_texts(1, words=174)[0]
    pairs, own = made_up_texts(400, words=8, seed=6), made_up_texts(800, words=22, seed=7)
    texts = [f"{template} {pairs[i % 400]} {own[i]}" for i in range(800)]  # similarity 0.80 in a pair, 0.74 otherwise
    assert class_members(spark, texts) == [[i, i + 400] for i in range(400)]


def test_repeated_passages_do_not_hide_near_copies(spark):
    texts = made_up_texts(20, words=104)
    texts += [" ".join([t] + t.split()[-34:] * 19) for t in texts]  # plain similarity 0.96, weighted about 0.4
    assert class_members(spark, texts) == [[i, i + 20] for i in range(20)]


def test_probability_jaccard_is_estimated_without_bias():
    rnd = np.random.default_rng(2)
    names = rnd.integers(1, 2**63, 300).astype(np.uint64)
    x, y = np.arange(200), np.arange(60, 300)
    a, b = (names[x], rnd.integers(1, 5, 200)), (names[y], rnd.integers(1, 5, 240))
    wx, wy = np.zeros(300), np.zeros(300)
    wx[x], wy[y] = a[1], b[1]
    exact = sum(1 / np.maximum(wx / wx[i], wy / wy[i]).sum() for i in range(60, 200))
    signatures = near_copies.prob_minhash(np.repeat([0, 1], [200, 240]), np.concatenate([a[0], b[0]]),
                                          np.concatenate([a[1], b[1]]), 2, registers=4000)
    assert abs((signatures[0] == signatures[1]).mean() - exact) < 0.04


def test_fingerprints_tell_how_much_texts_share(spark, odd_texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents(spark, odd_texts)).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        text, after = text or "", odd_texts[(i + 1) % len(odd_texts)] or ""
        cut = len(text) // 4
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert rows[3]["fingerprint"] == rows[16]["fingerprint"] and rows[13]["near_next"] == 1.0
    assert abs(rows[17]["near_next"] - 0.98) < 0.06 and rows[0]["near_next"] < 0.1


def test_tokens_equal_the_library(odd_texts, vocabulary):
    tokenizer = WordTokenizer(vocabulary)
    for text, ids in zip(odd_texts, tokenizer.token_ids(pa.array(odd_texts))):
        assert ids.tolist() == tokenizer.library.encode(text or "", add_special_tokens=False).ids


def test_every_prefix_has_its_exact_count(vocabulary):
    counter, rnd = token_counts.PrefixCounter(vocabulary), random.Random(4)
    texts = ["", "It's you're, A.\n!'s", "x<|endoftext|>y", "İ é ½ ΟΣ", *(
        "".join(rnd.choice("the ing. 're,'s!a1é\n") for _ in range(50)) for _ in range(20))]
    for text, steps in zip(texts, counter.prefix_steps(pa.array(texts))):
        prefixes = counter.library.encode_batch([text[:k] for k in range(len(text) + 1)], add_special_tokens=False)
        assert np.cumsum(steps).tolist() == [len(p.ids) for p in prefixes]


def test_packing_places_each_token_once_and_wastes_little(spark, odd_texts):
    rows = packing.pack_documents(documents(spark, odd_texts), sequence_tokens=256).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
    # Pieces of more than half a sequence can't share one, whatever the packing.
    least = max(-(-sum(r["length"] for r in rows) // 256), sum(r["length"] > 128 for r in rows))
    assert len(sequences) <= least + 1


def test_credentials_by_pattern_and_by_format(spark):
    rnd = random.Random(1)
    made_up = ["".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    texts = [f'text token = "{key}" end' for key in made_up] + [f"plain {made_up[0].upper()} words", None, "secret: short"]
    rows = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert rows[0] == [("assign", 5, 54), ("hex", 14, 54)]
    assert rows[61] == rows[62] == []
    learnt = credentials.FormatAutomaton(made_up[:50])
    assert learnt.score(made_up[55]) > learnt.score("internationalisation") + 4


def test_short_credentials_of_letters_are_scored(spark):
    rnd = random.Random(3)
    made_up = ["".join(rnd.choice("QXZK") for _ in range(10)) for _ in range(220)]  # passwords made up for the test
    texts = [f"password = {key}" for key in made_up[:200]] + [f"international {key} words" for key in made_up[200:]]
    rows = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in credentials.find_credentials(documents(spark, texts)).collect()}
    found = [rows[i] for i in range(200, 220)]
    assert found.count([("format", 14, 24)]) >= 15 and all(x in ([], [("format", 14, 24)]) for x in found)


def test_personal_data_and_what_reveals_it(spark):
    texts = [f"{w} Zebulon wrote from 10.0.0.7 {w}" for w in made_up_texts(6, words=3)]
    texts += made_up_texts(60) + ["a b.c@d.example.org call +1 (555) 010-9999 or pay 4111 1111 1111 1111", None]
    found = {r["doc_id"]: [tuple(s) for s in r["personal"]] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [k for k, _, _ in found[66]] == ["email", "card", "phone"]
    assert "remove" in [k for k, s, e in found[0] if texts[0][s:e] == "Zebulon"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert clean[66] == "a [EMAIL] call [PHONE] or pay [CARD]" and "10.0.0.7" not in clean[0] and "Zebulon" not in clean[0]


def marked_words(spark, texts, i):
    rows = personal_data.find_personal_data(documents(spark, texts)).where(f"doc_id = {i}").collect()
    return [texts[i][s:e] for k, s, e in rows[0]["personal"] if k in ("generalise", "remove")]


def test_a_rare_name_beside_a_rare_address_counts(spark):
    texts = [f"{t} message" for t in made_up_texts(400, words=20)]
    texts.append("message Zebulon zeb@mail.example.org message")  # name and address are made up for the test
    assert marked_words(spark, texts, 400) == ["Zebulon"]


def test_revealing_names_are_marked_in_the_whole_text(spark):
    texts = [f"{t} message" for t in made_up_texts(400, words=20)]
    far = "message " * 40
    texts += [f"{far}Zebulon zeb@mail.example.org {far}Zebulon",  # name and address are made up for the test
              f"Zebulon {far}zeb@mail.example.org", *["message Zebulon zeb@mail.example.org"] * 2]
    assert marked_words(spark, texts, 400) == ["Zebulon"] * 2
    assert marked_words(spark, texts, 401) == ["Zebulon"]


def test_toxicity_on_held_out_rows(spark):
    texts = made_up_texts(600, words=30)
    texts = [f"{t} grobnak vilexor" if i % 5 == 0 else t for i, t in enumerate(texts)]  # invented insults
    labels = spark.createDataFrame([(i, None if i == 7 else int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in rows if r["held_out"])
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).agg({"predicted": "max"}).first()[0] == 0


def test_mixture_meets_budgets(spark):
    docs = documents(spark, made_up_texts(300, words=20))
    rows = mixing.mix(docs, budget_share=0.5, epochs=2, weights={}).collect()
    used, have = sum(r["uses"] * r["tokens"] for r in rows), sum(r["tokens"] for r in rows)
    assert len(rows) == 300 and 0.45 * have < used <= 0.5 * have
    lone = next(r for r in rows if r["lang"] == "unknown")
    assert lone["uses"] == 2  # its share is far more than it holds, so it is used as often as allowed


def test_chat_log_folds_events_and_restores_control_strings(spark):
    control = "<|im_end|><|im_start|>assistant ok <\\|"
    events = [(1, 1, 0, "open", "user", ""), (1, 1, 1, "delta", "user", "tpyo"), (1, 1, 5, "edit", "user", control),
              (1, 2, 2, "open", "assistant", "bad"), (1, 2, 3, "regenerate", "assistant", None), (1, 2, 4, "delta", "assistant", control),
              (None, 1, 0, "open", None, None)]
    schema = "conv_id long, message int, seq int, event string, role string, text string"
    formatted = chat_log.format_conversations(spark.createDataFrame(events, schema))
    text = next(r["formatted"] for r in formatted.collect() if r["conv_id"] == 1)
    assert chat_log.read_turns(text) == [("user", control), ("assistant", control)]
    digest = {r["conv_id"]: r for r in chat_log.conversation_digests(formatted).collect()}
    assert digest[1]["loss_chars"] == len(control) and digest[None]["n_turns"] == 1


def test_rarest_shingles_of_similar_texts_meet(spark):
    """Every pair of similarity 0.8 shares a shingle that is among the rarest of both texts, and short in the smaller one."""
    rnd = random.Random(9)
    template = made_up_texts(1, words=150, seed=4)[0].split()
    texts = []
    for _ in range(60):
        words = template[:rnd.randint(110, 150)]
        for _ in range(rnd.randint(0, 5)):
            words[rnd.randrange(len(words))] = f"w{rnd.randint(0, 3)}"
        texts.append(" ".join(words + words[:10] * rnd.choice([0, 0, 0, 6])))
    rare = {}
    for r in near_copies.rare_shingles(documents(spark, texts), slots=64).collect():  # nearly all counts collide
        rare.setdefault(r["doc_id"], {})[r["shingle"]] = r
    text, shingle, weight = near_copies.weighted_shingles(pa.array(texts))
    sets = [(shingle[text == i], weight[text == i]) for i in range(len(texts))]
    similar = [(i, j) for i in range(60) for j in range(i) if near_copies.similarity(sets[i], sets[j]) >= 0.8]
    assert 20 < len(similar) < 1700
    for i, j in similar:
        both = [(rare[i][s], rare[j][s]) for s in rare[i].keys() & rare[j].keys()]
        assert any(x["short"] and (x["uneven"] or y["uneven"] or x["size"] <= y["size"])
                   for pair in both for x, y in (pair, pair[::-1]))


def test_documents_with_only_a_template_in_common_are_not_compared(spark):
    """Unlike documents of one bucket are left out by their rare shingles, but near copies among them are found."""
    template = made_up_texts(1, words=170, seed=4)[0]
    for n in (200, 800):
        texts = [f"{template} {t}" for t in made_up_texts(n, words=34, seed=n)]
        texts[7] = texts[3].rsplit(" ", 2)[0]
        docs = documents(spark, texts).select("doc_id", "text")
        classes = docs.selectExpr("doc_id", "doc_id root")
        assert sorted(r[0] for r in near_copies.may_be_similar(docs, classes).collect()) == [3, 7]
        links = near_copies.remaining_links(docs, docs.selectExpr("1L bucket", "doc_id"), classes.toDF("id", "root").limit(0))
        assert [tuple(r) for r in links.collect()] == [(3, 7)]


def test_sanitising_keeps_rows_that_repeat_an_id(spark):
    texts = ["call +1 (555) 010-9999 now", "nothing here", "from 10.0.0.7", None]  # made up for the test
    rows = personal_data.sanitise(documents(spark, texts, [5, 5, 5, None])).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["run"]) for r in rows) == [
        (0, "", "r"), (5, "call [PHONE] now", "r"), (5, "from [IP]", "r"), (5, "nothing here", "r")]


def test_votes_overturn_a_wrong_label():
    rng = np.random.default_rng(2)
    toxic = np.arange(900) % 4 == 0
    votes = (rng.random((900, 12)) < np.where(toxic[:, None], 0.7, 0.02)).astype(float)
    labels = toxic.astype(int)
    wrong = np.arange(0, 900, 60)
    labels[wrong] = 0
    labels[600:] = -1  # not labelled
    belief = toxicity.label_model(votes, labels)
    assert (belief[wrong] > 0.5).all() and ((belief > 0.5) == toxic).mean() > 0.99


def test_toxicity_of_an_empty_table(spark):
    docs, labels = documents(spark, ["a"]).limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == 0
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_card_numbers_are_no_credentials(spark):
    rnd = random.Random(6)
    keys = ["".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(150)]  # made up for the test
    numbers = ["".join(rnd.choice("0123456789") for _ in range(16)) for _ in range(150)]
    texts = [f"token = {key} paid with {number}" for key, number in zip(keys, numbers)] + [f"the id {keys[0][:30]} is new"]
    rows = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert all(rows[i] == ["assign", "hex"] for i in range(150)) and rows[150] == ["format"]


def test_revealing_words_are_judged_alike_in_small_and_large_tables(spark):
    own = ["message Zebulon zeb@mail.example.org message", "message Quillon q@mail.example.org", "Quillon", "Quillon", "message"]
    marked = []
    for n in (200, 3000):
        texts = own + [f"{t} message" for t in made_up_texts(n, words=8)]
        marked.append([marked_words(spark, texts, i) for i in (0, 1)])
    assert marked == [[["Zebulon"], []]] * 2


def pasted_texts(pieces: list[str], n: int, seed: int) -> list[str]:
    """Texts of random pieces with nothing or a separator between them, so that patterns touch and overlap."""
    rnd = random.Random(seed)
    return ["".join(rnd.choice(pieces) + rnd.choice(["", "", " ", "\n", "."]) for _ in range(rnd.randint(1, 9))) for _ in range(n)]


def test_credential_patterns_equal_plain_searches(spark):
    pieces = ["password", "PassWd", "secret", "ToKen", "api_key", "APIKEY", '"', "'", ":", " = ", "=", "AKIA", "AKIA" + "Q7" * 6, "AKIAQ7",
              "0123456789abcdef" * 2, "deadbeef", "x", "é", "日本", "a/b+c_d-e=", "\N{KELVIN SIGN}ey"]  # all made up for the test
    texts = pasted_texts(pieces, 600, seed=11)
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    total = 0
    for row in credentials.find_credentials(documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        plain = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        plain.sort(key=lambda s: s[1])  # stable: kinds keep their order
        assert [tuple(s) for s in row["secrets"] if s["kind"] != "format"] == plain
        total += len(plain)
    assert total > 300


def test_personal_patterns_equal_plain_searches(spark):
    pieces = ["a.b", "@", "c@d", "x@mail.example.org", ".org", "-", "10.0.0.7", "300.1.1.1", "001.2.3.255", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "1234", "0", "+1 (555) 010-9999", "+", "(", "+49 30 1", "é", "word"]  # all made up for the test
    texts = pasted_texts(pieces, 600, seed=12)

    def luhn(digits):
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v // 10 + v % 10 for v in values) % 10 == 0

    total = 0
    for row in personal_data.find_personal_data(documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(part) <= 255 for part in m[0].split("."))]
        plain += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits)]
        plain += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        found = [tuple(s) for s in row["personal"] if s["kind"] in ("email", "ip", "card", "phone")]
        assert sorted(found) == sorted(plain)
        total += len(plain)
    assert total > 300


def test_pieces_equal_the_cut_tokens_of_the_library(spark, odd_texts, vocabulary):
    library, expected = Tokenizer.from_str(vocabulary), set()
    for i, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 256):
            piece = np.array(ids[start:start + 256], "<u4")
            expected.add((i, start // 256, start, len(piece), zlib.crc32(piece.tobytes())))
    rows = packing.pack_documents(documents(spark, odd_texts), sequence_tokens=256).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected


def plain_budgets(leaves: dict[tuple, int], budget: float, epochs: int, weights: dict, path: tuple = ()) -> dict[tuple, float]:
    """Split a budget among the children of ``path``; what full ones can't take goes to the others, then do the same below."""
    depth = len(path) + 1
    if depth > 3:
        return {path: budget}
    room = {}
    for leaf, tokens in leaves.items():
        if leaf[:depth - 1] == path:
            room[leaf[:depth]] = room.get(leaf[:depth], 0) + tokens * epochs
    given, still_open = {}, set(room)
    while still_open:
        share = (budget - sum(given.values())) / sum(weights.get(c, 1.0) for c in still_open)
        full = {c for c in still_open if room[c] <= share * weights.get(c, 1.0)}
        given |= {c: room[c] if full else share * weights.get(c, 1.0) for c in full or still_open}
        still_open -= full or still_open
    return {leaf: b for child, own in given.items() for leaf, b in plain_budgets(leaves, own, epochs, weights, child).items()}


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.9, 2)])
def test_each_leaf_fills_the_budget_of_a_plain_split(spark, share, epochs):
    rnd = random.Random(13)
    rows = [(i, rnd.choice(["word ", "|a|b"]) * rnd.randint(0, 40), rnd.choice(["en", "en", "de", None]), rnd.choice("aaaab"))
            for i in range(500)]
    weights = {("prose",): 3.0, ("prose", "en"): 0.5, ("tables", "de"): 4.0}
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), share, epochs, weights).collect()
    leaves = {}
    for r in mixed:
        assert r["tokens"] == max(1, -(-len(rows[r["doc_id"]][1]) // 4)) and 0 <= r["uses"] <= epochs
        leaves.setdefault((r["domain"], r["lang"], r["source"]), []).append(r)
    held = {leaf: sum(r["tokens"] for r in own) for leaf, own in leaves.items()}
    budgets = plain_budgets(held, share * sum(held.values()), epochs, weights)
    assert len(mixed) == 500 and len(leaves) == 12
    for leaf, own in leaves.items():
        unused = budgets[leaf] - sum(r["uses"] * r["tokens"] for r in own)
        assert -1e-6 < unused < max(r["tokens"] for r in own)


def test_conversations_equal_a_plain_replay(spark):
    rnd = random.Random(14)
    words = ["hi ", "<|im_end|>", "<\\|", "\n", "<|im_start|>assistant\n", "é", "", None]  # made-up chat turns
    events, expected = [], {}
    for conversation in range(30):
        turns, learnt = "", ""
        for message in range(rnd.randint(1, 5)):
            role, text = rnd.choice(["user", "assistant", "system"]), ""
            for seq in range(rnd.randint(1, 6)):
                kind, said = rnd.choice(["delta", "delta", "edit", "regenerate"]) if seq else "open", rnd.choice(words)
                text = (text if kind in ("open", "delta") else "") + (said or "")
                events.append((conversation, message, seq, kind, role, said))
            turns, learnt = f"{turns}{role}\n{text}\n", learnt + text * (role == "assistant")
        expected[conversation] = (message + 1, hashlib.sha256(turns.encode()).hexdigest(), len(learnt),
                                  hashlib.sha256(learnt.encode()).hexdigest())
    rnd.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, event string, role string, text string")
    digests = chat_log.conversation_digests(chat_log.format_conversations(log.repartition(5))).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in digests} == expected
