"""Names matched through shared pieces against a comparison of all names."""

from __future__ import annotations

import random

from delaykit.operators.name_matching import match_cards
from delaykit.plans import page_jobs as pj
from delaykit.sources.html_pages import extract_review_cards
from delaykit.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_matches(cards, reviews):
    def compared(name):
        return "".join(c for c in (name or "").lower() if c.isalpha() or c.isdecimal())

    listed = [(compared(n), c and c.strip(), i) for i, c, n in reviews if compared(n)]
    near, found = {}, {}
    for page, index, code, name in cards:
        name = compared(name)
        if not name:
            continue
        if name not in near:
            near[name] = [(d, c, i) for n, c, i in listed if 10 * (d := distance(name, n)) <= max(len(name), len(n))]
        best = min(((d, code is None or c != code.strip(), i) for d, c, i in near[name]), default=(None, None, None))
        found[page, index] = (code, best[2], best[0])
    return found


def as_dict(rows):
    return {(r.page_id, r.card_index): (r.iata_code, r.review_id, r.distance) for r in rows.collect()}


def test_made_up_names(spark):
    rnd = random.Random(6)
    names = ["".join(rnd.choice("abcdé 日x-") for _ in range(rnd.randint(1, 45))) for _ in range(80)] + ["Foo Air", "foo-air!", "", None]
    reviews = [(i, rnd.choice(["AA", " BB", "yy", None]), n) for i, n in enumerate(names)]
    cards = []
    for i in range(500):
        name = list(rnd.choice(names[:-1]))
        for _ in range(rnd.randint(0, 5)):  # spelling mistakes made up for the test
            at = rnd.randint(0, len(name))
            name[at:at + rnd.randint(0, 1)] = rnd.choice(["", "z", "A", "."])
        cards.append((i // 7, i % 7, rnd.choice(["AA", "BB ", None]), "".join(name)))
    found = match_cards(spark.createDataFrame(cards, "page_id long, card_index int, iata_code string, carrier_name string"),
                        spark.createDataFrame(reviews, "review_id int, iata_code string, carrier_name string"))
    expected = plain_matches(cards, reviews)
    assert sum(d is not None and d > 1 for _, _, d in expected.values()) > 10
    assert as_dict(found) == expected


def test_crawled_cards(spark, sf001):
    cards = extract_review_cards(read_table(spark, sf001, "review_pages")).select("page_id", "card_index", "iata_code", "carrier_name")
    reviews = read_table(spark, sf001, "carrier_reviews").select("review_id", "iata_code", "carrier_name")
    assert as_dict(pj.carrier_name_matching(spark, sf001)) == plain_matches(map(tuple, cards.collect()), list(map(tuple, reviews.collect())))
