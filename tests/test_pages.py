"""Extraction from stored pages: hand-written markup, and every real page without errors.

The pages below are made up for the tests.
"""

from __future__ import annotations

from delaykit.plans import page_jobs as pj
from delaykit.sources import html_pages as hp
from delaykit.sources.dimensions import reviews_from_cards

BASE = "https://flight-reviews.example.com"

CARDS = """<html><body><script>var x = "<div class='prw_airlines_airline_lander_card'>";</script>
<div class="x prw_airlines_airline_lander_card"><i class="airlineData" data-iata="C1"></i>
<i class="airlineName" data-name="Foo &amp; Sons Air"></i><i class="ui_bubble_rating b" alt="3.5 of 5 bubbles"></i>
<p class="airlineReviews"> 1,234 reviews</p></div>
<div class="prw_airlines_airline_lander_card"><i class="airlineName" data-name="Bår Air"></i>
<p class="airlineReviews">9.700 reviews</p></div></body></html>"""

CODES = """<table class="other"><tr><td>X</td></tr></table>
<table class="wikitable sortable"><tr><th>Code</th></tr>
<tr><td>AAA</td><td>KAAA</td><td><a href="/w">Foo</a> Field</td><td>p</td><td>t</td><td>d</td></tr>
<tr><td>BBB</td><td>KBBB</td><td>Bar</td><td>p</td><td>t</td></tr>
<tr><td>CCC</td><td></td><td>Saint &#8211; Cee</td><td></td><td></td><td></td></tr></table>
<table class="wikitable"><tr><td>ZZZ</td><td></td><td>Z</td><td></td><td></td><td></td></tr></table>"""

LINKS = """<nav><a href="/section/x">x</a></nav><div class="a_z_col_group"><ul>
<li><a href="/airport-reviews/foo">Foo</a></li><li><a>no href</a></li>
<li><a href="https://elsewhere.example.org/bar">Bar</a></li></ul></div>"""

SUMMARY = """<div class="comp_review-header"><div class="review-info"><div class="review-heading">
<h1> Foo Field &amp; Co </h1></div><div class="rating-totals"><b itemprop="ratingValue">7</b></div>
<b itemprop="reviewCount">42</b></div></div>"""

RANKS = """<table><tr><th>#</th></tr><tr><td class="column-1">4</td><td><a href="/r/4">Foo Field</a></td></tr>
<tr><td class="column-1">12=</td><td><a>Bar</a> <a>Baz</a></td></tr><tr><td class="column-1"> 5 </td><td>none</td></tr></table>"""


def test_review_cards():
    assert hp.review_cards(CARDS) == [(1, "C1", "Foo & Sons Air", "3.5 of 5 bubbles", 1234),
                                      (2, None, "Bår Air", None, 9700)]


def test_code_table():
    assert hp.code_table_rows(CODES) == [(2, "AAA", "Foo Field"), (4, "CCC", "Saint – Cee")]
    assert hp.code_table_rows("<p>no table</p>") == []


def test_links():
    assert hp.directory_links(LINKS, BASE) == [(1, BASE + "/airport-reviews/foo"),
                                               (2, "https://elsewhere.example.org/bar")]


def test_summary():
    assert hp.review_summary(SUMMARY) == ("Foo Field & Co", 7, 42)
    assert hp.review_summary("<h1>Other</h1>") == (None, None, None)


def test_ranks():
    assert hp.rank_rows(RANKS) == [(1, 4, "Foo Field"), (2, None, "Bar"), (3, 5, None)]


def test_jobs_on_built_pages(spark):
    rows = [(1, BASE + "/airlines/list?offset=0", 200, CARDS),
            (2, BASE + "/airlines/list?offset=0", 200, CARDS),       # a re-crawl counts again
            (3, BASE + "/airlines/list?offset=30", 404, CARDS),      # error pages never count
            (4, BASE + "/a-z/f", 200, LINKS),
            (5, BASE + "/airport-reviews/foo", 200, SUMMARY),
            (6, BASE + "/airport-reviews/foo", 200, SUMMARY),
            (7, BASE + "/airport-reviews/unlinked", 200, SUMMARY),
            (8, BASE + "/rankings/2016", 200, RANKS)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, http_status int, html string")
    cards = hp.extract_review_cards(pages).collect()
    assert sorted((r.page_id, r.card_index) for r in cards) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    summaries = hp.extract_review_summaries(pages).collect()
    assert sorted(r.page_id for r in summaries) == [5, 6]
    assert {r.heading for r in summaries} == {"Foo Field & Co"}
    ranks = hp.extract_rank_tables(pages).collect()
    assert sorted((r.row_index, r.rank) for r in ranks) == [(1, 4), (2, None), (3, 5)]


def test_jobs_on_real_pages(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for job in (pj.html_review_cards, pj.html_code_table, pj.html_links, pj.html_review_summary,
                    pj.html_rank_table):
            assert job(spark, data_dir).count() > 0


def test_end_tags_may_be_left_out_and_nesting_may_be_deep():
    table = hp.parse("<table><tr><td>A<td>B<p>one<p>two<tr><td>C</table>")
    rows = table.find_all(lambda n: n.tag == "tr")
    assert [[c.text() for c in r.find_all(lambda n: n.tag == "td")] for r in rows] == [["A", "Bonetwo"], ["C"]]
    inner = hp.parse("<table><tr><td><table><tr><td>x</table>y<td>z</table>").find_all(lambda n: n.tag == "td")
    assert [c.text() for c in inner] == ["xy", "x", "z"]
    assert hp.parse("<span>a" * 5000).text() == "a" * 5000


def test_newest_card_wins(spark):
    """Made-up cards: a shared code, a newer card without values, and one without a name."""
    cards = spark.createDataFrame(
        [(1, 1, " 'C1'", "One", "4 of 5 bubbles", 10), (2, 1, "C1", "One", None, None), (2, 2, "C1", "Two", "-1 of 5 bubbles", 3),
         (3, 1, "C2", "Old", "1 of 5 bubbles", 1), (3, 2, "C2", "Old", "2 of 5 bubbles", 2), (3, 3, "C3", "''", None, 5)],
        "page_id bigint, card_index int, iata_code string, carrier_name string, rating_text string, review_count int")
    pages = spark.createDataFrame([(1, 5), (2, 6), (3, 1)], "page_id bigint, fetched_at int")
    rows = reviews_from_cards(cards, pages).collect()
    assert {(r.iata_code, r.carrier_name): (r.rating, r.num_of_reviews, r.page_id) for r in rows} == {
        ("C1", "One"): (None, 0, 2), ("C1", "Two"): (-0.2, 3, 2), ("C2", "Old"): (0.4, 2, 3)}
    assert sorted(r.review_id for r in rows) == [1, 2, 3]
