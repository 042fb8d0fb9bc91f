"""Record extraction from stored web pages (page_id, url, html).

The per-page work is a small helper around the standard library's
``html.parser``: it builds a light element tree and the extractors walk it.
Spark runs the helper over Arrow batches with ``mapInPandas``, after the page
filters (status, URL kind) have been pushed to the scan; pages are spread
over tasks like any other rows.

Conventions shared by all extractors: element text is the concatenated text
of the element and its descendants, entities decoded, outer blanks trimmed;
a missing element or attribute gives NULL.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaykit.session import new_folder
from delaykit.sources.tables import bounded_broadcast, write_parquet

# Ship this module's code with the tasks that use it, so executors need not
# have the package installed: functions and classes here are pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

# Open elements that a start tag ends, since their own end tags may be left out,
# and the elements beyond which it ends none.
CELLS, ROWS = {"td", "th"}, {"td", "th", "tr"}
ENDED_BY = {"td": CELLS, "th": CELLS, "tr": ROWS, "tbody": ROWS | {"thead", "tbody"}, "tfoot": ROWS | {"thead", "tbody"},
            "li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            **{tag: {"p"} for tag in ("p", "div", "table", "ul", "ol", "dl", "h1", "h2", "h3", "h4", "section", "form")}}
SCOPES = {"table", "ul", "ol", "dl", "select"}
PARAGRAPH_SCOPES = SCOPES | CELLS | {"li", "div", "body"}

# Base of absolute review-page links.
SITE_BASE = "https://flight-reviews.example.com"

INTEGER = re.compile(r"^[+-]?\d+$")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def iter(self) -> Iterator["Node"]:
        """Descendants in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.iter() if pred(n)]

    def find(self, pred) -> "Node | None":
        for n in self.iter():
            if pred(n):
                return n
        return None

    def _texts(self) -> Iterator[str]:
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if isinstance(child, str):
                yield child
            else:
                stack.extend(reversed(child.children))

    def text(self) -> str:
        return "".join(self._texts()).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def _end_implied(self, tag):
        ended = ENDED_BY.get(tag, set())
        scopes = PARAGRAPH_SCOPES if ended == {"p"} else SCOPES
        node = self.current if ended else self.root
        while node is not self.root and node.tag not in scopes:
            if node.tag in ended:
                self.current = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self._end_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.tag in ("script", "style"):
            return
        self.current.children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _int_text(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    return int(t) if INTEGER.match(t) else None


def _count_word(text: str | None) -> int | None:
    if text is None:
        return None
    words = text.strip().split()
    if not words:
        return None
    return _int_text(words[0].replace(",", "").replace(".", ""))


# ---------------------------------------------------------------- extractors (one page -> rows)

def review_cards(html: str) -> list[tuple]:
    """(card_index, iata_code, carrier_name, rating_text, review_count) per carrier card."""
    root = parse(html)
    rows = []
    cards = root.find_all(lambda n: n.has_class("prw_airlines_airline_lander_card"))
    for i, card in enumerate(cards, start=1):
        data = card.find(lambda n: n.has_class("airlineData"))
        name = card.find(lambda n: n.has_class("airlineName"))
        bubble = card.find(lambda n: n.has_class("ui_bubble_rating"))
        reviews = card.find(lambda n: n.tag == "p" and n.has_class("airlineReviews"))
        rows.append((i,
                     data.attrs.get("data-iata") if data else None,
                     name.attrs.get("data-name") if name else None,
                     bubble.attrs.get("alt") if bubble else None,
                     _count_word(reviews.text()) if reviews else None))
    return rows


def _own_rows(table: Node) -> list[Node]:
    """tr rows of a table, not those of tables nested inside it."""
    out = []
    stack = list(reversed([c for c in table.children if isinstance(c, Node)]))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            out.append(node)
        if node.tag != "table":
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))
    return out


def code_table_rows(html: str) -> list[tuple]:
    """(row_index, code, airport) from rows of exactly six cells of the first wikitable."""
    root = parse(html)
    table = root.find(lambda n: n.tag == "table" and n.has_class("wikitable"))
    if table is None:
        return []
    rows = []
    for i, tr in enumerate(_own_rows(table), start=1):
        cells = [c for c in tr.children if isinstance(c, Node) and c.tag == "td"]
        if len(cells) == 6:
            rows.append((i, cells[0].text(), cells[2].text()))
    return rows


def directory_links(html: str, base: str = SITE_BASE) -> list[tuple]:
    """(link_index, url) for each link inside an A-to-Z directory container."""
    root = parse(html)
    links = []
    for node in root.iter():
        if node.tag != "a" or "href" not in node.attrs:
            continue
        p = node.parent
        while p is not None and not p.has_class("a_z_col_group"):
            p = p.parent
        if p is not None:
            links.append(node)
    rows = []
    for i, a in enumerate(links, start=1):
        href = a.attrs["href"]
        rows.append((i, base + href if href.startswith("/") else href))
    return rows


def review_summary(html: str) -> tuple:
    """(heading, rating, review_count) of an airport review page."""
    root = parse(html)
    heading = None
    for box in root.find_all(lambda n: n.has_class("review-heading")):
        h1 = box.find(lambda n: n.tag == "h1")
        if h1 is not None:
            heading = h1.text()
            break
    rating = root.find(lambda n: n.attrs.get("itemprop") == "ratingValue")
    count = root.find(lambda n: n.attrs.get("itemprop") == "reviewCount")
    return (heading, _int_text(rating.text()) if rating else None,
            _int_text(count.text()) if count else None)


def rank_rows(html: str) -> list[tuple]:
    """(row_index, rank, name) for each table row holding a column-1 cell."""
    root = parse(html)
    rows = []
    trs = root.find_all(lambda n: n.tag == "tr"
                        and any(isinstance(c, Node) and c.tag == "td" and c.has_class("column-1")
                                for c in n.children))
    for i, tr in enumerate(trs, start=1):
        cell = next(c for c in tr.children if isinstance(c, Node) and c.tag == "td" and c.has_class("column-1"))
        a = tr.find(lambda n: n.tag == "a")
        rows.append((i, _int_text(cell.text()), a.text() if a else None))
    return rows


# ---------------------------------------------------------------- Spark side

REVIEW_CARD_SCHEMA = ("page_id bigint, card_index int, iata_code string, carrier_name string, "
                      "rating_text string, review_count int")
CODE_TABLE_SCHEMA = "page_id bigint, row_index int, code string, airport string"
LINK_SCHEMA = "page_id bigint, link_index int, url string"
SUMMARY_SCHEMA = "page_id bigint, url string, heading string, rating int, review_count int"
RANK_SCHEMA = "page_id bigint, row_index int, rank int, name string"


def _frame(rows: list[tuple], columns: list[str], int_columns: tuple = ()) -> pd.DataFrame:
    """A pandas frame with nullable integer columns, ready for Arrow."""
    pdf = pd.DataFrame(rows, columns=columns)
    for c in ("page_id", *int_columns):
        pdf[c] = pdf[c].astype("Int64")
    return pdf


def _exploder(extract, columns, int_columns=()):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                for row in extract(html):
                    out.append((page_id, *row))
            yield _frame(out, columns, int_columns)
    return run


def ok_pages(pages: DataFrame, url_part: str | None = None) -> DataFrame:
    """Pages fetched with status 200, optionally only URLs containing ``url_part``."""
    cond = F.col("http_status") == 200
    if url_part is not None:
        cond = cond & F.col("url").contains(url_part)
    return pages.where(cond)


def extract_review_cards(pages: DataFrame) -> DataFrame:
    """Carrier cards from listing pages; every fetch of a page counts."""
    src = ok_pages(pages, "/airlines/list").select("page_id", "html")
    cols = ["page_id", "card_index", "iata_code", "carrier_name", "rating_text", "review_count"]
    return src.mapInPandas(_exploder(review_cards, cols, ("card_index", "review_count")), REVIEW_CARD_SCHEMA)


def extract_code_tables(pages: DataFrame) -> DataFrame:
    src = ok_pages(pages, "/list-of-airport-codes").select("page_id", "html")
    return src.mapInPandas(_exploder(code_table_rows, ["page_id", "row_index", "code", "airport"],
                                     ("row_index",)), CODE_TABLE_SCHEMA)


def extract_links(pages: DataFrame, base: str = SITE_BASE) -> DataFrame:
    src = ok_pages(pages).select("page_id", "html")
    return src.mapInPandas(_exploder(lambda h: directory_links(h, base), ["page_id", "link_index", "url"],
                                     ("link_index",)), LINK_SCHEMA)


def extract_review_summaries(pages: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """Pages reached by a directory link (each page row once), with heading, rating and count.

    The links are extracted once and stored. Their targets are a semi-join on
    URL: a page row is kept once however many links reach it. The distinct target URLs are broadcast when their
    count is within the bound, so the pages (with their HTML) are not shuffled.
    """
    links = write_parquet(extract_links(pages, base), new_folder(pages.sparkSession, "page-links"))
    targets = bounded_broadcast(links.select("url").distinct())
    src = ok_pages(pages).join(targets, "url", "left_semi").select("page_id", "url", "html")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(pid, url, *review_summary(html))
                    for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"])]
            yield _frame(rows, ["page_id", "url", "heading", "rating", "review_count"],
                         ("rating", "review_count"))

    return src.mapInPandas(run, SUMMARY_SCHEMA)


def extract_rank_tables(pages: DataFrame) -> DataFrame:
    src = ok_pages(pages, "/rankings/").select("page_id", "html")
    return src.mapInPandas(_exploder(rank_rows, ["page_id", "row_index", "rank", "name"],
                                     ("row_index", "rank")), RANK_SCHEMA)
