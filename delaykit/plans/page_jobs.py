"""Extraction jobs over the crawled review pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaykit.operators.name_matching import match_cards
from delaykit.session import new_folder
from delaykit.sources import html_pages as hp
from delaykit.sources.dimensions import reviews_from_cards
from delaykit.sources.tables import read_csv, read_table, write_csv, write_parquet

REVIEW_SCHEMA = "review_id int, iata_code string, carrier_name string, rating double, num_of_reviews int, page_id bigint"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages", spread_rows=True)


def html_review_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier code, name, rating text and review count of every card on listing pages."""
    return hp.extract_review_cards(_pages(spark, data_dir))


def html_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport code and name from six-cell rows of the first code-list table."""
    return hp.extract_code_tables(_pages(spark, data_dir))


def html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute review-page links from the A-to-Z directory containers."""
    return hp.extract_links(_pages(spark, data_dir))


def html_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, rating out of 10 and review count of pages reached by directory links."""
    return hp.extract_review_summaries(_pages(spark, data_dir))


def html_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and airport name of every ranking-table row."""
    return hp.extract_rank_tables(_pages(spark, data_dir))


def carrier_review_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The carrier review table rebuilt from the newest crawled cards, written as CSV with a header and read back."""
    folder = folder or new_folder(spark, "carrier-reviews")
    pages = _pages(spark, data_dir)
    cards = write_parquet(hp.extract_review_cards(pages), f"{folder}/cards")
    write_csv(reviews_from_cards(cards, pages), f"{folder}/reviews", header=True)
    return read_csv(spark, f"{folder}/reviews", REVIEW_SCHEMA)


def carrier_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled carrier card with the review row whose name is nearest, where codes are missing or shared."""
    cards = write_parquet(hp.extract_review_cards(_pages(spark, data_dir)), new_folder(spark, "review-cards"))
    return match_cards(cards, read_table(spark, data_dir, "carrier_reviews"))
