"""Reference lists as clean dimensions: carriers, airports and carrier reviews.

Codes and names are trimmed and stripped of quotes, case kept; code matching
elsewhere is case-sensitive on these cleaned values. No row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaykit.functions.columns import clean_text, count_from_text, rating_from_text
from delaykit.sources.tables import bounded_broadcast


#: Hash ranges in which new review rows are numbered.
NUMBERED_RANGES = 256


def carrier_dimension(carriers: DataFrame) -> DataFrame:
    """carrier_id, iata_code, carrier_name: one row per carrier row, cleaned."""
    return carriers.select(
        F.col("carrier_id").cast("int").alias("carrier_id"),
        clean_text("iata_code").alias("iata_code"),
        clean_text("carrier_name").alias("carrier_name"),
    )


def airport_dimension(airports: DataFrame) -> DataFrame:
    """The first six airport fields, cleaned; coordinates are not read."""
    return airports.select(
        F.col("airport_id").cast("int").alias("airport_id"),
        *[clean_text(c).alias(c) for c in ("iata_code", "airport_name", "city", "state", "country")],
    )


def reviews_scan(reviews: DataFrame) -> DataFrame:
    """Numeric rating (leading number / 5) and review count per review row.

    Repeated codes stay separate rows; a '-1 of 5 bubbles' rating is kept as -0.2.
    """
    return reviews.select(
        F.col("review_id").cast("int").alias("review_id"),
        clean_text("iata_code").alias("iata_code"),
        clean_text("carrier_name").alias("carrier_name"),
        rating_from_text("rating_text").alias("rating"),
        count_from_text("review_count_text").alias("num_of_reviews"),
    )


def reviews_from_cards(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """The newest crawled review card of each carrier code and name, as numbered review rows.

    The newest card is that of the page fetched last (ties: the larger page_id,
    then the larger card_index). Its values are never filled from older cards.
    Cards without a code or a name are left out; a code that several carriers
    share keeps them all. ``cards`` has page_id, card_index, iata_code,
    carrier_name, rating_text and review_count.
    """
    key = ["iata_code", "carrier_name"]
    dated = (cards.join(pages.select("page_id", "fetched_at"), "page_id")
             .withColumns({c: clean_text(c) for c in key}).where("iata_code != '' and carrier_name != ''"))
    newest = dated.groupBy(*key).agg(F.max(F.struct(
        "fetched_at", "page_id", "card_index", "rating_text", "review_count")).alias("card"))
    # Cards are numbered within hash ranges, each after the rows of those before it, so no task sees them all.
    ranged = newest.withColumn("range", F.pmod(F.hash(*key), F.lit(NUMBERED_RANGES)))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("range").orderBy(*key))
    return ranged.withColumn("number", number).join(F.broadcast(firsts), "range").select(
        (F.col("first") + F.col("number")).cast("int").alias("review_id"), *key,
        rating_from_text("card.rating_text").alias("rating"),
        F.coalesce("card.review_count", F.lit(0)).alias("num_of_reviews"), "card.page_id")


def carrier_review_export(carrier_dim: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each flown carrier with each of its review rows (inner join on cleaned code).

    The carrier name comes from the carrier list.
    """
    r = reviews.select("review_id", "iata_code", "rating", "num_of_reviews")
    return (bounded_broadcast(carrier_dim.select("iata_code", "carrier_name"))
            .join(r, "iata_code", "inner")
            .select("review_id", "iata_code", "carrier_name", "rating", "num_of_reviews"))


def review_code_conflicts(reviews: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Cleaned review codes with two or more review rows, and whether they are flown."""
    counts = (reviews.groupBy("iata_code").agg(F.count(F.lit(1)).alias("review_rows"))
              .where(F.col("review_rows") >= 2))
    flown = carrier_dim.select("iata_code").distinct().withColumn("flown", F.lit(True))
    return (counts.join(bounded_broadcast(flown), "iata_code", "left")
            .select("iata_code", "review_rows", F.coalesce("flown", F.lit(False)).alias("flown")))
