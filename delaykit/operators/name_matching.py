"""Linking rows by names that are spelt a little differently.

Two names match when at most one character in ten has to change. If a name is
cut into one piece more than may change, one piece at least stands unchanged
in the other name. So only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaykit.functions.columns import col_of
from delaykit.sources.tables import bounded_broadcast

#: Characters of the longer name for each one that may differ.
CHARACTERS_PER_CHANGE = 10
#: Names this long are cut in two; up to here only equal names match.
SHORTEST_CUT = CHARACTERS_PER_CHANGE - 1


def compared_name(name: str | Column) -> Column:
    """Lower case, letters and decimal digits of any script only."""
    return F.regexp_replace(F.lower(col_of(name)), r"[^\p{L}\p{Nd}]", "")


def _pieces(name: str) -> Column:
    """The pieces of a listed name: a name of n characters differs from a match in n / 9 of them at most."""
    n = F.length(name)
    count = F.floor(n / SHORTEST_CUT) + 1

    def bound(i: Column) -> Column:
        return F.floor(i * n / count).cast("int")

    return F.transform(F.sequence(F.lit(0).cast("long"), count - 1),
                       lambda i: F.substring(F.col(name), bound(i) + 1, bound(i + 1) - bound(i)))


def _stretches(name: str) -> Column:
    """Every stretch of a name that may be a piece of a longer or shorter one, and the name itself."""
    n = F.length(name)
    sizes = F.sequence(F.lit(SHORTEST_CUT // 2), F.lit(SHORTEST_CUT))
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    parts = F.flatten(F.transform(sizes, lambda size: F.transform(starts, lambda at: F.substring(F.col(name), at, size))))
    return F.array_distinct(F.array_append(parts, F.col(name)))


def nearest_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """For each distinct ``name`` the smallest distance to a listed name, and all listed rows at that distance.

    ``listed`` has name and ``entry``, a struct. Columns: name, distance,
    entries. Names without a match are absent.
    """
    distinct = names.select("name").where("name != ''").distinct()
    asked = distinct.select("name", F.explode(_stretches("name")).alias("piece"))
    known = listed.where("name != ''").groupBy(F.col("name").alias("listed_name")).agg(F.collect_list("entry").alias("entries"))
    pieces = known.select("listed_name", "entries", F.explode(F.array_distinct(_pieces("listed_name"))).alias("piece"))
    pairs = asked.join(bounded_broadcast(pieces), "piece").groupBy("name", "listed_name").agg(F.first("entries").alias("entries"))
    distance = F.levenshtein("name", "listed_name")
    near = pairs.withColumn("distance", distance).where(
        CHARACTERS_PER_CHANGE * F.col("distance") <= F.greatest(F.length("name"), F.length("listed_name")))
    by_distance = near.groupBy("name", "distance").agg(F.flatten(F.collect_list("entries")).alias("entries"))
    best = by_distance.groupBy("name").agg(F.min_by(F.struct("distance", "entries"), "distance").alias("best"))
    return best.select("name", "best.distance", "best.entries")


def match_cards(cards: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each card with a name, and the review row whose name is nearest to it.

    Ties go to rows with the card's own code, then to the smallest review_id.
    review_id and distance are NULL where no name is near enough. ``reviews``
    are the raw review rows.
    """
    named = cards.select("page_id", "card_index", "iata_code", compared_name("carrier_name").alias("name")).where("name != ''")
    listed = reviews.select(compared_name("carrier_name").alias("name"),
                            F.struct("review_id", F.trim("iata_code").alias("code")).alias("entry"))
    found = bounded_broadcast(nearest_names(named, listed))

    def smallest_id(entries: Column) -> Column:
        return F.array_min(F.transform(entries, lambda e: e["review_id"]))

    own = F.filter("entries", lambda e: e["code"] == F.trim("iata_code"))
    return named.join(found, "name", "left").select(
        "page_id", "card_index", "iata_code", F.coalesce(smallest_id(own), smallest_id(F.col("entries"))).alias("review_id"), "distance")
