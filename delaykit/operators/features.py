"""Per-flight feature preparation: cleaning, dimension lookups, traffic and mean delays.

Plan shape, chosen for very large flight tables:

* The reference lists (carriers, airports, reviews) are small and fixed, so
  they are broadcast after a size check; the flight table is never shuffled
  for the lookups.
* Daily origin traffic and mean delays are aggregates with map-side partial
  aggregation, so only one small row per task and key crosses the network.
  Their results are bounded by calendar days x airports and by the reference
  lists, so they are stored and then broadcast back onto the flights (again
  after a size check), instead of a window that would shuffle every flight.
* Hot keys (a hub airport, a dominant carrier) are harmless here: no stage
  shuffles flight rows by carrier or airport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaykit.functions.columns import (
    clean_text, date_origin_key, disruption_label, log_scale,
)
from delaykit.sources.tables import bounded_broadcast

DAY_KEYS = ["year", "month", "day_of_month", "origin_id"]

FEATURE_TABLE_COLUMNS = [
    "record_id", "review_id", "date_origin_id", "month", "day_of_month", "day_of_week",
    "carrier_id", "origin_id", "dest_id", "label", "distance", "arr_delay", "dep_delay",
    "airline_rating", "num_of_airline_reviews", "flights_count", "airline_mean_delay",
    "origin_avg_dep_delay",
]

REJECT_REASONS = ["null_distance", "unknown_carrier", "unknown_origin", "unknown_dest",
                  "no_review", "diverted"]


def clean_flights(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flight columns the features need and those in ``keep``, with codes cleaned (trim, quotes deleted)."""
    return flights.select(
        "record_id", "year", "month", "day_of_month", "day_of_week",
        clean_text("op_carrier").alias("carrier_code"),
        clean_text("origin").alias("origin_code"),
        clean_text("dest").alias("dest_code"),
        F.col("dep_delay_new").alias("dep_delay"),
        F.col("arr_delay_new").alias("arr_delay"),
        "cancelled", "diverted", "distance", *keep,
    )


def flight_labels(flights: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Disruption label and regression target for every flight record."""
    return flights.select(
        "record_id",
        disruption_label("cancelled", "arr_delay_new", threshold).alias("label"),
        F.col("arr_delay_new").alias("target"),
        F.col("arr_delay_new").isNotNull().alias("has_target"),
    )


def dimension_sizes(carrier_dim: DataFrame, airport_dim: DataFrame, reviews: DataFrame,
                    max_rows: int = 1_000_000) -> dict:
    """Bounded row counts of the three reference lists (one small job each)."""
    return {name: df.limit(max_rows + 1).count()
            for name, df in (("carriers", carrier_dim), ("airports", airport_dim), ("reviews", reviews))}


def lookups(carrier_dim: DataFrame, airport_dim: DataFrame, reviews: DataFrame,
            sizes: dict | None = None) -> tuple:
    """The four lookup frames (carrier, origin, destination, review), broadcast after a size check."""
    sizes = sizes or dimension_sizes(carrier_dim, airport_dim, reviews)
    carriers = bounded_broadcast(carrier_dim.select(
        F.col("iata_code").alias("carrier_code"), "carrier_id"), known_rows=sizes["carriers"])
    airports = bounded_broadcast(airport_dim.select("iata_code", "airport_id"), known_rows=sizes["airports"])
    origins = airports.select(F.col("iata_code").alias("origin_code"), F.col("airport_id").alias("origin_id"))
    dests = airports.select(F.col("iata_code").alias("dest_code"), F.col("airport_id").alias("dest_id"))
    revs = bounded_broadcast(reviews.select(
        F.col("iata_code").alias("carrier_code"), "review_id",
        F.col("rating").alias("airline_rating"),
        F.col("num_of_reviews").alias("num_of_airline_reviews")), known_rows=sizes["reviews"])
    return carriers, origins, dests, revs


def prepare_flights(flights: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame,
                    reviews: DataFrame, threshold: float = 15.0, lookup_frames: tuple | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Flights joined to the reference lists, ready for features.

    Inner joins on cleaned codes drop unknown codes; a carrier with n review
    rows gives n rows (one per record and review). Diverted flights are dropped
    and rows without a distance are left out (see :func:`flight_rejects`).
    Cancelled flights and repeated deliveries are kept. ``keep`` names further
    flight columns to carry along.
    """
    carriers, origins, dests, revs = lookup_frames or lookups(carrier_dim, airport_dim, reviews)
    f = clean_flights(flights, keep).where(
        F.col("distance").isNotNull() & F.coalesce(F.col("diverted") != 1.0, F.lit(True)))
    joined = (f.join(carriers, "carrier_code")
               .join(origins, "origin_code")
               .join(dests, "dest_code")
               .join(revs, "carrier_code"))
    return joined.select(
        "record_id", "review_id", "year", "month", "day_of_month", "day_of_week",
        "carrier_id", "origin_id", "origin_code", "dest_id",
        disruption_label("cancelled", "arr_delay", threshold).alias("label"),
        "distance", "arr_delay", "dep_delay", "airline_rating", "num_of_airline_reviews",
        *keep,
    )


def flight_rejects(flights: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame,
                   reviews: DataFrame, sizes: dict | None = None) -> DataFrame:
    """Every flight record the feature jobs leave out, with its first failing reason.

    Checks in order: null_distance, unknown_carrier, unknown_origin,
    unknown_dest, no_review, diverted. Passing records are absent.
    """
    sizes = sizes or dimension_sizes(carrier_dim, airport_dim, reviews)

    def present(df: DataFrame, rows: int, code_col: str, alias: str, flag: str) -> DataFrame:
        # Distinct codes of a list are at most its rows, so the list's size bounds them.
        return bounded_broadcast(df.select(F.col(code_col).alias(alias)).distinct()
                                 .withColumn(flag, F.lit(True)), known_rows=rows)

    f = clean_flights(flights)
    joined = (f.join(present(carrier_dim, sizes["carriers"], "iata_code", "carrier_code", "has_carrier"),
                     "carrier_code", "left")
               .join(present(airport_dim, sizes["airports"], "iata_code", "origin_code", "has_origin"),
                     "origin_code", "left")
               .join(present(airport_dim, sizes["airports"], "iata_code", "dest_code", "has_dest"),
                     "dest_code", "left")
               .join(present(reviews, sizes["reviews"], "iata_code", "carrier_code", "has_review"),
                     "carrier_code", "left"))
    reason = (F.when(F.col("distance").isNull(), "null_distance")
               .when(F.col("has_carrier").isNull(), "unknown_carrier")
               .when(F.col("has_origin").isNull(), "unknown_origin")
               .when(F.col("has_dest").isNull(), "unknown_dest")
               .when(F.col("has_review").isNull(), "no_review")
               .when(F.col("diverted") == 1.0, "diverted"))
    return joined.select("record_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def daily_origin_counts(prepared: DataFrame) -> DataFrame:
    """Rows per origin airport and day: the traffic feature."""
    counts = (prepared.groupBy(*DAY_KEYS, "origin_code")
              .agg(F.count(F.lit(1)).alias("flights_count")))
    return counts.select(
        *DAY_KEYS,
        date_origin_key("day_of_month", "month", "year", "origin_id", "origin_code").alias("date_origin_id"),
        "flights_count",
    )


GRAIN_KEYS = DAY_KEYS + ["origin_code", "carrier_id"]


def grain_totals(prepared: DataFrame) -> DataFrame:
    """Rows and delay sums per day, origin and carrier: one pass feeds traffic and means.

    The result is bounded by calendar days x airports x carriers, whatever
    the number of flights, and every later aggregate reads it instead of the
    flights.
    """
    return prepared.groupBy(*GRAIN_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("arr_delay").alias("arr_n"), F.sum("arr_delay").alias("arr_sum"),
        F.count("dep_delay").alias("dep_n"), F.sum("dep_delay").alias("dep_sum"))


def counts_from_grain(grain: DataFrame) -> DataFrame:
    """Daily origin traffic from the grain totals."""
    counts = grain.groupBy(*DAY_KEYS, "origin_code").agg(F.sum("n_rows").alias("flights_count"))
    return counts.select(
        *DAY_KEYS,
        date_origin_key("day_of_month", "month", "year", "origin_id", "origin_code").alias("date_origin_id"),
        "flights_count")


def means_from_grain(grain: DataFrame, key: str, value: str, scoring_year: int) -> DataFrame:
    """Per key over training years: rows, non-NULL values, their mean and the log-scaled mean."""
    sums = (grain.where(F.col("year") < scoring_year).groupBy(key)
            .agg(F.sum("n_rows").alias("n_rows"), F.sum(f"{value}_n").alias("n_values"),
                 F.sum(f"{value}_sum").alias("total")))
    mean = F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values"))
    return (sums.select(key, "n_rows", "n_values", mean.alias("mean_delay"))
            .withColumn("scaled", log_scale("mean_delay")))


def mean_delays(prepared: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: rows, non-NULL values, their mean (NULL if none) and the log-scaled mean."""
    return (prepared.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(value).alias("n_values"),
                 F.avg(value).alias("mean_delay"))
            .withColumn("scaled", log_scale("mean_delay")))


def carrier_mean_delays(training_rows: DataFrame) -> DataFrame:
    return mean_delays(training_rows, "carrier_id", "arr_delay")


def origin_mean_delays(training_rows: DataFrame) -> DataFrame:
    return mean_delays(training_rows, "origin_id", "dep_delay")


def attach_features(rows: DataFrame, daily_counts: DataFrame, carrier_means: DataFrame,
                    origin_means: DataFrame, carrier_fallback: float | None = None,
                    origin_fallback: float | None = None, sizes: dict | None = None) -> DataFrame:
    """Put daily traffic and scaled mean delays on prepared rows.

    Without fallbacks, rows whose carrier or origin has no mean row drop
    (inner joins). With a fallback, such keys, and keys whose mean is NULL, take
    the fallback mean before scaling, so no row drops.
    """
    sizes = sizes or {}
    counts = bounded_broadcast(daily_counts.select(*DAY_KEYS, "date_origin_id", "flights_count"),
                               known_rows=sizes.get("daily_counts"))
    cm = carrier_means.select("carrier_id", F.col("mean_delay").alias("carrier_mean"))
    om = origin_means.select("origin_id", F.col("mean_delay").alias("origin_mean"))
    how = "inner" if carrier_fallback is None and origin_fallback is None else "left"
    joined = (rows.join(counts, DAY_KEYS)
                  .join(bounded_broadcast(cm, known_rows=sizes.get("carriers")), "carrier_id", how)
                  .join(bounded_broadcast(om, known_rows=sizes.get("airports")), "origin_id", how))
    carrier_mean = F.col("carrier_mean")
    origin_mean = F.col("origin_mean")
    if carrier_fallback is not None:
        carrier_mean = F.coalesce(carrier_mean, F.lit(float(carrier_fallback)))
    if origin_fallback is not None:
        origin_mean = F.coalesce(origin_mean, F.lit(float(origin_fallback)))
    return joined.select(
        "record_id", "review_id", "date_origin_id", "month", "day_of_month", "day_of_week",
        "carrier_id", "origin_id", "dest_id", "label", "distance", "arr_delay", "dep_delay",
        "airline_rating", "num_of_airline_reviews", "flights_count",
        log_scale(carrier_mean).alias("airline_mean_delay"),
        log_scale(origin_mean).alias("origin_avg_dep_delay"),
    )


def attach_features_by_period(rows: DataFrame, daily_counts: DataFrame, carrier_means: DataFrame,
                              origin_means: DataFrame, scoring_year: int,
                              carrier_fallback: float | None = None, origin_fallback: float | None = None,
                              sizes: dict | None = None) -> DataFrame:
    """Training and scoring features in one pass, with a ``period`` column.

    Rows before ``scoring_year`` are 'training', rows of it 'scoring'; later
    years are left out. Scoring rows whose carrier or origin has no mean row
    drop, unless fallbacks are given: then a missing or NULL mean of a scoring
    row takes the fallback before scaling.
    """
    sizes = sizes or {}
    period = (F.when(F.col("year") < scoring_year, F.lit("training"))
               .when(F.col("year") == scoring_year, F.lit("scoring")))
    counts = bounded_broadcast(daily_counts.select(*DAY_KEYS, "date_origin_id", "flights_count"),
                               known_rows=sizes.get("daily_counts"))
    cm = carrier_means.select("carrier_id", F.col("mean_delay").alias("carrier_mean"),
                              F.lit(True).alias("carrier_known"))
    om = origin_means.select("origin_id", F.col("mean_delay").alias("origin_mean"),
                             F.lit(True).alias("origin_known"))
    joined = (rows.withColumn("period", period).where(F.col("period").isNotNull())
              .join(counts, DAY_KEYS)
              .join(bounded_broadcast(cm, known_rows=sizes.get("carriers")), "carrier_id", "left")
              .join(bounded_broadcast(om, known_rows=sizes.get("airports")), "origin_id", "left"))
    scoring = F.col("period") == "scoring"
    carrier_mean, origin_mean = F.col("carrier_mean"), F.col("origin_mean")
    if carrier_fallback is not None:
        carrier_mean = F.when(scoring, F.coalesce(carrier_mean, F.lit(float(carrier_fallback)))).otherwise(carrier_mean)
    if origin_fallback is not None:
        origin_mean = F.when(scoring, F.coalesce(origin_mean, F.lit(float(origin_fallback)))).otherwise(origin_mean)
    keep = (F.col("period") == "training") | (F.col("carrier_known").isNotNull() & F.col("origin_known").isNotNull())
    if carrier_fallback is not None or origin_fallback is not None:
        keep = F.lit(True)
    return joined.where(keep).select(
        "record_id", "review_id", "date_origin_id", "month", "day_of_month", "day_of_week",
        "carrier_id", "origin_id", "dest_id", "label", "distance", "arr_delay", "dep_delay",
        "airline_rating", "num_of_airline_reviews", "flights_count",
        log_scale(carrier_mean).alias("airline_mean_delay"),
        log_scale(origin_mean).alias("origin_avg_dep_delay"),
        "period",
    )


def code_mapping_audit(flights: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Per role and raw code: its cleaned form, the dimension id it maps to and its row count."""
    raw = flights.select(F.expr(
        "stack(3, 'carrier', op_carrier, 'origin', origin, 'dest', dest) AS (role, raw_code)"))
    counted = raw.groupBy("role", "raw_code").agg(F.count(F.lit(1)).alias("rows"))
    ids = (carrier_dim.select(F.lit("carrier").alias("role"), "iata_code", F.col("carrier_id").alias("mapped_id"))
           .unionByName(airport_dim.select(F.lit("origin").alias("role"), "iata_code",
                                           F.col("airport_id").alias("mapped_id")))
           .unionByName(airport_dim.select(F.lit("dest").alias("role"), "iata_code",
                                           F.col("airport_id").alias("mapped_id"))))
    with_clean = counted.withColumn("clean_code", clean_text("raw_code"))
    return (with_clean.join(bounded_broadcast(ids.withColumnRenamed("iata_code", "clean_code")),
                            ["role", "clean_code"], "left")
            .select("role", "raw_code", "clean_code", "mapped_id", "rows"))
