"""Feature jobs: from the flight and reference tables to stored feature tables.

Every job reads the tables from a data folder and writes its results under a
fresh folder of the shared work root (``spark.checkpoint.dir``). Returned
DataFrames are read back from the written files, so they do not re-run the
lineage.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from delaykit.operators import features as ft
from delaykit.session import new_folder
from delaykit.sources.dimensions import airport_dimension, carrier_dimension, reviews_scan
from delaykit.sources.tables import read_table, write_csv, write_parquet

# Flights of this year are scored; earlier years train.
SCORING_YEAR = 2019


@dataclass
class Inputs:
    flights: DataFrame
    carriers: DataFrame
    airports: DataFrame
    reviews: DataFrame
    lookup_frames: tuple | None = None
    sizes: dict | None = None

    def dimension_sizes(self) -> dict:
        """Bounded row counts of the reference lists, counted once."""
        if self.sizes is None:
            self.sizes = ft.dimension_sizes(self.carriers, self.airports, self.reviews)
        return self.sizes

    def lookups(self) -> tuple:
        """Size-checked broadcast lookups, built once per set of inputs."""
        if self.lookup_frames is None:
            self.lookup_frames = ft.lookups(self.carriers, self.airports, self.reviews, self.dimension_sizes())
        return self.lookup_frames


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The flight table and the three cleaned reference lists."""
    return Inputs(
        flights=read_table(spark, data_dir, "flight_legs", spread_rows=True),
        carriers=carrier_dimension(read_table(spark, data_dir, "carriers")),
        airports=airport_dimension(read_table(spark, data_dir, "airports")),
        reviews=reviews_scan(read_table(spark, data_dir, "carrier_reviews")),
    )


def prepared_rows(inp: Inputs) -> DataFrame:
    return ft.prepare_flights(inp.flights, inp.carriers, inp.airports, inp.reviews,
                              lookup_frames=inp.lookups())


def training_rows(prepared: DataFrame, scoring_year: int = SCORING_YEAR) -> DataFrame:
    return prepared.where(F.col("year") < scoring_year)


def scoring_rows(prepared: DataFrame, scoring_year: int = SCORING_YEAR) -> DataFrame:
    return prepared.where(F.col("year") == scoring_year)


# ---------------------------------------------------------------- stored means

MEANS_COLUMNS = ["entity", "entity_id", "mean_delay"]


def compute_means_long(training: DataFrame) -> DataFrame:
    """Carrier and origin means in one long table (entity, entity_id, mean_delay)."""
    c = ft.carrier_mean_delays(training).select(
        F.lit("carrier").alias("entity"), F.col("carrier_id").alias("entity_id"), "mean_delay")
    o = ft.origin_mean_delays(training).select(
        F.lit("origin").alias("entity"), F.col("origin_id").alias("entity_id"), "mean_delay")
    return c.unionByName(o)


def read_stored_means(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest stored version of the means under ``path``, or None when none is stored."""
    try:
        stored = (spark.read.option("header", "true")
                  .schema("entity string, entity_id int, mean_delay double, version string").csv(path))
        newest = stored.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None
    if newest is None:
        return None
    return stored.where(F.col("version") == newest).select(*MEANS_COLUMNS)


def store_means(means: DataFrame, path: str) -> None:
    """Store a long means table as the newest version under ``path``."""
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    write_csv(means.select(*MEANS_COLUMNS).coalesce(1), f"{path}/version={version}", header=True)


def means_long_from_grain(grain: DataFrame, scoring_year: int = SCORING_YEAR) -> DataFrame:
    """The long means table from grain totals (see :func:`delaykit.operators.features.grain_totals`)."""
    c = ft.means_from_grain(grain, "carrier_id", "arr", scoring_year).select(
        F.lit("carrier").alias("entity"), F.col("carrier_id").alias("entity_id"), "mean_delay")
    o = ft.means_from_grain(grain, "origin_id", "dep", scoring_year).select(
        F.lit("origin").alias("entity"), F.col("origin_id").alias("entity_id"), "mean_delay")
    return c.unionByName(o)


def materialized_means(spark: SparkSession, inp: Inputs, path: str, refresh: bool = False,
                       scoring_year: int = SCORING_YEAR, grain: DataFrame | None = None) -> DataFrame:
    """Stored carrier and origin means: reuse them, or compute and store them.

    Means are stored as CSV with a header, one folder per version
    (``path/version=<time>-<id>``). When a version is stored and ``refresh`` is
    false the newest one is returned unchanged, even if the flights changed.
    Otherwise the means are computed from the training rows (or from
    ``grain`` totals when given) and stored as a new version; stored versions
    are never overwritten or removed.
    """
    if not refresh:
        stored = read_stored_means(spark, path)
        if stored is not None:
            return stored
    if grain is not None:
        means = means_long_from_grain(grain, scoring_year)
    else:
        means = compute_means_long(training_rows(prepared_rows(inp), scoring_year))
    store_means(means, path)
    return read_stored_means(spark, path)


def split_means(long_means: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The long means table as (carrier means, origin means)."""
    c = (long_means.where(F.col("entity") == "carrier")
         .select(F.col("entity_id").alias("carrier_id"), "mean_delay"))
    o = (long_means.where(F.col("entity") == "origin")
         .select(F.col("entity_id").alias("origin_id"), "mean_delay"))
    return c, o


# ---------------------------------------------------------------- feature tables

@dataclass
class FeatureTables:
    folder: str
    training: DataFrame
    scoring: DataFrame | None
    daily_counts: DataFrame
    means: DataFrame
    rejects: DataFrame | None


def build_feature_tables(spark: SparkSession, data_dir: str, folder: str | None = None,
                         means_path: str | None = None, refresh_means: bool = False,
                         fallback: bool = False, scoring_year: int = SCORING_YEAR,
                         with_rejects: bool = True, with_scoring: bool = True,
                         with_training: bool = True) -> FeatureTables:
    """Build and store the training and scoring feature tables.

    Writes under ``folder``: rejects (records left out, with a reason), daily
    origin traffic, the training means (CSV with a header; reused from
    ``means_path`` when stored there), and both feature tables as Parquet.
    Scoring rows use daily counts of their own period and training means only.
    Jobs that only need the feature tables can skip the rejects table, and
    jobs that only train can skip the scoring table, or the other way round.
    """
    folder = folder or new_folder(spark, "features")
    inp = load_inputs(spark, data_dir)
    rejects = None
    if with_rejects:
        rejects = write_parquet(ft.flight_rejects(inp.flights, inp.carriers, inp.airports, inp.reviews,
                                                  inp.dimension_sizes()), f"{folder}/rejects")
    prepared = prepared_rows(inp)
    # One pass over the flights gives the totals behind both the traffic and the means.
    grain = write_parquet(ft.grain_totals(prepared), f"{folder}/grain_totals")
    counts = write_parquet(ft.counts_from_grain(grain), f"{folder}/daily_origin_traffic")
    # Means are keyed by carrier and airport ids, so the reference lists bound their size.
    sizes = dict(inp.dimension_sizes(), daily_counts=counts.count())
    means = materialized_means(spark, inp, means_path or f"{folder}/means", refresh_means, scoring_year, grain)
    carrier_means, origin_means = split_means(means)
    carrier_fb = origin_fb = None
    if fallback:
        row = (grain.where(F.col("year") < scoring_year)
               .agg(F.sum("arr_sum") / F.sum("arr_n"), F.sum("dep_sum") / F.sum("dep_n")).first())
        carrier_fb, origin_fb = row[0], row[1]
    rows = prepared if with_scoring else training_rows(prepared, scoring_year)
    if not with_training:
        rows = rows.where(F.col("year") >= scoring_year)
    # A second pass writes both feature tables, split by period.
    path = f"{folder}/features"
    features = ft.attach_features_by_period(rows, counts, carrier_means, origin_means, scoring_year,
                                            carrier_fb, origin_fb, sizes)
    features.write.partitionBy("period").parquet(path)
    stored = spark.read.schema(features.schema).parquet(path)
    training = stored.where(F.col("period") == "training").drop("period")
    scoring = stored.where(F.col("period") == "scoring").drop("period") if with_scoring else None
    return FeatureTables(folder, training, scoring, counts, means, rejects)


def training_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    """Feature tables for jobs that only train: no rejects, no scoring table."""
    return build_feature_tables(spark, data_dir, with_rejects=False, with_scoring=False)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-flight training features (years before the scoring year); writes the
    scoring table and the rejects alongside, as the feature job does."""
    return build_feature_tables(spark, data_dir).training


def build_scoring_features(spark: SparkSession, data_dir: str, means_path: str | None = None) -> DataFrame:
    """Scoring-year features with daily counts of that year and training means.

    Means stored at ``means_path`` are used as they are; where there are none
    they are computed and stored.
    """
    return build_feature_tables(spark, data_dir, means_path=means_path, with_rejects=False, with_training=False).scoring


def build_scoring_features_with_fallback(spark: SparkSession, data_dir: str, means_path: str | None = None) -> DataFrame:
    """Scoring features where a missing or NULL training mean takes the overall training mean."""
    return build_feature_tables(spark, data_dir, means_path=means_path, fallback=True, with_rejects=False,
                                with_training=False).scoring


# ---------------------------------------------------------------- single-table jobs

def daily_origin_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin airport and day over all years."""
    inp = load_inputs(spark, data_dir)
    return write_parquet(ft.daily_origin_counts(prepared_rows(inp)),
                         f"{new_folder(spark, 'daily_origin_traffic')}")


def carrier_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier over training years, raw and log-scaled."""
    inp = load_inputs(spark, data_dir)
    return ft.carrier_mean_delays(training_rows(prepared_rows(inp)))


def origin_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per origin airport over training years, raw and log-scaled."""
    inp = load_inputs(spark, data_dir)
    return ft.origin_mean_delays(training_rows(prepared_rows(inp)))


def materialized_delay_means(spark: SparkSession, data_dir: str, path: str | None = None,
                             refresh: bool = False) -> DataFrame:
    """Compute-or-reuse carrier and origin means stored as CSV at ``path``."""
    return materialized_means(spark, load_inputs(spark, data_dir),
                              path or new_folder(spark, "delay_means"), refresh)


def flight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and regression target for every flight record."""
    return ft.flight_labels(read_table(spark, data_dir, "flight_legs"))


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the feature jobs leave out, with their first reason; stored."""
    inp = load_inputs(spark, data_dir)
    return write_parquet(ft.flight_rejects(inp.flights, inp.carriers, inp.airports, inp.reviews,
                                           inp.dimension_sizes()), new_folder(spark, "flight_rejects"))


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw carrier and airport code maps to a dimension id, with row counts."""
    inp = load_inputs(spark, data_dir)
    return ft.code_mapping_audit(inp.flights, inp.carriers, inp.airports)



def register_views(spark: SparkSession, inp: Inputs, tables: FeatureTables | None = None) -> list[str]:
    """Expose the inputs, cleaned reference lists and stored feature tables to SQL.

    Registers session temp views and returns their names: flight_legs,
    carrier_dim, airport_dim, review_dim, and with ``tables`` also
    training_features, scoring_features, daily_origin_traffic, delay_means and
    flight_rejects.
    """
    views = {"flight_legs": inp.flights, "carrier_dim": inp.carriers, "airport_dim": inp.airports,
             "review_dim": inp.reviews}
    if tables is not None:
        views.update(training_features=tables.training, daily_origin_traffic=tables.daily_counts,
                     delay_means=tables.means)
        if tables.scoring is not None:
            views["scoring_features"] = tables.scoring
        if tables.rejects is not None:
            views["flight_rejects"] = tables.rejects
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
