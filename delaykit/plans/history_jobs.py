"""Jobs on delay history: leak-free mean features, route quantiles kept by month, delay shifts, the route network."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.functions.columns import clean_text
from delaykit.operators import delay_history as dh
from delaykit.operators import features as ft
from delaykit.operators.route_network import network_rank, route_counts
from delaykit.plans.feature_jobs import Inputs, load_inputs, prepared_rows, training_rows
from delaykit.session import new_folder
from delaykit.sources.tables import bounded_broadcast, write_parquet

IDS = ["record_id", "review_id", "carrier_id", "origin_id"]
SCALED = ["airline_mean_delay", "origin_avg_dep_delay"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Folds that flights are dealt to by their number.
FOLDS = 5


def _feature_table(rows: DataFrame, counts: DataFrame, means: list[str], path: str) -> DataFrame:
    """Write the feature table of ``rows``, which have their mean delays already, and read it back."""
    traffic = bounded_broadcast(counts.select(*ft.DAY_KEYS, "date_origin_id", "flights_count"))
    return write_parquet(rows.join(traffic, ft.DAY_KEYS).select(*ft.FEATURE_TABLE_COLUMNS, "year", *means), path)


def point_in_time_delay_means(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Feature table of all years whose mean delays know only earlier days; returns ids and means."""
    folder = folder or new_folder(spark, "point-in-time-features")
    prepared = prepared_rows(load_inputs(spark, data_dir))
    grain = write_parquet(ft.grain_totals(prepared), f"{folder}/grain_totals")
    means = ["prior_arr_delay", "prior_dep_delay"]
    table = _feature_table(dh.attach_earlier_means(prepared, grain), ft.counts_from_grain(grain), means, f"{folder}/features")
    return table.select(*IDS, *means, *SCALED)


def cross_fitted_delay_means(spark: SparkSession, data_dir: str, folds: int = FOLDS, folder: str | None = None) -> DataFrame:
    """Training features whose mean delays leave out a flight's own fold; returns ids, fold and means.

    All deliveries of a flight number share a fold.
    """
    folder = folder or new_folder(spark, "cross-fitted-features")
    inp = load_inputs(spark, data_dir)
    numbers = inp.flights.withColumn("fold", F.pmod("flight_number", F.lit(folds)).cast("int"))
    rows = training_rows(ft.prepare_flights(numbers, inp.carriers, inp.airports, inp.reviews,
                                            lookup_frames=inp.lookups(), keep=["fold"]))
    means = ["fold", "other_arr_delay", "other_dep_delay"]
    table = _feature_table(dh.attach_other_fold_means(rows), ft.daily_origin_counts(rows), means, f"{folder}/features")
    return table.select(*IDS, *means, *SCALED)


# ---------------------------------------------------------------- routes

def route_flights(inp: Inputs) -> DataFrame:
    """Flights between known airports that weren't diverted, with both airport ids."""
    codes = bounded_broadcast(inp.airports.select("iata_code", "airport_id"), known_rows=inp.dimension_sizes()["airports"])
    flights = inp.flights.where(F.coalesce(F.col("diverted") != 1.0, F.lit(True))).select(
        "year", "month", clean_text("origin").alias("origin_code"), clean_text("dest").alias("dest_code"), "arr_delay_new")
    return (flights.join(codes.toDF("origin_code", "origin_id"), "origin_code").join(codes.toDF("dest_code", "dest_id"), "dest_code")
            .select("year", "month", "origin_id", "dest_id", "arr_delay_new"))


def add_route_summaries(flights: DataFrame, store: str) -> None:
    """Add one summary of arrival delays per route and month of ``flights`` to the store.

    Nothing stored is read or changed. Late flights of a month that is there
    already may be added the same way.
    """
    summaries = dh.delay_summaries(flights.where("arr_delay_new is not null"), ["year", "month", "origin_id", "dest_id"], "arr_delay_new")
    summaries.write.parquet(f"{store}/added={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


def stored_route_quantiles(spark: SparkSession, store: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Median, 90 % and 99 % arrival delay per route over all stored months, or over the given (year, month) pairs."""
    summaries = spark.read.parquet(store)
    if months is not None:
        wanted = spark.createDataFrame(months, "year int, month int")
        summaries = summaries.join(F.broadcast(wanted), ["year", "month"], "left_semi")
    return dh.quantiles_of_summaries(summaries, ["origin_id", "dest_id"], QUANTILES)


def delay_quantiles_by_route(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typical and bad-case arrival delay per route.

    The months up to the last are summarised first. The last one is then added
    to the store, as a monthly job would do it.
    """
    store = store or new_folder(spark, "route-delays")
    flights = route_flights(load_inputs(spark, data_dir))
    at = F.struct("year", "month")
    last = flights.agg(F.max(at).alias("last")).first()["last"]
    newest = at == F.struct(F.lit(last and last.year).cast("int").alias("year"), F.lit(last and last.month).cast("int").alias("month"))
    add_route_summaries(flights.where(~newest), store)
    add_route_summaries(flights.where(newest), store)
    return stored_route_quantiles(spark, store)


def airport_network_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Airports by their weight in the network of all flights."""
    folder = new_folder(spark, "route-network")
    routes = write_parquet(route_counts(route_flights(load_inputs(spark, data_dir))), f"{folder}/routes")
    return network_rank(routes, folder, damping)


def delay_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months from which a carrier's delays were lastingly higher or lower than before, against all others."""
    return dh.delay_shifts(dh.monthly_excess(prepared_rows(load_inputs(spark, data_dir))))
