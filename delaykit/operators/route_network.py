"""Ranking airports by their weight in the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaykit.sources.tables import bounded_broadcast, write_parquet

#: Steps that are computed in one job, and the change of all ranks together at which the search ends.
STEPS, TOLERANCE = 4, 1e-12


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights for each pair of origin_id and dest_id."""
    return flights.groupBy("origin_id", "dest_id").agg(F.count("*").alias("n"))


def network_rank(routes: DataFrame, folder: str, damping: float = 0.85) -> DataFrame:
    """Departures, arrivals and network rank of each airport in ``routes`` (origin_id, dest_id, n).

    A traveller who takes any flight of an airport with equal chance, and now
    and then (and wherever no flight leaves) starts again at any airport, is at
    each airport for the share of time that its rank says. Ranks add up to 1.

    Flights are summed per route first, so every step works on the pairs of the
    airport list only. The steps converge quickly in a network with hubs.
    """
    ends = routes.select(F.explode(F.array(
        F.struct(F.col("origin_id").alias("airport_id"), F.col("n").alias("departures"), F.lit(0).cast("long").alias("arrivals")),
        F.struct(F.col("dest_id").alias("airport_id"), F.lit(0).cast("long").alias("departures"), F.col("n").alias("arrivals")))).alias("end"))
    airports = write_parquet(ends.groupBy("end.airport_id").agg(
        F.sum("end.departures").alias("departures"), F.sum("end.arrivals").alias("arrivals")), f"{folder}/airports")
    n = airports.count()
    if not n:
        return airports.withColumn("network_rank", F.lit(None).cast("double"))
    shares = write_parquet(routes.join(airports.withColumnRenamed("airport_id", "origin_id"), "origin_id").select(
        F.col("origin_id").alias("from_id"), F.col("dest_id").alias("airport_id"), (F.col("n") / F.col("departures")).alias("share")),
        f"{folder}/shares")
    everyone = Window.partitionBy(F.lit(0))  # the airport list bounds these rows
    ranks, done = airports.select("airport_id", F.lit(1.0 / n).alias("rank")), 0
    while True:
        last = ranks
        for _ in range(STEPS):
            last = ranks
            flow = (shares.join(bounded_broadcast(ranks.withColumnRenamed("airport_id", "from_id"), known_rows=n), "from_id")
                    .groupBy("airport_id").agg(F.sum(F.col("rank") * F.col("share")).alias("flow")))
            moved = F.lit((1 - damping) / n) + damping * F.coalesce("flow", F.lit(0.0))
            ranks = airports.select("airport_id").join(bounded_broadcast(flow, known_rows=n), "airport_id", "left").select("airport_id", moved.alias("moved"))
            # What is missing to 1 was at airports without departures, and starts again anywhere.
            ranks = ranks.select("airport_id", (F.col("moved") + (1 - F.sum("moved").over(everyone)) / n).alias("rank"))
        done += STEPS
        both = write_parquet(ranks.join(last.withColumnRenamed("rank", "last"), "airport_id"), f"{folder}/ranks-{done}")
        ranks = both.select("airport_id", "rank")
        if both.agg(F.sum(F.abs(F.col("rank") - F.col("last")))).first()[0] <= TOLERANCE:
            return airports.join(ranks.withColumnRenamed("rank", "network_rank"), "airport_id")
