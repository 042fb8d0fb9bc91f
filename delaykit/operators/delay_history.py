"""Delay statistics that respect time: means of earlier days, means of other folds, quantiles by month, lasting shifts.

All start from sums per day or month. Those are bounded by the calendar and
the reference lists, whatever the number of flights, so they are stored,
worked on and broadcast back onto the flights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaykit.functions.columns import log_scale
from delaykit.sources.tables import bounded_broadcast

DAY = ["year", "month", "day_of_month"]

#: Share of a month's flights that one stored value of a route's summary stands for at most.
QUANTILE_STEP = 0.005


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


# ---------------------------------------------------------------- earlier days

def means_before_each_day(grain: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each key and day with rows, the mean of the non-NULL values of all earlier days; NULL if there are none.

    ``grain`` holds totals per day (see :func:`delaykit.operators.features.grain_totals`).
    """
    days = grain.groupBy(key, *DAY).agg(F.sum(f"{value}_n").alias("n"), F.sum(f"{value}_sum").alias("total"))
    earlier = Window.partitionBy(key).orderBy(*DAY).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, *DAY, _mean(F.sum("total").over(earlier), F.sum("n").over(earlier)).alias(name))


def attach_earlier_means(rows: DataFrame, grain: DataFrame) -> DataFrame:
    """Prepared flights with the carrier's and the origin's mean delay of earlier days, raw and scaled.

    Flights of one day see the same means, and none of that day or later
    enters them. No flight is dropped.
    """
    carriers = means_before_each_day(grain, "carrier_id", "arr", "prior_arr_delay")
    origins = means_before_each_day(grain, "origin_id", "dep", "prior_dep_delay")
    return (rows.join(bounded_broadcast(carriers), ["carrier_id", *DAY], "left")
            .join(bounded_broadcast(origins), ["origin_id", *DAY], "left")
            .withColumn("airline_mean_delay", log_scale("prior_arr_delay"))
            .withColumn("origin_avg_dep_delay", log_scale("prior_dep_delay")))


# ---------------------------------------------------------------- other folds

def means_of_other_folds(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each key and fold, the mean of the non-NULL values in the key's other folds; NULL if there are none."""
    sums = rows.groupBy(key, "fold").agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    others = sums.select(F.col(key).alias("other_key"), F.col("fold").alias("other_fold"), "n", "total")
    apart = (F.col(key) == F.col("other_key")) & (F.col("fold") != F.col("other_fold"))
    return (sums.select(key, "fold").join(others, apart, "left").groupBy(key, "fold")
            .agg(_mean(F.sum("total"), F.sum("n")).alias(name)))


def attach_other_fold_means(rows: DataFrame) -> DataFrame:
    """Prepared flights with a ``fold`` get the mean delays of the other folds, raw and scaled.

    So no flight's own outcome enters its features. No flight is dropped.
    """
    carriers = means_of_other_folds(rows, "carrier_id", "arr_delay", "other_arr_delay")
    origins = means_of_other_folds(rows, "origin_id", "dep_delay", "other_dep_delay")
    return (rows.join(bounded_broadcast(carriers), ["carrier_id", "fold"])
            .join(bounded_broadcast(origins), ["origin_id", "fold"])
            .withColumn("airline_mean_delay", log_scale("other_arr_delay"))
            .withColumn("origin_avg_dep_delay", log_scale("other_dep_delay")))


# ---------------------------------------------------------------- quantiles by month

def delay_summaries(flights: DataFrame, keys: list[str], value: str, step: float = QUANTILE_STEP) -> DataFrame:
    """One row for each key with ``values``: delays that occur, each with the number of flights it stands for.

    A delay stands for itself and for smaller ones that make up less than
    ``step`` of the key's flights. So a summary has about 1 / step values, and
    summaries of any months can be put together without a larger error.
    """
    counts = flights.groupBy(*keys, value).agg(F.count("*").alias("n"))
    upto = Window.partitionBy(*keys).orderBy(value)
    before, whole = F.sum("n").over(upto) - F.col("n"), F.sum("n").over(Window.partitionBy(*keys))
    merged = (counts.withColumn("part", F.floor(before / (whole * step))).groupBy(*keys, "part")
              .agg(F.max(value).alias("delay"), F.sum("n").alias("n")))
    return merged.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("delay", "n"))).alias("values"))


def quantiles_of_summaries(summaries: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """n_values and the named quantiles for each key, from stored summaries alone.

    Each quantile q is a delay that occurs. At most the share q plus the
    summaries' step lies below it, and at least the share q at or below it.
    """
    counts = summaries.select(*keys, F.explode("values").alias("v")).groupBy(*keys, "v.delay").agg(F.sum("v.n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("delay"))
    whole = F.sum("n").over(Window.partitionBy(*keys))
    ranked = counts.select(*keys, "delay", "n", upto.alias("upto"), whole.alias("whole"))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n_values"), *[
        F.min(F.when(F.col("upto") >= F.lit(q) * F.col("whole"), F.col("delay"))).alias(name) for name, q in quantiles.items()])


# ---------------------------------------------------------------- lasting shifts

def monthly_excess(prepared: DataFrame) -> DataFrame:
    """Per carrier and month: flights, their mean excess over the month's mean of all carriers, and squares around it."""
    months = (prepared.where("arr_delay is not null").groupBy("carrier_id", "year", "month")
              .agg(F.count("*").alias("n"), F.avg("arr_delay").alias("mean"), F.var_pop("arr_delay").alias("variance")))
    everyone = Window.partitionBy("year", "month")
    usual = F.sum(F.col("mean") * F.col("n")).over(everyone) / F.sum("n").over(everyone)
    return months.select("carrier_id", "year", "month", "n", (F.col("mean") - usual).alias("excess"),
                         (F.col("variance") * F.col("n")).alias("squares"))


def best_runs(n: np.ndarray, excess: np.ndarray, squares: float) -> list[int]:
    """First months of the runs that a series is cut into.

    The cut makes the squared deviations from the runs' means plus a penalty of
    2 v ln N per run smallest, where v is the variance within months and N the
    number of flights. Of equally good cuts the one with fewest runs is taken.
    """
    months, flights = len(n), int(n.sum())
    if flights == months:
        return [0]
    penalty = 2 * squares / (flights - months) * np.log(flights)
    count, total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * excess, n * excess ** 2))
    slack = 1e-9 * (1 + square[-1])  # sums that differ by rounding alone are equal
    best, runs, start = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for end in range(1, months + 1):
        i = np.arange(end)
        cost = best[:end] + penalty + (square[end] - square[i]) - (total[end] - total[i]) ** 2 / (count[end] - count[i])
        near = np.flatnonzero(cost <= cost.min() + slack)
        start[end] = near[np.argmin(runs[near])]
        best[end], runs[end] = cost[start[end]], runs[start[end]] + 1
    firsts, at = [], months
    while at:
        at = int(start[at])
        firsts.append(at)
    return firsts[::-1]


def delay_shifts(months: DataFrame) -> DataFrame:
    """The runs of months between lasting shifts of each carrier, from :func:`monthly_excess`."""

    def cut(rows: pd.DataFrame) -> pd.DataFrame:  # one carrier: a row for each month of the calendar at most
        rows = rows.sort_values(["year", "month"], ignore_index=True)
        firsts = best_runs(rows["n"].to_numpy(), rows["excess"].to_numpy(), rows["squares"].sum())
        run = rows.groupby(np.searchsorted(firsts, rows.index, "right"))
        return pd.DataFrame({
            "carrier_id": run["carrier_id"].first(), "from_year": run["year"].first(), "from_month": run["month"].first(),
            "n_values": run["n"].sum(), "mean_excess": (rows["n"] * rows["excess"]).groupby(run.ngroup()).sum().to_numpy() / run["n"].sum()})

    return months.groupBy("carrier_id").applyInPandas(
        cut, "carrier_id int, from_year int, from_month int, n_values long, mean_excess double")
