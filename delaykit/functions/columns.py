"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from codes and names after trimming: double and single quote.
QUOTE_CHARS = "\"'"

# Arrival delay (minutes) above which a flight counts as late.
LATE_MINUTES = 15.0

# The twelve model features, in the slot order of the feature vector.
FEATURE_COLUMNS = [
    "month", "day_of_month", "day_of_week", "carrier_id", "origin_id", "dest_id",
    "distance", "flights_count", "airline_mean_delay", "airline_rating",
    "num_of_airline_reviews", "origin_avg_dep_delay",
]


# Flight-record columns known before departure, in table order: what a forecast
# for a future flight may use (delays, taxi and air times, cancellation and
# diversion are only known afterwards).
PRE_FLIGHT_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "op_carrier", "tail_num",
                      "flight_number", "origin", "dest", "distance"]

# The six principal components of the reduced training set.
COMPONENT_COLUMNS = ["f1", "f2", "f3", "f4", "f5", "f6"]

FEATURE_SETS = {
    "classification": FEATURE_COLUMNS,
    "regression": FEATURE_COLUMNS,
    "components": COMPONENT_COLUMNS,
    "pre_flight": PRE_FLIGHT_COLUMNS,
}


def feature_set(name: str) -> list[str]:
    """A named column set: classification, regression, components or pre_flight."""
    if name not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {name!r}; choose one of {sorted(FEATURE_SETS)}")
    return list(FEATURE_SETS[name])


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim blanks, then delete every double and single quote; case is kept."""
    return F.translate(F.trim(col_of(c)), QUOTE_CHARS, "")


def disruption_label(cancelled: str | Column, arr_delay: str | Column,
                     threshold: float = LATE_MINUTES) -> Column:
    """1.0 when cancelled, or the arrival delay is missing or above the threshold.

    A delay of exactly the threshold is on time.
    """
    c, d = col_of(cancelled), col_of(arr_delay)
    return F.when((c == 1.0) | d.isNull() | (d > F.lit(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def log_scale(mean: str | Column, value: float = 15.0) -> Column:
    """ln(value) / ln(mean): the logarithm of ``value`` to base ``mean``.

    NULL when the mean is NULL, not positive, or exactly 1 (no finite result).
    """
    m = col_of(mean)
    return F.when((m > 0) & (m != 1.0), F.ln(F.lit(value)) / F.ln(m)).otherwise(F.lit(None).cast("double"))


def rating_from_text(text: str | Column, scale: float = 5.0) -> Column:
    """Leading number of a rating text such as '3.5 of 5 bubbles', divided by the scale."""
    head = F.substring_index(F.trim(col_of(text)), " ", 1)
    return head.try_cast("double") / F.lit(scale)


def count_from_text(text: str | Column) -> Column:
    """First word of a count text with thousands marks ('.' and ',') removed, as int.

    '9.700' gives 9700 and '1,234 reviews' 1234; empty or NULL text gives 0.
    """
    t = F.trim(col_of(text))
    word = F.translate(F.substring_index(t, " ", 1), ".,", "")
    return F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(word.try_cast("int"))


def date_origin_key(day: str | Column, month: str | Column, year: str | Column,
                    origin_id: str | Column, origin_code: str | Column) -> Column:
    """'day-month-year/originId-originCode', numbers unpadded."""
    return F.concat(
        col_of(day).cast("string"), F.lit("-"), col_of(month).cast("string"), F.lit("-"),
        col_of(year).cast("string"), F.lit("/"), col_of(origin_id).cast("string"), F.lit("-"),
        col_of(origin_code))


def features_array(columns: list[str] | None = None) -> Column:
    """The feature columns as array<double>, in slot order."""
    return F.array(*[F.col(c).cast("double") for c in (columns or FEATURE_COLUMNS)])


def no_null(columns: list[str]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
