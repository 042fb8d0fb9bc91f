"""File jobs: reference lists, CSV ingest and compaction, CSV exports and read-backs."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.operators.features import FEATURE_TABLE_COLUMNS
from delaykit.plans import models as md
from delaykit.plans.feature_jobs import training_tables
from delaykit.session import new_folder
from delaykit.sources import dimensions as dims
from delaykit.sources import flight_csv as fc
from delaykit.sources.tables import read_csv, read_table, write_csv, write_parquet

FEATURE_TABLE_SCHEMA = (
    "record_id bigint, review_id int, date_origin_id string, month int, day_of_month int, "
    "day_of_week int, carrier_id int, origin_id int, dest_id int, label double, distance double, "
    "arr_delay double, dep_delay double, airline_rating double, num_of_airline_reviews int, "
    "flights_count bigint, airline_mean_delay double, origin_avg_dep_delay double")

REDUCED_COLUMNS = ["label", "arr_delay", "f1", "f2", "f3", "f4", "f5", "f6"]
REDUCED_SCHEMA = ", ".join(f"{c} double" for c in REDUCED_COLUMNS)

REVIEW_EXPORT_SCHEMA = "review_id int, iata_code string, carrier_name string, rating double, num_of_reviews int"


# ---------------------------------------------------------------- reference lists

def carrier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier list, codes and names cleaned."""
    return dims.carrier_dimension(read_table(spark, data_dir, "carriers"))


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport list's first six fields, cleaned; coordinates ignored."""
    return dims.airport_dimension(read_table(spark, data_dir, "airports"))


def reviews_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric rating and review count per carrier review row."""
    return dims.reviews_scan(read_table(spark, data_dir, "carrier_reviews"))


def carrier_review_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Flown carriers with their review rating and count, written as CSV with a header.

    Fails if ``path`` exists. Returns the exported rows read back.
    """
    path = path or new_folder(spark, "carrier_review_export")
    export = dims.carrier_review_export(carrier_dimension(spark, data_dir), reviews_scan(spark, data_dir))
    write_csv(export, path, header=True)
    return read_csv(spark, path, REVIEW_EXPORT_SCHEMA)


def review_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review codes with more than one review row, and whether they are flown."""
    return dims.review_code_conflicts(reviews_scan(spark, data_dir), carrier_dimension(spark, data_dir))


# ---------------------------------------------------------------- delivered CSV lines

def csv_compact(spark: SparkSession, data_dir: str, path: str | None = None, single_file: bool = False) -> DataFrame:
    """Merge each folder of delivered files into one CSV with a single header.

    Writes each under ``path`` in ordered parts, or as one file with
    ``single_file``; returns the merged rows (folder, line, is_header).
    """
    path = path or new_folder(spark, "compacted")
    merged = fc.compact_folders(read_table(spark, data_dir, "flight_csv_lines", spread_rows=True))
    # Stored once: ordering the lines samples them first, and the caller reads them too.
    compacted = write_parquet(merged, new_folder(spark, "merged-lines"))
    fc.write_compacted(compacted, path, single_file)
    return compacted.select("folder", "line", "is_header")


def flight_csv_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed, labelled flights from the modern delivered files; rejects are written beside them."""
    folder = folder or new_folder(spark, "flight_csv_ingest")
    judged = fc.judge_modern(read_table(spark, data_dir, "flight_csv_lines", spread_rows=True))
    # One pass writes both outcomes: accepted=true holds the flights, accepted=false the rejects.
    outcomes = judged.withColumn("accepted", F.col("reason").isNull())
    outcomes.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(outcomes.schema).parquet(folder).where("accepted").select(*fc.MODERN_FLIGHT_COLUMNS)


def legacy_flight_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed flights from the legacy 31-field files; rejects (with field counts) written beside them."""
    folder = folder or new_folder(spark, "legacy_flight_ingest")
    judged = fc.judge_legacy(read_table(spark, data_dir, "flight_csv_lines", spread_rows=True))
    # One pass writes both outcomes: accepted=true holds the flights, accepted=false the rejects.
    judged.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(judged.schema).parquet(folder).where("accepted").select(*fc.LEGACY_FLIGHT_COLUMNS)


# ---------------------------------------------------------------- CSV exports

def export_feature_table(features: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a feature table as CSV with a header (fails if ``path`` exists); read it back typed."""
    write_csv(features.select(*FEATURE_TABLE_COLUMNS), path, header=True, single_file=single_file)
    return features.sparkSession.read.option("header", "true").schema(FEATURE_TABLE_SCHEMA).csv(path)


def feature_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table written as CSV and read back unchanged."""
    tables = training_tables(spark, data_dir)
    return export_feature_table(tables.training, f"{tables.folder}/training_features_csv")


def reduced_dataset(features: DataFrame, k: int = 6) -> DataFrame:
    """label, arr_delay and the k leading principal components of each complete row."""
    rows = md.complete_rows(features)
    model = md.pca_fit(rows, k)
    projected = model.transform(rows).withColumn("pc", vector_to_array("pca_vector"))
    return projected.select("label", "arr_delay", *[F.col("pc")[i].alias(f"f{i + 1}") for i in range(k)])


def write_reduced_dataset(reduced: DataFrame, path: str) -> DataFrame:
    """Write the reduced set as headerless CSV (fails if ``path`` exists); read back typed."""
    write_csv(reduced, path, header=False)
    return reduced.sparkSession.read.option("header", "false").schema(REDUCED_SCHEMA).csv(path)


def read_reduced_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless reduced CSV with inferred types, naming columns by position."""
    inferred = spark.read.option("header", "false").option("inferSchema", "true").csv(path)
    return inferred.toDF(*REDUCED_COLUMNS[:len(inferred.columns)])


def pca_reduced_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six principal components per complete training row, exported as headerless CSV."""
    tables = training_tables(spark, data_dir)
    return write_reduced_dataset(reduced_dataset(tables.training), f"{tables.folder}/reduced_csv")


def pca_dataset_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reduced set, then read it back with inferred types and positional names."""
    tables = training_tables(spark, data_dir)
    path = f"{tables.folder}/reduced_csv"
    write_reduced_dataset(reduced_dataset(tables.training), path)
    return read_reduced_dataset(spark, path)
