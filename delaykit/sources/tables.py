"""Reading the input tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    With ``spread_rows``, a table that arrives in fewer splits than the
    session has cores is spread over them (see :func:`spread`).
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` (default: the session's parallelism)
    when it has fewer partitions than that; otherwise return it unchanged.

    A large input already has many splits, so this costs nothing there; a
    small file (one row group is one split) would otherwise keep every later
    stage on a single core.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back.

    Reading back cuts the lineage: later stages start from stored files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV. Fails if the folder exists unless ``mode`` says otherwise.

    ``single_file`` coalesces to one part file, which funnels the data through one
    task; use it only for small exports that must be one file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
        .option("header", str(header).lower())
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what :func:`write_csv` wrote with a header, whatever the texts hold: quotes, commas, backslashes, line breaks.

    Line breaks inside values keep Spark from splitting a file, so use it for
    exports of texts. Tables of numbers can be read with plain options.
    """
    return (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .schema(schema).csv(path))


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check is a bounded count (at most ``max_rows + 1`` rows are counted),
    skipped when the caller already knows an upper bound (``known_rows``), for
    example because ``df`` is derived from a table it has counted. Beyond the
    bound the frame is returned unhinted and Spark joins it with a shuffle.
    Call it on small, stored tables so the count is cheap.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
