"""Streaming disruption scoring of scoring-year flights with a saved classifier.

A day's traffic count is final only when all of its flights have arrived, so
a prediction can change when more flights of its day arrive. Each micro-batch:

1. prepares its scoring-year flights (reference lookups as in the batch job)
   and stores them (table ``rows``);
2. recounts the days it touched over every stored row of those days;
3. re-scores all stored rows of those days with the model, loaded once when
   the stream starts, and the stored training means (table ``scored``).

The current predictions are the newest version of every row. Outputs go
through a :class:`~delaykit.streaming.batches.BatchStore`: a replayed batch
counts once and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaykit.operators import features as ft
from delaykit.plans.feature_jobs import SCORING_YEAR, Inputs, split_means
from delaykit.plans.models import IDS, complete_rows, score
from delaykit.streaming.batches import BatchStore, newest, stream_of


def score_batch(batch: DataFrame, batch_id: int, inputs: Inputs, model: PipelineModel, means: DataFrame,
                out_dir: str, scoring_year: int = SCORING_YEAR) -> None:
    spark = batch.sparkSession
    store = BatchStore(out_dir, stream_of(batch))
    if store.committed_attempt(spark, batch_id) is not None:
        return
    attempt = store.new_attempt()
    rows = (ft.prepare_flights(batch, inputs.carriers, inputs.airports, inputs.reviews,
                               lookup_frames=inputs.lookups())
            .where(F.col("year") == scoring_year))
    # Stored by day, so recounting the touched days reads only their folders
    # (dynamic partition pruning of the semi-join below). A day's rows meet in
    # one task first, so that it gets one file and not one from every task.
    store.write(rows.repartition("month", "day_of_month"), "rows", batch_id, attempt, partition_by=["month", "day_of_month"])
    fresh = spark.read.schema(rows.schema).parquet(store.path("rows", batch_id, attempt))
    earlier = store.read(spark, "rows", rows.schema, upto=batch_id - 1).select(*rows.columns)
    touched = fresh.select(*ft.DAY_KEYS).distinct()
    day_rows = earlier.unionByName(fresh).join(touched, ft.DAY_KEYS, "left_semi")
    counts = ft.daily_origin_counts(day_rows)
    carrier_means, origin_means = split_means(means)
    features = ft.attach_features(day_rows, counts, carrier_means, origin_means)
    scored = score(model, complete_rows(features))
    store.write(scored, "scored", batch_id, attempt)
    store.commit(spark, batch_id, attempt)


def start_scoring(spark: SparkSession, flights: DataFrame, inputs: Inputs, model_path: str, means: DataFrame,
                  out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start scoring a stream of flight records with the classifier saved at ``model_path``."""
    model = PipelineModel.load(model_path)
    means = means.cache()
    writer = (flights.writeStream
              .foreachBatch(lambda df, bid: score_batch(df, bid, inputs, model, means, out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SCORED = "record_id bigint, review_id int, label double, prediction double"


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest prediction of every scored row."""
    return newest(BatchStore(out_dir).read(spark, "scored", SCORED), IDS)
