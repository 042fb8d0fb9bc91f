"""Streaming extraction of carrier cards from pages as they are fetched.

The file sink and the checkpoint together give exactly-once output: each
page row's cards are written once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaykit.sources.html_pages import extract_review_cards


def start_card_extraction(spark: SparkSession, pages: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Start extracting carrier cards from a stream of crawled pages into Parquet at ``out_dir``."""
    writer = (extract_review_cards(pages).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def extracted_cards(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
