"""Streaming ingestion of dashboard feed bodies.

Each micro-batch writes its records and its failed bodies as that batch of two batch-keyed
tables, so a retried batch replaces its own output for readers and a restart never
duplicates records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidpulse.schema import FEED_SCHEMA
from vidpulse.sources import store as ST
from vidpulse.sources.feed import RECORD_COLUMNS, feed_errors, parse_feed


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed bodies as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_feed_ingest(feeds: DataFrame, records_dir: str, errors_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start ingesting ``feeds``: records of ``ok`` bodies to ``records_dir``, bodies that
    yield no records (error statuses, malformed JSON) to ``errors_dir``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ST.write_batch(parse_feed(batch), records_dir, batch_id)
            ST.write_batch(feed_errors(batch), errors_dir, batch_id)
        finally:
            batch.unpersist()

    w = feeds.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(process).start()


RECORD_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("collected_raw", T.StringType()),
    T.StructField("engagement_rate", T.DoubleType()),
])

ERROR_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("message", T.StringType()),
])


def read_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """All ingested records."""
    return ST.read_batches(spark, records_dir, RECORD_SCHEMA).select(*RECORD_COLUMNS)


def read_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    """All failed bodies."""
    return ST.read_batches(spark, errors_dir, ERROR_SCHEMA)
