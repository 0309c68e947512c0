"""Incremental collection: landed responses in, log appended and state upserted.

Running the collector again and again becomes one stream over the landing folder:

* requests that land twice, or are seen again after a restart, are dropped by a streaming
  ``dropDuplicates`` on ``request_id`` whose state is checkpointed; ids are kept for ever, so
  the state lies on disk;
* each micro-batch's observation rows are appended to the date-partitioned log under the
  batch id, so a retried batch replaces its own rows instead of duplicating them;
* the state table keeps per video the row with the highest ``seq``: batch ``b`` writes its
  own winners as the changes of version ``b + 1`` (a complete version every
  ``compact_every`` batches), and reading reduces the newest complete version with the later
  changes, so a batch costs in proportion to its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.schema import API_SCHEMA, COLLECTED_SCHEMA
from vidpulse.sources import store as ST
from vidpulse.sources.api import COLLECTED_COLUMNS, collect_observations
from vidpulse.streaming.runner import state_on_disk


def read_landing_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(API_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def newest_by_seq(rows: DataFrame) -> DataFrame:
    """One row per ``video_id``: the row with the highest ``seq`` (partially aggregated)."""
    payload = [c for c in COLLECTED_COLUMNS if c not in ("video_id", "seq")]
    best = F.max_by(F.struct(*payload), F.col("seq"))
    return (rows.groupBy("video_id").agg(F.max("seq").alias("seq"), best.alias("_w"))
            .select(*[F.col(f"_w.{c}").alias(c) if c in payload else F.col(c)
                      for c in COLLECTED_COLUMNS]))


COMPACT_EVERY = 20


def start_collect_incremental(landing: DataFrame, log_dir: str, state_dir: str,
                              checkpoint: str, available_now: bool = True,
                              compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the incremental collector over the landing stream ``landing``."""
    spark = landing.sparkSession
    distinct = landing.dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = collect_observations(batch).persist()
        try:
            ST.append_observations(rows, log_dir, batch_id, keep_seq=True)
            version = batch_id + 1
            change = newest_by_seq(rows.where(F.col("video_id").isNotNull()))
            current = (ST.read_merged(spark, state_dir, newest_by_seq, COLLECTED_SCHEMA,
                                      at_most=batch_id)
                       if version % compact_every == 0 else None)
            if current is not None:
                ST.write_version(newest_by_seq(current.unionByName(change)), state_dir, version)
            else:
                ST.write_change(change, state_dir, version)
        finally:
            rows.unpersist()

    w = distinct.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return w.foreachBatch(process).start()


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The collector's current state table (empty when nothing was collected yet)."""
    merged = ST.read_merged(spark, state_dir, newest_by_seq, COLLECTED_SCHEMA)
    if merged is None:
        return spark.createDataFrame([], COLLECTED_SCHEMA)
    return merged.select(*COLLECTED_COLUMNS)
