"""Incremental views over the observation log read as a stream.

* ``latest_per_video``: newest row per video, a streaming aggregation of ``max(struct)``
  whose state lives in Spark's checkpointed state store. Late rows take their place by time,
  never by arrival. Update mode: a micro-batch writes only the videos that changed.
* ``snapshot_counts``: per minute snapshot and keyword, running counts and view sums; no
  watermark, so late rows always count. Update mode as above.
* ``view_milestones``: the first stored row with which a video reached each power of ten views. Update
  mode as above, so each micro-batch writes just the milestones that are news.
* ``trend_per_video``: the two newest rows per video are kept in a versioned table; each
  micro-batch writes only its own two newest rows per video as changes (a complete version
  every ``compact_every`` batches), and reading keeps the two newest of all of them, so the
  final trend equals the batch trend.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions.text import snapshot_bucket
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.latest import STATE_FROM_LOG_COLUMNS, newest_first
from vidpulse.operators.trends import trend_per_video
from vidpulse.schema import CLEAN_COLUMNS, LOG_SCHEMA
from vidpulse.sources import store as ST
from vidpulse.sources.tables import rename_log
from vidpulse.streaming.runner import COMPACT_EVERY, read_updates, start_updates


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream of Parquet files landing in ``folder``, in working names."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return rename_log(reader.parquet(folder))


def latest_per_video_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per non-null video id, its newest clean row.

    ``max`` over ``struct(collected_at, seq, ...)`` orders by time first (a null time is the
    smallest, so it counts as the oldest), then by the higher ``seq``; partial aggregation
    runs before the state-store shuffle.
    """
    clean = clean_observations(raw_stream).where(F.col("video_id").isNotNull())
    payload = [c for c in STATE_FROM_LOG_COLUMNS if c not in ("video_id", "collected_at", "seq")]
    newest = F.max(F.struct("collected_at", "seq", *payload)).alias("_m")
    return (clean.groupBy("video_id").agg(newest)
            .select("video_id", *[F.col(f"_m.{c}").alias(c) for c in STATE_FROM_LOG_COLUMNS[1:]]))


def start_latest_per_video(raw_stream: DataFrame, table_dir: str, checkpoint: str,
                           available_now: bool = True,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the newest row per video current in the table ``table_dir``; each micro-batch
    writes only the videos whose newest row changed."""
    return start_updates(latest_per_video_stream(raw_stream), ["video_id"], table_dir,
                         checkpoint, available_now, compact_every)


def read_latest_per_video(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest row per video kept by ``start_latest_per_video``."""
    empty = latest_per_video_stream(_empty_log(spark))
    return read_updates(spark, table_dir, ["video_id"], empty)


def snapshot_counts_stream(raw_stream: DataFrame, grain: str = "minute") -> DataFrame:
    """Streaming aggregation: per snapshot and keyword, observations and summed views."""
    clean = clean_observations(raw_stream).where(F.col("collected_at").isNotNull())
    return (clean.withColumn("snapshot", snapshot_bucket("collected_at", grain))
            .groupBy("snapshot", "keyword")
            .agg(F.count(F.lit(1)).alias("observations"), F.sum("views").alias("views_sum")))


def start_snapshot_counts(raw_stream: DataFrame, table_dir: str, checkpoint: str,
                          grain: str = "minute", available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep per-snapshot keyword counts current in the table ``table_dir``; each micro-batch
    writes only the snapshot and keyword pairs whose counts changed."""
    return start_updates(snapshot_counts_stream(raw_stream, grain), ["snapshot", "keyword"],
                         table_dir, checkpoint, available_now, compact_every)


def read_snapshot_counts(spark: SparkSession, table_dir: str, grain: str = "minute") -> DataFrame:
    """The counts kept by ``start_snapshot_counts``."""
    empty = snapshot_counts_stream(_empty_log(spark), grain)
    return read_updates(spark, table_dir, ["snapshot", "keyword"], empty)


#: Numbers of views worth an alert.
MILESTONES = [10 ** power for power in range(3, 19)]


def view_milestones_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per video and milestone that any of its rows reaches, the row with the
    smallest ``seq`` that does. Views that fall later take nothing back."""
    clean = clean_observations(raw_stream).where(F.col("video_id").isNotNull())
    reached = F.filter(F.array(*(F.lit(m).cast("bigint") for m in MILESTONES)), lambda m: m <= F.col("views"))
    return (clean.select("video_id", F.explode(reached).alias("milestone"), F.struct("seq", "collected_at", "views").alias("_row"))
            .groupBy("video_id", "milestone").agg(F.min("_row").alias("_first")).select("video_id", "milestone", "_first.*"))


def start_view_milestones(raw_stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the milestones that videos reached current in the table ``table_dir``."""
    return start_updates(view_milestones_stream(raw_stream), ["video_id", "milestone"], table_dir,
                         checkpoint, available_now, compact_every)


def read_view_milestones(spark: SparkSession, table_dir: str) -> DataFrame:
    """The milestones kept by ``start_view_milestones``."""
    return read_updates(spark, table_dir, ["video_id", "milestone"], view_milestones_stream(_empty_log(spark)))


def _empty_log(spark: SparkSession) -> DataFrame:
    return rename_log(spark.createDataFrame([], LOG_SCHEMA))


def _top_two(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("video_id").orderBy(*newest_first())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2).drop("_rn")


def start_trend_per_video(raw_stream: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep each video's two newest clean rows in the versioned table ``table_dir``.

    Batch ``b`` writes version ``b + 1``; a retried batch rewrites the same version from the
    same input. Rows without an id count as one video: they get no trend, but tell whether the log
    has any readable time.
    """
    clean_stream = clean_observations(raw_stream)
    spark = raw_stream.sparkSession
    schema = clean_schema(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        change = _top_two(batch.select(*CLEAN_COLUMNS))
        current = (ST.read_merged(spark, table_dir, _top_two, schema, at_most=batch_id)
                   if version % compact_every == 0 else None)
        if current is not None:
            ST.write_version(_top_two(current.unionByName(change)), table_dir, version)
        else:
            ST.write_change(change, table_dir, version)

    w = (clean_stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(merge).start()


def trend_from_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-video trend from the two-rows-per-video table."""
    rows = ST.read_merged(spark, table_dir, _top_two, clean_schema(spark))
    if rows is None:
        rows = spark.createDataFrame([], clean_schema(spark))
    return trend_per_video(rows)


def clean_schema(spark: SparkSession):
    """The schema of clean observation rows."""
    empty = rename_log(spark.createDataFrame([], LOG_SCHEMA))
    return clean_observations(empty).schema


def checkpoint_dir(root: str, name: str) -> str:
    """The checkpoint folder of stream ``name`` under ``root``."""
    return os.path.join(root, "_checkpoints", name)
