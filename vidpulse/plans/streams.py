"""Streaming jobs over a folder of stored tables.

Each job reads one table of ``tables_dir`` as a file stream, runs until it has caught up with
everything available (``trigger(availableNow=True)``) and returns the table it maintains. Its
checkpoint and output live in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``), so running it again resumes nothing and overwrites nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidpulse.session import fresh_dir, use_utc
from vidpulse.sources import tables as S
from vidpulse.streaming import collect as SC
from vidpulse.streaming import feed as SF
from vidpulse.streaming import log as SL
from vidpulse.streaming import state as SS
from vidpulse.streaming.runner import run_until_caught_up


#: A first run over a large table takes it in batches of so many files.
FILES_PER_BATCH = 1000


def _files(tables_dir: str, name: str) -> str:
    """The files of a stored table, whether it is one file or a folder of them. A pattern, since a
    file stream takes no plain path to a single file."""
    return f"{tables_dir}/{name}.parque[t]"


def collect_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector as a stream: append the log, upsert the state, resume safely."""
    use_utc(spark)
    root = fresh_dir(spark, "collect_incremental")
    landing = SC.read_landing_stream(spark, _files(tables_dir, "api_responses"), max_files_per_trigger=FILES_PER_BATCH)
    state_dir = os.path.join(root, "state")
    run_until_caught_up(lambda: SC.start_collect_incremental(
        landing, os.path.join(root, "log"), state_dir, os.path.join(root, "_checkpoint")))
    return SC.read_state(spark, state_dir)


def stream_upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows applied as a stream of batches, ending as one batch upsert would."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_upsert_state")
    initial = S.read_state(spark, S.table_path(tables_dir, "video_state"))
    batches = SS.read_batch_stream(spark, _files(tables_dir, "state_batch"), max_files_per_trigger=FILES_PER_BATCH)
    state_dir = os.path.join(root, "state")
    run_until_caught_up(lambda: SS.start_upsert_state(
        initial, batches, state_dir, os.path.join(root, "_checkpoint")))
    return SS.read_state(spark, state_dir)


def stream_latest_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's newest clean row kept current while the log streams in."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_latest_per_video")
    raw = SL.read_log_stream(spark, _files(tables_dir, "video_log"), max_files_per_trigger=FILES_PER_BATCH)
    table_dir = os.path.join(root, "latest")
    run_until_caught_up(lambda: SL.start_latest_per_video(
        raw, table_dir, os.path.join(root, "_checkpoint")))
    return SL.read_latest_per_video(spark, table_dir)


def stream_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute snapshot and keyword, running counts and view sums."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_snapshot_counts")
    raw = SL.read_log_stream(spark, _files(tables_dir, "video_log"), max_files_per_trigger=FILES_PER_BATCH)
    table_dir = os.path.join(root, "counts")
    run_until_caught_up(lambda: SL.start_snapshot_counts(
        raw, table_dir, os.path.join(root, "_checkpoint")))
    return SL.read_snapshot_counts(spark, table_dir)


def stream_view_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each video first had a thousand, ten thousand and more views, as the log streams in."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_view_milestones")
    raw = SL.read_log_stream(spark, _files(tables_dir, "video_log"), max_files_per_trigger=FILES_PER_BATCH)
    table_dir = os.path.join(root, "milestones")
    run_until_caught_up(lambda: SL.start_view_milestones(
        raw, table_dir, os.path.join(root, "_checkpoint")))
    return SL.read_view_milestones(spark, table_dir)


def stream_trend_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-video trend kept current while the log streams in."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_trend_per_video")
    raw = SL.read_log_stream(spark, _files(tables_dir, "video_log"), max_files_per_trigger=FILES_PER_BATCH)
    table_dir = os.path.join(root, "pairs")
    run_until_caught_up(lambda: SL.start_trend_per_video(
        raw, table_dir, os.path.join(root, "_checkpoint")))
    return SL.trend_from_pairs(spark, table_dir)


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed bodies ingested as a stream: records to a table, failures aside."""
    use_utc(spark)
    root = fresh_dir(spark, "stream_feed_ingest")
    feeds = SF.read_feed_stream(spark, _files(tables_dir, "feed_responses"), max_files_per_trigger=FILES_PER_BATCH)
    records_dir = os.path.join(root, "records")
    run_until_caught_up(lambda: SF.start_feed_ingest(
        feeds, records_dir, os.path.join(root, "errors"), os.path.join(root, "_checkpoint")))
    return SF.read_records(spark, records_dir)
