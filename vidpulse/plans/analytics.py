"""Whole runs: the batch analytics run with its reports, and the collector run.

These are the only places that trigger actions: they write files and return small
DataFrames describing what was written (one row per report), never the data itself.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import latest as L
from vidpulse.operators import quality as Q
from vidpulse.operators import recent as R
from vidpulse.operators import trends as TR
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.upsert import upsert_counts, upsert_videos
from vidpulse.sources import api as A
from vidpulse.sources import store as ST


def _show(what: str, row: Row | None) -> None:
    """Tell whoever started the run."""
    print(f"{what}:", ", ".join(f"{k} {v}" for k, v in row.asDict().items()) if row else "none")


REPORT_NAMES = ("dataset_clean", "trend_per_video", "trend_per_keyword")


def report_folder(out_dir: str, run_ts: dt.datetime) -> str:
    """``<out_dir>/analytics_<yyyyMMdd_HHmmss>`` for the run started at ``run_ts``."""
    return os.path.join(out_dir, f"analytics_{run_ts:%Y%m%d_%H%M%S}")


def write_reports(clean_dataset: DataFrame, video_trend: DataFrame, keyword_trend: DataFrame,
                  out_dir: str, run_ts: dt.datetime | None = None,
                  single_file: bool = False, count_written: bool = True) -> DataFrame:
    """Write the three reports as headed CSV under one timestamped folder.

    Returns one row per report: its name, its header line (read from the written files) and
    its data-row count. With ``count_written`` the count is read back from the CSV, so the
    round trip is checked; without it the source is counted, which is cheaper when the
    sources are already materialized.
    """
    spark = clean_dataset.sparkSession
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    folder = report_folder(out_dir, run_ts)
    rows = []
    for name, df in zip(REPORT_NAMES, (clean_dataset, video_trend, keyword_trend)):
        path = os.path.join(folder, name)
        ST.write_csv_report(df, path, single_file)
        header = spark.read.text(path).first()
        count = (ST.read_csv_report(spark, path, df.schema) if count_written else df).count()
        rows.append((name, header["value"] if header else ",".join(df.columns), count))
    return spark.createDataFrame(rows, "report string, header string, rows bigint")


def run_analytics(raw: DataFrame, out_dir: str, run_ts: dt.datetime | None = None,
                  top_k: int = 5) -> DataFrame:
    """The batch analytics run over the whole log.

    Cleans the log, reports the validation summary without ever stopping on it, keeps each
    video's newest row, computes both trends from the full history, writes the three CSV
    reports and prints the summary, the top videos and keywords. Returns one row per report written
    (``report``, ``rows``); an empty log writes nothing and returns no rows.

    The log itself is never cached. It is scanned three times, with columns pruned: for each
    video's two newest rows (the clean dataset and the per-video trend come from them), for the
    counts per snapshot (the summary and the two newest snapshots) and for the rows of those two
    snapshots (the keyword trend). Only these results are kept.
    """
    spark = raw.sparkSession
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    clean = clean_observations(raw)
    top2 = L.newest_two(clean).persist(StorageLevel.MEMORY_AND_DISK)
    counts = Q.counts_per_snapshot(clean).persist(StorageLevel.MEMORY_AND_DISK)
    pair = TR.newest_pair(counts.select("snapshot").where(F.col("snapshot").isNotNull()))
    keywords = TR.trend_per_keyword(clean, pair=pair).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if top2.isEmpty():
            return spark.createDataFrame([], "report string, rows bigint")
        _show("validation summary", Q.summary_from_counts(counts, top2).first())
        dataset = top2.where(F.col("_rn") == 1).drop("_rn")
        written = write_reports(dataset, TR.trend_from_newest_two(top2), keywords, out_dir, run_ts,
                                count_written=False)
        for row in TR.top_videos(TR.trend_from_newest_two(top2, sort=False), top_k).collect():
            _show("top video", row)
        for row in TR.top_keywords(keywords, top_k).collect():
            _show("top keyword", row)
        return written.select("report", "rows")
    finally:
        for kept in (top2, counts, keywords):
            kept.unpersist()


def collected_log_rows(responses: DataFrame) -> DataFrame:
    """Collected rows in the log's style: 2-decimal rates and ``yyyy-MM-dd HH:mm:ss`` times."""
    return A.collect_observations(responses, style="seconds", digits=2)


def _start_log(spark: SparkSession, log_dir: str, stored_log: str | None) -> None:
    """Attach the stored log to a log that has nothing committed yet."""
    if stored_log is not None and ST.latest_version(spark, log_dir) is None:
        ST.attach_stored_log(spark, log_dir, stored_log)


def collect_and_compare(spark: SparkSession, responses: DataFrame, log_dir: str,
                        stored_log: str | None = None, batch_id: int = 1,
                        n: int = 10) -> DataFrame:
    """The collector run: append collected rows to the log, then compare recent slices.

    The log in ``log_dir`` starts from the stored log at ``stored_log`` (attached, not
    copied, when the log is new) and gets the rows collected from ``responses`` appended as
    batch ``batch_id`` with ``seq`` above every stored id. Returns, per normalized keyword,
    the sizes of the latest and previous slices of ``n`` rows and the latest slice's mean
    rate (2 decimals).
    """
    _start_log(spark, log_dir, stored_log)
    ST.append_observations(collected_log_rows(responses), log_dir, batch_id)
    log_rows = ST.read_log_table(spark, log_dir).drop("collected_date")
    return R.slice_sizes(clean_observations(log_rows), n)


def append_and_read(spark: SparkSession, responses: DataFrame, log_dir: str,
                    stored_log: str | None = None, batch_id: int = 1) -> DataFrame:
    """Append the collected rows to the log in ``log_dir`` (starting from the stored log at
    ``stored_log`` when the log is new) and return the whole log read back, ``collected_date``
    included."""
    _start_log(spark, log_dir, stored_log)
    ST.append_observations(A.collect_observations(responses), log_dir, batch_id)
    return ST.read_log_table(spark, log_dir)


def rebuild_state(clean: DataFrame, state_dir: str, version: int | None = None) -> DataFrame:
    """Derive the state table from the log, write it as a new version and read it back."""
    spark = clean.sparkSession
    if version is None:
        current = ST.latest_version(spark, state_dir)
        version = 0 if current is None else current + 1
    ST.write_version(L.rebuild_state_from_log(clean), state_dir, version)
    return ST.read_version(spark, state_dir, version)


def upsert_and_write(current: DataFrame, batch: DataFrame, state_dir: str,
                     rejected=None) -> DataFrame:
    """Upsert ``batch`` into the newest version of the state table (into ``current``, read where it
    is stored, when the table is new), write the result as the next version and print the counts."""
    spark = current.sparkSession
    latest = ST.latest_version(spark, state_dir)
    base = current if latest is None else ST.read_version(spark, state_dir, latest)
    counts = upsert_counts(base, batch, rejected).first()
    _show("upsert counts", counts)
    version = 0 if latest is None else latest + 1
    ST.write_version(upsert_videos(base, batch, rejected), state_dir, version)
    return ST.read_version(spark, state_dir, version)


__all__ = ["append_and_read", "collect_and_compare", "rebuild_state", "run_analytics",
           "upsert_and_write", "write_reports"]
