"""Writers: versioned tables, batch-keyed tables (the observation log) and CSV reports.

Tables are plain Parquet folders partitioned by batch, to which Spark only appends: nothing is
overwritten or deleted, so a retried batch can't harm what an earlier run left. Each write
carries its own attempt number and ends with one row in the table's list of finished writes
(``_commits/``, JSON rows ``version, path, kind, committed_at``). A read joins the rows with that
list on the partition columns and keeps the last finished attempt of every batch, so half a write
is never seen and a retry replaces its batch. The list stays in Spark however long it grows; the
program that starts the read only ever fetches single rows of it.

* A versioned table holds complete versions (``base``) and, for streams, per-batch
  ``change`` sets that readers reduce together with the newest complete version.
* A batch-keyed table (the observation log, ingested feed records) is the union of all
  batches; each can be partitioned further, the log by ``collected_date``.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.text import parse_time, utc_date
from vidpulse.operators.ranking import global_rank
from vidpulse.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_log, rename_log

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                               T.StructField("path", T.StringType()),
                               T.StructField("kind", T.StringType()),
                               T.StructField("committed_at", T.LongType())])
BASE, CHANGE, BATCH, ATTACHED = "base", "change", "batch", "attached"
_FOLDERS = {BASE: "versions", CHANGE: "changes", BATCH: "batches"}


def _commit(spark: SparkSession, table_dir: str, version: int, path: str | None,
            kind: str) -> None:
    row = (int(version), path, kind, time.time_ns() // 1000)
    commit = spark.createDataFrame([row], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(os.path.join(table_dir, _COMMITS))


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as the complete version ``version`` of the table and commit it."""
    path = os.path.join(table_dir, _FOLDERS[BASE], f"version-{version}", f"attempt-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    _commit(df.sparkSession, table_dir, version, path, BASE)
    return path


def write_change(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as the changes that make version ``version`` from the one before it.

    Readers combine the newest complete version with the later changes (``read_merged``),
    so a stream writes per micro-batch only what the batch changed.
    """
    return _append(df, table_dir, version, CHANGE)


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per committed version: ``version, path, kind`` of its latest attempt."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(os.path.join(table_dir, _COMMITS))
        rows.limit(0).collect()
    except Exception as exc:  # a table never written has no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], _COMMIT_SCHEMA).drop("committed_at")
        raise
    latest = F.max_by(F.struct("path", "kind"), F.struct("committed_at", F.coalesce("path", F.lit(""))))
    return (rows.groupBy("version").agg(latest.alias("_c"))
            .select("version", F.col("_c.path").alias("path"), F.col("_c.kind").alias("kind")))


def _newest(commits: DataFrame, kind: str | None = None, at_most: int | None = None) -> Row | None:
    """The commit of the highest version (at most ``at_most``), or None."""
    if kind is not None:
        commits = commits.where(F.col("kind") == kind)
    if at_most is not None:
        commits = commits.where(F.col("version") <= at_most)
    return commits.orderBy(F.col("version").desc()).first()


def latest_version(spark: SparkSession, table_dir: str, at_most: int | None = None) -> int | None:
    """The newest committed version number (at most ``at_most``), or None."""
    newest = _newest(committed_versions(spark, table_dir), at_most=at_most)
    return None if newest is None else newest["version"]


def read_version(spark: SparkSession, table_dir: str, version: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read one complete committed version (the newest complete one by default)."""
    commits = committed_versions(spark, table_dir)
    if version is not None:
        commits = commits.where(F.col("version") == version)
    base = _newest(commits, BASE)
    if base is None:
        raise FileNotFoundError(f"no committed complete version in {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(base["path"])


def read_merged(spark: SparkSession, table_dir: str, reduce, schema: T.StructType,
                at_most: int | None = None) -> DataFrame | None:
    """The table as of version ``at_most`` (newest by default), or None if nothing is committed.

    That is ``reduce`` over the rows of the newest complete version and of every later
    change. ``reduce`` must be associative (the newest row per key, the top rows per key), so
    reducing changes batch by batch and reducing them all at once agree.
    """
    commits = committed_versions(spark, table_dir)
    base = _newest(commits, BASE, at_most)
    changes = commits
    if at_most is not None:
        changes = changes.where(F.col("version") <= at_most)
    if base is not None:
        changes = changes.where(F.col("version") > base["version"])
    later = _rows_of(spark, table_dir, schema, changes, CHANGE, None if base is None else base["version"])
    if base is None:
        return None if later is None else reduce(later)
    rows = spark.read.schema(schema).parquet(base["path"])
    return reduce(rows if later is None else rows.unionByName(later))


_BATCH_COLS = ("commit_batch", "commit_attempt")


def _append(df: DataFrame, table_dir: str, batch_id: int, kind: str,
            partition_by: list[str] | None = None) -> str:
    """Append ``df`` as one attempt of a batch. All batches share one Parquet root partitioned by
    ``partition_by`` and then by batch and attempt, so the table reads as one dataset."""
    attempt = uuid.uuid4().hex
    out = df.withColumns({"commit_batch": F.lit(int(batch_id)).cast("bigint"),
                          "commit_attempt": F.lit(attempt)})
    (out.write.mode("append").partitionBy(*(partition_by or []), *_BATCH_COLS)
     .parquet(os.path.join(table_dir, _FOLDERS[kind])))
    _commit(df.sparkSession, table_dir, batch_id, attempt, kind)
    return attempt


def _rows_of(spark: SparkSession, table_dir: str, schema: T.StructType, commits: DataFrame, kind: str,
             after: int | None = None) -> DataFrame | None:
    """The rows of the given commits of one kind, or None if there are none.

    Spark broadcasts the commits while they are small enough and then reads only their
    partitions; batches up to ``after`` are left out when files are listed.
    """
    finished = commits.where(F.col("kind") == kind).select(
        F.col("version").alias("commit_batch"), F.col("path").alias("commit_attempt"))
    if finished.isEmpty():
        return None
    full = T.StructType(schema.fields + [T.StructField("commit_batch", T.LongType()),
                                         T.StructField("commit_attempt", T.StringType())])
    data = spark.read.schema(full).parquet(os.path.join(table_dir, _FOLDERS[kind]))
    if after is not None:
        data = data.where(F.col("commit_batch") > after)
    return data.join(finished, list(_BATCH_COLS), "left_semi").select(*schema.fieldNames())


def write_batch(df: DataFrame, table_dir: str, batch_id: int,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` of a batch-keyed table; a retried batch replaces
    the earlier attempt for readers."""
    return _append(df, table_dir, batch_id, BATCH, partition_by)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType,
                 exclude: int | None = None) -> DataFrame:
    """The rows of the latest committed attempt of every batch (empty if none), optionally
    without batch ``exclude``. Attempts that were never committed are not read."""
    commits = committed_versions(spark, table_dir)
    if exclude is not None:
        commits = commits.where(F.col("version") != exclude)
    rows = _rows_of(spark, table_dir, schema, commits, BATCH)
    return spark.createDataFrame([], schema) if rows is None else rows


# -- observation log ---------------------------------------------------------------------

LOG_TABLE_COLUMNS = ["seq", "video_id", "title", "channel", "published_raw", "views", "likes",
                     "comments", "engagement_rate", "region", "keyword", "collected_raw",
                     "collected_date"]

LOG_TABLE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("likes", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("collected_raw", T.StringType()),
    T.StructField("collected_date", T.DateType()),
])


def attach_stored_log(spark: SparkSession, log_dir: str, stored_path: str) -> None:
    """Make an existing stored log (the source layout, in Parquet) the start of the log in
    ``log_dir`` without copying it: one commit row points at it, and reads convert its rows
    to the log's shape. Appended batches are written next to it."""
    _commit(spark, log_dir, -1, stored_path, ATTACHED)


def read_log_table(spark: SparkSession, log_dir: str, exclude_batch: int | None = None) -> DataFrame:
    """The whole log in working names with text counters and ``collected_date``: the attached
    stored log, if any, followed by every committed batch."""
    batches = read_batches(spark, log_dir, LOG_TABLE_SCHEMA, exclude_batch).select(*LOG_TABLE_COLUMNS)
    attached = _newest(committed_versions(spark, log_dir), ATTACHED)
    if attached is None:
        return batches
    return _as_log_rows(rename_log(read_log(spark, attached["path"]))).unionByName(batches)


def _as_log_rows(rows: DataFrame) -> DataFrame:
    """Observation rows in the log's stored shape: counters as text, plus collected_date."""
    return rows.select(
        F.col("seq").cast("bigint").alias("seq"), "video_id", "title", "channel",
        "published_raw",
        *[F.col(c).cast("string").alias(c) for c in ("views", "likes", "comments")],
        F.col("engagement_rate").cast("double").alias("engagement_rate"),
        "region", "keyword", "collected_raw",
        utc_date(parse_time("collected_raw")).alias("collected_date"),
    )


def append_observations(rows: DataFrame, log_dir: str, batch_id: int,
                        keep_seq: bool = False) -> None:
    """Append observation rows to the log in ``log_dir`` as batch ``batch_id``, partitioned by
    collection date; the log is created when absent.

    New rows get ``seq`` values above every stored one, in the order of their own ``seq``
    (``keep_seq=True`` keeps the given values, for seeding a log from existing rows).
    Nothing is de-duplicated. Appending the same ``batch_id`` again replaces that batch's
    rows instead of adding them a second time.
    """
    spark = rows.sparkSession
    log_rows = _as_log_rows(rows)
    if not keep_seq:
        # One scalar from the other batches, so a retried batch numbers its rows the same way.
        row = (read_log_table(spark, log_dir, exclude_batch=batch_id)
               .agg(F.max("seq").alias("m")).first())
        top = int(row["m"]) if row is not None and row["m"] is not None else 0
        ranked = global_rank(log_rows, [F.col("seq").asc()], rank_col="_r")
        log_rows = (ranked.withColumn("seq", F.lit(top).cast("bigint") + F.col("_r"))
                    .select(*LOG_TABLE_COLUMNS))
    write_batch(log_rows, log_dir, batch_id, partition_by=["collected_date"])


# -- CSV reports -------------------------------------------------------------------------

def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one headed CSV report; quoting and escaping follow RFC 4180 (quotes doubled).

    ``single_file=True`` gathers the report into one part file, for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("error").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv_report`` back in its source schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
