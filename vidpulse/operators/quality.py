"""Data-quality checks on the observation log: counts, listings and reconciliations.

Per-id counts are always computed with a group-by (map-side partial aggregation) and, where
rows must be listed, joined back; a window count over ``video_id`` would put every row of a
hot video into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse import sqlref
from vidpulse.functions.numeric import engagement_rate, parse_count
from vidpulse.functions.text import DATE_PREFIX_PATTERN, snapshot_bucket
from vidpulse.operators.latest import rebuild_state_from_log
from vidpulse.session import work_root

COUNTERS = ("views", "likes", "comments")


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def validation_summary(clean: DataFrame) -> DataFrame:
    """Five counts after coercion and before deduplication; one row, zeros for empty input.

    ``dup_video_id`` counts every row whose id occurs on more than one row, null ids counting
    as one shared value.
    """
    per_id = clean.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("collected_at").isNull()).alias("invalid"),
        _count_if((F.col("views") == 0) & (F.col("likes") > 0)).alias("suspicious"),
    )
    zero = F.lit(0).cast("bigint")
    return per_id.agg(
        F.coalesce(F.sum("rows"), zero).alias("rows_total"),
        F.coalesce(F.sum(F.when(F.col("video_id").isNull(), F.col("rows"))), zero).alias("null_video_id"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), zero).alias("dup_video_id"),
        F.coalesce(F.sum("invalid"), zero).alias("invalid_dates"),
        F.coalesce(F.sum("suspicious"), zero).alias("suspicious"),
    )


def counts_per_snapshot(clean: DataFrame, grain: str = "minute") -> DataFrame:
    """Per snapshot (null where the time is unreadable) the rows, those without an id and the
    suspicious ones: a small table that tells both the summary and the newest snapshots."""
    return clean.groupBy(snapshot_bucket("collected_at", grain).alias("snapshot")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("video_id").isNull()).alias("null_ids"),
        _count_if((F.col("views") == 0) & (F.col("likes") > 0)).alias("suspicious"))


def summary_from_counts(per_snapshot: DataFrame, newest_two: DataFrame) -> DataFrame:
    """``validation_summary`` without another look at the log, from ``counts_per_snapshot`` and
    ``latest.newest_two``. An id with a newest row but no second one occurs once; all other rows
    share their id with another."""
    zero = F.lit(0).cast("bigint")
    totals = per_snapshot.agg(
        F.coalesce(F.sum("rows"), zero).alias("rows_total"),
        F.coalesce(F.sum("null_ids"), zero).alias("null_video_id"),
        F.coalesce(F.sum(F.when(F.col("snapshot").isNull(), F.col("rows"))), zero).alias("invalid_dates"),
        F.coalesce(F.sum("suspicious"), zero).alias("suspicious"), F.lit(1).alias("_k"))
    once = newest_two.agg((F.count_if(F.col("_rn") == 1) - F.count_if(F.col("_rn") == 2)).alias("_once"),
                          F.lit(1).alias("_k"))
    return totals.join(once, "_k").select(
        "rows_total", "null_video_id", (F.col("rows_total") - F.col("_once")).alias("dup_video_id"),
        "invalid_dates", "suspicious")


#: A key with more than one row in so many is hot. There can be no more hot keys than this.
HOT_ONE_IN = 10_000
_SPREAD = 1 << 20


def duplicate_rows(raw: DataFrame, keys: tuple[str, ...] = ("video_id",)) -> DataFrame:
    """Every row whose key occurs on two or more rows, with ``n``, the rows sharing its key.

    Keys compare exactly and null keys count as one shared value. The log is read twice: for the
    counts per key, which are saved in ``spark.checkpoint.dir``, and for the rows. Rows of hot keys
    take ``n`` from the broadcast list of those keys and are then spread over all tasks, while
    the others meet their counts.
    """
    work_root(raw.sparkSession)
    all_counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = all_counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_hot = F.col("n") > total / HOT_ONE_IN
    repeated = all_counts.where(F.col("n") > 1)

    def named(counts: DataFrame, side: str) -> tuple[DataFrame, list]:
        names = {k: f"_{side}_{k}" for k in keys}
        return (counts.withColumnsRenamed({**names, "n": f"_{side}_n"}),
                [F.col(k).eqNullSafe(F.col(v)) for k, v in names.items()])

    hot, same_hot = named(repeated.where(is_hot), "hot")
    other, same_other = named(repeated.where(~is_hot), "other")
    place = F.when(F.col("_hot_n").isNull(), F.lit(0)).otherwise(F.lit(1) + F.pmod(F.xxhash64("seq"), F.lit(_SPREAD)))
    rows = (raw.select("seq", *keys).join(F.broadcast(hot), same_hot, "left")
            .select("seq", *keys, "_hot_n", place.cast("int").alias("_place")))
    counted = rows.join(other.withColumn("_at", F.lit(0)), [*same_other, F.col("_place") == F.col("_at")], "left")
    return (counted.select("seq", *keys, F.coalesce("_hot_n", "_other_n").alias("n"))
            .where(F.col("n").isNotNull()))


def null_profile(stored: DataFrame) -> DataFrame:
    """Null count per stored column, listing only columns with nulls (NaN counts as null)."""
    fields = stored.schema.fields
    if not fields:
        return stored.sparkSession.createDataFrame([], "column string, nulls bigint")

    def is_missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    counts = stored.agg(*[F.count_if(is_missing(f)).alias(f.name) for f in fields])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("nulls"))
                      for f in fields])
    return counts.select(F.inline(pairs)).where(F.col("nulls") > 0)


def date_format_violations(stored: DataFrame, column: str = "data_pubblicazione") -> DataFrame:
    """Values of ``column`` that do not start like a date (null counts; only the shape is
    checked). A missing column gives one row with ``missing = true`` instead of an error."""
    spark = stored.sparkSession
    if column not in stored.columns:
        return spark.createDataFrame([(column, True, None)],
                                     "column string, missing boolean, violations bigint")
    bad = F.count_if(~F.coalesce(F.col(column).rlike(DATE_PREFIX_PATTERN), F.lit(False)))
    return stored.agg(bad.alias("violations")).select(
        F.lit(column).alias("column"), F.lit(False).alias("missing"), "violations")


def negative_counts(clean: DataFrame) -> DataFrame:
    """Negative values per counter column; always one row for each of the three counters."""
    counts = clean.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in COUNTERS])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("negatives"))
                      for c in COUNTERS])
    return counts.select(F.inline(pairs))


def suspicious_rows(clean: DataFrame) -> DataFrame:
    """Rows with likes but no views, which the validation summary counts as suspicious."""
    return (clean.where((F.col("views") == 0) & (F.col("likes") > 0))
            .select("seq", "video_id", "keyword", "views", "likes", "comments", "collected_at"))


def raw_quality_checks(stored: DataFrame) -> DataFrame:
    """One tagged report over raw stored values: repeated ids, nulls per column, publish-date
    shape violations and negative counters (``check``, ``column``, ``n``).

    All counts come from two aggregations: one global pass and one per-id pass.
    """
    fields = stored.schema.fields

    def is_missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    totals = stored.agg(
        *[F.count_if(is_missing(f)).alias(f"null:{f.name}") for f in fields],
        F.count_if(~F.coalesce(F.col("data_pubblicazione").rlike(DATE_PREFIX_PATTERN),
                               F.lit(False))).alias("date_format"),
        *[F.count_if(parse_count(c) < 0).alias(f"neg:{c}") for c in COUNTERS],
    )
    rows = [F.struct(F.lit("nulls").alias("check"), F.lit(f.name).alias("column"),
                     F.col(f"`null:{f.name}`").alias("n")) for f in fields]
    rows.append(F.struct(F.lit("date_format").alias("check"),
                         F.lit("data_pubblicazione").alias("column"), F.col("date_format").alias("n")))
    rows += [F.struct(F.lit("negative").alias("check"), F.lit(c).alias("column"),
                      F.col(f"`neg:{c}`").alias("n")) for c in COUNTERS]
    checks = totals.select(F.inline(F.array(*rows))).where(
        (F.col("check") != "nulls") | (F.col("n") > 0))

    dups = (stored.groupBy("video_id").agg(F.count(F.lit(1)).alias("rows"))
            .agg(F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))),
                            F.lit(0).cast("bigint")).alias("n"))
            .select(F.lit("duplicates").alias("check"), F.lit("video_id").alias("column"), "n"))
    return dups.unionByName(checks)


def late_arrivals(clean: DataFrame, min_lag: int = 3600, block_rows: int = 1 << 20) -> DataFrame:
    """Rows stored at least ``min_lag`` seconds after a newer observation had been stored.

    For each timed row, ``high`` is the latest collection time among rows with a smaller
    ``seq``. This is a running maximum in storage order, computed without a single-task
    window: rows are cut into blocks of ``block_rows`` consecutive ``seq`` values (``seq`` is
    unique, so no block grows past that), each block's maximum is taken, the maxima of earlier
    blocks are combined over the small per-block table, and the running maximum inside a
    block finishes the job.
    """
    timed = (clean.where(F.col("collected_at").isNotNull())
             .select("seq", "video_id", "collected_at")
             .withColumn("_block", F.floor(F.col("seq") / F.lit(block_rows))))
    block_max = timed.groupBy("_block").agg(F.max("collected_at").alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("_block", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = timed.join(prior, "_block", "left")
    high = F.greatest(F.max("collected_at").over(inside), F.col("_prior"))
    lag = F.unix_micros(F.col("_high")) - F.unix_micros(F.col("collected_at"))
    return (with_prior.withColumn("_high", high)
            .withColumn("lag_seconds", lag.cast("double") / F.lit(1e6))
            .where(F.col("lag_seconds") >= F.lit(float(min_lag)))
            .select("seq", "video_id", "collected_at", "lag_seconds"))


def replayed_collections(stored: DataFrame) -> DataFrame:
    """Groups of stored rows equal in every column but ``id`` (nulls equal, NaN equal).

    One row per group of two or more: the smallest id, the row count and the group's
    ``video_id`` and collection text.
    """
    keys = [c for c in stored.columns if c != "id"]
    groups = stored.groupBy(*keys).agg(F.min("id").alias("first_seq"),
                                       F.count(F.lit(1)).alias("copies"))
    return (groups.where(F.col("copies") > 1)
            .select("first_seq", "video_id", F.col("estrazione").alias("collected_raw"), "copies"))


def state_drift(state_stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Reconcile the stored state table with the state derived from the log, per video id.

    ``status`` is ``state_only``, ``log_only``, ``same`` (views, likes and comments equal;
    nulls in the state read 0) or ``differs``.
    """
    log = rebuild_state_from_log(clean).select(
        "video_id", *[F.col(c).alias(f"{c}_log") for c in COUNTERS])
    state = state_stored.select(
        "video_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(f"{c}_state")
                      for c in COUNTERS])
    j = state.join(log, "video_id", "full_outer")
    same = F.lit(True)
    for c in COUNTERS:
        same = same & (F.col(f"{c}_state") == F.col(f"{c}_log"))
    status = (F.when(F.col("views_log").isNull() & F.col("views_state").isNotNull(), "state_only")
              .when(F.col("views_state").isNull(), "log_only")
              .when(same, "same").otherwise("differs"))
    return j.select("video_id", status.alias("status"), "views_state", "views_log")


def rate_mismatches(clean: DataFrame, digits: int = 2) -> DataFrame:
    """Per keyword: rows, and rows whose stored rate differs from the recomputed one."""
    recomputed = engagement_rate("views", "likes", "comments", digits)
    return clean.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("engagement_rate") == recomputed, F.lit(False))).alias("mismatches"),
    )


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

VALIDATION_SUMMARY_SQL = f"""WITH {sqlref.clean_log_cte()},
per_id AS (SELECT video_id, count(*) AS rows FROM clean GROUP BY video_id)
SELECT
  (SELECT count(*) FROM clean) AS rows_total,
  (SELECT count(*) FROM clean WHERE video_id IS NULL) AS null_video_id,
  (SELECT COALESCE(sum(rows), 0)::BIGINT FROM per_id WHERE rows > 1) AS dup_video_id,
  (SELECT count(*) FROM clean WHERE collected_at IS NULL) AS invalid_dates,
  (SELECT count(*) FROM clean WHERE views = 0 AND likes > 0) AS suspicious"""

DUPLICATE_ROWS_SQL = """SELECT l.id AS seq, l.video_id, c.n FROM video_log l
JOIN (SELECT video_id, count(*) AS n FROM video_log GROUP BY video_id HAVING count(*) > 1) c
  ON l.video_id IS NOT DISTINCT FROM c.video_id"""

_LOG_COLUMNS = ["id", "video_id", "titolo", "canale", "data_pubblicazione", "views", "likes",
                "comments", "engagement", "region", "keyword", "estrazione"]


def _null_check(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "engagement" else f"{c} IS NULL"


NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_null_check(c)}) AS nulls FROM video_log"
    for c in _LOG_COLUMNS) + ") WHERE nulls > 0"

_DATE_PREFIX = "regexp_matches(data_pubblicazione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')"

DATE_FORMAT_VIOLATIONS_SQL = f"""SELECT 'data_pubblicazione' AS "column", false AS missing,
  count(*) FILTER (WHERE NOT COALESCE({_DATE_PREFIX}, false)) AS violations FROM video_log"""

NEGATIVE_COUNTS_SQL = f"""WITH {sqlref.clean_log_cte()}
SELECT 'views' AS "column", count(*) FILTER (WHERE views < 0) AS negatives FROM clean
UNION ALL SELECT 'likes', count(*) FILTER (WHERE likes < 0) FROM clean
UNION ALL SELECT 'comments', count(*) FILTER (WHERE comments < 0) FROM clean"""

SUSPICIOUS_ROWS_SQL = f"""WITH {sqlref.clean_log_cte()}
SELECT seq, video_id, keyword, views, likes, comments, collected_at FROM clean
WHERE views = 0 AND likes > 0"""

RAW_QUALITY_CHECKS_SQL = f"""SELECT 'duplicates' AS "check", 'video_id' AS "column",
  (SELECT COALESCE(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM video_log GROUP BY video_id) WHERE n > 1) AS n
UNION ALL SELECT 'nulls', "column", nulls FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'date_format', 'data_pubblicazione', violations FROM ({DATE_FORMAT_VIOLATIONS_SQL})
UNION ALL SELECT 'negative', 'views', count(*) FILTER (WHERE {sqlref.count('views')} < 0) FROM video_log
UNION ALL SELECT 'negative', 'likes', count(*) FILTER (WHERE {sqlref.count('likes')} < 0) FROM video_log
UNION ALL SELECT 'negative', 'comments', count(*) FILTER (WHERE {sqlref.count('comments')} < 0) FROM video_log"""

LATE_ARRIVALS_SQL = f"""WITH {sqlref.clean_log_cte()},
timed AS (SELECT seq, video_id, collected_at,
  max(collected_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM clean WHERE collected_at IS NOT NULL)
SELECT seq, video_id, collected_at, (epoch_us(high) - epoch_us(collected_at)) / 1e6 AS lag_seconds
FROM timed WHERE (epoch_us(high) - epoch_us(collected_at)) / 1e6 >= 3600"""

REPLAYED_COLLECTIONS_SQL = """SELECT min(id) AS first_seq, video_id, estrazione AS collected_raw,
  count(*) AS copies
FROM video_log
GROUP BY video_id, titolo, canale, data_pubblicazione, views, likes, comments, engagement,
  region, keyword, estrazione
HAVING count(*) > 1"""

STATE_DRIFT_SQL = f"""WITH {sqlref.clean_log_cte()},
log AS (SELECT video_id, views, likes, comments FROM (
          SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS rn
          FROM clean WHERE video_id IS NOT NULL) WHERE rn = 1),
state AS (SELECT video_id, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
            COALESCE(comments, 0) AS comments FROM video_state)
SELECT COALESCE(s.video_id, l.video_id) AS video_id,
  CASE WHEN l.video_id IS NULL THEN 'state_only' WHEN s.video_id IS NULL THEN 'log_only'
       WHEN s.views = l.views AND s.likes = l.likes AND s.comments = l.comments THEN 'same'
       ELSE 'differs' END AS status,
  s.views AS views_state, l.views AS views_log
FROM state s FULL OUTER JOIN log l ON s.video_id = l.video_id"""

RATE_MISMATCHES_SQL = f"""WITH {sqlref.clean_log_cte()}
SELECT keyword, count(*) AS rows,
  count(*) FILTER (WHERE NOT COALESCE(engagement_rate = {sqlref.engagement('views', 'likes', 'comments', 2)}, false))
    AS mismatches
FROM clean GROUP BY keyword"""
