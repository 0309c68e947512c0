"""Trends: per-video growth since the previous observation, per-keyword growth between snapshots.

Plan shapes:

* Per video, the two newest rows are found with a group-limited window (see ``latest``), so a
  hot video never lands whole in one task.
* Per keyword, rows are first aggregated to ``(keyword, snapshot)`` sums and counts. That is a
  hash aggregate with map-side partial aggregation, so a keyword holding a third of the log
  costs one partial row per map task. Everything after it (picking snapshots, pairing now with
  previous) works on that small aggregate only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.aggregate import count_sum, exact_sum
from vidpulse.functions.numeric import pct_change
from vidpulse.functions.text import snapshot_bucket, utc_date
from vidpulse.operators.latest import attach_previous, pair_newest

TREND_PER_VIDEO_COLUMNS = [
    "video_id", "title", "channel", "keyword", "region", "views_now", "likes_now",
    "comments_now", "er_now", "collected_at", "views_prev", "likes_prev", "comments_prev",
    "er_prev", "views_pct", "likes_pct", "er_pct",
]

TREND_PER_KEYWORD_COLUMNS = [
    "keyword", "views_now", "likes_now", "er_now", "n_now", "views_prev", "likes_prev",
    "er_prev", "n_prev", "views_pct", "likes_pct", "er_pct", "snap_prev", "snap_now",
]


def _require_any_time(df: DataFrame, clean: DataFrame) -> DataFrame:
    """Keep ``df`` only when at least one clean row has a collection time.

    The check side is ``limit(1)`` of the timed rows, so the broadcast holds one row at most.
    """
    any_time = clean.where(F.col("collected_at").isNotNull()).select(F.lit(1).alias("_k")).limit(1)
    return (df.withColumn("_k", F.lit(1))
            .join(F.broadcast(any_time), "_k", "left_semi").drop("_k"))


def _with_changes(paired: DataFrame) -> DataFrame:
    return paired.withColumns({
        "views_pct": pct_change("views_now", "views_prev"),
        "likes_pct": pct_change("likes_now", "likes_prev"),
        "er_pct": pct_change("er_now", "er_prev"),
    }).select(*TREND_PER_VIDEO_COLUMNS)


def _sorted_by_change(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("er_pct").desc(), F.col("video_id").asc())


def trend_per_video(clean: DataFrame, compat: bool = False, sort: bool = True) -> DataFrame:
    """Each video's newest metrics against its previous observation, with percent changes.

    ``views_pct``, ``likes_pct`` and ``er_pct`` compare now with previous; a missing or zero
    baseline gives 0.0, so videos seen once get 0.0. Comments get no change column. Empty,
    with the full schema, when no row has a parseable collection time. Sorted by ``er_pct``
    descending, then ``video_id``. ``compat=True`` treats unparseable times as the newest.
    """
    out = _require_any_time(_with_changes(attach_previous(clean, compat)), clean)
    return _sorted_by_change(out) if sort else out


def trend_from_newest_two(top2: DataFrame, sort: bool = True) -> DataFrame:
    """``trend_per_video`` from the rows of ``latest.newest_two`` (default ordering).

    With null times ordered oldest, some row of the log has a time exactly when some group's
    newest row has one, so the emptiness check reads ``top2`` only.
    """
    timed = top2.where((F.col("_rn") == 1) & F.col("collected_at").isNotNull())
    any_time = timed.select(F.lit(1).alias("_k")).limit(1)
    out = (_with_changes(pair_newest(top2)).withColumn("_k", F.lit(1))
           .join(F.broadcast(any_time), "_k", "left_semi").drop("_k"))
    return _sorted_by_change(out) if sort else out


def _with_snapshot(clean: DataFrame, grain: str) -> DataFrame:
    return (clean.where(F.col("collected_at").isNotNull())
            .withColumn("snapshot", snapshot_bucket("collected_at", grain)))


def keyword_snapshot_sums(clean: DataFrame, grain: str = "minute",
                          exact_match: bool = False) -> DataFrame:
    """Sums and counts per ``(snapshot, keyword)`` over timed rows, the basis of every
    keyword trend.

    ``rows``, the sums and ``n`` cover the rows that belong to the snapshot; with
    ``exact_match=True`` that is only rows whose unfloored time equals the floor (the old
    reports compared snapshots with raw times), while ``all_rows`` still counts every row, so
    the snapshots themselves can be read from this one aggregate.
    """
    df = _with_snapshot(clean, grain)
    member = (F.col("collected_at") == F.col("snapshot")) if exact_match else F.lit(True)

    def only(c):
        return F.when(member, c)

    return df.groupBy("snapshot", "keyword").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(member).alias("rows"),
        count_sum(only(F.col("views"))).alias("views_sum"),
        count_sum(only(F.col("likes"))).alias("likes_sum"),
        exact_sum(only(F.col("engagement_rate"))).alias("er_sum"),
        F.count(only(F.col("video_id"))).alias("n"),
    )


def keyword_stats(clean: DataFrame, grain: str = "minute") -> DataFrame:
    """For every snapshot and keyword: unweighted means of views, likes and rate, and ``n``.

    ``n`` counts non-null video ids; repeated rows count each time; a null keyword is its own
    group.
    """
    return stats_from_sums(keyword_snapshot_sums(clean, grain))


def stats_from_sums(sums: DataFrame) -> DataFrame:
    """The means behind ``keyword_snapshot_sums``."""
    return sums.select("snapshot", "keyword", *(
        (F.col(f"{m}_sum") / F.col("rows")).alias(f"{m}_mean") for m in ("views", "likes", "er")), "n")


def latest_snapshots(clean: DataFrame, grain: str = "minute") -> DataFrame:
    """The two latest distinct snapshots of the whole log as one row ``(snap_prev, snap_now)``.

    No row when there are fewer than two. Distinct snapshots come from a partially
    aggregated ``distinct``; the top two from a per-partition top-k, never a global sort.
    """
    snaps = _with_snapshot(clean, grain).select("snapshot").distinct()
    return newest_pair(snaps)


def newest_pair(snaps: DataFrame) -> DataFrame:
    """``latest_snapshots`` from a table of distinct snapshots."""
    top = snaps.orderBy(F.col("snapshot").desc()).limit(2)
    return (top.agg(F.min("snapshot").alias("snap_prev"), F.max("snapshot").alias("snap_now"),
                    F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 2).drop("_n"))


def _tagged_snapshots(latest: DataFrame) -> DataFrame:
    """The one-row snapshot pair as two rows ``(snapshot, tag)`` for an equi-join."""
    return latest.select(F.inline(F.array(
        F.struct(F.col("snap_now").alias("snapshot"), F.lit("current").alias("tag")),
        F.struct(F.col("snap_prev").alias("snapshot"), F.lit("previous").alias("tag")),
    )))


def snapshot_rows(clean: DataFrame, grain: str = "minute", compat: bool = False) -> DataFrame:
    """The rows of the two latest snapshots, tagged ``current`` or ``previous``.

    The snapshot pair has two rows by construction, so broadcasting it is bounded.
    ``compat=True`` matches rows by their unfloored time, as the old reports did, so only
    rows stamped exactly on the snapshot's start belong to it.
    """
    tags = F.broadcast(_tagged_snapshots(latest_snapshots(clean, grain)))
    rows = _with_snapshot(clean, grain)
    if compat:
        rows = rows.where(F.col("collected_at") == F.col("snapshot"))
    return rows.join(tags, "snapshot").select("seq", "video_id", "keyword", "snapshot", "tag")


def _compared(stats: DataFrame) -> DataFrame:
    """One row per keyword of the newer snapshot, with changes since the older one.

    ``stats`` has a row per keyword and snapshot: the means, ``n``, ``is_now``, ``snap_now`` and
    ``snap_prev``. One aggregation sets them side by side, without a join."""
    is_now = F.col("is_now")
    sides = {"now": is_now, "prev": ~is_now}
    metrics = {"views": "views_mean", "likes": "likes_mean", "er": "er_mean", "n": "n"}
    side_by_side = [F.max(F.when(cond, F.col(c))).alias(f"{m}_{side}")
                    for side, cond in sides.items() for m, c in metrics.items()]
    out = stats.groupBy("keyword").agg(
        F.bool_or(is_now).alias("_is_new"), F.max("snap_prev").alias("snap_prev"),
        F.max("snap_now").alias("snap_now"), *side_by_side).where("_is_new")
    return out.withColumns({f"{m}_pct": pct_change(f"{m}_now", f"{m}_prev")
                            for m in ("views", "likes", "er")}).select(*TREND_PER_KEYWORD_COLUMNS)


def compare_snapshots(now: DataFrame, prev: DataFrame) -> DataFrame:
    """Compare keyword statistics of one snapshot (``now``) with those of an earlier one.

    Both inputs are ``keyword_stats`` rows (``keyword, views_mean, likes_mean, er_mean, n``,
    plus ``snapshot``). Keywords new in ``now`` get null baselines and 0.0 changes; keywords
    seen only in ``prev`` vanish. A null keyword pairs with a null keyword.
    """
    none = F.lit(None).cast("timestamp")
    newer = now.withColumns({"is_now": F.lit(True), "snap_now": F.col("snapshot"), "snap_prev": none})
    older = prev.withColumns({"is_now": F.lit(False), "snap_now": none, "snap_prev": F.col("snapshot")})
    return _compared(newer.unionByName(older))


def trend_per_keyword(clean: DataFrame, grain: str = "minute", scope: str = "global",
                      compat: bool = False, sort: bool = True, pair: DataFrame | None = None) -> DataFrame:
    """Per keyword, mean metrics in the latest snapshot against the one before.

    ``scope="global"`` compares the two latest snapshots of the whole log; keywords with rows
    in the latest one get a row, with null baselines when absent from the previous one.
    ``scope="keyword"`` compares each keyword's own two latest snapshots; keywords with fewer
    than two give no row. ``compat=True`` reproduces the old reports: only rows stamped exactly
    on the minute belong to a snapshot, and a null keyword reads ``none``. ``pair`` gives the row
    of ``latest_snapshots`` where it is known already. Sorted by ``er_pct`` descending, then keyword.
    """
    if scope not in ("global", "keyword"):
        raise ValueError("scope must be 'global' or 'keyword'")
    if compat and scope != "global":
        raise ValueError("compat supports the global scope only")
    if compat:
        clean = clean.withColumn("keyword", F.coalesce(F.col("keyword"), F.lit("none")))
    if scope == "global":
        # Only rows of the two snapshots are aggregated. The pair is one row, so broadcasting it is bounded.
        pair = latest_snapshots(clean, grain) if pair is None else pair
        snapshot = snapshot_bucket("collected_at", grain)
        both = F.broadcast(_tagged_snapshots(pair).select(F.col("snapshot").alias("_of")))
        clean = clean.join(both, snapshot == F.col("_of"), "left_semi")
    return trend_from_sums(keyword_snapshot_sums(clean, grain, exact_match=compat), pair, scope, sort)


def trend_from_sums(all_sums: DataFrame, pair: DataFrame | None = None, scope: str = "global",
                    sort: bool = True) -> DataFrame:
    """The keyword trend from ``keyword_snapshot_sums``.

    ``pair`` is the one-row ``(snap_prev, snap_now)`` of the global scope; when omitted it is
    read from the sums themselves (cheap when the sums are already materialized).
    """
    stats = stats_from_sums(all_sums.where(F.col("rows") > 0))
    if scope == "global":
        if pair is None:
            pair = newest_pair(all_sums.select("snapshot").distinct())
        stats = stats.join(F.broadcast(pair), F.col("snapshot").isin(F.col("snap_now"), F.col("snap_prev")))
    else:
        w = Window.partitionBy("keyword").orderBy(F.col("snapshot").desc())
        whole = Window.partitionBy("keyword")
        stats = (stats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
                 .withColumns({"snap_now": F.max("snapshot").over(whole),
                               "snap_prev": F.min("snapshot").over(whole)})
                 .where(F.col("snap_now") != F.col("snap_prev")))
    out = _compared(stats.withColumn("is_now", F.col("snapshot") == F.col("snap_now")))
    if sort:
        out = out.orderBy(F.col("er_pct").desc(), F.col("keyword").asc_nulls_last())
    return out


CHANNEL_TREND_COLUMNS = ["channel"] + TREND_PER_KEYWORD_COLUMNS[1:]


def channel_trend(clean: DataFrame, grain: str = "day", sort: bool = True) -> DataFrame:
    """Per channel, mean metrics in the latest snapshot against the one before.

    The keyword trend with channels as groups (exact channel text, null its own group):
    snapshots are global, channels with rows in the latest one get a row, with null
    baselines when absent from the previous one.
    """
    by_channel = clean.withColumn("keyword", F.col("channel"))
    out = trend_per_keyword(by_channel, grain=grain, sort=False).withColumnRenamed("keyword", "channel")
    if sort:
        out = out.orderBy(F.col("er_pct").desc(), F.col("channel").asc_nulls_last())
    return out.select(*CHANNEL_TREND_COLUMNS)


def _top_k(df: DataFrame, k: int, order, columns: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``; a per-partition top-k, then at
    most ``k`` rows are ranked."""
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank).select("rank", *columns)


def top_videos(trend: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos whose engagement rate grew most, ties by ``video_id``."""
    return _top_k(trend, k, [F.col("er_pct").desc(), F.col("video_id").asc()],
                  ["video_id", "title", "channel", "keyword", "er_pct", "views_now", "likes_now"])


def top_keywords(trend: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` keywords whose mean rate grew most, ties by keyword with null last."""
    return _top_k(trend, k, [F.col("er_pct").desc(), F.col("keyword").asc_nulls_last()],
                  ["keyword", "er_pct", "n_now", "snap_prev", "snap_now"])


def daily_video_growth(clean: DataFrame) -> DataFrame:
    """Day-by-day views of each video and the percent change from its previous observed day.

    The newest row of each ``(video, day)`` is found with ``max_by`` in a partially
    aggregated group-by, so a hot video is reduced on the map side; the previous-day lookup
    then runs over at most one row per video and day.
    """
    daily = (clean.where(F.col("video_id").isNotNull() & F.col("collected_at").isNotNull())
             .withColumn("day", utc_date("collected_at"))
             .groupBy("video_id", "day")
             .agg(F.max_by("views", F.struct("collected_at", "seq")).alias("views")))
    w = Window.partitionBy("video_id").orderBy("day")
    return (daily.withColumns({"prev_day": F.lag("day").over(w),
                               "prev_views": F.lag("views").over(w)})
            .withColumn("views_pct", pct_change("views", "prev_views"))
            .select("video_id", "day", "views", "prev_day", "prev_views", "views_pct"))


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

def _trend_per_video_sql(compat: bool = False) -> str:
    order = sqlref.NEWEST_FIRST_COMPAT if compat else sqlref.NEWEST_FIRST
    return f"""WITH {sqlref.clean_log_cte(compat)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {order}) AS rn
           FROM clean WHERE video_id IS NOT NULL),
pair AS (
  SELECT n.video_id, n.title, n.channel, n.keyword, n.region, n.views AS views_now,
    n.likes AS likes_now, n.comments AS comments_now, n.engagement_rate AS er_now, n.collected_at,
    p.views AS views_prev, p.likes AS likes_prev, p.comments AS comments_prev,
    p.engagement_rate AS er_prev
  FROM ranked n LEFT JOIN ranked p ON p.video_id = n.video_id AND p.rn = 2 WHERE n.rn = 1)
SELECT *, {sqlref.pct('views_now', 'views_prev')} AS views_pct,
  {sqlref.pct('likes_now', 'likes_prev')} AS likes_pct,
  {sqlref.pct('er_now', 'er_prev')} AS er_pct
FROM pair WHERE EXISTS (SELECT 1 FROM clean WHERE collected_at IS NOT NULL)"""


TREND_PER_VIDEO_SQL = _trend_per_video_sql()
TREND_PER_VIDEO_COMPAT_SQL = _trend_per_video_sql(compat=True)


def _sums_sql(grain: str, exact_match: bool) -> str:
    match = "AND collected_at = date_trunc('minute', collected_at)" if exact_match else ""
    return f"""sums AS (
  SELECT date_trunc('{grain}', collected_at) AS snapshot, keyword, count(*) AS rows,
    sum(views) AS views_sum, sum(likes) AS likes_sum,
    sum(CAST(engagement_rate AS DECIMAL(30,6))) AS er_sum, count(video_id) AS n
  FROM clean WHERE collected_at IS NOT NULL {match} GROUP BY ALL)"""


_SNAPS = """snaps AS (SELECT DISTINCT date_trunc('{grain}', collected_at) AS s FROM clean
                WHERE collected_at IS NOT NULL),
pair AS (SELECT min(s) AS snap_prev, max(s) AS snap_now
         FROM (SELECT s FROM snaps ORDER BY s DESC LIMIT 2) HAVING count(*) = 2)"""


def _paired_sql(now: str, prev: str) -> str:
    return f"""SELECT n.keyword,
  n.views_sum::DOUBLE / n.rows AS views_now, n.likes_sum::DOUBLE / n.rows AS likes_now,
  n.er_sum::DOUBLE / n.rows AS er_now, n.n AS n_now,
  p.views_sum::DOUBLE / p.rows AS views_prev, p.likes_sum::DOUBLE / p.rows AS likes_prev,
  p.er_sum::DOUBLE / p.rows AS er_prev, p.n AS n_prev,
  {sqlref.pct('n.views_sum::DOUBLE / n.rows', 'p.views_sum::DOUBLE / p.rows')} AS views_pct,
  {sqlref.pct('n.likes_sum::DOUBLE / n.rows', 'p.likes_sum::DOUBLE / p.rows')} AS likes_pct,
  {sqlref.pct('n.er_sum::DOUBLE / n.rows', 'p.er_sum::DOUBLE / p.rows')} AS er_pct,
  n.snap_prev, n.snap_now
FROM {now} n LEFT JOIN {prev} p ON n.keyword IS NOT DISTINCT FROM p.keyword"""


def _trend_per_keyword_sql(grain: str = "minute", compat: bool = False) -> str:
    cte = sqlref.clean_log_cte(compat)
    if compat:
        cte = cte.replace(f"lower({sqlref.strip('keyword')})",
                          f"COALESCE(lower({sqlref.strip('keyword')}), 'none')")
    return f"""WITH {cte},
{_sums_sql(grain, compat)},
{_SNAPS.format(grain=grain)},
now AS (SELECT sums.*, pair.* FROM sums, pair WHERE snapshot = snap_now),
prev AS (SELECT sums.* FROM sums, pair WHERE snapshot = snap_prev)
{_paired_sql('now', 'prev')}"""


TREND_PER_KEYWORD_SQL = _trend_per_keyword_sql("minute")
CHANNEL_TREND_DAILY_SQL = (_trend_per_keyword_sql("day")
                           .replace(f"lower({sqlref.strip('keyword')}) AS keyword",
                                    "canale AS keyword")
                           .replace("SELECT n.keyword,", "SELECT n.keyword AS channel,", 1))
KEYWORD_TREND_DAILY_SQL = _trend_per_keyword_sql("day")
TREND_PER_KEYWORD_COMPAT_SQL = _trend_per_keyword_sql("minute", compat=True)

TREND_PER_KEYWORD_SCOPED_SQL = f"""WITH {sqlref.clean_log_cte()},
{_sums_sql('minute', False)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY snapshot DESC) AS rn FROM sums),
bounds AS (SELECT keyword, max(snapshot) AS snap_now, min(snapshot) AS snap_prev FROM ranked
           WHERE rn <= 2 GROUP BY keyword HAVING count(*) = 2),
now AS (SELECT r.*, b.snap_now, b.snap_prev FROM ranked r JOIN bounds b
        ON r.keyword IS NOT DISTINCT FROM b.keyword WHERE r.rn = 1),
prev AS (SELECT * FROM ranked WHERE rn = 2)
{_paired_sql('now', 'prev')}"""

LATEST_SNAPSHOTS_SQL = f"""WITH {sqlref.clean_log_cte()},
{_SNAPS.format(grain='minute')}
SELECT snap_prev, snap_now FROM pair"""

SNAPSHOT_ROWS_SQL = f"""WITH {sqlref.clean_log_cte()},
{_SNAPS.format(grain='minute')}
SELECT seq, video_id, keyword, date_trunc('minute', collected_at) AS snapshot,
  CASE WHEN date_trunc('minute', collected_at) = snap_now THEN 'current' ELSE 'previous' END AS tag
FROM clean, pair WHERE date_trunc('minute', collected_at) IN (snap_now, snap_prev)"""

KEYWORD_STATS_SQL = f"""WITH {sqlref.clean_log_cte()},
{_sums_sql('minute', False)}
SELECT snapshot, keyword, views_sum::DOUBLE / rows AS views_mean, likes_sum::DOUBLE / rows AS likes_mean,
  er_sum::DOUBLE / rows AS er_mean, n FROM sums"""

TOP_VIDEOS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY er_pct DESC, video_id) AS INTEGER) AS rank,
  video_id, title, channel, keyword, er_pct, views_now, likes_now
FROM ({TREND_PER_VIDEO_SQL}) ORDER BY er_pct DESC, video_id LIMIT 5"""

TOP_KEYWORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY er_pct DESC, keyword NULLS LAST) AS INTEGER) AS rank,
  keyword, er_pct, n_now, snap_prev, snap_now
FROM ({TREND_PER_KEYWORD_SQL}) ORDER BY er_pct DESC, keyword NULLS LAST LIMIT 5"""

DAILY_VIDEO_GROWTH_SQL = f"""WITH {sqlref.clean_log_cte()},
daily AS (SELECT video_id, CAST(collected_at AS DATE) AS day,
            arg_max(views, (collected_at, seq)) AS views
          FROM clean WHERE video_id IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag(day) OVER w AS prev_day, lag(views) OVER w AS prev_views
           FROM daily WINDOW w AS (PARTITION BY video_id ORDER BY day))
SELECT video_id, day, views, prev_day, prev_views, {sqlref.pct('views', 'prev_views')} AS views_pct
FROM lagged"""
