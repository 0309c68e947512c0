"""Recent slices per keyword: the newest ``n`` rows against the ``n`` before them.

The slices come from ``row_number`` inside ``Window.partitionBy("keyword")`` filtered to
``rn <= 2n``; Spark plans that with a ``WindowGroupLimit`` before the shuffle, so even a
keyword holding a third of the log ships at most ``2n`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.aggregate import exact_mean
from vidpulse.functions.numeric import round_exact

FILTER_KEYWORD_COLUMNS = ["seq", "video_id", "title", "channel", "views", "likes", "comments",
                          "engagement_rate", "collected_raw"]


def filter_keyword(raw: DataFrame, keyword: str) -> DataFrame:
    """Rows stored under ``keyword`` exactly as stored (case, spaces and Unicode form matter).

    The predicate reaches the Parquet scan as a pushed filter.
    """
    return raw.where(F.col("keyword") == F.lit(keyword)).select(*FILTER_KEYWORD_COLUMNS)


def _keyword_window(compat: bool = False):
    time_order = (F.col("collected_raw").desc_nulls_last() if compat
                  else F.col("collected_at").desc_nulls_last())
    return Window.partitionBy("keyword").orderBy(time_order, F.col("seq").asc())


def _ranked(clean: DataFrame, n: int, keyword: str | None, compat: bool) -> DataFrame:
    df = clean.where(F.col("keyword").isNotNull())
    if keyword is not None:
        df = df.where(F.col("keyword") == F.lit(keyword))
    return (df.withColumn("_rn", F.row_number().over(_keyword_window(compat)))
            .where(F.col("_rn") <= 2 * n))


def recent_slices(clean: DataFrame, n: int = 10, keyword: str | None = None,
                  compat: bool = False) -> DataFrame:
    """Each keyword's ``2n`` newest rows: ``latest`` (ranks 1..n) and ``previous``
    (n+1..2n), with ``position`` 1..n inside each slice.

    Newest means collection time descending with null times last, ties by ``seq`` ascending.
    ``compat=True`` orders by the stored time text, as the old collector did. The title is
    cut to 55 characters. ``keyword=None`` does every keyword at once.
    """
    ranked = _ranked(clean, n, keyword, compat)
    return ranked.select(
        "keyword",
        F.when(F.col("_rn") <= n, "latest").otherwise("previous").alias("slice"),
        (F.pmod(F.col("_rn") - 1, F.lit(n)) + 1).cast("int").alias("position"),
        "seq", "video_id",
        F.substring("title", 1, 55).alias("title"),
        "views", "likes", "comments", "engagement_rate",
    )


def positional_deltas(clean: DataFrame, n: int = 10, keyword: str | None = None,
                      pair_by: str = "position") -> DataFrame:
    """Pair the i-th newest row of a keyword with the i-th row of its previous slice.

    Pairs exist only where both slices have position i. ``d_*`` are latest minus previous;
    both video ids are shown because the pair may hold two different videos. Built with
    ``lead(n)`` over the same window instead of a join. ``pair_by="video"`` pairs rows by
    video id instead (see ``video_pair_deltas``).
    """
    if pair_by == "video":
        return video_pair_deltas(clean, n, keyword)
    if pair_by != "position":
        raise ValueError("pair_by must be 'position' or 'video'")
    w = _keyword_window()
    ranked = _ranked(clean, n, keyword, False)
    ahead = {f"_p_{c}": F.lead(c, n).over(w) for c in ("seq", "video_id", "views", "likes", "comments")}
    paired = ranked.withColumns(ahead).where((F.col("_rn") <= n) & F.col("_p_seq").isNotNull())
    return paired.select(
        "keyword", F.col("_rn").cast("int").alias("position"),
        F.col("video_id").alias("video_id_latest"), F.col("_p_video_id").alias("video_id_previous"),
        F.substring("title", 1, 40).alias("title"),
        (F.col("views") - F.col("_p_views")).alias("d_views"),
        (F.col("likes") - F.col("_p_likes")).alias("d_likes"),
        (F.col("comments") - F.col("_p_comments")).alias("d_comments"),
    )


def video_pair_deltas(clean: DataFrame, n: int = 10, keyword: str | None = None) -> DataFrame:
    """Per keyword, changes for videos present in both slices, paired by video id.

    Each video's smallest-position row in each slice is used.
    """
    slices = recent_slices(clean, n, keyword).where(F.col("video_id").isNotNull())
    firsts = slices.groupBy("keyword", "video_id", "slice").agg(
        F.min_by(F.struct("views", "likes", "comments"), F.col("position")).alias("m"))
    latest = firsts.where(F.col("slice") == "latest").select("keyword", "video_id", F.col("m").alias("l"))
    previous = firsts.where(F.col("slice") == "previous").select("keyword", "video_id", F.col("m").alias("p"))
    both = latest.join(previous, ["keyword", "video_id"])
    return both.select(
        "keyword", "video_id",
        (F.col("l.views") - F.col("p.views")).alias("d_views"),
        (F.col("l.likes") - F.col("p.likes")).alias("d_likes"),
        (F.col("l.comments") - F.col("p.comments")).alias("d_comments"),
    )


def recent_mean_engagement(clean: DataFrame, n: int = 10, keyword: str | None = None) -> DataFrame:
    """Mean rate of each keyword's latest slice (up to ``n`` rows), rounded to 2 decimals,
    with the slice's row count. An unknown keyword gives no row."""
    latest = recent_slices(clean, n, keyword).where(F.col("slice") == "latest")
    return latest.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("rows"),
        round_exact(exact_mean("engagement_rate"), 2).alias("mean_engagement"),
    )


def slice_sizes(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per keyword: rows in the latest and previous slices and the latest slice's mean rate."""
    slices = recent_slices(clean, n)
    return slices.groupBy("keyword").agg(
        F.count_if(F.col("slice") == "latest").alias("rows_latest"),
        F.count_if(F.col("slice") == "previous").alias("rows_previous"),
        round_exact(exact_mean(F.when(F.col("slice") == "latest", F.col("engagement_rate"))), 2)
        .alias("mean_engagement"),
    )


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

_RECENT = f"""{sqlref.clean_log_cte()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY collected_at DESC NULLS LAST, seq)
             AS rn FROM clean WHERE keyword IS NOT NULL),
slices AS (SELECT keyword, CASE WHEN rn <= 10 THEN 'latest' ELSE 'previous' END AS slice,
             CAST((rn - 1) % 10 + 1 AS INTEGER) AS position, seq, video_id,
             substring(title, 1, 55) AS title, views, likes, comments, engagement_rate, rn
           FROM ranked WHERE rn <= 20)"""

RECENT_SLICES_SQL = f"WITH {_RECENT} SELECT * EXCLUDE (rn) FROM slices"

POSITIONAL_DELTAS_SQL = f"""WITH {_RECENT},
full_title AS (SELECT seq, title FROM clean)
SELECT l.keyword, l.position, l.video_id AS video_id_latest, p.video_id AS video_id_previous,
  substring(t.title, 1, 40) AS title, l.views - p.views AS d_views, l.likes - p.likes AS d_likes,
  l.comments - p.comments AS d_comments
FROM slices l JOIN slices p ON l.keyword = p.keyword AND l.position = p.position
  AND l.slice = 'latest' AND p.slice = 'previous'
JOIN full_title t ON t.seq = l.seq"""

VIDEO_PAIR_DELTAS_SQL = f"""WITH {_RECENT},
firsts AS (SELECT keyword, video_id, slice, arg_min(views, position) AS views,
             arg_min(likes, position) AS likes, arg_min(comments, position) AS comments
           FROM slices WHERE video_id IS NOT NULL GROUP BY ALL)
SELECT l.keyword, l.video_id, l.views - p.views AS d_views, l.likes - p.likes AS d_likes,
  l.comments - p.comments AS d_comments
FROM firsts l JOIN firsts p ON l.keyword = p.keyword AND l.video_id = p.video_id
  AND l.slice = 'latest' AND p.slice = 'previous'"""

RECENT_MEAN_ENGAGEMENT_SQL = f"""WITH {_RECENT}
SELECT keyword, count(*) AS rows, {sqlref.round_exact(sqlref.rate_mean('engagement_rate'), 2)} AS mean_engagement
FROM slices WHERE slice = 'latest' GROUP BY keyword"""

FILTER_KEYWORD_SQL = """SELECT id AS seq, video_id, titolo AS title, canale AS channel, views, likes,
  comments, engagement AS engagement_rate, estrazione AS collected_raw
FROM video_log WHERE keyword = (SELECT min(keyword) FROM video_log)"""
