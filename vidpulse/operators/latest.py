"""Per-video ranking: the newest row, the second-newest row and the two side by side.

All of these rank rows inside ``Window.partitionBy("video_id")`` and keep a small top of each
partition (``row_number <= k``). Spark plans that as a ``WindowGroupLimit`` on both sides of
the hash exchange, so each map task ships at most ``k`` rows per video: a video that holds a
tenth of the log costs ``k`` rows per map task, not a tenth of the log in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref


def newest_first(compat: bool = False) -> list[Column]:
    """Order of a video's rows, newest first.

    Collection time descending with unparseable (null) times counting as the oldest, ties by
    the higher ``seq`` (the later stored row). ``compat=True`` puts null times first, as the
    old reports did, so an unparseable time counts as the newest.
    """
    ts = F.col("collected_at")
    return [ts.desc_nulls_first() if compat else ts.desc_nulls_last(), F.col("seq").desc()]


def _video_window(compat: bool = False):
    return Window.partitionBy("video_id").orderBy(*newest_first(compat))


def latest_per_video(clean: DataFrame, compat: bool = False) -> DataFrame:
    """The clean dataset: each video's newest row with all its columns.

    All rows with a null id form one group that yields one row. Ids compare exactly.
    Applying it to its own output changes nothing.
    """
    rn = F.row_number().over(_video_window(compat))
    return clean.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def previous_per_video(clean: DataFrame, compat: bool = False) -> DataFrame:
    """Each video's second-newest row, across keywords and regions; null ids give no row."""
    rn = F.row_number().over(_video_window(compat))
    return (clean.where(F.col("video_id").isNotNull())
            .withColumn("_rn", rn).where(F.col("_rn") <= 2)
            .where(F.col("_rn") == 2).drop("_rn"))


NOW_METRICS = {"views": "views", "likes": "likes", "comments": "comments",
               "engagement_rate": "er"}


def newest_two(clean: DataFrame, compat: bool = False) -> DataFrame:
    """Each video's two newest rows, with ``_rn`` 1 (newest) or 2; null ids form one group.

    The result is bounded by twice the number of videos, so it is the piece worth keeping in
    memory when several outputs (the clean dataset, the per-video trend) are derived from it.
    """
    return (clean.withColumn("_rn", F.row_number().over(_video_window(compat)))
            .where(F.col("_rn") <= 2))


def pair_newest(top2: DataFrame, compat: bool = False) -> DataFrame:
    """``attach_previous`` from the rows of ``newest_two``: null ids are left out and
    ``lead`` over the same window reads each video's second row."""
    w = _video_window(compat)
    prev = {f"{short}_prev": F.lead(col).over(w) for col, short in NOW_METRICS.items()}
    paired = (top2.where(F.col("video_id").isNotNull()).withColumns(prev)
              .where(F.col("_rn") == 1))
    return paired.select(
        "video_id", "seq", "title", "channel", "keyword", "region", "collected_at",
        *[F.col(col).alias(f"{short}_now") for col, short in NOW_METRICS.items()],
        *[f"{short}_prev" for short in NOW_METRICS.values()],
    )


def attach_previous(clean: DataFrame, compat: bool = False) -> DataFrame:
    """Each video's newest metrics (``*_now``) beside its previous row's (``*_prev``).

    Descriptive columns come from the newest row. A video seen once gets null ``*_prev``.
    Null ids give no row. Built without a join: the top two rows of each video are kept
    and ``lead`` over the same window reads the second one.
    """
    return pair_newest(newest_two(clean.where(F.col("video_id").isNotNull()), compat), compat)


STATE_FROM_LOG_COLUMNS = ["video_id", "seq", "title", "channel", "published_raw", "views",
                          "likes", "comments", "engagement_rate", "region", "keyword",
                          "collected_raw", "collected_at"]


def rebuild_state_from_log(clean: DataFrame) -> DataFrame:
    """The current-state table derived from the log: each non-null video id's newest row."""
    latest = latest_per_video(clean.where(F.col("video_id").isNotNull()))
    return latest.select(*STATE_FROM_LOG_COLUMNS)


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

def _ranked_sql(where: str = "") -> str:
    return (f"SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS rn "
            f"FROM clean {where}")


LATEST_PER_VIDEO_SQL = (f"WITH {sqlref.clean_log_cte()} "
                        f"SELECT * EXCLUDE (rn) FROM ({_ranked_sql()}) WHERE rn = 1")

PREVIOUS_PER_VIDEO_SQL = (f"WITH {sqlref.clean_log_cte()} SELECT * EXCLUDE (rn) FROM "
                          f"({_ranked_sql('WHERE video_id IS NOT NULL')}) WHERE rn = 2")

ATTACH_PREVIOUS_SQL = f"""WITH {sqlref.clean_log_cte()},
ranked AS ({_ranked_sql('WHERE video_id IS NOT NULL')})
SELECT n.video_id, n.seq, n.title, n.channel, n.keyword, n.region, n.collected_at,
  n.views AS views_now, n.likes AS likes_now, n.comments AS comments_now, n.engagement_rate AS er_now,
  p.views AS views_prev, p.likes AS likes_prev, p.comments AS comments_prev, p.engagement_rate AS er_prev
FROM ranked n LEFT JOIN ranked p ON p.video_id = n.video_id AND p.rn = 2 WHERE n.rn = 1"""

REBUILD_STATE_FROM_LOG_SQL = f"""WITH {sqlref.clean_log_cte()}
SELECT video_id, seq, title, channel, published_raw, views, likes, comments, engagement_rate,
  region, keyword, collected_raw, collected_at
FROM ({_ranked_sql('WHERE video_id IS NOT NULL')}) WHERE rn = 1"""
