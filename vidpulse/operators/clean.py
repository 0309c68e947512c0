"""Cleaning: typed counters, parsed times, normalized labels, one clean row per stored row.

All steps are narrow projections: they never shuffle, never drop a row and keep the scan's
column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.numeric import clean_rate, engagement_rate, parse_count
from vidpulse.functions.text import (normalize_keyword, normalize_region, parse_time,
                                     snapshot_bucket)
from vidpulse.schema import CLEAN_COLUMNS, RAW_COLUMNS, STATE_RENAMES

COUNTERS = ("views", "likes", "comments")


def coerce_metrics(df: DataFrame, compat: bool = False) -> DataFrame:
    """Counters from text to ``bigint`` (junk, empty and null read 0) and the rate to a double.

    With ``compat=True`` the rate is 0.0 everywhere, as in the old reports, which looked for a
    rate column the log does not have.
    """
    rate = F.lit(0.0) if compat else clean_rate("engagement_rate")
    return df.withColumns({**{c: parse_count(c) for c in COUNTERS}, "engagement_rate": rate})


def parse_timestamps(df: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``collected_at`` and ``published_at`` parsed from the stored text, keeping the text.

    Both collector time shapes (space or ``T``, optional fraction, optional ``Z``/``+00:00``)
    are accepted; anything else is null. With ``compat=True`` collection times accept only
    ``yyyy-MM-dd HH:mm:ss``, which is what the old reports could read.
    """
    return df.withColumns({
        "collected_at": parse_time("collected_raw", seconds_only=compat),
        "published_at": parse_time("published_raw"),
    })


def normalize_labels(df: DataFrame, compat: bool = False) -> DataFrame:
    """Trim and lower-case the keyword, trim and upper-case the region.

    Null stays null so it forms its own group. With ``compat=True`` null labels become the
    texts ``none`` and ``NONE``, as the old reports wrote them.
    """
    kw, rg = normalize_keyword("keyword"), normalize_region("region")
    if compat:
        kw, rg = F.coalesce(kw, F.lit("none")), F.coalesce(rg, F.lit("NONE"))
    return df.withColumns({"keyword": kw, "region": rg})


def clean_observations(raw: DataFrame, compat: bool = False) -> DataFrame:
    """The clean observation rows: one per stored row, none dropped or merged.

    Takes the working-name raw rows (``scan_observations``) and returns ``CLEAN_COLUMNS``.
    ``compat=True`` reads collection times in the seconds shape only and every rate as 0.0;
    labels keep their nulls in both modes.
    """
    df = coerce_metrics(raw, compat)
    df = parse_timestamps(df, compat)
    df = normalize_labels(df)
    return df.select(*CLEAN_COLUMNS)


def recompute_engagement(clean: DataFrame, digits: int = 2) -> DataFrame:
    """Each row's stored rate beside the rate recomputed from its counters."""
    recomputed = engagement_rate("views", "likes", "comments", digits)
    return (clean.select("seq", F.col("engagement_rate").alias("stored"),
                         recomputed.alias("recomputed"))
            .withColumn("matches", F.col("stored") == F.col("recomputed")))


def snapshot_buckets(clean: DataFrame, grain: str = "minute") -> DataFrame:
    """Each row's snapshot: its collection time floored to the UTC minute, hour or day."""
    return clean.select("seq", "collected_at",
                        snapshot_bucket("collected_at", grain).alias("snapshot"))


def conform_observations(log_raw: DataFrame, state_raw: DataFrame) -> DataFrame:
    """Bring the log and state layouts into one observation schema, tagged by ``layout``.

    Counters become text (state values as decimal digits), both rate columns become
    ``engagement_rate`` and missing columns are added as nulls. Nothing is cleaned or dropped;
    the union is narrow, so no shuffle happens.
    """
    log = log_raw.withColumnsRenamed({"id": "seq", "engagement": "engagement_rate",
                                      **STATE_RENAMES}).withColumn("layout", F.lit("log"))
    state = (state_raw.withColumnsRenamed(STATE_RENAMES)
             .withColumns({c: F.col(c).cast("string") for c in COUNTERS})
             .withColumn("layout", F.lit("state")))
    out = log.unionByName(state, allowMissingColumns=True)
    return out.select("layout", *[F.col(c) for c in RAW_COLUMNS])


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

CLEAN_OBSERVATIONS_SQL = f"WITH {sqlref.clean_log_cte()} SELECT * FROM clean"

COERCE_METRICS_SQL = (f"WITH {sqlref.clean_log_cte()} "
                      "SELECT seq, views, likes, comments, engagement_rate FROM clean")

PARSE_TIMESTAMPS_SQL = (f"WITH {sqlref.clean_log_cte()} "
                        "SELECT seq, collected_raw, collected_at, published_raw, published_at FROM clean")

NORMALIZE_LABELS_SQL = f"WITH {sqlref.clean_log_cte()} SELECT seq, keyword, region FROM clean"

RECOMPUTE_ENGAGEMENT_SQL = f"""WITH {sqlref.clean_log_cte()}
SELECT seq, engagement_rate AS stored, r AS recomputed, engagement_rate = r AS matches
FROM (SELECT *, {sqlref.engagement('views', 'likes', 'comments', 2)} AS r FROM clean)"""

SNAPSHOT_BUCKETS_SQL = (f"WITH {sqlref.clean_log_cte()} "
                        "SELECT seq, collected_at, date_trunc('minute', collected_at) AS snapshot FROM clean")

SCAN_OBSERVATIONS_SQL = """SELECT id AS seq, video_id, titolo AS title, canale AS channel,
  data_pubblicazione AS published_raw, views, likes, comments, engagement AS engagement_rate,
  region, keyword, estrazione AS collected_raw FROM video_log"""

CONFORM_OBSERVATIONS_SQL = """SELECT 'log' AS layout, id AS seq, video_id, titolo AS title,
  canale AS channel, data_pubblicazione AS published_raw, views, likes, comments,
  engagement AS engagement_rate, region, keyword, estrazione AS collected_raw FROM video_log
UNION ALL
SELECT 'state', NULL::BIGINT, video_id, titolo, canale, data_pubblicazione, CAST(views AS VARCHAR),
  CAST(likes AS VARCHAR), CAST(comments AS VARCHAR), engagement_rate, region, keyword, estrazione
FROM video_state"""
