"""Browsing the clean dataset: text search, channel filter, ranking by a metric, counts.

Filters are plain predicates, so Catalyst pushes what it can into the scan; ranks use the
distributed ``global_rank`` rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.operators.ranking import global_rank

METRICS = ("views", "likes", "comments", "engagement_rate")


def _literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def text_match(columns: list[str], pattern: str | None, regex: bool = True) -> Column:
    """True when any of ``columns`` contains a match of ``pattern``, ignoring case for all
    Unicode letters. Null text never matches; a null or empty pattern matches every row."""
    if not pattern:
        return F.lit(True)
    body = pattern if regex else _literal_pattern(pattern)
    rx = "(?iu)" + body
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).rlike(rx), F.lit(False))
    return cond


def search_text(df: DataFrame, pattern: str | None, regex: bool = True) -> DataFrame:
    """Rows whose title or channel contains a match of ``pattern``, case-insensitively.

    ``regex=False`` takes the pattern as literal text.
    """
    return df.where(text_match(["title", "channel"], pattern, regex))


def filter_channel(df: DataFrame, channel: str | None = None) -> DataFrame:
    """Rows whose channel equals ``channel`` exactly; ``None`` keeps every row."""
    if channel is None:
        return df
    return df.where(F.col("channel") == F.lit(channel))


def _check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")


def metric_order(metric: str, *tie_breaks: Column) -> list[Column]:
    """Highest ``metric`` first, nulls (and NaN, read as null) last, then the tie-breaks."""
    _check_metric(metric)
    value = F.col(metric)
    if metric == "engagement_rate":  # counters keep their type: doubles would tie large ones
        value = F.when(~F.isnan(value), value)
    return [value.desc_nulls_last(), *tie_breaks]


def sort_by_metric(latest: DataFrame, metric: str = "views") -> DataFrame:
    """Rank rows by ``metric`` descending (nulls last), then ``video_id`` (null last), then
    ``seq``; ``value`` is the metric as a double."""
    order = metric_order(metric, F.col("video_id").asc_nulls_last(), F.col("seq").asc())
    ranked = global_rank(latest.select("seq", "video_id", metric), order)
    return ranked.select("rank", "video_id", F.col(metric).cast("double").alias("value"))


def channel_list(latest: DataFrame) -> DataFrame:
    """Sorted distinct non-null channels (compared exactly), offered as a browse filter."""
    return (latest.where(F.col("channel").isNotNull()).select("channel").distinct()
            .orderBy("channel"))


def browse(latest: DataFrame, pattern: str | None = None, channel: str | None = None,
           metric: str = "views", regex: bool = True) -> DataFrame:
    """The browse query: search and channel filter, ranked by ``metric``, with the result
    count ``total`` on every row."""
    kept = filter_channel(search_text(latest, pattern, regex), channel)
    order = metric_order(metric, F.col("video_id").asc_nulls_last(), F.col("seq").asc())
    columns = ["video_id", "title", "channel", "views", "likes", "comments", "engagement_rate"]
    ranked = global_rank(kept.select("seq", *columns), order, total_col="total")
    return ranked.select("rank", *columns, "total")


def result_count(latest: DataFrame, pattern: str | None = None, channel: str | None = None,
                 regex: bool = True) -> DataFrame:
    """One row: how many rows both browse filters keep (0 when none)."""
    kept = filter_channel(search_text(latest, pattern, regex), channel)
    return kept.agg(F.count(F.lit(1)).alias("n"))


def dashboard_browse(records: DataFrame, pattern: str | None = None,
                     channel: str | None = None, metric: str = "views") -> DataFrame:
    """The dashboard query over unwrapped feed records: search, channel filter and rank by
    ``metric`` (nulls last), ties by ``response_id`` and ``position``. Repeats stay."""
    kept = filter_channel(search_text(records, pattern), channel)
    order = metric_order(metric, F.col("response_id").asc(), F.col("position").asc())
    ranked = global_rank(kept, order)
    return ranked.select("response_id", "position", "video_id", "title", "channel", "views",
                         "likes", "comments", "engagement_rate", "rank")


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------
# The whole-table jobs browse with EXAMPLE_PATTERN, no channel, and rank by views (sorting)
# or by rate (browsing).

EXAMPLE_PATTERN = "review"

_LATEST = f"""{sqlref.clean_log_cte()},
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS rn FROM clean)
  WHERE rn = 1)"""

_MATCH = (f"(COALESCE(regexp_matches(title, '(?i){EXAMPLE_PATTERN}'), false) "
          f"OR COALESCE(regexp_matches(channel, '(?i){EXAMPLE_PATTERN}'), false))")

SEARCH_TEXT_SQL = f"WITH {_LATEST} SELECT seq, video_id, title, channel FROM latest WHERE {_MATCH}"

FILTER_CHANNEL_SQL = f"WITH {_LATEST} SELECT seq, video_id, channel FROM latest"

SORT_BY_METRIC_SQL = f"""WITH {_LATEST}
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, video_id NULLS LAST, seq) AS rank,
  video_id, views::DOUBLE AS value FROM latest"""

CHANNEL_LIST_SQL = f"WITH {_LATEST} SELECT DISTINCT channel FROM latest WHERE channel IS NOT NULL"

BROWSE_SQL = f"""WITH {_LATEST}
SELECT row_number() OVER (ORDER BY engagement_rate DESC NULLS LAST, video_id NULLS LAST, seq) AS rank,
  video_id, title, channel, views, likes, comments, engagement_rate, count(*) OVER () AS total
FROM latest WHERE {_MATCH}"""

RESULT_COUNT_SQL = f"WITH {_LATEST} SELECT count(*) AS n FROM latest WHERE {_MATCH}"
