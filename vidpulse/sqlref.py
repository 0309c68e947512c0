"""Shared fragments of the reference SQL (DuckDB dialect) that state what queries return.

Each query's reference SQL is a constant beside its operator (``TREND_PER_VIDEO_SQL`` in
``operators/trends.py`` and so on) and reads the stored tables by name. The tests run it in
DuckDB and compare it with the Spark result. These helpers only build text; the same rules
(cleaning, exact rounding, percent change) are spelled out once here.
"""

from __future__ import annotations

# Unicode white space: ASCII space characters, vertical tab, next line and separators.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"

TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?"
SECONDS_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def count(c: str) -> str:
    s = strip(c)
    return (f"COALESCE(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END, "
            f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END, 0)")


def time(c: str, seconds_only: bool = False) -> str:
    shape = SECONDS_SHAPE if seconds_only else TIME_SHAPE
    return (f"CASE WHEN regexp_full_match({c}, '{shape}') "
            f"THEN TRY_CAST(regexp_replace({c}, '(Z|\\+00:00)$', '') AS TIMESTAMP) END")


def round_exact(x: str, digits: int) -> str:
    """Round the exact binary value of a double, ties to even (Python's ``round``)."""
    m = f"{10 ** digits}.0::DOUBLE"
    x = f"(({x})::DOUBLE)"
    y = f"({x} * {m})"
    hi = f"({x} * 134217729.0::DOUBLE - ({x} * 134217729.0::DOUBLE - {x}))"
    err = f"(({hi} * {m} - {y}) + ({x} - {hi}) * {m})"
    half = f"({y} - floor({y}) = 0.5)"
    return (f"((CASE WHEN {half} AND {err} > 0 THEN ceil({y}) "
            f"WHEN {half} AND {err} < 0 THEN floor({y}) ELSE round_even({y}, 0) END) / {m} + 0.0)")


def pct(now: str, prev: str) -> str:
    p = f"(({prev})::DOUBLE)"
    return (f"(CASE WHEN COALESCE({p}, 0.0) = 0.0 THEN 0.0::DOUBLE "
            f"ELSE {round_exact(f'(({now})::DOUBLE - {p}) / {p} * 100.0', 2)} END)")


def engagement(views: str, likes: str, comments: str, digits: int) -> str:
    raw = f"(({likes}) + ({comments}))::DOUBLE / ({views})::DOUBLE * 100.0"
    return f"(CASE WHEN ({views}) > 0 THEN {round_exact(raw, digits)} ELSE 0.0::DOUBLE END)"


def rate_mean(c: str) -> str:
    """Mean of a rate over its non-null values with an exact decimal sum."""
    return f"(sum(CAST({c} AS DECIMAL(30,6)))::DOUBLE / count({c}))"


def clean_log_cte(compat: bool = False) -> str:
    """``clean AS (...)``: the clean observation rows of ``video_log``."""
    rate = "0.0::DOUBLE" if compat else \
        "(CASE WHEN engagement IS NULL OR isnan(engagement) THEN 0.0 ELSE engagement END)::DOUBLE"
    return f"""clean AS (
  SELECT id AS seq, video_id, titolo AS title, canale AS channel,
         data_pubblicazione AS published_raw,
         {count('views')} AS views,
         {count('likes')} AS likes,
         {count('comments')} AS comments,
         {rate} AS engagement_rate,
         upper({strip('region')}) AS region,
         lower({strip('keyword')}) AS keyword,
         estrazione AS collected_raw,
         {time('estrazione', compat)} AS collected_at,
         {time('data_pubblicazione')} AS published_at
  FROM video_log)"""


NEWEST_FIRST = "collected_at DESC NULLS LAST, seq DESC"
NEWEST_FIRST_COMPAT = "collected_at DESC NULLS FIRST, seq DESC"
