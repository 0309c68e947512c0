"""Questions across searches and collections: how videos move between keywords, how late requests
land, how search results change places, which title words go with engagement, and the summary of an
analytics run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.aggregate import exact_mean, exact_sum
from vidpulse.functions.text import normalize_keyword, normalize_region, utc_date
from vidpulse.operators.quality import validation_summary
from vidpulse.operators.trends import (TOP_KEYWORDS_SQL, TOP_VIDEOS_SQL, top_keywords, top_videos,
                                       trend_per_keyword, trend_per_video)
from vidpulse.sources.api import DEFAULT_REGION, MAX_RESULTS, with_bodies


def video_keyword_migration(clean: DataFrame) -> DataFrame:
    """Per video and UTC day, the keywords it was found under, and which it gained and lost since
    its previous day. Rows without video, keyword or time don't count."""
    found = (clean.where("video_id is not null and keyword is not null and collected_at is not null")
             .select("video_id", utc_date("collected_at").alias("day"), "keyword").distinct())
    days = found.groupBy("video_id", "day").agg(F.array_sort(F.collect_list("keyword")).alias("keywords"))
    by_day = Window.partitionBy("video_id").orderBy("day")
    days = days.withColumns({"prev_day": F.lag("day").over(by_day), "_before": F.lag("keywords").over(by_day)})
    changed = lambda a, b: F.coalesce(F.array_except(a, b), F.array().cast("array<string>"))
    return days.select("video_id", "day", "keywords", "prev_day", changed("keywords", "_before").alias("gained"),
                       changed("_before", "keywords").alias("lost"))


def request_latency_audit(landings: DataFrame, log_requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landing of a request, how long after the collection time in the log it came.

    ``log_requests`` tells which request brought each log row. Landings without log rows stay,
    with null times; the gap is negative if the landing has the earlier time."""
    rows = (log_requests.where("request_id is not null").join(clean.select("seq", "collected_at"), F.col("log_id") == F.col("seq"))
            .groupBy("request_id").agg(F.min("collected_at").alias("collected_at"), F.count(F.lit(1)).alias("log_rows")))
    gap = (F.unix_micros("landed_at") - F.unix_micros("collected_at")) / 1e6
    return landings.join(rows, "request_id", "left").select(
        "landing_id", "request_id", "collected_at", "landed_at",
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"), gap.alias("gap_seconds"))


def search_rank_changes(responses: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Per request, the place of each found video now and in the same search's previous request.

    A search is a keyword and region, whatever their case and surrounding spaces; no region means the
    default one. ``rank_now`` is null for videos that dropped out, ``rank_prev`` for new ones. Requests that
    found nothing are passed over. Requests are put in order day by day, and only each day's first and last
    one across days, so a search made very often is dealt over many tasks."""
    region = F.coalesce(F.nullif(normalize_region("region"), F.lit("")), F.lit(DEFAULT_REGION))
    places = F.transform(F.slice(F.coalesce(F.col("_search"), F.array()), 1, max_results), lambda item, i: F.struct(
        item["id"]["videoId"].alias("video_id"), (i + 1).cast("int").alias("rank")))
    requests = (with_bodies(responses, max_results)
                .select("request_id", "fetched_at", utc_date("fetched_at").alias("day"),
                        normalize_keyword("keyword").alias("keyword"), region.alias("region"),
                        F.filter(places, lambda p: p["video_id"].isNotNull()).alias("found"))
                .where(F.size("found") > 0))
    search, request, time = ["keyword", "region"], F.struct("request_id", "found"), F.struct("fetched_at", "request_id")
    in_day = Window.partitionBy(*search, "day").orderBy("fetched_at", "request_id")
    same_day = requests.select(*search, request.alias("now"), F.lag(request).over(in_day).alias("before")).where("before is not null")
    ends = requests.groupBy(*search, "day").agg(F.min_by(request, time).alias("now"), F.max_by(request, time).alias("last"))
    next_day = ends.select(*search, "now", F.lag("last").over(Window.partitionBy(*search).orderBy("day")).alias("before"))
    videos = F.array_union("now.found.video_id", F.coalesce("before.found.video_id", F.array().cast("array<string>")))
    rank_in = lambda found: F.try_element_at(F.filter(found, lambda p: p["video_id"] == F.col("video_id")), F.lit(1))["rank"]
    return (same_day.unionByName(next_day).select("*", F.explode(videos).alias("video_id"))
            .select("now.request_id", "video_id", *search, F.col("before.request_id").alias("prev_request_id"),
                    rank_in("now.found").alias("rank_now"), rank_in("before.found").alias("rank_prev")))


def title_term_engagement(latest: DataFrame) -> DataFrame:
    """Per title word, the videos that use it, their mean engagement rate, and how that compares
    with the mean over all videos whose title has a word (``lift``).

    Words are runs of letters, marks and digits with a letter or digit in them, in lower case.
    Undecoded HTML entities separate words."""
    text = F.regexp_replace(F.lower("title"), "&amp;|&#39;|&quot;", " ")
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    words = F.array_distinct(F.filter(runs, lambda w: w.rlike(r"[\p{L}\p{Nd}]")))
    videos = (latest.where("video_id is not null and title is not null")
              .select("engagement_rate", words.alias("words")).where(F.size("words") > 0))
    overall = videos.agg(exact_mean("engagement_rate")).scalar()
    per_word = videos.select("engagement_rate", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("videos"), (exact_sum("engagement_rate") / F.count("engagement_rate")).alias("er_mean"))
    return per_word.withColumn("lift", F.try_divide("er_mean", overall))


def run_summary(clean: DataFrame, k: int = 5) -> DataFrame:
    """What an analytics run shows at its end, as ``section, place, item, value``: the validation
    counts, then the keywords and the videos whose engagement rate grew most. The details are
    printed. An empty log gives no rows."""
    counts = validation_summary(clean).where("rows_total > 0")
    names = counts.columns
    validation = counts.select(F.posexplode(F.array(*(
        F.struct(F.lit(n).alias("item"), F.col(n).cast("double").alias("value")) for n in names))).alias("i", "x"))
    parts = {"validation": [(r.i + 1, r.x["item"], r.x["value"]) for r in validation.collect()]}
    for section, rows, item in (("keywords", top_keywords(trend_per_keyword(clean, sort=False), k), "keyword"),
                                ("videos", top_videos(trend_per_video(clean, sort=False), k), "video_id")):
        found = rows.collect() if parts["validation"] else []  # k rows at most
        for row in found:
            print(f"{section}:", ", ".join(f"{c} {v}" for c, v in row.asDict().items()))
        parts[section] = [(r["rank"], r[item], r["er_pct"]) for r in found]
    for _, name, value in parts["validation"]:
        print(f"validation: {name} {value:.0f}")
    return clean.sparkSession.createDataFrame(
        [(section, *row) for section, rows in parts.items() for row in rows],
        "section string, place int, item string, value double")


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

VIDEO_KEYWORD_MIGRATION_SQL = f"""WITH {sqlref.clean_log_cte()},
days AS (SELECT video_id, CAST(collected_at AS DATE) AS day, list_sort(list(DISTINCT keyword)) AS keywords
  FROM clean WHERE video_id IS NOT NULL AND keyword IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL),
pairs AS (SELECT *, lag(day) OVER w AS prev_day, lag(keywords) OVER w AS before
  FROM days WINDOW w AS (PARTITION BY video_id ORDER BY day))
SELECT video_id, day, keywords, prev_day,
  CASE WHEN before IS NULL THEN [] ELSE list_filter(keywords, lambda x: NOT list_contains(before, x)) END AS gained,
  CASE WHEN before IS NULL THEN [] ELSE list_filter(before, lambda x: NOT list_contains(keywords, x)) END AS lost
FROM pairs"""

REQUEST_LATENCY_AUDIT_SQL = f"""WITH {sqlref.clean_log_cte()},
found AS (SELECT request_id, min(collected_at) AS collected_at, count(*) AS log_rows
  FROM log_requests JOIN clean ON log_id = seq WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT landing_id, l.request_id, collected_at, landed_at, COALESCE(log_rows, 0) AS log_rows,
  (epoch_us(landed_at) - epoch_us(collected_at)) / 1e6 AS gap_seconds
FROM request_landings l LEFT JOIN found f ON l.request_id = f.request_id"""

TITLE_TERM_ENGAGEMENT_SQL = f"""WITH {sqlref.clean_log_cte()},
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS rn FROM clean)
  WHERE rn = 1 AND video_id IS NOT NULL AND title IS NOT NULL),
worded AS (SELECT engagement_rate, list_distinct(list_filter(regexp_extract_all(
    regexp_replace(lower(title), '&amp;|&#39;|&quot;', ' ', 'g'), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'),
    lambda x: regexp_matches(x, '[\\p{{L}}\\p{{Nd}}]'))) AS words FROM latest),
overall AS (SELECT {sqlref.rate_mean('engagement_rate')} AS m FROM worded WHERE len(words) > 0),
terms AS (SELECT unnest(words) AS word, engagement_rate FROM worded)
SELECT word, count(*) AS videos, {sqlref.rate_mean('engagement_rate')} AS er_mean,
  {sqlref.rate_mean('engagement_rate')} / NULLIF((SELECT m FROM overall), 0) AS lift
FROM terms GROUP BY word"""

_SECTION = "SELECT '{0}' AS section, rank::INT AS place, {1} AS item, er_pct AS value FROM ({2})"

RUN_SUMMARY_SQL = f"""WITH {sqlref.clean_log_cte()},
per_id AS (SELECT video_id, count(*) AS n FROM clean GROUP BY video_id),
counts AS (SELECT [
    ('rows_total', count(*)), ('null_video_id', count(*) FILTER (video_id IS NULL)),
    ('dup_video_id', (SELECT COALESCE(sum(n) FILTER (n > 1), 0) FROM per_id)),
    ('invalid_dates', count(*) FILTER (collected_at IS NULL)),
    ('suspicious', count(*) FILTER (views = 0 AND likes > 0))] AS c FROM clean)
SELECT 'validation' AS section, i::INT AS place, c[i][1] AS item, c[i][2]::DOUBLE AS value
FROM counts, range(1, 6) t(i)
UNION ALL {_SECTION.format('keywords', 'keyword', TOP_KEYWORDS_SQL)}
UNION ALL {_SECTION.format('videos', 'video_id', TOP_VIDEOS_SQL)}"""
