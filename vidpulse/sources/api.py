"""Landed search and details responses: flattening, matching hits to details, stamping rows.

A landed request holds both bodies in one row, and hits only ever match details of the same
request. So matching is done inside the row with array functions (no join and no shuffle):
the only shuffle is the de-duplication of requests that landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.bodies import parse_body
from vidpulse.functions.numeric import engagement_rate, parse_count
from vidpulse.functions.text import strip_ws, utc_iso_text, utc_seconds_text

DEFAULT_REGION = "US"
MAX_RESULTS = 10
STYLES = ("iso", "seconds")

_SNIPPET = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("channelTitle", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
])

# Search body: items with an id object (videoId for videos, channelId for channels).
SEARCH_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StructType([T.StructField("videoId", T.StringType())])),
        T.StructField("snippet", _SNIPPET),
    ]))),
])

# Details body: items with a string id; counters are quoted text, so they are read as text.
DETAILS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", _SNIPPET),
        T.StructField("statistics", T.StructType([
            T.StructField("viewCount", T.StringType()),
            T.StructField("likeCount", T.StringType()),
            T.StructField("commentCount", T.StringType()),
        ])),
    ]))),
])


def with_bodies(responses: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Parsed bodies per distinct request: search items, the hit ids among the first
    ``max_results`` items (channel results keep their place but give no id), details items, and
    whether a body is ``_malformed``.

    Rows that landed twice are identical copies. Bodies are parsed before those are dropped, so
    that no raw text is shuffled."""
    parsed = responses.select(
        "request_id", "keyword", "region", "fetched_at",
        *(F.col(c).isNotNull().alias(f"_has_{c}") for c in ("search_json", "details_json")),
        parse_body("search_json", SEARCH_BODY).alias("_s"), parse_body("details_json", DETAILS_BODY).alias("_d"))
    df = parsed.select(
        "request_id", "keyword", "region", "fetched_at",
        ((F.col("_has_search_json") & F.col("_s").isNull())
         | (F.col("_has_details_json") & F.col("_d").isNull())).alias("_malformed"),
        F.col("_s.items").alias("_search"), F.col("_d.items").alias("_details")).dropDuplicates(["request_id"])
    first = F.slice(F.coalesce(F.col("_search"), F.array()), 1, max_results)
    hit_ids = F.filter(F.transform(first, lambda it: it["id"]["videoId"]), lambda v: v.isNotNull())
    return df.withColumn("_hit_ids", hit_ids)


def parse_search_hits(responses: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """One row per video hit among the first ``max_results`` search items of each request.

    Items without ``id.videoId`` (channels) give no row but keep their place. A video found
    twice gives two rows. Malformed, empty or ``{}`` bodies give no rows.
    """
    items = with_bodies(responses).select("request_id", F.posexplode("_search").alias("position", "it"))
    return (items.where((F.col("position") < max_results) & F.col("it.id.videoId").isNotNull())
            .select("request_id", F.col("position").cast("int").alias("position"),
                    F.col("it.id.videoId").alias("video_id"),
                    F.col("it.snippet.title").alias("title"),
                    F.col("it.snippet.channelTitle").alias("channel"),
                    F.col("it.snippet.publishedAt").alias("published_raw")))


def _detail_columns(item: str = "it", strip_channel: bool = True) -> list[Column]:
    channel = F.col(f"{item}.snippet.channelTitle")
    if strip_channel:
        channel = strip_ws(channel)
    return [
        F.col(f"{item}.id").alias("video_id"),
        F.coalesce(F.col(f"{item}.snippet.title"), F.lit("")).alias("title"),
        F.coalesce(channel, F.lit("")).alias("channel"),
        F.coalesce(F.col(f"{item}.snippet.publishedAt"), F.lit("")).alias("published_raw"),
        parse_count(F.col(f"{item}.statistics.viewCount")).alias("views"),
        parse_count(F.col(f"{item}.statistics.likeCount")).alias("likes"),
        parse_count(F.col(f"{item}.statistics.commentCount")).alias("comments"),
    ]


DETAILS_COLUMNS = ["request_id", "position", "video_id", "title", "channel", "published_raw",
                   "views", "likes", "comments"]


def parse_video_details(responses: DataFrame, strip_channel: bool = True) -> DataFrame:
    """One row per details item with its counters as integers (missing counters read 0).

    Missing title, channel or publish time give empty text; the channel is trimmed unless
    ``strip_channel=False`` (the log collector stored it untrimmed).
    """
    items = with_bodies(responses).select("request_id", F.posexplode("_details").alias("position", "it"))
    return items.select("request_id", F.col("position").cast("int").alias("position"),
                        *_detail_columns("it", strip_channel))


def _enriched(responses: DataFrame, max_results: int, strip_channel: bool) -> DataFrame:
    """Details items whose id is among their own request's hits, with request columns."""
    df = with_bodies(responses, max_results)
    items = df.select("request_id", "keyword", "region", "fetched_at", "_hit_ids",
                      F.posexplode("_details").alias("position", "it"))
    kept = items.where(F.array_contains(F.col("_hit_ids"), F.col("it.id")))
    return kept.select("request_id", "keyword", "region", "fetched_at",
                       F.col("position").cast("int").alias("position"),
                       *_detail_columns("it", strip_channel))


def enrich_hits(responses: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Details rows whose ``(request_id, video_id)`` is among the request's search hits.

    Output follows the details: hits without details vanish, and a details row appears once
    however many hits share its id.
    """
    return _enriched(responses, max_results, True).select(*DETAILS_COLUMNS)


def _stamp(df: DataFrame, style: str) -> DataFrame:
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}, got {style!r}")
    text = utc_iso_text("fetched_at") if style == "iso" else utc_seconds_text("fetched_at")
    return df.withColumns({
        "seq": F.col("request_id") * F.lit(1000) + F.col("position"),
        "region": resolved_for("region"),
        "collected_raw": text,
    })


def stamp_collection(responses: DataFrame, style: str = "iso",
                     max_results: int = MAX_RESULTS) -> DataFrame:
    """Stamp each enriched row with its request's keyword, region (blank means ``US``) and
    collection time text; the time comes from the data, so replays give the same text."""
    stamped = _stamp(_enriched(responses, max_results, True), style)
    return stamped.select("seq", "video_id", "keyword", "region", "collected_raw")


COLLECTED_COLUMNS = ["seq", "video_id", "title", "channel", "published_raw", "views", "likes",
                     "comments", "engagement_rate", "region", "keyword", "collected_raw"]


def collect_observations(responses: DataFrame, style: str = "iso", digits: int = 3,
                         max_results: int = MAX_RESULTS, strip_channel: bool = True) -> DataFrame:
    """Turn landed responses into observation rows ready for the log or the state table.

    ``style``/``digits`` choose the stored shape: ``iso`` with 3-decimal rates for the state
    table, ``seconds`` with 2-decimal rates for the log.
    """
    stamped = _stamp(_enriched(responses, max_results, strip_channel), style)
    return stamped.withColumn(
        "engagement_rate", engagement_rate("views", "likes", "comments", digits)
    ).select(*COLLECTED_COLUMNS)


def collection_run_stats(responses: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Per distinct request: search items, video hits, details items, kept rows, lost hits
    and whether the bodies were readable (``ok``, ``empty`` or ``malformed``)."""
    df = with_bodies(responses, max_results)
    n_items = F.coalesce(F.size(F.col("_search")), F.lit(0))
    n_items = F.when(n_items < 0, 0).otherwise(n_items)
    detail_ids = F.transform(F.coalesce(F.col("_details"), F.array()), lambda it: it["id"])
    kept = F.size(F.filter(detail_ids, lambda v: F.array_contains(F.col("_hit_ids"), v)))
    lost = F.size(F.filter(F.col("_hit_ids"), lambda v: ~F.coalesce(F.array_contains(detail_ids, v), F.lit(False))))
    status = F.when(F.col("_malformed"), "malformed").when(n_items == 0, "empty").otherwise("ok")
    return df.select(
        "request_id", status.alias("status"),
        n_items.cast("bigint").alias("items"),
        F.size("_hit_ids").cast("bigint").alias("video_hits"),
        F.size(F.coalesce(F.col("_details"), F.array())).cast("bigint").alias("details"),
        kept.cast("bigint").alias("kept"),
        lost.cast("bigint").alias("lost"),
    )


def region_default_audit(responses: DataFrame) -> DataFrame:
    """Per landed region text: requests (distinct ids) and the region they resolve to."""
    return (responses.groupBy(F.col("region").alias("region_raw"))
            .agg(F.count_distinct("request_id").alias("requests"))
            .select("region_raw", resolved_for("region_raw").alias("resolved"), "requests"))


def resolved_for(c: str) -> Column:
    """The region a landed value resolves to: ``US`` for null or empty, else unchanged."""
    return F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(DEFAULT_REGION)).otherwise(F.col(c))


# -- reference SQL (DuckDB), compared with the operator in the tests ---------------------

REGION_DEFAULT_AUDIT_SQL = """SELECT region AS region_raw,
  CASE WHEN COALESCE(region, '') = '' THEN 'US' ELSE region END AS resolved,
  count(DISTINCT request_id) AS requests
FROM api_responses GROUP BY region"""
