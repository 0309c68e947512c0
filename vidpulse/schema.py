"""Table layouts and the mapping from stored (Italian) column names to working names."""

from __future__ import annotations

from pyspark.sql import types as T

# The observation log as stored: counters are text, the rate is a double named engagement.
LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("titolo", T.StringType()),
    T.StructField("canale", T.StringType()),
    T.StructField("data_pubblicazione", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("likes", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("engagement", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("estrazione", T.StringType()),
])

# The current-state table: one row per video id, integer counters.
STATE_COLUMNS = ["video_id", "titolo", "canale", "data_pubblicazione", "views", "likes",
                 "comments", "region", "keyword", "estrazione", "engagement_rate"]
STATE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("titolo", T.StringType()),
    T.StructField("canale", T.StringType()),
    T.StructField("data_pubblicazione", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("estrazione", T.StringType()),
    T.StructField("engagement_rate", T.DoubleType()),
])

# Incoming upsert rows: the state layout preceded by their arrival order.
BATCH_SCHEMA = T.StructType([T.StructField("arrival", T.LongType())] + STATE_SCHEMA.fields)

# Stored name -> working name, for the log and state layouts.
LOG_RENAMES = {
    "id": "seq",
    "titolo": "title",
    "canale": "channel",
    "data_pubblicazione": "published_raw",
    "engagement": "engagement_rate",
    "estrazione": "collected_raw",
}
STATE_RENAMES = {k: v for k, v in LOG_RENAMES.items() if k not in ("id", "engagement")}

# Working observation columns, in order, for the raw (text counters) form.
RAW_COLUMNS = ["seq", "video_id", "title", "channel", "published_raw", "views", "likes",
               "comments", "engagement_rate", "region", "keyword", "collected_raw"]

# Working observation columns of the clean form.
CLEAN_COLUMNS = RAW_COLUMNS + ["collected_at", "published_at"]

# Rows produced by the collector, ready for the log or the state table.
COLLECTED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("collected_raw", T.StringType()),
])

API_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("search_json", T.StringType()),
    T.StructField("details_json", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ADS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("titolo", T.StringType()),
    T.StructField("testo", T.StringType()),
    T.StructField("competitor", T.StringType()),
    T.StructField("piattaforma", T.StringType()),
    T.StructField("parole_chiave", T.StringType()),
    T.StructField("inserzionista", T.StringType()),
    T.StructField("dominio", T.StringType()),
    T.StructField("tipo_annuncio", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("like", T.LongType()),
    T.StructField("commenti", T.LongType()),
    T.StructField("condivisioni", T.LongType()),
    T.StructField("visualizzazioni", T.LongType()),
    T.StructField("performance", T.DoubleType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("cpc", T.DoubleType()),
])

# Stored ads name -> working name.
ADS_RENAMES = {
    "titolo": "title",
    "testo": "text",
    "piattaforma": "platform",
    "parole_chiave": "keywords",
    "inserzionista": "advertiser",
    "dominio": "domain",
    "tipo_annuncio": "ad_type",
    "like": "likes",
    "commenti": "comments",
    "condivisioni": "shares",
    "visualizzazioni": "views",
}
