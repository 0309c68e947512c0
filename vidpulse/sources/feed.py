"""Dashboard feed bodies ``{status, message, data: [record]}``: records and failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.bodies import parse_body
from vidpulse.functions.numeric import DECIMAL_NUMBER_PATTERN, WHOLE_NUMBER_PATTERN
from vidpulse.functions.text import strip_ws

_RECORD_FIELDS = ["video_id", "titolo", "canale", "data_pubblicazione", "views", "likes",
                  "comments", "region", "keyword", "estrazione", "engagement_rate"]

# Every record field is read as text: a counter may come as a JSON number or as quoted text,
# and reading text keeps one odd value from nulling its whole record.
FEED_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in _RECORD_FIELDS]))),
])

RECORD_COLUMNS = ["response_id", "position", "video_id", "title", "channel", "published_raw",
                  "views", "likes", "comments", "region", "keyword", "collected_raw",
                  "engagement_rate"]


def _integer(text: Column) -> Column:
    """A JSON number or numeric text as an integer; null when missing, null or not numeric."""
    t = strip_ws(text)
    return F.coalesce(F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint")),
                      F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double").try_cast("bigint")))


def _parsed(feeds: DataFrame) -> DataFrame:
    return feeds.withColumn("_b", parse_body("body", FEED_BODY)).withColumn("_valid", F.col("_b").isNotNull())


def parse_feed(feeds: DataFrame) -> DataFrame:
    """One row per record of each body whose status is exactly ``ok``.

    Bodies with another status, no data or malformed JSON give no rows. Counters are read as
    integers from numbers or numeric text; missing values are null.
    """
    ok = _parsed(feeds).where(F.col("_valid") & (F.col("_b.status") == "ok"))
    recs = ok.select("response_id", F.posexplode("_b.data").alias("position", "r"))
    return recs.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("r.video_id").alias("video_id"), F.col("r.titolo").alias("title"),
        F.col("r.canale").alias("channel"), F.col("r.data_pubblicazione").alias("published_raw"),
        _integer(F.col("r.views")).alias("views"), _integer(F.col("r.likes")).alias("likes"),
        _integer(F.col("r.comments")).alias("comments"),
        F.col("r.region").alias("region"), F.col("r.keyword").alias("keyword"),
        F.col("r.estrazione").alias("collected_raw"),
        F.col("r.engagement_rate").try_cast("double").alias("engagement_rate"),
    )


def feed_errors(feeds: DataFrame) -> DataFrame:
    """Bodies that yield no records: ``malformed`` JSON, or an ``error`` status (anything but
    exactly ``ok``) with the body's message. ``ok`` bodies never appear, even with no data."""
    p = _parsed(feeds)
    status = F.col("_b.status")
    failed = ~F.col("_valid") | ~F.coalesce(status == "ok", F.lit(False))
    return p.where(failed).select(
        "response_id", "received_at",
        F.when(F.col("_valid"), "error").otherwise("malformed").alias("kind"),
        F.when(F.col("_valid"), F.col("_b.message")).alias("message"),
    )
