"""Where views stand and where they go: stale dashboards, unusual videos, next week's views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.text import strip_ws, utc_date
from vidpulse.operators.latest import latest_per_video
from vidpulse.session import work_root
from vidpulse.sources.feed import parse_feed

#: An exact median is narrowed down by so many bits of the value at a time.
STEP_BITS = 21
WEEK_SECONDS = 7 * 86400
#: A video's own growth counts if it was observed over so many seconds.
MIN_SPAN_SECONDS = 86400


def feed_freshness(feeds: DataFrame, clean: DataFrame) -> DataFrame:
    """Each feed record beside the newest observation of its video when the feed was received.

    Records and observations meet by video and hour, so a video that holds much of the log is dealt
    over many tasks. Each hour also knows the newest observation of all earlier ones. Records without an
    observation stay, with nulls."""
    of_feed = F.struct("response_id", "received_at").alias("response_id")
    records = parse_feed(feeds.select(of_feed, "body")).select(
        "response_id.*", "position", "video_id", F.col("views").alias("views_feed"))
    seen = F.struct(F.col("collected_at").alias("log_collected_at"), F.col("seq").alias("log_seq"),
                    F.col("views").alias("views_log")).alias("seen")
    log = (clean.where("video_id is not null and collected_at is not null")
           .join(records.select("video_id").distinct(), "video_id", "left_semi")
           .select("video_id", F.date_trunc("hour", "collected_at").alias("hour"), F.col("collected_at").alias("at"), seen))
    asked = records.select("*", F.date_trunc("hour", "received_at").alias("hour"), F.col("received_at").alias("at"),
                           F.lit(True).alias("asked"))
    known = asked.where("video_id is not null and received_at is not null")
    hours = (log.select("video_id", "hour", "seen").unionByName(known.select("video_id", "hour"), allowMissingColumns=True)
             .groupBy("video_id", "hour").agg(F.max("seen").alias("seen")))
    earlier = Window.partitionBy("video_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("video_id", "hour", F.max("seen").over(earlier).alias("before"))
    # At the same moment observations come first, so they count for the record.
    order = Window.partitionBy("video_id", "hour").orderBy("at", F.col("asked").asc_nulls_first())
    met = (known.unionByName(log, allowMissingColumns=True)
           .withColumn("seen", F.max("seen").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .where("asked").join(before, ["video_id", "hour"])
           .withColumn("seen", F.coalesce("seen", "before")))
    rest = asked.where("video_id is null or received_at is null")
    age = (F.unix_micros("received_at") - F.unix_micros("seen.log_collected_at")) / F.lit(1e6)
    return met.unionByName(rest, allowMissingColumns=True).select(
        "response_id", "position", "video_id", "views_feed", "seen.log_seq", "seen.log_collected_at", "seen.views_log",
        age.alias("age_seconds"))


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key, n, median`` of a whole-number column, for groups of any size.

    The two middle values are narrowed down by ranges: rows are counted by the first bits of their value,
    the range that holds the middle is found, and only its rows are counted by the next bits. So no
    task ever holds the values of a group, only counts of at most two million ranges."""
    work_root(values.sparkSession)
    counts = values.groupBy(F.col(key).alias("_k"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    sizes = counts.groupBy("_k").agg(F.sum("_c").alias("n"))
    middle = F.explode(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2")))
    # ``_skip`` values of the range come before the one that is looked for.
    goals = sizes.select("_k", middle.alias("_skip"), F.lit(None).cast("long").alias("_range")).distinct()
    for shift in (2 * STEP_BITS, STEP_BITS, 0):
        part = F.shiftright("_v", shift)
        inside = F.col("_range").isNull() | (F.shiftright("_v", shift + STEP_BITS) == F.col("_range"))
        ranges = (counts.join(goals.withColumnRenamed("_k", "_g"), F.col("_k").eqNullSafe(F.col("_g")) & inside)
                  .groupBy("_k", "_skip", "_range", part.alias("_part")).agg(F.sum("_c").alias("_c")))
        upto = F.sum("_c").over(Window.partitionBy("_k", "_skip", "_range").orderBy("_part"))
        goals = (ranges.withColumn("_upto", upto).where((F.col("_upto") > F.col("_skip")) & (F.col("_upto") - F.col("_c") <= F.col("_skip")))
                 .select("_k", (F.col("_skip") - F.col("_upto") + F.col("_c")).alias("_skip"), F.col("_part").alias("_range"))
                 .checkpoint())
    middles = goals.groupBy("_k").agg((F.min("_range").cast("double") / 2 + F.max("_range").cast("double") / 2).alias("median"))
    sizes = sizes.withColumnRenamed("_k", "_s")
    return middles.join(sizes, F.col("_k").eqNullSafe(F.col("_s"))).select(F.col("_k").alias(key), "n", "median")


def channel_outliers(clean: DataFrame) -> DataFrame:
    """Each video's newest views against the exact median of its channel's videos."""
    videos = latest_per_video(clean).where("video_id is not null and channel is not null").select(
        "video_id", strip_ws("channel").alias("channel"), "views")
    typical = exact_medians(videos, "channel", "views")
    return videos.join(typical, "channel").select(
        "video_id", "channel", "views", F.col("n").alias("channel_videos"), F.col("median").alias("channel_median"),
        F.when(F.col("median") > 0, F.col("views") / F.col("median")).alias("ratio"))


def _growth(points: Column) -> dict[str, Column]:
    """Exact sums for the line through a video's daily views; ``points`` tells which days count."""
    t, v = (F.when(points, F.col(c)).cast("decimal(20, 0)") for c in ("t", "v"))
    return {"n": F.count(t).cast("decimal(20, 0)"), "t": F.sum(t), "v": F.sum(v), "tt": F.sum((t * t).cast("decimal(38, 0)")),
            "tv": F.sum((t * v).cast("decimal(38, 0)")), "first": F.min(t), "last": F.max(t),
            "low": F.min_by("v", F.when(points, F.col("t"))), "high": F.max_by("v", F.when(points, F.col("t")))}


def view_forecast(clean: DataFrame) -> DataFrame:
    """Views of each video a week after its newest observation, for videos observed on three days or more.

    Views follow a straight line through the newest observation of each UTC day. A video that was
    observed for less than a day grows in proportion to its views as all videos together do.
    ``views_expected`` is such an estimate for the newest observation itself, made without the last observed
    day, to be compared with ``views``. All sums are exact, so reruns agree."""
    days = (clean.where("video_id is not null and collected_at is not null")
            .groupBy("video_id", utc_date("collected_at").alias("day"))
            .agg(F.max(F.struct("collected_at", "seq", "views")).alias("newest")))
    of_video = Window.partitionBy("video_id")
    days = (days.withColumns({"last_day": F.max("day").over(of_video), "days": F.count(F.lit(1)).over(of_video)})
            .where("days >= 3").select("video_id", "day", "last_day", "newest", F.unix_seconds("newest.collected_at").alias("t"),
                                       F.greatest("newest.views", F.lit(0)).alias("v")))
    earlier = F.col("day") < F.col("last_day")
    sums = {f"{kind}_{name}": c for kind, points in (("past", earlier), ("all", F.lit(True))) for name, c in _growth(points).items()}
    videos = days.groupBy("video_id").agg(
        F.max("newest").alias("newest"), F.max(F.when(earlier, F.col("newest"))).alias("prev"), *(c.alias(n) for n, c in sums.items()))
    work_root(clean.sparkSession)
    videos = videos.checkpoint()
    gained = lambda k: F.sum((F.col(f"{k}_high") - F.col(f"{k}_low")).cast("decimal(38, 0)"))
    held = lambda k: F.sum((F.col(f"{k}_low").cast("decimal(20, 0)") * (F.col(f"{k}_last") - F.col(f"{k}_first"))).cast("decimal(38, 0)"))
    pooled = videos.agg(*(F.coalesce(F.try_divide(gained(k).cast("double"), held(k).cast("double")), F.lit(0.0)).alias(k)
                          for k in ("past", "all"))).first()

    def estimate(kind: str, start: str, seconds: Column) -> Column:
        c = lambda name: F.col(f"{kind}_{name}")
        over = (c("n") * c("tv") - c("t") * c("v")).cast("double")
        own = F.try_divide(over, (c("n") * c("tt") - c("t") * c("t")).cast("double"))
        level = F.greatest(F.col(start), F.lit(0)).cast("double")
        slope = F.when(c("last") - c("first") >= MIN_SPAN_SECONDS, own).otherwise(level * F.lit(float(pooled[kind])))
        return level + F.greatest(F.coalesce(slope, F.lit(0.0)), F.lit(0.0)) * seconds

    ahead = (F.unix_micros("newest.collected_at") - F.unix_micros("prev.collected_at")) / 1e6
    return videos.select("video_id", "newest.collected_at", "newest.views", F.col("prev.views").alias("views_prev"),
                         estimate("past", "prev.views", ahead).alias("views_expected"),
                         estimate("all", "newest.views", F.lit(float(WEEK_SECONDS))).alias("views_next_week"))


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

CHANNEL_OUTLIERS_SQL = f"""WITH {sqlref.clean_log_cte()},
videos AS (SELECT video_id, {sqlref.strip('channel')} AS channel, views FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS rn FROM clean)
  WHERE rn = 1 AND video_id IS NOT NULL AND channel IS NOT NULL),
typical AS (SELECT channel, count(*) AS n, median(views)::DOUBLE AS m FROM videos GROUP BY channel)
SELECT video_id, channel, views, n AS channel_videos, m AS channel_median,
  CASE WHEN m > 0 THEN views / m END AS ratio
FROM videos JOIN typical USING (channel)"""
