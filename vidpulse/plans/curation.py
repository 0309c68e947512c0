"""Turning the raw log into a trusted history and keeping it small, with every row accounted for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import sqlref
from vidpulse.functions.text import parse_time, utc_date
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.latest import newest_first
from vidpulse.sources.api import collect_observations
from vidpulse.sources.feed import parse_feed
from vidpulse.sources.tables import rename_log

HISTORY_COLUMNS = ["seq", "video_id", "title", "channel", "views", "likes", "comments", "engagement_rate",
                   "region", "keyword", "collected_at", "published_at", "collected_date"]

#: Why a row can't be used, each with its condition on the clean row.
REASONS = {"no video id": "video_id is null", "no collection time": "collected_at is null",
           "negative counter": "views < 0 or likes < 0 or comments < 0", "likes without views": "views = 0 and likes > 0"}


def curate_history(stored: DataFrame, out_dir: str) -> DataFrame:
    """Write the usable rows of the stored log to ``out_dir/history``, by collection day, and return them.

    Rows equal in every column but ``id`` are copies, of which the first stays. Unusable rows go to
    ``out_dir/quarantine`` with all their ``reasons``. ``out_dir/counts`` says how many rows were usable,
    quarantined and dropped as copies; together they are all rows of the log."""
    spark = stored.sparkSession
    columns = [c for c in stored.columns if c != "id"]
    once = stored.groupBy(*columns).agg(F.min("id").alias("id")).select(*stored.columns)
    reasons = F.filter(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in REASONS.items())), lambda r: r.isNotNull())
    judged = clean_observations(rename_log(once)).withColumns(
        {"collected_date": utc_date("collected_at"), "reasons": reasons})
    whole = os.path.join(out_dir, "judged")
    judged.write.parquet(whole)
    judged = spark.read.parquet(whole)
    history, quarantine = os.path.join(out_dir, "history"), os.path.join(out_dir, "quarantine")
    # Rebalancing writes few files a day and splits days that hold very many rows.
    usable = judged.where(F.size("reasons") == 0).select(*HISTORY_COLUMNS).hint("rebalance", "collected_date")
    usable.write.partitionBy("collected_date").parquet(history)
    judged.where(F.size("reasons") > 0).write.parquet(quarantine)
    counts = judged.agg(F.count_if(F.size("reasons") == 0).alias("usable"), F.count_if(F.size("reasons") > 0).alias("quarantined"))
    counts = counts.withColumn("dropped", F.lit(stored.count()) - F.col("usable") - F.col("quarantined"))
    counts.write.parquet(os.path.join(out_dir, "counts"))
    row = spark.read.parquet(os.path.join(out_dir, "counts")).first()
    print("history:", ", ".join(f"{value} {name}" for name, value in row.asDict().items()))
    return spark.read.schema(usable.schema).parquet(history).select(*HISTORY_COLUMNS)


MERGED_SCHEMA = ("video_id string, collected_at timestamp, views bigint, likes bigint, comments bigint, "
                 "sources array<string>, source_rows bigint")


def merge_history(stored: DataFrame, responses: DataFrame, feeds: DataFrame, state: DataFrame, out_dir: str) -> DataFrame:
    """Write one history of all observations to ``out_dir/observations``, by collection day, and return it.

    Rows of the log, of landed responses, of dashboard feeds and of the state table that name the same video
    and time are one observation. It has the largest value of each counter (missing ones count as 0), the
    names of its ``sources`` and the number of its ``source_rows``. Rows without video or readable time
    go to ``out_dir/unusable`` as a count per source, which is printed too."""
    spark = stored.sparkSession

    def rows(df: DataFrame, name: str, time: Column) -> DataFrame:
        counters = [F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in ("views", "likes", "comments")]
        return df.select("video_id", time.alias("collected_at"), *counters, F.lit(name).alias("source"))

    everything = (rows(clean_observations(rename_log(stored)), "log", F.col("collected_at"))
                  .unionByName(rows(collect_observations(responses), "responses", parse_time("collected_raw")))
                  .unionByName(rows(parse_feed(feeds), "feed", parse_time("collected_raw")))
                  .unionByName(rows(state, "state", parse_time("estrazione"))))
    usable = F.col("video_id").isNotNull() & F.col("collected_at").isNotNull()
    # One pass: unusable rows form a group for each source beside the observations.
    merged = (everything.groupBy(F.when(usable, F.col("video_id")).alias("video_id"),
                                 F.when(usable, F.col("collected_at")).alias("collected_at"),
                                 F.when(~usable, F.col("source")).alias("unusable"))
              .agg(*(F.max(c).alias(c) for c in ("views", "likes", "comments")),
                   F.array_sort(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("source_rows"))
              .withColumn("collected_date", utc_date("collected_at")))
    whole = os.path.join(out_dir, "merged")
    merged.write.parquet(whole)
    merged = spark.read.parquet(whole)
    unusable, observations = os.path.join(out_dir, "unusable"), os.path.join(out_dir, "observations")
    (merged.where("unusable is not null").select(F.col("unusable").alias("source"), F.col("source_rows").alias("rows"))
     .coalesce(1).write.parquet(unusable))
    for row in spark.read.parquet(unusable).orderBy("source").collect():  # four at most
        print(f"unusable rows of {row['source']}: {row['rows']}")
    (merged.where("unusable is null").drop("unusable").hint("rebalance", "collected_date")
     .write.partitionBy("collected_date").parquet(observations))
    return spark.read.schema(MERGED_SCHEMA + ", collected_date date").parquet(observations).drop("collected_date")


def thin_history(stored: DataFrame, out_dir: str, keep_days: int = 30) -> DataFrame:
    """Write the log rows that trends and daily growth still need to ``out_dir/log`` and all others to
    ``out_dir/archive``, as stored. Returns ``seq, video_id, collected_at`` of the staying rows.

    A row stays if it was collected in the last ``keep_days`` times 24 hours before the newest row of all, if it
    is one of its video's two newest rows or the newest of its UTC day, or if it has no video id or no readable
    time. Thinning the staying rows again archives nothing. ``out_dir/counts`` has the number of both."""
    spark = stored.sparkSession
    clean = clean_observations(rename_log(stored)).select("seq", "video_id", "collected_at")
    newest = clean.agg(F.max(F.unix_micros("collected_at"))).first()[0]
    day = 86_400_000_000
    since = (newest or 0) - keep_days * day
    old = lambda time: F.coalesce(F.unix_micros(time) < since, F.lit(False))
    # Both are reduced before the shuffle, so a video with much of the log is no burden.
    two = Window.partitionBy("video_id").orderBy(*newest_first())
    newest_two = clean.where("video_id is not null").withColumn("_n", F.row_number().over(two)).where("_n <= 2")
    # Days that begin later have no old rows.
    newest_of_day = (clean.where(F.col("video_id").isNotNull() & (F.unix_micros("collected_at") < (since // day + 1) * day))
                     .groupBy("video_id", utc_date("collected_at").alias("day"))
                     .agg(F.max(F.struct("collected_at", "seq")).alias("of")).select("of.*"))
    needed = newest_two.select("collected_at", "seq").union(newest_of_day).where(old(F.col("collected_at")))
    needed = needed.select(F.col("seq").alias("id")).distinct().withColumn("_needed", F.lit(True))
    # Whole rows are shuffled once, and only old ones.
    aged = stored.withColumn("_old", F.col("video_id").isNotNull() & old(parse_time("estrazione")))
    judged = aged.where("_old").join(needed, "id", "left").select(*stored.columns, F.col("_needed").isNotNull().alias("_stays"))
    whole = os.path.join(out_dir, "judged")
    judged.write.partitionBy("_stays").parquet(whole)
    judged = spark.read.schema(judged.schema).parquet(whole)
    log, archive = os.path.join(out_dir, "log"), os.path.join(out_dir, "archive")
    staying = aged.where("not _old").select(*stored.columns).union(judged.where("_stays").select(*stored.columns))
    staying.write.parquet(log)
    judged.where("not _stays").select(*stored.columns).write.parquet(archive)
    read = lambda path: spark.read.schema(stored.schema).parquet(path)
    counts = {"staying": read(log).count(), "archived": read(archive).count()}
    spark.createDataFrame([tuple(counts.values())], "staying long, archived long").write.parquet(os.path.join(out_dir, "counts"))
    print("log:", ", ".join(f"{value} {name}" for name, value in counts.items()))
    return clean_observations(rename_log(read(log))).select("seq", "video_id", "collected_at")


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

THIN_HISTORY_SQL = f"""WITH {sqlref.clean_log_cte()},
ranked AS (SELECT seq, video_id, collected_at, max(collected_at) OVER () AS newest,
  row_number() OVER (PARTITION BY video_id ORDER BY {sqlref.NEWEST_FIRST}) AS n,
  row_number() OVER (PARTITION BY video_id, collected_at::DATE ORDER BY {sqlref.NEWEST_FIRST}) AS of_day FROM clean)
SELECT seq, video_id, collected_at FROM ranked
WHERE video_id IS NULL OR collected_at IS NULL OR collected_at >= newest - INTERVAL 720 HOURS OR n <= 2 OR of_day = 1"""

CURATE_HISTORY_SQL = f"""WITH {sqlref.clean_log_cte()},
first AS (SELECT min(id) AS seq FROM video_log GROUP BY ALL_BUT_ID)
SELECT seq, video_id, title, channel, views, likes, comments, engagement_rate, region, keyword,
  collected_at, published_at, collected_at::DATE AS collected_date
FROM clean SEMI JOIN first USING (seq)
WHERE video_id IS NOT NULL AND collected_at IS NOT NULL AND views >= 0 AND likes >= 0 AND comments >= 0
  AND NOT (views = 0 AND likes > 0)""".replace("ALL_BUT_ID", """video_id, titolo, canale, data_pubblicazione,
  views, likes, comments, engagement, region, keyword, estrazione""")
