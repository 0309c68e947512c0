"""Behaviour that only shows with many rows, several files, extreme values or another time zone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import log_rows
from vidpulse.functions.aggregate import count_sum, exact_mean
from vidpulse.functions.bodies import parse_body
from vidpulse.functions.numeric import engagement_rate
from vidpulse.functions.text import snapshot_bucket, utc_date
from vidpulse.operators import quality as Q
from vidpulse.operators.browse import filter_channel, search_text
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.latest import newest_two
from vidpulse.operators.ranking import global_rank
from vidpulse.operators.trends import trend_per_keyword
from vidpulse.plans import analytics, jobs, streams
from vidpulse.sources import store
from vidpulse.sources.api import DETAILS_BODY
from vidpulse.sources.tables import scan_observations


@pytest.fixture(params=["true", "false"])
def adaptive(spark, request):
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_ranks_of_many_wide_rows_are_exact(spark, adaptive):
    n = 300_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"), F.repeat(F.lit("x"), 200).alias("wide"))
    ranked = global_rank(df, [F.col("v").asc()], total_col="total")
    bad = ranked.where((F.col("rank") != F.col("v") + 1) | (F.col("total") != n)).count()
    assert (ranked.count(), bad) == (n, 0)


def test_a_large_append_keeps_every_row(spark, scratch, adaptive):
    n = 200_000
    rows = spark.range(n).select(
        F.col("id").alias("seq"), F.concat(F.lit("v"), F.col("id")).alias("video_id"), F.repeat(F.lit("t"), 100).alias("title"),
        F.lit("c").alias("channel"), F.lit("").alias("published_raw"), F.lit(1).cast("long").alias("views"),
        F.lit(1).cast("long").alias("likes"), F.lit(0).cast("long").alias("comments"), F.lit(100.0).alias("engagement_rate"),
        F.lit("US").alias("region"), F.lit("k").alias("keyword"), F.lit("2025-08-01 00:00:00").alias("collected_raw"))
    store.append_observations(rows, os.path.join(scratch, "log"), 1)
    back = store.read_log_table(spark, os.path.join(scratch, "log"))
    assert back.agg(F.count("*"), F.count_distinct("seq"), F.count_distinct("video_id")).first() == (n, n, n)


@pytest.mark.parametrize("name,stream,batch", [
    ("video_log", streams.stream_trend_per_video, jobs.trend_per_video),
    ("video_log", streams.stream_latest_per_video, jobs.latest_per_video),
])
def test_streams_read_tables_of_several_files(spark, data_root, scratch, name, stream, batch):
    spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = {r.video_id for r in batch(spark, scratch).collect() if r.video_id is not None}
    got = {r.video_id for r in stream(spark, scratch).collect() if r.video_id is not None}
    assert want and got == want


def test_bodies_are_judged_whole(spark):
    large = '{"items": [' + ",".join('{"id": "%d"}' % i for i in range(300_000)) + "]}"
    bodies = {'{"items": [{"id": "a"}]}': 1, '{"x": 1, "x": 2, "items": []}': 0, large: 300_000, "": None, None: None,
              '{"items": [{"id": "a"}': None, '{"items": []} x': None, '{"items": []},{}': None, '{"items": []}]': None}
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r[0] for r in df.select(F.size(parse_body("b", DETAILS_BODY)["items"])).collect()] == list(bodies.values())


def test_extreme_counters_and_rates(spark):
    most = (1 << 63) - 1
    df = spark.createDataFrame([(most, most, most), (1, most, -most)], "v long, l long, c long")
    assert [r[0] for r in df.select(engagement_rate("v", "l", "c")).collect()] == [200.0, 0.0]
    assert df.select(count_sum("l")).first()[0] == 2.0 * most
    for values, mean in (([4e-7, 4e-7], 4e-7), ([1e25, 1.0], 5e24), ([0.1, 0.2, None], 0.15), ([None], None)):
        got = spark.createDataFrame([(v,) for v in values], "x double").select(exact_mean("x")).first()[0]
        assert got == mean if mean is None else got == pytest.approx(mean, rel=1e-12)


def test_days_and_snapshots_are_utc_in_any_session(spark):
    df = spark.sql("select timestamp'2026-01-02 01:02:03+00:00' t")
    read = lambda: df.select(utc_date("t").cast("string"), F.unix_seconds(snapshot_bucket("t", "day")),
                             F.unix_seconds(snapshot_bucket("t", "hour"))).first()
    here = read()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert here == read() == ("2026-01-02", 1767312000, 1767315600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_the_keyword_trend_scans_the_log_twice_and_never_joins_it_to_itself(spark, data_root):
    clean = clean_observations(scan_observations(spark, f"{data_root}/sf0.001/video_log.parquet"))
    plan = trend_per_keyword(clean, sort=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") <= 3  # the pair is read for the filter and for the comparison
    assert "Join LeftOuter" not in plan


def test_filters_with_a_channel_and_literal_text(spark):
    df = spark.createDataFrame([("a.b", "One"), ("axb", "one"), (None, None)], "title string, channel string")
    assert [r.title for r in search_text(df, "A.B", regex=False).collect()] == ["a.b"]
    assert [r.title for r in filter_channel(df, "one").collect()] == ["axb"]


def test_the_run_shows_its_summary(spark, scratch, capsys):
    stored = log_rows(spark, [(1, "a", "10", "1", "0", 10.0, "k", "2025-08-01 00:00:00"),
                              (2, "a", "10", "2", "0", 20.0, "k", "2025-08-02 00:00:00")])
    stored.write.parquet(f"{scratch}/log")
    analytics.run_analytics(scan_observations(spark, f"{scratch}/log"), f"{scratch}/reports")
    shown = capsys.readouterr().out
    assert "rows_total 2" in shown and "top video: " in shown and "top keyword: " in shown


def test_the_run_summary_equals_the_validation_summary(spark, data_root):
    for folder in ("sf0.001", "odd"):
        clean = clean_observations(scan_observations(spark, f"{data_root}/{folder}/video_log.parquet"))
        for rows in (clean, clean.limit(0), clean.where("video_id is null").limit(1)):
            got = Q.summary_from_counts(Q.counts_per_snapshot(rows), newest_two(rows))
            assert got.collect() == Q.validation_summary(rows).collect()


def test_repeated_rows_are_found_in_two_scans(spark, data_root):
    raw = scan_observations(spark, f"{data_root}/sf0.001/video_log.parquet")
    plan = Q.duplicate_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1  # and one more for the saved counts
