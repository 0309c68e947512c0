"""Groups of advertisers, overlaps of searches, stale feeds, unusual videos, forecasts and the curated
history, against plain definitions and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import statistics

import pytest

from conftest import log_rows
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.outlook import channel_outliers, exact_medians, feed_freshness, view_forecast
from vidpulse.operators.relations import advertiser_groups, connected_names, keyword_similarity
from vidpulse.plans import jobs
from vidpulse.operators.trends import daily_video_growth, trend_per_video
from vidpulse.plans.curation import curate_history, thin_history
from vidpulse.sources.tables import read_log, rename_log

ADS = "id long, competitor string, inserzionista string, dominio string"


def plain_groups(ads: list[tuple]) -> set[tuple]:
    root: dict = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    named = []
    for _, *names in ads:
        nodes = [(kind, n.strip().lower()) for kind, n in zip(("business", "business", "domain"), names) if n and n.strip()]
        named.append(nodes)
        for node in nodes:
            root[top(node)] = top(nodes[0])
    groups: dict = {}
    for node in root:
        groups.setdefault(top(node), []).append(node)
    return {(*node, min(g)[1], sum(bool(nodes) and top(nodes[0]) == r for nodes in named)) for r, g in groups.items() for node in g}


def made_up_ads() -> list[tuple]:
    """A sorted chain, a shuffled chain, a domain that very many ads share, single names and odd ones."""
    rng = random.Random(5)
    ads = [(f"c{i:03}", None, f"d{i:03}") for i in range(150)] + [(f"C{i + 1:03} ", None, f"\td{i:03}") for i in range(149)]
    steps = rng.sample(range(1000), 120)
    ads += [(f"x{a}", f"X{b}", None) for a, b in zip(steps, steps[1:])]
    ads += [(f"shop {i}", None, "shared.example") for i in range(400)]
    ads += [("same", None, "other"), (None, None, "same"), (None, "", " "), (None, None, None), ("a b\nc", "a b\nc", None)]
    return [(i, *names) for i, names in enumerate(ads * 2)]


def test_advertisers_are_grouped_over_any_number_of_steps(spark):
    ads = made_up_ads()
    got = advertiser_groups(spark.createDataFrame(ads, ADS).repartition(7)).collect()
    assert {tuple(r) for r in got} == plain_groups(ads) and len(got) == len(plain_groups(ads))
    assert advertiser_groups(spark.createDataFrame([], ADS)).collect() == []


def test_stored_advertisers_match_a_plain_union(spark, data_root):
    for scale in ("odd", "sf0.01"):
        tables = os.path.join(data_root, scale)
        ads = spark.read.parquet(f"{tables}/ads.parquet").select("id", "competitor", "inserzionista", "dominio").collect()
        assert {tuple(r) for r in jobs.advertiser_groups(spark, tables).collect()} == plain_groups(list(map(tuple, ads)))


def test_nodes_without_links_to_others_need_no_round(spark):
    assert connected_names(spark.createDataFrame([("a", "a")], "a string, b string")).collect() == []


def test_a_video_under_many_keywords_makes_each_pair_once(spark):
    rows = [(i, "viral", "1", "1", "0", 0.0, f"K{i % 60:02}", None) for i in range(120)] + [
        (200, "v2", "1", "1", "0", 0.0, " k01", None), (201, "v2", "1", "1", "0", 0.0, "k02", None),
        (202, "v3", "1", "1", "0", 0.0, "k02", None), (203, None, "1", "1", "0", 0.0, "k02", None), (204, "v3", "1", "1", "0", 0.0, None, None)]
    got = {(r.keyword_a, r.keyword_b): (r.shared, r.similarity)
           for r in keyword_similarity(clean_observations(rename_log(log_rows(spark, rows)))).collect()}
    assert len(got) == 60 * 59 // 2
    assert got["k01", "k02"] == (2, 2 / 3) and got["k02", "k03"] == (1, 1 / 3) and got["k03", "k04"] == (1, 1.0)


def plain_freshness(feeds, log) -> list[tuple]:
    out = []
    for response, received, body in feeds:
        for position, record in enumerate(body):
            seen = [(at, seq, views) for seq, video, at, views in log if video and at and video == record and at <= received]
            at, seq, views = max(seen, default=(None, None, None))
            out.append((response, position, record, seq, at, views, None if at is None else (received - at).total_seconds()))
    return sorted(out, key=str)


def test_feeds_meet_the_newest_observation_before_them(spark):
    """A video with most of the rows, ties, records long after or before all observations, and null ids."""
    rng = random.Random(3)
    start = dt.datetime(2025, 9, 1)
    moment = lambda: start + dt.timedelta(seconds=600 * rng.randint(0, 900))
    log = [(i, rng.choice(["hot"] * 8 + ["b", "c", None]), None if rng.random() < 0.05 else moment(), rng.randint(0, 99)) for i in range(800)]
    feeds = [(i, moment(), [rng.choice(["hot", "b", "c", "never", None]) for _ in range(rng.randint(0, 4))]) for i in range(150)]
    feeds += [(900, start - dt.timedelta(days=9), ["hot"]), (901, start + dt.timedelta(days=90), ["hot", "hot", "b"])]
    stored = [(i, at, json.dumps({"status": "ok", "data": [{"video_id": v, "views": 5} for v in body]})) for i, at, body in feeds]
    got = feed_freshness(spark.createDataFrame(stored, "response_id long, received_at timestamp, body string"),
                         spark.createDataFrame(log, "seq long, video_id string, collected_at timestamp, views long"))
    assert got.columns == ["response_id", "position", "video_id", "views_feed", "log_seq", "log_collected_at", "views_log", "age_seconds"]
    assert sorted((tuple(r[:3] + r[4:]) for r in got.collect()), key=str) == plain_freshness(feeds, log)


def test_stored_feeds_keep_every_record(spark, data_root):
    for scale in ("odd", "sf0.001"):
        tables = os.path.join(data_root, scale)
        records = sorted(map(str, jobs.parse_feed(spark, tables).select("response_id", "position", "video_id").collect()))
        got = jobs.feed_freshness(spark, tables)
        assert sorted(map(str, got.select("response_id", "position", "video_id").collect())) == records
        assert got.where("age_seconds < 0").count() == 0


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(4)
    groups = {"one": [7], "two": [1, 4], "hot": [rng.randint(-10**6, 10**12) for _ in range(30_001)], "same": [5] * 100,
              "wide": [-2**63, 2**63 - 1, 0, 3], None: [1, 2, 9], "even": [rng.randint(0, 9) for _ in range(1000)]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long")
    got = {r.k: (r.n, r["median"]) for r in exact_medians(df, "k", "v").collect()}
    assert got == {k: (len(vs), float(statistics.median(vs))) for k, vs in groups.items()}


def test_outliers_of_small_channels(spark):
    rows = spark.createDataFrame([("a", " C ", 10), ("b", "C", 30), ("c", "c", 4), ("d", "", 0), (None, "C", 99), ("e", None, 1)],
                                 "video_id string, channel string, views long").selectExpr("*", "1L seq", "timestamp'2025-09-01' collected_at")
    assert {tuple(r) for r in channel_outliers(rows).collect()} == {
        ("a", "C", 10, 2, 20.0, 0.5), ("b", "C", 30, 2, 20.0, 1.5), ("c", "c", 4, 1, 4.0, 1.0), ("d", "", 0, 1, 0.0, None)}


def observations(spark, rows):
    return spark.createDataFrame([(i, v, dt.datetime(2025, 9, 1) + dt.timedelta(days=day), int(views)) for i, (v, day, views) in enumerate(rows)],
                                 "seq long, video_id string, collected_at timestamp, views long")


def test_steady_growth_is_forecast_exactly(spark):
    """The second video was seen for minutes only before its last day, so it grows like the others."""
    rows = [("a", d, 1000 + 100 * d) for d in (0, 1, 3, 4.5, 9)] + [("b", d, 500) for d in (0.999, 1.001, 5)]
    rows += [("two days", 0, 1), ("two days", 1, 2), ("falls", 0, 90), ("falls", 1, 50), ("falls", 2, 10)]
    got = {r.video_id: r for r in view_forecast(observations(spark, rows)).collect()}
    assert set(got) == {"a", "b", "falls"}
    assert (got["a"].views_prev, got["a"].views_expected, got["a"].views_next_week) == (1450, pytest.approx(1900), pytest.approx(2600))
    assert 500 < got["b"].views_expected < 800 and got["b"].views_next_week == 500
    assert got["falls"].views_expected == 50 and got["falls"].views_next_week == 10


def test_forecasts_of_the_stored_log_beat_the_previous_views(spark, data_root):
    for scale in ("odd", "sf0.01"):
        rows = jobs.view_forecast(spark, os.path.join(data_root, scale)).collect()
        off = lambda c: statistics.median(abs(r[c] - r.views) for r in rows)
        assert rows and off("views_expected") <= off("views_prev") / 2
        assert all(0 <= r.views_expected < 1e15 and 0 <= r.views_next_week < 1e15 for r in rows)
        assert sorted(map(str, rows)) == sorted(map(str, jobs.view_forecast(spark, os.path.join(data_root, scale)).collect()))


def test_curated_unusable_and_dropped_rows_add_up(spark, scratch):
    at = "2025-09-01 10:00:00"
    rows = [(5, "v", "10", "1", "0", float("nan"), "k", at), (3, "v", "10", "1", "0", float("nan"), "k", at), (4, "v", "11", "1", "0", 1.0, "k", at),
            (6, None, "-1", "1", "0", 1.0, "k", "never"), (7, "w", "0", "2", "0", None, "k", "2025-09-02T00:00:00Z"), (8, "w", "0", "2", "0", None, "k", None)]
    history = curate_history(log_rows(spark, rows), scratch)
    assert sorted((r.seq, str(r.collected_date)) for r in history.collect()) == [(3, "2025-09-01"), (4, "2025-09-01")]
    assert os.path.isdir(f"{scratch}/history/collected_date=2025-09-01")
    bad = {r.seq: r.reasons for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {6: ["no video id", "no collection time", "negative counter"], 7: ["likes without views"],
                   8: ["no collection time", "likes without views"]}
    assert tuple(spark.read.parquet(f"{scratch}/counts").first()) == (2, 3, 1)


def test_a_thinned_log_gives_the_same_trends(spark, data_root, scratch):
    stored = read_log(spark, f"{data_root}/sf0.001/video_log.parquet")
    thin_history(stored, f"{scratch}/once", keep_days=3)
    log, archive = (spark.read.schema(stored.schema).parquet(f"{scratch}/once/{part}") for part in ("log", "archive"))
    assert archive.count() > 0
    assert sorted(map(str, log.union(archive).collect())) == sorted(map(str, stored.collect()))
    clean = lambda rows: clean_observations(rename_log(rows))
    for result in (trend_per_video, daily_video_growth):
        assert sorted(map(str, result(clean(log)).collect())) == sorted(map(str, result(clean(stored)).collect()))
    thin_history(log, f"{scratch}/twice", keep_days=3)
    assert tuple(spark.read.parquet(f"{scratch}/twice/counts").first()) == (log.count(), 0)


def test_logs_without_times_stay_whole(spark, scratch):
    rows = [(1, "v", "1", "0", "0", 0.0, "k", None), (2, None, "1", "0", "0", 0.0, "k", "never")]
    assert {r.seq for r in thin_history(log_rows(spark, rows), f"{scratch}/a").collect()} == {1, 2}
    assert thin_history(log_rows(spark, []), f"{scratch}/b").collect() == []


def test_the_newest_row_of_the_day_on_which_the_kept_time_begins_decides_for_that_day(spark, scratch):
    times = {1: "2024-12-01 05:00:00", 2: "2024-12-01 08:00:00", 3: "2024-12-01 20:00:00", 4: "2024-12-03 01:00:00",
             5: "2024-12-03 12:00:00", 6: "2024-11-30 01:00:00", 7: "2024-11-30 02:00:00"}
    rows = [(i, "v", "1", "0", "0", 0.0, "k", t) for i, t in times.items()]
    assert {r.seq for r in thin_history(log_rows(spark, rows), f"{scratch}/a", keep_days=2).collect()} == {3, 4, 5, 7}
    assert {r.id for r in spark.read.parquet(f"{scratch}/a/archive").collect()} == {1, 2, 6}
