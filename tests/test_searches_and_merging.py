"""Search rankings, milestones, merged histories and ad spending against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from conftest import log_rows
from vidpulse.functions.text import parse_time
from vidpulse.operators.insights import search_rank_changes
from vidpulse.plans import jobs, streams
from vidpulse.schema import API_SCHEMA
from vidpulse.sources.api import parse_search_hits
from vidpulse.sources.tables import read_api_responses, read_state
from vidpulse.streaming import log as SL
from vidpulse.streaming.runner import run_until_caught_up


@pytest.fixture(params=["sf0.001", "odd"])
def tables(data_root, request):
    return os.path.join(data_root, request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_rank_changes(responses):
    places = collections.defaultdict(dict)
    for r in parse_search_hits(responses).collect():
        old = places[r.request_id].get(r.video_id, 99)
        places[r.request_id][r.video_id] = min(old, r.position + 1)
    searches = collections.defaultdict(set)
    for r in responses.collect():
        if r.request_id in places:
            key = (r.keyword and r.keyword.strip().lower(), (r.region or "").strip().upper() or "US")
            searches[key].add((r.fetched_at, r.request_id))
    out = []
    for key, requests in searches.items():
        before, last = {}, None
        for _, request in sorted(requests):
            now = places[request]
            out += [(request, v, *key, last, now.get(v), before.get(v)) for v in now.keys() | before.keys()]
            before, last = now, request
    return sorted(out, key=repr)


def test_rank_changes_equal_a_plain_version(spark, tables):
    responses = read_api_responses(spark, os.path.join(tables, "api_responses.parquet"))
    assert _rows(search_rank_changes(responses)) == plain_rank_changes(responses)


def test_rank_changes_by_hand(spark):
    def landed(request, day, keyword, region, *videos):
        items = [{"id": {"videoId": v} if v else {"channelId": "c"}} for v in videos]
        return (request, keyword, region, dt.datetime(2025, 8, day, tzinfo=dt.timezone.utc), json.dumps({"items": items}), None)

    rows = [landed(1, 1, "Cats ", None, "a", None, "b", "a"), landed(2, 1, "cats", "us", "b"), landed(3, 2, "cats", " ", None),
            landed(4, 5, "cats", "US", "c", "b"), landed(5, 3, "cats", "IT", "a"), landed(4, 5, "cats", "US", "c", "b")]
    got = _rows(search_rank_changes(spark.createDataFrame(rows, API_SCHEMA)).drop("keyword", "region"))
    assert got == sorted([(1, "a", None, 1, None), (1, "b", None, 3, None), (2, "a", 1, None, 1), (2, "b", 1, 1, 3),
                          (4, "b", 2, 2, 1), (4, "c", 2, 1, None), (5, "a", None, 1, None)], key=repr)
    assert search_rank_changes(spark.createDataFrame([], API_SCHEMA)).collect() == []


def test_milestones_keep_the_first_stored_row(spark, tables):
    first = {}
    for r in jobs.clean_observations(spark, tables).select("video_id", "seq", "collected_at", "views").collect():
        for power in range(3, 19):
            key = (r.video_id, 10 ** power)
            if r.video_id is not None and r.views >= 10 ** power and (key not in first or r.seq < first[key][0]):
                first[key] = (r.seq, r.collected_at, r.views)
    got = streams.stream_view_milestones(spark, tables)
    assert _rows(got) == sorted(((*k, *v) for k, v in first.items()), key=repr)


def test_milestones_ignore_the_order_of_files_and_restarts(spark, scratch):
    landing, table, progress = (os.path.join(scratch, n) for n in ("landing", "table", "progress"))
    for rows in ([(5, "a", "1000", "0", "0", 0.0, "k", "2025-08-01 00:00:00"), (6, "a", "20000", "0", "0", 0.0, "k", "x")],
                 [(2, "a", "1e4", "0", "0", 0.0, "k", "x"), (3, None, "5000", "0", "0", 0.0, "k", "x"), (4, "b", "999", "0", "0", 0.0, "k", "x")]):
        log_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = SL.read_log_stream(spark, landing)
        run_until_caught_up(lambda: SL.start_view_milestones(stream, table, progress))
    assert _rows(SL.read_view_milestones(spark, table)) == [("a", 1000, 2, None, 10000), ("a", 10000, 2, None, 10000)]


def test_merged_history_accounts_for_every_source_row(spark, tables, capsys):
    sources = {
        "log": jobs.clean_observations(spark, tables),
        "responses": jobs.collect_observations(spark, tables).withColumn("collected_at", parse_time("collected_raw")),
        "feed": jobs.parse_feed(spark, tables).withColumn("collected_at", parse_time("collected_raw")),
        "state": read_state(spark, os.path.join(tables, "video_state.parquet")).withColumn("collected_at", parse_time("estrazione")),
    }
    want, unusable = {}, collections.Counter()
    for name, df in sources.items():
        for video, time, *counters in df.select("video_id", "collected_at", "views", "likes", "comments").collect():
            if video is None or time is None:
                unusable[name] += 1
                continue
            counters = [c or 0 for c in counters]
            best, names, n = want.get((video, time), (counters, set(), 0))
            want[video, time] = ([max(p) for p in zip(best, counters)], names | {name}, n + 1)
    got = jobs.merge_history(spark, tables)
    assert _rows(got) == sorted(((*k, *c, sorted(names), n) for k, (c, names, n) in want.items()), key=repr)
    shown = [line for line in capsys.readouterr().out.splitlines() if line.startswith("unusable")]
    assert shown == [f"unusable rows of {name}: {n}" for name, n in sorted(unusable.items())]
