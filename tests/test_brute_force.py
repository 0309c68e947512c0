"""Queries without reference SQL, checked against plain-Python versions of their rules on the
stored tables (landed JSON bodies parsed with the json module) and against exact answers."""

from __future__ import annotations

import collections
import json
import os
import re

import pandas as pd
import pytest

from vidpulse.plans import jobs

SCALES = ["sf0.01", "odd"]

_WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _load(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def _count(text):
    if text is None:
        return 0
    t = str(text).strip(_WS)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return int(t)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return int(float(t))
    return 0


def _requests(tables):
    df = pd.read_parquet(os.path.join(tables, "api_responses.parquet"))
    return df.drop_duplicates("request_id")


def _hits(req):
    body, ok = _load(req.search_json)
    items = (body or {}).get("items") if ok and isinstance(body, dict) else None
    items = items or []
    out = []
    for pos, it in enumerate(items[:10]):
        vid = ((it or {}).get("id") or {}).get("videoId") if isinstance((it or {}).get("id"), dict) else None
        if vid is not None:
            out.append((pos, vid, it))
    return items, out


def _details(req):
    body, ok = _load(req.details_json)
    items = (body or {}).get("items") if ok and isinstance(body, dict) else None
    return items or [], ok


@pytest.mark.parametrize("scale", SCALES)
def test_collection_run_stats(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    want = {}
    for req in _requests(tables).itertuples():
        items, hits = _hits(req)
        details, _ = _details(req)
        detail_ids = [d.get("id") for d in details]
        hit_ids = [h[1] for h in hits]
        _, s_ok = _load(req.search_json)
        d_ok = req.details_json is None or _load(req.details_json)[1]
        status = "malformed" if (not s_ok or not d_ok) else ("empty" if not items else "ok")
        kept = sum(1 for d in detail_ids if d in hit_ids)
        lost = sum(1 for h in hit_ids if h not in detail_ids)
        want[req.request_id] = (status, len(items), len(hits), len(details), kept, lost)
    got = {r.request_id: tuple(r)[1:] for r in jobs.collection_run_stats(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_collect_observations(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    want = {}
    for req in _requests(tables).itertuples():
        _, hits = _hits(req)
        hit_ids = {h[1] for h in hits}
        details, _ = _details(req)
        for pos, d in enumerate(details):
            if d.get("id") not in hit_ids:
                continue
            sn, st = d.get("snippet") or {}, d.get("statistics") or {}
            v, lk, c = (_count(st.get(k)) for k in ("viewCount", "likeCount", "commentCount"))
            rate = round((lk + c) / v * 100, 3) if v > 0 else 0.0
            region = req.region if req.region not in (None, "") else "US"
            ts = pd.Timestamp(req.fetched_at).tz_convert("UTC")
            text = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "+00:00"
            want[req.request_id * 1000 + pos] = (
                d.get("id"), sn.get("title") or "", (sn.get("channelTitle") or "").strip(_WS),
                sn.get("publishedAt") or "", v, lk, c, rate, region, req.keyword, text)
    got = {r.seq: tuple(r)[1:] for r in jobs.collect_observations(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_parse_feed_and_errors(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    feeds = pd.read_parquet(os.path.join(tables, "feed_responses.parquet"))
    records, errors = {}, {}
    for f in feeds.itertuples():
        body, ok = _load(f.body)
        if not ok:
            errors[f.response_id] = ("malformed", None)
            continue
        if body.get("status") != "ok":
            errors[f.response_id] = ("error", body.get("message"))
            continue
        for pos, r in enumerate(body.get("data") or []):
            def num(x):
                if x is None:
                    return None
                t = str(x).strip(_WS)
                if re.fullmatch(r"[+-]?[0-9]+", t):
                    return int(t)
                if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
                    return int(float(t))
                return None
            rate = r.get("engagement_rate")
            records[(f.response_id, pos)] = (r.get("video_id"), r.get("titolo"), r.get("canale"),
                                             num(r.get("views")), num(r.get("likes")), num(r.get("comments")),
                                             None if rate is None else float(rate))
    got = {(r.response_id, r.position): (r.video_id, r.title, r.channel, r.views, r.likes, r.comments,
                                         r.engagement_rate)
           for r in jobs.parse_feed(spark, tables).collect()}
    assert got == records
    got_err = {r.response_id: (r.kind, r.message) for r in jobs.feed_errors(spark, tables).collect()}
    assert got_err == errors


@pytest.mark.parametrize("scale", SCALES)
def test_dashboard_browse_ranks(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = jobs.dashboard_browse(spark, tables).collect()
    recs = jobs.parse_feed(spark, tables).collect()
    assert len(rows) == len(recs)
    order = sorted(recs, key=lambda r: (r.views is None, -(r.views or 0), r.response_id, r.position))
    assert [(r.response_id, r.position) for r in sorted(rows, key=lambda r: r.rank)] == \
        [(r.response_id, r.position) for r in order]
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_queries_meet_their_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {r.keyword: r.videos for r in jobs.keyword_video_reach(spark, tables).collect()}
    est = {r.keyword: r.videos_est for r in jobs.approx_keyword_reach(spark, tables).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (5 if n < 100 else 0.05 * n)

    clean = jobs.clean_observations(spark, tables).select("keyword", "engagement_rate").collect()
    by_kw = collections.defaultdict(list)
    for r in clean:
        by_kw[r.keyword].append(r.engagement_rate)
    for r in jobs.approx_engagement_quantiles(spark, tables).collect():
        values = sorted(by_kw[r.keyword])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

    log = pd.read_parquet(os.path.join(tables, "video_log.parquet"))
    counts = log["canale"].dropna().value_counts()
    top = {r.channel: r.observations_est for r in jobs.approx_top_channels(spark, tables).collect()}
    assert len(top) <= 20
    for ch, n in counts.items():
        if n > 0.05 * len(log):
            assert ch in top
    for ch, n in top.items():
        assert abs(n - counts[ch]) <= 0.001 * counts[ch]
