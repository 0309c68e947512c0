"""Landed responses, feed bodies and ads: JSON shapes including malformed ones.

All bodies below are made up for the tests; the ids look like video ids but are not real.
"""

from __future__ import annotations

import datetime as dt
import json

from vidpulse.schema import ADS_SCHEMA, API_SCHEMA, FEED_SCHEMA
from vidpulse.sources import api as A
from vidpulse.sources import feed as FD
from vidpulse.sources.ads import ADS_COLUMNS, conform_ads

T0 = dt.datetime(2025, 8, 1, 19, 9, 54, 617230, tzinfo=dt.timezone.utc)


def _search(items):
    return json.dumps({"kind": "api#searchListResponse", "items": items})


def _video_hit(vid, title="t"):
    return {"id": {"kind": "api#video", "videoId": vid},
            "snippet": {"title": title, "channelTitle": " ch ", "publishedAt": "2025-01-01T00:00:00Z"}}


def _channel_hit(cid):
    return {"id": {"kind": "api#channel", "channelId": cid}, "snippet": {"title": "c"}}


def _detail(vid, views="10", likes="2", comments="1", stats=True):
    item = {"kind": "api#video", "id": vid,
            "snippet": {"title": f"title {vid}", "channelTitle": "  chan\t", "publishedAt": "2025-01-02T00:00:00Z"}}
    if stats:
        s = {"viewCount": views, "commentCount": comments, "favoriteCount": "0"}
        if likes is not None:
            s["likeCount"] = likes
        item["statistics"] = s
    return item


def _details(items):
    return json.dumps({"kind": "api#videoListResponse", "items": items})


def responses(spark):
    hits15 = [_video_hit(f"v{i:02d}") for i in range(15)]
    rows = [
        # 1: channel item keeps its place; v3 has no details; details out of order.
        (1, "Spark ", "", T0, _search([_video_hit("v1"), _channel_hit("c1"), _video_hit("v2"), _video_hit("v3")]),
         _details([_detail("v2"), _detail("v1", likes=None), _detail("zz")])),
        (1, "Spark ", "", T0, _search([_video_hit("v1"), _channel_hit("c1"), _video_hit("v2"), _video_hit("v3")]),
         _details([_detail("v2"), _detail("v1", likes=None), _detail("zz")])),
        # 2: fifteen items, only the first ten count.
        (2, "k", None, T0, _search(hits15), _details([_detail(f"v{i:02d}", stats=False) for i in range(15)])),
        # 3: empty search, no details.
        (3, "k", "IT", T0, _search([]), None),
        # 4: {} body.
        (4, "k", "IT", T0, "{}", None),
        # 5: truncated search body.
        (5, "k", "IT", T0, _search([_video_hit("v9")])[:-10], _details([_detail("v9")])),
        # 6: valid search, truncated details.
        (6, "k", "GB", T0, _search([_video_hit("v8")]), _details([_detail("v8")])[:-3]),
        # 7: the same video twice in one search.
        (7, "k", "us", T0, _search([_video_hit("v7"), _video_hit("v7")]), _details([_detail("v7", views="1.2e3")])),
    ]
    return spark.createDataFrame(rows, API_SCHEMA)


def test_parse_search_hits(spark):
    hits = A.parse_search_hits(responses(spark)).collect()
    by_req = {}
    for h in hits:
        by_req.setdefault(h.request_id, []).append((h.position, h.video_id))
    assert by_req[1] == [(0, "v1"), (2, "v2"), (3, "v3")]
    assert [p for p, _ in by_req[2]] == list(range(10))
    assert by_req[7] == [(0, "v7"), (1, "v7")]
    assert 3 not in by_req and 4 not in by_req and 5 not in by_req


def test_parse_video_details(spark):
    rows = {(r.request_id, r.video_id): r for r in A.parse_video_details(responses(spark)).collect()}
    assert rows[(1, "v1")].likes == 0 and rows[(1, "v1")].views == 10
    assert rows[(1, "v1")].channel == "chan"
    assert all(rows[(2, f"v{i:02d}")].views == 0 for i in range(15))
    assert rows[(7, "v7")].views == 1200
    assert (6, "v8") not in rows
    assert len([k for k in rows if k[0] == 1]) == 3


def test_enrich_and_collect(spark):
    enriched = A.enrich_hits(responses(spark)).collect()
    keys = sorted((r.request_id, r.position, r.video_id) for r in enriched)
    assert keys == [(1, 0, "v2"), (1, 1, "v1")] + [(2, i, f"v{i:02d}") for i in range(10)] + [(7, 0, "v7")]
    rows = {r.seq: r for r in A.collect_observations(responses(spark)).collect()}
    r = rows[1001]
    assert (r.video_id, r.region, r.keyword, r.collected_raw) == ("v1", "US", "Spark ", "2025-08-01T19:09:54.617230+00:00")
    assert rows[1000].engagement_rate == 30.0
    assert rows[7000].region == "us"
    seconds = A.collect_observations(responses(spark), style="seconds", digits=2).collect()
    assert {x.collected_raw for x in seconds} == {"2025-08-01 19:09:54"}


def test_collection_run_stats(spark):
    s = {r.request_id: r for r in A.collection_run_stats(responses(spark)).collect()}
    assert (s[1].status, s[1].items, s[1].video_hits, s[1].details, s[1].kept, s[1].lost) == ("ok", 4, 3, 3, 2, 1)
    assert (s[2].items, s[2].video_hits, s[2].details, s[2].kept) == (15, 10, 15, 10)
    assert s[3].status == "empty" and s[4].status == "empty"
    assert s[5].status == "malformed" and s[5].items == 0
    assert (s[6].status, s[6].video_hits, s[6].details, s[6].lost) == ("malformed", 1, 0, 1)
    assert len(s) == 7


def test_region_default_audit(spark):
    rows = {r.region_raw: (r.resolved, r.requests) for r in A.region_default_audit(responses(spark)).collect()}
    assert rows == {"": ("US", 1), None: ("US", 1), "IT": ("IT", 3), "GB": ("GB", 1), "us": ("us", 1)}


def _feeds(spark):
    rec = {"video_id": "v1", "titolo": "T", "canale": "C", "data_pubblicazione": "2025-01-01T00:00:00Z",
           "views": 10, "likes": 2, "comments": 1, "region": "US", "keyword": "k",
           "estrazione": "2025-08-01T00:00:00+00:00", "engagement_rate": 30.0}
    odd = dict(rec, views="12", likes=None)
    odd.pop("canale")
    bodies = [
        json.dumps({"status": "ok", "message": None, "data": [rec, odd]}),
        json.dumps({"status": "error", "message": "quota exceeded", "data": []}),
        json.dumps({"status": "ok", "message": None, "data": []}),
        json.dumps({"status": "ok", "message": None, "data": [rec]})[:-5],
        json.dumps({"status": "OK", "data": [rec]}),
    ]
    return spark.createDataFrame([(i + 1, T0, b) for i, b in enumerate(bodies)], FEED_SCHEMA)


def test_parse_feed(spark):
    rows = FD.parse_feed(_feeds(spark)).collect()
    assert [(r.response_id, r.position) for r in rows] == [(1, 0), (1, 1)]
    assert (rows[1].views, rows[1].likes, rows[1].channel) == (12, None, None)
    assert rows[0].engagement_rate == 30.0


def test_feed_errors(spark):
    rows = {r.response_id: (r.kind, r.message) for r in FD.feed_errors(_feeds(spark)).collect()}
    assert rows == {2: ("error", "quota exceeded"), 4: ("malformed", None), 5: ("error", None)}


def test_conform_ads(spark):
    raw = spark.createDataFrame(
        [(1, "t", None, "comp", " Facebook", "a, b", None, "d.example", "image", "US", None, 3, None, None, None, 1.5, None)],
        ADS_SCHEMA)
    out = conform_ads(raw)
    assert out.columns == ADS_COLUMNS
    r = out.collect()[0]
    assert (r.likes, r.comments, r.shares, r.views) == (0, 3, 0, 0)
    assert (r.performance, r.ctr, r.cpc) == (0.0, 1.5, 0.0)
    assert r.text is None and r.platform == " Facebook"
