"""Collected rows carry the right UTC times in any session, and bodies with trailing text give none."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vidpulse.functions.bodies import parse_body
from vidpulse.functions.text import utc_date
from vidpulse.sources.api import SEARCH_BODY, collect_observations, stamp_collection


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stamps_are_utc_where_local_hours_repeat_or_are_missing(spark, zone):
    moments = ["2025-11-02T05:30:00", "2025-11-02T06:30:00", "2025-03-09T02:30:00.250000", "2025-03-09T07:30:00", "2025-08-01T23:59:59"]
    hit = {"items": [{"id": {"videoId": "v"}, "snippet": {"title": "t"}}]}
    details = {"items": [{"id": "v", "snippet": {"title": "t", "channelTitle": " c "}, "statistics": {"viewCount": "200", "likeCount": "3"}}]}
    rows = [(i, " K ", "" if i else "it", dt.datetime.fromisoformat(m + "+00:00"), json.dumps(hit), json.dumps(details))
            for i, m in enumerate(moments)]
    landed = spark.createDataFrame(rows, "request_id long, keyword string, region string, fetched_at timestamp, "
                                         "search_json string, details_json string")
    iso = {r.seq: tuple(r)[1:] for r in stamp_collection(landed).collect()}
    assert iso == {1000 * i: ("v", " K ", "US" if i else iso[0][2], m + "+00:00") for i, m in enumerate(moments)}
    assert iso[0][2].upper() == "IT"
    seconds = collect_observations(landed, "seconds", 2).collect()
    assert {r.seq: r.collected_raw for r in seconds} == {1000 * i: m[:19].replace("T", " ") for i, m in enumerate(moments)}
    assert {(r.channel, r.views, r.likes, r.comments, r.engagement_rate) for r in seconds} == {("c", 200, 3, 0, 1.5)}
    days = landed.select("request_id", utc_date("fetched_at").alias("day")).collect()
    assert all(str(r.day) == moments[r.request_id][:10] for r in days)


def test_bodies_followed_by_brackets_are_malformed(spark):
    body = '{"items": []}'
    texts = [body, body + " \n", body + "],[", body + "]", "[" + body + "]", body + " x", body[:-1], "5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in df.where(parse_body(F.col("t"), SEARCH_BODY).isNotNull()).collect()} == {0, 1}
