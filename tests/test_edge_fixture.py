"""Hand-worked cases on a twelve-row log built here (made-up videos a-f and null ids).

The rows cover a padded mixed-case keyword, a zero-view row with likes, junk and null
counters, an unparseable time, two null ids and one time in the ISO shape with offset.
"""

from __future__ import annotations

import pytest

from conftest import log_rows
from vidpulse.operators import latest as L
from vidpulse.operators import quality as Q
from vidpulse.operators import trends as TR
from vidpulse.operators.clean import clean_observations
from vidpulse.sources.tables import rename_log

D = "2025-01-01 "
EDGE = [
    (1, "a", "100", "10", "0", 10.0, " Spark ", D + "10:00:00"),
    (2, "b", "0", "5", "0", 0.0, "spark", D + "10:00:00"),
    (3, "c", "200", "4", "2", 3.0, "flink", D + "10:00:30"),
    (4, "a", "150", "12", "0", 8.0, "SPARK", D + "11:00:00"),
    (5, "b", "50", "5", "0", 10.0, "spark", D + "11:00:00"),
    (6, "c", "400", "20", "4", 6.0, "flink", D + "11:00:30"),
    (7, "d", "n/a", "-1", None, None, None, D + "11:00:00"),
    (8, "e", "10", "1", "0", 10.0, "beam", "not a date"),
    (9, "e", "20", "1", "0", 5.0, "beam", D + "09:00:00"),
    (10, None, "7", "0", "0", 0.0, "beam", D + "09:00:00"),
    (11, None, "9", "0", "0", 0.0, "beam", D + "09:00:00"),
    (12, "f", "30", "3", "0", 10.0, "beam", "2025-01-01T09:30:00.000001+00:00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return rename_log(log_rows(spark, EDGE))


@pytest.mark.parametrize("compat,expected", [(False, (12, 2, 10, 1, 1)), (True, (12, 2, 10, 2, 1))])
def test_validation_summary(raw, compat, expected):
    row = Q.validation_summary(clean_observations(raw, compat)).collect()
    assert len(row) == 1
    assert tuple(row[0]) == expected


@pytest.mark.parametrize("compat,expected", [(False, [4, 5, 6, 7, 9, 11, 12]),
                                             (True, [4, 5, 6, 7, 8, 11, 12])])
def test_latest_per_video_keeps_newest(raw, compat, expected):
    kept = L.latest_per_video(clean_observations(raw, compat), compat)
    assert sorted(r.seq for r in kept.collect()) == expected


def test_latest_per_video_is_idempotent(raw):
    once = L.latest_per_video(clean_observations(raw))
    twice = L.latest_per_video(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def _triples(df):
    return {r.video_id: (r.views_pct, r.likes_pct, r.er_pct) for r in df.collect()}


def test_trend_per_video_default(raw):
    got = _triples(TR.trend_per_video(clean_observations(raw)))
    assert got == {
        "a": (50.0, 20.0, -20.0),
        "b": (0.0, 0.0, 0.0),
        "c": (100.0, 400.0, 100.0),
        "d": (0.0, 0.0, 0.0),
        "e": (100.0, 0.0, -50.0),
        "f": (0.0, 0.0, 0.0),
    }


def test_trend_per_video_compat_treats_bad_time_as_newest(raw):
    got = _triples(TR.trend_per_video(clean_observations(raw, True), compat=True))
    # Rates read 0.0 in this mode, so only the counter changes move.
    assert got["e"] == (-50.0, 0.0, 0.0)
    assert got["a"] == (50.0, 20.0, 0.0)
    assert None not in got


def test_trend_per_video_sorted_by_rate_change(raw):
    rows = TR.trend_per_video(clean_observations(raw)).collect()
    keys = [(-r.er_pct, r.video_id) for r in rows]
    assert keys == sorted(keys)


def test_trend_per_keyword_default(raw):
    rows = {r.keyword: r for r in TR.trend_per_keyword(clean_observations(raw)).collect()}
    assert set(rows) == {"spark", "flink", None}
    s = rows["spark"]
    assert (s.views_now, s.likes_now, s.er_now, s.n_now) == (100.0, 8.5, 9.0, 2)
    assert (s.views_prev, s.likes_prev, s.er_prev, s.n_prev) == (50.0, 7.5, 5.0, 2)
    assert (s.views_pct, s.likes_pct, s.er_pct) == (100.0, 13.33, 80.0)
    assert (rows["flink"].views_pct, rows["flink"].likes_pct, rows["flink"].er_pct) == (100.0, 400.0, 100.0)
    n = rows[None]
    assert n.views_prev is None and n.n_prev is None
    assert (n.views_pct, n.likes_pct, n.er_pct) == (0.0, 0.0, 0.0)


def test_trend_per_keyword_compat(raw):
    rows = {r.keyword: r for r in
            TR.trend_per_keyword(clean_observations(raw, True), compat=True).collect()}
    assert set(rows) == {"spark", "none"}
    assert (rows["spark"].views_pct, rows["spark"].likes_pct) == (100.0, 13.33)


def test_trends_empty_without_valid_times(spark):
    bad = rename_log(log_rows(spark, [(1, "a", "1", "1", "0", 1.0, "k", "not a date"),
                                      (2, "a", "2", "1", "0", 1.0, "k", None)]))
    clean = clean_observations(bad)
    video = TR.trend_per_video(clean)
    assert video.collect() == []
    assert video.columns == TR.TREND_PER_VIDEO_COLUMNS
    assert TR.trend_per_keyword(clean).collect() == []


def test_single_snapshot_gives_empty_keyword_trend(spark):
    one = rename_log(log_rows(spark, [(1, "a", "1", "1", "0", 1.0, "k", D + "10:00:00"),
                                      (2, "b", "2", "1", "0", 1.0, "k", D + "10:00:10")]))
    assert TR.latest_snapshots(clean_observations(one)).collect() == []
    assert TR.trend_per_keyword(clean_observations(one)).collect() == []


def test_previous_per_video(raw):
    prev = {r.video_id: r.seq for r in L.previous_per_video(clean_observations(raw)).collect()}
    assert prev == {"a": 1, "b": 2, "c": 3, "e": 8}


def test_trend_from_newest_two_equals_trend(raw):
    clean = clean_observations(raw)
    top2 = L.newest_two(clean)
    assert sorted(TR.trend_from_newest_two(top2).collect()) == sorted(TR.trend_per_video(clean).collect())
    latest = top2.where("_rn = 1").drop("_rn")
    assert sorted(latest.collect(), key=repr) == sorted(L.latest_per_video(clean).collect(), key=repr)


def test_run_analytics_counts(spark, raw, scratch):
    from vidpulse.plans.analytics import run_analytics

    rows = {r.report: r.rows for r in run_analytics(raw, scratch).collect()}
    assert rows == {"dataset_clean": 7, "trend_per_video": 6, "trend_per_keyword": 3}
    empty = raw.where("seq < 0")
    assert run_analytics(empty, scratch).collect() == []


def test_compare_snapshots_matches_keyword_trend(raw):
    clean = clean_observations(raw)
    stats = TR.keyword_stats(clean)
    pair = TR.latest_snapshots(clean).collect()[0]
    now = stats.where(stats.snapshot == pair.snap_now)
    prev = stats.where(stats.snapshot == pair.snap_prev)
    got = {r.keyword: (r.views_pct, r.likes_pct, r.er_pct, r.n_prev) for r in TR.compare_snapshots(now, prev).collect()}
    want = {r.keyword: (r.views_pct, r.likes_pct, r.er_pct, r.n_prev) for r in TR.trend_per_keyword(clean).collect()}
    assert got == want


def test_positional_deltas_pair_by_video(raw):
    from vidpulse.operators import recent as R

    clean = clean_observations(raw)
    assert sorted(R.positional_deltas(clean, n=2, pair_by="video").collect()) == \
        sorted(R.video_pair_deltas(clean, n=2).collect())


@pytest.mark.parametrize("compat,expected", [(False, {1: "previous", 2: "previous", 3: "previous",
                                                     4: "current", 5: "current", 6: "current",
                                                     7: "current"}),
                                            (True, {1: "previous", 2: "previous", 4: "current",
                                                    5: "current", 7: "current"})])
def test_snapshot_rows(raw, compat, expected):
    rows = TR.snapshot_rows(clean_observations(raw), compat=compat).collect()
    assert {r.seq: r.tag for r in rows} == expected
