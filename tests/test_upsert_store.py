"""Upserts, versioned tables, the partitioned log and CSV reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from vidpulse.operators.upsert import upsert_counts, upsert_videos
from vidpulse.plans.analytics import write_reports
from vidpulse.schema import BATCH_SCHEMA, STATE_SCHEMA
from vidpulse.sources import store as ST


def _state(spark, rows):
    return spark.createDataFrame(
        [(vid, t, "c", "p", v, 1, 0, "US", "k", ts, 1.0) for vid, t, v, ts in rows], STATE_SCHEMA)


def _batch(spark, rows):
    return spark.createDataFrame(
        [(arr, vid, t, "c", "p", v, 1, 0, "US", "k", ts, 1.0) for arr, vid, t, v, ts in rows], BATCH_SCHEMA)


def test_upsert_last_arrival_wins(spark):
    current = _state(spark, [("a", "old a", 1, "2025-01-02T00:00:00+00:00"), ("x", "keep", 5, "t")])
    batch = _batch(spark, [(1, "a", "new a", 2, "2025-01-01T00:00:00+00:00"), (2, "b", "b1", 3, "t"),
                           (3, "b", "b2", 4, "t"), (4, None, "n", 9, "t")])
    out = sorted(upsert_videos(current, batch).collect(), key=lambda r: (r.video_id is None, r.video_id))
    assert [(r.video_id, r.titolo) for r in out] == [("a", "new a"), ("b", "b2"), ("x", "keep"), (None, "n")]
    again = upsert_videos(upsert_videos(current, batch), batch)
    assert sorted(r for r in again.collect() if r.video_id) == sorted(r for r in out if r.video_id)
    counts = upsert_counts(current, batch).collect()[0]
    assert (counts.added, counts.updated, counts.ignored) == (2, 2, 0)
    old = upsert_counts(current, batch, compat=True).collect()[0]
    assert (old.added, old.updated, old.ignored) == (4, 0, 0)


def test_upsert_counts_with_rejected(spark):
    current = _state(spark, [("a", "t", 1, "t")])
    batch = _batch(spark, [(1, "a", "t", 2, "t"), (2, "b", "t", -1, "t"), (3, "b", "t", 3, "t"), (4, None, "t", 1, "t")])
    c = upsert_counts(current, batch, rejected=F.col("views") < 0).collect()[0]
    assert (c.added, c.updated, c.ignored) == (2, 1, 1)
    assert c.added + c.updated + c.ignored == 4


def test_versions_stay_readable(spark, scratch):
    table = os.path.join(scratch, "t")
    assert ST.latest_version(spark, table) is None
    ST.write_version(spark.range(3), table, 0)
    ST.write_version(spark.range(5), table, 1)
    ST.write_version(spark.range(5), table, 1)
    assert ST.latest_version(spark, table) == 1
    assert ST.read_version(spark, table).count() == 5
    assert ST.read_version(spark, table, 0).count() == 3
    assert ST.latest_version(spark, table, at_most=0) == 0


def _obs(spark, rows):
    return spark.createDataFrame(
        [(seq, f"v{seq}", "t", "c", "p", v, 1, 0, 1.0, "US", "k", ts) for seq, v, ts in rows],
        "seq long, video_id string, title string, channel string, published_raw string, "
        "views long, likes long, comments long, engagement_rate double, region string, "
        "keyword string, collected_raw string")


def test_append_is_idempotent_per_batch(spark, scratch):
    log = os.path.join(scratch, "log")
    seed = _obs(spark, [(5, 1, "2025-01-01 10:00:00"), (9, 2, "not a date")])
    ST.append_observations(seed, log, 0, keep_seq=True)
    batch = _obs(spark, [(3000, 7, "2025-01-02T10:00:00+00:00"), (1000, 8, "2025-01-02 11:00:00"),
                         (1000, 8, "2025-01-02 11:00:00")])
    ST.append_observations(batch, log, 1)
    ST.append_observations(batch, log, 1)
    rows = sorted(ST.read_log_table(spark, log).collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == [5, 9, 10, 11, 12]
    assert [r.views for r in rows] == ["1", "2", "8", "8", "7"]
    assert rows[1].collected_date is None
    assert rows[4].collected_date == dt.date(2025, 1, 2)


def test_reports_round_trip(spark, scratch):
    # Made-up titles with the characters CSV must protect.
    df = spark.createDataFrame(
        [(1, 'He said "hi", then left', " padded ", None, 1.4975998e7),
         (2, "line\nbreak 😀 &amp;", "", "x", 0.1)],
        "id long, title string, channel string, keyword string, v double")
    empty = spark.createDataFrame([], "keyword string, n long")
    out = write_reports(df, df, empty, scratch, dt.datetime(2025, 1, 2, 3, 4, 5)).collect()
    by = {r.report: r for r in out}
    assert by["dataset_clean"].header == "id,title,channel,keyword,v"
    assert by["dataset_clean"].rows == 2 and by["trend_per_keyword"].rows == 0
    assert by["trend_per_keyword"].header == "keyword,n"
    folder = os.path.join(scratch, "analytics_20250102_030405", "dataset_clean")
    back = ST.read_csv_report(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_scan_reads_csv_and_json_exports_alike(spark, data_root, scratch):
    from vidpulse.sources.tables import (CSV_WRITE_OPTIONS, read_log, scan_observations,
                                         table_path)

    src = table_path(os.path.join(data_root, "odd"), "video_log")
    stored = read_log(spark, src)
    as_text = stored.select([F.col(c).cast("string") for c in stored.columns])
    as_text.write.options(**CSV_WRITE_OPTIONS).csv(os.path.join(scratch, "csv"))
    as_text.write.json(os.path.join(scratch, "json"))
    want = sorted(scan_observations(spark, src).collect(), key=repr)
    for fmt in ("csv", "json"):
        got = sorted(scan_observations(spark, os.path.join(scratch, fmt), fmt).collect(), key=repr)
        assert [repr(r) for r in got] == [repr(r) for r in want], fmt


def test_attached_log_is_read_not_copied(spark, data_root, scratch):
    from vidpulse.sources.tables import read_log, table_path

    stored = table_path(os.path.join(data_root, "sf0.001"), "video_log")
    log = os.path.join(scratch, "log")
    ST.attach_stored_log(spark, log, stored)
    batch = _obs(spark, [(2000, 7, "2025-01-02T10:00:00+00:00"), (1000, 8, "2025-01-02 11:00:00")])
    ST.append_observations(batch, log, 1)
    ST.append_observations(batch, log, 1)
    rows = ST.read_log_table(spark, log)
    n_stored = read_log(spark, stored).count()
    top = read_log(spark, stored).agg(F.max("id")).first()[0]
    assert rows.count() == n_stored + 2
    new = sorted((r.seq, r.views) for r in rows.where(F.col("seq") > top).collect())
    assert new == [(top + 1, "8"), (top + 2, "7")]
    assert not os.path.exists(os.path.join(log, "versions"))


def test_a_retried_batch_replaces_days_it_no_longer_has(spark, scratch):
    log = os.path.join(scratch, "log")
    ST.append_observations(_obs(spark, [(1, 1, "2025-01-01 10:00:00"), (2, 2, "2025-01-02 10:00:00")]), log, 1)
    ST.append_observations(_obs(spark, [(1, 3, "2025-01-03 10:00:00")]), log, 1)
    ST.append_observations(_obs(spark, [(1, 4, "2025-01-01 10:00:00")]), log, 2)
    assert sorted((r.seq, r.views) for r in ST.read_log_table(spark, log).collect()) == [(1, "3"), (2, "4")]


def test_half_a_write_is_not_read(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "t")
    rows = spark.range(4)
    assert ST.read_batches(spark, table, rows.schema).collect() == []
    ST.write_batch(rows, table, 1)
    with monkeypatch.context() as m:  # the run ends after the rows and before the commit
        m.setattr(ST, "_commit", lambda *a: None)
        ST.write_batch(spark.range(9), table, 1)
        ST.write_batch(spark.range(9), table, 2)
    assert ST.read_batches(spark, table, rows.schema).count() == 4


def test_changes_are_read_from_the_newest_complete_version_on(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.range(1)
    same = lambda df: df
    read = lambda **at: sorted(r.id for r in ST.read_merged(spark, table, same, rows.schema, **at).collect())
    assert ST.read_merged(spark, table, same, rows.schema) is None
    for version in (1, 2):
        ST.write_change(spark.range(version, version + 1), table, version)
    assert read() == [1, 2]
    ST.write_version(spark.range(10, 12), table, 3)
    ST.write_change(spark.range(4, 5), table, 4)
    ST.write_change(spark.range(5, 6), table, 4)
    assert read() == [5, 10, 11] and read(at_most=3) == [10, 11] and read(at_most=2) == [1, 2]


def test_a_new_state_table_holds_no_copy_of_the_old_state(spark, scratch):
    from vidpulse.plans.analytics import upsert_and_write

    state = _state(spark, [("a", "old", 1, "t"), ("x", "keep", 5, "t")])
    for title in ("new", "newer"):
        out = upsert_and_write(state, _batch(spark, [(1, "a", title, 2, "t")]), scratch)
        assert sorted((r.video_id, r.titolo) for r in out.collect()) == [("a", title), ("x", "keep")]
    assert sorted(os.listdir(os.path.join(scratch, "versions"))) == ["version-0", "version-1"]
