"""Streams end in the same state as the batch operators, also after stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from conftest import log_rows
from vidpulse.operators import latest as L
from vidpulse.operators import trends as TR
from vidpulse.operators.clean import clean_observations
from vidpulse.operators.upsert import upsert_videos
from vidpulse.plans import jobs
from vidpulse.sources import api as A
from vidpulse.sources import feed as FD
from vidpulse.sources import store as ST
from vidpulse.sources.tables import read_batch, read_state, scan_observations, table_path
from vidpulse.streaming import collect as SC
from vidpulse.streaming import feed as SF
from vidpulse.streaming import log as SL
from vidpulse.streaming import state as SS
from vidpulse.streaming.runner import run_until_caught_up


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Cut one Parquet table into ``parts`` files in row order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _stage(paths, landing):
    """Move prepared files into the landing folder (a new file is new stream input)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(landing, os.path.basename(p)))


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_latest_and_trend_streams_equal_batch_after_restarts(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "sf0.001"), "video_log")
    paths = _split(src, os.path.join(scratch, "prep"), 4)
    landing = os.path.join(scratch, "landing")
    latest_dir, pairs_dir = os.path.join(scratch, "latest"), os.path.join(scratch, "pairs")
    for chunk in (paths[:1], paths[1:3], paths[3:]):
        _stage(chunk, landing)
        stream = SL.read_log_stream(spark, landing, max_files_per_trigger=1)
        run_until_caught_up(lambda: SL.start_latest_per_video(stream, latest_dir, os.path.join(scratch, "c1"),
                                                              compact_every=3))
        stream = SL.read_log_stream(spark, landing, max_files_per_trigger=1)
        run_until_caught_up(lambda: SL.start_trend_per_video(stream, pairs_dir, os.path.join(scratch, "c2"),
                                                             compact_every=3))
    clean = clean_observations(scan_observations(spark, src))
    expected = L.rebuild_state_from_log(clean)
    got = SL.read_latest_per_video(spark, latest_dir).select(*expected.columns)
    assert _norm(got.collect()) == _norm(expected.collect())
    assert _norm(SL.trend_from_pairs(spark, pairs_dir).collect()) == _norm(TR.trend_per_video(clean).collect())


def test_upsert_stream_equals_batch_and_survives_retry(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    paths = _split(table_path(base, "state_batch"), os.path.join(scratch, "prep"), 3)
    landing, state_dir, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    initial = read_state(spark, table_path(base, "video_state"))
    _stage(paths[:2], landing)
    stream = SS.read_batch_stream(spark, landing, max_files_per_trigger=1)
    run_until_caught_up(lambda: SS.start_upsert_state(initial, stream, state_dir, ckpt, compact_every=2))
    # A batch retried after a failure rewrites its own version from the same input.
    latest = ST.latest_version(spark, state_dir)
    before = _norm(SS.read_state(spark, state_dir).collect())
    last_file = read_batch(spark, os.path.join(landing, os.path.basename(paths[1])))
    ST.write_change(SS.reduce_state(SS.incoming(last_file)), state_dir, latest)
    assert _norm(SS.read_state(spark, state_dir).collect()) == before
    _stage(paths[2:], landing)
    stream = SS.read_batch_stream(spark, landing, max_files_per_trigger=1)
    run_until_caught_up(lambda: SS.start_upsert_state(initial, stream, state_dir, ckpt, compact_every=2))
    expected = upsert_videos(initial, read_batch(spark, table_path(base, "state_batch")))
    assert _norm(SS.read_state(spark, state_dir).collect()) == _norm(expected.collect())


def test_collect_incremental_restart_and_replay(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    src = table_path(base, "api_responses")
    paths = _split(src, os.path.join(scratch, "prep"), 3)
    landing, log_dir, state_dir, ckpt = (os.path.join(scratch, n) for n in ("landing", "log", "state", "ckpt"))
    for chunk in (paths[:2], paths[2:]):
        _stage(chunk, landing)
        stream = SC.read_landing_stream(spark, landing, max_files_per_trigger=1)
        run_until_caught_up(lambda: SC.start_collect_incremental(stream, log_dir, state_dir, ckpt,
                                                                 compact_every=2))
    with open(os.path.join(ckpt, "offsets", "0")) as started:
        assert "RocksDBStateStoreProvider" in started.read()
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")
    # A request landing again later is not processed twice.
    replay = os.path.join(scratch, "replay.parquet")
    pq.write_table(pq.read_table(src).slice(0, 5), replay)
    _stage([replay], landing)
    stream = SC.read_landing_stream(spark, landing)
    run_until_caught_up(lambda: SC.start_collect_incremental(stream, log_dir, state_dir, ckpt))
    from vidpulse.sources.tables import read_api_responses

    collected = A.collect_observations(read_api_responses(spark, src))
    log = ST.read_log_table(spark, log_dir).select("seq").collect()
    assert sorted(r.seq for r in log) == sorted(r.seq for r in collected.collect())
    expected = SC.newest_by_seq(collected)
    assert _norm(SC.read_state(spark, state_dir).collect()) == _norm(expected.collect())


def test_feed_stream_equals_batch(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "odd"), "feed_responses")
    paths = _split(src, os.path.join(scratch, "prep"), 2)
    landing, rec, err, ckpt = (os.path.join(scratch, n) for n in ("landing", "rec", "err", "ckpt"))
    for chunk in (paths[:1], paths[1:]):
        _stage(chunk, landing)
        stream = SF.read_feed_stream(spark, landing)
        run_until_caught_up(lambda: SF.start_feed_ingest(stream, rec, err, ckpt))
    from vidpulse.sources.tables import read_feed_responses

    feeds = read_feed_responses(spark, src)
    assert _norm(SF.read_records(spark, rec).collect()) == _norm(FD.parse_feed(feeds).collect())
    assert _norm(SF.read_errors(spark, err).collect()) == _norm(FD.feed_errors(feeds).collect())


def test_snapshot_counts_job_equals_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    from vidpulse.plans import streams
    from pyspark.sql import functions as F

    got = streams.stream_snapshot_counts(spark, base)
    clean = jobs.clean_observations(spark, base).where(F.col("collected_at").isNotNull())
    want = (clean.withColumn("snapshot", F.date_trunc("minute", "collected_at"))
            .groupBy("snapshot", "keyword").agg(F.count(F.lit(1)).alias("observations"),
                                                F.sum("views").alias("views_sum")))
    assert _norm(got.select(*want.columns).collect()) == _norm(want.collect())


def test_collect_incremental_survives_crash_mid_batch(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    src = table_path(base, "api_responses")
    paths = _split(src, os.path.join(scratch, "prep"), 3)
    landing, log_dir, state_dir, ckpt = (os.path.join(scratch, n) for n in ("landing", "log", "state", "ckpt"))
    _stage(paths, landing)

    real_write = ST.write_change
    calls = {"n": 0}

    def failing_write(df, table_dir, version):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss after the log append")
        return real_write(df, table_dir, version)

    monkeypatch.setattr(SC.ST, "write_change", failing_write)
    stream = SC.read_landing_stream(spark, landing, max_files_per_trigger=1)
    try:
        run_until_caught_up(lambda: SC.start_collect_incremental(stream, log_dir, state_dir, ckpt))
        raise AssertionError("the first run should have failed")
    except Exception as exc:
        assert "simulated executor loss" in str(exc)
    monkeypatch.setattr(SC.ST, "write_change", real_write)
    stream = SC.read_landing_stream(spark, landing, max_files_per_trigger=1)
    run_until_caught_up(lambda: SC.start_collect_incremental(stream, log_dir, state_dir, ckpt))

    from vidpulse.sources.tables import read_api_responses

    collected = A.collect_observations(read_api_responses(spark, src))
    log = ST.read_log_table(spark, log_dir).select("seq").collect()
    assert sorted(r.seq for r in log) == sorted(r.seq for r in collected.collect())
    assert _norm(SC.read_state(spark, state_dir).collect()) == _norm(SC.newest_by_seq(collected).collect())


def test_scan_of_empty_table_is_empty(spark, scratch):
    from vidpulse.schema import LOG_SCHEMA

    path = os.path.join(scratch, "empty_log")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(path)
    df = scan_observations(spark, path)
    assert df.collect() == [] and df.columns[0] == "seq"
    assert TR.trend_per_video(clean_observations(df)).collect() == []


def test_streams_over_an_empty_log(spark, scratch):
    from vidpulse.plans import streams
    from vidpulse.schema import LOG_SCHEMA

    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(os.path.join(tables, "video_log.parquet"))
    latest = streams.stream_latest_per_video(spark, tables)
    assert latest.collect() == [] and latest.columns[:2] == ["video_id", "seq"]
    counts = streams.stream_snapshot_counts(spark, tables)
    assert counts.collect() == [] and counts.columns == ["snapshot", "keyword", "observations", "views_sum"]
    assert streams.stream_trend_per_video(spark, tables).collect() == []


def test_trend_stream_counts_times_of_rows_without_an_id(spark, scratch):
    stored = log_rows(spark, [(1, "a", "10", "1", "0", 10.0, "k", "not a date"),
                              (2, None, "10", "1", "0", 10.0, "k", "2025-08-01 00:00:00")])
    stored.write.parquet(os.path.join(scratch, "video_log.parquet"))
    from vidpulse.plans import streams

    got = streams.stream_trend_per_video(spark, scratch).collect()
    assert [r.video_id for r in got] == ["a"]
    assert _norm(got) == _norm(jobs.trend_per_video(spark, scratch).collect())
