"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F
from vidpulse.operators import latest as L
from vidpulse.operators import quality as Q
from vidpulse.operators.clean import clean_observations
from vidpulse.sources.tables import scan_observations, table_path


@pytest.fixture(scope="module")
def clean_pair(spark, data_root):
    raw = scan_observations(spark, table_path(os.path.join(data_root, "odd"), "video_log"))
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    return clean_observations(raw), clean_observations(shuffled)


def test_late_arrivals_blocks_agree(clean_pair):
    base, _ = clean_pair
    whole = sorted(Q.late_arrivals(base).collect())
    for block in (1, 10, 1000):
        assert sorted(Q.late_arrivals(base, block_rows=block).collect()) == whole


def test_latest_per_video_idempotent_on_real_rows(clean_pair):
    base, _ = clean_pair
    once = L.latest_per_video(base)
    assert sorted(L.latest_per_video(once).collect(), key=repr) == sorted(once.collect(), key=repr)


def test_upsert_idempotent_for_non_null_ids(spark, data_root):
    from vidpulse.operators.upsert import upsert_videos
    from vidpulse.sources.tables import read_batch, read_state

    base = os.path.join(data_root, "odd")
    current = read_state(spark, table_path(base, "video_state"))
    batch = read_batch(spark, table_path(base, "state_batch"))
    once = upsert_videos(current, batch)
    twice = upsert_videos(once.where(F.col("video_id").isNotNull()), batch)
    keyed = lambda df: sorted((r for r in df.collect() if r.video_id is not None), key=repr)
    assert keyed(once) == keyed(twice)


def test_upsert_counts_add_up(spark, data_root):
    from vidpulse.operators.upsert import upsert_counts
    from vidpulse.sources.tables import read_batch, read_state

    base = os.path.join(data_root, "odd")
    batch = read_batch(spark, table_path(base, "state_batch"))
    c = upsert_counts(read_state(spark, table_path(base, "video_state")), batch).collect()[0]
    assert c.added + c.updated + c.ignored == batch.count()


@pytest.mark.parametrize("hot_one_in", [1, 20, 10_000])
def test_duplicate_rows_are_the_same_however_many_keys_are_hot(spark, data_root, monkeypatch, hot_one_in):
    monkeypatch.setattr(Q, "HOT_ONE_IN", hot_one_in)
    raw = scan_observations(spark, table_path(os.path.join(data_root, "odd"), "video_log"))
    got = sorted((tuple(r) for r in Q.duplicate_rows(raw).collect()), key=str)
    sizes = collections.Counter(r.video_id for r in raw.select("video_id").collect())
    want = sorted(((r.seq, r.video_id, sizes[r.video_id])
                   for r in raw.select("seq", "video_id").collect() if sizes[r.video_id] > 1), key=str)
    assert got == want
