"""Physical plans: the shapes that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from vidpulse.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["trend_per_video", "latest_per_video", "attach_previous",
                                  "previous_per_video", "recent_slices", "positional_deltas"])
def test_newest_rows_use_group_limit_before_shuffle(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_state_rebuild_uses_group_limit(spark, tables):
    from vidpulse.operators.latest import rebuild_state_from_log

    text = plan_text(rebuild_state_from_log(jobs.clean_observations(spark, tables)))
    assert "WindowGroupLimit" in text and "Partial" in text


BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
              and n not in {"run_analytics", "write_reports", "append_observations",
                            "collect_and_compare", "upsert_videos", "rebuild_state_from_log"}]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_in_plans(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_keyword_filter_reaches_the_scan(spark, tables):
    text = plan_text(jobs.filter_keyword(spark, tables))
    assert "PushedFilters: [IsNotNull(keyword), EqualTo(keyword," in text


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan_text(jobs.coerce_metrics(spark, tables))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "titolo" not in read and "estrazione" not in read and "views" in read


def test_keyword_trend_aggregates_before_pairing(spark, tables):
    text = plan_text(jobs.trend_per_keyword(spark, tables))
    assert "HashAggregate" in text and "partial_" in text
