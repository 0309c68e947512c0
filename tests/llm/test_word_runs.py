"""Runs of periodic words against a plain search, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import plain
from vidpulse.llm.common_prefixes import CommonPrefixes
from vidpulse.llm.word_runs import collapse_runs, describe_runs


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = [None, "", " \t\n", "one", "la " * 24, "la " * 23, "a b " * 5000, "a b " * 30, "x\x0by\x1fz " * 30]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            period = rng.choices("abcdefgh"[:rng.choice([1, 2, 8])], k=rng.randint(1, 30))
            words += (period * 12)[:rng.randint(1, 300)]
        texts.append(" ".join(words))
    return texts


def test_common_prefixes_match_a_plain_comparison():
    rng = random.Random(1)
    for n in [1, 2, 31, *rng.choices(range(3, 300), k=60)]:
        items = np.array(rng.choices(range(rng.choice([1, 2, 4])), k=n))[np.arange(n) % rng.randint(1, n)]
        a, b = np.array(rng.choices(range(n), k=80)), np.array(rng.choices(range(n), k=80))
        a, b = a[a != b], b[a != b]
        plainly = [next((k for k in range(n - max(i, j)) if items[i + k] != items[j + k]), n - max(i, j)) for i, j in zip(a, b)]
        assert CommonPrefixes(items).lengths(a, b).tolist() == plainly


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(None if i == 3 else i, t, "x", [i]) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` array<int>")
    out = collapse_runs(df.repartition(3))
    assert out.columns == ["doc_id", "a.b", "runs", "collapsed", "n_words"] and out.count() == len(rows)
    found = {r[1][0]: r for r in out.collect()}
    for i, text in enumerate(texts):
        words = plain.SPACED.findall(text or "")
        want = plain.runs(words)
        gone = {k for start, n, q in want for k in range(start + q, start + n)}
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)


def test_the_run_that_repeats_most_is_described(spark):
    text = "start " + "a b " * 20 + "mid " + "c d e " * 13 + "c " + "f g " * 20  # 20 times: the first one counts
    df = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in describe_runs(collapse_runs(df)).collect()}
    assert tuple(got[1])[1:6] == (3, 1, 40, 2, 20000)
    assert got[1].runs_sha256 == plain.sha("1,40,2\n42,40,3\n82,40,2\n")
    assert tuple(got[2])[1:] == (0, None, None, None, None, plain.sha(""), plain.sha("nothing here"))
    assert got[3].collapsed_sha256 == plain.sha("")


def test_an_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
