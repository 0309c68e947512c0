"""Collocations against plain counts."""

from __future__ import annotations

import random

import pytest

import plain
from vidpulse.llm.collocations import collocations


def made_up_rows() -> list[tuple]:
    """Made-up texts of few words in three languages, with copies, one long text and odd rows."""
    rng = random.Random(2)
    words = ["New", "new", "york", "city", "über", "the", "of", "a", "x-y", "\U0001f600", "q r", "Ünder"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "! ", "\n", "\r\n"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    rows = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", None])) for i in range(150)]
    return rows + [(1, None, "en"), (None, "", None), (None, "New York " * 30, "fr"), (7, text(20_000), "de")] + [(None, text(9), "en")] * 40


@pytest.mark.parametrize("bits", [64, 6])
def test_collocations_match_plain_counts(spark, bits):
    """Also where nearly all sequences share their short fingerprints with others."""
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, phrase string")
    want = plain.phrases([(lang, text) for _, text, lang in rows])
    assert len(want) > 100
    assert sorted(map(tuple, collocations(df.repartition(5), bits=bits).collect())) == want
    best = [r for r in want if r[1] <= 3]
    assert sorted(map(tuple, collocations(df, best=3).collect())) == best


def test_collocations_of_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert sorted(map(tuple, collocations(docs).collect())) == plain.phrases([(r.lang, r.text) for r in docs.collect()])


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
