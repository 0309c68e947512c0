"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run of period ``q`` covers several multiples of ``q`` in a row. So for each period only the words at
its multiples are looked at, about ``n log n`` in all for ``n`` words, and places where they agree are
extended both ways by common prefixes and suffixes (``common_prefixes``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import map_texts
from vidpulse.llm.common_prefixes import CommonPrefixes

WORD = re.compile("[^ \t-\r]+")
#: A run has at least so many words and repeats its period so often.
MIN_WORDS = 24
MIN_REPEATS = 3
#: Texts are worked on together until they have so many words, to bound memory.
GROUP_WORDS = 1 << 18
#: So many places are extended at once.
GROUP_PLACES = 1 << 20


def _agreeing(items: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places that may lie in a run, with its period, in groups of bounded size.

    Every run has such a place: the first multiple of its period inside it."""
    places, periods, held = [], [], 0
    for q in range(1, longest // MIN_REPEATS + 1):
        grid = items[::q]
        same = grid[:-1] == grid[1:]
        at = np.flatnonzero(same[:-1] & same[1:]) * q
        # A run goes on from its first multiple for two periods, or longer where the period is short.
        reach = max(q, MIN_WORDS - 2 * q)
        for step in (reach // 2, reach, reach // 3, reach // 5):
            at = at[at + step + q < len(items)]
            if len(at):
                at = at[items[at + step] == items[at + step + q]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
            held += len(at)
        if held >= GROUP_PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs of the texts, given as numbered words."""
    def joined(some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        # A separator of its own before and after every text keeps runs inside.
        words = 1 + max((int(t.max()) for t in some if len(t)), default=0)
        parts = [x for i, t in enumerate(some) for x in (np.array([words + i]), t)]
        return np.concatenate([*parts, [words + len(some)]]), np.cumsum([0, *(len(t) + 1 for t in some)])

    items, begins = joined(texts)
    near = list(_agreeing(items, max(map(len, texts))))
    chosen = np.unique(np.concatenate([np.searchsorted(begins, at, "right") - 1 for at, _ in near])) if near else []
    if not len(chosen):
        return (np.empty(0, np.int64),) * 4
    # Only texts with such places are sorted.
    items, shorter = joined([texts[i] for i in chosen])
    ahead, behind, n = CommonPrefixes(items), CommonPrefixes(items[::-1]), len(items)
    found = []
    for at, q in near:
        text = np.searchsorted(chosen, np.searchsorted(begins, at, "right") - 1)
        at = at - begins[chosen[text]] + shorter[text]
        start = at - behind.lengths(n - at, n - at - q)
        length = at + q + ahead.lengths(at, at + q) - start
        whole = length >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
        found.append(np.stack([text, start, length, q])[:, whole])
    text, start, length, q = np.concatenate(found, axis=1)
    # A run also shows up with multiples of its period, between the same ends.
    order = np.lexsort((q, length, start))
    text, start, length, q = text[order], start[order], length[order], q[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    text, start, length, q = text[first], start[first], length[first], q[first]
    order = np.lexsort((q, start))
    return chosen[text[order]], (start - shorter[text] - 1)[order], length[order], q[order]


def _kept(words: list[str], runs: np.ndarray) -> str:
    """The text without the words that any run holds after its first period."""
    if not len(runs):
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join(w for w, inside in zip(words, np.cumsum(change)) if not inside)


def _collapse(texts: list[str]) -> Iterator[tuple[list[int], list[list]]]:
    group: list[int] = []
    words: list[list[str]] = []
    size = 0
    # Texts of like length share a group, so that few are searched for periods longer than they are.
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    for i in order:
        group.append(i)
        words.append(WORD.findall(texts[i]))
        size += len(words[-1])
        if size < GROUP_WORDS and i != order[-1]:
            continue
        numbers = pd.factorize(np.array([w for text in words for w in text], dtype=object))[0]
        text, *columns = _runs(np.split(numbers, np.cumsum([len(t) for t in words])[:-1]))
        rows, ends = np.stack(columns, axis=1), np.searchsorted(text, np.arange(len(words) + 1))
        runs = [rows[a:b] for a, b in zip(ends, ends[1:])]
        yield group, [[[dict(zip(("start", "length", "period"), r)) for r in some.tolist()] for some in runs],
                      [_kept(*pair) for pair in zip(words, runs)], [len(t) for t in words]]
        group, words, size = [], [], 0


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but for ``text``, and ``runs``, ``collapsed`` and ``n_words``.

    Words are what stands between white space (the space and the characters 9 to 13), numbered from
    0. A run is a stretch of consecutive words in which words ``period`` apart are the same, with the
    smallest such period, that no neighbouring word continues; it has at least 24 words and three
    periods. ``runs`` lists them by ``start``, then ``period``. ``collapsed`` has the words, with one
    space between, that no run holds after its first period.

    A null text is an empty one: no runs and no words. Every row gives one row, also if it is repeated or
    has nulls. Columns of ``docs`` named like a result are left out.
    """
    return map_texts(docs, text, "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                 "collapsed string, n_words bigint", _collapse)


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row per row of ``collapse_runs`` with a ``doc_id``: the number of runs, the one that repeats
    most often (by exact length / period; ties to the smallest start, then period; null without
    runs) and digests of all runs and of the collapsed text."""
    top = F.expr("""aggregate(runs, runs[0], (top, run) -> if(
        run.length * top.period > top.length * run.period, run, top))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    top = F.when(F.size("runs") > 0, top)
    return collapsed.withColumn("_top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
