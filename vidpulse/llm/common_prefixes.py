"""Lengths of common prefixes of suffixes, from a sorted sample of the suffixes."""

from __future__ import annotations

import numpy as np

#: A perfect difference set: any two places modulo 31 reach sampled places after the same few steps.
COVER_PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_IN_COVER = np.isin(np.arange(COVER_PERIOD), COVER)
_CHOSEN_BELOW = np.cumsum(_IN_COVER) - _IN_COVER
#: Steps after which both of two places (modulo the period) are sampled.
_STEPS = np.array([[next(d for d in range(COVER_PERIOD)
                         if _IN_COVER[(a + d) % COVER_PERIOD] and _IN_COVER[(b + d) % COVER_PERIOD])
                    for b in range(COVER_PERIOD)] for a in range(COVER_PERIOD)])


class CommonPrefixes:
    """Answers how many items two suffixes of ``items`` (numbers from 0 up) have in common.

    Only suffixes that begin at sampled places are sorted, about one in five. Two other suffixes are
    compared item by item until both reach a sampled place, at most 30 items on; from there the least
    common prefix between their ranks is looked up. Suffixes differ where one ends."""

    def __init__(self, items: np.ndarray) -> None:
        n = len(items)
        periods = n // COVER_PERIOD + 1
        # Padding is smaller than any item; the last period is complete, so sampled places are regular.
        self._items = np.zeros((periods + 2) * COVER_PERIOD, np.uint32)
        self._items[:n] = items + 1
        places = (np.arange(periods)[:, None] * COVER_PERIOD + COVER).ravel()
        blocks = np.lib.stride_tricks.sliding_window_view(self._items, COVER_PERIOD)[places]
        ordered = np.ascontiguousarray(blocks.astype(">u4")).view(f"V{4 * COVER_PERIOD}").ravel()
        rank = np.unique(ordered, return_inverse=True)[1].astype(np.int64) + 1
        # Ranks by the first 1, 2, 4, ... blocks; 0 stands for the end.
        ranks, step = [rank], len(COVER)
        while rank.max() < len(rank) and step < len(rank):
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank, kind="stable")
        self._rank = np.empty(len(rank), np.int64)
        self._rank[order] = np.arange(len(rank))
        self._least = [self._neighbours(order, ranks, blocks)]
        while 1 << len(self._least) < len(order):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _neighbours(order: np.ndarray, ranks: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        """The common prefix of each sampled suffix and the next one in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common, n = np.zeros(len(a), np.int64), len(order)
        for level in reversed(range(len(ranks))):
            inside = (a < n) & (b < n)
            same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            common[same] += COVER_PERIOD << level
        inside = np.flatnonzero((a < n) & (b < n))
        common[inside] += (blocks[a[inside]] != blocks[b[inside]]).argmax(axis=1)
        return common

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of items that the suffixes from ``a`` and from ``b`` share; ``a`` and ``b`` differ."""
        steps = _STEPS[a % COVER_PERIOD, b % COVER_PERIOD]
        found = steps.copy()
        live = np.arange(len(a))
        for step in range(COVER_PERIOD):
            live = live[steps[live] > step]
            if not len(live):
                break
            same = self._items[a[live] + step] == self._items[b[live] + step]
            found[live[~same]] = step
            live = live[same]
        on = np.flatnonzero(found == steps)
        ranks = [self._rank[p // COVER_PERIOD * len(COVER) + _CHOSEN_BELOW[p % COVER_PERIOD]]
                 for p in (a[on] + steps[on], b[on] + steps[on])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[on[at]] += np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return found
