"""Word shingles of many texts at once, as numpy arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Texts are worked on in groups of about so many bytes, to bound memory.
GROUP_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(5))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_PLACE = _RANDOM.integers(0, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are made of a-z, digits and anything beyond ASCII.
_IN_WORD = np.array([b >= 128 or 48 <= b < 58 or 97 <= b < 123 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8, in groups of bounded size, each with the index of its first text."""
    at, held, size = 0, [], 0
    for i, t in enumerate(texts):
        held.append(t.encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= GROUP_BYTES:
            yield at, held
            at, held, size = i + 1, [], 0
    if held:
        yield at, held


def shingle_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as (index of the text, hash, number of times), sorted.

    A text of fewer words than a shingle, but not none, has one shingle of all its words."""
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = _BYTE[data[within + np.repeat(starts, lengths)]]
    word = mix(np.add.reduceat(letters * _PLACE[within % len(_PLACE)], first))
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, starts, "right") - 1
    n = len(word)
    rolled = word * _WORD_PLACE[0]
    for k in range(1, SHINGLE_WORDS):
        same = owner[k:] == owner[:n - k]
        rolled[:n - k] += np.where(same, word[k:] * _WORD_PLACE[k], np.uint64(0))
    whole = np.zeros(n, bool)
    whole[:max(0, n - SHINGLE_WORDS + 1)] = owner[SHINGLE_WORDS - 1:] == owner[:max(0, n - SHINGLE_WORDS + 1)]
    short = np.bincount(owner, minlength=len(texts)) < SHINGLE_WORDS
    head = np.r_[True, owner[1:] != owner[:-1]]
    keep = whole | head & short[owner]
    owner, shingle = owner[keep], mix(rolled[keep])
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])])
    return owner[new], shingle[new], np.diff(np.r_[new, len(owner)])
