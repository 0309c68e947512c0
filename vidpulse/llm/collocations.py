"""Phrases whose words stand together more often than they would by chance.

Every sequence of one to three words in every text gets a 64-bit fingerprint, from prefix sums of a
polynomial over its words. Tasks count their own sequences and the shuffle adds up fingerprints, each
with a document that holds it. Texts are looked at again only for the frequent ones. A second hash
tells whether different sequences met in one fingerprint; these are counted by their text instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty
from vidpulse.llm.shingles import mix

LONGEST = 3
#: A phrase counts from so many occurrences on.
MIN_COUNT = 10
#: A phrase goes if a longer one holds it in at least this share of its occurrences, in percent.
MOSTLY_INSIDE = 50
BEST = 2000
FINGERPRINT_BITS = 64
#: Filters have a bit for each value of the last bits of a fingerprint: 8 MB, whatever the corpus.
FILTER_BITS = 26
#: Texts are worked on in groups of so many bytes, and sequences are counted in groups of so many.
GROUP_BYTES = 1 << 20
GROUP_SEQUENCES = 1 << 22

_RANDOM = np.random.Generator(np.random.PCG64(12))
#: Two random values for each byte, with A-Z like a-z.
_BYTES = _RANDOM.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_BYTES[:, 65:91] = _BYTES[:, 97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))
_LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Words:
    """The words of many texts and the fingerprints of their sequences."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray, bits: int) -> None:
        # A line end belongs to no word and ends a piece, so nothing spans two texts.
        self._data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(_IN_WORD[self._data])) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self._piece = np.cumsum(_BREAK[self._data], dtype=np.int32)[self.starts]
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.owner = np.searchsorted(begins, self.starts, "right") - 1
        self._seed, self._bits = seeds[self.owner], bits
        up, down = (_powers(len(self._data) + 1, b) for b in (_BASE, _BASE_INVERSE))
        self._sums, self._down = [], down
        for values in _BYTES:
            sums = np.cumsum(values[self._data] * up[:-1], dtype=np.uint64)
            word = mix((sums[self.ends - 1] - sums[self.starts - 1]) * down[self.starts])
            self._sums.append(np.r_[np.uint64(0), np.cumsum(word * up[:len(word)], dtype=np.uint64)])

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word, the fingerprint and a second hash of all sequences of ``length`` words.

        The sequence of no words stands before every word, so it counts the words."""
        n = len(self.starts) - max(length - 1, 0)
        first = np.arange(max(n, 0))
        if length > 1:
            first = first[self._piece[first] == self._piece[first + length - 1]]
        main, second = ((s[first + length] - s[first]) * self._down[first] for s in self._sums)
        seed = self._seed[first] + np.uint64(length)
        return first, mix(mix(main) + seed) >> np.uint64(64 - self._bits), mix(second ^ seed).astype(np.uint32)

    def spelled(self, first: np.ndarray, length: int) -> list[str]:
        data = self._data.tobytes().translate(_LOWER)
        return [b" ".join(data[s:e] for s, e in zip(self.starts[i:i + length], self.ends[i:i + length]))
                .decode("utf-8", "replace") for i in first.tolist()]


def _groups(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[_Words, list[int], pa.RecordBatch]]:
    """Words of groups of rows (columns ``text``, ``seed`` and any others), with the rows' numbers."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        at, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= GROUP_BYTES or i + 1 == len(texts):
                yield _Words(texts[at:i + 1], seeds[at:i + 1], bits), list(range(at, i + 1)), batch
                at, size = i + 1, 0


def _inside(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & np.uint64((1 << FILTER_BITS) - 1)
    return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _filter(prints: DataFrame):
    """A broadcast bitmap of fingerprints (column ``print``); others may pass it, none is missing."""
    place = F.col("print").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = prints.groupBy(F.shiftright(place, 15).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")).collect()
    bitmap = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for row in rows:
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return prints.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _counted(docs: DataFrame, lengths: range, bits: int, pairs=None) -> DataFrame:
    """Fingerprints with ``MIN_COUNT`` occurrences or more: ``print, words, count, doc`` and whether
    the fingerprint stands for one sequence. With ``pairs``, a filter of frequent pairs of words,
    longer sequences are only counted if all their pairs pass it."""
    def merged(parts: list[tuple[np.ndarray, ...]], words: int) -> pa.RecordBatch:
        prints, second, doc = map(np.concatenate, zip(*parts))
        order = np.argsort(prints)
        prints, second, doc = prints[order], second[order], doc[order]
        new = prints[1:] != prints[:-1]
        if (~new & (second[1:] != second[:-1])).any():  # rows of different sequences stay apart
            order = np.lexsort((second, prints))
            prints, second, doc = prints[order], second[order], doc[order]
            new = (prints[1:] != prints[:-1]) | (second[1:] != second[:-1])
        first = np.flatnonzero(np.r_[True, new])
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[first].view(np.int64)), pa.array(np.full(len(first), words, np.int32)),
             pa.array(second[first].view(np.int32)), pa.array(doc[first]), pa.array(np.diff(np.r_[first, len(prints)]))],
            names=["print", "words", "second", "doc", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {k: [] for k in lengths}
        held = dict.fromkeys(lengths, 0)
        for words, rows, batch in _groups(batches, bits):
            docs_of = batch.column("doc").to_numpy(zero_copy_only=False)[rows]
            for k in lengths:
                first, prints, second = words.sequences(k)
                if pairs is not None:
                    passed = np.zeros(len(words.starts), bool)
                    at, two, _ = words.sequences(2)
                    passed[at] = _inside(pairs.value, two)
                    keep = np.logical_and.reduce([passed[first + i] for i in range(k - 1)])
                    first, prints, second = first[keep], prints[keep], second[keep]
                if len(first):
                    parts[k].append((prints, second, docs_of[words.owner[first]]))
                    held[k] += len(first)
                if held[k] >= GROUP_SEQUENCES:
                    yield merged(parts[k], k)
                    parts[k], held[k] = [], 0
        for k in lengths:
            if parts[k]:
                yield merged(parts[k], k)

    rows = docs.mapInArrow(count, "print bigint, words int, second int, doc bigint, count bigint")
    # Tasks have counted their own sequences, so rows are shuffled as they are.
    total = rows.repartition("print", "words").groupBy("print", "words").agg(
        F.sum("count").alias("count"), F.min("doc").alias("doc"), (F.min("second") == F.max("second")).alias("alone"))
    return total.where(F.col("count") >= MIN_COUNT)


def _spelled(docs: DataFrame, bits: int, wanted=None) -> DataFrame:
    """``print, words, lang, phrase, count`` of the sequences in each group of texts whose fingerprint is
    in the row's array ``prints``, or passes the filter ``wanted``."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, rows, batch in _groups(batches, bits):
            langs = np.array(batch.column("lang").to_pylist(), object)[rows]
            if wanted is None:
                listed = np.unique(batch.column("prints").take(pa.array(rows)).flatten().to_numpy().view(np.uint64))
            for k in range(LONGEST + 1):
                first, prints, second = words.sequences(k)
                keep = np.isin(prints, listed) if wanted is None else _inside(wanted.value, prints)
                first, prints, second = first[keep], prints[keep], second[keep]
                if not len(first):
                    continue
                order = np.lexsort((second, prints))
                new = np.flatnonzero(np.r_[True, (np.diff(prints[order]) != 0) | (np.diff(second[order]) != 0)])
                one = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[one].view(np.int64)), pa.array(np.full(len(one), k, np.int32)),
                     pa.array(langs[words.owner[first[one]]], pa.string()), pa.array(words.spelled(first[one], k), pa.string()),
                     pa.array(np.diff(np.r_[new, len(order)]))], names=["print", "words", "lang", "phrase", "count"])

    return docs.mapInArrow(spell, "print bigint, words int, lang string, phrase string, count bigint")


def frequent_sequences(docs: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """``lang, phrase, words, count`` of all sequences of up to three words with ``MIN_COUNT`` occurrences
    or more in their language; the empty phrase has the number of all words. See ``collocations``."""
    lang = F.coalesce(docs["lang"], F.lit("und"))
    rows = docs.select(text_or_empty(docs["text"]).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"),
                       F.xxhash64(docs["doc_id"], lang, docs["text"]).alias("doc"))
    short = saved(_counted(rows, range(LONGEST), bits))
    longer = _counted(rows, range(LONGEST, LONGEST + 1), bits, _filter(short.where("words = 2")))
    found = saved(short.union(longer))
    alone = found.where("alone")
    holders = alone.groupBy("doc").agg(F.collect_list("print").alias("prints"))
    texts = _spelled(rows.join(holders, "doc"), bits).groupBy("print", "words").agg(
        F.min(F.struct("lang", "phrase")).alias("of"))
    spelled = alone.join(texts, ["print", "words"]).select("of.*", "words", "count")
    met = found.where("not alone").select("print", "words")
    if not met.isEmpty():
        apart = _spelled(rows, bits, _filter(met)).join(met, ["print", "words"], "left_semi")
        apart = apart.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
        spelled = spelled.union(apart.where(F.col("count") >= MIN_COUNT))
    return spelled


def collocations(docs: DataFrame, best: int = BEST, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. Texts, with A-Z
    lower-cased, are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs. A phrase of two or three words occurs ``a`` times, at least 10, and can be cut into two
    parts that occur ``l`` and ``r`` times. Its score is a million times ``a * a / (l * r)``, rounded
    down, at the cut where that is lowest. Phrases that stand inside a longer one half of the time or more
    are left out. ``n`` is the number of words in the language.

    A null text is empty, a null language is ``und``, and repeated rows count each time. Ties go to
    more occurrences, then to the smaller phrase. A table without frequent phrases gives no rows.
    """
    found = saved(frequent_sequences(docs, bits))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    part = lambda start, size: F.array_join(F.slice(F.split("phrase", " "), start, size), " ")
    cuts = found.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), cut)
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")),
                             "right": part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        counts = found.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cuts = cuts.join(counts, ["lang", side])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    phrases = cuts.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_cut"))
    inner = F.explode(F.array(part(F.lit(1), F.lit(LONGEST - 1)), part(F.lit(2), F.lit(LONGEST - 1)))).alias("phrase")
    longer = found.where(F.col("words") == LONGEST).select("lang", inner, "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("_longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("_longer") < MOSTLY_INSIDE * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    sizes = found.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
