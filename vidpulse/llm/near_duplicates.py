"""Groups of near-duplicate documents by min-hashing with darts.

A document is the set of its distinct five-word shingles, each of weight 1, however often it occurs.
Each unit of weight is a strip on which hashed darts land, at random ranks and coordinates that
depend on the shingle alone. The signature keeps, for each coordinate, the dart of the smallest
rank, so two documents agree in a coordinate as often as their sets overlap. Only darts of small rank are ever thrown, about
``t log t`` a document for ``t`` coordinates, however long it is.

Signatures are cut into bands. Documents that agree in a band are candidates. Each is first compared
with one member of the band's bucket, on the shingles themselves: the one that shares its buckets with
most others. A text from which many copies were made agrees with each copy more than copies agree
with one another, so this joins most groups with few pairs. Then every pair of a bucket that is not yet in
one group is looked at. A sketch of each text bounds how similar a pair can be, and only pairs that
can be similar enough are compared on their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty
from vidpulse.llm.shingles import groups, mix, shingle_counts

SIMILARITY = 0.8
#: Two texts of similarity 0.8 share no band in 2 of 100,000 cases.
BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
#: Buckets of bands with more members than this, each of them a hub for all others, are dealt anew.
BAND_HUBS = 4096
#: So many members of a bucket are compared with all others in one go, which spreads large buckets over tasks.
BLOCK = 1024
#: A sketch has so many numbers of 64 bits.
SKETCH = 16


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int,
                    t: int = COORDINATES) -> np.ndarray:
    """Signatures (``n`` rows of ``t`` hashes) of weighted sets, given as parallel arrays of the
    set's index, the element's hash and its weight. A set without elements has zeros."""
    signature = np.zeros((n, t), np.uint64)
    total = np.bincount(owner, weight, n)
    # So many darts leave about one coordinate in 700 empty; those sets get twice as many.
    reach = t * (np.log(t) + 2.2) / np.maximum(total, 1e-9)
    strips = np.ceil(weight).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    owner, top = np.repeat(owner, strips), np.repeat(weight, strips) - strip
    seed = mix(np.repeat(element, strips) + strip.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    while len(owner):
        live, rank, dart = np.arange(len(owner)), np.zeros(len(owner)), seed
        hit: list[tuple[np.ndarray, ...]] = []
        while len(live):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(_uniform(dart))
            near = rank < reach[owner[live]]
            live, rank, dart = live[near], rank[near], dart[near]
            where = mix(dart ^ np.uint64(0xD1B54A32D192ED03))
            inside = _uniform(mix(where)) < top[live]
            hit.append((owner[live[inside]] * t + (where[inside] % np.uint64(t)).astype(np.int64),
                        rank[inside], where[inside]))
        place, rank, value = (np.concatenate(x) for x in zip(*hit))
        order = np.argsort(-rank)
        signature.reshape(-1)[place[order]] = value[order] | np.uint64(1)  # the smallest rank comes last
        again = (signature == 0).any(axis=1)[owner]
        owner, top, seed = owner[again], top[again], seed[again]
        reach = reach * 2
    return signature


def sketches(owner: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """A sketch (``SKETCH`` numbers) of each of ``n`` sets, given as sorted by ``shingle_counts``.

    Each shingle flips one bit. So two sketches differ in no more bits than shingles are in one of the sets only."""
    place = owner * SKETCH + (shingle >> np.uint64(60)).astype(np.int64)
    sketch = np.zeros(n * SKETCH, np.uint64)
    if len(place):
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        bit = np.uint64(1) << (shingle >> np.uint64(54) & np.uint64(63))
        sketch[place[first]] = np.bitwise_xor.reduceat(bit, first)
    return sketch.reshape(n, SKETCH)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    odd = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        texts = list(batch.pop("_text"))
        bands: list[np.ndarray | None] = []
        sizes: list[int] = []
        sketch: list[np.ndarray] = []
        for _, some in groups(texts):
            owner, shingle, _ = shingle_counts(some)
            signature = dart_signatures(owner, shingle, np.ones(len(shingle)), len(some))
            keys = mix((signature.reshape(len(some), BANDS, ROWS) * odd).sum(axis=2, dtype=np.uint64))
            filled = signature.any(axis=1)
            bands += [k if f else None for k, f in zip(keys.view(np.int64), filled)]
            sizes += np.bincount(owner, minlength=len(some)).tolist()
            sketch += list(sketches(owner, shingle, len(some)).view(np.int64))
        yield batch.assign(bands=bands, size=sizes, sketch=sketch)


def _similarities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which pairs share enough of their distinct shingles."""
    for batch in batches:
        texts = [t for pair in zip(batch.pop("_a_text"), batch.pop("_b_text")) for t in pair]
        if len(texts) == 0:
            continue
        share = np.zeros(len(texts) // 2)
        for at in range(0, len(texts), 200):
            some = [t.encode("utf-8", "replace") for t in texts[at:at + 200]]
            owner, shingle, _ = shingle_counts(some)
            pair = owner // 2
            order = np.lexsort((shingle, pair))
            pair, shingle = pair[order], shingle[order]
            both = pair[1:][(pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1])]
            n = len(some) // 2
            common, sizes = np.bincount(both, minlength=n), np.bincount(pair, minlength=n)
            share[at // 2:at // 2 + n] = common / np.maximum(sizes - common, 1)
        yield batch[share >= SIMILARITY]


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that is linked with it, for every node of ``links``
    (columns ``a`` and ``b``). Labels sink along the links and then jump to their own label's
    label, so that chains shorten by half or more each time."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        around = (both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("low")))
        sunk = roots.join(around, F.col("node") == F.col("a")).select(
            "node", F.least("root", "low").alias("new"), "root")
        jump = sunk.select(F.col("node").alias("_at"), F.col("new").alias("_to"))
        after = saved(sunk.join(jump, F.col("new") == F.col("_at"), "left").select(
            "node", F.least("new", F.coalesce("_to", "new")).alias("root"), F.col("root").alias("was")))
        roots = after.select("node", "root")
        if after.where("root != was").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, exhaustive: bool = True) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group, for every document.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored. Documents are in one group if
    a chain of texts leads from one to the other in which neighbours are equal or share at least
    0.8 of their distinct five-word shingles. Texts without words are only ever equal, and a null
    text is an empty one. Rows that repeat a ``doc_id`` give one row; those with a null ``doc_id``
    belong to no group and give none.

    Every pair of a bucket is compared unless it is in one group already. Without ``exhaustive``, members are
    only compared with the most central one of each bucket, so that groups may fall apart.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(F.col("text")).alias("_text"))
    keyed = texts.withColumns({"h1": F.xxhash64("_text"), "h2": F.xxhash64(F.lit(2), "_text")})
    signed = saved(keyed.mapInPandas(
        _bands, "doc_id long, h1 long, h2 long, bands array<long>, size long, sketch array<long>"))
    # Equal texts are one from here on: the member with the smallest id stands for them.
    order = Window.partitionBy("h1", "h2").orderBy("doc_id")
    heads = saved(signed.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n"))
    slots = _crowded(heads.select(F.col("doc_id").alias("a"), F.posexplode("bands").alias("band", "key")))
    roots = _joined(slots, texts, heads.select(F.col("doc_id").alias("a"), "size", "sketch"), exhaustive)

    own = signed.select("doc_id", "h1", "h2").join(
        heads.select("h1", "h2", F.col("doc_id").alias("head")), ["h1", "h2"])
    own = own.join(roots, F.col("head") == F.col("node"), "left")
    return own.groupBy("doc_id").agg(F.min(F.coalesce("root", "head")).alias("group_id"))


def _joined(slots: DataFrame, texts: DataFrame, sketched: DataFrame, exhaustive: bool) -> DataFrame:
    """``node`` and ``root``, the smallest member linked with it, for the members of ``slots``.

    All members of a bucket are first compared with the most central one, of equals the one with the
    smallest id, which is likelier the original. Of the pairs that are still apart and may be similar
    enough by their sketches, the likeliest one between any two groups comes next, then all others.

    Where texts share a long passage and little else, large buckets stay apart. Their members are
    dealt anew by rare shingles, which such texts do not share."""
    roots = saved(slots.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
    members = _apart(slots, roots)
    hubs = members.where("a = central").select("band", "key", F.col("a").alias("b"), F.col("root").alias("b_root"))
    pairs = members.join(hubs, ["band", "key"]).where("root != b_root")
    roots = _merged(roots, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts)
    if not exhaustive:
        return roots

    members = _apart(slots, roots)
    close = _close_pairs(members.where(F.col("n") <= BAND_HUBS), sketched)
    large = members.where(F.col("n") > BAND_HUBS).select("a").distinct()
    if not large.isEmpty():
        close = close.union(_close_pairs(_apart(_crowded(_rare_shingles(large, texts)), roots), sketched))
    close = saved(close.distinct())
    likeliest = saved(close.groupBy("a_root", "b_root").agg(F.min_by(F.struct("a", "b"), F.struct("apart", "a", "b")).alias("of"))
                      .select("of.*"))
    roots = _merged(roots, likeliest, texts)
    of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_now"))
    others = close.join(likeliest, ["a", "b"], "left_anti").join(of("a"), "a").join(of("b"), "b")
    return _merged(roots, others.where("a_now != b_now").select("a", "b"), texts)


def _apart(slots: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``slots`` of buckets whose members are in several groups, with each member's ``root`` and the
    bucket's most ``central`` member."""
    members = slots.join(roots, F.col("a") == F.col("node")).drop("node")
    mixed = members.groupBy("band", "key").agg(
        F.min_by("a", F.struct(-F.col("shared"), "a")).alias("central"), F.min("root").alias("low"),
        F.max("root").alias("high")).where("low != high")
    return saved(members.join(mixed.select("band", "key", "central"), ["band", "key"]))


def _close_pairs(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs of a bucket in different groups that may share enough of their shingles: ``a, b``, their
    groups ``a_root, b_root``, smallest first, and how many shingles at least set them ``apart``.

    Sets of ``m`` and ``n`` shingles share 0.8 of them if at most ``(m + n) / 9`` are in one set only."""
    rows = members.join(sketched, "a").select("band", "key", "n", "place", "a", "root", "size", "sketch")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    left = rows.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("n", "place")
    right = rows.select("band", "key", F.floor(F.col("place") * blocks).cast("int").alias("block"), F.col("a").alias("b"),
                        F.col("root").alias("b_root"), F.col("size").alias("b_size"), F.col("sketch").alias("b_sketch"))
    flipped = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("b_sketch", F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    apart = F.greatest(F.abs(F.col("size") - F.col("b_size")), flipped.cast("long"))
    return (left.join(right, ["band", "key", "block"]).where((F.col("a") < F.col("b")) & (F.col("root") != F.col("b_root")))
            .where(9 * apart <= F.col("size") + F.col("b_size"))
            .select("a", "b", F.least("root", "b_root").alias("a_root"), F.greatest("root", "b_root").alias("b_root"),
                    apart.alias("apart")))


def _merged(roots: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``roots`` after the groups of all ``pairs`` that are near duplicates became one."""
    links = saved(_verified(saved(pairs), texts))
    if links.isEmpty():
        return roots
    # Only groups that grow take part: their roots are the nodes to connect.
    of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    merged = connected(links.join(of("a"), "a").join(of("b"), "b").select(
        F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("_new"))
    return saved(roots.join(merged, "root", "left").select("node", F.coalesce("_new", "root").alias("root")))


def _crowded(slots: DataFrame) -> DataFrame:
    """The ``slots`` (``a, band, key``) of buckets with several members, with their number ``n`` and
    each member's ``place``, from 0 to 1, which spreads large buckets, and how many
    members it ``shared`` buckets with."""
    crowded = slots.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.shiftrightunsigned(F.xxhash64("a"), 11) / float(1 << 53)
    return saved(slots.join(crowded, ["band", "key"]).withColumns(
        {"place": place, "shared": F.sum("n").over(Window.partitionBy("a"))}))


def _rare_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Slots by the rarest shingles of each member (``a``).

    Of two texts that share 0.8 of their shingles, each has at most a fifth that the other lacks. So if
    both list a little over a fifth of theirs, in one order for all, they have one in common."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, some in groups(list(batch["_text"])):
                owner, shingle, _ = shingle_counts(some)
                size = np.bincount(owner, minlength=len(some))
                yield pd.DataFrame({"a": batch["a"].to_numpy()[at + owner], "size": size[owner], "key": shingle.view(np.int64)})

    rows = members.join(texts, F.col("a") == F.col("doc_id")).select("a", "_text")
    shingles = saved(rows.mapInPandas(split, "a long, size long, key long"))
    shared = shingles.join(shingles.groupBy("key").agg(F.count(F.lit(1)).alias("_in")).where("_in > 1"), "key")
    own = Window.partitionBy("a")
    listed = F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1
    # Shingles of one member alone are the rarest; they count, but nobody shares them.
    alone = F.col("size") - F.count(F.lit(1)).over(own)
    shared = shared.withColumns({"_alone": alone, "_rank": F.row_number().over(own.orderBy("_in", "key"))})
    return shared.where(F.col("_rank") + F.col("_alone") <= listed).select("a", F.lit(0).alias("band"), "key")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are near duplicates."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("_text").alias("_a_text"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("_text").alias("_b_text"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "_a_text", "_b_text").mapInPandas(
        _similarities, "a long, b long")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that stand for their group: that with the smallest
    ``doc_id``. Rows without a ``doc_id`` stay, and rows that share one stay or go together."""
    later = near_duplicate_groups(docs).where("doc_id != group_id").select(F.col("doc_id").alias("_later"))
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")
