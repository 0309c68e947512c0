"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector and a document's fingerprint is the sum of
the vectors of its paragraphs. The sum doesn't depend on the order of the paragraphs, and a
paragraph can be put in or taken out by adding or subtracting its vector. The vector has two
parts:

* four numbers hashed from the whole paragraph, below 2^40 each, which tell unequal texts apart;
* sixty counters, up to a billion each and packed two to a number, of the paragraph's hashed word
  pairs and its first word. Texts that share many word pairs have correlated counters, so that two fingerprints
  alone tell how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import text_or_empty

EXACT = 4
EXACT_BITS = 40
PACKED = 30
PER_LONG = 2
COUNTER_BITS = 30
LANES = PACKED * PER_LONG


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint`` (lower-case hex) and ``counters``
    (the counters behind it, for ``likeness``).

    ``keys`` must tell the rows of ``texts`` apart; paragraphs of rows that share them are added
    up, as for one longer document. Null keys are values like any other, a null text is empty,
    and an empty text has one empty paragraph.
    """
    ids = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    names = [f"_k{i}" for i in range(len(keys))]
    paragraphs = texts.select(*ids, F.explode(F.split(text_or_empty(F.col(text)), "\n")).alias("_p"))
    exact = [F.shiftrightunsigned(F.xxhash64("_p", F.lit(i)), 64 - EXACT_BITS).alias(f"_e{i}")
             for i in range(EXACT)]
    split = paragraphs.select(*names, *exact, F.split("_p", " ").alias("_w"))
    # The first word also counts by itself, so that very short texts have something in common.
    pairs = F.concat(F.array(F.xxhash64(F.lit("^"), F.get("_w", F.lit(0)))),
                     F.transform("_w", lambda w, i: F.xxhash64(w, F.get(F.col("_w"), i + 1))))
    rows = split.select(*names, *(f"_e{i}" for i in range(EXACT)),
                        F.posexplode(pairs).alias("_pos", "_h"))
    lane = F.pmod("_h", F.lit(LANES))
    rows = rows.select(
        *names, *(F.when(F.col("_pos") == 0, F.col(f"_e{i}")).otherwise(0).alias(f"_e{i}")
                  for i in range(EXACT)),
        F.floor(lane / PER_LONG).alias("_at"),
        F.element_at(F.array(*(F.lit(1 << (COUNTER_BITS * k)) for k in range(PER_LONG))),
                     (lane % PER_LONG + 1).cast("int")).cast("long").alias("_one"))
    # Halves are summed apart, so that sums wrap at 2^40 without ever overflowing on the way.
    half = EXACT_BITS // 2
    wrapped = lambda c: (F.shiftleft(F.sum(F.shiftright(c, half)).bitwiseAND((1 << half) - 1), half)
                         + F.sum(F.col(c).bitwiseAND((1 << half) - 1)))
    sums = rows.groupBy(*names).agg(
        *(wrapped(f"_e{i}").alias(f"_e{i}") for i in range(EXACT)),
        *(F.sum(F.when(F.col("_at") == k, F.col("_one")).otherwise(0)).alias(f"_c{k}")
          for k in range(PACKED)))
    width = {"_e": EXACT_BITS // 4, "_c": COUNTER_BITS * PER_LONG // 4}
    digits = [F.lpad(F.lower(F.hex(F.col(f"{kind}{i}").bitwiseAND(F.lit((1 << 4 * width[kind]) - 1)))),
                     width[kind], "0")
              for kind, n in (("_e", EXACT), ("_c", PACKED)) for i in range(n)]
    counters = F.array(*(
        F.shiftright(f"_c{i}", COUNTER_BITS * k).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
        for i in range(PACKED) for k in range(PER_LONG)))
    return sums.select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)),
                       F.concat(*digits).alias("fingerprint"), counters.alias("counters"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are, from 0 to 1, by the counters of their fingerprints: the
    correlation of the counters, which is about the share of word pairs that the texts have in
    common. Equal counters give 1."""
    mean = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: s + x) / LANES
    dot = lambda v, w: F.aggregate(F.zip_with(v, w, lambda x, y: x.cast("double") * y),
                                   F.lit(0.0), lambda s, x: s + x)
    cov = lambda v, w: dot(v, w) - mean(v) * mean(w) * LANES
    scale = F.sqrt(F.greatest(cov(a, a) * cov(b, b), F.lit(0.0)))
    return (F.when(a == b, 1.0).when(scale <= 0, 0.0)
            .otherwise(F.least(F.greatest(cov(a, b) / scale, F.lit(0.0)), F.lit(1.0))))
