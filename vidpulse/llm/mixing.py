"""Mixing sources to target weights.

Every source gets a target size in words. Whole copies of the source are taken as often as they
fit, and the rest is filled with documents whose hash lies below a threshold. The threshold comes
from histograms, without sorting any document: sizes are summed by source and hash bucket, the
buckets below the target are taken, and only the bucket in which the target falls is split again.
Thresholds are nested: a higher target takes the same documents and more. One more document, of
about the size that is left, fills the gap below the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
#: Each refinement reads so many more bits of the hash; the last is down to single documents.
BITS = 10
LEVELS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source with ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in the order of code points, null last, take the
    ``weights`` in turn and split ``share`` times the size of all by them. A target stops at
    ``max_repeats`` times its source's size, and the excess goes to the others by weight until none
    is above. The windows hold one row per source.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    all_rows = Window.partitionBy()
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.select("source", "source_size",
                 F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("_w"),
                 (F.sum("source_size").over(all_rows) * share).alias("_pot"),
                 (F.col("source_size") * max_repeats).cast("double").alias("_cap"))
    # Sources reach their caps in the order of cap / weight. A source is capped if the level, what
    # is left for it and all later ones by weight, would put it above its cap.
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_pot") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    s = s.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("_w") >= F.col("_cap"))
    # Once a source is not capped, no later one is, and its level holds for all of them.
    final = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_w"), "_level"))).over(all_rows)
    return s.select("source", "source_size", F.when(F.col("_full"), F.col("_cap"))
                    .otherwise(F.least(final["_level"] * F.col("_w"), F.col("_cap"))).alias("target"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. A document's size is its
    number of words between ASCII white space, 0 for a null text. Returns a row per input row with
    ``doc_id, source, size, source_size, target`` (its source's) and ``taken``, ``size`` times the
    number of copies. A source misses its target by less than one document. Copies depend on
    ``doc_id`` and size alone, so reruns agree; rows that agree in both are taken alike.
    ``options`` are those of ``source_targets``.
    """
    size = F.regexp_count(text_or_empty(F.col("text")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "size"), 64 - BITS * LEVELS)
    sized = saved(sized.withColumn("_h", place))
    targets = source_targets(sized.select("source", "size"), **options)
    # What whole copies leave open is the budget of one more partial copy.
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = saved(targets.withColumn("_copies", copies)
                  .withColumn("_rest", F.col("target") - F.col("_copies") * F.col("source_size")))
    edge = goals.select(F.col("source").alias("_s"), F.lit(0).cast("long").alias("_from"),
                        F.col("_rest").alias("_open"))
    for level in range(1, LEVELS + 1):
        edge = _refine(sized, edge, BITS * (LEVELS - level))
    # Saved, since Spark then knows how small it is and deals no large source to one task.
    goals = saved(goals.join(_with_filler(sized, edge), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_s"), "source_size", "target", "_copies", "_from", "_filler"))
    once_more = (F.col("_h") < F.col("_from")) | F.coalesce(F.col("_h") == F.col("_filler"), F.lit(False))
    taken = F.col("size") * (F.col("_copies") + F.when(once_more, 1).otherwise(0))
    return (sized.join(goals, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def _with_filler(sized: DataFrame, edge: DataFrame) -> DataFrame:
    """Add ``_filler``, the hash of the document above the threshold whose size is nearest to what
    is still ``_open``; null if none brings the source nearer to its target."""
    left = sized.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_h") >= F.col("_from")))
    off = F.abs(F.col("size") - F.col("_open"))
    best = (left.where(off < F.col("_open")).groupBy("_s").agg(F.min(F.struct(off, "_h")).alias("_best"))
            .select(F.col("_s").alias("_f"), F.col("_best._h").alias("_filler")))
    return edge.join(best, F.col("_s").eqNullSafe(F.col("_f")), "left").drop("_f")


def _refine(sized: DataFrame, edge: DataFrame, shift: int) -> DataFrame:
    """Move each source's threshold ``_from`` up by the hash buckets that fit into ``_open``.

    Only rows of the bucket that begins at ``_from`` count, split by the next ``BITS`` bits.
    """
    wide = shift + BITS
    rows = (sized.join(edge, F.col("source").eqNullSafe(F.col("_s"))
                       & (F.shiftright("_h", wide) == F.shiftright("_from", wide)))
            .groupBy("_s", F.shiftright("_h", shift).alias("_bucket")).agg(F.sum("size").alias("_size")))
    upto = F.sum("_size").over(Window.partitionBy("_s").orderBy("_bucket"))
    rows = rows.withColumn("_upto", upto).join(
        edge.select(F.col("_s").alias("_e"), "_from", "_open"), F.col("_s").eqNullSafe(F.col("_e")), "right")
    fits = F.col("_upto") <= F.col("_open")
    step = rows.groupBy("_e", "_from", "_open").agg(
        F.max(F.when(fits, F.col("_upto"))).alias("_used"),
        F.max(F.when(fits, F.col("_bucket"))).alias("_last"),
        F.min(F.when(~fits, F.col("_bucket"))).alias("_next"))
    # The next bucket to split; if all fit, the threshold lies behind the last.
    start = F.coalesce(F.col("_next"), F.col("_last") + 1)
    return saved(step.select(F.col("_e").alias("_s"),
                             F.coalesce(F.shiftleft(start, shift), F.col("_from")).alias("_from"),
                             (F.col("_open") - F.coalesce(F.col("_used"), F.lit(0))).alias("_open")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents of which it takes any word, with all their columns and
    ``copies``, how often each is taken. Rows that share a ``doc_id`` are taken equally often.
    A column ``copies`` of ``docs`` is left out."""
    copies = (mix_sources(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_taken_id"))
              .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies")))
    columns = [docs[c] for c in docs.columns if c != "copies"]
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_taken_id"])).select(
        *columns, copies["_copies"].alias("copies"))
