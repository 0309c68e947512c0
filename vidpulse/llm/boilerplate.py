"""Removing lines that many sites share.

Menus, licence notes and cookie banners stand on many sites, while a site's own text stands on
one. The spread of each line over sites is first estimated by a small HyperLogLog sketch per line
hash; sketches of the same line merge in the aggregation, so a line on millions of pages costs
each task one sketch. Only lines whose estimate lies near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty

#: A line on so many distinct sites is boilerplate.
MIN_SITES = 10
#: Relative standard deviation of the sketch. Estimates between half the threshold and twice the
#: threshold are settled by an exact count, which is over four deviations at this size.
SKETCH_RSD = 0.12


def _line_hash(line: Column) -> Column:
    """Of the line without white space around it; null for a blank line, which is never counted."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hash of every line that stands on ``min_sites`` distinct sources or more, as ``line``,
    with ``first_id``, the smallest ``doc_id`` that has it. A null source is one more source."""
    site = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    lines = docs.select("doc_id", site.alias("site"), F.explode(F.transform(
        F.split(text_or_empty(F.col("text")), "\n"), _line_hash)).alias("line")).where("line is not null")
    spread = saved(lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_RSD).alias("sites"), F.min("doc_id").alias("first_id"))
        .where(F.col("sites") >= min_sites / 2))
    near = F.col("sites") < 2 * min_sites
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi")
             .select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("exact"))
             .where(F.col("exact") >= min_sites))
    return (spread.where(~near).select("line", "first_id")
            .unionByName(spread.join(exact, "line").select("line", "first_id")))


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all columns and rows stay.

    ``docs`` has ``doc_id, text, source``. One document, that with the smallest ``doc_id``, keeps a
    boilerplate line, so no text vanishes from the corpus. The other lines stay as they are, blank
    ones included; a null text stays null, and a document of boilerplate alone gets an empty text.
    A column ``n_chars``, if there is one, is counted anew.
    """
    boilerplate = saved(boilerplate_lines(docs, min_sites))
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(
        F.split(text_or_empty(F.col("text")), "\n"), _line_hash))).alias("line")).where("line is not null")
    drops = (lines.join(boilerplate, "line")
             .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("doc_id").agg(F.collect_set("line").alias("_drop"))
             .select(F.col("doc_id").alias("_drop_id"), "_drop"))
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda l: ~F.coalesce(
        F.array_contains(drops["_drop"], _line_hash(l)), F.lit(False))), "\n")
    text = F.when(drops["_drop"].isNull(), docs["text"]).otherwise(kept)
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length(text).cast("long"), docs["n_chars"])
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["_drop_id"]), "left")
    return joined.select(*(new.get(c, docs[c]).alias(c) for c in docs.columns))
