"""Finding benchmark passages inside training documents.

A window is a run of 13 consecutive words of a benchmark item, or the whole item if it is
shorter. The windows' hashes mark slots of a bit map of fixed size, which every task gets;
each run of words of a document is looked up there. Runs that hit a marked slot are then
compared word by word with the windows, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, words

WINDOW_WORDS = 13
#: Slots of the bit map, whatever the size of the benchmark.
MAP_SLOTS = 1 << 20
#: A document is contaminated if at least one word in so many lies in a benchmark window.
ONE_WORD_IN = 20


def _run(start: Column, length: int) -> Column:
    return F.slice(F.col("_w"), start + 1, length)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window: ``n`` (its words), ``gram`` (the words joined by spaces) and
    ``items`` (the ids, as strings, of the items that hold it; a null id is an empty string).
    Items without words have no window."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("_item"),
                             words(F.col("text")).alias("_w")).where(F.size("_w") > 0)
    items = items.withColumn("n", F.least(F.size("_w"), F.lit(window)))
    starts = items.select("_item", "_w", "n", F.explode(F.sequence(F.lit(0), F.size("_w") - F.col("n"))).alias("_i"))
    grams = starts.select("_item", "n", F.array_join(F.slice("_w", F.col("_i") + 1, F.col("n")), " ").alias("gram"))
    return grams.groupBy("n", "gram").agg(F.collect_set("_item").alias("items"))


def _slot(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(MAP_SLOTS)).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns a row per ``doc_id`` (a null id is one of them) with ``n_words``,
    ``n_hit`` (words inside any occurring window), ``n_items`` and ``items`` (ids of the items with
    occurring windows, sorted as strings) and ``contaminated``. Rows that repeat a ``doc_id`` are
    judged as one document: the hits of all of them count, against the longest. Without
    documents the result is empty, and without benchmark items nothing is hit.
    """
    windows = saved(benchmark_windows(benchmark, window))
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most `window`
    slot = _slot(F.split("gram", " "))
    marked = (windows.groupBy(F.shiftright(slot, 6).alias("word"))
              .agg(F.bit_or(F.call_function(
                  "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)))).alias("bits")).collect())
    bits = dict(map(tuple, marked))  # at most MAP_SLOTS / 64
    # Spark reads this constant once, when it plans.
    slots = F.from_json(F.lit(str([bits.get(k, 0) for k in range(MAP_SLOTS // 64)])), "array<bigint>")

    tokens = docs.select("doc_id", words(F.col("text")).alias("_w"))

    def found(n: int) -> Column:
        hit = lambda run: F.getbit(F.get(slots, F.shiftright(run["slot"], 6)), run["slot"].bitwiseAND(F.lit(63))) == 1
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_w") - n, F.lit(0))),
                           lambda i: F.struct(i.alias("at"), _slot(_run(i, n)).alias("slot")))
        return F.when(F.size("_w") >= n, F.transform(F.filter(runs, hit), lambda run: F.struct(
            run["at"].alias("at"), F.lit(n).alias("n"), F.array_join(_run(run["at"], n), " ").alias("gram"))))

    none = F.array().cast("array<struct<at:int,n:int,gram:string>>")
    maybe = F.concat(none, *(F.coalesce(found(n), none) for n in lengths))
    looked = tokens.select("doc_id", F.size("_w").alias("_n_words"), F.explode_outer(maybe).alias("_m"))
    real = looked.select("doc_id", "_n_words", F.col("_m.at").alias("_at"), F.col("_m.n").alias("_n"),
                         F.col("_m.gram").alias("_gram"))
    known = windows.select(F.col("n").alias("_kn"), F.col("gram").alias("_kgram"), "items")
    judged = real.join(known, (F.col("_gram") == F.col("_kgram")) & (F.col("_n") == F.col("_kn")), "left")
    per_doc = judged.groupBy("doc_id").agg(
        F.max("_n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("_at", "_n"))).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "_spans", lambda s: F.sequence(s["_at"], s["_at"] + s["_n"] - 1))))).cast("long")
    counted = per_doc.select("doc_id", "n_words", covered.alias("n_hit"),
                             F.size("items").cast("long").alias("n_items"), "items")
    return counted.withColumn("contaminated", (F.col("n_hit") > 0)
                              & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    bad = benchmark_hits(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("_bad_id"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad_id"]), "left_anti")
