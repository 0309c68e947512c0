"""Upserting incoming rows into the current-state table by ``video_id``.

The last-arriving batch row of each id wins, whatever its collection time. The batch is
first reduced to one winner per id with ``max_by`` in a partially aggregated group-by (a
viral video repeated across the batch costs one row per map task), then the state keeps
the ids the batch does not touch (anti join on a unique key) and takes the winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.schema import STATE_COLUMNS

_NON_KEY = [c for c in STATE_COLUMNS if c != "video_id"]


def batch_winners(batch: DataFrame, order: str = "arrival") -> DataFrame:
    """One row per non-null ``video_id`` of the batch: its row with the highest ``order``."""
    winner = F.max_by(F.struct(*[F.col(c) for c in _NON_KEY]), F.col(order))
    return (batch.where(F.col("video_id").isNotNull())
            .groupBy("video_id").agg(winner.alias("_w"))
            .select("video_id", *[F.col(f"_w.{c}").alias(c) for c in _NON_KEY]))


def upsert_videos(current: DataFrame, batch: DataFrame, rejected: Column | None = None,
                  order: str = "arrival") -> DataFrame:
    """Merge ``batch`` into ``current`` by ``video_id``; the result in the state layout.

    For each non-null id the batch row with the highest ``order`` replaces all ten non-key
    columns, even when its collection time is older. Ids outside the batch stay unchanged.
    Batch rows with a null id never conflict, so each is kept as its own row. Rows matching
    ``rejected`` are left out. Re-applying the same batch changes no non-null-id row.
    """
    if rejected is not None:
        batch = batch.where(~F.coalesce(rejected, F.lit(False)))
    winners = batch_winners(batch, order)
    kept = current.select(*STATE_COLUMNS).join(winners.select("video_id"), "video_id", "left_anti")
    null_ids = batch.where(F.col("video_id").isNull()).select(*STATE_COLUMNS)
    return kept.unionByName(winners.select(*STATE_COLUMNS)).unionByName(null_ids)


def upsert_counts(current: DataFrame, batch: DataFrame, rejected: Column | None = None,
                  order: str = "arrival", compat: bool = False) -> DataFrame:
    """One row: ``added``, ``updated`` and ``ignored`` batch rows.

    Rows matching ``rejected`` are ignored. Among accepted rows, a row is added when its id
    is null, or is absent from ``current`` and not seen in an earlier accepted row; every
    other accepted row is an update. So ``added + updated + ignored`` is the batch size.
    Per id, the batch is reduced to ``(rows, present)`` before anything is compared.
    ``compat=True`` counts the way the old collector did, which could not tell an update from
    an insert: every accepted row is ``added`` and ``updated`` is 0.
    """
    flag = F.coalesce(rejected, F.lit(False)) if rejected is not None else F.lit(False)
    tagged = batch.withColumn("_rej", flag)
    accepted = tagged.where(~F.col("_rej"))
    per_id = (accepted.where(F.col("video_id").isNotNull())
              .groupBy("video_id").agg(F.count(F.lit(1)).alias("_rows")))
    known = current.select("video_id").where(F.col("video_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    per_id = per_id.join(known, "video_id", "left")
    id_counts = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.lit(1))), F.lit(0)).alias("_new_ids"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_id_rows"))
    row_counts = tagged.agg(
        F.count_if(F.col("_rej")).alias("ignored"),
        F.count_if(~F.col("_rej") & F.col("video_id").isNull()).alias("_null_rows"))
    both = id_counts.withColumn("_k", F.lit(1)).join(row_counts.withColumn("_k", F.lit(1)), "_k")
    if compat:
        return both.select(
            (F.col("_null_rows") + F.col("_id_rows")).cast("bigint").alias("added"),
            F.lit(0).cast("bigint").alias("updated"),
            F.col("ignored").cast("bigint").alias("ignored"))
    return both.select(
        (F.col("_null_rows") + F.col("_new_ids")).cast("bigint").alias("added"),
        (F.col("_id_rows") - F.col("_new_ids")).cast("bigint").alias("updated"),
        F.col("ignored").cast("bigint").alias("ignored"),
    )


# -- reference SQL (DuckDB), compared with the operators in the tests --------------------

_COLS = ", ".join(STATE_COLUMNS)

UPSERT_VIDEOS_SQL = f"""WITH winners AS (
  SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY arrival DESC) AS rn
                      FROM state_batch WHERE video_id IS NOT NULL) WHERE rn = 1)
SELECT {_COLS} FROM video_state WHERE video_id NOT IN (SELECT video_id FROM winners)
UNION ALL SELECT {_COLS} FROM winners
UNION ALL SELECT {_COLS} FROM state_batch WHERE video_id IS NULL"""

UPSERT_COUNTS_SQL = """WITH firsts AS (
  SELECT b.video_id, min(b.arrival) AS first_arrival FROM state_batch b
  WHERE b.video_id IS NOT NULL GROUP BY b.video_id)
SELECT
  (SELECT count(*) FROM state_batch b WHERE b.video_id IS NULL
     OR (b.video_id NOT IN (SELECT video_id FROM video_state)
         AND b.arrival = (SELECT first_arrival FROM firsts f WHERE f.video_id = b.video_id))) AS added,
  (SELECT count(*) FROM state_batch b WHERE b.video_id IS NOT NULL
     AND (b.video_id IN (SELECT video_id FROM video_state)
          OR b.arrival > (SELECT first_arrival FROM firsts f WHERE f.video_id = b.video_id))) AS updated,
  0::BIGINT AS ignored"""
