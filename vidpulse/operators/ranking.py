"""Distributed global ranking.

A 1-based rank over a whole table is usually written as ``row_number()`` over a window with
no partition, which moves every row into a single task. Here the table is range-partitioned
on the sort keys instead; each partition numbers its own rows, the per-partition row counts
(one row per partition, so bounded by the partition count) are turned into offsets, and the
offsets are broadcast back. Every step stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` (which must be a total order), and optionally
    ``total_col``, the table's row count on every row.

    The sorted partitions are saved with their numbers in the session's checkpoint folder
    (``spark.checkpoint.dir``) before anything is counted. Range partitioning samples its
    boundaries, so a second run of it could deal the rows differently. Select only the needed
    columns first.
    """
    work_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumns({
        "_part": F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_n").over(Window.partitionBy()))
    out = placed.join(F.broadcast(offsets.drop("_n")), "_part")
    out = out.withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
    return out.drop("_mid", "_part", "_local", "_offset")
