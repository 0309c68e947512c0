"""Streaming upserts into the current-state table.

Each micro-batch is reduced to its winning row per id (plus its null-id rows) and written as
the changes of the next state version, so a batch costs in proportion to its own size; every
``compact_every`` batches a complete version is written instead. Reading the state reduces
the newest complete version with the later changes. The state keeps the arrival order of the
row that wrote each id (``_arrival``; rows of the starting table have none and count as the
oldest), so a row wins only when it arrived later, however the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidpulse.schema import BATCH_SCHEMA, STATE_COLUMNS, STATE_SCHEMA
from vidpulse.sources import store as ST

_NON_KEY = [c for c in STATE_COLUMNS if c != "video_id"]
STATE_TABLE_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("_arrival", T.LongType())])
COMPACT_EVERY = 20


def read_batch_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming upsert rows as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def incoming(batch: DataFrame) -> DataFrame:
    """Batch rows in the state-table shape, their arrival kept as ``_arrival``."""
    return batch.select(*STATE_COLUMNS, F.col("arrival").alias("_arrival"))


def reduce_state(rows: DataFrame) -> DataFrame:
    """Per non-null id the row with the highest ``_arrival`` (rows without one lose to any
    row with one); null-id rows are each kept as their own row. Associative, so batches can
    be reduced one by one and then together."""
    order = F.struct(F.col("_arrival").isNotNull(), F.col("_arrival"))
    best = F.max_by(F.struct(*_NON_KEY, "_arrival"), order)
    winners = (rows.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(best.alias("_w"))
               .select("video_id", *[F.col(f"_w.{c}").alias(c) for c in _NON_KEY + ["_arrival"]]))
    return winners.unionByName(rows.where(F.col("video_id").isNull()).select(*winners.columns))


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` (with ``arrival``) into ``state`` (with ``_arrival``)."""
    return reduce_state(state.select(*STATE_COLUMNS, "_arrival").unionByName(incoming(batch)))


def start_upsert_state(initial: DataFrame, batches: DataFrame, state_dir: str,
                       checkpoint: str, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start applying the stream ``batches`` to a state table that begins as ``initial``.

    Batch ``b`` writes version ``b + 1``; a retried batch rewrites that same version.
    """
    spark = batches.sparkSession
    if ST.latest_version(spark, state_dir) is None:
        start = initial.select(*STATE_COLUMNS, F.lit(None).cast("bigint").alias("_arrival"))
        ST.write_version(start, state_dir, 0)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        change = reduce_state(incoming(batch))
        if version % compact_every == 0:
            current = ST.read_merged(spark, state_dir, reduce_state, STATE_TABLE_SCHEMA,
                                     at_most=batch_id)
            ST.write_version(reduce_state(current.unionByName(change)), state_dir, version)
        else:
            ST.write_change(change, state_dir, version)

    w = batches.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(process).start()


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state in the state-table layout."""
    merged = ST.read_merged(spark, state_dir, reduce_state, STATE_TABLE_SCHEMA)
    if merged is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return merged.select(*STATE_COLUMNS)
