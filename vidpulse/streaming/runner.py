"""Starting streams and writing their micro-batches safely.

Every stream here keeps its progress in a checkpoint folder and writes each micro-batch as
the version named by its batch id, so a batch retried after a failure commits a newer attempt
of the same version instead of adding to it, and a restarted query resumes after its last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidpulse.sources import store as ST


def run_until_caught_up(writer_start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has processed
    everything available, re-raising its failure if it had one."""
    query = writer_start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


#: RocksDB, saving what a batch changed instead of whole files after each batch.
_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks.

    For state that is never dropped, such as all ids ever seen, which would outgrow the memory of
    the default store. A stream takes the setting when it starts, and keeps it in its checkpoint:
    one begun with another store goes on with that. The session's own settings are put back.
    """
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


COMPACT_EVERY = 20


def latest_per_key(keys: list[str]):
    """A reducer keeping, per key, the row of the highest ``_version`` (associative)."""
    def reduce(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        best = F.max_by(F.struct(*values), F.col("_version"))
        return (rows.groupBy(*keys).agg(best.alias("_r"))
                .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]))
    return reduce


def start_updates(aggregated: DataFrame, keys: list[str], table_dir: str, checkpoint: str,
                  available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Run a streaming aggregation in ``update`` mode and keep its result in ``table_dir``.

    Each micro-batch holds only the keys whose value changed; they are written, tagged with
    their version, as the changes of version ``batch_id + 1`` (a complete version every
    ``compact_every`` batches). Readers keep, per key, the row of the latest version.
    """
    spark = aggregated.sparkSession
    reduce = latest_per_key(keys)
    schema = T.StructType(aggregated.schema.fields + [T.StructField("_version", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        change = batch.withColumn("_version", F.lit(version).cast("bigint"))
        current = (ST.read_merged(spark, table_dir, reduce, schema, at_most=batch_id)
                   if version % compact_every == 0 else None)
        if current is not None:
            ST.write_version(reduce(current.unionByName(change)), table_dir, version)
        else:
            ST.write_change(change, table_dir, version)

    w = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return w.foreachBatch(write).start()


def read_updates(spark: SparkSession, table_dir: str, keys: list[str],
                 empty: DataFrame) -> DataFrame:
    """The current result kept by ``start_updates`` (``empty``, same schema, if none)."""
    schema = T.StructType(empty.schema.fields + [T.StructField("_version", T.LongType())])
    merged = ST.read_merged(spark, table_dir, latest_per_key(keys), schema)
    return empty if merged is None else merged.select(*empty.columns)
