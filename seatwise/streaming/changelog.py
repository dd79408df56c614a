"""An append-only changelog sink for streaming aggregates in update mode.

Every micro-batch appends its updated rows tagged with the batch id.  The
current result is, per key, the row of the highest batch id.  A micro-batch
replayed after a failure appends rows identical to its first attempt
(streaming state is restored to the same version), so reading stays exact
without ever deleting or overwriting files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, unless the session names a store.

    Groups and ids that a stream remembers then need no room in the executors' heaps.
    A stream that is resumed goes on with the store it was started with."""
    if spark.conf.get(_STATE_STORE).endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def start_changelog(updates: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog at `path`."""
    keep_state_on_disk(updates.sparkSession)
    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(append_batch(path))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the most recent row of a changelog (without batch_id)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
