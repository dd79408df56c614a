"""Keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, or where that is unset, as on a laptop, a new temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def keep(frame: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder now and go on from what was written.

    The shuffle files behind them have then served their purpose and are removed.
    """
    _folder(frame.sparkSession)
    conf = frame.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        return frame.select("*").checkpoint()  # a new query, as the setting counts when one is made
    finally:
        conf.set(_CLEAN_UP, before)


def keep_table(frame: DataFrame) -> DataFrame:
    """Like keep(), as a Parquet table: for wide rows of which later steps read some columns."""
    path = f"{_folder(frame.sparkSession)}/table-{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
