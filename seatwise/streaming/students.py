"""Applying the student change feed as a stream.

Each micro-batch of change rows is merged into the current stamped student
table, which is published as a new lake snapshot.  The merge keeps, per
attribute, the value with the latest (changed_at, change_seq), so a change
delivered late never overwrites a newer one, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatwise.plans.students import STUDENT_COLUMNS, apply_changes, clean_changes, current_students, stamped_students
from seatwise.schemas import RAW_STUDENT_UPDATES
from seatwise.sources.lake import Lake

LAYER, TABLE = "silver_students_live", "students"


def current_table(lake: Lake, base_students: DataFrame) -> DataFrame:
    snap = lake.latest(LAYER, (TABLE,))
    return lake.read(LAYER, TABLE, snap) if snap else stamped_students(base_students)


def start_student_upsert(spark: SparkSession, landing_dir: str, base_students: DataFrame, lake: Lake,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    updates = spark.readStream.schema(RAW_STUDENT_UPDATES).option("maxFilesPerTrigger", 1).parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        merged = apply_changes(current_table(lake, base_students), clean_changes(batch, base_students))
        lake.publish(LAYER, {TABLE: merged}, {"batch_id": batch_id})

    w = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_current_students(lake: Lake, base_students: DataFrame) -> DataFrame:
    return current_students(current_table(lake, base_students)).select(*STUDENT_COLUMNS)
