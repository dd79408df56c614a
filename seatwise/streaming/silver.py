"""Continuous Silver cleaning of landed attempt files.

Each micro-batch is cleaned with batch operators (Structured Streaming's
foreachBatch): rows are parsed and validated by the Silver rules, the
earliest received valid copy of each attempt in the batch is ranked first,
and it is emitted unless an earlier batch already emitted that attempt
(a join with the emitted ids).  Every other row goes to the
quarantine with its reason.  Both kinds are appended in one write,
partitioned by batch_id and status.

Every output row carries the identity of its landed source row (file and
row index).  A micro-batch replayed after a failure sees the same files and
the same earlier batches, so it comes to identical rows, and appends those
that its first run had not written yet: no row is lost and none is written
twice, and no file is ever deleted or rewritten.  Streams over the output
therefore need not remember which attempts they have seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions import parse_decimal, to_flag, trim_unicode
from seatwise.operators.dedup import rank_within_key
from seatwise.plans.silver import RAW_ATTEMPT_COLUMNS, REQUIRED_ATTEMPT_FIELDS
from seatwise.schemas import RAW_ATTEMPTS

STATUS_SILVER, STATUS_QUARANTINE = "silver", "quarantine"
SOURCE_ID = ["_src_file", "_src_row"]

OUTPUT_SCHEMA = T.StructType(
    RAW_ATTEMPTS.fields
    + [T.StructField("_src_file", T.StringType()), T.StructField("_src_row", T.LongType()),
       T.StructField("clean_course_code", T.StringType()), T.StructField("clean_campus", T.StringType()),
       T.StructField("clean_outcome", T.StringType()), T.StructField("clean_latency_ms", T.DoubleType()),
       T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType()),
       T.StructField("status", T.StringType())])


def parse_landed(raw: DataFrame) -> DataFrame:
    """Per-row Silver parsing and the first missing required field (or NULL)."""
    p = raw.withColumns({
        "clean_course_code": trim_unicode("course_code"),
        "clean_campus": trim_unicode("campus"),
        "clean_outcome": trim_unicode("outcome"),
        "clean_latency_ms": parse_decimal("latency_ms"),
    })
    names = {"_code": "clean_course_code", "attempted_at": "attempted_at", "_outcome": "clean_outcome",
             "_latency": "clean_latency_ms"}
    missing = F.lit(None).cast("string")
    for label, col in reversed(REQUIRED_ATTEMPT_FIELDS):
        missing = F.when(F.col(names[col]).isNull(), F.lit(f"missing_{label}")).otherwise(missing)
    missing = (F.when(F.col("attempt_id").isNull(), F.lit("missing_attempt_id"))
               .when(F.col("student_id").isNull(), F.lit("missing_student_id")).otherwise(missing))
    return p.withColumn("reason", missing)


def _emitted_ids(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame | None:
    try:
        out = spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir)
    except AnalysisException:
        return None
    return out.where((F.col("batch_id") < batch_id) & (F.col("status") == STATUS_SILVER)).select("attempt_id")


def _not_written(spark: SparkSession, rows: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """Rows of a micro-batch without those that an interrupted run of it has written."""
    try:
        written = spark.read.schema("_src_file string, _src_row long").parquet(f"{output_dir}/batch_id={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    return rows.join(written, SOURCE_ID, "left_anti")


def clean_batch(landed: DataFrame, emitted: DataFrame | None) -> DataFrame:
    """Parse and classify one micro-batch of landed rows: reason NULL for the row to emit.

    The batch is read once.  Its rows are brought together by attempt_id before they are
    parsed, so that texts don't move twice; ranking and the look at emitted ids need no
    other shuffle of them."""
    parsed = parse_landed(landed.repartition("attempt_id"))
    ranked = rank_within_key(parsed, ["attempt_id", F.col("reason").isNull().alias("_valid")], ["received_at"], "_rank")
    repeated = F.col("_rank") > 1
    if emitted is not None:
        ranked = ranked.join(emitted.distinct().withColumn("_emitted", F.lit(True)), "attempt_id", "left")
        repeated = repeated | F.col("_emitted").isNotNull()
    out = ranked.withColumn("reason", F.coalesce("reason", F.when(repeated, F.lit("duplicate")))).select(*parsed.columns)
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit(STATUS_SILVER))
                          .otherwise(F.lit(STATUS_QUARANTINE)))


def read_landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landing folder of raw attempt files as a stream with the declared
    schema, oldest files first, with each row's source identity.  Without a
    number of files, a micro-batch takes all that have landed."""
    r = spark.readStream.schema(RAW_ATTEMPTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing_dir).select(
        "*", F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row"))


def start_silver_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Clean landed attempts continuously into `output_dir` (Silver rows and
    quarantine); progress is kept under `checkpoint`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        out = clean_batch(batch, _emitted_ids(spark, output_dir, batch_id))
        (_not_written(spark, out, output_dir, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select(*[f.name for f in OUTPUT_SCHEMA.fields])
         .write.mode("append").partitionBy("batch_id", "status").parquet(output_dir))

    w = read_landed(spark, landing_dir, max_files_per_trigger).writeStream \
        .option("checkpointLocation", checkpoint).foreachBatch(process)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def silver_projection(df: DataFrame, *more: str) -> DataFrame:
    return df.where(F.col("status") == STATUS_SILVER).select(
        "attempt_id", "student_id", F.col("clean_course_code").alias("course_code"), "attempted_at",
        F.col("clean_campus").alias("campus"), F.col("clean_outcome").alias("outcome"),
        F.col("clean_latency_ms").alias("latency_ms"),
        to_flag("had_retry").alias("had_retry"), to_flag("had_timeout").alias("had_timeout"), *more)


def _written(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir)


def read_silver_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The Silver attempts emitted so far, each once."""
    return silver_projection(_written(spark, output_dir)).dropDuplicates(["attempt_id"])


def read_quarantine_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Landed rows rejected so far, unchanged, with the reason."""
    return _written(spark, output_dir).where(F.col("status") == STATUS_QUARANTINE) \
        .select(*RAW_ATTEMPT_COLUMNS, "reason", *SOURCE_ID).dropDuplicates(SOURCE_ID).drop(*SOURCE_ID)


def silver_output_stream(spark: SparkSession, output_dir: str,
                         max_files_per_trigger: int | None = None, with_batch: bool = False) -> DataFrame:
    """The emitted Silver attempts as a stream, for downstream streaming jobs.

    Each attempt is emitted and written once, so the stream keeps no state, however
    many attempts it has passed on.
    with_batch adds batch_id, the cleaning batch that emitted the row."""
    r = spark.readStream.schema(OUTPUT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return silver_projection(r.parquet(output_dir), *["batch_id"] * with_batch)


# ---------------------------------------------------------------- state-store variant

STATE_SCHEMA = T.StructType([T.StructField("emitted", T.BooleanType())])
_STATEFUL_SCHEMA = T.StructType([f for f in OUTPUT_SCHEMA.fields if f.name != "batch_id"])
_SORT_COLUMNS = ["received_at"] + [c for c in RAW_ATTEMPT_COLUMNS if c != "received_at"] + SOURCE_ID


def _keep_first_in_state(key, batches, state):
    """Per attempt: emit the earliest received valid copy once, ever; every
    other copy is a duplicate.  State holds one flag per attempt."""
    import pandas as pd

    parts = list(batches)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    emitted = state.exists and bool(state.get[0])
    reason = pdf["reason"].where(pdf["reason"].notna(), None).tolist()
    valid = [i for i, r in enumerate(reason) if r is None]
    if valid:
        ordered = pdf.iloc[valid].sort_values(_SORT_COLUMNS, kind="mergesort", na_position="last")
        first = pdf.index.get_loc(ordered.index[0])
        for i in valid:
            reason[i] = "duplicate"
        if not emitted:
            reason[first] = None
            state.update((True,))
    status = [STATUS_SILVER if r is None else STATUS_QUARANTINE for r in reason]
    yield pdf.assign(reason=reason, status=status)[[f.name for f in _STATEFUL_SCHEMA.fields]]


def start_silver_stream_stateful(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                                 available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """The same cleaning with the emitted-attempt flags kept in the streaming
    state store (one small row per attempt, RocksDB-backed on a cluster)
    instead of probing earlier output: each micro-batch costs its own rows
    only, however long the stream has run.  Rows go to an exactly-once file
    sink partitioned by status; read it with read_silver_output as well."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    parsed = parse_landed(read_landed(spark, landing_dir, max_files_per_trigger))
    out = parsed.groupBy("attempt_id").applyInPandasWithState(
        _keep_first_in_state, _STATEFUL_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    w = (out.withColumn("batch_id", F.lit(None).cast("long"))
         .writeStream.format("parquet").outputMode("append").partitionBy("status")
         .option("checkpointLocation", checkpoint).option("path", output_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
