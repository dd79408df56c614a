"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and gives what it keeps of `docs`; `root` is the folder
of the corpus tables.  All stages but the last return the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import decontamination, line_dedup, ngram_join, packing, quality
from seatwise.llm.storage import keep_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base rules or don't read like the trusted ones."""
    return quality.good_documents(docs, quality.trusted_ids(spark.read.parquet(f"{root}/labels.parquet")))


def _numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of `docs` with `_row`, a number for each row that rises with doc_id; rows without an id come last.

    Ids may be missing or come again, with the same text or another one.
    """
    return keep_table(docs.sort(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id()))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier row has; rows of which nothing is left go."""
    rows = _numbered(docs).withColumnsRenamed({"doc_id": "_doc_id", "_row": "doc_id"})
    cut = line_dedup.line_dedup(rows).where((F.size("removed_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed)
    return cut.drop("doc_id").withColumnRenamed("_doc_id", "doc_id").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of rows that are linked by sharing 80% of their five-word shingles, keep the one with the smallest id."""
    rows = _numbered(docs)
    groups = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), n=5, percent=80)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = keep_table(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
