"""From raw documents to token ids, in stages that each read what the one before kept.

``STAGES`` lists them in order as (name, function); each function takes
(spark, docs, data_dir) and returns a DataFrame, which :func:`run` writes as
Parquet and reads again for the next stage.  All but the last return the
columns of ``documents``.  NULL and empty texts leave in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, line_dedup, near_duplicates, quality
from ledgerline.llm.jobs import is_contaminated
from ledgerline.sinks.paths import run_dir


def keep_fit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality.score(docs, quality.fit(docs, labels), keep=docs.columns).where("accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those left without a word go."""
    shorter = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return shorter.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    rows = docs.join(first.withColumnRenamed("doc_id", "_first"), F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than 5% of the words."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.contamination(docs, benchmark).where(is_contaminated()).select("doc_key").distinct()
    return docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(found, F.col("_key") == F.col("doc_key"), "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the byte offset at which each token ends."""
    return bpe.encode(docs, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality", keep_fit),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline_{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
