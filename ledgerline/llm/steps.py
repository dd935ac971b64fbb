"""Intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sinks.paths import run_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The table survives the loss of executors, and the shuffle files behind it are
    removed once it is written, so a job's disk use follows its largest step.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.parquet(path)
