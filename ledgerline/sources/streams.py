"""Structured Streaming readers for landed change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.files import is_file, parent_and_name


def file_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landed at ``path`` (a folder, or one file whose folder is watched).

    The schema has every field of the files landed so far.
    """
    schema = spark.read.option("mergeSchema", True).parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = parent_and_name(spark, path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
