"""Replication results as one-shot batch jobs taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.common import catalog
from ledgerline.plans.replication import latest_images


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table rebuilt from its change feed alone, with the kind of the last image."""
    return latest_images(catalog(spark, data_dir), "transaction")
