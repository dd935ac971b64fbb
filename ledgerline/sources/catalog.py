"""Access to the input tables of one dataset folder.

All tables are Parquet files named ``<table>.parquet`` under one folder: the
four change feeds, the warehouse tables as they stand before the feeds are
applied, the ``source_databases`` registry and the ``column_specs`` declared
schemas.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.files import modification_time
from ledgerline.tables import TableSpec, load_specs

# The registry of source databases is broadcast to every task; it lists the
# databases a deployment replicates from, so it is small by nature, and it is
# still counted before being broadcast.
MAX_BROADCAST_SOURCES = 100_000

_SPEC_CACHE: dict = {}
_SMALL_CACHE: dict = {}


class Catalog:
    """Reads the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))

    @cached_property
    def specs(self) -> dict[str, TableSpec]:
        # Declared schemas change rarely; reuse them while the file is unchanged.
        path = self.path("column_specs")
        stamp = (path, modification_time(self.spark, path))
        if stamp not in _SPEC_CACHE:
            _SPEC_CACHE[stamp] = load_specs(self.read("column_specs"))
        return _SPEC_CACHE[stamp]

    def spec(self, table: str) -> TableSpec:
        return self.specs[table]

    def feed(self, table: str) -> DataFrame:
        return self.read(self.spec(table).feed)

    def warehouse(self, table: str) -> DataFrame:
        return self.read(self.spec(table).warehouse)

    @cached_property
    def sources(self) -> DataFrame:
        """``source_databases`` with the columns the jobs use, size-checked for broadcast."""
        df = self.read("source_databases").select(
            F.col("dbId").cast("int").alias("dbId"),
            F.col("db_name"),
            F.col("server_time_zone"),
        )
        path = self.path("source_databases")
        stamp = (path, modification_time(self.spark, path))
        if stamp not in _SMALL_CACHE:
            _SMALL_CACHE[stamp] = df.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
        return F.broadcast(df) if _SMALL_CACHE[stamp] else df


def broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is, so the optimizer plans a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
