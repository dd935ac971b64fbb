"""Small change feeds built by the tests, in the envelope of the real feeds.

The tests use a cut-down ``chargeback`` table (key, status, amount, created
date) so every case fits in a few rows.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

IMAGE = "struct<chargebackId:bigint,status:string,amount:string,createdDate:string>"
FEED_SCHEMA = (
    "feed_partition int, feed_offset bigint, landed_at timestamp, op string, ts_ms bigint, "
    "source struct<db:string,table:string,server_id:bigint,file:string,pos:bigint,row:int,snapshot:string,ts_ms:bigint>, "
    f"before {IMAGE}, after {IMAGE}"
)
WH_SCHEMA = "chargebackId bigint, status string, amount decimal(11,2), createdDate timestamp_ntz, dbId int"
SPECS = [
    ("chargeback", 1, "chargebackId", "BIGINT", True, False),
    ("chargeback", 2, "status", "STRING", False, False),
    ("chargeback", 3, "amount", "DECIMAL(11,2)", False, False),
    ("chargeback", 4, "createdDate", "TIMESTAMP(0)", False, False),
]
SOURCES = [
    (1, "db_one", 11, "Asia/Karachi", "mysql-bin", True, dt.datetime(2024, 1, 1)),
    (2, "db_two", 22, "Asia/Karachi", "mysql-bin", True, dt.datetime(2024, 1, 1)),
]
BASE_MS = 1_767_225_600_000  # 2026-01-01T00:00:00Z


def img(key, status="a", amount="1.00", created=None):
    if key is None and status is None:
        return None
    return (key, status, amount, created)


class FeedBuilder:
    """Collects change records; positions and offsets increase as records are added."""

    def __init__(self, db: str = "db_two"):
        self.db = db
        self.records = []
        self.pos = 100
        self.offset = 0

    def add(self, op, before=None, after=None, *, db=None, file=None, pos=None, row=0, land_delay_ms=0,
            partition=0, offset=None, table="chargeback", commit_ms=None):
        self.pos = self.pos + 10 if pos is None else pos
        self.offset = self.offset + 1 if offset is None else offset
        commit = BASE_MS + self.pos * 1000 if commit_ms is None else commit_ms
        landed = dt.datetime.fromtimestamp((commit + land_delay_ms) / 1000, dt.timezone.utc).replace(tzinfo=None)
        source = (db or self.db, table, 22, file or "mysql-bin.000001", self.pos, row, "false", commit)
        self.records.append((partition, self.offset, landed, op, commit + 5, source, before, after))
        return self

    def copy_last(self):
        """Deliver the last record again with the same partition and offset (an exact copy)."""
        self.records.append(self.records[-1])
        return self

    def replay(self, index, delay_ms=60_000):
        """Deliver record ``index`` again later, at a new offset."""
        r = self.records[index]
        self.offset += 1
        landed = r[2] + dt.timedelta(milliseconds=delay_ms)
        self.records.append((r[0], self.offset, landed, *r[3:]))
        return self

    def frame(self, spark: SparkSession):
        return spark.createDataFrame(self.records, FEED_SCHEMA)


def write_dataset(spark: SparkSession, folder: str, feed: FeedBuilder, warehouse=()) -> str:
    """Write the tables a replication job reads into ``folder``; returns it."""
    os.makedirs(folder, exist_ok=True)
    feed.frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/chargeback_changes.parquet")
    spark.createDataFrame(list(warehouse), WH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/wh_chargeback.parquet"
    )
    spark.createDataFrame(
        SOURCES,
        "dbId int, db_name string, server_id bigint, server_time_zone string, binlog_prefix string, active boolean, onboarded_at timestamp",
    ).write.mode("overwrite").parquet(f"{folder}/source_databases.parquet")
    spark.createDataFrame(
        SPECS, "table_name string, ordinal int, column_name string, declared_type string, is_key boolean, is_instant boolean"
    ).write.mode("overwrite").parquet(f"{folder}/column_specs.parquet")
    return folder
