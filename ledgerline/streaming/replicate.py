"""Streaming replication: change feed in, warehouse table kept in step.

A Structured Streaming query reads the change feed and hands each micro-batch
to :class:`TableReplication`, which appends plain Parquet partitions
``<table>/batch_id=<n>`` under the job's folder:

* ``quarantine``: the batch's bad records, whole, with the reason;
* ``applied``: the id of each change that the batch holds, for counting;
* further derived tables (such as totals), if the job keeps any;
* ``changes``: the last image per key.  It is written last; when Spark has marked
  it as written in whole, the batch is complete, and readers leave out the
  partitions of other batches.

A crash between writing a batch and Spark's recording it in the checkpoint makes
Spark run the batch again on restart; it is complete already and nothing is done.
What a failed attempt may have left in a partition is written again beside it:
every reader takes equal rows once.

The table itself is the latest row per key over the warehouse table as it was
before the feed and all changes.  Counts of applied images follow from ``applied``
by taking each change in the first batch that holds it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.changes import CHANGE_ID, applicable_records, can_apply, landing_order, reject_reason, row_images, tag_source, table_records
from ledgerline.operators.merge import (
    RETAIN,
    base_rows,
    data_columns,
    image_rows,
    key_columns,
    latest_per_key,
    upsert,
    visible,
)
from ledgerline.plans.replication import LANDING, start_positions
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.files import exists, list_files, modification_time, read_text, write_text
from ledgerline.sources.streams import file_stream
from ledgerline.tables import TableSpec

COUNTS = "table_name string, dbId int, kind string, images bigint, batch_id int"
RECORD = ["feed_partition", "feed_offset", "landed_at", "op", "ts_ms", "source", "before", "after"]
APPLIED, UNREADABLE = "applied", "unreadable"

# From the old and the new rows of the keys that a batch touches, the rows it adds to a derived table.
Derivation = Callable[[DataFrame, DataFrame], DataFrame]


def image_kinds(op: Column) -> Column:
    """The kinds of row images that a change with this ``op`` gives."""
    after_only, both = F.array(F.lit("+I")), F.array(F.lit("-U"), F.lit("+U"))
    return F.when(op.isin("c", "r"), after_only).when(op == "u", both).otherwise(F.array(F.lit("-D")))


class BatchFolder:
    """Parquet tables with one partition for each batch, complete when the one named ``last`` is."""

    def __init__(self, spark: SparkSession, root: str, last: str):
        self.spark, self.root, self.last = spark, root.rstrip("/"), last

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def append(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("append").parquet(self.path(table, batch_id))

    def complete(self) -> list[int]:
        names = (n.partition("=") for n in list_files(self.spark, f"{self.root}/{self.last}", dirs=True))
        found = sorted(int(n) for key, _, n in names if key == "batch_id")
        # Only the newest batches can be incomplete: the next one starts when this one is done.
        while found and not exists(self.spark, f"{self.path(self.last, found[-1])}/_SUCCESS"):
            found.pop()
        return found

    def completed_at(self) -> DataFrame:
        """When each complete batch could first be read: one row for each batch."""
        rows = [(n, modification_time(self.spark, f"{self.path(self.last, n)}/_SUCCESS")) for n in self.complete()]
        return self.spark.createDataFrame(rows, "batch_id int, version_ms bigint")

    def read(self, table: str, schema: StructType | str | None = None, below: int | None = None) -> DataFrame | None:
        """``table`` with ``batch_id``, over all complete batches or those before ``below``; None if there are none.

        With a ``schema``, columns that older batches lack are NULL, and narrower types are widened.
        """
        paths = [self.path(table, n) for n in self.complete() if below is None or n < below]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", True)
        return reader.parquet(*paths)


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per change in ``records``: its id, op and commit time, of the delivery that landed first."""
    first = records.groupBy(*CHANGE_ID).agg(F.max_by(F.struct("op", "commit_ms"), landing_order()).alias("_first"))
    return first.select(*CHANGE_ID, "_first.*")


def counted_changes(applied: DataFrame) -> DataFrame:
    """Each change once, in the first batch that holds it: batch_id, dbId, op, commit_ms."""
    first = applied.groupBy(*CHANGE_ID).agg(F.min_by(F.struct("batch_id", "op", "commit_ms"), "batch_id").alias("_first"))
    return first.select("dbId", "_first.*")


@dataclass
class TableReplication:
    """State and per-batch logic of one table's replication job."""

    spark: SparkSession
    spec: TableSpec
    sources: DataFrame
    root: str
    deletes: str = RETAIN
    preload: DataFrame | None = None
    start_ms: int | None = None
    extra: Sequence[tuple[str, str]] = ()
    derived: dict[str, Derivation] = field(default_factory=dict)
    timed: bool = False

    @property
    def batches(self) -> BatchFolder:
        return BatchFolder(self.spark, self.root, last="changes")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    # -- start position -------------------------------------------------

    def keep_start(self) -> None:
        """Store the start time on first start; a restart keeps the stored one."""
        if self.start_ms is None:
            return
        path = f"{self.root}/start_ms"
        if not exists(self.spark, path):
            write_text(self.spark, path, str(self.start_ms))
        self.start_ms = int(read_text(self.spark, path))

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        """What batches before this one stored under ``name``."""
        found = self.batches.read(name, below=batch_id)
        return None if found is None else found.drop("batch_id")

    def from_start(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records at or after their database's start position, as far as it is known by now.

        A database gets its position with the first qualifying change that
        lands.  Records before it are set aside; should a qualifying change at
        an earlier position land later, the start moves there and the set-aside
        records from there on are applied too.
        """
        known, skipped = self._earlier("start_positions", batch_id), self._earlier("before_start", batch_id)
        found = start_positions(records, self.start_ms)
        if known is not None:
            found = found.unionByName(known)
        self.batches.append(found.groupBy("dbId").agg(F.min("_start").alias("_start")), "start_positions", batch_id)
        starts = self.spark.read.parquet(self.batches.path("start_positions", batch_id)).distinct()
        after = F.struct("log_file", "log_pos", "log_row") >= F.col("_start")
        placed = records.join(starts, "dbId", "left")
        self.batches.append(placed.where(~F.coalesce(after, F.lit(False))).drop("_start"), "before_start", batch_id)
        kept = placed.where(after).drop("_start")
        if skipped is not None:
            moved = starts if known is None else starts.join(known.groupBy("dbId").agg(F.min("_start").alias("_known")), "dbId", "left").where(
                F.col("_known").isNull() | (F.col("_start") < F.col("_known"))
            ).drop("_known")
            kept = kept.unionByName(skipped.join(moved, "dbId").where(after).drop("_start"), allowMissingColumns=True)
        return kept

    def record_schema_changes(self) -> None:
        """Record undeclared fields that this job accepts as new columns, each once per job folder."""
        known = set()
        if exists(self.spark, f"{self.root}/schema_changes"):
            known = {r.field_name for r in self.schema_changes().collect()}
        rows = [(self.spec.name, name, type_name, "added") for name, type_name in self.extra if name not in known]
        if rows:
            added = self.spark.createDataFrame(rows, "table_name string, field_name string, field_type string, change string")
            added.write.mode("append").parquet(f"{self.root}/schema_changes")

    def schema_changes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/schema_changes")

    # -- one micro-batch ------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's changes and what follows from them; the changes complete it."""
        spark, spec, batches = self.spark, self.spec, self.batches
        if batch_id in batches.complete():
            return
        # Jobs of this table run in their own scheduler pool (used under the FAIR
        # scheduler), so tables sharing an application get fair shares.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"replicate_{spec.name}")
        began = time.time_ns() // 1_000_000
        records = tag_source(table_records(batch, spec.name), self.sources, how="left")
        good = records.where(can_apply(spec, records))
        if self.start_ms is not None:
            good = self.from_start(good, batch_id)
        beside = {"quarantine": self.rejected(batch, records), APPLIED: first_deliveries(good)}
        if self.timed:
            figures = batch.agg(F.count("*").alias("records_in"), F.min("landed_at").alias("first_landed"))
            beside["figures"] = figures.withColumn("began_ms", F.lit(began))
        # Small tables are written side by side, while the changes are being planned.
        with ThreadPoolExecutor(len(beside)) as pool:
            writes = [pool.submit(batches.append, rows, table, batch_id) for table, rows in beside.items()]
            images = image_rows(row_images(good, spec, carry=LANDING, extra=self.extra), spec, self.extra)
            last = latest_per_key(images, key_columns(spec))
            for write in writes:
                write.result()
        if self.derived:
            batches.append(last, "touched", batch_id)
            last = spark.read.schema(self.row_schema).parquet(batches.path("touched", batch_id))
            old, new = self._touched(last, batch_id)
            for table, derive in self.derived.items():
                batches.append(derive(old, new), table, batch_id)
        batches.append(last, "changes", batch_id)

    def rejected(self, batch: DataFrame, records: DataFrame) -> DataFrame:
        """Records of the batch that cannot be applied, whole, with the reason and a hash that identifies them."""
        judged = records.withColumn("reason", reject_reason(self.spec, records, include_timestamps=False))
        text = F.lit(None).cast("string").alias("message")
        bad = judged.where(F.col("reason").isNotNull()).select(*RECORD, "db_name", "reason", text)
        if UNREADABLE in batch.columns:
            broken = batch.where(F.col(UNREADABLE).isNotNull())
            bad = bad.unionByName(broken.select(*RECORD, F.lit(None).cast("string").alias("db_name"), F.lit(UNREADABLE).alias("reason"), F.col(UNREADABLE).alias("message")))
        return bad.select(F.lit(self.spec.name).alias("feed_name"), "*", F.xxhash64(*RECORD, "message").alias("record_hash"))

    def _touched(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Rows of the keys in ``changes`` before and after the batch."""
        keys = key_columns(self.spec)
        old = self.rows(below=batch_id).join(changes.select(*keys), keys, "left_semi")
        return old, upsert(old, changes, keys)

    # -- the streaming query --------------------------------------------

    def start(
        self,
        feed: str | DataFrame,
        *,
        available_now: bool = True,
        max_files_per_trigger: int | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query on landed Parquet files, or on any streaming DataFrame of change records."""
        self.keep_start()
        self.record_schema_changes()
        stream = feed if isinstance(feed, DataFrame) else file_stream(self.spark, feed, max_files_per_trigger=max_files_per_trigger)

        def run(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, batch_id)

        writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", self.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    # -- reading results --------------------------------------------------

    @property
    def row_schema(self) -> StructType:
        return self._no_rows().schema

    def _no_rows(self) -> DataFrame:
        return base_rows(self.spark.createDataFrame([], self.spec.schema), self.spec, self.extra)

    def rows(self, below: int | None = None) -> DataFrame:
        """The latest row per key, deleted ones included, after all batches or those before ``below``."""
        schema = self.row_schema
        rows = self._no_rows() if self.preload is None else base_rows(self.preload, self.spec, self.extra)
        stored = [self.batches.read("changes", schema, below)]
        if below is None:
            stored.append(self.recovery.batches.read("changes", schema))
        for changes in stored:
            if changes is not None:
                rows = rows.unionByName(changes.select(*schema.names))
        return latest_per_key(rows, key_columns(self.spec))

    def table(self) -> DataFrame:
        """The replicated table as readers see it (declared columns, dbId, accepted extras)."""
        return visible(self.rows(), self.deletes).select(*data_columns(self.spec, self.extra))

    def sync_counts(self) -> DataFrame:
        """Images applied per batch, source database and kind; a change counts in the first batch that holds it."""
        applied = self.batches.read(APPLIED)
        if applied is None:
            return self.spark.createDataFrame([], COUNTS)
        images = counted_changes(applied).select("batch_id", "dbId", F.explode(image_kinds(F.col("op"))).alias("kind"))
        counts = images.groupBy("dbId", "kind", "batch_id").agg(F.count("*").alias("images"))
        return counts.select(F.lit(self.spec.name).alias("table_name"), "dbId", "kind", "images", "batch_id")

    def batch_latency(self) -> DataFrame:
        """What came in and was applied per batch, and how long it took from commit to replica (needs ``timed``)."""
        images = counted_changes(self.batches.read(APPLIED)).groupBy("batch_id").agg(
            F.sum(F.size(image_kinds(F.col("op")))).alias("images_applied"), F.min("commit_ms").alias("first_ms"), F.max("commit_ms").alias("last_ms")
        )
        # A batch that was tried twice has two equal counts; the last attempt wrote what is read.
        figures = self.batches.read("figures").groupBy("batch_id").agg(F.max_by(F.struct("records_in", "first_landed"), "began_ms").alias("f"), F.max("began_ms").alias("began_ms"))
        version = F.col("version_ms")
        return figures.join(self.batches.completed_at(), "batch_id").join(images, "batch_id", "left").select(
            "batch_id",
            "f.first_landed",
            "f.records_in",
            F.coalesce("images_applied", F.lit(0).cast("bigint")).alias("images_applied"),
            F.timestamp_millis("first_ms").alias("first_commit"),
            F.timestamp_millis("last_ms").alias("last_commit"),
            F.timestamp_millis(version).alias("version_at"),
            F.greatest(version - F.col("began_ms"), F.lit(0)).alias("commit_ms"),
            (version - F.col("last_ms")).alias("min_delay_ms"),
            (version - F.col("first_ms")).alias("max_delay_ms"),
        )

    # -- quarantined records ----------------------------------------------

    @property
    def recovery(self) -> TableReplication:
        """The part of this replica that holds changes recovered from the quarantine."""
        return replace(self, root=f"{self.root}/recovered", preload=None, start_ms=None, derived={}, timed=False)

    def quarantine(self) -> DataFrame:
        """Records that could not be applied and were not recovered since, each once."""
        found = self.batches.read("quarantine")
        if found is None:
            return self.spark.createDataFrame([], "feed_name string, reason string, record_hash bigint")
        found = found.drop("batch_id").dropDuplicates(["record_hash"])
        released = BatchFolder(self.spark, self.recovery.root, last="released").read("released")
        return found if released is None else found.join(released.select("record_hash"), "record_hash", "left_anti").select(*found.columns)

    def reapply_quarantine(self) -> None:
        """Apply the quarantined records that fit the declared types by now; the others stay quarantined.

        Each change takes its own place in log order, so it never replaces a later image, and doing
        this again changes nothing.
        """
        if not self.batches.complete():
            return
        kept = self.quarantine()
        recovery, number = self.recovery, len(self.recovery.batches.complete())
        recovery.process(kept.select(*RECORD), number)
        still_bad = recovery.batches.read("quarantine").where(F.col("batch_id") == number)
        released = kept.where(F.col("reason") != UNREADABLE).select("record_hash").join(still_bad.select("record_hash"), "record_hash", "left_anti")
        recovery.batches.append(released, "released", number)


@dataclass
class AppliedCounts(TableReplication):
    """Stores per batch which changes replication applies, without the changes themselves."""

    @property
    def batches(self) -> BatchFolder:
        return BatchFolder(self.spark, self.root, last=APPLIED)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id not in self.batches.complete():
            self.batches.append(first_deliveries(applicable_records(batch, self.spec, self.sources)), APPLIED, batch_id)


def replication_for(
    cat: Catalog,
    table: str,
    root: str,
    *,
    deletes: str = RETAIN,
    preload: bool = True,
    start_ms: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
    spec: TableSpec | None = None,
) -> TableReplication:
    """The replication of ``table``; ``spec`` replaces its declared schema, for instance by wider types."""
    spec = spec or cat.spec(table)
    return TableReplication(
        spark=cat.spark,
        spec=spec,
        sources=cat.sources,
        root=root,
        deletes=deletes,
        preload=cat.warehouse(table) if preload else None,
        start_ms=start_ms,
        extra=extra,
    )
