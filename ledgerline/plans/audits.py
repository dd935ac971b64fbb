"""Audits across states and sources: net changes, lost changes, shared keys, and payment timelines.

Sequences follow log order.  They are cut into ranges of (key, position), so a
row that changed a million times is compared by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import row_images
from ledgerline.operators.merge import base_rows, is_tombstone, key_columns
from ledgerline.operators.ordered import last_before, next_in_order
from ledgerline.plans.common import catalog, declared_tables, valid_changes
from ledgerline.plans.history import epoch_ms, position
from ledgerline.plans.replication import change_rows, replicated_table
from ledgerline.sinks.paths import run_dir
from ledgerline.sources.catalog import Catalog
from ledgerline.tables import TableSpec


def unequal_columns(names: list[str], left: Column, right: Column) -> Column:
    """Those of ``names`` in which two structs differ, in the given order; two NULLs are equal."""
    return F.array_compact(F.array(*[F.when(~left[n].eqNullSafe(right[n]), F.lit(n)) for n in names]))


# ---------------------------------------------------------------------------
# Net changes between two moments


def net_changes(cat: Catalog, table: str, from_ms: int, to_ms: int) -> DataFrame:
    """Rows that differ between the states of ``table`` at two moments, with the kind of difference.

    Both states come from one pass: per key, the last image committed before each of
    the two moments.
    """
    spec = cat.spec(table)
    keys = key_columns(spec)
    rows = base_rows(cat.warehouse(table), spec).unionByName(change_rows(cat, spec, committed_before_ms=to_ms))
    names = [c for c in spec.column_names if c != spec.key]
    alive = F.col("_kind").isNull() | ~is_tombstone(F.col("_kind"))
    image = F.struct(alive.alias("alive"), *names)
    old = F.col("_commit_ms").isNull() | (F.col("_commit_ms") < from_ms)
    ranked = rows.select(*keys, image.alias("image"), "_order", F.when(old, F.col("_order")).alias("_old_order"))
    states = ranked.groupBy(*keys).agg(F.max_by("image", "_old_order").alias("old"), F.max_by("image", "_order").alias("new"))
    was, now = F.coalesce(F.col("old.alive"), F.lit(False)), F.col("new.alive")
    differs = F.size(unequal_columns(names, F.col("old"), F.col("new"))) > 0
    change = F.when(now & ~was, "insert").when(was & ~now, "delete").when(was & now & differs, "update")
    return states.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *[F.col(c) if c == spec.key else F.when(now, F.col("new")[c]).alias(c) for c in spec.column_names], "dbId", "change"
    )


def incremental_export(
    spark: SparkSession, data_dir: str, since: str = "2026-02-01T00:00:00Z", until: str = "2026-03-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Write the net changes of the payments table between two moments and return them.

    A copy of the older state that deletes the deleted keys and upserts the other rows
    holds the newer state.  Changes that cancel out are left out.
    """
    out_dir = out_dir or run_dir(spark, "incremental_export")
    net_changes(catalog(spark, data_dir), "transaction", epoch_ms(since), epoch_ms(until)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Holes in the captured history


def _sides(cat: Catalog, table: str) -> DataFrame:
    """Per distinct valid change and key it carries: the row found under the key, and the row left under it."""
    spec = cat.spec(table)
    names = [c for c in spec.column_names if c != spec.key]
    images = row_images(valid_changes(cat, table), spec)
    change = ["dbId", "log_file", "log_pos", "log_row", "op", "commit_ms"]
    image = F.struct(*names)
    before = F.max(F.when(F.col("image_sub") == 0, image)).alias("before")
    after = F.max(F.when(F.col("image_sub") == 1, image)).alias("after")
    sides = images.groupBy(spec.key, *change).agg(before, after)
    # A snapshot read shows the row that the source had; an insert found none.
    found = F.when(F.col("op") == "r", F.col("after")).otherwise(F.col("before"))
    return sides.select(F.col(spec.key).alias("pk"), *change, found.alias("found"), F.col("after").alias("left"))


def lost_changes(cat: Catalog, table: str) -> DataFrame:
    """Where a change found another row under its key than the change before it had left there."""
    spec = cat.spec(table)
    names = [c for c in spec.column_names if c != spec.key]
    sides = _sides(cat, table).withColumn("_pos", position(sub=False))
    sides = sides.withColumn("_this", F.struct("found", "log_file", "log_pos", "log_row", "commit_ms"))
    pairs = next_in_order(sides.select("pk", "dbId", "_pos", "left", "commit_ms", "_this"), ["pk", "dbId"], ["_pos"], ["_this"], prefix="next")
    left, found, nxt = F.col("left"), F.col("next_this.found"), F.col("next_this")
    differing = F.when(left.isNotNull() & found.isNotNull(), unequal_columns(names, left, found)).otherwise(F.array().cast("array<string>"))
    lost = F.when(left.isNull() & found.isNotNull(), "insert").when(left.isNotNull() & found.isNull(), "delete").when(F.size("differing_columns") > 0, "update")
    return pairs.where(nxt.isNotNull()).withColumn("differing_columns", differing).withColumn("lost", lost).where("lost is not null").select(
        F.lit(table).alias("table_name"),
        "dbId",
        F.col("pk").cast("bigint").alias("pk"),
        nxt["log_file"].alias("log_file"),
        nxt["log_pos"].alias("log_pos"),
        nxt["log_row"].alias("log_row"),
        "lost",
        "differing_columns",
        F.timestamp_millis("commit_ms").alias("lost_after"),
        F.timestamp_millis(nxt["commit_ms"]).alias("lost_before"),
    )


def lost_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the replicated tables whose captured history has a hole, to be read again from the source."""
    cat = catalog(spark, data_dir)
    return reduce(DataFrame.unionByName, [lost_changes(cat, t) for t in declared_tables(cat)])


# ---------------------------------------------------------------------------
# Keys that several sources use


def diverging_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary keys under which several source databases hold different rows.

    A column diverges if its least and greatest value differ, or if only some rows have
    one, so rows combine before the shuffle and never meet as a group.
    """
    names = [c for c in spec.column_names if c != spec.key]
    measures = [F.struct(F.min(n).alias("low"), F.max(n).alias("high"), F.count(n).alias("n")).alias(f"_{i}") for i, n in enumerate(names)]
    keys = rows.groupBy(spec.key).agg(F.array_sort(F.collect_set("dbId")).alias("db_ids"), F.count("*").alias("_rows"), *measures)

    def diverges(i: int) -> Column:
        m = F.col(f"_{i}")
        return (m["n"] > 0) & ((m["n"] < F.col("_rows")) | (m["low"] != m["high"]))

    differing = F.array_compact(F.array(*[F.when(diverges(i), F.lit(n)) for i, n in enumerate(names)]))
    return keys.where(F.size("db_ids") > 1).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("pk"), "db_ids", differing.alias("differing_columns")
    ).where(F.size("differing_columns") > 0)


def cross_source_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the replicated tables that stand for different rows in different source databases."""
    cat = catalog(spark, data_dir)
    return reduce(DataFrame.unionByName, [diverging_keys(replicated_table(cat, t), cat.spec(t)) for t in declared_tables(cat)])


# ---------------------------------------------------------------------------
# Payment timelines

# The column of each table that names a payment.
PAYMENT_COLUMNS = {"transaction": "transactionID", "api_logs": "transaction_transactionID", "chargeback": "transactionId", "refund_requests": "transactionId"}


def _events(cat: Catalog, table: str) -> DataFrame:
    """One row per change of ``table`` and payment that one of its images names."""
    spec, column = cat.spec(table), PAYMENT_COLUMNS[table]
    before, after, is_delete = F.col("before"), F.col("after"), F.col("op") == "d"
    # An image that the op does not need is none.
    named = F.array(F.when(F.col("op").isin("u", "d"), before[column]), F.when(~is_delete, after[column]))
    pk = F.when(is_delete, before[spec.key]).otherwise(after[spec.key])
    keep = ["op", "log_file", "commit_ms", pk.alias("pk"), F.array_distinct(F.array_compact(named)).alias("_payments")]
    if table == "transaction":
        keep += [before["status"].alias("_old_status"), after["status"].alias("_new_status")]
    changes = valid_changes(cat, table, keep=keep)
    events = changes.select("*", F.explode("_payments").alias("transactionID"))
    if table == "transaction":
        # What the payment's row is after the change: gone if it was deleted or moved to another key.
        lives = ~is_delete & (F.col("transactionID") == F.col("pk"))
        state = F.struct(F.when(lives, F.col("_new_status").cast("int")).alias("status"))
    else:
        state = F.lit(None).cast("struct<status:int>")
    return events.select(
        "dbId", "transactionID", "log_file", "log_pos", "log_row", F.lit(table).alias("table_name"), "pk", "op", "commit_ms", state.alias("_state")
    )


def payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of every payment in log order, with the payment's status right after it."""
    cat = catalog(spark, data_dir)
    events = reduce(DataFrame.unionByName, [_events(cat, t) for t in declared_tables(cat)])
    order = ["log_file", "log_pos", "log_row", "table_name"]
    placed = last_before(events, ["dbId", "transactionID"], order, {"_previous_ms": F.col("commit_ms"), "_earlier": F.col("_state")}, number="event_no")
    base = cat.warehouse("transaction").select("dbId", "transactionID", F.col("status").cast("int").alias("_base_status"))
    state = F.coalesce("_state", "_earlier")
    return placed.join(base, ["dbId", "transactionID"], "left").select(
        "dbId",
        "transactionID",
        "event_no",
        "table_name",
        F.col("pk").cast("bigint").alias("pk"),
        "op",
        F.timestamp_millis("commit_ms").alias("commit_time"),
        (F.col("commit_ms") - F.col("_previous_ms")).alias("since_previous_ms"),
        F.when(state.isNotNull(), state["status"]).otherwise(F.col("_base_status")).alias("payment_status"),
    )
