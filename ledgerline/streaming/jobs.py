"""Replication jobs run as Structured Streaming queries.

Each job drains the landed feed (``availableNow``) into a replica
under a folder of its own, then returns the replicated table.  Started again
on the same folder, a job carries on from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decode import utc_date_of_millis
from ledgerline.operators.merge import APPLY, RETAIN, visible
from ledgerline.plans.common import catalog, declared_tables
from ledgerline.sinks.paths import run_dir
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.messages import change_records
from ledgerline.streaming.replicate import COUNTS, AppliedCounts, TableReplication, replication_for
from ledgerline.tables import TABLE_NAMES

LATENCY_FIELD = [("latencyMs", "int")]

log = logging.getLogger(__name__)


def run_replication(
    cat: Catalog,
    table: str,
    root: str,
    *,
    deletes: str = RETAIN,
    start_ms: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> TableReplication:
    """Run one table's replication until the landed feed is drained."""
    rep = replication_for(cat, table, root, deletes=deletes, start_ms=start_ms, extra=extra)
    q = rep.start(feed_path or cat.path(rep.spec.feed), max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return rep


def replicate_table(spark: SparkSession, data_dir: str, table: str, root: str | None = None, **kw) -> DataFrame:
    cat = catalog(spark, data_dir)
    rep = run_replication(cat, table, root or run_dir(spark, f"replicate_{table}"), **kw)
    return rep.table()


def replicate_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the warehouse payments table in step with its change feed (streaming)."""
    return replicate_table(spark, data_dir, "transaction")


def replicate_api_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the warehouse API log in step with its change feed (streaming)."""
    return replicate_table(spark, data_dir, "api_logs")


def replicate_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the warehouse chargebacks in step with their change feed (streaming)."""
    return replicate_table(spark, data_dir, "chargeback")


def replicate_refund_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the warehouse refund requests in step with their change feed (streaming)."""
    return replicate_table(spark, data_dir, "refund_requests")


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the API log accepting ``latencyMs``, a column the source added later.

    The replica gains the column; rows whose image has no value for it and
    pre-loaded rows hold NULL.
    """
    return replicate_table(spark, data_dir, "api_logs", extra=LATENCY_FIELD)


def run_concurrently(
    reps: dict[str, TableReplication], feed_paths: dict[str, str], timeout_seconds: float | None = None
) -> dict[str, str]:
    """Start one streaming query per table at once and wait for each on its own.

    Returns the tables whose query failed, with the error class name; a
    failure neither stops nor holds up the other queries.  With
    ``timeout_seconds``, queries still running at the deadline are stopped
    and reported as ``Timeout``; their committed batches stay valid.
    """
    queries = {}
    failed: dict[str, str] = {}
    for table, rep in reps.items():
        try:
            queries[table] = rep.start(feed_paths[table], query_name=f"replicate_{table}_{uuid.uuid4().hex[:8]}")
        except Exception as exc:
            failed[table] = type(exc).__name__
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    for table, q in queries.items():
        try:
            if deadline is None:
                q.awaitTermination()
            elif not q.awaitTermination(max(0.0, deadline - time.monotonic())):
                q.stop()
                failed[table] = "Timeout"
        except Exception as exc:
            failed[table] = type(exc).__name__
    for table, error in sorted(failed.items()):
        log.warning("replication of %s failed (%s); the other tables completed", table, error)
    return failed


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the payments with deletes and key moves taking effect in the warehouse table."""
    return replicate_table(spark, data_dir, "transaction", deletes=APPLY)


def replicate_all_tables(
    spark: SparkSession, data_dir: str, root: str | None = None, timeout_seconds: float = 6 * 3600
) -> DataFrame:
    """Run the four table replications at once, one query and checkpoint each.

    The queries run concurrently in one application; each is awaited on its
    own, for ``timeout_seconds`` at most, so a failing or hanging table neither
    stops nor holds up the others.  Returns rows per table and source database;
    of a table that failed, those of its last committed batch.
    """
    cat = catalog(spark, data_dir)
    root = root or run_dir(spark, "replicate_all")
    reps = {table: replication_for(cat, table, f"{root}/{table}") for table in TABLE_NAMES}
    run_concurrently(reps, {t: cat.path(r.spec.feed) for t, r in reps.items()}, timeout_seconds)
    frames = [
        rep.table().groupBy("dbId").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "dbId", "row_count"
        )
        for table, rep in reps.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resume_replication(
    spark: SparkSession,
    data_dir: str,
    root: str,
    feed_path: str,
    max_files_per_trigger: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Start, or start again, the payments replication on the folder ``root``.

    The checkpoint under ``root`` records which landed files were processed;
    files landed while the job was down are picked up, and a batch that was
    written but not recorded is merged again with no effect.  Fields in
    ``extra`` that the job did not have before become new columns: rows keep
    NULL there until a change delivered from now on replaces them.
    """
    cat = catalog(spark, data_dir)
    rep = run_replication(cat, "transaction", root, feed_path=feed_path, max_files_per_trigger=max_files_per_trigger, extra=extra)
    return rep.table()


def replicate_messages(spark: SparkSession, data_dir: str, messages: DataFrame, root: str | None = None, table: str = "transaction") -> TableReplication:
    """Replicate from a stream of a change connector's JSON messages (column ``value``).

    Messages that cannot be read are quarantined with their text, bad records as in every replication.
    """
    cat = catalog(spark, data_dir)
    rep = replication_for(cat, table, root or run_dir(spark, f"replicate_{table}_messages"))
    rep.start(change_records(messages, rep.spec)).awaitTermination()
    return rep


WIDER_AMOUNTS = {"amount": "DECIMAL(13,2)", "payableAmount": "DECIMAL(13,2)", "feeAmount": "DECIMAL(13,2)"}


def reapply_quarantined_changes(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] = WIDER_AMOUNTS, root: str | None = None
) -> DataFrame:
    """Recover payment changes whose amounts were too large, by widening the table's money columns.

    The replication has run and quarantined those changes.  It is set up again on the same
    folder with wider types, which its stored rows are read with from then on, and applies
    from the quarantine what fits now, each change at its own place in the log.
    """
    cat = catalog(spark, data_dir)
    root = root or run_dir(spark, "reapply_quarantined")
    run_replication(cat, "transaction", root)
    wider = replication_for(cat, "transaction", root, spec=cat.spec("transaction").with_types(types))
    wider.reapply_quarantine()
    return wider.table()


def replica_batch_latency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replicate the payments in one micro-batch per day of landing; report each batch's volume and delay.

    A change counts in the first batch that holds a valid record of it.  Delays run from the
    changes' commit to the moment at which readers could first see the batch.
    """
    cat = catalog(spark, data_dir)
    rep = replication_for(cat, "transaction", root or run_dir(spark, "replica_batch_latency"))
    rep.timed = True
    feed = cat.feed("transaction")
    day = utc_date_of_millis(F.unix_millis("landed_at"))
    # One value per calendar day.
    days = sorted(r[0] for r in feed.select(day.alias("day")).distinct().collect())
    for number, date in enumerate(days):
        start = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        landed = (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + dt.timedelta(days=1)))
        rep.process(feed.where(landed), number)
    report = rep.batch_latency()
    return report.withColumn("batch_date", utc_date_of_millis(F.unix_millis("first_landed"))).select(
        "batch_date", "records_in", "images_applied", "first_commit", "last_commit", "version_at", "commit_ms", "min_delay_ms", "max_delay_ms"
    )


def sync_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Row images that replication applies per table, source database and change kind.

    The four feeds are read as streams.  Every batch stores the ids of the changes it holds;
    a change counts in the first batch that has it, so copies, replays, restarts and the cut
    into batches leave the totals alone.  The counts per batch are stored with the batch id.
    """
    cat = catalog(spark, data_dir)
    root = root or run_dir(spark, "sync_audit")
    counters = {t: AppliedCounts(spark, cat.spec(t), cat.sources, f"{root}/{t}") for t in declared_tables(cat)}
    failed = run_concurrently(counters, {t: cat.path(c.spec.feed) for t, c in counters.items()})
    if failed:
        raise RuntimeError(f"counting failed: {failed}")
    for counter in counters.values():
        counter.sync_counts().write.mode("append").parquet(f"{root}/sync_counts")
    counts = spark.read.schema(COUNTS).parquet(f"{root}/sync_counts").distinct()
    return counts.groupBy("table_name", "dbId", "kind").agg(F.sum("images").alias("images"))


def late_start_replication(
    spark: SparkSession, data_dir: str, start: str = "2026-03-01T00:00:00Z", root: str | None = None
) -> DataFrame:
    """Replicate payments from a point in the log, skipping earlier history.

    Per source database the start is the log position of its first change
    committed at or after ``start``, found when that change lands.  The start
    is kept in the job's folder, so restarts keep it.
    """
    from ledgerline.plans.history import epoch_ms

    cat = catalog(spark, data_dir)
    rep = run_replication(
        cat, "transaction", root or run_dir(spark, "late_start"), start_ms=epoch_ms(start)
    )
    return rep.table()


def _merchant_totals(rows: DataFrame, sign: int = 1) -> DataFrame:
    """What replica rows add to (or, with ``sign`` -1, take from) each merchant's totals."""
    live = visible(rows, APPLY).where(F.col("merchantID").isNotNull())
    return live.groupBy("merchantID").agg(
        (F.count(F.lit(1)) * sign).alias("transactions"),
        (F.coalesce(F.sum("amount"), F.lit(0)) * sign).cast("decimal(21,2)").alias("amount_sum"),
    )


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("merchantID").agg(
        F.sum("transactions").cast("bigint").alias("transactions"), F.sum("amount_sum").cast("decimal(21,2)").alias("amount_sum")
    )


def merchant_totals_job(cat: Catalog, root: str, table: str = "transaction") -> TableReplication:
    """A replication with deletes applied whose batches also keep per-merchant totals current.

    Every batch appends by how much it changes the totals: the new contribution
    of each touched row less its old one.  Totals therefore always equal those of
    the current table whatever the landing order, replays or batch boundaries.
    """
    rep = replication_for(cat, table, root, deletes=APPLY)
    rep.derived["merchant_totals"] = lambda old, new: _summed(_merchant_totals(new).unionByName(_merchant_totals(old, -1)))
    return rep


def current_totals(rep: TableReplication) -> DataFrame:
    """Merchants with at least one live row, with their count and amount."""
    totals = _merchant_totals(rep.rows(below=0))
    changes = rep.batches.read("merchant_totals")
    if changes is not None:
        # A batch that was tried twice has equal rows twice.
        changes = changes.dropDuplicates(["batch_id", "merchantID"])
        totals = _summed(totals.unionByName(changes.select(*totals.columns)))
    return totals.where(F.col("transactions") > 0)


def live_merchant_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running payment counts and amounts per merchant, kept current from the change stream."""
    cat = catalog(spark, data_dir)
    rep = merchant_totals_job(cat, root or run_dir(spark, "live_merchant_totals"))
    rep.start(cat.path(rep.spec.feed)).awaitTermination()
    return current_totals(rep)
