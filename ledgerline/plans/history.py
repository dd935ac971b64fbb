"""Row history from the change feeds: versions, past states, key moves and audits.

Each job starts from the distinct valid changes of a feed (copies and
replays folded, bad records left out) and orders them by log position.
Per-key aggregates (first or last change of a key) are combinable and are
computed with partial aggregation before the shuffle, so hot keys stay cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.decode import utc_date_of_millis
from ledgerline.functions.text import normalize_code
from ledgerline.operators.changes import INSERT, row_images
from ledgerline.operators.merge import APPLY, RETAIN, is_tombstone
from ledgerline.operators.ordered import next_in_order
from ledgerline.plans.common import catalog, valid_changes
from ledgerline.operators.merge import base_rows
from ledgerline.plans.replication import change_rows, replicated_rows, replicated_table
from ledgerline.sources.catalog import Catalog
from ledgerline.sinks.paths import run_dir, shared_root

UTC = dt.timezone.utc


def epoch_ms(value: str | dt.datetime) -> int:
    """Epoch milliseconds of a UTC instant given as ISO text or an aware/naive-UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return int(value.timestamp() * 1000)


def position(sub: bool = True) -> Column:
    cols = ["log_file", "log_pos", "log_row"] + (["image_sub"] if sub else [])
    return F.struct(*cols)


def key_images(cat: Catalog, table: str, carry=()) -> DataFrame:
    """Typed row images of the distinct valid changes of ``table``."""
    spec = cat.spec(table)
    return row_images(valid_changes(cat, table), spec, carry=list(carry))


# ---------------------------------------------------------------------------
# Past states


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """The payments table as the source held it at ``as_of`` (UTC).

    Starts from the warehouse table and applies, with deletes taking effect,
    only changes committed before ``as_of``, however early they landed.
    """
    cat = catalog(spark, data_dir)
    return replicated_table(cat, "transaction", deletes=APPLY, committed_before_ms=epoch_ms(as_of))


def versions(cat: Catalog, table: str = "transaction") -> DataFrame:
    """Validity intervals of every row version (SCD type 2).

    Each after image opens a version of its (key, dbId); the next change in
    log order that carries the same key in either image closes it.
    """
    spec = cat.spec(table)
    imgs = key_images(cat, table).withColumnRenamed(spec.key, "_key")
    imgs = imgs.withColumn("_pos", position()).withColumn("_change", F.struct("commit_ms", "op"))
    nxt = next_in_order(imgs, ["_key", "dbId"], ["_pos"], ["_change"])
    # The row after an after image always belongs to a later change.
    return nxt.where(F.col("image_sub") == 1).select(
        F.col("_key").alias(spec.key),
        "dbId",
        "log_file",
        "log_pos",
        "log_row",
        *[c for c in spec.column_names if c != spec.key],
        F.timestamp_millis("commit_ms").alias("valid_from"),
        F.timestamp_millis(F.col("next__change.commit_ms")).alias("valid_to"),
        F.col("next__change.op").alias("closed_by"),
    )


def scd2_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the payment version history and return it."""
    cat = catalog(spark, data_dir)
    hist = versions(cat).select(
        "transactionID", "dbId", "log_file", "log_pos", "log_row", "status", "amount", "merchantID",
        "valid_from", "valid_to", "closed_by",
    )
    out_dir = out_dir or run_dir(spark, "scd2_history")
    hist.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long payments stay in each status, from closed versions."""
    cat = catalog(spark, data_dir)
    closed = versions(cat).where(F.col("valid_to").isNotNull())
    secs = (F.unix_millis("valid_to") - F.unix_millis("valid_from")) / F.lit(1000.0)
    return closed.groupBy("dbId", "status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg(secs).cast("double").alias("avg_seconds"),
        F.max(secs).cast("double").alias("max_seconds"),
    )


def daily_live_row_counts(
    spark: SparkSession, data_dir: str, first_day: str = "2026-01-01"
) -> DataFrame:
    """Rows alive per source database at the end of each UTC day.

    Equivalent to a snapshot at the start of every following day, computed
    in one pass: per key and day the last image of that day; a running
    maximum over the key's days (a few hundred rows at most per key) gives
    the row's state at each day's end; state changes become +1/-1 deltas,
    summed per database and day and accumulated over the calendar.
    """
    cat = catalog(spark, data_dir)
    start = dt.date.fromisoformat(first_day)
    spec = cat.spec("transaction")
    changes = change_rows(cat, spec).select(
        spec.key, "dbId", "_order", "_kind", utc_date_of_millis(F.col("_commit_ms")).alias("_day")
    )
    base = base_rows(cat.warehouse("transaction"), spec).select(
        spec.key, "dbId", "_order", "_kind", F.lit(start).alias("_day")
    )
    first = F.lit(start)
    events = changes.unionByName(base).withColumn("_day", F.greatest("_day", first))
    alive = F.col("_kind").isNull() | ~is_tombstone(F.col("_kind"))
    per_day = events.groupBy(spec.key, "dbId", "_day").agg(
        F.max_by(alive, F.col("_order")).alias("_alive_day"), F.max("_order").alias("_last_order")
    )
    w = Window.partitionBy(spec.key, "dbId").orderBy("_day")
    state = per_day.withColumn(
        "_state", F.max(F.struct(F.col("_last_order"), F.col("_alive_day"))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        )["_alive_day"]
    )
    state = state.withColumn("_prev", F.lag("_state", 1, False).over(w))
    deltas = (
        state.where(F.col("_state") != F.col("_prev"))
        .groupBy("dbId", "_day")
        .agg(F.sum(F.when(F.col("_state"), 1).otherwise(-1)).alias("_delta"))
    )
    # The calendar's last day is one scalar, read back to the driver.
    last_day = valid_changes(cat, "transaction").agg(utc_date_of_millis(F.max("commit_ms"))).first()[0]
    if last_day is None or last_day < start:
        return spark.createDataFrame([], "day date, dbId int, rows bigint")
    calendar = F.explode(F.sequence(first, F.lit(last_day))).alias("day")
    # One row per database and calendar day: databases x days, a few thousand rows.
    grid = deltas.select("dbId").distinct().select("dbId", calendar)
    counts = grid.join(deltas.withColumnRenamed("_day", "day"), on=["dbId", "day"], how="left")
    running = Window.partitionBy("dbId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("rows", F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running).cast("bigint"))
        .where(F.col("rows") > 0)
        .select("day", "dbId", "rows")
    )


# ---------------------------------------------------------------------------
# Keys


def key_lineage(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Map each old payment key to the key its row finally lives under.

    Follows key-changing updates hop by hop.  Each round is one join of the
    open chains with the key changes, and the loop ends when no chain moves;
    the number of rounds is the longest chain, and each round's frontier is
    checkpointed so lineage stays short.
    """
    cat = catalog(spark, data_dir)
    spec = cat.spec(table)
    k = spec.key
    keep = ["op", "log_file", "commit_ms", F.col("before")[k].alias("old_key"), F.col("after")[k].alias("new_key")]
    moves = (
        valid_changes(cat, table, keep=keep)
        .where((F.col("op") == "u") & (F.col("old_key") != F.col("new_key")))
        .select("dbId", "old_key", "new_key", position(sub=False).alias("pos"), "commit_ms")
    )
    shared_root(spark)
    moves = moves.checkpoint()
    first_out = moves.groupBy("dbId", "old_key").agg(F.min("pos").alias("_first_out"))
    starts = first_out.join(
        moves.select("dbId", F.col("new_key").alias("old_key"), F.col("pos").alias("_in_pos")),
        on=["dbId", "old_key"],
        how="left",
    ).groupBy("dbId", "old_key", "_first_out").agg(
        F.count_if(F.col("_in_pos") < F.col("_first_out")).alias("_earlier_in")
    ).where(F.col("_earlier_in") == 0)
    frontier = starts.select(
        "dbId",
        F.col("old_key").alias("first_key"),
        F.col("old_key").alias("cur_key"),
        F.lit(None).cast(moves.schema["pos"].dataType).alias("cur_pos"),
        F.array(F.col("old_key")).alias("visited"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("bigint").alias("last_ms"),
    ).checkpoint()
    finished = []
    # Each round moves every open chain one hop; chains that cannot move are
    # set aside, so a round only touches chains still moving.
    while frontier.limit(1).count() > 0:
        cand = frontier.join(
            moves.withColumnRenamed("old_key", "cur_key"), on=["dbId", "cur_key"], how="inner"
        ).where(F.col("cur_pos").isNull() | (F.col("pos") > F.col("cur_pos")))
        step = cand.groupBy("dbId", "first_key").agg(
            F.min_by(F.struct("new_key", "pos", "commit_ms"), F.col("pos")).alias("_mv")
        )
        nxt = frontier.join(step, on=["dbId", "first_key"], how="left").withColumn(
            "_moved", F.col("_mv").isNotNull() & ~F.array_contains("visited", F.col("_mv.new_key"))
        ).checkpoint()
        finished.append(nxt.where(~F.col("_moved")).select(*frontier.columns))
        frontier = nxt.where("_moved").select(
            "dbId",
            "first_key",
            F.col("_mv.new_key").alias("cur_key"),
            F.col("_mv.pos").alias("cur_pos"),
            F.array_append("visited", F.col("_mv.new_key")).alias("visited"),
            (F.col("hops") + 1).alias("hops"),
            F.col("_mv.commit_ms").alias("last_ms"),
        )
    done = finished[0] if finished else frontier
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.select(
        "dbId",
        "first_key",
        F.col("cur_key").alias("final_key"),
        F.col("hops").cast("int").alias("hops"),
        F.timestamp_millis("last_ms").alias("last_moved"),
    )


def _first_images(cat: Catalog, table: str) -> DataFrame:
    """Per (key, dbId): the first image carrying it in log order, and the later inserts."""
    spec = cat.spec(table)
    imgs = key_images(cat, table, carry=["first_landed"])
    return imgs.groupBy(spec.key, "dbId").agg(
        F.min_by(F.struct(*[c for c in imgs.columns if c not in (spec.key, "dbId")]), position()).alias("_first"),
        F.count_if(F.col("kind") == INSERT).alias("_inserts"),
    )


def missing_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows the warehouse never received, revealed by an update or delete of a key it lacks."""
    cat = catalog(spark, data_dir)
    firsts = _first_images(cat, "transaction").where(F.col("_first.image_sub") == 0)
    wh = cat.warehouse("transaction").select("transactionID", "dbId")
    return firsts.join(wh, on=["transactionID", "dbId"], how="left_anti").select(
        "transactionID",
        "dbId",
        F.col("_first.op").alias("first_op"),
        F.timestamp_millis(F.col("_first.commit_ms")).alias("first_commit"),
        F.col("_inserts").cast("bigint").alias("later_inserts"),
    )


def reconcile_target_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse rows with the source's earlier state the feed reveals.

    Where a key's first change is an update or delete, its before image is
    the source row as it stood; it should equal the warehouse row.
    """
    cat = catalog(spark, data_dir)
    spec = cat.spec("transaction")
    k = spec.key
    firsts = _first_images(cat, "transaction").where(F.col("_first.image_sub") == 0)
    wh = cat.warehouse("transaction")
    wh_cols = [F.col(c).alias("_wh_" + c) for c in spec.column_names if c != k]
    joined = firsts.join(
        wh.select(k, "dbId", F.lit(True).alias("_present"), *wh_cols), on=[k, "dbId"], how="left"
    )
    diffs = F.filter(
        F.array(
            *[
                F.when(~F.col("_first")[c.name].eqNullSafe(F.col("_wh_" + c.name)), F.lit(c.name))
                for c in spec.columns
                if c.name != k
            ]
        ),
        lambda x: x.isNotNull(),
    )
    state = (
        F.when(F.col("_present").isNull(), "missing").when(F.size(diffs) == 0, "match").otherwise("mismatch")
    )
    return joined.select(
        k,
        "dbId",
        state.alias("state"),
        F.when(state == "mismatch", diffs).otherwise(F.array().cast("array<string>")).alias("mismatched_columns"),
    )


def stale_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the default replication keeps although the source deleted or moved them."""
    cat = catalog(spark, data_dir)
    rows = replicated_rows(cat, "transaction", deletes=RETAIN).where(is_tombstone(F.col("_kind")))
    wh = cat.warehouse("transaction").select("transactionID", "dbId", F.lit(True).alias("_was"))
    return rows.join(wh, on=["transactionID", "dbId"], how="left").select(
        "transactionID",
        "dbId",
        F.col("_op").alias("last_op"),
        F.timestamp_millis("_commit_ms").alias("last_commit"),
        F.coalesce(F.col("_was"), F.lit(False)).alias("in_warehouse_before"),
    )


# ---------------------------------------------------------------------------
# Transitions and durations


def _same_key_updates(cat: Catalog, table: str, fields: list[str]) -> DataFrame:
    """Distinct valid updates that keep their key, with ``before_<f>``/``after_<f>`` of ``fields``."""
    k = cat.spec(table).key
    keep = [
        "op",
        F.col("before")[k].alias("_old_key"),
        F.col("after")[k].alias("_new_key"),
        *[F.col("before")[f].alias("before_" + f) for f in fields],
        *[F.col("after")[f].alias("after_" + f) for f in fields],
    ]
    return valid_changes(cat, table, keep=keep).where(
        (F.col("op") == "u") & (F.col("_old_key") == F.col("_new_key"))
    )


def transaction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of payment status moves per source database, from update images."""
    cat = catalog(spark, data_dir)
    ups = _same_key_updates(cat, "transaction", ["status"])
    return ups.groupBy(
        "dbId",
        F.col("before_status").cast("int").alias("from_status"),
        F.col("after_status").cast("int").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("updates"))


def chargeback_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of chargeback status moves, statuses compared trimmed and upper-cased."""
    cat = catalog(spark, data_dir)
    ups = _same_key_updates(cat, "chargeback", ["status"])
    return ups.groupBy(
        "dbId",
        normalize_code(F.col("before_status")).alias("from_status"),
        normalize_code(F.col("after_status")).alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("updates"))


FINAL_CHARGEBACK_STATUSES = ("WON", "LOST", "ACCEPTED", "EXPIRED")


def chargeback_resolution_time(
    spark: SparkSession, data_dir: str, final_statuses=FINAL_CHARGEBACK_STATUSES
) -> DataFrame:
    """Time from a chargeback's opening to its first final decision."""
    cat = catalog(spark, data_dir)
    imgs = key_images(cat, "chargeback")
    status = normalize_code(F.col("status"))
    is_final = (F.col("image_sub") == 1) & status.isin(*final_statuses)
    pos = position()
    per_key = imgs.groupBy("chargebackId", "dbId").agg(
        F.min_by(F.when(is_final, F.struct(F.col("commit_ms"), status.alias("st"))), F.when(is_final, pos)).alias("_res"),
        F.min_by(F.when(F.col("kind") == INSERT, F.col("commit_ms")), F.when(F.col("kind") == INSERT, pos)).alias("_open_ms"),
    )
    resolved = per_key.where(F.col("_res").isNotNull())
    return resolved.select(
        "chargebackId",
        "dbId",
        F.col("_res.st").alias("final_status"),
        F.timestamp_millis("_open_ms").alias("opened_at"),
        F.timestamp_millis(F.col("_res.commit_ms")).alias("resolved_at"),
        ((F.col("_res.commit_ms") - F.col("_open_ms")) / F.lit(3_600_000.0)).cast("double").alias("hours_to_resolve"),
    )


# ---------------------------------------------------------------------------
# Audit trail


def key_audit_trail(spark: SparkSession, data_dir: str, key: int = 2900000017) -> DataFrame:
    """Every distinct valid change and image that carries one payment key, across databases."""
    cat = catalog(spark, data_dir)
    k = cat.spec("transaction").key
    carries = (F.col("before")[k] == F.lit(key)) | (F.col("after")[k] == F.lit(key))
    changes = valid_changes(cat, "transaction", where=carries)
    imgs = row_images(changes, cat.spec("transaction"), carry=["first_landed", "deliveries"])
    return imgs.where(F.col(k) == F.lit(key)).select(
        "dbId",
        "log_file",
        "log_pos",
        "log_row",
        "image_sub",
        "kind",
        "op",
        F.timestamp_millis("commit_ms").alias("commit_time"),
        "first_landed",
        "deliveries",
        "status",
        "amount",
    )
