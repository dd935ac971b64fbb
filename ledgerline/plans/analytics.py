"""Analytics over the replicated warehouse tables.

Every job reads the tables as replication leaves them (the batch form in
:mod:`ledgerline.plans.replication`, which equals what the streaming job
writes) and runs plain aggregations and joins on them.  Joins between
replicated tables are equi-joins on (id, dbId); Spark shuffles both sides on
the key or broadcasts a side the optimizer measures as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.decode import wall_clock_seconds
from ledgerline.functions.text import (
    digit_runs,
    mask_all_but_last_four_digits,
    normalize_code,
    normalize_phone,
    trimmed,
)
from ledgerline.operators.merge import APPLY
from ledgerline.plans.common import approx_distinct_exact_when_small, catalog
from ledgerline.plans.replication import replicated_table
from ledgerline.sinks.paths import run_dir
from ledgerline.sources.catalog import Catalog

SUCCESS_CODES = ("00", "200")
OPEN_CHARGEBACK_STATUSES = ("OPEN", "UNDER_REVIEW")
MONEY_SUM = "decimal(21,2)"


def _t(cat: Catalog, table: str, **kw) -> DataFrame:
    return replicated_table(cat, table, **kw)


def _sum_money(col: str) -> F.Column:
    return F.sum(F.col(col)).cast(MONEY_SUM)


# ---------------------------------------------------------------------------
# Payments


def merchant_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment volume, fees and payable amounts per merchant (Karachi wall-clock days)."""
    t = _t(catalog(spark, data_dir), "transaction").where(F.col("createdDate").isNotNull())
    return t.groupBy("merchantID", F.to_date("createdDate").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_money("amount").alias("amount_sum"),
        _sum_money("feeAmount").alias("fee_sum"),
        _sum_money("payableAmount").alias("payable_sum"),
        F.count_if(F.col("refund") == 1).alias("refunded"),
    )


def top_merchants_by_month(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` merchants by payment amount in each month.

    Sums are combinable (partial aggregation); the rank filter lets Spark
    keep only ``top`` rows per month on each task before the window shuffle.
    """
    t = _t(catalog(spark, data_dir), "transaction").where(
        F.col("merchantID").isNotNull() & F.col("createdDate").isNotNull() & F.col("amount").isNotNull()
    )
    sums = t.groupBy(F.date_format("createdDate", "yyyy-MM").alias("month"), "merchantID").agg(
        _sum_money("amount").alias("amount_sum"), F.count(F.lit(1)).alias("transactions")
    )
    w = Window.partitionBy("month").orderBy(F.desc("amount_sum"), F.asc("merchantID"))
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int"), "merchantID", "amount_sum", "transactions")
    )


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per source database and currency, codes trimmed and upper-cased."""
    t = _t(catalog(spark, data_dir), "transaction")
    return t.groupBy("dbId", normalize_code(F.col("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_money("amount").alias("amount_sum"),
        F.max("amount").alias("max_amount"),
    )


def mask_sensitive_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the payments table safe to share, and return it.

    One-time codes, payment tokens, session ids and credentials are removed
    (NULL); phone and identity numbers keep only their last four digits.
    Nothing is logged but counts.
    """
    cat = catalog(spark, data_dir)
    t = _t(cat, "transaction")
    masked = t.select(
        *[
            F.lit(None).cast(t.schema[c].dataType).alias(c)
            if c in ("codeOTP", "paymentToken", "sessionId", "credentials")
            else mask_all_but_last_four_digits(F.col(c)).alias(c)
            if c in ("mobileNo", "cnic")
            else F.col(c)
            for c in t.columns
        ]
    )
    out_dir = out_dir or run_dir(spark, "masked_transaction")
    masked.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*t.columns)


def possible_double_charges(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Pairs of payments by one customer to one merchant for one amount within ``window_seconds``.

    Pairs are found with an equi-join on (dbId, merchant, phone, amount,
    time bucket), where buckets are ``window_seconds`` wide and each payment
    is also offered to the next bucket; only pairs within the window survive.
    A customer paying one merchant the same amount thousands of times in the
    same bucket still produces exactly the qualifying pairs and no others.
    """
    t = _t(catalog(spark, data_dir), "transaction")
    base = t.select(
        "dbId",
        "transactionID",
        "merchantID",
        "amount",
        normalize_phone(F.col("mobileNo")).alias("phone"),
        wall_clock_seconds(F.col("createdDate")).alias("secs"),
    ).where(
        F.col("merchantID").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("secs").isNotNull()
        & F.col("phone").isNotNull()
    )
    bucket = F.floor(F.col("secs") / F.lit(window_seconds))
    first = base.select(*[F.col(c).alias("a_" + c) for c in base.columns], bucket.alias("b"))
    second = base.select(
        *[F.col(c).alias("b_" + c) for c in base.columns],
        F.explode(F.array(bucket, bucket - 1)).alias("b"),
    )
    pairs = first.join(
        second,
        on=(first["b"] == second["b"])
        & (first["a_dbId"] == second["b_dbId"])
        & (first["a_merchantID"] == second["b_merchantID"])
        & (first["a_phone"] == second["b_phone"])
        & (first["a_amount"] == second["b_amount"]),
    )
    apart = F.col("b_secs") - F.col("a_secs")
    keep = (
        (F.col("a_transactionID") != F.col("b_transactionID"))
        & (apart <= window_seconds)
        & ((apart > 0) | ((apart == 0) & (F.col("b_transactionID") > F.col("a_transactionID"))))
    )
    return pairs.where(keep).select(
        F.col("a_dbId").alias("dbId"),
        F.col("a_transactionID").alias("first_id"),
        F.col("b_transactionID").alias("second_id"),
        F.col("a_merchantID").alias("merchantID"),
        F.col("a_amount").alias("amount"),
        apart.cast("bigint").alias("seconds_apart"),
    )


def approx_distinct_customers_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and estimated distinct customers (by normalised phone) per merchant."""
    t = _t(catalog(spark, data_dir), "transaction").where(
        F.col("merchantID").isNotNull() & F.col("mobileNo").isNotNull()
    )
    phones = t.select("merchantID", normalize_phone(F.col("mobileNo")).alias("phone"))
    return approx_distinct_exact_when_small(
        phones, ["merchantID"], "phone", out="approx_customers", row_count="transactions"
    ).select("merchantID", "transactions", F.coalesce("approx_customers", F.lit(0.0)).alias("approx_customers"))


# ---------------------------------------------------------------------------
# Refunds and chargebacks against payments


def _per_merchant(df: DataFrame, merchant_col: str, **aggs) -> DataFrame:
    return (
        df.where(F.col(merchant_col).isNotNull())
        .groupBy(F.col(merchant_col).alias("merchantID"))
        .agg(*[v.alias(k) for k, v in aggs.items()])
    )


def merchant_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds against payments per merchant."""
    cat = catalog(spark, data_dir)
    pay = _per_merchant(
        _t(cat, "transaction"), "merchantID", transactions=F.count(F.lit(1)), paid=F.sum("amount")
    )
    ref = _per_merchant(
        _t(cat, "refund_requests"), "merchantId", refunds=F.count(F.lit(1)), refunded=F.sum("amount")
    )
    j = pay.join(ref, on="merchantID", how="full")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY_SUM)
    refunded = F.coalesce(F.col("refunded"), F.lit(0)).cast(MONEY_SUM)
    return j.select(
        "merchantID",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        paid.alias("paid"),
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        refunded.alias("refunded"),
        F.when(paid != 0, refunded.cast("double") / paid.cast("double")).alias("refund_ratio"),
    )


def merchant_chargeback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargebacks and their outcomes per merchant against its payment count."""
    cat = catalog(spark, data_dir)
    pay = _per_merchant(_t(cat, "transaction"), "merchantID", transactions=F.count(F.lit(1)))
    status = normalize_code(F.col("status"))
    cb = _per_merchant(
        _t(cat, "chargeback"),
        "merchantId",
        chargebacks=F.count(F.lit(1)),
        won=F.count_if(status == "WON"),
        lost=F.count_if(status == "LOST"),
    )
    j = pay.join(cb, on="merchantID", how="full")
    tx = F.coalesce("transactions", F.lit(0)).cast("bigint")
    cbs = F.coalesce("chargebacks", F.lit(0)).cast("bigint")
    return j.select(
        "merchantID",
        tx.alias("transactions"),
        cbs.alias("chargebacks"),
        F.coalesce("won", F.lit(0)).cast("bigint").alias("won"),
        F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
        F.when(tx != 0, cbs / tx).cast("double").alias("chargeback_rate"),
    )


def over_refunded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose refund requests add up to more than the payment."""
    cat = catalog(spark, data_dir)
    t = _t(cat, "transaction").where(F.col("amount").isNotNull())
    r = (
        _t(cat, "refund_requests")
        .where(F.col("transactionId").isNotNull())
        .groupBy(F.col("transactionId").alias("transactionID"), "dbId")
        .agg(_sum_money("amount").alias("refunded"), F.count(F.lit(1)).alias("refunds"))
    )
    return (
        t.select("transactionID", "dbId", "amount")
        .join(r, on=["transactionID", "dbId"], how="inner")
        .where(F.col("refunded") > F.col("amount"))
    )


def refund_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link per payment id written in a refund's payment list, and whether it exists."""
    cat = catalog(spark, data_dir)
    r = _t(cat, "refund_requests").where(F.col("payment_ids").isNotNull())
    links = r.select(
        "id", "dbId", F.explode(F.array_distinct(digit_runs(F.col("payment_ids")))).alias("payment_id")
    ).where(F.col("payment_id").isNotNull())
    known = _t(cat, "transaction").select(
        F.col("transactionID").alias("payment_id"), "dbId", F.lit(True).alias("_known")
    )
    return links.join(known, on=["payment_id", "dbId"], how="left").select(
        "id", "dbId", "payment_id", F.coalesce("_known", F.lit(False)).alias("known")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between replicated tables that point to missing rows (same dbId)."""
    cat = catalog(spark, data_dir)
    tx_keys = _t(cat, "transaction").select(F.col("transactionID").alias("missing_id"), "dbId")
    cb_keys = _t(cat, "chargeback").select(F.col("chargebackId").alias("missing_id"), "dbId")
    refs = [
        ("chargeback", "transactionId", "chargebackId", tx_keys),
        ("refund_requests", "transactionId", "id", tx_keys),
        ("api_logs", "transaction_transactionID", "logId", tx_keys),
        ("refund_requests", "chargebackId", "id", cb_keys),
    ]
    frames = []
    for table, col, key, targets in refs:
        src = _t(cat, table).where(F.col(col).isNotNull()).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(key).alias("row_key"),
            "dbId",
            F.col(col).alias("missing_id"),
        )
        frames.append(src.join(targets, on=["missing_id", "dbId"], how="left_anti"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", "row_key", "dbId", "missing_id")


def refund_chargeback_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund raised against a chargeback, next to that chargeback."""
    cat = catalog(spark, data_dir)
    r = _t(cat, "refund_requests").where(F.col("chargebackId").isNotNull())
    c = _t(cat, "chargeback").select(
        "chargebackId",
        "dbId",
        normalize_code(F.col("status")).alias("chargeback_status"),
        F.col("amount").alias("chargeback_amount"),
        F.col("transactionId").alias("_cb_tx"),
        F.lit(True).alias("_matched"),
    )
    j = r.join(c, on=["chargebackId", "dbId"], how="left")
    return j.select(
        "id",
        "dbId",
        "chargebackId",
        "chargeback_status",
        F.col("amount").alias("refund_amount"),
        "chargeback_amount",
        F.when(
            F.col("_matched") & F.col("transactionId").isNotNull() & F.col("_cb_tx").isNotNull(),
            F.col("transactionId") == F.col("_cb_tx"),
        ).alias("same_transaction"),
    )


def expired_chargeback_approvals(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2026-04-01 00:00:00",
    open_statuses=OPEN_CHARGEBACK_STATUSES,
) -> DataFrame:
    """Chargebacks still open after their approval deadline (wall clock ``as_of``)."""
    c = _t(catalog(spark, data_dir), "chargeback")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    status = normalize_code(F.col("status"))
    late = c.where(status.isin(*open_statuses) & F.col("approvalExpiry").isNotNull() & (F.col("approvalExpiry") < as_of_ts))
    overdue_secs = wall_clock_seconds(as_of_ts) - wall_clock_seconds(F.col("approvalExpiry"))
    return late.select(
        "chargebackId",
        "dbId",
        status.alias("status"),
        "approvalExpiry",
        "merchantId",
        F.floor(overdue_secs / F.lit(86_400)).cast("int").alias("days_overdue"),
    )


def manual_refund_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly refunds per operator with the manual and partial shares."""
    r = _t(catalog(spark, data_dir), "refund_requests").where(F.col("createdDate").isNotNull())
    return r.groupBy("operatorId", F.date_format("createdDate", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_if(F.col("isManualRefund") == 1).alias("manual"),
        F.count_if(F.col("isPartial") == 1).alias("partial"),
        (F.count_if(F.col("isManualRefund") == 1) / F.count(F.lit(1))).cast("double").alias("manual_share"),
        _sum_money("amount").alias("amount_sum"),
    )


# ---------------------------------------------------------------------------
# API log


def api_error_rates(spark: SparkSession, data_dir: str, success_codes=SUCCESS_CODES) -> DataFrame:
    """Daily share of failed API calls per platform."""
    a = _t(catalog(spark, data_dir), "api_logs").where(F.col("createdDate").isNotNull())
    code = trimmed(F.col("ResponseCode"))
    agg = a.groupBy("platform", F.to_date("createdDate").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("ResponseCode").isNull()).alias("unknown"),
        F.count_if(F.col("ResponseCode").isNotNull() & ~code.isin(*success_codes)).alias("errors"),
    )
    known = F.col("calls") - F.col("unknown")
    return agg.withColumn("error_rate", F.when(known != 0, F.col("errors") / known).cast("double"))


def api_calls_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """API calls per payment and whether the payment exists in the warehouse."""
    cat = catalog(spark, data_dir)
    a = _t(cat, "api_logs").where(F.col("transaction_transactionID").isNotNull())
    per_tx = a.groupBy("transaction_transactionID", "dbId").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("createdDate").alias("first_call"),
        F.max("createdDate").alias("last_call"),
        F.count_distinct(trimmed(F.col("ResponseCode"))).alias("distinct_codes"),
    )
    known = _t(cat, "transaction").select(
        F.col("transactionID").alias("transaction_transactionID"), "dbId", F.lit(True).alias("_known")
    )
    return per_tx.join(known, on=["transaction_transactionID", "dbId"], how="left").select(
        *per_tx.columns, F.coalesce("_known", F.lit(False)).alias("known")
    )


LATENCY_FIELD = [("latencyMs", "int")]


def api_latency_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """API latency per source database and platform, from the column the source added later."""
    a = _t(catalog(spark, data_dir), "api_logs", extra=LATENCY_FIELD).where(F.col("latencyMs").isNotNull())
    return a.groupBy("dbId", "platform").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("latencyMs").cast("double").alias("avg_latency_ms"),
        F.max("latencyMs").alias("max_latency_ms"),
    )


# ---------------------------------------------------------------------------
# Reconciliation


def table_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation totals of the four replicated tables per source database."""
    cat = catalog(spark, data_dir)
    frames = []
    for table in ("transaction", "api_logs", "chargeback", "refund_requests"):
        spec = cat.spec(table)
        t = _t(cat, table)
        has_amount = "amount" in t.columns
        frames.append(
            t.groupBy("dbId").agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.min(spec.key).cast("bigint").alias("key_min"),
                F.max(spec.key).cast("bigint").alias("key_max"),
                (_sum_money("amount") if has_amount else F.lit(None).cast(MONEY_SUM)).alias("amount_sum"),
                (F.count_if(F.col("amount").isNull()) if has_amount else F.lit(0).cast("bigint")).alias(
                    "null_amounts"
                ),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "dbId", "rows", "key_min", "key_max", "amount_sum", "null_amounts")
