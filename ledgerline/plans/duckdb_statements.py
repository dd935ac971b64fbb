"""DuckDB statements stating what some jobs return.

Each statement reads the dataset's tables as views named like the tables
(``payment_changes``, ``wh_transaction``, ``source_databases``, ...) and is
used by the tests to check the Spark job with the same name.  The statements
are written independently of the Spark code: a window ``row_number`` picks
the last image per key, where the Spark jobs use partial aggregation.
"""

from __future__ import annotations

# Declared columns of the four source tables, in declared order, with their
# declared types; the first column is the primary key.
DECLARED_COLUMNS = {
    "transaction": [
        ("transactionID", "BIGINT"), ("ACR", "STRING"), ("amount", "DECIMAL(11,2)"), ("codeOTP", "STRING"),
        ("createdDate", "TIMESTAMP(0)"), ("mobileNo", "STRING"), ("status", "INT"), ("transactionType", "INT"),
        ("updatedDate", "TIMESTAMP(0)"), ("userKey", "STRING"), ("merchantID", "BIGINT"), ("operatorID", "BIGINT"),
        ("productID", "BIGINT"), ("transactionPeriod", "STRING"), ("processed", "INT"), ("action", "INT"),
        ("accountId", "STRING"), ("integrationId", "STRING"), ("productReference", "STRING"),
        ("acknowledge", "INT"), ("refund", "INT"), ("currency", "STRING"), ("merchantUrl", "STRING"),
        ("paymentToken", "STRING"), ("transactionStatusID", "STRING"), ("cnic", "STRING"), ("sessionId", "STRING"),
        ("isDirectPay", "INT"), ("auto_recon_flag", "INT"), ("payableAmount", "DECIMAL(11,2)"),
        ("feeAmount", "DECIMAL(11,2)"), ("feeAppliedState", "INT"), ("orderPrefix", "STRING"),
        ("credentials", "BIGINT"),
    ],
    "api_logs": [
        ("logId", "BIGINT"), ("action", "INT"), ("createdDate", "TIMESTAMP(0)"), ("platform", "INT"),
        ("transaction_transactionID", "BIGINT"), ("comments", "STRING"), ("recursion_recursionID", "BIGINT"),
        ("ResponseCode", "STRING"), ("Response", "STRING"),
    ],
    "chargeback": [
        ("chargebackId", "BIGINT"), ("merchantId", "BIGINT"), ("operatorId", "BIGINT"), ("transactionId", "BIGINT"),
        ("amount", "DECIMAL(11,2)"), ("createdDate", "TIMESTAMP(0)"), ("updatedDate", "TIMESTAMP(0)"),
        ("status", "STRING"), ("remarks", "STRING"), ("refundMode", "INT"), ("approvalExpiry", "TIMESTAMP(0)"),
        ("operatorComments", "STRING"), ("merchantComments", "STRING"), ("operatorfile", "STRING"),
        ("merchantfile", "STRING"),
    ],
    "refund_requests": [
        ("id", "BIGINT"), ("mobileNo", "STRING"), ("transactionId", "BIGINT"), ("referenceNumber", "STRING"),
        ("status", "INT"), ("createdDate", "TIMESTAMP(0)"), ("cnic", "STRING"), ("amount", "DECIMAL(11,2)"),
        ("payment_ids", "STRING"), ("isPartial", "INT"), ("updatedDate", "TIMESTAMP(0)"), ("merchantId", "BIGINT"),
        ("operatorId", "BIGINT"), ("payableAmount", "DECIMAL(11,2)"), ("chargedAmount", "DECIMAL(11,2)"),
        ("payableRefund", "DECIMAL(11,2)"), ("feeAmount", "DECIMAL(11,2)"), ("feeAppliedState", "INT"),
        ("mode", "STRING"), ("refundUserKey", "STRING"), ("chargebackId", "BIGINT"), ("isManualRefund", "INT"),
        ("userKey", "STRING"), ("currency", "STRING"),
    ],
}

FEEDS = {
    "transaction": "payment_changes",
    "api_logs": "api_log_changes",
    "chargeback": "chargeback_changes",
    "refund_requests": "refund_changes",
}

DECIMAL_TEXT = r"\s*[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})\s*"
ZERO_DATE = r"0000-00-00([T ]00:00:00(\.0+)?)?Z?"
WHOLE_SECONDS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})"


def _q(name: str) -> str:
    return '"' + name + '"'


def _decimal_bad(image: str, col: str) -> str:
    v = f"{image}.{_q(col)}"
    return (
        f"({v} IS NOT NULL AND NOT (regexp_full_match({v}, '{DECIMAL_TEXT}') "
        f"AND TRY_CAST(trim({v}) AS DECIMAL(11,2)) IS NOT NULL))"
    )


def _typed(col: str, declared: str) -> str:
    v = f"img.{_q(col)}"
    if declared == "BIGINT":
        return f"CAST({v} AS BIGINT) AS {_q(col)}"
    if declared == "INT":
        return f"CAST({v} AS INTEGER) AS {_q(col)}"
    if declared.startswith("DECIMAL"):
        return f"TRY_CAST(trim({v}) AS DECIMAL(11,2)) AS {_q(col)}"
    if declared.startswith("TIMESTAMP"):
        wall = f"TRY_CAST(replace(regexp_extract(trim({v}), '{WHOLE_SECONDS}', 0), 'T', ' ') AS TIMESTAMP)"
        return (
            f"CASE WHEN {v} IS NULL OR regexp_full_match(trim({v}), '{ZERO_DATE}') THEN NULL "
            f"WHEN ends_with(trim({v}), 'Z') THEN timezone(server_time_zone, timezone('UTC', {wall})) "
            f"ELSE {wall} END AS {_q(col)}"
        )
    return f"{v} AS {_q(col)}"


def images_cte(table: str, valid_only: bool = True) -> str:
    """CTEs ``{table}_recs``, ``{table}_valid`` and ``{table}_img`` (typed row images)."""
    cols = DECLARED_COLUMNS[table]
    key = cols[0][0]
    feed = FEEDS[table]
    decimals = [c for c, t in cols if t.startswith("DECIMAL")]
    bad_after = " OR ".join(_decimal_bad("after", c) for c in decimals) or "FALSE"
    bad_before = " OR ".join(_decimal_bad("before", c) for c in decimals) or "FALSE"
    typed = ",\n      ".join(_typed(c, t) for c, t in cols)
    return f"""
{table}_recs AS (
  SELECT f.feed_partition, f.feed_offset, f.landed_at, f.op, f.before, f.after,
         s.dbId, s.server_time_zone, f.source.db AS db_name, f.source.file AS log_file_text,
         TRY_CAST(regexp_extract(f.source.file, '\\.(\\d+)$', 1) AS BIGINT) AS log_file,
         f.source.pos AS log_pos, f.source."row" AS log_row, f.source.ts_ms AS commit_ms
  FROM {feed} f JOIN source_databases s ON f.source.db = s.db_name
  WHERE f.source."table" = '{table}'),
{table}_valid AS (
  SELECT * FROM {table}_recs
  WHERE op IN ('c', 'u', 'd', 'r')
    AND NOT (op IN ('c', 'r', 'u') AND (after IS NULL OR after.{_q(key)} IS NULL))
    AND NOT (op IN ('u', 'd') AND (before IS NULL OR before.{_q(key)} IS NULL))
    AND NOT (op IN ('c', 'r', 'u') AND ({bad_after}))
    AND NOT (op IN ('u', 'd') AND ({bad_before}))),
{table}_raw_img AS (
  SELECT dbId, server_time_zone, log_file, log_pos, log_row, 0 AS image_sub,
         CASE op WHEN 'u' THEN '-U' ELSE '-D' END AS kind, op, commit_ms,
         landed_at, feed_partition, feed_offset, before AS img
  FROM {table}_valid WHERE op IN ('u', 'd')
  UNION ALL
  SELECT dbId, server_time_zone, log_file, log_pos, log_row, 1 AS image_sub,
         CASE WHEN op IN ('c', 'r') THEN '+I' ELSE '+U' END AS kind, op, commit_ms,
         landed_at, feed_partition, feed_offset, after AS img
  FROM {table}_valid WHERE op IN ('c', 'r', 'u')),
{table}_img AS (
  SELECT
      {typed},
      dbId, log_file, log_pos, log_row, image_sub, kind, op, commit_ms, landed_at, feed_partition, feed_offset
  FROM {table}_raw_img)"""


def changes_cte(table: str) -> str:
    """CTEs of :func:`images_cte` plus ``{table}_chg`` (distinct valid changes, earliest valid
    delivery, with ``deliveries``, ``first_landed``, ``last_landed`` over all their records)
    and ``{table}_dimg`` (typed images of the distinct changes)."""
    cols = DECLARED_COLUMNS[table]
    typed = ",\n      ".join(_typed(c, t) for c, t in cols)
    return images_cte(table) + f""",
{table}_deliv AS (
  SELECT dbId, log_file_text, log_pos, log_row, count(*) AS deliveries,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM {table}_recs GROUP BY ALL),
{table}_chg AS (
  SELECT c.*, d.deliveries, d.first_landed, d.last_landed FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT v.*, row_number() OVER (PARTITION BY dbId, log_file_text, log_pos, log_row
                                     ORDER BY landed_at, feed_partition, feed_offset) AS rn
      FROM {table}_valid v) x WHERE rn = 1) c
  JOIN {table}_deliv d USING (dbId, log_file_text, log_pos, log_row)),
{table}_draw AS (
  SELECT dbId, server_time_zone, log_file, log_pos, log_row, 0 AS image_sub,
         CASE op WHEN 'u' THEN '-U' ELSE '-D' END AS kind, op, commit_ms, deliveries, first_landed, before AS img
  FROM {table}_chg WHERE op IN ('u', 'd')
  UNION ALL
  SELECT dbId, server_time_zone, log_file, log_pos, log_row, 1 AS image_sub,
         CASE WHEN op IN ('c', 'r') THEN '+I' ELSE '+U' END AS kind, op, commit_ms, deliveries, first_landed, after AS img
  FROM {table}_chg WHERE op IN ('c', 'r', 'u')),
{table}_dimg AS (
  SELECT
      {typed},
      dbId, log_file, log_pos, log_row, image_sub, kind, op, commit_ms, deliveries, first_landed
  FROM {table}_draw)"""


def last_cte(table: str, where: str = "TRUE") -> str:
    key = DECLARED_COLUMNS[table][0][0]
    return f"""
{table}_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {_q(key)}, dbId
      ORDER BY log_file DESC NULLS LAST, log_pos DESC NULLS LAST, log_row DESC NULLS LAST, image_sub DESC,
               landed_at ASC, feed_partition ASC, feed_offset ASC) AS rn
    FROM {table}_img WHERE {where}) x
  WHERE rn = 1)"""


def replicated_sql(table: str, deletes: str = "retain", where: str = "TRUE", start_ms: int | None = None) -> str:
    """The warehouse table after its feed (``deletes`` "retain" or "apply").

    With ``start_ms``, each database's changes before the log position of its
    first change committed at or after ``start_ms`` are skipped.
    """
    cols = DECLARED_COLUMNS[table]
    key = cols[0][0]
    names = ", ".join(_q(c) for c, _ in cols)
    keep = "TRUE" if deletes == "retain" else "kind IN ('+I', '+U')"
    start = ""
    if start_ms is not None:
        start = f""",
{table}_start AS (
  SELECT dbId, log_file AS sf, log_pos AS sp, log_row AS sr FROM (
    SELECT dbId, log_file, log_pos, log_row,
           row_number() OVER (PARTITION BY dbId ORDER BY log_file, log_pos, log_row) AS rn
    FROM {table}_valid WHERE commit_ms >= {start_ms}) x WHERE rn = 1)"""
        where = (
            f"{where} AND EXISTS (SELECT 1 FROM {table}_start s WHERE s.dbId = {table}_img.dbId AND "
            f"(log_file > sf OR (log_file = sf AND (log_pos > sp OR (log_pos = sp AND log_row >= sr)))))"
        )
    return f"""WITH {images_cte(table)}{start},{last_cte(table, where)}
SELECT {names}, dbId FROM wh_{table} w
WHERE NOT EXISTS (SELECT 1 FROM {table}_last l WHERE l.{_q(key)} = w.{_q(key)} AND l.dbId = w.dbId)
UNION ALL
SELECT {names}, dbId FROM {table}_last WHERE {keep}"""


def api_logs_with_latency_sql() -> str:
    """The API log replicated with the later-added ``latencyMs`` field as last column."""
    cols = DECLARED_COLUMNS["api_logs"]
    names = ", ".join(_q(c) for c, _ in cols)
    body = images_cte("api_logs").replace(
        "dbId, log_file, log_pos, log_row, image_sub, kind, op, commit_ms, landed_at, feed_partition, feed_offset\n  FROM api_logs_raw_img",
        "TRY_CAST(img.latencyMs AS INTEGER) AS latencyMs,\n      dbId, log_file, log_pos, log_row, image_sub, kind, op, commit_ms, landed_at, feed_partition, feed_offset\n  FROM api_logs_raw_img",
    )
    return f"""WITH {body},{last_cte("api_logs")}
SELECT {names}, dbId, CAST(NULL AS INTEGER) AS latencyMs FROM wh_api_logs w
WHERE NOT EXISTS (SELECT 1 FROM api_logs_last l WHERE l.logId = w.logId AND l.dbId = w.dbId)
UNION ALL
SELECT {names}, dbId, latencyMs FROM api_logs_last"""


def latest_per_key_sql() -> str:
    names = ", ".join(_q(c) for c, _ in DECLARED_COLUMNS["transaction"])
    return f"""WITH {images_cte("transaction")},{last_cte("transaction")}
SELECT {names}, dbId, kind AS last_kind FROM transaction_last"""


# Snapshot instant of the point-in-time job: 2026-02-15 00:00:00 UTC in epoch ms.
SNAPSHOT_AS_OF_MS = 1771113600000

REPLICATED_TRANSACTION = replicated_sql("transaction")
REPLICATED_API_LOGS = replicated_sql("api_logs")
REPLICATED_CHARGEBACK = replicated_sql("chargeback")
REPLICATED_REFUND_REQUESTS = replicated_sql("refund_requests")
TRANSACTION_WITH_DELETES_APPLIED = replicated_sql("transaction", deletes="apply")
TRANSACTION_SNAPSHOT_AS_OF = replicated_sql("transaction", deletes="apply", where=f"commit_ms < {SNAPSHOT_AS_OF_MS}")
TRANSACTION_FROM_FEED_ALONE = latest_per_key_sql()

SYNC_AUDIT = "WITH " + ",".join(
    images_cte(t).strip() + f""",
{t}_distinct AS (
  SELECT DISTINCT dbId, log_file, log_pos, log_row, image_sub, kind FROM {t}_img)"""
    for t in DECLARED_COLUMNS
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, dbId, kind, count(*) AS images FROM {t}_distinct GROUP BY dbId, kind"
    for t in DECLARED_COLUMNS
)

TABLE_CHECKSUMS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, dbId, count(*) AS rows,
       min({_q(DECLARED_COLUMNS[t][0][0])}) AS key_min, max({_q(DECLARED_COLUMNS[t][0][0])}) AS key_max,
       {"CAST(sum(amount) AS DECIMAL(21,2))" if t != "api_logs" else "CAST(NULL AS DECIMAL(21,2))"} AS amount_sum,
       {"count(*) - count(amount)" if t != "api_logs" else "0"} AS null_amounts
FROM ({replicated_sql(t)}) r GROUP BY dbId"""
    for t in DECLARED_COLUMNS
)

DUPLICATE_DELIVERIES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed_name, source.db AS db_name, source."table" AS table_name, source.file AS log_file,
       source.pos AS log_pos, source."row" AS log_row, count(*) AS deliveries,
       count(DISTINCT (feed_partition, feed_offset)) AS distinct_offsets,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM {feed} GROUP BY ALL HAVING count(*) > 1"""
    for t, feed in FEEDS.items()
)

CURRENCY_TOTALS = f"""SELECT dbId, upper(trim(currency)) AS currency, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(21,2)) AS amount_sum, max(amount) AS max_amount
FROM ({REPLICATED_TRANSACTION}) t GROUP BY ALL"""

MERCHANT_DAILY_VOLUME = f"""SELECT merchantID, CAST(createdDate AS DATE) AS day, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(21,2)) AS amount_sum, CAST(sum(feeAmount) AS DECIMAL(21,2)) AS fee_sum,
       CAST(sum(payableAmount) AS DECIMAL(21,2)) AS payable_sum, count(*) FILTER (WHERE refund = 1) AS refunded
FROM ({REPLICATED_TRANSACTION}) t WHERE createdDate IS NOT NULL GROUP BY ALL"""

ORACLES: dict[str, str] = {
    "latest_per_key": TRANSACTION_FROM_FEED_ALONE,
    "replicate_transaction": REPLICATED_TRANSACTION,
    "replicate_api_logs": REPLICATED_API_LOGS,
    "replicate_chargeback": REPLICATED_CHARGEBACK,
    "replicate_refund_requests": REPLICATED_REFUND_REQUESTS,
    "resume_replication": REPLICATED_TRANSACTION,
    "apply_deletes": TRANSACTION_WITH_DELETES_APPLIED,
    "snapshot_as_of": TRANSACTION_SNAPSHOT_AS_OF,
    "sync_audit": SYNC_AUDIT,
    "table_checksums": TABLE_CHECKSUMS,
    "currency_totals": CURRENCY_TOTALS,
    "merchant_daily_volume": MERCHANT_DAILY_VOLUME,
}


# ---------------------------------------------------------------------------
# Feed reports


def _all_changes_ctes() -> str:
    return ",".join(changes_cte(t) for t in DECLARED_COLUMNS)


def _key_of(table: str) -> str:
    return _q(DECLARED_COLUMNS[table][0][0])


def _envelope(select: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS feed_name, {select} FROM {feed}" for t, feed in FEEDS.items()
    )


HOT_KEYS_TOP = f"""WITH {_all_changes_ctes()},
keyed AS (
{chr(10).join(("UNION ALL " if i else "") + f"SELECT '{t}' AS table_name, dbId, CAST(CASE WHEN op = 'd' THEN before.{_key_of(t)} ELSE after.{_key_of(t)} END AS BIGINT) AS key_value FROM {t}_chg" for i, t in enumerate(DECLARED_COLUMNS))}),
counts AS (SELECT table_name, dbId, key_value, count(*) AS changes FROM keyed GROUP BY ALL)
SELECT table_name, dbId, CAST(rnk AS INTEGER) AS rank, key_value, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, dbId ORDER BY changes DESC, key_value ASC) AS rnk FROM counts) x
WHERE rnk <= 10"""

REPLICATION_FRESHNESS = f"""WITH {_all_changes_ctes()}
{chr(10).join(("UNION ALL " if i else "") + f"SELECT '{t}' AS table_name, dbId, count(*) AS changes, epoch_ms(min(commit_ms)) AS first_commit, epoch_ms(max(commit_ms)) AS last_commit, max(last_landed) AS last_landed FROM {t}_chg GROUP BY dbId" for i, t in enumerate(DECLARED_COLUMNS))}"""

SYNC_AUDIT_DISTINCT = SYNC_AUDIT

CHANGE_VOLUME_HOURLY = f"""WITH recs AS (
{_envelope('source.db AS db_name, source."table" AS table_name, source.file AS f, source.pos AS p, source."row" AS r, op, source.ts_ms AS ms, landed_at, feed_partition, feed_offset')}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY db_name, table_name, f, p, r
                                 ORDER BY landed_at, feed_partition, feed_offset) AS rn
    FROM recs WHERE op IS NOT NULL) x WHERE rn = 1)
SELECT table_name, db_name, epoch_ms(ms - (ms % 3600000)) AS commit_hour, op, count(*) AS changes
FROM firsts GROUP BY ALL"""

BINLOG_GAPS = f"""WITH files AS (
  SELECT DISTINCT db_name, n FROM (
{_envelope("source.db AS db_name, TRY_CAST(regexp_extract(source.file, '\\.(\\d+)$', 1) AS BIGINT) AS n")}) x
  WHERE n IS NOT NULL AND db_name IN (SELECT db_name FROM source_databases)),
seq AS (SELECT db_name, n, lag(n) OVER (PARTITION BY db_name ORDER BY n) AS prev FROM files)
SELECT db_name, prev + 1 AS gap_start, n - 1 AS gap_end, n - prev - 1 AS missing_files
FROM seq WHERE n - prev > 1"""

LATE_ARRIVALS = f"""WITH msgs AS (
  SELECT DISTINCT ON (feed_name, feed_partition, feed_offset) * FROM (
{_envelope("feed_partition, feed_offset, landed_at, source.db AS db_name, source.ts_ms AS ms, TRY_CAST(regexp_extract(source.file, '\\.(\\d+)$', 1) AS BIGINT) AS lf, source.pos AS lp, source.\"row\" AS lr")}) x),
flagged AS (
  SELECT m.*, epoch_us(m.landed_at) - m.ms * 1000 AS lateness,
         EXISTS (SELECT 1 FROM msgs m2
                 WHERE m2.feed_name = m.feed_name AND m2.db_name IS NOT DISTINCT FROM m.db_name
                   AND m2.landed_at < m.landed_at
                   AND (m2.lf > m.lf OR (m2.lf = m.lf AND (m2.lp > m.lp OR (m2.lp = m.lp AND m2.lr > m.lr))))) AS ooo
  FROM msgs m)
SELECT feed_name, db_name, CAST(epoch_ms(ms) AS DATE) AS commit_date, count(*) AS records,
       count(*) FILTER (WHERE lateness > 3600000000) AS late_records,
       CAST(floor((max(lateness) + 500) / 1000.0) AS BIGINT) AS max_lateness_ms,
       count(*) FILTER (WHERE ooo) AS out_of_order
FROM flagged GROUP BY ALL"""

ISO_DATETIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?"


def _quarantine_select(table: str) -> str:
    cols = DECLARED_COLUMNS[table]
    key = _q(cols[0][0])
    decimals = [c for c, t in cols if t.startswith("DECIMAL")]
    stamps = [c for c, t in cols if t.startswith("TIMESTAMP")]

    def ts_bad(image: str, c: str) -> str:
        v = f"{image}.{_q(c)}"
        return (
            f"({v} IS NOT NULL AND NOT (regexp_full_match(trim({v}), '{ZERO_DATE}') OR "
            f"(regexp_full_match(trim({v}), '{ISO_DATETIME}') AND "
            f"TRY_CAST(replace(regexp_extract(trim({v}), '{WHOLE_SECONDS}', 0), 'T', ' ') AS TIMESTAMP) IS NOT NULL)))"
        )

    dec_a = " OR ".join(_decimal_bad("after", c) for c in decimals) or "FALSE"
    dec_b = " OR ".join(_decimal_bad("before", c) for c in decimals) or "FALSE"
    ts_a = " OR ".join(ts_bad("after", c) for c in stamps) or "FALSE"
    ts_b = " OR ".join(ts_bad("before", c) for c in stamps) or "FALSE"
    return f"""SELECT '{table}' AS feed_name, f.feed_partition, f.feed_offset, f.source.db AS db_name, f.op,
  CASE WHEN s.dbId IS NULL THEN 'unknown_source'
       WHEN f.op IS NULL OR f.op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
       WHEN (f.op IN ('c', 'r', 'u') AND f.after IS NULL) OR (f.op IN ('u', 'd') AND f.before IS NULL) THEN 'missing_image'
       WHEN (f.op IN ('c', 'r', 'u') AND f.after.{key} IS NULL) OR (f.op IN ('u', 'd') AND f.before.{key} IS NULL) THEN 'null_key'
       WHEN (f.op IN ('c', 'r', 'u') AND ({dec_a.replace('after.', 'f.after.')})) OR (f.op IN ('u', 'd') AND ({dec_b.replace('before.', 'f.before.')})) THEN 'bad_decimal'
       WHEN (f.op IN ('c', 'r', 'u') AND ({ts_a.replace('after.', 'f.after.')})) OR (f.op IN ('u', 'd') AND ({ts_b.replace('before.', 'f.before.')})) THEN 'bad_timestamp'
  END AS reason
FROM {FEEDS[table]} f LEFT JOIN source_databases s ON f.source.db = s.db_name
WHERE f.source."table" = '{table}'"""


QUARANTINE = f"""SELECT DISTINCT ON (feed_name, feed_partition, feed_offset) * FROM (
{(chr(10) + 'UNION ALL' + chr(10)).join(_quarantine_select(t) for t in DECLARED_COLUMNS)}) x
WHERE reason IS NOT NULL"""

# ---------------------------------------------------------------------------
# History

TRANSACTION_STATUS_TRANSITIONS = f"""WITH {changes_cte("transaction")}
SELECT dbId, CAST(before.status AS INTEGER) AS from_status, CAST(after.status AS INTEGER) AS to_status, count(*) AS updates
FROM transaction_chg WHERE op = 'u' AND before.transactionID = after.transactionID GROUP BY ALL"""

CHARGEBACK_STATUS_TRANSITIONS = f"""WITH {changes_cte("chargeback")}
SELECT dbId, upper(trim(before.status)) AS from_status, upper(trim(after.status)) AS to_status, count(*) AS updates
FROM chargeback_chg WHERE op = 'u' AND before.chargebackId = after.chargebackId GROUP BY ALL"""

_FIRST_IMAGES = """firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionID, dbId
                                 ORDER BY log_file NULLS FIRST, log_pos NULLS FIRST, log_row NULLS FIRST, image_sub) AS rn
    FROM transaction_dimg) x WHERE rn = 1)"""

MISSING_BASE_ROWS = f"""WITH {changes_cte("transaction")},
{_FIRST_IMAGES},
ins AS (SELECT transactionID, dbId, count(*) FILTER (WHERE kind = '+I') AS later_inserts FROM transaction_dimg GROUP BY ALL)
SELECT f.transactionID, f.dbId, f.op AS first_op, epoch_ms(f.commit_ms) AS first_commit, i.later_inserts
FROM firsts f JOIN ins i USING (transactionID, dbId)
WHERE f.image_sub = 0
  AND NOT EXISTS (SELECT 1 FROM wh_transaction w WHERE w.transactionID = f.transactionID AND w.dbId = f.dbId)"""

STALE_DELETED_ROWS = f"""WITH {images_cte("transaction")},{last_cte("transaction")}
SELECT transactionID, dbId, op AS last_op, epoch_ms(commit_ms) AS last_commit,
       EXISTS (SELECT 1 FROM wh_transaction w WHERE w.transactionID = l.transactionID AND w.dbId = l.dbId) AS in_warehouse_before
FROM transaction_last l WHERE kind IN ('-D', '-U')"""

KEY_AUDIT_TRAIL = f"""WITH {changes_cte("transaction")}
SELECT dbId, log_file, log_pos, log_row, image_sub, kind, op, epoch_ms(commit_ms) AS commit_time, first_landed,
       deliveries, status, amount
FROM transaction_dimg WHERE transactionID = 2900000017"""

CHARGEBACK_RESOLUTION_TIME = f"""WITH {changes_cte("chargeback")},
fin AS (
  SELECT * FROM (
    SELECT chargebackId, dbId, commit_ms, upper(trim(status)) AS st,
           row_number() OVER (PARTITION BY chargebackId, dbId ORDER BY log_file, log_pos, log_row, image_sub) AS rn
    FROM chargeback_dimg
    WHERE image_sub = 1 AND upper(trim(status)) IN ('WON', 'LOST', 'ACCEPTED', 'EXPIRED')) x WHERE rn = 1),
opn AS (
  SELECT * FROM (
    SELECT chargebackId, dbId, commit_ms,
           row_number() OVER (PARTITION BY chargebackId, dbId ORDER BY log_file, log_pos, log_row) AS rn
    FROM chargeback_dimg WHERE kind = '+I') x WHERE rn = 1)
SELECT f.chargebackId, f.dbId, f.st AS final_status, epoch_ms(o.commit_ms) AS opened_at,
       epoch_ms(f.commit_ms) AS resolved_at, (f.commit_ms - o.commit_ms) / 3600000.0 AS hours_to_resolve
FROM fin f LEFT JOIN opn o USING (chargebackId, dbId)"""

_VERSIONS = f"""{changes_cte("transaction")},
versions AS (
  SELECT *, lead(commit_ms) OVER w AS next_ms, lead(op) OVER w AS next_op FROM transaction_dimg
  WINDOW w AS (PARTITION BY transactionID, dbId ORDER BY log_file, log_pos, log_row, image_sub))"""

SCD2_HISTORY = f"""WITH {_VERSIONS}
SELECT transactionID, dbId, log_file, log_pos, log_row, status, amount, merchantID,
       epoch_ms(commit_ms) AS valid_from, epoch_ms(next_ms) AS valid_to, next_op AS closed_by
FROM versions WHERE image_sub = 1"""

TIME_IN_STATUS = f"""WITH {_VERSIONS}
SELECT dbId, status, count(*) AS versions, avg((next_ms - commit_ms) / 1000.0) AS avg_seconds,
       max((next_ms - commit_ms) / 1000.0) AS max_seconds
FROM versions WHERE image_sub = 1 AND next_ms IS NOT NULL GROUP BY ALL"""

DAILY_LIVE_ROW_COUNTS = f"""WITH {images_cte("transaction")},
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(
    TIMESTAMP '2026-01-01 00:00:00', (SELECT epoch_ms(max(commit_ms)) FROM transaction_valid), INTERVAL 1 DAY) g(d)),
ev AS (
  SELECT transactionID, dbId, 1 AS tier, log_file, log_pos, log_row, image_sub, landed_at, feed_partition,
         feed_offset, kind, commit_ms FROM transaction_img
  UNION ALL
  SELECT transactionID, dbId, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM wh_transaction),
at_day AS (
  SELECT d.day, e.* FROM days d JOIN ev e
    ON e.tier = 0 OR e.commit_ms < epoch_ms(CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, transactionID, dbId
      ORDER BY tier DESC, log_file DESC NULLS LAST, log_pos DESC NULLS LAST, log_row DESC NULLS LAST,
               image_sub DESC, landed_at, feed_partition, feed_offset) AS rn
    FROM at_day) x WHERE rn = 1)
SELECT day, dbId, count(*) AS rows FROM last WHERE kind IS NULL OR kind IN ('+I', '+U') GROUP BY ALL"""

# ---------------------------------------------------------------------------
# Analytics over replicated tables

T_SQL = f"({REPLICATED_TRANSACTION})"
A_SQL = f"({REPLICATED_API_LOGS})"
C_SQL = f"({REPLICATED_CHARGEBACK})"
R_SQL = f"({REPLICATED_REFUND_REQUESTS})"

TOP_MERCHANTS_BY_MONTH = f"""WITH s AS (
  SELECT strftime(createdDate, '%Y-%m') AS month, merchantID, CAST(sum(amount) AS DECIMAL(21,2)) AS amount_sum,
         count(*) AS transactions
  FROM {T_SQL} t WHERE merchantID IS NOT NULL AND createdDate IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT month, CAST(rnk AS INTEGER) AS rank, merchantID, amount_sum, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount_sum DESC, merchantID ASC) AS rnk FROM s) x
WHERE rnk <= 5"""

MERCHANT_REFUND_RATE = f"""WITH p AS (
  SELECT merchantID, count(*) AS transactions, sum(amount) AS paid FROM {T_SQL} t WHERE merchantID IS NOT NULL GROUP BY 1),
r AS (
  SELECT merchantId AS merchantID, count(*) AS refunds, sum(amount) AS refunded FROM {R_SQL} r WHERE merchantId IS NOT NULL GROUP BY 1)
SELECT merchantID, coalesce(transactions, 0) AS transactions, CAST(coalesce(paid, 0) AS DECIMAL(21,2)) AS paid,
       coalesce(refunds, 0) AS refunds, CAST(coalesce(refunded, 0) AS DECIMAL(21,2)) AS refunded,
       CASE WHEN coalesce(paid, 0) <> 0 THEN CAST(coalesce(refunded, 0) AS DOUBLE) / CAST(paid AS DOUBLE) END AS refund_ratio
FROM p FULL OUTER JOIN r USING (merchantID)"""

MERCHANT_CHARGEBACK_RATE = f"""WITH p AS (
  SELECT merchantID, count(*) AS transactions FROM {T_SQL} t WHERE merchantID IS NOT NULL GROUP BY 1),
c AS (
  SELECT merchantId AS merchantID, count(*) AS chargebacks,
         count(*) FILTER (WHERE upper(trim(status)) = 'WON') AS won,
         count(*) FILTER (WHERE upper(trim(status)) = 'LOST') AS lost
  FROM {C_SQL} c WHERE merchantId IS NOT NULL GROUP BY 1)
SELECT merchantID, coalesce(transactions, 0) AS transactions, coalesce(chargebacks, 0) AS chargebacks,
       coalesce(won, 0) AS won, coalesce(lost, 0) AS lost,
       CASE WHEN coalesce(transactions, 0) <> 0 THEN coalesce(chargebacks, 0) / transactions END AS chargeback_rate
FROM p FULL OUTER JOIN c USING (merchantID)"""

OVER_REFUNDED_TRANSACTIONS = f"""WITH r AS (
  SELECT transactionId AS transactionID, dbId, CAST(sum(amount) AS DECIMAL(21,2)) AS refunded, count(*) AS refunds
  FROM {R_SQL} r WHERE transactionId IS NOT NULL GROUP BY ALL)
SELECT t.transactionID, t.dbId, t.amount, r.refunded, r.refunds
FROM {T_SQL} t JOIN r USING (transactionID, dbId) WHERE t.amount IS NOT NULL AND r.refunded > t.amount"""

REFUND_PAYMENT_LINKS = f"""WITH links AS (
  SELECT DISTINCT id, dbId, TRY_CAST(unnest(regexp_extract_all(payment_ids, '\\d+')) AS BIGINT) AS payment_id
  FROM {R_SQL} r WHERE payment_ids IS NOT NULL)
SELECT id, dbId, payment_id,
       EXISTS (SELECT 1 FROM {T_SQL} t WHERE t.transactionID = links.payment_id AND t.dbId = links.dbId) AS known
FROM links WHERE payment_id IS NOT NULL"""

ORPHAN_REFERENCES = f"""WITH t AS (SELECT transactionID, dbId FROM {T_SQL} x),
c AS (SELECT * FROM {C_SQL} x), r AS (SELECT * FROM {R_SQL} x), a AS (SELECT * FROM {A_SQL} x)
SELECT 'chargeback' AS table_name, 'transactionId' AS column_name, chargebackId AS row_key, dbId, transactionId AS missing_id
FROM c WHERE transactionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.transactionID = c.transactionId AND t.dbId = c.dbId)
UNION ALL
SELECT 'refund_requests', 'transactionId', id, dbId, transactionId
FROM r WHERE transactionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.transactionID = r.transactionId AND t.dbId = r.dbId)
UNION ALL
SELECT 'api_logs', 'transaction_transactionID', logId, dbId, transaction_transactionID
FROM a WHERE transaction_transactionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.transactionID = a.transaction_transactionID AND t.dbId = a.dbId)
UNION ALL
SELECT 'refund_requests', 'chargebackId', id, dbId, chargebackId
FROM r WHERE chargebackId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.chargebackId = r.chargebackId AND c.dbId = r.dbId)"""

REFUND_CHARGEBACK_LINK = f"""SELECT r.id, r.dbId, r.chargebackId, upper(trim(c.status)) AS chargeback_status, r.amount AS refund_amount,
       c.amount AS chargeback_amount,
       CASE WHEN c.chargebackId IS NOT NULL AND r.transactionId IS NOT NULL AND c.transactionId IS NOT NULL
            THEN r.transactionId = c.transactionId END AS same_transaction
FROM {R_SQL} r LEFT JOIN {C_SQL} c ON c.chargebackId = r.chargebackId AND c.dbId = r.dbId
WHERE r.chargebackId IS NOT NULL"""

EXPIRED_CHARGEBACK_APPROVALS = f"""SELECT chargebackId, dbId, upper(trim(status)) AS status, approvalExpiry, merchantId,
       CAST(floor(date_diff('second', approvalExpiry, TIMESTAMP '2026-04-01 00:00:00') / 86400) AS INTEGER) AS days_overdue
FROM {C_SQL} c
WHERE upper(trim(status)) IN ('OPEN', 'UNDER_REVIEW') AND approvalExpiry IS NOT NULL
  AND approvalExpiry < TIMESTAMP '2026-04-01 00:00:00'"""

MANUAL_REFUND_SHARE = f"""SELECT operatorId, strftime(createdDate, '%Y-%m') AS month, count(*) AS refunds,
       count(*) FILTER (WHERE isManualRefund = 1) AS manual, count(*) FILTER (WHERE isPartial = 1) AS partial,
       (count(*) FILTER (WHERE isManualRefund = 1)) / count(*) AS manual_share,
       CAST(sum(amount) AS DECIMAL(21,2)) AS amount_sum
FROM {R_SQL} r WHERE createdDate IS NOT NULL GROUP BY ALL"""

API_ERROR_RATES = f"""SELECT platform, CAST(createdDate AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE ResponseCode IS NULL) AS unknown,
       count(*) FILTER (WHERE ResponseCode IS NOT NULL AND trim(ResponseCode) NOT IN ('00', '200')) AS errors,
       CASE WHEN count(*) <> count(*) FILTER (WHERE ResponseCode IS NULL)
            THEN (count(*) FILTER (WHERE ResponseCode IS NOT NULL AND trim(ResponseCode) NOT IN ('00', '200')))
                 / (count(*) - count(*) FILTER (WHERE ResponseCode IS NULL)) END AS error_rate
FROM {A_SQL} a WHERE createdDate IS NOT NULL GROUP BY ALL"""

API_CALLS_PER_TRANSACTION = f"""SELECT transaction_transactionID, dbId, count(*) AS calls, min(createdDate) AS first_call,
       max(createdDate) AS last_call, count(DISTINCT trim(ResponseCode)) AS distinct_codes,
       EXISTS (SELECT 1 FROM {T_SQL} t WHERE t.transactionID = a.transaction_transactionID AND t.dbId = a.dbId) AS known
FROM {A_SQL} a WHERE transaction_transactionID IS NOT NULL GROUP BY transaction_transactionID, dbId"""

API_LOGS_WITH_LATENCY = api_logs_with_latency_sql()

API_LATENCY_BY_PLATFORM = f"""SELECT dbId, platform, count(*) AS calls, avg(latencyMs) AS avg_latency_ms, max(latencyMs) AS max_latency_ms
FROM ({API_LOGS_WITH_LATENCY}) a WHERE latencyMs IS NOT NULL GROUP BY ALL"""

_MASK = (
    "CASE WHEN {v} IS NULL THEN NULL ELSE array_to_string(list_transform(range(length({v})), "
    "lambda i: CASE WHEN regexp_full_match(substr({v}, i + 1, 1), '[0-9]') "
    "AND length(regexp_replace(substr({v}, i + 2), '[^0-9]', '', 'g')) >= 4 THEN '#' "
    "ELSE substr({v}, i + 1, 1) END), '') END"
)

MASKED_TRANSACTION = "SELECT " + ", ".join(
    (f"CAST(NULL AS {'BIGINT' if t == 'BIGINT' else 'VARCHAR'}) AS {_q(c)}" if c in ("codeOTP", "paymentToken", "sessionId", "credentials")
     else f"{_MASK.format(v=_q(c))} AS {_q(c)}" if c in ("mobileNo", "cnic")
     else _q(c))
    for c, t in DECLARED_COLUMNS["transaction"]
) + f", dbId FROM {T_SQL} t"

_PHONE = (
    "nullif(CASE WHEN starts_with(regexp_replace({v}, '[^0-9]', '', 'g'), '92') "
    "THEN substr(regexp_replace({v}, '[^0-9]', '', 'g'), 3) "
    "WHEN starts_with(regexp_replace({v}, '[^0-9]', '', 'g'), '0') "
    "THEN substr(regexp_replace({v}, '[^0-9]', '', 'g'), 2) "
    "ELSE regexp_replace({v}, '[^0-9]', '', 'g') END, '')"
)

POSSIBLE_DOUBLE_CHARGES = f"""WITH b AS (
  SELECT dbId, transactionID, merchantID, amount, {_PHONE.format(v='mobileNo')} AS phone, createdDate
  FROM {T_SQL} t WHERE merchantID IS NOT NULL AND amount IS NOT NULL AND createdDate IS NOT NULL AND mobileNo IS NOT NULL)
SELECT a.dbId, a.transactionID AS first_id, c.transactionID AS second_id, a.merchantID, a.amount,
       date_diff('second', a.createdDate, c.createdDate) AS seconds_apart
FROM b a JOIN b c ON a.dbId = c.dbId AND a.merchantID = c.merchantID AND a.phone = c.phone AND a.amount = c.amount
WHERE a.phone IS NOT NULL AND a.transactionID <> c.transactionID
  AND date_diff('second', a.createdDate, c.createdDate) <= 600
  AND (c.createdDate > a.createdDate OR (c.createdDate = a.createdDate AND c.transactionID > a.transactionID))"""

REPLICATED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, dbId, count(*) AS row_count FROM ({replicated_sql(t)}) x GROUP BY dbId"
    for t in DECLARED_COLUMNS
)

# Start of the late-start replication: 2026-03-01 00:00:00 UTC in epoch ms.
LATE_START_MS = 1772323200000
TRANSACTION_FROM_LATE_START = replicated_sql("transaction", start_ms=LATE_START_MS)

LIVE_MERCHANT_TOTALS = f"""SELECT merchantID, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(21,2)) AS amount_sum
FROM ({TRANSACTION_WITH_DELETES_APPLIED}) t WHERE merchantID IS NOT NULL GROUP BY 1"""

ORACLES.update(
    {
        "transaction_status_transitions": TRANSACTION_STATUS_TRANSITIONS,
        "chargeback_status_transitions": CHARGEBACK_STATUS_TRANSITIONS,
        "missing_base_rows": MISSING_BASE_ROWS,
        "stale_deleted_rows": STALE_DELETED_ROWS,
        "key_audit_trail": KEY_AUDIT_TRAIL,
        "chargeback_resolution_time": CHARGEBACK_RESOLUTION_TIME,
        "scd2_history": SCD2_HISTORY,
        "time_in_status": TIME_IN_STATUS,
        "daily_live_row_counts": DAILY_LIVE_ROW_COUNTS,
        "top_merchants_by_month": TOP_MERCHANTS_BY_MONTH,
        "merchant_refund_rate": MERCHANT_REFUND_RATE,
        "merchant_chargeback_rate": MERCHANT_CHARGEBACK_RATE,
        "over_refunded_transactions": OVER_REFUNDED_TRANSACTIONS,
        "refund_payment_links": REFUND_PAYMENT_LINKS,
        "orphan_references": ORPHAN_REFERENCES,
        "refund_chargeback_link": REFUND_CHARGEBACK_LINK,
        "expired_chargeback_approvals": EXPIRED_CHARGEBACK_APPROVALS,
        "manual_refund_share": MANUAL_REFUND_SHARE,
        "api_error_rates": API_ERROR_RATES,
        "api_calls_per_transaction": API_CALLS_PER_TRANSACTION,
        "api_latency_by_platform": API_LATENCY_BY_PLATFORM,
        "schema_evolution": API_LOGS_WITH_LATENCY,
        "mask_sensitive_columns": MASKED_TRANSACTION,
        "possible_double_charges": POSSIBLE_DOUBLE_CHARGES,
        "replicate_all_tables": REPLICATED_ROW_COUNTS,
        "late_start_replication": TRANSACTION_FROM_LATE_START,
        "live_merchant_totals": LIVE_MERCHANT_TOTALS,
    }
)

# ---------------------------------------------------------------------------
# Single replication steps over the payment feed

TABLE_SELECTED = """SELECT feed_partition, feed_offset, landed_at, op, ts_ms, source,
       TRY_CAST(regexp_extract(source.file, '\\.(\\d+)$', 1) AS BIGINT) AS log_file, source.pos AS log_pos,
       source."row" AS log_row, source.ts_ms AS commit_ms
FROM payment_changes WHERE source."table" = 'transaction' AND source.db = 'payments_primary'"""

SOURCE_TAGGED = f"""WITH {images_cte("transaction")}
SELECT feed_partition, feed_offset, db_name, dbId, op, log_file, log_pos, log_row FROM transaction_recs"""

FROM_START_POSITION = f"""WITH {images_cte("transaction")},
starts AS (
  SELECT dbId, log_file AS sf, log_pos AS sp, log_row AS sr FROM (
    SELECT dbId, log_file, log_pos, log_row,
           row_number() OVER (PARTITION BY dbId ORDER BY log_file, log_pos, log_row) AS rn
    FROM transaction_valid WHERE commit_ms >= {LATE_START_MS}) x WHERE rn = 1)
SELECT feed_partition, feed_offset, v.dbId, op, log_file, log_pos, log_row, commit_ms
FROM transaction_valid v JOIN starts s ON s.dbId = v.dbId
WHERE log_file > sf OR (log_file = sf AND (log_pos > sp OR (log_pos = sp AND log_row >= sr)))"""

TYPED_IMAGES = f"""WITH {changes_cte("transaction")}
SELECT {", ".join(_q(c) for c, _ in DECLARED_COLUMNS["transaction"])}, dbId, log_file, log_pos, log_row, image_sub,
       kind, op, commit_ms
FROM transaction_dimg"""

PROJECTED_AFTER_IMAGES = f"""WITH {changes_cte("transaction")}
SELECT {", ".join(_q(c) for c, _ in DECLARED_COLUMNS["transaction"])}, dbId FROM transaction_dimg WHERE image_sub = 1"""

KEYS_IN_SEVERAL_SOURCES = f"""WITH m AS ({REPLICATED_TRANSACTION})
SELECT transactionID, dbId, {", ".join(_q(c) for c, _ in DECLARED_COLUMNS["transaction"][1:])}
FROM m WHERE transactionID IN (SELECT transactionID FROM m GROUP BY 1 HAVING count(DISTINCT dbId) > 1)"""

ORACLES.update(
    {
        "table_select": TABLE_SELECTED,
        "source_tag": SOURCE_TAGGED,
        "start_offset": FROM_START_POSITION,
        "typed_schema": TYPED_IMAGES,
        "project_columns": PROJECTED_AFTER_IMAGES,
        "upsert_merge": REPLICATED_TRANSACTION,
        "multi_source_merge": KEYS_IN_SEVERAL_SOURCES,
        "stream_apply": REPLICATED_TRANSACTION,
        "multi_table": REPLICATED_ROW_COUNTS,
        "resume": REPLICATED_TRANSACTION,
        "exactly_once": REPLICATED_TRANSACTION,
    }
)

# ---------------------------------------------------------------------------
# Column churn, key moves, reconciliation and windowed rates

COLUMN_CHANGE_FREQUENCY = f"""WITH {_all_changes_ctes()},
counts AS (
{(chr(10) + 'UNION ALL' + chr(10)).join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS updates, "
    f"count(*) FILTER (WHERE before.{_q(c)} IS DISTINCT FROM after.{_q(c)}) AS changed "
    f"FROM {t}_chg WHERE op = 'u'"
    for t, cols in DECLARED_COLUMNS.items() for c, _ in cols[1:])})
SELECT table_name, column_name, updates, changed,
       CASE WHEN updates > 0 THEN changed / updates END AS changed_share
FROM counts"""

_POS = "(CAST(log_file AS HUGEINT) * 1000000000000000 + CAST(log_pos AS HUGEINT) * 1000 + log_row)"

KEY_LINEAGE = f"""WITH RECURSIVE {changes_cte("transaction")},
moves AS (
  SELECT dbId, before.transactionID AS old_key, after.transactionID AS new_key, {_POS} AS pk, commit_ms
  FROM transaction_chg WHERE op = 'u' AND before.transactionID <> after.transactionID),
first_out AS (SELECT dbId, old_key, min(pk) AS out_pk FROM moves GROUP BY ALL),
starts AS (
  SELECT f.dbId, f.old_key AS first_key FROM first_out f
  WHERE NOT EXISTS (SELECT 1 FROM moves m WHERE m.dbId = f.dbId AND m.new_key = f.old_key AND m.pk < f.out_pk)),
walk AS (
  SELECT dbId, first_key, first_key AS cur_key, CAST(NULL AS HUGEINT) AS cur_pk, [first_key] AS visited,
         0 AS hops, CAST(NULL AS BIGINT) AS last_ms
  FROM starts
  UNION ALL
  SELECT w.dbId, w.first_key, nx.new_key, nx.pk, list_append(w.visited, nx.new_key), w.hops + 1, nx.commit_ms
  FROM walk w, LATERAL (
    SELECT new_key, pk, commit_ms FROM moves m
    WHERE m.dbId = w.dbId AND m.old_key = w.cur_key AND (w.cur_pk IS NULL OR m.pk > w.cur_pk)
    ORDER BY pk LIMIT 1) nx
  WHERE NOT list_contains(w.visited, nx.new_key))
SELECT dbId, first_key, arg_max(cur_key, hops) AS final_key, max(hops) AS hops,
       epoch_ms(arg_max(last_ms, hops)) AS last_moved
FROM walk GROUP BY dbId, first_key"""

RECONCILE_TARGET_WITH_LOG = f"""WITH {changes_cte("transaction")},
{_FIRST_IMAGES}
SELECT f.transactionID, f.dbId,
       CASE WHEN w.transactionID IS NULL THEN 'missing'
            WHEN len(d.cols) = 0 THEN 'match' ELSE 'mismatch' END AS state,
       CASE WHEN w.transactionID IS NOT NULL AND len(d.cols) > 0 THEN d.cols ELSE CAST([] AS VARCHAR[]) END
         AS mismatched_columns
FROM firsts f
LEFT JOIN wh_transaction w ON w.transactionID = f.transactionID AND w.dbId = f.dbId
CROSS JOIN LATERAL (SELECT list_filter([{", ".join(
    f"CASE WHEN f.{_q(c)} IS DISTINCT FROM w.{_q(c)} THEN '{c}' END" for c, _ in DECLARED_COLUMNS["transaction"][1:])}],
    lambda x: x IS NOT NULL) AS cols) d
WHERE f.image_sub = 0"""

CHANGE_RATE_WINDOWS = f"""WITH {",".join(images_cte(t) for t in DECLARED_COLUMNS)},
stream AS (
  SELECT DISTINCT ON (feed_name, feed_partition, feed_offset) * FROM (
{_envelope('feed_partition, feed_offset, landed_at, source.ts_ms AS ms, source."table" AS table_name, source.db AS db_name, source.file AS f, source.pos AS p, source."row" AS r')}) x),
marked AS (
  SELECT *, max(ms) OVER (ORDER BY landed_at, feed_partition, feed_offset, feed_name
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM stream),
valid AS (
{(chr(10) + 'UNION ALL' + chr(10)).join(
    f"SELECT DISTINCT '{t}' AS feed_name, feed_partition, feed_offset, dbId FROM {t}_valid" for t in DECLARED_COLUMNS)}),
firsts AS (
  SELECT * FROM (
    SELECT m.*, v.dbId, row_number() OVER (PARTITION BY m.table_name, v.dbId, m.f, m.p, m.r
                                           ORDER BY m.landed_at, m.feed_partition, m.feed_offset, m.feed_name) AS rn
    FROM marked m JOIN valid v USING (feed_name, feed_partition, feed_offset)) x
  WHERE rn = 1 AND (max_before IS NULL OR max_before - ms <= 259200000))
SELECT table_name, dbId, epoch_ms(ms - ms % 600000) AS window_start, epoch_ms(ms - ms % 600000 + 600000) AS window_end,
       count(*) AS changes
FROM firsts GROUP BY ALL"""

ORACLES.update(
    {
        "key_lineage": KEY_LINEAGE,
        "reconcile_target_with_log": RECONCILE_TARGET_WITH_LOG,
    }
)


# ---------------------------------------------------------------------------
# Audits across states and sources

FEBRUARY_MS = (1769904000000, 1772323200000)  # 2026-02-01 and 2026-03-01, 00:00:00 UTC


def _net_changes_sql(table: str, since_ms: int, until_ms: int) -> str:
    names = [c for c, _ in DECLARED_COLUMNS[table]]
    key, rest = _q(names[0]), [_q(c) for c in names[1:]]
    states = [replicated_sql(table, deletes="apply", where=f"commit_ms < {ms}") for ms in (since_ms, until_ms)]
    columns = ", ".join(f"n.{c}" for c in rest)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in rest)
    return f"""SELECT * FROM (
SELECT coalesce(n.{key}, o.{key}) AS {key}, {columns}, coalesce(n.dbId, o.dbId) AS dbId,
       CASE WHEN o.{key} IS NULL THEN 'insert' WHEN n.{key} IS NULL THEN 'delete' WHEN {differs} THEN 'update' END AS change
FROM ({states[0]}) o FULL JOIN ({states[1]}) n ON o.{key} = n.{key} AND o.dbId = n.dbId) x WHERE change IS NOT NULL"""


def _lost_changes_sql(table: str) -> str:
    names = [c for c, _ in DECLARED_COLUMNS[table]]
    image = "struct_pack(" + ", ".join(f"{_q(c)} := {_q(c)}" for c in names[1:]) + ")"
    differing = ", ".join(f"CASE WHEN l.{_q(c)} IS DISTINCT FROM f.{_q(c)} THEN '{c}' END" for c in names[1:])
    return f"""SELECT '{table}' AS table_name, dbId, pk, log_file, log_pos, log_row,
       CASE WHEN l IS NULL THEN 'insert' WHEN f IS NULL THEN 'delete' ELSE 'update' END AS lost,
       CASE WHEN l IS NULL OR f IS NULL THEN [] ELSE list_filter([{differing}], lambda x: x IS NOT NULL) END AS differing_columns,
       to_timestamp(before_ms / 1000.0) AS lost_after, to_timestamp(commit_ms / 1000.0) AS lost_before
FROM (
  SELECT *, lag(a) OVER w AS l, lag(commit_ms) OVER w AS before_ms, CASE WHEN op = 'r' THEN a ELSE b END AS f
  FROM (SELECT {_q(names[0])} AS pk, dbId, log_file, log_pos, log_row, op, commit_ms,
               max({image}) FILTER (WHERE image_sub = 0) AS b, max({image}) FILTER (WHERE image_sub = 1) AS a
        FROM {table}_dimg GROUP BY ALL) s
  WINDOW w AS (PARTITION BY pk, dbId ORDER BY log_file, log_pos, log_row)) p
WHERE before_ms IS NOT NULL AND l IS DISTINCT FROM f"""


def _overlap_sql(table: str) -> str:
    names = [c for c, _ in DECLARED_COLUMNS[table]]
    values = ", ".join(f"CASE WHEN count(DISTINCT {_q(c)}) > 1 OR count({_q(c)}) BETWEEN 1 AND count(*) - 1 THEN '{c}' END" for c in names[1:])
    return f"""SELECT * FROM (SELECT '{table}' AS table_name, {_q(names[0])} AS pk, list(DISTINCT dbId ORDER BY dbId) AS db_ids,
       list_filter([{values}], lambda x: x IS NOT NULL) AS differing_columns
FROM ({replicated_sql(table)}) r GROUP BY {_q(names[0])} HAVING count(DISTINCT dbId) > 1) x WHERE len(differing_columns) > 0"""


def _timeline_sql() -> str:
    payment = {"transaction": "transactionID", "api_logs": "transaction_transactionID", "chargeback": "transactionId", "refund_requests": "transactionId"}
    events = "\nUNION ALL\n".join(
        f"""SELECT dbId, {_q(column)} AS payment, log_file, log_pos, log_row, '{t}' AS table_name, op, commit_ms,
       max({_key_of(t)}) FILTER (WHERE image_sub = 1 OR op = 'd') OVER (PARTITION BY dbId, log_file, log_pos, log_row) AS pk,
       image_sub, {"struct_pack(s := CASE WHEN image_sub = 1 THEN status END)" if t == "transaction" else "NULL"} AS state
FROM {t}_dimg"""
        for t, column in payment.items()
    )
    return f"""WITH {_all_changes_ctes()}, events AS (
  SELECT dbId, payment, log_file, log_pos, log_row, table_name, op, commit_ms, pk, arg_max(state, image_sub) AS state
  FROM ({events}) e WHERE payment IS NOT NULL GROUP BY ALL)
SELECT e.dbId, payment AS transactionID, row_number() OVER w AS event_no, table_name, pk, op,
       to_timestamp(commit_ms / 1000.0) AS commit_time, commit_ms - lag(commit_ms) OVER w AS since_previous_ms,
       CASE WHEN last_value(state IGNORE NULLS) OVER w IS NULL THEN b.status ELSE (last_value(state IGNORE NULLS) OVER w).s END AS payment_status
FROM events e LEFT JOIN wh_transaction b ON b.transactionID = e.payment AND b.dbId = e.dbId
WINDOW w AS (PARTITION BY e.dbId, payment ORDER BY log_file, log_pos, log_row, table_name)"""


ORACLES.update(
    {
        "incremental_export": _net_changes_sql("transaction", *FEBRUARY_MS),
        "lost_change_report": f"WITH {_all_changes_ctes()}\n" + "\nUNION ALL\n".join(_lost_changes_sql(t) for t in DECLARED_COLUMNS),
        "cross_source_key_overlap": "\nUNION ALL\n".join(_overlap_sql(t) for t in DECLARED_COLUMNS),
        "payment_timeline": _timeline_sql(),
        "replicate_json_messages": REPLICATED_TRANSACTION,
        "reapply_quarantined_changes": REPLICATED_TRANSACTION.replace("DECIMAL(11,2)", "DECIMAL(13,2)"),
    }
)
