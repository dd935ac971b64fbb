"""Upsert of replicated rows into a JDBC table, one transaction per batch.

Spark writes a DataFrame over JDBC partition by partition, each partition
committing on its own; a batch must instead land as one unit.  So the batch's
last images per key are first written in parallel to a staging table, and one
statement then moves them into the target inside a single transaction issued
from the driver: committed together, or rolled back and re-raised.

Identifiers are quoted, credentials travel as connection properties, and
nothing but counts is logged.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.merge import RETAIN, is_tombstone

log = logging.getLogger(__name__)


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def qualified(table: str, schema: str | None = None) -> str:
    return f"{quote(schema)}.{quote(table)}" if schema else quote(table)


def upsert_statement(
    target: str, staging: str, columns: Sequence[str], keys: Sequence[str], dialect: str = "postgresql"
) -> str:
    """Statement that inserts new keys and overwrites every non-key column of known keys.

    ``postgresql`` uses ``INSERT ... ON CONFLICT``; ``merge`` the SQL-standard
    ``MERGE`` (Derby, SQL Server, Oracle, PostgreSQL 15+).  A table whose
    only columns are its key inserts or does nothing.
    """
    cols = ", ".join(quote(c) for c in columns)
    non_key = [c for c in columns if c not in keys]
    if dialect == "postgresql":
        conflict = ", ".join(quote(k) for k in keys)
        action = (
            "DO UPDATE SET " + ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in non_key)
            if non_key
            else "DO NOTHING"
        )
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({conflict}) {action}"
    if dialect == "merge":
        on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
        values = ", ".join(f"s.{quote(c)}" for c in columns)
        update = (
            " WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{quote(c)} = s.{quote(c)}" for c in non_key)
            if non_key
            else ""
        )
        return (
            f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def delete_statement(target: str, staging: str, keys: Sequence[str]) -> str:
    """Statement that removes target rows whose key is listed in ``staging``."""
    on = " AND ".join(f"s.{quote(k)} = t.{quote(k)}" for k in keys)
    return f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on})"


def write_batch(
    latest_rows: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    properties: dict[str, str],
    *,
    schema: str | None = None,
    deletes: str = RETAIN,
    dialect: str = "postgresql",
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> int:
    """Upsert one batch of last-images-per-key (with ``_kind``) into ``table``.

    Under ``deletes="apply"`` tombstoned keys are deleted in the same
    transaction.  Returns the number of rows staged.  The staging tables
    this call creates are dropped before it returns.
    """
    spark = latest_rows.sparkSession
    rows = latest_rows.persist()
    try:
        n = rows.count()
        if n == 0:
            return 0
        tag = uuid.uuid4().hex[:12]
        upserts = rows if deletes == RETAIN else rows.where(F.col("_kind").isNull() | ~is_tombstone(F.col("_kind")))
        stage_up = f"{table}__stage_{tag}"
        stage_del = f"{table}__stage_del_{tag}"
        opts = dict(properties, batchsize=str(batch_size), numPartitions=str(num_partitions))
        upserts.select(*columns).write.jdbc(url, qualified(stage_up, schema), mode="errorifexists", properties=opts)
        staged = [stage_up]
        if deletes != RETAIN:
            rows.where(is_tombstone(F.col("_kind"))).select(*keys).write.jdbc(
                url, qualified(stage_del, schema), mode="errorifexists", properties=opts
            )
            staged.append(stage_del)
        target = qualified(table, schema)
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                if deletes != RETAIN:
                    stmt.executeUpdate(delete_statement(target, qualified(stage_del, schema), keys))
                stmt.executeUpdate(upsert_statement(target, qualified(stage_up, schema), columns, keys, dialect))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                for s in staged:
                    stmt.executeUpdate(f"DROP TABLE {qualified(s, schema)}")
                conn.commit()
                stmt.close()
        finally:
            conn.close()
        log.info("%d row(s) synced to %s", n, table)
        return n
    finally:
        rows.unpersist()
