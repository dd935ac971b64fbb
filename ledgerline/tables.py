"""Declared schemas of the replicated source tables.

A ``TableSpec`` is built from the ``column_specs`` table: the declared columns
of one source table in declared order, its primary key, and which timestamp
columns carry instants.  The spec also names the change feed that carries the
table's changes and the warehouse table they are merged into.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Source table -> change feed that carries its changes.
FEED_OF_TABLE = {
    "transaction": "payment_changes",
    "api_logs": "api_log_changes",
    "chargeback": "chargeback_changes",
    "refund_requests": "refund_changes",
}

TABLE_OF_FEED = {feed: table for table, feed in FEED_OF_TABLE.items()}

# The four replicated tables in the order reports list them.
TABLE_NAMES = ("transaction", "api_logs", "chargeback", "refund_requests")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared_type: str
    is_key: bool
    is_instant: bool

    @property
    def spark_type(self) -> T.DataType:
        return spark_type_of(self.declared_type)

    @property
    def is_decimal(self) -> bool:
        return isinstance(self.spark_type, T.DecimalType)

    @property
    def is_timestamp(self) -> bool:
        return isinstance(self.spark_type, T.TimestampNTZType)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        keys = [c.name for c in self.columns if c.is_key]
        return keys[0]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def non_key_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.is_key]

    @property
    def decimal_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.is_decimal]

    @property
    def timestamp_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.is_timestamp]

    @property
    def feed(self) -> str:
        return FEED_OF_TABLE[self.name]

    @property
    def warehouse(self) -> str:
        return "wh_" + self.name

    @property
    def schema(self) -> T.StructType:
        """Warehouse schema: declared columns, then ``dbId``."""
        fields = [T.StructField(c.name, c.spark_type, not c.is_key) for c in self.columns]
        fields.append(T.StructField("dbId", T.IntegerType(), False))
        return T.StructType(fields)

    def with_types(self, types: Mapping[str, str]) -> TableSpec:
        """The same table with other declared types for some columns."""
        return replace(self, columns=tuple(replace(c, declared_type=types.get(c.name, c.declared_type)) for c in self.columns))


_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$")
_TIMESTAMP = re.compile(r"^TIMESTAMP(\(\d+\))?$")


def spark_type_of(declared: str) -> T.DataType:
    """Spark type of a declared source column type."""
    d = declared.strip().upper()
    if d == "BIGINT":
        return T.LongType()
    if d in ("INT", "INTEGER"):
        return T.IntegerType()
    if d in ("STRING", "TEXT") or d.startswith("VARCHAR"):
        return T.StringType()
    m = _DECIMAL.match(d)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if _TIMESTAMP.match(d):
        return T.TimestampNTZType()
    raise ValueError(f"unsupported declared type {declared!r}")


def specs_from_rows(rows) -> dict[str, TableSpec]:
    """Build specs from ``column_specs`` rows (any iterable of Row/dict)."""
    by_table: dict[str, list] = {}
    for r in rows:
        r = r.asDict() if hasattr(r, "asDict") else dict(r)
        by_table.setdefault(r["table_name"], []).append(r)
    specs = {}
    for name, cols in by_table.items():
        cols.sort(key=lambda r: r["ordinal"])
        specs[name] = TableSpec(
            name,
            tuple(
                ColumnSpec(r["column_name"], r["declared_type"], bool(r["is_key"]), bool(r["is_instant"]))
                for r in cols
            ),
        )
    return specs


def load_specs(column_specs: DataFrame) -> dict[str, TableSpec]:
    """Collect the declared schemas.

    ``column_specs`` is schema metadata (one row per declared column, a few
    hundred at most), so it is read to the driver; no table data is.
    """
    rows = column_specs.select(
        "table_name", "ordinal", "column_name", "declared_type", "is_key", "is_instant"
    ).distinct().collect()
    return specs_from_rows(rows)
