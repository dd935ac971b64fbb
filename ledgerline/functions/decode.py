"""Column expressions that decode wire values of the change envelope.

Everything here is a built-in Spark expression, so decoding stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date-time as the feeds write it: date, 'T' (or a space), time to the
# second, an optional fraction and an optional 'Z' marking a UTC instant.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
# MySQL's zero date, which stands for "no date".
ZERO_DATE = r"^0000-00-00([T ]00:00:00(\.0+)?)?Z?$"


def try_cast(col: Column, type_name: str) -> Column:
    """``try_cast``: NULL instead of an error when the value does not convert."""
    return col.try_cast(type_name)


def log_file_number(file_col: Column) -> Column:
    """Binlog file number: the digits after the last dot, as a long.

    ``mysql-bin.1000000`` follows ``mysql-bin.999999``; comparing the text
    would order them the wrong way round.
    """
    return try_cast(F.regexp_extract(file_col, r"\.(\d+)$", 1), "bigint")


def decimal_text_ok(text: Column, precision: int, scale: int) -> Column:
    """True when ``text`` is NULL or a decimal that fits DECIMAL(precision, scale).

    The text may have at most ``scale`` fraction digits; no rounding is
    accepted, and values beyond the precision are rejected instead of being
    silently turned into NULL.
    """
    pattern = rf"^\s*[+-]?(\d+(\.\d{{0,{scale}}})?|\.\d{{1,{scale}}})\s*$"
    return text.isNull() | (
        text.rlike(pattern) & try_cast(F.trim(text), f"decimal({precision},{scale})").isNotNull()
    )


def decode_decimal(text: Column, precision: int, scale: int) -> Column:
    return try_cast(F.trim(text), f"decimal({precision},{scale})")


def timestamp_text_ok(text: Column) -> Column:
    """True when ``text`` is NULL, the zero date, or an ISO date-time."""
    t = F.trim(text)
    return (
        text.isNull()
        | t.rlike(ZERO_DATE)
        | (t.rlike(ISO_DATETIME) & try_cast(F.regexp_extract(t, r"^(\S+?[T ][\d:]+)", 1), "timestamp_ntz").isNotNull())
    )


def decode_timestamp(text: Column, zone: Column) -> Column:
    """Wire timestamp text to a zone-less wall-clock value in whole seconds.

    Text ending in ``Z`` is a UTC instant and is shown as wall clock of the
    server's zone (``zone``, an IANA name, so historical offsets apply).
    Other text is already wall clock and passes unshifted.  Fractions of a
    second are dropped by keeping the first 19 characters
    (``yyyy-MM-ddTHH:mm:ss``); the zero date is not a valid date-time and
    becomes NULL, as does any text that is not a date-time.
    """
    wall = try_cast(F.substring(text, 1, 19), "timestamp_ntz")
    return F.when(text.endswith("Z"), F.convert_timezone(F.lit("UTC"), zone, wall)).otherwise(wall)


def wall_clock_seconds(ts_ntz: Column) -> Column:
    """Seconds of a zone-less wall-clock value since 1970-01-01 00:00:00 (no zone applied).

    Differences of these values are wall-clock differences whatever the
    session time zone.
    """
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)




def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour_of_millis(ms: Column) -> Column:
    """Instant truncated to the UTC hour."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))

