"""Normalisation of values as users typed them, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"


def normalize_code(col: Column) -> Column:
    """Trim outer white space and upper-case: ' won', 'Won ' and 'WON' are one value.

    NULL stays NULL.
    """
    return F.upper(trimmed(col))


def trimmed(col: Column) -> Column:
    """The value without leading and trailing white space of any kind."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_phone(col: Column) -> Column:
    """Phone number in any format to one customer identity.

    Keeps only ASCII digits, then drops a leading country code '92', or
    else a leading trunk '0': '0300-1234567', '+923001234567' and
    '92 3001234567' all become '3001234567'.  An empty result is NULL.
    """
    digits = F.regexp_replace(col, r"[^0-9]", "")
    stripped = (
        F.when(digits.startswith("92"), F.substring(digits, 3, 1 << 30))
        .when(digits.startswith("0"), F.substring(digits, 2, 1 << 30))
        .otherwise(digits)
    )
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def mask_all_but_last_four_digits(col: Column) -> Column:
    """Replace every ASCII digit but the value's last four digits with '#'.

    Other characters stay where they are: '0300-1234567' becomes
    '####-###4567'.  Values with four digits or fewer, and NULL, are unchanged.
    A digit is masked when at least four digits follow it.
    """
    return F.regexp_replace(col, r"[0-9](?=(?:[^0-9]*[0-9]){4})", "#")


def digit_runs(col: Column) -> Column:
    """Maximal runs of ASCII digits in the text, as an array of longs."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"(\d+)"), 1), lambda s: s.try_cast("bigint"))
