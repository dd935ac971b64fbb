"""Column expressions for wire values and typed-in text."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.decode import decimal_text_ok, decode_timestamp, log_file_number, timestamp_text_ok
from ledgerline.functions.text import digit_runs, mask_all_but_last_four_digits, normalize_code, normalize_phone


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


def test_log_file_number(spark):
    assert one(spark, log_file_number, "mysql-bin.000520") == 520
    assert one(spark, log_file_number, "mysql-bin.1000000") == 1000000
    assert one(spark, log_file_number, "no-number") is None


def test_decimal_text(spark):
    ok = lambda v: one(spark, lambda c: decimal_text_ok(c, 11, 2), v)
    assert ok("999999999.99") and ok("12") and ok("-3.5") and ok(None)
    assert not ok("1000000000.00") and not ok("1.005") and not ok("abc") and not ok("1e5")


def test_timestamp_text(spark):
    ok = lambda v: one(spark, timestamp_text_ok, v)
    assert ok("2026-01-01T10:00:00Z") and ok("2026-01-01T10:00:00") and ok("0000-00-00T00:00:00") and ok(None)
    assert not ok("yesterday") and not ok("2026-13-45T10:00:00")


def test_decode_timestamp_uses_historical_offsets(spark):
    df = spark.createDataFrame(
        [("2009-07-01T00:00:00Z", "Asia/Karachi"), ("2024-01-01T20:00:00Z", "Asia/Karachi"), ("2024-01-01T20:00:00", "Asia/Karachi")],
        "v string, z string",
    )
    got = [r.o for r in df.select(decode_timestamp(F.col("v"), F.col("z")).alias("o")).collect()]
    assert got == [dt.datetime(2009, 7, 1, 6), dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 1, 20)]


def test_mask_keeps_the_last_four_digits(spark):
    # Made-up phone and identity numbers.
    assert one(spark, mask_all_but_last_four_digits, "0300-1234567") == "####-###4567"
    assert one(spark, mask_all_but_last_four_digits, "12345-6789012-3") == "#####-####012-3"
    assert one(spark, mask_all_but_last_four_digits, "+92 1234") == "+## 1234"
    assert one(spark, mask_all_but_last_four_digits, "123") == "123"
    assert one(spark, mask_all_but_last_four_digits, None) is None


def test_phone_normalisation(spark):
    for v in ("0300-1234567", "+923001234567", "92 3001234567"):
        assert one(spark, normalize_phone, v) == "3001234567"
    assert one(spark, normalize_phone, "--") is None


def test_codes_and_digit_runs(spark):
    assert one(spark, normalize_code, "  won ") == "WON"
    assert one(spark, digit_runs, "[3000000295 ,3000000569;3000000295,]") == [3000000295, 3000000569, 3000000295]
    assert one(spark, digit_runs, "none") == []
