"""JSON messages as change records.  All messages are made up for the tests."""

import json

import pytest
from feeds import SPECS

from ledgerline.sources.messages import change_records
from ledgerline.tables import specs_from_rows

NAMES = ("table_name", "ordinal", "column_name", "declared_type", "is_key", "is_instant")
SPEC = specs_from_rows(dict(zip(NAMES, row)) for row in SPECS)["chargeback"]
SOURCE = {"db": "db_two", "table": "chargeback", "file": "mysql-bin.000001", "pos": 4, "row": 0, "ts_ms": 5}


def read(spark, *messages):
    frame = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "offset int, value string").coalesce(1)
    return sorted(change_records(frame, SPEC).collect(), key=lambda r: r.feed_offset)


def test_values_keep_every_digit_and_character(spark):
    text = 'quote " backslash \\ line\nbreak\ttab é 漢 😀   end '
    image = {"chargebackId": 9007199254740993, "status": text, "amount": "0001250.00", "createdDate": None}
    for ascii_only in (True, False):
        [row] = read(spark, json.dumps({"op": "c", "ts_ms": 2**63 - 1, "source": SOURCE, "after": image}, ensure_ascii=ascii_only))
        assert row.unreadable is None and row.before is None
        assert (row.op, row.ts_ms, row.source.pos, row.source.server_id) == ("c", 2**63 - 1, 4, None)
        assert tuple(row.after) == (9007199254740993, text, "0001250.00", None)


def test_decimals_written_as_numbers_are_not_rounded(spark):
    rows = read(spark, '{"op":"c","after":{"chargebackId":1,"amount":123456789012345678.25}}', '{"op":"c","after":{"chargebackId":1,"amount":7}}')
    assert [r.after.amount for r in rows] == ["123456789012345678.25", "7"]


def test_order_space_and_unknown_fields_do_not_matter_but_case_does(spark):
    [row] = read(spark, ' {"after" : {"Status":"no", "more":[1,{"amount":2}], "status" : "yes","chargebackId":3} ,\n"x":null, "op":"u"} ')
    assert row.unreadable is None and (row.op, row.after.status, row.after.chargebackId) == ("u", "yes", 3)


@pytest.mark.parametrize(
    "message",
    [
        "", None, "null", "5", '"text"', "[]", '[{"op":"c"}]', '{"op":"c"', '{"op":"c",}', "{'op':'c'}",
        '{"op":"c"} more', '{"op":"c"}{"op":"d"}', '{"op":"c"},{"op":"d"}', '{"op":"c"}] more', '{"op":"c"}} more',
        '{"op":"c","ts_ms":"yesterday"}', '{"op":"c","after":{"chargebackId":1.5}}', '{"op":"c","after":{"chargebackId":9223372036854775808}}',
        '{"op":"c","after":5}',
    ],
)
def test_anything_else_is_unreadable(spark, message):
    [row] = read(spark, message)
    assert row.unreadable == (message or "")
    assert (row.op, row.source, row.before, row.after) == (None, None, None, None)
