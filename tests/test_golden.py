"""Replication semantics on hand-made change sequences.

"Retain" is the default policy: every image overwrites, deletes included.
"Apply" lets deletes and key moves take effect.
"""

import datetime as dt
import decimal

import pytest
from feeds import FeedBuilder, img, write_dataset

from ledgerline.operators.merge import APPLY, RETAIN
from ledgerline.plans.replication import replicated_table
from ledgerline.sources.catalog import Catalog


def run(spark, tmp_path, feed, deletes=RETAIN, warehouse=()):
    folder = write_dataset(spark, str(tmp_path / "data"), feed, warehouse)
    df = replicated_table(Catalog(spark, folder), "chargeback", deletes=deletes)
    return sorted((r.chargebackId, r.dbId, r.status) for r in df.collect())


CASES = {
    "update": (lambda f: f.add("c", None, img(1, "a")).add("u", img(1, "a"), img(1, "b")), [(1, "b")], [(1, "b")]),
    "null overwrites": (
        lambda f: f.add("c", None, img(1, "a")).add("u", img(1, "a"), img(1, None)),
        [(1, None)],
        [(1, None)],
    ),
    "delete": (lambda f: f.add("c", None, img(1, "a")).add("d", img(1, "a"), None), [(1, "a")], []),
    "delete of an unseen key": (lambda f: f.add("d", img(1, "a"), None), [(1, "a")], []),
    "update of an unseen key": (lambda f: f.add("u", img(1, "a"), img(1, "b")), [(1, "b")], [(1, "b")]),
    "insert after delete": (
        lambda f: f.add("c", None, img(1, "a")).add("d", img(1, "a"), None).add("c", None, img(1, "b")),
        [(1, "b")],
        [(1, "b")],
    ),
    "key change": (
        lambda f: f.add("c", None, img(1, "a")).add("u", img(1, "a"), img(2, "a")),
        [(1, "a"), (2, "a")],
        [(2, "a")],
    ),
    "snapshot read counts as insert": (lambda f: f.add("r", None, img(1, "a")), [(1, "a")], [(1, "a")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_golden_case(spark, tmp_path, name):
    build, retain, apply = CASES[name]
    assert run(spark, tmp_path / "retain", build(FeedBuilder()), RETAIN) == [(k, 2, s) for k, s in retain]
    assert run(spark, tmp_path / "apply", build(FeedBuilder()), APPLY) == [(k, 2, s) for k, s in apply]


def test_same_key_in_two_sources_is_two_rows(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a"), db="db_one").add("c", None, img(1, "b"), db="db_two")
    assert run(spark, tmp_path, f) == [(1, 1, "a"), (1, 2, "b")]


def test_unregistered_source_and_other_tables_are_ignored(spark, tmp_path):
    f = (
        FeedBuilder()
        .add("c", None, img(1, "a"))
        .add("u", img(1, "a"), img(1, "x"), db="db_unknown")
        .add("u", img(1, "a"), img(1, "y"), table="_chargeback_gho")
    )
    assert run(spark, tmp_path, f) == [(1, 2, "a")]


def test_empty_feed_leaves_the_target_untouched(spark, tmp_path):
    wh = [(5, "kept", decimal.Decimal("2.00"), dt.datetime(2025, 1, 1), 2)]
    assert run(spark, tmp_path, FeedBuilder(), warehouse=wh) == [(5, 2, "kept")]


def test_untouched_rows_stay_and_touched_rows_are_overwritten(spark, tmp_path):
    wh = [
        (5, "kept", decimal.Decimal("2.00"), dt.datetime(2025, 1, 1), 2),
        (6, "old", decimal.Decimal("3.00"), dt.datetime(2025, 1, 1), 2),
    ]
    f = FeedBuilder().add("u", img(6, "old"), img(6, "new"))
    assert run(spark, tmp_path, f, warehouse=wh) == [(5, 2, "kept"), (6, 2, "new")]


def test_replayed_old_insert_does_not_undo_a_delete(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a")).add("d", img(1, "a"), None).replay(0, delay_ms=3_600_000)
    assert run(spark, tmp_path, f, APPLY) == []
    f = FeedBuilder().add("c", None, img(1, "a")).copy_last().add("u", img(1, "a"), img(1, "b")).replay(0)
    assert run(spark, tmp_path / "retain", f) == [(1, 2, "b")]


def test_log_order_not_landing_order_decides(spark, tmp_path):
    f = FeedBuilder().add("u", img(1, "a"), img(1, "late"), pos=500, land_delay_ms=0)
    f.add("u", img(1, "x"), img(1, "early"), pos=400, land_delay_ms=86_400_000)
    assert run(spark, tmp_path, f) == [(1, 2, "late")]


def test_log_file_rollover_compares_file_numbers(spark, tmp_path):
    f = FeedBuilder()
    f.add("c", None, img(1, "old"), file="mysql-bin.999999", pos=900)
    f.add("u", img(1, "old"), img(1, "new"), file="mysql-bin.1000000", pos=4)
    assert run(spark, tmp_path, f) == [(1, 2, "new")]


def test_multi_row_statement_orders_by_row(spark, tmp_path):
    f = FeedBuilder()
    f.add("u", img(1, "a"), img(1, "first"), pos=300, row=0)
    f.add("u", img(1, "first"), img(1, "second"), pos=300, row=1)
    assert run(spark, tmp_path, f) == [(1, 2, "second")]


def test_bad_records_change_nothing(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a"))
    f.add(None, img(1, "a"), img(1, "bad op"))
    f.add("c", None, None)
    f.add("u", img(1, "a"), img(None, "null key"))
    f.add("u", img(1, "a"), img(1, "too big", amount="1000000000.00"))
    f.add("u", img(1, "a"), img(1, "three decimals", amount="1.005"))
    assert run(spark, tmp_path, f) == [(1, 2, "a")]


def test_decimal_limit_is_kept(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a", amount="999999999.99"))
    folder = write_dataset(spark, str(tmp_path / "d"), f)
    row = replicated_table(Catalog(spark, folder), "chargeback").collect()[0]
    assert row.amount == decimal.Decimal("999999999.99")


def test_instants_become_karachi_wall_clock_and_wall_clock_passes(spark, tmp_path):
    f = FeedBuilder()
    f.add("c", None, img(1, created="2024-01-01T20:00:00Z"))
    f.add("c", None, img(2, created="2009-07-01T00:00:00Z"))
    f.add("c", None, img(3, created="2024-01-01T20:00:00.750Z"))
    f.add("c", None, img(4, created="2024-05-05T10:11:12"))
    f.add("c", None, img(5, created="0000-00-00T00:00:00"))
    folder = write_dataset(spark, str(tmp_path / "d"), f)
    got = {r.chargebackId: r.createdDate for r in replicated_table(Catalog(spark, folder), "chargeback").collect()}
    assert got == {
        1: dt.datetime(2024, 1, 2, 1, 0, 0),
        2: dt.datetime(2009, 7, 1, 6, 0, 0),
        3: dt.datetime(2024, 1, 2, 1, 0, 0),
        4: dt.datetime(2024, 5, 5, 10, 11, 12),
        5: None,
    }


def test_upsert_keeps_untouched_rows_and_takes_last_images(spark, tmp_path):
    wh = [
        (5, "kept", decimal.Decimal("2.00"), dt.datetime(2025, 1, 1), 2),
        (6, "old", decimal.Decimal("3.00"), dt.datetime(2025, 1, 1), 2),
        (7, "gone", decimal.Decimal("4.00"), dt.datetime(2025, 1, 1), 2),
    ]
    f = FeedBuilder().add("u", img(6, "old"), img(6, "new")).add("d", img(7, "gone"), None).add("c", None, img(8, "a"))
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "d"), f, wh))
    applied = replicated_table(cat, "chargeback", deletes=APPLY)
    assert sorted((r.chargebackId, r.status) for r in applied.collect()) == [(5, "kept"), (6, "new"), (8, "a")]
    retained = replicated_table(cat, "chargeback")
    assert sorted((r.chargebackId, r.status) for r in retained.collect()) == [(5, "kept"), (6, "new"), (7, "gone"), (8, "a")]
