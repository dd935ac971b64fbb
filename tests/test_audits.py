"""Net changes, lost changes, shared keys and look-back over hot keys, on hand-made rows."""

import random

from feeds import BASE_MS, FeedBuilder, img, write_dataset
from pyspark.sql import functions as F

from ledgerline.operators.ordered import last_before
from ledgerline.plans.audits import diverging_keys, lost_changes, net_changes
from ledgerline.plans.replication import replicated_table
from ledgerline.sources.catalog import Catalog

EARLY, LATE = BASE_MS + 1_000_000, BASE_MS + 2_000_000


def data(spark, tmp_path, feed, warehouse=()):
    return Catalog(spark, write_dataset(spark, str(tmp_path / "data"), feed, warehouse))


def test_net_changes_leave_out_what_cancels_out(spark, tmp_path):
    f = FeedBuilder()
    for key in range(1, 7):
        f.add("c", None, img(key, "a"), pos=key)
    f.add("u", img(1, "a"), img(1, "b"), pos=1001)  # updated
    f.add("u", img(2, "a"), img(2, "x"), pos=1002).add("u", img(2, "x"), img(2, "a"), pos=1003)  # and back
    f.add("d", img(3, "a"), None, pos=1004)  # deleted
    f.add("u", img(4, "a"), img(40, "a"), pos=1005)  # moved to another key
    f.add("c", None, img(7, "a"), pos=1006).add("d", img(7, "a"), None, pos=1007)  # came and went
    f.add("c", None, img(8, None), pos=1008)
    f.add("u", img(5, "a"), img(5, "too late"), pos=2001)
    f.replay(6, delay_ms=10_000_000)
    warehouse = [(9, "kept", None, None, 2), (6, "old", None, None, 2)]
    got = net_changes(data(spark, tmp_path, f, warehouse), "chargeback", EARLY, LATE).collect()
    assert sorted((r.chargebackId, r.change, r.status) for r in got) == [
        (1, "update", "b"), (3, "delete", None), (4, "delete", None), (8, "insert", None), (40, "insert", "a"),
    ]


def test_lost_changes_show_where_a_row_was_not_as_left(spark, tmp_path):
    f = FeedBuilder()
    places = {}

    def add(op, before=None, after=None, lost=None):
        f.add(op, before, after)
        if lost:
            places[f.pos] = lost

    add("c", None, img(1, "a"))
    add("u", img(1, "a"), img(1, None))
    add("u", img(1, None), img(1, "c"))
    add("c", None, img(2, "a"))
    add("u", img(2, "b", "2.00"), img(2, "c"), lost=(2, "update", ["status", "amount"]))
    add("c", None, img(3, "a"))
    add("c", None, img(3, "b"), lost=(3, "delete", []))
    add("d", img(3, "b"), None)
    add("d", img(3, "z"), None, lost=(3, "insert", []))
    add("c", None, img(4, "a"))
    add("u", img(4, "a"), img(5, "a"))  # moved to another key, which leaves none under the old one
    add("r", None, img(4, "n"), lost=(4, "insert", []))
    add("r", None, img(5, "a"))  # a snapshot that agrees
    f.replay(3)
    got = lost_changes(data(spark, tmp_path, f), "chargeback").collect()
    assert {r.log_pos: (r.pk, r.lost, r.differing_columns) for r in got} == places


def test_diverging_keys_list_the_columns_that_differ(spark, tmp_path):
    f = FeedBuilder()
    rows = {1: ("a", "a"), 2: ("a", "A"), 3: (None, None), 4: (None, "a"), 5: ("a",)}
    for key, statuses in rows.items():
        for db, status in zip(("db_two", "db_one"), statuses):
            f.add("c", None, img(key, status, "1.00" if key != 2 or db == "db_one" else "1.50"), db=db)
    cat = data(spark, tmp_path, f)
    got = diverging_keys(replicated_table(cat, "chargeback"), cat.spec("chargeback")).collect()
    assert sorted((r.pk, r.db_ids, r.differing_columns) for r in got) == [(2, [1, 2], ["status", "amount"]), (4, [1, 2], ["status"])]


def test_last_before_over_the_slices_of_a_hot_key(spark):
    rng = random.Random(5)
    rows = [(1 if i % 3 else i, i, rng.choice([None, rng.randrange(50)])) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, o int, v int").repartition(3)
    got = {(r.k, r.o): (r.no, r.before) for r in last_before(df, ["k"], ["o"], {"before": F.col("v")}, number="no").collect()}
    want, seen = {}, {}
    for k, o, v in rows:
        count, last = seen.get(k, (0, None))
        want[(k, o)] = (count + 1, last)
        seen[k] = (count + 1, last if v is None else v)
    assert got == want


def test_recovered_changes_take_their_own_place_in_the_log(spark, tmp_path):
    from ledgerline.streaming.replicate import replication_for

    f = FeedBuilder()
    large = "12345678901.00"
    f.add("c", None, img(1, "large", large)).add("c", None, img(2, "large", large)).add("u", img(2, "large", "1.00"), img(2, "later"))
    f.add("c", None, img(3, "far too large", "1" + large)).add(None, None, img(4, "no op"))
    cat = data(spark, tmp_path, f)
    root = str(tmp_path / "job")
    narrow = replication_for(cat, "chargeback", root)
    narrow.process(f.frame(spark), 0)
    assert narrow.quarantine().count() == 4
    wide = replication_for(cat, "chargeback", root, spec=cat.spec("chargeback").with_types({"amount": "DECIMAL(13,2)"}))
    for _ in range(2):
        wide.reapply_quarantine()
        assert sorted((r.chargebackId, r.status, str(r.amount)) for r in wide.table().collect()) == [(1, "large", large), (2, "later", "1.00")]
        assert sorted(r.reason for r in wide.quarantine().collect()) == ["bad_decimal", "bad_op"]


def test_batch_figures_count_a_change_once(spark, tmp_path):
    from ledgerline.streaming.replicate import replication_for

    f = FeedBuilder().add("c", None, img(1, "a")).add("u", img(1, "a"), img(1, "b")).add("c", None, img(9, "x"), table="other")
    f.add("d", img(1, "b"), None).replay(0)
    rep = replication_for(data(spark, tmp_path, f), "chargeback", str(tmp_path / "job"))
    rep.timed = True
    for number, records in enumerate((f.records[:3], f.records[3:], f.records[4:], f.records[3:])):
        rep.process(spark.createDataFrame(records, f.frame(spark).schema), number)
    rep.process(f.frame(spark), 1)  # run again after a crash: nothing changes
    got = sorted(rep.batch_latency().collect(), key=lambda r: r.batch_id)
    assert [(r.records_in, r.images_applied) for r in got] == [(3, 3), (2, 1), (1, 0), (2, 0)]
    assert all(a.version_at < b.version_at for a, b in zip(got, got[1:])) and all(r.commit_ms >= 0 for r in got)
    assert got[2].min_delay_ms is None and got[0].min_delay_ms <= got[0].max_delay_ms
