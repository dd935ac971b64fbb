"""Streaming replication: restarts, re-run batches and batch boundaries."""

import os

from feeds import FEED_SCHEMA, FeedBuilder, img, write_dataset
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.merge import APPLY, RETAIN
from ledgerline.plans.replication import replicated_table
from ledgerline.sources.catalog import Catalog
from ledgerline.streaming.replicate import replication_for


def table_rows(df):
    return sorted((r.chargebackId, r.dbId, r.status) for r in df.collect())


def land(spark, records, folder, name):
    spark.createDataFrame(records, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = [p for p in os.listdir(f"{folder}/tmp-{name}") if p.startswith("part-")][0]
    os.makedirs(f"{folder}/landing", exist_ok=True)
    os.link(f"{folder}/tmp-{name}/{part}", f"{folder}/landing/{name}.parquet")


def test_restart_carries_on_and_rewritten_batch_has_no_effect(spark, tmp_path):
    f = FeedBuilder()
    f.add("c", None, img(1, "a")).add("c", None, img(2, "a")).add("u", img(1, "a"), img(1, "b"))
    f.add("d", img(2, "a"), None).add("c", None, img(3, "a")).add("u", img(3, "a"), img(4, "a"))
    data = write_dataset(spark, str(tmp_path / "data"), f)
    cat = Catalog(spark, data)
    root = str(tmp_path / "job")
    feed_dir = str(tmp_path / "feed")
    land(spark, f.records[:3], feed_dir, "a")

    def run():
        rep = replication_for(cat, "chargeback", root, deletes=APPLY)
        rep.start(f"{feed_dir}/landing", max_files_per_trigger=1).awaitTermination()
        return rep

    run()
    # Crash after writing the last batch but before it was recorded.
    commits = f"{root}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    # More changes land while the job is down.
    land(spark, f.records[3:], feed_dir, "b")
    rep = run()
    want = table_rows(replicated_table(cat, "chargeback", deletes=APPLY))
    assert table_rows(rep.table()) == want == [(1, 2, "b"), (4, 2, "a")]
    counts = rep.sync_counts().groupBy("kind").sum("images").collect()
    assert sum(r[1] for r in counts) == 8


def test_quarantine_lists_bad_records_of_each_batch(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a")).add(None, None, img(1, "b")).add("c", None, img(None, "c"))
    data = write_dataset(spark, str(tmp_path / "data"), f)
    cat = Catalog(spark, data)
    rep = replication_for(cat, "chargeback", str(tmp_path / "job"))
    rep.start(cat.path("chargeback_changes")).awaitTermination()
    assert sorted(r.reason for r in rep.quarantine().collect()) == ["bad_op", "null_key"]
    assert table_rows(rep.table()) == [(1, 2, "a")]


OPS = st.lists(
    st.tuples(
        st.sampled_from(["c", "u", "d", "r"]),
        st.integers(1, 4),
        st.integers(1, 4),
        st.sampled_from(["a", "b", None]),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=OPS, cuts=st.lists(st.integers(1, 13), max_size=3), replay=st.booleans())
def test_any_batching_gives_the_one_shot_result(spark, tmp_path_factory, ops, cuts, replay):
    """Changes in log order, landing shuffled, cut into batches: same table as one batch job."""
    f = FeedBuilder()
    for op, k1, k2, status, delay in ops:
        before = img(k1, "x") if op in ("u", "d") else None
        after = img(k2 if op == "u" else k1, status) if op != "d" else None
        f.add(op, before, after, land_delay_ms=delay * 1000 * 3600)
    if replay:
        f.replay(0, delay_ms=10 * 3600 * 1000)
    tmp = tmp_path_factory.mktemp("prop")
    data = write_dataset(spark, str(tmp / "data"), f)
    cat = Catalog(spark, data)
    recs = sorted(f.records, key=lambda r: r[2])
    bounds = sorted({c for c in cuts if c < len(recs)})
    for deletes in (RETAIN, APPLY):
        rep = replication_for(cat, "chargeback", str(tmp / f"job-{deletes}"), deletes=deletes)
        start = 0
        for batch_id, end in enumerate([*bounds, len(recs)]):
            rep.process(spark.createDataFrame(recs[start:end], FEED_SCHEMA), batch_id)
            start = end
        assert table_rows(rep.table()) == table_rows(replicated_table(cat, "chargeback", deletes=deletes))


def test_one_failing_table_does_not_stop_the_others(spark, tmp_path):
    from ledgerline.streaming.jobs import run_concurrently

    f = FeedBuilder().add("c", None, img(1, "a")).add("u", img(1, "a"), img(1, "b"))
    data = write_dataset(spark, str(tmp_path / "data"), f)
    cat = Catalog(spark, data)
    good = replication_for(cat, "chargeback", str(tmp_path / "good"))
    bad = replication_for(cat, "chargeback", str(tmp_path / "bad"))

    def refuse(old, new):
        # Stands in for a target that rejects the batch.
        raise RuntimeError("target rejected the batch")

    bad.derived["refused"] = refuse
    path = cat.path("chargeback_changes")
    failed = run_concurrently({"bad": bad, "good": good}, {"bad": path, "good": path})
    assert set(failed) == {"bad"}
    assert table_rows(good.table()) == [(1, 2, "b")]
    # The failed batch had written which changes it holds; readers see none of it.
    assert os.listdir(tmp_path / "bad" / "applied")
    assert table_rows(bad.table()) == [] and bad.sync_counts().count() == 0


def test_accepted_fields_are_reported(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a"))
    data = write_dataset(spark, str(tmp_path / "data"), f)
    cat = Catalog(spark, data)
    rep = replication_for(cat, "chargeback", str(tmp_path / "job"), extra=[("note", "string")])
    rep.start(cat.path("chargeback_changes")).awaitTermination()
    assert [tuple(r) for r in rep.schema_changes().collect()] == [("chargeback", "note", "string", "added")]
    assert rep.table().columns[-1] == "note"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=OPS, cuts=st.lists(st.integers(1, 13), max_size=3))
def test_merchant_totals_do_not_depend_on_batching(spark, tmp_path_factory, ops, cuts):
    """Totals kept from the stream equal totals of the table with deletes applied."""
    import datetime as dt
    import decimal

    from ledgerline.streaming.jobs import current_totals, merchant_totals_job

    def pay(key, status):
        # Made-up payments: merchant and amount derived from key and status.
        return (key, status, f"{key}{len(status or '')}.50", None, 700 + key % 2)

    image = "struct<transactionID:bigint,status:string,amount:string,createdDate:string,merchantID:bigint>"
    schema = FEED_SCHEMA.replace(
        "struct<chargebackId:bigint,status:string,amount:string,createdDate:string>", image
    )
    f = FeedBuilder()
    for op, k1, k2, status, delay in ops:
        before = pay(k1, "x") if op in ("u", "d") else None
        after = pay(k2 if op == "u" else k1, status) if op != "d" else None
        f.add(op, before, after, land_delay_ms=delay * 3_600_000, table="transaction")
    tmp = tmp_path_factory.mktemp("totals")
    folder = str(tmp / "data")
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(f.records, schema).write.parquet(f"{folder}/payment_changes.parquet")
    spark.createDataFrame(
        [(1, "old", decimal.Decimal("5.00"), dt.datetime(2025, 1, 1), 701, 2)],
        "transactionID bigint, status string, amount decimal(11,2), createdDate timestamp_ntz, merchantID bigint, dbId int",
    ).write.parquet(f"{folder}/wh_transaction.parquet")
    from feeds import SOURCES

    spark.createDataFrame(
        SOURCES,
        "dbId int, db_name string, server_id bigint, server_time_zone string, binlog_prefix string, active boolean, onboarded_at timestamp",
    ).write.parquet(f"{folder}/source_databases.parquet")
    spark.createDataFrame(
        [
            ("transaction", 1, "transactionID", "BIGINT", True, False),
            ("transaction", 2, "status", "STRING", False, False),
            ("transaction", 3, "amount", "DECIMAL(11,2)", False, False),
            ("transaction", 4, "createdDate", "TIMESTAMP(0)", False, True),
            ("transaction", 5, "merchantID", "BIGINT", False, False),
        ],
        "table_name string, ordinal int, column_name string, declared_type string, is_key boolean, is_instant boolean",
    ).write.parquet(f"{folder}/column_specs.parquet")
    cat = Catalog(spark, folder)
    rep = merchant_totals_job(cat, str(tmp / "job"))
    recs = sorted(f.records, key=lambda r: r[2])
    start = 0
    for batch_id, end in enumerate([*sorted({c for c in cuts if c < len(recs)}), len(recs)]):
        rep.process(spark.createDataFrame(recs[start:end], schema), batch_id)
        start = end
    got = sorted(tuple(r) for r in current_totals(rep).collect())
    table = replicated_table(cat, "transaction", deletes=APPLY).where("merchantID IS NOT NULL")
    want = sorted(
        (r.merchantID, r.n, (r.s or decimal.Decimal(0)).quantize(decimal.Decimal("0.01")))
        for r in table.groupBy("merchantID").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")).collect()
    )
    assert got == want


def test_batch_writes_only_the_keys_it_changes(spark, tmp_path):
    f = FeedBuilder()
    for k in range(1, 41):
        f.add("c", None, img(k, "a"))
    f.add("u", img(3, "a"), img(3, "b"))
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "data"), f))
    rep = replication_for(cat, "chargeback", str(tmp_path / "job"))
    rep.process(spark.createDataFrame(f.records[:40], FEED_SCHEMA), 0)
    rep.process(spark.createDataFrame(f.records[40:], FEED_SCHEMA), 1)
    assert spark.read.parquet(str(tmp_path / "job" / "changes" / "batch_id=1")).count() == 1
    assert rep.table().count() == 40


def test_column_joins_a_running_replica(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a")).add("c", None, img(2, "b"))
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "data"), f))
    folder = str(tmp_path / "feed")
    f.frame(spark).where("feed_offset = 1").write.parquet(folder)
    replication_for(cat, "chargeback", str(tmp_path / "job")).start(folder).awaitTermination()
    noted = f.frame(spark).where("feed_offset = 2").withColumn("after", F.col("after").withField("note", F.lit("new")).withField("code", F.lit(7)))
    noted.write.mode("append").parquet(folder)
    for extra in ([("note", "string")], [("note", "string"), ("code", "int")]):
        rep = replication_for(cat, "chargeback", str(tmp_path / "job"), extra=extra)
        rep.start(folder).awaitTermination()
        assert sorted((r.chargebackId, r.note) for r in rep.table().collect()) == [(1, None), (2, "new")]
    assert sorted(r.field_name for r in rep.schema_changes().collect()) == ["code", "note"]
