"""Replication from a start time, and fields that appear in later files."""

from feeds import BASE_MS, FEED_SCHEMA, FeedBuilder, img, write_dataset
from pyspark.sql import functions as F

from ledgerline.sources.catalog import Catalog
from ledgerline.streaming.replicate import replication_for

START = BASE_MS + 1_000_000


def rows(rep):
    return sorted((r.chargebackId, r.dbId, r.status) for r in rep.table().collect())


def test_start_follows_what_lands(spark, tmp_path):
    f = FeedBuilder()
    f.add("c", None, img(1, "early"), pos=10)
    # Committed after the start.
    f.add("c", None, img(2, "late"), pos=2000)
    f.add("c", None, img(3, "other"), pos=3000, db="db_one")
    # In the log before position 2000, but committed after the start: the start moves here.
    f.add("u", img(1, "early"), img(1, "moved"), pos=500, commit_ms=START)
    # Landed before that and committed early, but after position 500.
    f.add("c", None, img(4, "between"), pos=600, commit_ms=BASE_MS)
    early, late, other, moved, between = f.records
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "data"), f))

    def job():
        return replication_for(cat, "chargeback", str(tmp_path / "job"), start_ms=START)

    expected = [
        ([early, between], []),
        ([late], [(2, 2, "late")]),
        ([other], [(2, 2, "late"), (3, 1, "other")]),
        ([moved], [(1, 2, "moved"), (2, 2, "late"), (3, 1, "other"), (4, 2, "between")]),
    ]
    for number, (records, want) in enumerate(expected):
        rep = job()
        rep.keep_start()
        rep.process(spark.createDataFrame(records, FEED_SCHEMA), number)
        assert rows(rep) == want


def test_restart_keeps_the_first_start_time(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a"), pos=2000)
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "data"), f))
    for start in (START, START + 5_000_000):
        rep = replication_for(cat, "chargeback", str(tmp_path / "job"), start_ms=start)
        rep.keep_start()
        assert rep.start_ms == START


def test_field_that_only_a_later_file_has_is_read(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a")).add("c", None, img(2, "b"))
    data = write_dataset(spark, str(tmp_path / "data"), f)
    feed = f.frame(spark)
    noted = feed.withColumn("after", F.col("after").withField("note", F.lit("new")))
    folder = str(tmp_path / "feed")
    feed.where("feed_offset = 1").write.parquet(folder)
    noted.where("feed_offset = 2").write.mode("append").parquet(folder)
    rep = replication_for(Catalog(spark, data), "chargeback", str(tmp_path / "job"), extra=[("note", "string")])
    rep.start(folder).awaitTermination()
    assert sorted((r.chargebackId, r.note) for r in rep.table().collect()) == [(1, None), (2, "new")]
