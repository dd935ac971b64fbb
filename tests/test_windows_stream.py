"""The windowed change-count stream emits each window once, after the watermark passes it."""

import os

from feeds import BASE_MS, FEED_SCHEMA, FeedBuilder, img, write_dataset

from ledgerline.streaming.windows import start_change_rate_stream

HOUR = 3_600_000
DAY = 24 * HOUR


def land(spark, records, folder, name):
    spark.createDataFrame(records, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = [p for p in os.listdir(f"{folder}/tmp-{name}") if p.startswith("part-")][0]
    os.makedirs(f"{folder}/landing", exist_ok=True)
    os.link(f"{folder}/tmp-{name}/{part}", f"{folder}/landing/{name}.parquet")


def test_windows_are_emitted_when_complete_and_late_changes_dropped(spark, tmp_path):
    f = FeedBuilder()
    # Two changes in the first window, one repeated delivery of the first.
    f.add("c", None, img(1, "a"), commit_ms=BASE_MS + 60_000)
    f.add("c", None, img(2, "a"), commit_ms=BASE_MS + 120_000)
    f.replay(0)
    first = list(f.records)
    # Four days later: the watermark moves past the first window.
    f.add("c", None, img(3, "a"), commit_ms=BASE_MS + 4 * DAY)
    second = f.records[len(first):]
    # A change committed before the watermark lands afterwards: dropped.
    f.add("c", None, img(4, "a"), commit_ms=BASE_MS + 5 * 60_000)
    f.add("c", None, img(5, "a"), commit_ms=BASE_MS + 8 * DAY)
    third = f.records[len(first) + len(second):]
    data = write_dataset(spark, str(tmp_path / "data"), f)
    feeds = str(tmp_path / "feeds")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        q = start_change_rate_stream(
            spark, data, out, ckpt, feed_paths={"chargeback": f"{feeds}/landing"}, max_files_per_trigger=1
        )
        q.awaitTermination()

    # The other feeds are empty folders of the same data set.
    land(spark, first, feeds, "a")
    run()
    land(spark, second, feeds, "b")
    run()
    land(spark, third, feeds, "c")
    run()
    rows = sorted((r.table_name, r.dbId, r.changes) for r in spark.read.parquet(out).collect())
    # Window 1 holds changes 1 and 2 (the replay counted once); change 4 came too late.
    # The window of change 3 closes once change 5 has moved the watermark past it.
    assert rows == [("chargeback", 2, 1), ("chargeback", 2, 2)]
