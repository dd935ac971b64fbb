"""Physical plans of the core jobs: one shuffle on the key, pruned scans, no Python."""

from ledgerline.plans import analytics
from ledgerline.plans.replication import latest_images, replicated_table
from ledgerline.sources.catalog import Catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_last_image_per_key_is_one_shuffle_of_one_row_per_task(spark, sf_small):
    plan = plan_of(latest_images(Catalog(spark, sf_small)))
    key_exchanges = [l for l in plan.split("\n") if "Exchange hashpartitioning(transactionID" in l]
    assert len(key_exchanges) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The table filter reaches the Parquet reader.
    assert "EqualTo(source.table,transaction)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_upsert_shuffles_feed_and_table_once_on_the_key(spark, sf_small):
    plan = plan_of(replicated_table(Catalog(spark, sf_small), "transaction"))
    assert len([l for l in plan.split("\n") if "Exchange hashpartitioning(transactionID" in l]) == 1
    assert "BroadcastExchange" in plan  # the source registry, after its size check


def scanned_fields(df) -> str:
    return " ".join(l for l in plan_of(df).split("\n") if "ReadSchema" in l)


def test_reports_read_only_the_fields_they_use(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    assert "Response:" not in scanned_fields(analytics.api_error_rates(spark, sf_small))
    assert "paymentToken" not in scanned_fields(analytics.currency_totals(spark, sf_small))
