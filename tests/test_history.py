"""History jobs on hand-made change sequences and round trips."""

import datetime as dt
import random

from feeds import FeedBuilder, img, write_dataset
from pyspark.sql import functions as F

from ledgerline.plans.common import valid_changes
from ledgerline.plans.history import key_lineage
from ledgerline.plans.steps import typed_schema
from ledgerline.sources.catalog import Catalog


def test_key_lineage_follows_chains_and_stops_at_visited_keys(spark, tmp_path):
    f = FeedBuilder()
    f.add("c", None, img(1, "a"), pos=5)
    f.add("u", img(1, "a"), img(2, "a"), pos=10)
    f.add("u", img(2, "a"), img(3, "a"), pos=20)
    # A cycle: 5 -> 6 -> 5.
    f.add("u", img(5, "a"), img(6, "a"), pos=30)
    f.add("u", img(6, "a"), img(5, "a"), pos=40)
    # Moved back and later moved elsewhere: the walk stops at the visited key.
    f.add("u", img(10, "a"), img(11, "a"), pos=60)
    f.add("u", img(11, "a"), img(10, "a"), pos=70)
    f.add("u", img(10, "a"), img(12, "a"), pos=80)
    # A change that is not a key move does not count.
    f.add("u", img(3, "a"), img(3, "b"), pos=90)
    data = write_dataset(spark, str(tmp_path / "d"), f)
    got = {(r.dbId, r.first_key): (r.final_key, r.hops) for r in key_lineage(spark, data, table="chargeback").collect()}
    assert got == {(2, 1): (3, 2), (2, 5): (6, 1), (2, 10): (11, 1)}


def test_risk_model_learns_a_planted_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from ledgerline.plans.risk import feature_frame, risk_pipeline

    # Made-up payments: large amounts at night receive chargebacks.
    rows = []
    for i in range(600):
        amount = 100 + (i * 37) % 5000
        hour = (i * 7) % 24
        label = 1.0 if amount > 3000 and hour < 6 else 0.0
        rows.append((i, 2, dt.datetime(2026, 1, 1 + i % 28, hour, 0, 0), f"{amount}.00", 1, 2, 0, "pkr", label))
    df = spark.createDataFrame(
        rows,
        "transactionID long, dbId int, createdDate timestamp_ntz, amount string, status int, transactionType int, "
        "isDirectPay int, currency string, label double",
    ).withColumn("amount", F.col("amount").cast("decimal(11,2)")).withColumn("feeAmount", F.lit(None).cast("decimal(11,2)"))
    data = feature_frame(df).join(df.select("transactionID", "label"), "transactionID")
    model = risk_pipeline().fit(data)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data))
    assert auc > 0.8


def test_risk_model_scores_every_replicated_payment(spark, sf_small):
    from ledgerline.plans.risk import chargeback_risk_model, held_out_auc
    from ledgerline.plans.steps import upsert_merge

    scored = chargeback_risk_model(spark, sf_small)
    probs = [r.chargeback_probability for r in scored.collect()]
    assert len(probs) == upsert_merge(spark, sf_small).count()
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert set(r.split for r in scored.select("split").distinct().collect()) <= {"train", "held_out"}
    if scored.where("split = 'held_out'").select("had_chargeback").distinct().count() == 2:
        assert 0.0 <= held_out_auc(scored) <= 1.0


def test_broken_replay_counts_as_a_delivery(spark, tmp_path):
    f = FeedBuilder().add("c", None, img(1, "a"))
    # The same change again, without its operation and image, then another key.
    f.add(None, None, None, pos=f.pos).add("c", None, img(2, "a"))
    cat = Catalog(spark, write_dataset(spark, str(tmp_path / "data"), f))
    found = valid_changes(cat, "chargeback", where=F.col("after.chargebackId") == 1).collect()
    assert [(r.after.chargebackId, r.deliveries) for r in found] == [(1, 2)]
