"""Chargeback risk scoring of payments.

Labels come from the replicated tables: a payment is positive when a
chargeback of the same source database references it.  A logistic regression
(Spark ML, trained on the executors) learns from payments created before a
cut-off day and scores every payment; the held-out later payments measure how
well the score ranks them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_code
from ledgerline.plans.common import catalog
from ledgerline.plans.replication import replicated_table

NUMERIC = ["log_amount", "fee_ratio", "status_f", "type_f", "direct_f", "hour_f"]
CATEGORICAL = ["currency_n"]


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicated payments with model features and the chargeback label."""
    cat = catalog(spark, data_dir)
    t = replicated_table(cat, "transaction")
    cb = replicated_table(cat, "chargeback").where(F.col("transactionId").isNotNull()).select(
        F.col("transactionId").alias("transactionID"), "dbId"
    ).distinct().withColumn("_cb", F.lit(1.0))
    return feature_frame(t).join(cb, on=["transactionID", "dbId"], how="left").withColumn(
        "label", F.coalesce("_cb", F.lit(0.0))
    ).drop("_cb")


def feature_frame(t: DataFrame) -> DataFrame:
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    return t.select(
        "transactionID",
        "dbId",
        "createdDate",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.when(amount > 0, F.coalesce(F.col("feeAmount").cast("double"), F.lit(0.0)) / amount)
        .otherwise(0.0)
        .alias("fee_ratio"),
        F.coalesce(F.col("status").cast("double"), F.lit(-1.0)).alias("status_f"),
        F.coalesce(F.col("transactionType").cast("double"), F.lit(-1.0)).alias("type_f"),
        F.coalesce(F.col("isDirectPay").cast("double"), F.lit(-1.0)).alias("direct_f"),
        F.coalesce(F.hour("createdDate").cast("double"), F.lit(-1.0)).alias("hour_f"),
        F.coalesce(normalize_code(F.col("currency")), F.lit("NONE")).alias("currency_n"),
    )


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [c + "_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def chargeback_risk_model(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Score every replicated payment with its chargeback probability.

    Trains on payments created before ``cutoff`` (default: the 80th
    percentile of creation times) and marks each scored row as ``train`` or
    ``held_out``.
    """
    data = labelled_payments(spark, data_dir).persist()
    if cutoff is None:
        q = data.where(F.col("createdDate").isNotNull()).select(
            F.percentile_approx(F.unix_micros(F.to_timestamp("createdDate")), 0.8, 10_000)
        ).first()[0]
        cutoff_col = F.timestamp_micros(F.lit(q)).cast("timestamp_ntz") if q is not None else F.lit(None)
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp_ntz")
    split = F.when(F.col("createdDate") < cutoff_col, "train").otherwise("held_out")
    data = data.withColumn("split", split)
    train = data.where(F.col("split") == "train")
    if train.where(F.col("label") == 1.0).limit(1).count() == 0 or train.where(F.col("label") == 0.0).limit(1).count() == 0:
        # One class alone cannot be learnt from, so all rows are used and marked as such.
        data = data.withColumn("split", F.lit("train"))
        train = data
    model = risk_pipeline().fit(train)
    scored = model.transform(data)
    return scored.select(
        "transactionID",
        "dbId",
        vector_to_array("probability")[1].alias("chargeback_probability"),
        F.col("label").cast("int").alias("had_chargeback"),
        "split",
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out payments."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="chargeback_probability", labelCol="had_chargeback")
    held = scored.where(F.col("split") == "held_out").withColumn("had_chargeback", F.col("had_chargeback").cast("double"))
    return ev.evaluate(held)
