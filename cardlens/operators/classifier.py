"""Learning the Fraudulent tag from transaction fields.

A logistic regression (Spark MLlib, trained with distributed gradient
aggregation) over features built with built-in expressions: amount, time
of day and week, status, provider, country, basket and notes shape, and
which writer stored the row. Tags themselves are not features, so the
model can score transactions that carry no tags yet. Rows are split into
training and held-out sets by a hash of ``txn_id``, which is stable across
recomputation, unlike a random split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.status import normalized_status
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.search import FRAUD_TAG, has_tag
from cardlens.sources.session import cut_lineage

CATEGORICAL = ["status_n", "provider_n", "country_n"]
NUMERIC = ["log_amount", "amount_missing", "hour_sin", "hour_cos", "weekend", "n_items",
           "items_gap", "has_notes", "log_notes_len", "app_row", "location_blank"]


def fraud_features(tx: DataFrame) -> DataFrame:
    """One row per transaction: ``txn_id``, ``label`` and raw feature columns."""
    rows = unique_transactions(tx)
    hour = F.hour("txn_time") + F.minute("txn_time") / F.lit(60.0)
    angle = hour * F.lit(2 * math.pi / 24)
    items_sum = F.aggregate(F.coalesce(F.map_values("items"), F.array().cast("array<double>")),
                            F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    provider = F.upper(F.trim("cc_provider"))
    return rows.select(
        "txn_id",
        F.when(F.col("tags").isNotNull() & has_tag(FRAUD_TAG), 1.0).otherwise(0.0).alias("label"),
        F.coalesce(normalized_status(), F.lit("NONE")).alias("status_n"),
        F.when(provider.rlike("^[0-9]+$"), F.lit("CARD")).otherwise(F.coalesce(provider, F.lit("NONE")))
        .alias("provider_n"),
        F.coalesce(F.col("country"), F.lit("NONE")).alias("country_n"),
        F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.dayofweek("txn_time").isin(1, 7).cast("double").alias("weekend"),
        F.coalesce(F.size("items"), F.lit(0)).cast("double").alias("n_items"),
        F.when(F.col("items").isNotNull() & F.col("amount").isNotNull(),
               F.abs(F.col("amount") - items_sum)).otherwise(0.0).alias("items_gap"),
        F.col("notes").isNotNull().cast("double").alias("has_notes"),
        F.log1p(F.coalesce(F.length("notes"), F.lit(0))).alias("log_notes_len"),
        F.col("user_id").isNotNull().cast("double").alias("app_row"),
        F.coalesce(F.col("location") == F.lit(""), F.lit(True)).cast("double").alias("location_blank"),
        F.when(F.pmod(F.xxhash64("txn_id"), F.lit(10)) < F.lit(2), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"),
    )


@dataclass
class FraudModel:
    model: object
    test_auc: float
    train_rows: int
    test_rows: int


def _pipeline(max_iter: int, reg: float):
    """Index all categories in one pass, one-hot encode, and fit a logistic
    regression (which standardises features internally)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_i" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL],
                            outputCols=[c + "_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [c + "_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, tol=1e-5)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_fraud_model(features: DataFrame, max_iter: int = 50, reg: float = 0.001) -> FraudModel:
    """Fit on the training split with class-balancing weights; report held-out AUC."""
    from pyspark import StorageLevel
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train = features.where(F.col("split") == "train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()[0]
    n, pos = int(stats["n"]), float(stats["pos"] or 0.0)
    if pos == 0 or pos == n:
        raise ValueError("the training split needs both fraudulent and other transactions")
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * (n - pos))
    weighted = train.withColumn("weight", F.when(F.col("label") > 0, w_pos).otherwise(w_neg))
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline(max_iter, reg).fit(weighted)
    finally:
        weighted.unpersist()
    test = features.where(F.col("split") == "test").withColumn("weight", F.lit(1.0))
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    return FraudModel(model, float(auc), n, int(test.count()))


def score_transactions(model: FraudModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``txn_id``, ``split``, ``fraudulent`` (the tag), ``fraud_score`` and ``predicted``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.model.transform(features.withColumn("weight", F.lit(1.0)))
    p = vector_to_array("probability")[1]
    return scored.select("txn_id", "split", (F.col("label") > 0).alias("fraudulent"),
                         p.alias("fraud_score"), (p >= F.lit(threshold)).alias("predicted"))


def fraud_tag_classifier(tx: DataFrame) -> tuple[DataFrame, FraudModel]:
    """Train on stored transactions and score every transaction."""
    features = cut_lineage(fraud_features(tx))
    model = train_fraud_model(features)
    return score_transactions(model, features), model
