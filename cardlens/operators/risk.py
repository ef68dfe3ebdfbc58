"""A model of the risk that a transaction will be disputed as fraud.

Each transaction is described by what was known when it happened: its amount, time and place, how it was decided,
whether its card had been reported for fraud by then, and whether the card had been used where card data has
probably leaked. Nothing later than a transaction enters its score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import finite
from cardlens.functions.periods import moment_lit
from cardlens.functions.status import is_approved
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.disputes import compromise_points, is_fraud
from cardlens.sources.session import cut_lineage

FEATURES = ["log_amount", "log_amount_2", "no_amount", "night", "abroad", "no_country", "declined", "reported", "exposed", "exposed_lift"]
#: Halves of the cards. Merchants are judged by one half to describe the other, so no label describes itself.
HALVES = 2


def _half(card: str = "cc_no"):
    return F.pmod(F.xxhash64(card), F.lit(HALVES)).cast("int")


def leak_visits(tx: DataFrame, chargebacks: DataFrame, least_exposed: int = 3, least_lift: float = 1.5) -> DataFrame:
    """cc_no, first_visit and lift: the first use of each card at a merchant where data of other cards has probably leaked."""
    visits = None
    for half in range(HALVES):
        others = tx.where(_half() != half).select("txn_id", "cc_no", "merchant", "txn_time")
        suspect = compromise_points(others, chargebacks).where((F.col("exposed") >= least_exposed) & (F.col("lift") >= least_lift))
        mine = (tx.where(_half() == half).join(suspect.select("merchant", "lift"), "merchant").groupBy("cc_no")
                .agg(F.min("txn_time").alias("first_visit"), F.max("lift").alias("leak_lift")))
        visits = mine if visits is None else visits.unionByName(mine)
    return visits


def risk_features(tx: DataFrame, known_tx: DataFrame, known: DataFrame) -> DataFrame:
    """txn_id, txn_time and the features of each transaction in ``tx``.

    ``known_tx`` and ``known`` are the transactions and disputes that merchants and cards are judged by. A report counts
    for transactions after it only.
    """
    rows = unique_transactions(tx.select("txn_id", "cc_no", "txn_time", "amount", "country", "status"))
    reported = known.where(is_fraud()).groupBy("cc_no").agg(F.min("received_time").alias("reported_at"))
    rows = rows.join(reported, "cc_no", "left").join(leak_visits(known_tx, known), "cc_no", "left")
    amount = F.log1p(F.greatest(F.coalesce(finite("amount"), F.lit(0.0)), F.lit(0.0)))
    exposed = F.coalesce(F.col("first_visit") < F.col("txn_time"), F.lit(False))
    features = {
        "log_amount": amount, "log_amount_2": amount * amount, "no_amount": finite("amount").isNull(),
        "night": F.hour("txn_time") < 7, "abroad": F.coalesce(F.col("country") != "US", F.lit(False)), "no_country": F.col("country").isNull(),
        "declined": ~is_approved(), "reported": F.coalesce(F.col("reported_at") < F.col("txn_time"), F.lit(False)), "exposed": exposed,
        "exposed_lift": F.when(exposed, F.log(F.col("leak_lift"))).otherwise(0.0),
    }
    return rows.select("txn_id", "txn_time", *(features[name].cast("double").alias(name) for name in FEATURES))


def labelled(features: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for transactions that a dispute calls fraud, else 0."""
    frauds = chargebacks.where(is_fraud() & F.col("txn_id").isNotNull()).select("txn_id").distinct().withColumn("label", F.lit(1.0))
    return features.join(frauds, "txn_id", "left").fillna(0.0, ["label"])


def train_risk_model(rows: DataFrame, max_iter: int = 40):
    """A logistic regression on labelled features, each standardised; None if there are only frauds or none.

    Frauds are rare, so the risk stays a small number for most transactions; its order is what counts.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    if rows.select("label").distinct().count() < 2:
        return None
    regression = LogisticRegression(maxIter=max_iter, regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows.select("label", *FEATURES))


def risks(features: DataFrame, model) -> DataFrame:
    """txn_id and risk from 0 to 1; without a model, every risk is 0."""
    from pyspark.ml.functions import vector_to_array

    if model is None:
        return features.select("txn_id", F.lit(0.0).alias("risk"))
    return model.transform(features).select("txn_id", vector_to_array("probability")[1].alias("risk"))


def area_under_roc(scored: DataFrame, chargebacks: DataFrame) -> float:
    """How often a fraud gets a higher risk than another transaction; frauds are those that ``chargebacks`` names."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled(scored, chargebacks))


def learn_and_score(tx: DataFrame, chargebacks: DataFrame, as_of, model_path: str) -> DataFrame:
    """Learns from what was known at ``as_of``, saves the model, and scores the transactions from then on."""
    now = moment_lit(as_of)
    past, known = tx.where(F.col("txn_time") < now), chargebacks.where(F.col("received_time") < now)
    features = cut_lineage(risk_features(tx, past, known))
    model = train_risk_model(labelled(features.where(F.col("txn_time") < now), known))
    if model is not None:
        model.save(model_path)
    return risks(features.where(F.col("txn_time") >= now), model)
