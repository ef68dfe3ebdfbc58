"""Sketch estimates stay within 5% of exact counts; the fraud model beats chance on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlens.operators import classifier, facets, sketches
from cardlens.operators.rollups import period_key
from cardlens.sources.tables import card_txns


def test_approx_distinct_counts_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        tx = card_txns(spark, folder)
        exact = facets.distinct_counts(tx).collect()[0]
        est = sketches.approx_distinct_counts(tx).collect()[0]
        assert abs(est.cards - exact.cards) <= 0.05 * exact.cards
        assert abs(est.merchants - exact.merchants) <= 0.05 * exact.merchants


def test_cards_per_merchant_day_within_five_percent(spark, sf001):
    tx = card_txns(spark, sf001)
    exact = (tx.where(F.col("merchant").isNotNull())
             .groupBy("merchant", period_key("day").alias("day"))
             .agg(F.count_distinct("cc_no").alias("exact")))
    est = sketches.approx_cards_per_merchant_day(tx)
    joined = exact.join(est, ["merchant", "day"], "full")
    assert joined.where(F.col("cards").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.abs(F.col("cards") - F.col("exact")) > F.col("exact") * 0.05).count() == 0
    assert joined.where(F.round("cards") != F.col("exact")).where(F.col("exact") <= 5).count() == 0


def test_merged_daily_sketches_match_distinct_cards_per_merchant(spark, sf001):
    tx = card_txns(spark, sf001)
    exact = (tx.where(F.col("merchant").isNotNull()).groupBy("merchant")
             .agg(F.count_distinct("cc_no").alias("exact"),
                  F.count_distinct(period_key("day")).alias("exact_days")))
    joined = exact.join(sketches.approx_cards_per_merchant(tx), "merchant", "full")
    assert joined.where(F.col("cards").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.col("days") != F.col("exact_days")).count() == 0
    assert joined.where(F.abs(F.col("cards") - F.col("exact")) > F.col("exact") * 0.05).count() == 0


def test_fraud_model_held_out(spark, sf001):
    scored, model = classifier.fraud_tag_classifier(card_txns(spark, sf001))
    assert model.test_auc > 0.8
    assert scored.count() == scored.select("txn_id").distinct().count()
    test = scored.where(F.col("split") == "test")
    caught = test.where(F.col("fraudulent") & F.col("predicted")).count()
    assert caught >= 0.5 * test.where(F.col("fraudulent")).count()
