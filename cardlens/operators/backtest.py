"""Trying screening rules on past transactions whose disputes are known."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.money import exact_sum
from cardlens.functions.status import is_approved
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.disputes import is_fraud

MINUTE_US = 60_000_000


def with_recent(tx: DataFrame, minutes: int = 60) -> DataFrame:
    """Adds ``recent``: how many transactions of the card are earlier by at most ``minutes``.

    Time is cut into slices of that length, and each slice also gets the times of the one before. So a card with a large
    share of all rows is sorted slice by slice, not as a whole.
    """
    gap = minutes * MINUTE_US
    rows = tx.withColumn("_at", F.unix_micros("txn_time")).withColumn("_slice", F.floor(F.col("_at") / F.lit(gap)))
    earlier = rows.select("cc_no", "_at", (F.col("_slice") + 1).alias("_slice"), F.lit(True).alias("_carried"))
    before = Window.partitionBy("cc_no", "_slice").orderBy("_at").rangeBetween(-gap, -1)
    counted = rows.unionByName(earlier, allowMissingColumns=True).withColumn("recent", F.count(F.lit(1)).over(before))
    return counted.where("_carried IS NULL").drop("_at", "_slice", "_carried")


def rule_backtest(tx: DataFrame, chargebacks: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """What each rule, and ``any`` of them, would have caught and wrongly declined among approved transactions.

    A rule is a condition on the columns of ``tx`` and on ``recent``; where it is null it does not hit. One row per rule:
    hits, fraud_hits, fraud_alone (frauds that no other rule hits; null for ``any``), fraud_amount and good_amount
    (amounts of hit frauds and of other hits), precision and recall.
    """
    if not rules or "any" in rules:
        raise ValueError("give at least one rule, and none named any")
    frauds = chargebacks.where(is_fraud() & F.col("txn_id").isNotNull()).select("txn_id", F.lit(True).alias("_fraud")).distinct()
    tested = with_recent(unique_transactions(tx)).where(is_approved()).join(frauds, "txn_id", "left")
    names = {name: f"_hit{i}" for i, name in enumerate(rules)}
    hits = tested.select("amount", F.coalesce("_fraud", F.lit(False)).alias("fraud"),
                         *(F.coalesce(rule, F.lit(False)).alias(names[name]) for name, rule in rules.items()))
    number = reduce(lambda a, b: a + b, (F.col(c).cast("int") for c in names.values()))
    fraud = F.col("fraud")

    def row(name: str, hit: Column, alone: Column) -> Column:
        caught = F.count_if(hit & fraud)
        return F.struct(
            F.lit(name).alias("rule"), F.count_if(hit).alias("hits"), caught.alias("fraud_hits"), alone.alias("fraud_alone"),
            F.coalesce(exact_sum(F.when(hit & fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
            F.coalesce(exact_sum(F.when(hit & ~fraud, F.col("amount"))), F.lit(0.0)).alias("good_amount"),
            F.try_divide(caught, F.count_if(hit)).alias("precision"), F.try_divide(caught, F.count_if(fraud)).alias("recall"))

    rows = [row(name, F.col(c), F.count_if(F.col(c) & fraud & (number == 1))) for name, c in names.items()]
    rows.append(row("any", reduce(or_, map(F.col, names.values())), F.lit(None).cast("long")))
    return hits.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
