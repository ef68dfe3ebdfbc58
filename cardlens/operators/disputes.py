"""What disputes tell about stored transactions: which one each is about, and where card data may have leaked.

Disputes are far fewer than transactions. Each job therefore narrows the transactions to the cards or keys
that the disputes name before it groups them, and joins tables that have one row per key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.money import cents
from cardlens.functions.periods import moment_lit, parse_moment
from cardlens.functions.status import status_equals
from cardlens.operators.dedup import unique_transactions

DAY_US = 24 * 3_600_000_000


def is_fraud(reason: str | Column = "reason") -> Column:
    """Whether a dispute's reason is fraud, whatever its case and the spaces around it; false for none."""
    return F.coalesce(status_equals("fraud", reason), F.lit(False))


def reconcile(chargebacks: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per case: the transaction that it is about, if exactly one can be meant.

    A case names a transaction by its id. Where it has none, or one that is not stored, the transactions of
    the card with the same amount on the day of purchase are its candidates. ``outcome`` is matched,
    ambiguous or unmatched. ``disputed_before`` marks the later cases of a transaction.
    """
    tx = tx.select("txn_id", "cc_no", "merchant", "txn_time", "amount")
    named = chargebacks.where("txn_id IS NOT NULL").select("txn_id").distinct()
    by_id = unique_transactions(tx.join(named, "txn_id", "left_semi")).select(
        "txn_id", F.struct("txn_id", "merchant", "txn_time", "amount").alias("named"))
    cases = chargebacks.join(by_id, "txn_id", "left")

    key = {"card": F.col("cc_no"), "sum": cents("amount")}
    open_ = cases.where("named IS NULL").select("case_id", F.col("purchase_day").alias("day"), *(c.alias(k) for k, c in key.items()))
    keyed = tx.withColumns({"day": F.to_date("txn_time"), **key})
    keyed = unique_transactions(keyed.join(open_.select("card", "sum", "day").distinct(), ["card", "sum", "day"], "left_semi"))
    alike = keyed.groupBy("card", "sum", "day").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("txn_id", "merchant", "txn_time", "amount")).alias("only"))
    found = open_.join(alike, ["card", "sum", "day"]).select("case_id", "candidates", "only")

    joined = cases.select("case_id", "received_time", "named").join(found, "case_id", "left")
    match = F.coalesce("named", F.when(F.col("candidates") == 1, F.col("only")))
    outcome = (F.when(match.isNotNull(), "matched").when(F.col("candidates") > 1, "ambiguous").otherwise("unmatched"))
    rows = joined.select("case_id", "received_time", outcome.alias("outcome"), match.alias("match"))
    # Cases without a transaction are each on their own, not one large group.
    same = Window.partitionBy("match.txn_id", F.when(F.col("match").isNull(), F.col("case_id"))).orderBy("received_time", "case_id")
    return rows.select("case_id", "outcome", F.col("match.txn_id").alias("matched_txn_id"), "match.merchant", "match.txn_time",
                       F.col("match.amount").alias("txn_amount"), (F.row_number().over(same) > 1).alias("disputed_before"))


def first_frauds(tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """cc_no and first_fraud: when each compromised card was first misused."""
    frauds = chargebacks.where(is_fraud() & F.col("txn_id").isNotNull()).select("txn_id").distinct()
    return tx.join(frauds, "txn_id", "left_semi").groupBy("cc_no").agg(F.min("txn_time").alias("first_fraud"))


def compromise_points(tx: DataFrame, chargebacks: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: cards, exposed, share and lift.

    ``exposed`` counts the compromised cards that were used there in the ``days`` before their own first
    fraud. ``lift`` is their share of the merchant's cards, over the share of compromised cards among all; it is null
    when there are none.
    """
    first = first_frauds(tx, chargebacks)
    ago = F.unix_micros("first_fraud") - F.unix_micros("txn_time")
    exposed = F.coalesce((ago > 0) & (ago <= days * DAY_US), F.lit(False))
    # Visits are reduced to one row per merchant and card on the map side, so a busy merchant is no large group.
    cards = (tx.where("merchant IS NOT NULL").select("merchant", "cc_no", "txn_time").join(first, "cc_no", "left")
             .groupBy("merchant", "cc_no").agg(F.max(exposed).alias("exposed")))
    by_merchant = cards.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"), F.count_if("exposed").alias("exposed"))
    compromised, everyone = first.count(), tx.select("cc_no").distinct().count()
    share = F.col("exposed") / F.col("cards")
    usual = F.lit(compromised / everyone if compromised else None).cast("double")
    return by_merchant.select("merchant", "cards", "exposed", share.alias("share"), (share / usual).alias("lift"))


def cards_to_reissue(tx: DataFrame, chargebacks: DataFrame, as_of, days: int = 30, least_exposed: int = 5,
                     least_lift: float = 2.0) -> DataFrame:
    """Cards used at a suspect merchant in the ``days`` before ``as_of`` and not misused so far.

    A merchant is suspect with ``least_exposed`` exposed cards and ``least_lift``, see ``compromise_points``. Only what
    had happened and been reported before ``as_of`` counts.
    """
    now = parse_moment(as_of)
    tx = tx.where(F.col("txn_time") < moment_lit(now)).select("txn_id", "cc_no", "merchant", "txn_time")
    known = chargebacks.where(F.col("received_time") < moment_lit(now))
    suspect = compromise_points(tx, known, days).where((F.col("exposed") >= least_exposed) & (F.col("lift") >= least_lift))
    recent = tx.where(F.col("txn_time") >= moment_lit(now - timedelta(days=days)))
    visits = recent.join(suspect.select("merchant", "lift"), "merchant").groupBy("cc_no").agg(
        F.array_sort(F.collect_set("merchant")).alias("merchants"), F.max("txn_time").alias("last_visit"), F.max("lift").alias("max_lift"))
    return visits.join(first_frauds(tx, known), "cc_no", "left_anti")
