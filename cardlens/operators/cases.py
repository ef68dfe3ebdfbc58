"""One case per card and day for the fraud team, gathered from all alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.money import cents
from cardlens.operators.blocklist import with_blocks
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.velocity import card_country_jumps, card_velocity_alerts


def fraud_cases(tx: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Cards with alerts by UTC day, the most suspicious first.

    A transaction is flagged for ``velocity`` (its minute raised an alert of the card), ``jump`` (the card was in another
    country shortly before) or ``blocked`` (card, BIN or merchant). ``place`` ranks a day's cases by the
    number of different signals, then by the flagged amount.

    Alerts and blocks are looked up in one pass. Copies are dropped from the flagged transactions, not from the whole table before.
    """
    columns = ["txn_id", "cc_no", "txn_time", "amount"]
    alerts = card_velocity_alerts(tx).select("cc_no", "minute", F.lit(True).alias("fast"))
    rows = tx.select(*columns, "merchant", F.date_trunc("minute", "txn_time").alias("minute"))
    checked = with_blocks(rows.join(alerts, ["cc_no", "minute"], "left"), blocklist)
    signals = F.array_compact(F.array(F.when(F.col("fast"), "velocity"), F.when(F.size("blocked") > 0, "blocked")))
    found = checked.select(*columns, F.explode(signals).alias("signal"))
    flagged = found.unionByName(card_country_jumps(tx).select(*columns, F.lit("jump").alias("signal")))
    once = unique_transactions(flagged).groupBy(*columns).agg(F.collect_set("signal").alias("signals"))
    cases = once.groupBy(F.to_date("txn_time").alias("day"), "cc_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("signals")))).alias("signals"), F.count("*").alias("flagged"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"))
    worst_first = Window.partitionBy("day").orderBy(F.size("signals").desc(), F.desc("cents"), "cc_no")
    return cases.select("day", "cc_no", "signals", "flagged", (F.col("cents") / 100.0).alias("flagged_amount"),
                        F.row_number().over(worst_first).alias("place"))
