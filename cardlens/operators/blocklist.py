"""Cards, BINs and merchants that are blocked for a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.disputes import is_fraud

#: What an entry of each kind is compared with, as SQL.
BLOCKED = {"card": "cc_no", "bin": "left(cc_no, 6)", "merchant": "merchant"}


def with_blocks(tx: DataFrame, blocklist: DataFrame, name: str = "blocked") -> DataFrame:
    """Adds the kinds of entries (card, bin, merchant) that block each transaction at its time.

    The periods of a value are gathered first, so a transaction never becomes several rows, however many
    entries overlap. A period without an end goes on.
    """
    hits = []
    for kind, value in BLOCKED.items():
        periods = (blocklist.where(F.col("kind") == kind).groupBy(F.col("value").alias(f"_{kind}"))
                   .agg(F.collect_set(F.struct("blocked_from", "blocked_to")).alias(f"_{kind}_periods")))
        tx = tx.join(periods, F.expr(value) == F.col(f"_{kind}"), "left").drop(f"_{kind}")
        during = F.exists(f"_{kind}_periods", lambda p: (p["blocked_from"] <= F.col("txn_time"))
                          & (p["blocked_to"].isNull() | (F.col("txn_time") < p["blocked_to"])))
        hits.append(F.when(during, F.lit(kind)))
    return tx.withColumn(name, F.array_compact(F.array(*hits))).drop(*(f"_{kind}_periods" for kind in BLOCKED))


def merged_periods(blocklist: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The blocklist with a card blocked from each report of fraud on, and one row per unbroken period.

    Columns: kind, value, blocked_from, blocked_to, and the numbers of ``entries`` and ``disputes`` merged. Entries that
    end before they begin are left out.
    """
    entries = blocklist.where("blocked_to IS NULL OR blocked_to > blocked_from").select(
        "kind", "value", "blocked_from", "blocked_to", F.lit(1).alias("entry"))
    reports = chargebacks.where(is_fraud()).select(
        F.lit("card").alias("kind"), F.col("cc_no").alias("value"), F.col("received_time").alias("blocked_from"),
        F.lit(None).cast("timestamp").alias("blocked_to"), F.lit(0).alias("entry"))
    # Entries with the same begin are one first, so a card with many reports at once stays one row.
    begins = entries.unionByName(reports).groupBy("kind", "value", "blocked_from").agg(
        F.max(F.struct(F.col("blocked_to").isNull().alias("open"), "blocked_to")).alias("end"),
        F.sum("entry").alias("entries"), F.sum(1 - F.col("entry")).alias("disputes"))
    in_time = Window.partitionBy("kind", "value").orderBy("blocked_from")
    before = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(~before["open"] & (before["blocked_to"] < F.col("blocked_from")), F.lit(True))
    numbered = begins.withColumn("apart", apart.cast("int")).withColumn("period", F.sum("apart").over(in_time))
    return numbered.groupBy("kind", "value", "period").agg(
        F.min("blocked_from").alias("blocked_from"), F.max("end")["blocked_to"].alias("blocked_to"),
        F.sum("entries").alias("entries"), F.sum("disputes").alias("disputes")).drop("period")
