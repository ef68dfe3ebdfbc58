"""Monitoring signals: decline spikes by merchant and bad-message rates.

Both aggregate first (with map-side steps) and only then window or rank,
so their windows run over short series: one row per merchant and hour, or
one row per minute, however large or skewed the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlens.functions.status import is_declined
from cardlens.operators.approvals import rate
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.ingest import check_message

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def merchant_decline_spikes(tx: DataFrame, baseline_hours: int = 7 * 24, margin: float = 20.0,
                            min_txns: int = 5, min_baseline_txns: int = 20) -> DataFrame:
    """Per merchant and clock hour: transactions, declines, the decline rate, the
    merchant's decline rate over the preceding ``baseline_hours`` (the hour
    itself excluded) and ``spike``: the hour has at least ``min_txns``, the
    baseline at least ``min_baseline_txns``, and the rate exceeds the
    baseline by ``margin`` percentage points or more."""
    rows = unique_transactions(tx.where(F.col("merchant").isNotNull())
                               .select("txn_id", "merchant", "txn_time", is_declined().alias("declined")))
    hour = F.floor(F.unix_micros("txn_time") / F.lit(HOUR_US)).cast("long")
    hourly = (rows.groupBy("merchant", hour.alias("h"))
              .agg(F.count(F.lit(1)).alias("txns"), F.count_if("declined").alias("declines")))
    before = Window.partitionBy("merchant").orderBy("h").rangeBetween(-baseline_hours, -1)
    with_base = hourly.select(
        "merchant", "h", "txns", "declines",
        F.coalesce(F.sum("txns").over(before), F.lit(0)).alias("base_txns"),
        F.coalesce(F.sum("declines").over(before), F.lit(0)).alias("base_declines"))
    decline_rate = rate("declines", "txns")
    baseline_rate = F.when(F.col("base_txns") > 0, rate("base_declines", "base_txns"))
    spike = ((F.col("txns") >= F.lit(min_txns)) & (F.col("base_txns") >= F.lit(min_baseline_txns))
             & (decline_rate >= baseline_rate + F.lit(margin)))
    return with_base.select(
        "merchant", F.timestamp_micros(F.col("h") * F.lit(HOUR_US)).alias("hour"),
        F.col("txns").cast("long").alias("txns"), F.col("declines").cast("long").alias("declines"),
        decline_rate.alias("decline_rate"), baseline_rate.alias("baseline_rate"),
        F.coalesce(spike, F.lit(False)).alias("spike"))


def quarantine_rate_by_minute(messages: DataFrame) -> DataFrame:
    """Per minute of arrival: messages, bad messages and the bad share in percent."""
    reason, _ = check_message("value")
    minute = F.floor(F.unix_micros("arrival_time") / F.lit(MINUTE_US)).cast("long")
    counts = (messages.select(minute.alias("m"), reason.isNotNull().alias("bad"))
              .groupBy("m").agg(F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("bad")))
    return counts.select(F.timestamp_micros(F.col("m") * F.lit(MINUTE_US)).alias("time"),
                         F.col("messages").cast("long").alias("messages"), F.col("bad").cast("long").alias("bad"),
                         rate("bad", "messages").alias("bad_rate"))
