"""Card velocity: how much a card spent in the trailing hour and day.

A burst of purchases on one card is a classic fraud signal. Rows are first
aggregated to one row per card and minute (with a map-side step, so a
fleet card's many rows collapse before the shuffle). A card's series then
holds at most one row per minute of the span whatever the data volume, and
trailing sums are range windows over minute numbers within that series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from cardlens.functions.money import sum_cents
from cardlens.operators.dedup import unique_transactions

MINUTE_US = 60_000_000


def _per_minute(tx: DataFrame) -> DataFrame:
    """Count and cents of each card and minute number ``m`` that hold a transaction."""
    rows = unique_transactions(tx.select("txn_id", "cc_no", "txn_time", "amount"))
    minute = F.floor(F.unix_micros("txn_time") / F.lit(MINUTE_US)).cast("long")
    return (rows.groupBy("cc_no", minute.alias("m"))
            .agg(F.count(F.lit(1)).alias("txn_min"), sum_cents("amount").alias("cents_min")))


def card_velocity(tx: DataFrame) -> DataFrame:
    """Per card and minute holding a transaction: that minute's count and spend,
    and the count and exact spend over the trailing 60 minutes and 24 hours
    (the current minute included)."""
    per_minute = _per_minute(tx)
    by_card = Window.partitionBy("cc_no").orderBy("m")
    hour = by_card.rangeBetween(-59, 0)
    day = by_card.rangeBetween(-(24 * 60 - 1), 0)
    return per_minute.select(
        "cc_no",
        F.timestamp_micros(F.col("m") * F.lit(MINUTE_US)).alias("time"),
        F.col("txn_min").cast("long").alias("txn_min"),
        (F.col("cents_min") / F.lit(100.0)).alias("amount_min"),
        F.sum("txn_min").over(hour).cast("long").alias("txn_60m"),
        (F.sum("cents_min").over(hour) / F.lit(100.0)).alias("amount_60m"),
        F.sum("txn_min").over(day).cast("long").alias("txn_24h"),
        (F.sum("cents_min").over(day) / F.lit(100.0)).alias("amount_24h"),
    )


def card_velocity_alerts(tx: DataFrame, most_count: int = 3, most_amount: float = 1000.0,
                         times_usual: int = 50) -> DataFrame:
    """Card minutes after which the trailing hour is unusual, with the alerts they raise.

    ``count_over_limit`` and ``amount_over_limit`` compare the 60 minutes that end with this one with
    the fixed limits. ``count_over_usual`` and ``amount_over_usual`` compare them with ``times_usual`` times the
    average hour of the week before; they need two transactions in the hour and one in the week.
    """
    by_card = Window.partitionBy("cc_no").orderBy("m")
    hour, week = by_card.rangeBetween(-59, 0), by_card.rangeBetween(-59 - 7 * 24 * 60, -60)

    def total(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")

    sums = _per_minute(tx).select(
        "cc_no", F.timestamp_micros(F.col("m") * F.lit(MINUTE_US)).alias("minute"),
        total("txn_min", hour).alias("hour_count"), total("cents_min", hour).alias("hour_cents"),
        total("txn_min", week).alias("week_count"), total("cents_min", week).alias("week_cents"))
    known = (F.col("hour_count") >= 2) & (F.col("week_count") > 0)
    alerts = {
        "count_over_limit": F.col("hour_count") > most_count,
        "amount_over_limit": F.col("hour_cents") > round(most_amount * 100),
        "count_over_usual": known & (F.col("hour_count") * 168 > F.col("week_count") * times_usual),
        "amount_over_usual": known & (F.col("hour_cents") * 168 > F.col("week_cents") * times_usual),
    }
    return sums.withColumns(alerts).where(" OR ".join(alerts)).select(
        "cc_no", "minute", "hour_count", (F.col("hour_cents") / 100.0).alias("hour_amount"),
        "week_count", (F.col("week_cents") / 100.0).alias("week_amount"), *alerts)


def card_country_jumps(tx: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Transactions whose card was in another country at most ``gap_minutes`` before, with its transaction there.

    Only a card's direct predecessor counts, by time and then id; transactions without a country are
    left out. Time is cut into slices as long as the gap, and each slice hands its last transaction
    to the next one. So a card with a large share of all rows is sorted slice by slice, not as a whole.
    """
    gap = gap_minutes * MINUTE_US
    rows = unique_transactions(tx.where(F.col("country") != "").select(
        "txn_id", "cc_no", "txn_time", "country", "merchant", "amount"))
    rows = rows.withColumn("slice", F.floor(F.unix_micros("txn_time") / F.lit(gap)))
    place = F.struct("txn_time", "txn_id", "country")
    carried = (rows.groupBy("cc_no", "slice").agg(F.max(place).alias("last"))
               .select("cc_no", (F.col("slice") + 1).alias("slice"), "last.*", F.lit(True).alias("carried")))
    before = F.lag(place).over(Window.partitionBy("cc_no", "slice").orderBy("txn_time", "txn_id"))
    found = rows.unionByName(carried, allowMissingColumns=True).withColumn("before", before)
    near = F.unix_micros("txn_time") - F.unix_micros("before.txn_time") <= gap
    return found.where(F.col("carried").isNull() & (F.col("country") != F.col("before.country")) & near).select(
        "txn_id", "cc_no", "txn_time", "country", "merchant", "amount", F.col("before.txn_id").alias("previous_txn_id"),
        F.col("before.txn_time").alias("previous_time"), F.col("before.country").alias("previous_country"))
