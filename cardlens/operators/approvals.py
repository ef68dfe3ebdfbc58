"""Approval metrics: per-minute counts, hour-to-date totals and ratios.

Minute counts are an aggregate over de-duplicated transactions keyed by
the UTC minute start; partial aggregation keeps a busy minute to one
partial row per map task. Hour-to-date totals are a running sum over a
window partitioned by the clock hour, which holds at most 60 rows whatever
the data size. Idle minutes come from a ``spark.range`` of minute numbers,
so zero-filling is distributed as well.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlens.functions.periods import clock_bucket, moment_lit, parse_moment, period_start, time_bounds
from cardlens.functions.status import is_approved
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.search import FRAUD_TAG, has_tag

MINUTE_US = 60_000_000
EPOCH = datetime(1970, 1, 1)

MINUTE_COLUMNS = ["time", "ttl_txn_min", "approved_txn_min", "approved_rate_min"]
METRIC_COLUMNS = ["time", "year", "month", "day", "hour", "minute", "ttl_txn_min", "approved_txn_min",
                  "approved_rate_min", "ttl_txn_hr", "approved_txn_hr", "approved_rate_hr"]


def rate(approved: str | Column, total: str | Column) -> Column:
    """approved / total * 100 (divide first), 0.0 when the total is 0."""
    a = F.col(approved) if isinstance(approved, str) else approved
    n = F.col(total) if isinstance(total, str) else total
    return F.when(n > F.lit(0), a.cast("double") / n.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def _micros(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(microseconds=1)


def approved_flags(tx: DataFrame, approved: Column | None = None) -> DataFrame:
    """``txn_id``, ``txn_time`` and a boolean ``approved``, each transaction once."""
    flag = is_approved("status") if approved is None else approved
    return unique_transactions(tx.select("txn_id", "txn_time", flag.alias("approved")))


def minute_counts(flags: DataFrame) -> DataFrame:
    """Per-minute ``time``, ``ttl_txn_min``, ``approved_txn_min`` (minutes with data)."""
    return (flags.groupBy(clock_bucket("1 minute").alias("time"))
            .agg(F.count(F.lit(1)).alias("ttl_txn_min"),
                 F.count_if(F.col("approved")).alias("approved_txn_min")))


def with_minute_rate(counts: DataFrame) -> DataFrame:
    return counts.select("time", "ttl_txn_min", "approved_txn_min",
                         rate("approved_txn_min", "ttl_txn_min").alias("approved_rate_min"))


def approval_by_minute(tx: DataFrame) -> DataFrame:
    """Total, approved and rate for each UTC minute holding a transaction."""
    return with_minute_rate(minute_counts(approved_flags(tx)))


def minute_grid(spark: SparkSession, start, end) -> DataFrame:
    """One row per minute start in [start, end), as ``time``; built on the executors."""
    s, e = parse_moment(start), parse_moment(end)
    first = -(-_micros(s) // MINUTE_US)
    last = -(-_micros(e) // MINUTE_US)
    return spark.range(first, last).select(F.timestamp_micros(F.col("id") * F.lit(MINUTE_US)).alias("time"))


def fill_minutes(counts: DataFrame, grid: DataFrame) -> DataFrame:
    """Counts on every minute of the grid; idle minutes get zeros.

    The grid's zero rows are unioned with the counts and summed per minute:
    one aggregation with a map-side step, and no join whose strategy would
    depend on size estimates. ``counts`` must lie within the grid.
    """
    zeros = grid.select("time", F.lit(0).cast("long").alias("ttl_txn_min"),
                        F.lit(0).cast("long").alias("approved_txn_min"))
    both = counts.select("time", F.col("ttl_txn_min").cast("long").alias("ttl_txn_min"),
                         F.col("approved_txn_min").cast("long").alias("approved_txn_min")).unionByName(zeros)
    return both.groupBy("time").agg(F.sum("ttl_txn_min").alias("ttl_txn_min"),
                                    F.sum("approved_txn_min").alias("approved_txn_min"))


def approval_by_minute_filled(tx: DataFrame, start, end) -> DataFrame:
    """Per-minute counts for every minute start in [start, end), zero rows for idle ones."""
    # A minute belongs to the range if it starts in it, and then counts whole.
    s, e = (m if (m := parse_moment(t)).replace(second=0, microsecond=0) == m
            else m.replace(second=0, microsecond=0) + timedelta(minutes=1) for t in (start, end))
    narrowed = tx.where(time_bounds(tx, s, e, end_inclusive=False))
    counts = minute_counts(approved_flags(narrowed))
    grid = minute_grid(tx.sparkSession, s, e)
    return with_minute_rate(fill_minutes(counts, grid)).orderBy("time")


def hour_to_date(minutes: DataFrame) -> DataFrame:
    """Add calendar parts and running totals from the start of each clock hour.

    Totals restart at every full hour and not at gaps; the last row of an
    hour holds that hour's counts.
    """
    hour = clock_bucket("1 hour", "time")
    w = (Window.partitionBy(hour).orderBy("time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = F.col("time")
    running = minutes.select(
        "time", "ttl_txn_min", "approved_txn_min",
        F.sum("ttl_txn_min").over(w).alias("ttl_txn_hr"),
        F.sum("approved_txn_min").over(w).alias("approved_txn_hr"))
    return running.select(
        "time", F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"), F.minute(t).alias("minute"),
        F.col("ttl_txn_min").cast("long").alias("ttl_txn_min"),
        F.col("approved_txn_min").cast("long").alias("approved_txn_min"),
        rate("approved_txn_min", "ttl_txn_min").alias("approved_rate_min"),
        F.col("ttl_txn_hr").cast("long").alias("ttl_txn_hr"),
        F.col("approved_txn_hr").cast("long").alias("approved_txn_hr"),
        rate("approved_txn_hr", "ttl_txn_hr").alias("approved_rate_hr"))


def approval_hour_to_date(tx: DataFrame) -> DataFrame:
    """Hour-to-date metrics for each minute holding a transaction."""
    return hour_to_date(minute_counts(approved_flags(tx)))


def approval_metrics(tx: DataFrame) -> DataFrame:
    """The minute metrics table: every minute from the first to the last minute
    holding a transaction, idle minutes included, with hour-to-date totals.

    The two bounds are one small aggregate read back to the driver; the
    minute grid itself is generated on the executors.
    """
    counts = minute_counts(approved_flags(tx))
    bounds = counts.agg(F.min(F.unix_micros("time")).alias("lo"),
                        F.max(F.unix_micros("time")).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return hour_to_date(fill_minutes(counts, counts.select("time").limit(0)))
    grid = tx.sparkSession.range(bounds["lo"] // MINUTE_US, bounds["hi"] // MINUTE_US + 1).select(
        F.timestamp_micros(F.col("id") * F.lit(MINUTE_US)).alias("time"))
    return hour_to_date(fill_minutes(counts, grid))


def approval_at_minute(tx: DataFrame, minute) -> DataFrame:
    """Counts and rates for one minute and for its hour up to the end of that minute."""
    m = parse_moment(minute).replace(second=0, microsecond=0)
    hour_start = m.replace(minute=0)
    narrowed = tx.where(time_bounds(tx, hour_start, m + timedelta(minutes=1), end_inclusive=False))
    flags = approved_flags(narrowed)
    in_minute = F.col("txn_time") >= moment_lit(m)
    agg = flags.agg(
        F.count_if(in_minute).alias("ttl_txn_min"),
        F.count_if(in_minute & F.col("approved")).alias("approved_txn_min"),
        F.count(F.lit(1)).alias("ttl_txn_hr"),
        F.count_if(F.col("approved")).alias("approved_txn_hr"))
    return agg.select(
        moment_lit(m).alias("time"), "ttl_txn_min", "approved_txn_min",
        rate("approved_txn_min", "ttl_txn_min").alias("approved_rate_min"),
        "ttl_txn_hr", "approved_txn_hr", rate("approved_txn_hr", "ttl_txn_hr").alias("approved_rate_hr"))


def approval_by_bin(tx: DataFrame, digits: int = 6) -> DataFrame:
    """Total, approved and approval rate per card prefix of ``digits`` characters."""
    flags = unique_transactions(tx.select("txn_id", "cc_no", is_approved().alias("approved")))
    counts = (flags.groupBy(F.substring("cc_no", 1, digits).alias("bin"))
              .agg(F.count(F.lit(1)).alias("total"), F.count_if("approved").alias("approved")))
    return counts.select("bin", "total", "approved", rate("approved", "total").alias("approved_rate"))


def bin_approval_by_hour(tx: DataFrame, digits: int = 6) -> DataFrame:
    """Total, approved and approval rate per card prefix and UTC clock hour."""
    flags = unique_transactions(tx.select("txn_id", "cc_no", "txn_time", is_approved().alias("approved")))
    counts = (flags.groupBy(F.substring("cc_no", 1, digits).alias("bin"), clock_bucket("1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("total"), F.count_if("approved").alias("approved")))
    return counts.select("bin", "hour", "total", "approved", rate("approved", "total").alias("approved_rate"))


def confirmed_to_fraud_ratio(tx: DataFrame, period: str, as_of) -> DataFrame:
    """Confirmed (approved, not tagged fraudulent) against fraudulent rows in the last period."""
    rows = unique_transactions(tx.where(time_bounds(tx, period_start(as_of, period)))
                               .select("txn_id", is_approved().alias("approved"),
                                       has_tag(FRAUD_TAG).alias("fraud")))
    agg = rows.agg(F.count_if(F.col("approved") & ~F.col("fraud")).alias("confirmed"),
                   F.count_if("fraud").alias("fraudulent"))
    return agg.select("confirmed", "fraudulent",
                      F.when(F.col("fraudulent") > 0,
                             F.col("confirmed").cast("double") / F.col("fraudulent")).alias("ratio"))


def merchant_chargeback_ratio(tx: DataFrame) -> DataFrame:
    """Confirmed against fraudulent transactions per merchant, as stored, and month ``yyyyMM``.

    Fraudulent ones count whatever their status; confirmed ones are approved and not tagged.
    The ratio is null for a month without fraud. Null merchants are left out.
    """
    month = (F.year("txn_time") * 100 + F.month("txn_time")).alias("month")
    rows = unique_transactions(tx.where(F.col("merchant").isNotNull()).select(
        "txn_id", "merchant", month, is_approved().alias("approved"), has_tag(FRAUD_TAG).alias("fraud")))
    counts = rows.groupBy("merchant", "month").agg(F.count_if(F.col("approved") & ~F.col("fraud")).alias("confirmed"),
                                                   F.count_if("fraud").alias("fraudulent"))
    return counts.withColumn("ratio", F.when(F.col("fraudulent") > 0, F.col("confirmed") / F.col("fraudulent")))


def _per_minute_since(tx: DataFrame, as_of, measure: str) -> DataFrame:
    bound = period_start(as_of, "year")
    floor_bound = bound.replace(second=0, microsecond=0)
    counts = minute_counts(approved_flags(tx.where(time_bounds(tx, floor_bound))))
    return counts.where(F.col("time") >= moment_lit(bound)).select(measure, "time").orderBy("time")


def transactions_per_minute(tx: DataFrame, as_of) -> DataFrame:
    """``(ttl_txn_min, time)`` for minutes starting within a year before ``as_of`` or later."""
    return _per_minute_since(tx, as_of, "ttl_txn_min")


def approved_per_minute(tx: DataFrame, as_of) -> DataFrame:
    """``(approved_txn_min, time)`` for the same minutes, zero when none was approved."""
    return _per_minute_since(tx, as_of, "approved_txn_min")



def approval_at_minute_in_metrics(metrics: DataFrame, minute) -> DataFrame:
    """One minute of a stored minute-metrics table (every minute of its span is present)."""
    m = parse_moment(minute).replace(second=0, microsecond=0)
    return metrics.where(F.col("time") == moment_lit(m)).select(
        "time", "ttl_txn_min", "approved_txn_min", "approved_rate_min", "ttl_txn_hr", "approved_txn_hr",
        "approved_rate_hr")


def per_minute_in_metrics(metrics: DataFrame, as_of, measure: str = "ttl_txn_min") -> DataFrame:
    """Chart points from a stored minute-metrics table: minutes with transactions
    starting within a year before ``as_of`` or later, oldest first."""
    bound = period_start(as_of, "year")
    return (metrics.where((F.col("time") >= moment_lit(bound)) & (F.col("ttl_txn_min") > F.lit(0)))
            .select(measure, "time").orderBy("time"))
