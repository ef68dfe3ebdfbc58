"""Spending roll-ups by card and by merchant-day.

Card roll-ups group by card and a calendar key taken from the UTC
transaction time (``yyyyMMddHH``, ``yyyyMMdd``, ``yyyyMM`` or ``yyyy`` as an
integer). Grouping after ``unique_transactions`` costs two shuffles: one on
``txn_id`` (even, since ids are unique), then a small one of partial
aggregates, which absorbs hot cards and merchants on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.money import finite, spending_measures, sum_cents
from cardlens.operators.dedup import latest_per_key, unique_transactions
from cardlens.sources.session import cut_lineage

GRAINS = ("hour", "day", "month", "year")

_GRAIN_FORMAT = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}

MERCHANT_DETAIL_COLUMNS = ["merchant", "day", "cc_no", "txn_id", "txn_time", "amount", "cc_provider",
                           "items", "location", "notes", "status", "tags", "user_id"]
MERCHANT_TOTAL_COLUMNS = ["total_amount", "min_amount", "max_amount", "total_count"]


def period_key(grain: str, time_col: str = "txn_time") -> Column:
    """Integer calendar key of the UTC time at the given grain."""
    if grain not in _GRAIN_FORMAT:
        raise ValueError(f"grain must be one of {GRAINS}")
    t = F.col(time_col)
    if grain == "year":
        return F.year(t)
    if grain == "month":
        return F.year(t) * F.lit(100) + F.month(t)
    if grain == "day":
        return (F.year(t) * F.lit(100) + F.month(t)) * F.lit(100) + F.dayofmonth(t)
    return ((F.year(t) * F.lit(100) + F.month(t)) * F.lit(100) + F.dayofmonth(t)) * F.lit(100) + F.hour(t)


def card_rollup(tx: DataFrame, grain: str) -> DataFrame:
    """Total, min, max and average amount and the count by card and period."""
    unique = unique_transactions(tx.select("txn_id", "cc_no", "txn_time", "amount"))
    return (unique.groupBy("cc_no", period_key(grain).alias(grain))
            .agg(*spending_measures("amount"))
            .select("cc_no", grain, "total_amount", "min_amount", "max_amount", "avg_amount",
                    "total_count"))


def card_rollup_hourly(tx: DataFrame) -> DataFrame:
    return card_rollup(tx, "hour")


def card_rollup_daily(tx: DataFrame) -> DataFrame:
    return card_rollup(tx, "day")


def card_rollup_monthly(tx: DataFrame) -> DataFrame:
    return card_rollup(tx, "month")


def card_rollup_yearly(tx: DataFrame) -> DataFrame:
    return card_rollup(tx, "year")


def hourly_partials(tx: DataFrame) -> DataFrame:
    """Re-aggregatable hourly state by card: exact cents, non-null count, min, max, count.

    Coarser grains are derived from this by summing, so one scan and one
    de-duplication feed all four roll-ups.
    """
    unique = unique_transactions(tx.select("txn_id", "cc_no", "txn_time", "amount"))
    return (unique.groupBy("cc_no", period_key("hour").alias("hour"))
            .agg(sum_cents("amount").alias("cents"), F.count(finite("amount")).alias("amounts"),
                 F.min(finite("amount")).alias("min_amount"), F.max(finite("amount")).alias("max_amount"),
                 F.count(F.lit(1)).alias("total_count")))


def rollup_from_partials(partials: DataFrame, grain: str) -> DataFrame:
    """A card roll-up at ``grain`` from hourly partials (the law: coarser = sum of finer)."""
    divisor = {"hour": 1, "day": 100, "month": 10_000, "year": 1_000_000}[grain]
    key = (F.col("hour") if divisor == 1 else F.floor(F.col("hour") / F.lit(divisor))).cast("int")
    agg = (partials.groupBy("cc_no", key.alias(grain))
           .agg(F.sum("cents").alias("cents"), F.sum("amounts").alias("amounts"),
                F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
                F.sum("total_count").alias("total_count")))
    total = F.col("cents") / F.lit(100.0)
    return agg.select(
        "cc_no", grain, total.alias("total_amount"), "min_amount", "max_amount",
        F.when(F.col("amounts") > 0, total / F.col("amounts")).alias("avg_amount"),
        F.col("total_count").cast("long").alias("total_count"))


def card_year_summary(tx: DataFrame, cc_no: str, year: int) -> DataFrame:
    """One card's spending in one year: at most one row.

    The card and the year's time range are filtered on the raw scan.
    """
    from cardlens.functions.periods import time_bounds

    start, end = f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"
    narrowed = tx.where((F.col("cc_no") == F.lit(cc_no)) & time_bounds(tx, start, end, end_inclusive=False))
    return card_rollup(narrowed, "year")


def merchant_day_detail(tx: DataFrame, one_per_card: bool = False) -> DataFrame:
    """Transactions re-keyed by merchant and integer day ``yyyyMMdd``; null merchants left out.

    With ``one_per_card`` only each card's latest transaction (by time, then
    id) per merchant-day is kept, as a store keyed by merchant, day and card
    would keep it.
    """
    carried = ["merchant", *MERCHANT_DETAIL_COLUMNS[2:]]
    unique = unique_transactions(tx.where(F.col("merchant").isNotNull()).select(*carried))
    detail = unique.select(F.col("merchant"), period_key("day").alias("day"), *MERCHANT_DETAIL_COLUMNS[2:])
    if one_per_card:
        detail = latest_per_key(detail, ["merchant", "day", "cc_no"], ["txn_time", "txn_id"])
    return detail


def merchant_day_totals(detail: DataFrame) -> DataFrame:
    """Count, total, min and max amount by merchant and day."""
    return (detail.groupBy("merchant", "day")
            .agg(*spending_measures("amount", with_avg=False))
            .select("merchant", "day", *MERCHANT_TOTAL_COLUMNS))


def _type_bytes(t: T.DataType) -> int:
    """Per-value size estimate of a type, in the spirit of Spark's default sizes."""
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 32
    if isinstance(t, T.StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return 4 * _type_bytes(t.elementType)
    if isinstance(t, T.MapType):
        return 4 * (_type_bytes(t.keyType) + _type_bytes(t.valueType))
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
        return 4
    return 8


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times an estimate of the row size from the schema."""
    return rows * (8 + sum(_type_bytes(f.dataType) for f in df.schema.fields))


def merchant_day_totals_of(tx: DataFrame) -> DataFrame:
    """Merchant-day totals straight from stored transactions, of which only four columns are read."""
    unique = unique_transactions(tx.where(F.col("merchant").isNotNull()).select("txn_id", "merchant", "txn_time", "amount"))
    return merchant_day_totals(unique.select("merchant", period_key("day").alias("day"), "amount"))


def checked_broadcast(small: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Broadcast ``small`` only if a count proves it is at most ``max_bytes``.

    The frame is checkpointed first (under ``spark.checkpoint.dir``) so the
    count and the join share one computation and lineage stops here. Beyond
    the bound the frame is returned for an ordinary shuffle join.
    """
    frozen = cut_lineage(small)
    if estimated_bytes(frozen, frozen.count()) <= max_bytes:
        return F.broadcast(frozen), True
    return frozen, False


def merchant_day_report(tx: DataFrame, one_per_card: bool = False,
                        broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Each merchant-day transaction with its merchant-day count, total, min and max.

    Totals are an aggregate joined back to the detail, not a window: a hot
    merchant-day would otherwise sort in one task. The totals (one row per
    merchant-day) are broadcast when a count shows they fit in
    ``broadcast_bytes``; beyond that the join is a sort-merge join whose
    skewed keys AQE splits.
    With ``one_per_card`` only each card's latest transaction per
    merchant-day is kept, as a store keyed by merchant, day and card would.
    """
    detail = merchant_day_detail(tx, one_per_card)
    totals = merchant_day_totals(detail) if one_per_card else merchant_day_totals_of(tx)
    if broadcast_bytes > 0:
        totals, _ = checked_broadcast(totals, broadcast_bytes)
    return detail.join(totals, ["merchant", "day"], "inner").select(
        *MERCHANT_DETAIL_COLUMNS, *MERCHANT_TOTAL_COLUMNS)


def merchant_day_transactions(tx: DataFrame, merchant: str, day: int, txn_time=None,
                              txn_id: str | None = None) -> DataFrame:
    """One merchant-day of the report, ordered by card, time and id.

    The merchant and the day's time range are filtered on the raw scan;
    the totals come from that merchant-day alone, which is all they cover.
    Narrowing by time or id happens after the totals are attached.
    """
    from datetime import datetime, timedelta

    from cardlens.functions.periods import moment_lit, time_bounds

    d = datetime.strptime(str(day), "%Y%m%d")
    narrowed = tx.where((F.col("merchant") == F.lit(merchant))
                        & time_bounds(tx, d, d + timedelta(days=1), end_inclusive=False))
    report = merchant_day_report(narrowed, broadcast_bytes=0)
    if txn_time is not None:
        report = report.where(F.col("txn_time") == moment_lit(txn_time))
    if txn_id is not None:
        report = report.where(F.col("txn_id") == F.lit(txn_id))
    return report.orderBy("cc_no", "txn_time", "txn_id")


def merchant_day_transactions_in_report(report: DataFrame, merchant: str, day: int, txn_time=None,
                                        txn_id: str | None = None) -> DataFrame:
    """The same look-up on a stored merchant-day report: a filter and an order, no recomputation."""
    from cardlens.functions.periods import moment_lit

    rows = report.where((F.col("merchant") == F.lit(merchant)) & (F.col("day") == F.lit(int(day))))
    if txn_time is not None:
        rows = rows.where(F.col("txn_time") == moment_lit(txn_time))
    if txn_id is not None:
        rows = rows.where(F.col("txn_id") == F.lit(txn_id))
    return rows.select(*MERCHANT_DETAIL_COLUMNS, *MERCHANT_TOTAL_COLUMNS).orderBy("cc_no", "txn_time", "txn_id")


def card_year_summary_in_rollup(yearly: DataFrame, cc_no: str, year: int) -> DataFrame:
    """One row of a stored yearly card roll-up."""
    return yearly.where((F.col("cc_no") == F.lit(cc_no)) & (F.col("year") == F.lit(int(year))))
