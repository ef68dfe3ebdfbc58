"""Data behind the fraud dashboard's panels and charts.

Panel operators take transactions already narrowed by the dashboard's time
range and search (see ``plans.panels``). Pies rank groups by their exact
summed amount; series sum per clock-aligned bucket; the histogram uses
buckets that start at the range start and zero-fills them from a
``spark.range`` of bucket numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import exact_sum
from cardlens.functions.periods import (
    clock_bucket, parse_moment, range_bucket_count, range_bucket_index, range_bucket_start, time_bounds,
)
from cardlens.functions.status import is_declined, normalized_status
from cardlens.operators.dedup import newest_per_group, unique_transactions
from cardlens.operators.facets import top_values


def _group_value(field: str) -> Column:
    return normalized_status() if field == "status" else F.col(field)


def amount_by(tx: DataFrame, field: str, k: int = 10) -> DataFrame:
    """Top k groups of ``field`` by exact summed amount; null groups left out."""
    value = _group_value(field)
    rows = unique_transactions(tx.where(F.col(field).isNotNull()).select("txn_id", field, "amount"))
    sums = rows.groupBy(value.alias("value")).agg(exact_sum("amount").alias("total_amount"))
    return top_values(sums, "value", "total_amount", k)


def amount_by_status(tx: DataFrame, k: int = 10) -> DataFrame:
    """Summed amount for the top k statuses (trimmed, upper-cased)."""
    return amount_by(tx, "status", k)


def amount_by_merchant(tx: DataFrame, k: int = 10) -> DataFrame:
    """Summed amount for the top k merchants as stored."""
    return amount_by(tx, "merchant", k)


def amount_by_provider(tx: DataFrame, k: int = 10) -> DataFrame:
    """Summed amount for the top k card providers as stored."""
    return amount_by(tx, "cc_provider", k)


def count_histogram(tx: DataFrame, start, end, gap: str) -> DataFrame:
    """Transactions per bucket [start + i*gap, start + (i+1)*gap) before ``end``, zero-filled.

    Every bucket contributes a zero row and every transaction a one; a
    single aggregation sums them, so empty buckets need no join.
    """
    s, e = parse_moment(start), parse_moment(end)
    n = range_bucket_count(s, e, gap)
    rows = unique_transactions(tx.where(time_bounds(tx, s, e, end_inclusive=False)).select("txn_id", "txn_time"))
    hits = rows.select(range_bucket_index(s, gap).alias("i"), F.lit(1).cast("long").alias("n"))
    zeros = tx.sparkSession.range(n).select(F.col("id").alias("i"), F.lit(0).cast("long").alias("n"))
    counts = hits.unionByName(zeros).groupBy("i").agg(F.sum("n").alias("n"))
    return (counts.select(range_bucket_start(s, gap, "i").alias("bucket_start"),
                          F.col("n").cast("long").alias("count"))
            .orderBy("bucket_start"))


def amount_series_by_status(tx: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Exact summed amount per clock-aligned bucket and status."""
    rows = unique_transactions(tx.where(F.col("status").isNotNull())
                               .select("txn_id", "txn_time", "status", "amount"))
    return (rows.groupBy(clock_bucket(gap).alias("bucket_start"), normalized_status().alias("status"))
            .agg(exact_sum("amount").alias("total_amount")))


def declined_series_by_merchant(tx: DataFrame, gap: str = "1 day") -> DataFrame:
    """Exact declined amount per clock-aligned bucket and merchant."""
    rows = unique_transactions(tx.where(is_declined() & F.col("merchant").isNotNull())
                               .select("txn_id", "txn_time", "merchant", "amount"))
    return (rows.groupBy(clock_bucket(gap).alias("bucket_start"), "merchant")
            .agg(exact_sum("amount").alias("total_amount")))


def declined_by(tx: DataFrame, field: str, k: int = 100) -> DataFrame:
    """Declined transactions per stored value of ``field``, top k; null and empty left out."""
    rows = unique_transactions(tx.where(is_declined() & F.col(field).isNotNull()
                                        & (F.col(field) != F.lit(""))).select("txn_id", field))
    counts = rows.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return top_values(counts, "value", "count", k)


def declined_by_location(tx: DataFrame, k: int = 100) -> DataFrame:
    return declined_by(tx, "location", k)


def declined_by_country(tx: DataFrame, k: int = 100) -> DataFrame:
    return declined_by(tx, "country", k)


def series_extent(df: DataFrame, time: str, value: str) -> DataFrame:
    """First and last time, floor of the smallest and ceiling of the largest value."""
    return df.agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"),
                  F.floor(F.min(value)).cast("long").alias("min_floor"),
                  F.ceil(F.max(value)).cast("long").alias("max_ceil"))


def value_series(df: DataFrame, time: str, value: str) -> DataFrame:
    """``(time, value)`` for every row, oldest first.

    Rows with equal times may come in any order, so the sort also uses the
    row's position: range partitioning can then split a time shared by a
    large share of the rows over several tasks.
    """
    rows = df.select(F.col(time).alias("time"), F.col(value).alias("value"),
                     F.monotonically_increasing_id().alias("_pos"))
    return rows.orderBy("time", "_pos").drop("_pos")


def rows_per_group(tx: DataFrame, field: str = "status", n: int = 100_000) -> DataFrame:
    """Up to n newest ``(txn_id, txn_time, amount)`` points per status or merchant."""
    if field not in ("status", "merchant"):
        raise ValueError("field must be status or merchant")
    rows = tx.where(F.col(field).isNotNull()).select(
        _group_value(field).alias("grp"), "txn_id", "txn_time", "amount")
    return newest_per_group(rows, "grp", n)
