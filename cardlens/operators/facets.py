"""Counts, distinct values and facets.

Facets count transactions per value after ``unique_transactions``; the
group-by then has a partial (map-side) aggregation, so a merchant with a
tenth of all rows sends one partial count per map task. Top-k results use
a total order (count descending, then value) so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.patterns import card_prefix
from cardlens.functions.periods import period_start, time_bounds
from cardlens.functions.status import normalized_status
from cardlens.functions.text import words
from cardlens.operators.dedup import unique_transactions

FACET_FIELDS = ("merchant", "cc_provider")


def count_transactions(tx: DataFrame, start=None, end=None) -> DataFrame:
    """One row ``n``: transactions with ``start <= txn_time <= end`` (all without bounds)."""
    narrowed = tx.where(time_bounds(tx, start, end)).select("txn_id")
    return unique_transactions(narrowed).agg(F.count(F.lit(1)).alias("n"))


def distinct_merchants(tx: DataFrame) -> DataFrame:
    """Distinct non-null merchant values, compared exactly."""
    return tx.where(F.col("merchant").isNotNull()).select("merchant").distinct()


def distinct_counts(tx: DataFrame) -> DataFrame:
    """Exact numbers of distinct cards and of distinct non-null merchants.

    Spark plans the two distinct counts as one pass: each row is expanded
    once per counted column, distinct values are found with a map-side
    step and a shuffle on (column, value), and then counted.
    """
    return tx.agg(F.count_distinct("cc_no").alias("cards"), F.count_distinct("merchant").alias("merchants"))


def top_values(counts: DataFrame, value: str, measure: str, k: int | None) -> DataFrame:
    """Order by measure descending then value; keep the first k when given."""
    ordered = counts.orderBy(F.col(measure).desc(), F.col(value).asc())
    return ordered.limit(k) if k is not None else ordered


def facet_counts(tx: DataFrame, field: str, k: int | None = None) -> DataFrame:
    """Transactions per stored value of ``field``; null and empty values left out."""
    if field not in FACET_FIELDS:
        raise ValueError(f"field must be one of {FACET_FIELDS}")
    rows = unique_transactions(tx.where(F.col(field).isNotNull() & (F.col(field) != F.lit("")))
                               .select("txn_id", field))
    counts = rows.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return top_values(counts, "value", "count", k)


def facet_terms(tx: DataFrame, field: str = "merchant", k: int | None = None) -> DataFrame:
    """Transactions per lower-cased word of a text field, each word once per row."""
    rows = unique_transactions(tx.where(F.col(field).isNotNull()).select("txn_id", field))
    terms = rows.select(F.explode(F.array_distinct(words(field))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    return top_values(counts, "term", "count", k)


def status_counts(tx: DataFrame) -> DataFrame:
    """Transactions per trimmed, upper-cased status; null status left out."""
    rows = unique_transactions(tx.where(F.col("status").isNotNull()).select("txn_id", "status"))
    return (rows.groupBy(normalized_status().alias("status"))
            .agg(F.count(F.lit(1)).alias("count")))


def status_counts_in_last(tx: DataFrame, period: str, as_of) -> DataFrame:
    """Status counts over ``txn_time >= as_of - period`` (later rows count too)."""
    return status_counts(tx.where(time_bounds(tx, period_start(as_of, period))))


def card_status_counts_in_last(tx: DataFrame, prefix: str, period: str, as_of) -> DataFrame:
    """Status counts in the last period for cards matching ``prefix*``."""
    return status_counts(tx.where(card_prefix(prefix) & time_bounds(tx, period_start(as_of, period))))
