"""Exact money arithmetic.

Amounts carry two decimals. Summing them as doubles makes totals depend on
the order of addition, and so on partitioning. Summing whole cents as a
64-bit integer is exact, stays in fast fixed-width aggregation buffers, and
the final division by 100 gives the double nearest to the exact total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(amount: str | Column = "amount") -> Column:
    """The amount, or null where it is not a number or infinite."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def cents(amount: str | Column = "amount") -> Column:
    """The amount in whole cents as a long; null for a null or non-finite amount."""
    return F.round(finite(amount) * F.lit(100.0)).cast("long")


def exact_sum(amount: str | Column = "amount") -> Column:
    """Sum of two-decimal amounts, exact to the cent, as a double.

    Nulls are skipped; a group with no non-null amount gives null.
    """
    return F.sum(cents(amount)) / F.lit(100.0)


def sum_cents(amount: str | Column = "amount") -> Column:
    """Partial form of :func:`exact_sum`: the summed cents as a long."""
    return F.sum(cents(amount))


def spending_measures(amount: str = "amount", with_avg: bool = True) -> list[Column]:
    """total, min, max, avg amount and the transaction count.

    ``total_count`` counts rows, null amounts included; the other measures
    cover finite amounts, and ``avg_amount`` is the exact total divided by
    the number of non-null amounts.
    """
    total = exact_sum(amount)
    measures = [
        total.alias("total_amount"),
        F.min(finite(amount)).alias("min_amount"),
        F.max(finite(amount)).alias("max_amount"),
    ]
    if with_avg:
        measures.append((total / F.count(finite(amount))).alias("avg_amount"))
    measures.append(F.count(F.lit(1)).alias("total_count"))
    return measures
