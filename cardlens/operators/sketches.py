"""Approximate distinct counts with mergeable HLL sketches.

``hll_sketch_agg`` builds a compact sketch per group (exact-size lists
for small groups, a fixed register array for large ones) that merges on
the map side, so no group's distinct values are ever gathered in one
place. With ``lg_k = 14`` the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.rollups import period_key

DEFAULT_LG_K = 14


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K):
    """Estimated number of distinct non-null values of ``col``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_counts(tx: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated numbers of distinct cards and distinct non-null merchants."""
    return tx.agg(approx_distinct("cc_no", lg_k).alias("cards"),
                  approx_distinct("merchant", lg_k).alias("merchants"))


def card_sketches_per_merchant_day(tx: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """A card sketch per merchant and day; sketches of several days merge with
    ``hll_union_agg`` into distinct cards over the span."""
    return (tx.where(F.col("merchant").isNotNull())
            .groupBy("merchant", period_key("day").alias("day"))
            .agg(F.hll_sketch_agg("cc_no", lg_k).alias("cards_sketch")))


def approx_cards_per_merchant_day(tx: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct cards per merchant and day."""
    return card_sketches_per_merchant_day(tx, lg_k).select(
        "merchant", "day", F.hll_sketch_estimate("cards_sketch").cast("double").alias("cards"))


def approx_cards_per_merchant(tx: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct cards per merchant over the whole span, with its number of days.

    Merges the per merchant-day sketches instead of rescanning card
    numbers: the same stored sketches answer any range of days.
    """
    daily = card_sketches_per_merchant_day(tx, lg_k)
    return (daily.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.hll_sketch_estimate(F.hll_union_agg("cards_sketch")).cast("double").alias("cards")))
