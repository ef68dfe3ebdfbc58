"""All data panels of the fraud dashboard for one time range and search.

The range and search narrow the raw scan once (the time bounds reach
Parquet); the narrowed transactions are de-duplicated and checkpointed
under ``spark.checkpoint.dir``, so the ten panels read that small table
instead of rescanning, and a lost executor does not send them back to the
full table. The result is one long frame: ``panel``, ``label``,
``bucket_start`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.periods import time_bounds
from cardlens.operators import dashboard, facets
from cardlens.operators.dedup import unique_transactions
from cardlens.operators.search import Conditions, all_of
from cardlens.sources.session import cut_lineage

PANEL_COLUMNS = ["panel", "label", "bucket_start", "value"]


def _long(df: DataFrame, panel: str, label=None, bucket=None, value=None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
        (F.col(bucket) if bucket else F.lit(None).cast("timestamp")).alias("bucket_start"),
        (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"),
    )


def dashboard_panels(tx: DataFrame, start, end, conditions: Conditions | None = None, gap: str = "1 hour",
                     k: int = 10, facet_k: int = 100, page: int = 0, page_size: int = 100) -> DataFrame:
    """Count, three pies, histogram, two series, two declined facets and a table page."""
    preds = [time_bounds(tx, start, end)] + (conditions.resolve(tx) if conditions else [])
    narrowed = cut_lineage(unique_transactions(tx.where(all_of(*preds))))
    parts = [
        _long(facets.count_transactions(narrowed), "count", value="n"),
        _long(dashboard.amount_by_status(narrowed, k), "amount_by_status", "value", value="total_amount"),
        _long(dashboard.amount_by_merchant(narrowed, k), "amount_by_merchant", "value", value="total_amount"),
        _long(dashboard.amount_by_provider(narrowed, k), "amount_by_provider", "value", value="total_amount"),
        _long(dashboard.count_histogram(narrowed, start, end, gap), "count_histogram", bucket="bucket_start",
              value="count"),
        _long(dashboard.amount_series_by_status(narrowed, gap), "amount_series_by_status", "status",
              "bucket_start", "total_amount"),
        _long(dashboard.declined_series_by_merchant(narrowed, gap), "declined_series_by_merchant", "merchant",
              "bucket_start", "total_amount"),
        _long(dashboard.declined_by_location(narrowed, facet_k), "declined_by_location", "value", value="count"),
        _long(dashboard.declined_by_country(narrowed, facet_k), "declined_by_country", "value", value="count"),
        _long(narrowed.orderBy(F.col("txn_time").desc(), F.col("txn_id")).offset(page * page_size)
              .limit(page_size), "table_page", "txn_id", "txn_time", "amount"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
