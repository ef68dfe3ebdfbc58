"""Keeping each transaction once, and keeping the latest row per key.

``unique_transactions`` relies on stored copies being identical rows: it
keeps distinct rows, a hash aggregate with a map-side step whose keys
include the unique ``txn_id``, so no key is hot however skewed merchants or
cards are. (Keeping "any row per txn_id" would need ``first()`` over string
columns, which Spark can only run as a sort-based aggregate.)
``latest_per_key`` is an aggregate (``max_by``) rather than a window: the
map side keeps one candidate per key before the shuffle, so a key holding a
third of all rows costs one row per map task, not one giant sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def unique_transactions(tx: DataFrame) -> DataFrame:
    """Each transaction once. Stored copies are identical rows, so distinct rows
    are distinct transactions.

    Select only the needed columns (including ``txn_id``) and apply row
    filters before this call: filters then reach the scan, and only matching
    rows and needed columns take part in the shuffle. Map columns, which
    cannot be compared, travel as arrays of entries and are rebuilt after.
    """
    maps = [f.name for f in tx.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return tx.distinct()
    comparable = tx.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in tx.columns])
    return comparable.distinct().select(
        *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in tx.columns])


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties on every order column are broken arbitrarily among equal rows,
    which for identical copies is no choice at all. Columns keep their order
    and types.
    """
    if not keys or not order_by:
        raise ValueError("keys and order_by are required")
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def newest_unique(tx: DataFrame, n: int, time_col: str = "txn_time", key: str = "txn_id",
                  start_factor: int = 2) -> DataFrame:
    """The ``n`` newest distinct transactions, ordered newest first then by key.

    Exact without de-duplicating the whole table: a cheap top-k over the
    raw time column (map-side partial top-k, no shuffle of the table) gives
    a time bound; the rows at or after it are read with a pushed-down
    filter and de-duplicated. If copies leave fewer than ``n`` distinct rows
    above the bound, the bound is widened and the step repeated.
    """
    if n <= 0:
        return tx.limit(0)
    order = [F.col(time_col).desc(), F.col(key).asc()]
    k = max(n, 1) * start_factor
    while True:
        bound_rows = (tx.where(F.col(time_col).isNotNull()).select(time_col)
                      .orderBy(F.col(time_col).desc()).limit(k).agg(F.min(time_col).alias("b"),
                                                                     F.count(F.lit(1)).alias("c"))
                      .collect())
        bound, seen = bound_rows[0]["b"], bound_rows[0]["c"]
        if bound is None:
            return unique_transactions(tx).orderBy(*order).limit(n)
        above = unique_transactions(tx.where(F.col(time_col) >= F.lit(bound)))
        if seen < k:
            return unique_transactions(tx).orderBy(*order).limit(n)
        distinct = above.select(key).distinct().count()
        if distinct >= n:
            return above.orderBy(*order).limit(n)
        k *= 4


def near_newest(rows: DataFrame, group: str, n: int, time: str = "txn_time") -> DataFrame:
    """The rows of each group's newest minutes, down to the minute that holds its ``n``-th newest row.

    Only counts per minute are sorted by group, so a hot group never meets in one task. Rows
    without a time count as the oldest.
    """
    minute = F.coalesce(F.date_trunc("minute", time), F.lit("0001-01-01").cast("timestamp"))
    rows = rows.withColumn("_minute", minute)
    newer = Window.partitionBy("_group").orderBy(F.desc("_of")).rowsBetween(Window.unboundedPreceding, -1)
    kept = (rows.groupBy(F.col(group).alias("_group"), F.col("_minute").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_newer", F.coalesce(F.sum("_rows").over(newer), F.lit(0)))
            .where(F.col("_newer") < n).select("_group", "_of"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_minute") == F.col("_of"))
    return rows.join(kept, same, "left_semi").drop("_minute")


def newest_per_group(df: DataFrame, group: str, n: int, time: str = "txn_time", key: str = "txn_id") -> DataFrame:
    """Up to ``n`` distinct newest rows per group; equal times go by ``key``.

    Copies are collapsed first, and only rows of the minutes that can hold the newest ``n`` are ranked.
    """
    newest = Window.partitionBy(group).orderBy(F.desc(time), F.asc(key))
    ranked = near_newest(unique_transactions(df), group, n, time).withColumn("_rank", F.row_number().over(newest))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
