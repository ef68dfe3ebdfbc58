"""Table maintenance: retention and compaction of closed days.

Both jobs write a new table location and leave their input untouched, so
readers of the source keep working until the new table is complete.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.periods import moment_lit, parse_moment, time_bounds
from cardlens.sources.tables import _check_not_reading, with_bloom_filters


def expire_rows(df: DataFrame, as_of, ttl_seconds: int = 86_400, time_col: str = "txn_time") -> DataFrame:
    """Rows strictly younger than the TTL at ``as_of``; a row exactly TTL old is gone.

    Rows after ``as_of`` are kept. The bound is a literal, so Parquet skips
    row groups whose times all lie before it.
    """
    bound = parse_moment(as_of) - timedelta(seconds=ttl_seconds)
    return df.where(time_bounds(df, bound, start_inclusive=False, time_col=time_col))


def write_retained(df: DataFrame, out: str, as_of, ttl_seconds: int = 86_400,
                   time_col: str = "txn_time") -> str:
    """Write the retained rows to a new location, never over the table being read."""
    _check_not_reading(df, out)
    expire_rows(df, as_of, ttl_seconds, time_col).write.mode("errorifexists").parquet(out)
    return out


def closed_days(df: DataFrame, cutoff, time_col: str = "txn_time") -> DataFrame:
    """Rows whose UTC date is before ``cutoff``, with ``txn_date`` added."""
    c = parse_moment(cutoff).replace(hour=0, minute=0, second=0, microsecond=0)
    return df.where(F.col(time_col) < moment_lit(c)).withColumn("txn_date", F.to_date(F.col(time_col)))


def compact_closed_days(df: DataFrame, cutoff, out: str, rows_per_file: int = 1_000_000,
                        cluster_by: tuple[str, ...] = ("cc_no", "txn_time", "txn_id")) -> str:
    """Rewrite the closed days before ``cutoff`` into a ``txn_date``-partitioned table.

    Rows are range-partitioned on (txn_date, cluster columns) into about
    ``rows / rows_per_file`` partitions, so what a task sorts and writes stops growing
    there: about 150 MB of card transactions. Each partition covers a contiguous
    key range, so a day is written as a few large files, a big day is spread
    over several tasks, and rows inside each file are sorted by card and
    time, which makes Parquet statistics selective for card look-ups. Bloom filters on the card
    and the id let a look-up skip the row groups that do not hold them.
    """
    _check_not_reading(df, out)
    closed = closed_days(df, cutoff)
    rows = closed.count()
    parts = max(1, math.ceil(rows / rows_per_file))
    keys = ["txn_date", *cluster_by]
    (with_bloom_filters(closed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).write, "cc_no", "txn_id")
        .mode("errorifexists").partitionBy("txn_date").parquet(out))
    return out
