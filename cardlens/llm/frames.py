"""Column and frame helpers of the text jobs."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.sources.session import cut_lineage

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``A``-``Z`` as ``a``-``z``; every other character stays."""
    # Much faster where it does the same: in a text of ASCII characters only.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def numbered(df: DataFrame, name: str = "row") -> DataFrame:
    """Gives each row a number of its own and stores the result in the shared folder.

    The stored numbers stay the same when an executor is lost, so rows that are
    equal in all columns can still be told apart by them.
    """
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def running_total(df: DataFrame, value: str, group: Sequence[str], order: Sequence[Column],
                  slice_by: Column, name: str = "before") -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same group that come before.

    ``slice_by`` must not decrease in the order of rows. Totals are built within the slices
    and carried over them, so no task sorts a whole group.
    """
    df = df.withColumn("slice_", slice_by)
    keys = [*group, "slice_"]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("sum_"))
    earlier = Window.partitionBy(*group).orderBy("slice_").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(k).alias(f"of_{k}") for k in keys),
                           F.coalesce(F.sum("sum_").over(earlier), F.lit(0)).alias("carried_"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("inside_", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    joined = df.join(totals, same)
    return joined.withColumn(name, F.col("carried_") + F.col("inside_")).drop(
        "slice_", "carried_", "inside_", *(f"of_{k}" for k in keys))


def by_bytes(batches: Iterator[pa.RecordBatch], limit: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of a text column without nulls, or of one row."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
