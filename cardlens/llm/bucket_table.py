"""Counts by hash bucket over a whole table, of a size that does not depend on the table's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
_PART = 1 << 14
#: Tables that a task adds up at once.
_MERGED = 500


def table_parts(counts: np.ndarray) -> pa.RecordBatch:
    """One task's counts as rows (block, counts) to be added up. A task's count stops at 255."""
    blocks = [np.minimum(counts[i:i + _PART], 255).astype(np.uint8).tobytes() for i in range(0, len(counts), _PART)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())],
                                      ["block", "counts"])


def added(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts. The driver gets one table, whatever the number of tasks."""
    def add(kind: str):
        def total(group: pa.Table) -> pa.Table:
            counts = np.zeros(_PART, np.int64)
            for part in group["counts"]:
                counts += np.frombuffer(part.as_buffer(), kind)
            return pa.table({"block": pa.array([group["block"][0].as_py()], pa.int32()),
                             "counts": pa.array([counts.tobytes()], pa.binary())})
        return total

    group = F.floor(F.monotonically_increasing_id() / F.lit(1 << 33) / _MERGED)
    parts = parts.select("block", "counts", group.alias("of")).repartition("block")
    parts = parts.groupBy("block", "of").applyInArrow(add("u1"), "block int, counts binary")
    rows = parts.groupBy("block").applyInArrow(add("<i8"), "block int, counts binary").collect()
    rows.sort(key=lambda r: r["block"])
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in rows]) if rows else np.zeros(BUCKETS, np.int64)


def bucket(values: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    return (values & np.uint64(buckets - 1)).astype(np.int64)


def value_counts(values: DataFrame) -> np.ndarray:
    """Counts of a frame's one column of 64-bit hashes by bucket."""
    name = values.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(bucket(batch[name].to_numpy().view(np.uint64)), minlength=BUCKETS)
        yield table_parts(total)

    return added(values.mapInArrow(count, "block int, counts binary"))
