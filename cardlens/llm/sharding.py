"""A uniform shuffle of a whole table into shards of equal row counts.

The first pass scatters rows by a seeded hash into buckets that fit in memory.
The second reads bucket by bucket, puts each in a random order by the
Fisher-Yates shuffle, and numbers all rows through. Consecutive runs of that
order are the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Text bytes of a bucket, so that a task holds one in memory.
BUCKET_BYTES = 16 << 20
SEED = 17


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = SEED,
                    bucket_bytes: int = BUCKET_BYTES, repeat: str | None = None) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and their ``slot`` in it, both from 0.

    Row counts of shards differ by one at most, and slots have no gaps. The same rows and seed
    give the same places. Any columns may hold nulls; columns named shard or slot are replaced.
    An empty table stays empty. ``docs`` needs the columns doc_id and text. ``repeat`` names a column
    that numbers the copies of a repeated document, so that they are scattered like any other rows.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()["bytes"]
    buckets = int(total // bucket_bytes) + 1
    # The text's length tells most rows apart that share an id or have none.
    key = F.xxhash64(F.lit(seed), "doc_id", F.length("text"), *([repeat] if repeat else []))
    keyed = (docs.select(F.struct("*").alias("doc"), key.alias("key"))
             .withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int")))
    counts = keyed.groupBy("bucket").agg(F.count("*").alias("rows"))
    # One short row for each bucket: 16 MB of text give 16 bytes.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
                            F.sum("rows").over(Window.partitionBy()).alias("all"))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ordered() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            rng = np.random.default_rng([seed, table["bucket"][0].as_py()])
            at = np.arange(len(table))
            for last in range(len(at) - 1, 0, -1):
                other = int(rng.integers(last + 1))
                at[last], at[other] = at[other], at[last]
            place = pa.array(np.arange(len(at)), pa.int64())
            for first in range(0, len(at), 1000):
                part = table.take(pa.array(at[first:first + 1000])).drop_columns(["key"])
                yield from part.append_column("place", place[first:first + 1000]).combine_chunks().to_batches()

        for batch in batches:
            buckets_here = batch["bucket"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets_here)) + 1), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                if held and first < last and held[-1]["bucket"][0].as_py() != buckets_here[first]:
                    yield from ordered()
                    held = []
                if first < last:
                    held.append(batch.slice(first, last - first))
        if held:
            yield from ordered()

    columns = [f for f in keyed.schema.fields if f.name != "key"]
    placed = (keyed.repartition(buckets, "bucket").sortWithinPartitions("bucket", "key", "doc.doc_id", "doc.text")
              .mapInArrow(shuffle, StructType([*columns, StructField("place", LongType())])))
    placed = placed.join(F.broadcast(offsets), "bucket").withColumn("at", F.col("first") + F.col("place"))
    return (placed.withColumn("shard", F.expr(f"(at * {shards}) div all").cast(IntegerType()))
            .withColumn("slot", F.expr(f"at - (shard * all + {shards - 1}) div {shards}"))
            .select("doc.*", "shard", "slot"))
