"""Exact de-duplication of texts that splits off the most frequent ones.

Texts are compared by SHA-256 of the text with ``A``-``Z`` in lower case. A
Misra-Gries summary finds the digests that hold a large share of the rows. Their
rows are counted with partial sums, and the winners are broadcast and joined
without a shuffle. Only the other rows are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import ascii_lower, numbered

#: Counters of a summary, and so the most digests that are ever broadcast.
COUNTERS = 2000


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates for frequent values of the column ``digest``: at most ``counters`` of them.

    Every value that more than 2 / (counters + 1) of all rows share is among them.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            kept = kept.add(batch["digest"].value_counts(), fill_value=0)
            if len(kept) > counters:
                kept = kept - kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > 0]
        if rows:
            yield pd.DataFrame({"digest": [*kept.index, None], "count": [*kept.astype("int64"), rows]})

    found = (digests.select("digest").mapInPandas(summarise, "digest string, count long")
             .groupBy("digest").agg(F.sum("count").alias("count")))
    rows = found.where(F.col("digest").isNull()).select((F.col("count") / (counters + 1)).alias("least"))
    return (found.where(F.col("digest").isNotNull()).join(F.broadcast(rows), F.col("count") > F.col("least"))
            .orderBy(F.desc("count"), "digest").limit(counters).select("digest"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of the rows with equal text, one with the largest doc_id is kept, and ``keep_id`` names it.
    A null text equals an empty one. A null id is smaller than any other. Of repeated rows with the
    same id only one is kept. Other columns are ignored.
    """
    rows = numbered(docs.select("doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("digest")))
    candidates = frequent(rows, counters)
    best = F.max(F.struct("doc_id", "row"))
    heavy = (rows.join(F.broadcast(candidates), "digest").groupBy("digest")
             .agg(best.alias("winner"), F.count("*").alias("group_size")))
    marked = rows.join(F.broadcast(heavy), "digest", "left")
    alike = Window.partitionBy("digest")
    light = (marked.where(F.col("group_size").isNull())
             .withColumn("winner", best.over(alike)).withColumn("group_size", F.count("*").over(alike)))
    both = marked.where(F.col("group_size").isNotNull()).unionByName(light)
    return both.select("doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
                       (F.col("winner.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))
