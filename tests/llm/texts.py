"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The extra columns have names that jobs might use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, row long, size string, word string, shard string, "
          "score string, key_ string, bucket_ string, set string, digest string")
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "pel", "dri", "én")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text), or (doc_id, text, lang, source), with the extra columns filled."""
    full = [(*r, *[None] * (4 - len(r)), 7, *"abcdefgh") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    """Words with a long-tailed use: small numbers are picked more often."""
    picked = (int(vocabulary * rng.random() ** 2) for _ in range(count))
    return ["".join(SYLLABLES[int(d)] for d in str(n)) for n in picked]


#: Rows that no job may stumble over: nulls, empty and blank texts, ties, repeated rows, odd characters, a long text.
ODD = [
    (None, "a text without an id has words too"), (None, None), (901, None), (902, ""), (903, " \t\n"), (904, "word"),
    (905, "Two Words"), (906, "two words"), (906, "two words"), (907, "...!?"), (908, "naïve café Ünï 世界 🙂 end"),
    (909, "a\x00b \x0b \x0c\r\n c"), (910, "long " * 30_000 + "tail"), (911, "x" * 50_000),
]
