"""Removal of benchmark passages from training text, as a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document can hold
a window only if it holds all of its words, so it is enough to look for one of
them: the one that the corpus uses least. Where a document has that word, the
window can begin at one place only. It must fit into the document there, and the
words at that place must be the window's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import ascii_lower
from cardlens.sources.session import cut_lineage

#: Consecutive words that count as a copied passage.
WINDOW = 10
#: Windows that are broadcast at once, about 10 MB; more are joined in several blocks.
BLOCK = 50_000
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"


def words(text: str | Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, ``A``-``Z`` in lower case; none for null."""
    found = F.regexp_extract_all(ascii_lower(F.col(text) if isinstance(text, str) else text), F.lit(_WORD), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Distinct windows of the items' words, and the items they are from: item_id, words."""
    last = F.greatest(F.size("all") - width, F.lit(0))
    return (items.select("item_id", words("text").alias("all")).where(F.size("all") > 0)
            .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("all", i + 1, width)))
                    .alias("words")).distinct())


def rarest_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """window, words, rare and at: each distinct window's rarest word in the corpus and its first place.

    Every document counts. ``wanted`` comes from ``windows``.
    """
    distinct = wanted.select("words").distinct().withColumn("window", F.xxhash64("words"))
    vocabulary = distinct.select(F.explode("words").alias("word")).distinct()
    # Counted before the join, so that a word in every text is shuffled once per task. A semi join would move below the count.
    uses = (docs.select(F.explode(words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
            .join(vocabulary, "word"))
    ranked = (distinct.select("window", "words", F.posexplode("words").alias("at", "word"))
              .join(uses, "word", "left"))
    first = F.min(F.struct(F.coalesce("uses", F.lit(0)), "word", "at")).alias("first")
    return (ranked.groupBy("words").agg(first)
            .select("words", F.col("first.word").alias("rare"), F.col("first.at").alias("at")))


def _passages(docs: DataFrame, wanted: DataFrame, block: int = BLOCK, ends: bool = False) -> DataFrame:
    """doc_id, begin and words of every place where a document holds a wanted window.

    With ``ends``, each document also has a row without words that begins after its last word.
    """
    anchors = rarest_words(docs, wanted)
    found = words("text")
    if ends:
        # No word is empty, so this one stands for the end only.
        nothing = F.array().cast("array<string>")
        anchors = anchors.unionByName(docs.sparkSession.range(1).select(
            nothing.alias("words"), F.lit("").alias("rare"), F.lit(0).alias("at")))
        found = F.array_append(found, F.lit(""))
    anchors = cut_lineage(anchors)
    text = docs.select("doc_id", found.alias("all")).select("doc_id", "all", F.posexplode("all").alias("place", "word"))
    begin = F.col("place") - F.col("at")
    here = ((F.col("word") == F.col("rare")) & (begin >= 0) & (begin + F.size("words") <= F.size("all"))
            & (F.slice("all", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words")))
    blocks = max(1, -(-anchors.count() // block))
    parts = [anchors if blocks == 1 else anchors.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)
             for i in range(blocks)]
    return cut_lineage(reduce(DataFrame.unionAll, (
        text.join(F.broadcast(part), here).select("doc_id", begin.alias("begin"), "words") for part in parts)))


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """One row per document with a benchmark passage: doc_id, n_hit and item_ids.

    A passage is ``width`` consecutive words of an item, or the whole of a shorter item. ``n_hit`` counts the
    document's words inside any passage, and ``item_ids`` lists the items they are from, as sorted
    strings. Items without words match nothing, and items without an id are not listed. Rows that
    share a doc_id count as one document. Other columns are ignored.
    """
    wanted = cut_lineage(windows(items, width))
    return _hits(_passages(docs, wanted, block), wanted)


def _hits(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, n_hit and item_ids of the documents with passages."""
    reached = Window.partitionBy("doc_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.size("words")
    hit = (found.select("doc_id", "begin", end.alias("end"))
           .withColumn("covered", F.coalesce(F.max("end").over(reached), F.lit(0)))
           .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "covered"))).alias("n_hit")))
    listed = (found.select("doc_id", "words").distinct().join(wanted, "words")
              .groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return hit.join(listed, F.col("doc_id").eqNullSafe(F.col("of"))).drop("of")


def with_contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit and item_ids of every document; see ``contamination``."""
    wanted = cut_lineage(windows(items, width))
    places = _passages(docs, wanted, ends=True)
    found = _hits(places.where(F.size("words") > 0), wanted).withColumnRenamed("doc_id", "of")
    counted = places.where(F.size("words") == 0).select("doc_id", F.col("begin").cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
