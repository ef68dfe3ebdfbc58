"""From raw documents to shuffled training shards, in stages.

Each stage takes (spark, docs, folder), the folder being that of the companion tables, and
works on all that the one before kept. ``run`` writes each stage's result as Parquet
in the shared work folder and reads it again, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.decontamination import contamination
from cardlens.llm.frames import numbered
from cardlens.llm.jaccard_join import near_duplicates
from cardlens.llm.languages import identified, train
from cardlens.llm.mixing import mixed, sized
from cardlens.llm.queries import read
from cardlens.llm.sharding import shuffled_shards
from cardlens.sources.session import cut_lineage, work_path

#: Column that numbers the copies of a document in the mix, for the shuffle. The shards do not have it.
REPEAT = "mix_repeat_"


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a number of its own.

    Stages decide by that number, as rows may share an id or have none. No column of theirs meets one of a stage.
    """
    return numbered(docs.select(F.struct("*").alias("doc")), "number")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language is not recognised: without letters, or too unlike any learned one.

    Without a labelled text there is nothing to learn from, and all documents stay.
    """
    model = train(docs)
    if model is None:
        return docs
    others = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("others")
    known = identified(docs.select("text", others), model).where("NOT rejected")
    return known.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; one without an id if none has any."""
    rows = numbered_rows(docs)
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("number"), F.col("component_id").alias("group"))
    groups = cut_lineage(groups.join(rows.select(
        "number", F.struct(F.col("doc.doc_id").isNull().alias("missing"), "doc.doc_id",
                           F.xxhash64("doc.text").alias("hash"), "number").alias("order")), "number"))
    kept = groups.groupBy("group").agg(F.min("order")["number"].alias("kept"))
    copies = groups.join(kept, "group").where("number != kept").select("number")
    return rows.join(copies, "number", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = numbered_rows(docs)
    leaked = contamination(rows.select(F.col("number").alias("doc_id"), "doc.text"), read(spark, folder, "benchmark"))
    return rows.join(leaked.select(F.col("doc_id").alias("number")), "number", "left_anti").select("doc.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out whole documents so that sources come near their target weights."""
    rows = numbered_rows(docs.drop(REPEAT))
    copies = mixed(sized(rows.select("number", "doc.doc_id", "doc.source", "doc.text"), "number")).where("copies > 0")
    return (rows.join(copies.select(F.col("row").alias("number"), "copies"), "number")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(REPEAT))
            .select("doc.*", REPEAT))


def training_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot in a shuffle of the whole table."""
    return shuffled_shards(docs, repeat=REPEAT if REPEAT in docs.columns else None).drop(REPEAT)


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_mix),
    ("sharding", training_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the documents of a folder of tables and returns the last result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
