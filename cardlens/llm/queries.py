"""Ready-made runs of the text jobs over a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, applies one operator to the whole table, and returns ids
with counts and digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.alignment import aligned
from cardlens.llm.decontamination import with_contamination
from cardlens.llm.exact_dedup import exact_duplicates
from cardlens.llm.jaccard_join import near_duplicates
from cardlens.llm.languages import identified, train
from cardlens.llm.mixing import mixed, sized
from cardlens.llm.packing import packed
from cardlens.llm.personal_data import KINDS, excerpts, personal_data
from cardlens.llm.personal_data import train as train_tagger
from cardlens.llm.prefix_tree import prefix_tree, read_back
from cardlens.llm.secrets import findings, update_ledger
from cardlens.llm.sharding import shuffled_shards
from cardlens.llm.token_counts import token_counts
from cardlens.sources.session import cut_lineage, work_path
from cardlens.sources.tables import table_path

#: Tokens that fit the context window of the model in training.
CONTEXT = 4096


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context window."""
    counts = token_counts(read(spark, folder, "documents"), model_file or tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def aligned_documents(spark: SparkSession, folder: str, byte_file: str | None = None,
                      piece_file: str | None = None) -> DataFrame:
    """How the tokens of every document correspond between a byte-level tokenizer and one of pieces."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return aligned(read(spark, folder, "documents"), byte_file or tokenizer_file("byte_bpe_50k.json"),
                   piece_file or tokenizer_file(), digest).withColumnRenamed("groups", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed(read(spark, folder, "documents"), model_file or tokenizer_file())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return mixed(sized(read(spark, folder, "documents"))).drop("row", "source")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffle of the table, with the text's size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = shuffled_shards(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
                       "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    docs = read(spark, folder, "documents")
    found = findings(docs, update_ledger(docs, work_path(spark, "secret-ledger")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    basic = ("assign", "access", "hex")
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
                        F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    docs = read(spark, folder, "documents")
    found = personal_data(docs, train_tagger(excerpts(docs)))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s["by_rule"] & (s["kind"] == kind))

    by_rule = F.filter("found", lambda s: s["by_rule"])
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(by_rule), 256).alias("base_sha256"), listed("found").alias("spans"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    model = train(docs, ~held_out)
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = with_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read(spark, folder, "documents"))


def conversation_digests(turns: DataFrame, model_file: str | None = None) -> DataFrame:
    """What the prefix trees of a table of turns hold for each conversation."""
    return read_back(prefix_tree(turns, model_file or tokenizer_file()))
