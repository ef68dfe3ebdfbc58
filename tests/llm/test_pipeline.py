"""Stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.texts import ODD, documents

PASSAGE = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def after(stage, spark, folder, rows: list[tuple]) -> Counter:
    """What a stage leaves of the rows, as (doc_id, text), after a look at the other columns."""
    docs = documents(spark, rows).withColumns({"copies": F.lit("c"), "number": F.lit("n"), "rejected": F.lit("r")})
    out = stage(spark, docs, folder).drop(pipeline.REPEAT)
    assert out.columns == docs.columns
    found = out.collect()
    assert {(r["score"], r["copies"], r["number"], r["rejected"], r["row"]) for r in found} <= {("d", "c", "n", "r", 7)}
    return Counter((r["doc_id"], r["text"]) for r in found)


def test_language_stage_keeps_other_columns(spark, folder):
    rows = [(*r, "en", None) for r in ODD]
    found = after(pipeline.known_language, spark, folder, rows)
    assert found and found <= Counter(r for r in ODD if r[1] and any(c.isalpha() for c in r[1]))


def test_without_labels_every_document_stays(spark, folder):
    assert after(pipeline.known_language, spark, folder, ODD) == Counter(ODD)


def test_one_row_of_near_copies_stays(spark, folder):
    rows = [*ODD, (None, PASSAGE), (None, PASSAGE), (5, PASSAGE), (5, PASSAGE), (6, PASSAGE), (None, "no id"), (None, "no id")]
    want = Counter(ODD) + Counter([(5, PASSAGE), (None, "no id")])
    # Capitals do not tell words apart.
    want -= Counter([(906, "two words")] * 2)
    assert after(pipeline.one_of_near_copies, spark, folder, rows) == want


def test_benchmark_passages_go_without_an_id_too(spark, folder):
    leaks = [(None, f"see {PASSAGE}"), (906, PASSAGE)]
    assert after(pipeline.without_benchmarks, spark, folder, ODD + leaks) == Counter(ODD)


def test_mix_counts_every_row_by_itself(spark, folder):
    # One source gets its own size: every row with words stays once.
    rows = [*ODD, (906, "two words"), (None, "another text without an id")]
    want = Counter(r for r in rows if r[1] and r[1].strip())
    assert after(pipeline.weighted_mix, spark, folder, rows) == want


def test_sharding_keeps_every_row(spark, folder):
    docs = documents(spark, ODD)
    assert Counter((r["doc_id"], r["text"]) for r in pipeline.training_shards(spark, docs, folder).collect()) == Counter(ODD)
