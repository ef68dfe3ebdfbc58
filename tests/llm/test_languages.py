"""Language identification on held-out texts of made-up languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardlens.llm.languages import identified, train
from tests.llm.texts import ODD, documents

LANGUAGES = {
    "aa": ("the", "ing", "ough", "and", "ment", "ship"), "bb": ("sch", "ung", "der", "keit", "ein", "auf"),
    "cc": ("ción", "los", "que", "ado", "mente", "ñas"), "dd": ("に", "は", "です", "世界", "ます", "語"),
}


def corpus(count: int, seed: int = 1) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        lang = rng.choice(list(LANGUAGES))
        text = ["".join(rng.choices(LANGUAGES[lang], k=rng.randrange(1, 4))) for _ in range(rng.choice((3, 20, 200)))]
        rows.append((i, " ".join(text), lang, None))
    return rows


def test_held_out_accuracy_and_calibration(spark):
    docs = documents(spark, corpus(900))
    model = train(docs, F.col("doc_id") % 3 != 1)
    out = identified(docs, model).where("doc_id % 3 = 1").collect()
    right = sum(r["lang_pred"] == r["lang"] for r in out)
    assert right >= 0.97 * len(out)
    assert sum(r["rejected"] for r in out) <= 0.03 * len(out)
    assert all(0 <= r["score"] <= 1 for r in out)


def test_labels_and_ids_are_no_inputs(spark):
    docs = documents(spark, corpus(300))
    model = train(docs)
    plain = identified(docs, model).select("text", "lang_pred", "score")
    changed = identified(docs.withColumns({"lang": F.lit("zz"), "doc_id": F.lit(0)}), model).select("text", "lang_pred", "score")
    assert sorted(plain.collect()) == sorted(changed.collect())


def test_odd_rows(spark):
    model = train(documents(spark, corpus(200) + ODD))
    out = identified(documents(spark, ODD), model)
    assert out.count() == len(ODD)
    unknown = {r["doc_id"] for r in out.where("lang_pred = 'und' AND rejected AND score = 0").collect()}
    assert unknown == {None, 901, 902, 903, 907}
    assert train(documents(spark, ODD)) is None
    assert {r["lang_pred"] for r in identified(documents(spark, ODD), None).collect()} == {"und"}
    assert identified(documents(spark, []), model).collect() == []
