"""Benchmark passages in documents, against a search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from cardlens.llm.decontamination import contamination, with_contamination
from tests.llm.texts import ODD, documents, words


def split(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(rows: list[tuple], items: list[tuple], width: int = 10) -> list[tuple]:
    out = []
    for doc_id, text in rows:
        found, hit, ids = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            for at in range(max(1, len(item) - width + 1) if item else 0):
                window = item[at:at + width]
                for begin in range(len(found) - len(window) + 1):
                    if found[begin:begin + len(window)] == window:
                        hit.update(range(begin, begin + len(window)))
                        ids.add(str(item_id))
        out.append((doc_id, len(found), len(hit), sorted(ids)))
    return sorted(out, key=repr)


def got(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("block", [50_000, 7])
def test_hits_equal_those_of_a_full_search(spark, block):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, rng.choice((1, 4, 10, 11, 25)), 60))) for i in range(12)]
    items += [(50, items[3][1]), (51, None), (52, "?!"), (53, "la " * 14)]
    rows = []
    for i in range(60):
        parts = [" ".join(words(rng, rng.randrange(40), 60))]
        if i % 3 == 0:
            passage = rng.choice(items)[1] or ""
            parts += [passage.upper(), " - ".join(passage.split()[2:]), passage]
        rows.append((i, " ".join(parts)))
    rows += [(70, "la " * 30), (71, "la " * 9)]
    docs, bench = documents(spark, rows), documents(spark, items).withColumnRenamed("doc_id", "item_id")
    want = brute_force(rows, items)
    assert got(with_contamination(docs, bench)) == want
    some = contamination(docs, bench, block=block).select("doc_id", "n_hit", "item_ids")
    assert got(some) == sorted([(d, n, ids) for d, _, n, ids in want if n], key=repr)


def test_odd_rows(spark):
    rows = [r for r in ODD if r[0] not in (906, 910)]
    bench = documents(spark, [(1, "Two words"), (2, None), (3, "")]).withColumnRenamed("doc_id", "item_id")
    assert got(with_contamination(documents(spark, rows), bench)) == brute_force(rows, [(1, "Two words")])
    assert got(with_contamination(documents(spark, []), bench)) == []
    assert {r["n_hit"] for r in with_contamination(documents(spark, rows), bench.limit(0)).collect()} == {0}


def test_words_are_counted_with_the_search(spark):
    """The stored search tells how long each text is, so no text is split again for it."""
    docs = documents(spark, [(1, "One two, three"), (1, "One two, three"), (2, None), (None, "Été A1")])
    bench = documents(spark, [(1, "two three")]).withColumnRenamed("doc_id", "item_id")
    counted = with_contamination(docs, bench)
    assert "regexp" not in counted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(((r["doc_id"], r["n_words"]) for r in counted.collect()), key=repr) == [(1, 3), (1, 3), (2, 0), (None, 2)]
