"""Groups of equal texts, with frequent ones split off."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cardlens.llm.exact_dedup import exact_duplicates, frequent
from tests.llm.texts import ODD, documents


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = sorted(ids, key=lambda i: i == keep)[-1:]
        for doc_id in ids:
            out.append((doc_id, keep, len(ids), doc_id in kept and bool(kept), hashlib.sha256(text.encode()).hexdigest()))
            if doc_id in kept:
                kept = []
    return sorted(out, key=repr)


def got(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_groups_with_and_without_frequent_texts(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(("Same", "same", "SAME É", "same é"))) for i in range(300)]
    rows += [(300 + i, f"text {rng.randrange(150)}") for i in range(300)]
    docs = documents(spark, rows + ODD)
    want = brute_force(rows + ODD)
    assert got(exact_duplicates(docs)) == want
    assert got(exact_duplicates(docs, counters=3)) == want


def test_frequent_values_are_found(spark):
    rows = [(i, f"v{i % 3}" if i % 2 else f"rare {i}") for i in range(3000)]
    found = frequent(documents(spark, rows).selectExpr("text AS digest"), counters=20)
    names = {r["digest"] for r in found.collect()}
    assert {"v0", "v1", "v2"} <= names and len(names) <= 20


def test_no_rows(spark):
    assert got(exact_duplicates(documents(spark, []))) == []
