"""The external shuffle: nothing is lost, shards are equal and the order is random."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cardlens.llm.sharding import shuffled_shards
from tests.llm.texts import ODD, documents


@pytest.mark.parametrize("bucket_bytes", [16 << 20, 2000])
def test_shards_are_whole_equal_and_gapless(spark, bucket_bytes):
    rows = [(i, f"text {i % 50}") for i in range(1003)] + ODD
    docs = documents(spark, rows)
    out = shuffled_shards(docs, shards=16, bucket_bytes=bucket_bytes)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    found = out.collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    assert {(r["key_"], r["bucket_"]) for r in found} == {(r["key_"], r["bucket_"]) for r in docs.collect()}
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    counts = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(16)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_same_seed_same_places_and_other_seed_others(spark):
    rows = [(i, "same") for i in range(400)]

    def places(order: int, seed: int) -> dict:
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffled_shards(documents(spark, rows[::order]), 4, seed).collect()}

    first = places(1, 1)
    assert places(-1, 1) == first
    other = places(1, 2)
    assert sum(other[i] == p for i, p in first.items()) < 20
    # Neighbours of the input land anywhere.
    follows = sum(first.get(i + 1) == (shard, slot + 1) for i, (shard, slot) in first.items())
    assert follows < 10


def test_copies_of_a_document_are_scattered(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(400)]).selectExpr("*", "explode(array(1, 2, 3)) AS copy")
    shards = defaultdict(set)
    for r in shuffled_shards(docs, shards=16, bucket_bytes=1000, repeat="copy").collect():
        shards[r["doc_id"]].add(r["shard"])
    # Three places at random are in one of 16 shards once in 256 times.
    assert sum(len(s) == 1 for s in shards.values()) < 20


def test_no_rows(spark):
    assert shuffled_shards(documents(spark, [])).collect() == []
    assert [(r["shard"], r["slot"]) for r in shuffled_shards(documents(spark, [(None, None)])).collect()] == [(0, 0)]
