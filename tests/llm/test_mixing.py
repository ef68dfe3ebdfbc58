"""Source mixes: targets, quotas and what is taken of each document."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardlens.llm.mixing import mixed, quotas, sized, targets
from tests.llm.texts import ODD, documents


def brute_targets(sizes: dict, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> dict:
    """Shares the total by weight and lowers sources to their limit until none is above it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        free = [s for s in order if s not in full]
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > repeats * sizes[s]]
        if not above:
            return full | share
        full |= {s: repeats * sizes[s] for s in above}


SOURCES = [
    {"web": 900, "books": 40, "code": 60, None: 30, "": 20},
    {"a": 500, "b": 1, "c": 1, "d": 1},
    {"only": 77},
    {"B": 100, "a": 100, "é": 100, "z": 400},
]


@pytest.mark.parametrize("sources", SOURCES)
def test_mix_meets_its_targets(spark, sources):
    rng, rows = random.Random(1), []
    for source, count in sources.items():
        rows += [(len(rows) + i, "word " * rng.choice((1, 5, 30, 200)), None, source) for i in range(count)]
    sizes = sized(documents(spark, rows))
    out = mixed(sizes).collect()
    own, taken, copied = Counter(), Counter(), Counter()
    for r in out:
        own[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        copied[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["copies"] <= 3
    want = brute_targets(own)
    assert {r["source"]: pytest.approx(r["target"]) for r in targets(sizes).collect()} == want
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.01 * target + 3
        assert abs(copied[source] - target) <= 0.15 * target + 600
    again = {r["doc_id"]: r["taken"] for r in mixed(sized(documents(spark, rows[::-1]))).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in out}


def test_small_sources_meet_their_targets_in_a_large_mix(spark):
    sources = {"a": [7] * 10, "b": [30] * 5, "c": [300] * 10, "d": [3], "z": [1_000_000] * 40}
    rows = [(source, size) for source, sizes in sources.items() for size in sizes]
    sizes = spark.createDataFrame([(i, i, i, *r) for i, r in enumerate(rows)],
                                  "row long, doc_id long, print long, source string, size long")
    found = mixed(sizes).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(found) == len(sources)
    for r in found:
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.01)


def test_each_shard_keeps_the_weights(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.choice((1, 5, 30, 200)), None, rng.choice("aabbbbbbc")) for i in range(400)]
    words, target = Counter(), {}
    for r in mixed(sized(documents(spark, rows)), block=10, shards=4).collect():
        assert sum(s["words"] for s in r["shards"]) == r["taken"]
        target[r["source"]] = r["target"]
        words.update({(r["source"], s["shard"]): s["words"] for s in r["shards"]})
    assert len(words) == 12
    for (source, _), count in words.items():
        assert abs(count - target[source] / 4) <= 30


def test_copies_do_not_depend_on_partitions(spark):
    rows = [(i % 150 or None, "word " * (i % 40), None, "ab"[i % 3 % 2]) for i in range(600)]

    def copies(parts: int) -> Counter:
        out = mixed(sized(documents(spark, rows).repartition(parts))).collect()
        return Counter((r["doc_id"], r["source"], r["size"], r["taken"], r["copies"]) for r in out)

    assert copies(1) == copies(7)


def test_quotas_follow_the_highest_quotients(spark):
    shares = {"a": 530.0, "b": 240.0, "c": 230.0}
    df = spark.createDataFrame([(s, t, 1000) for s, t in shares.items()], "source string, target double, available long")
    won = Counter()
    for _ in range(57):
        won[max(shares, key=lambda s: shares[s] / (2 * won[s] + 1))] += 1
    rows = quotas(df, blocks=57, shards=4).collect()
    got = Counter()
    for r in rows:
        got[r["source"]] += r["quota"]
    assert got == won
    assert {r["shard"] for r in rows} == {0, 1, 2, 3}


def test_every_shard_takes_the_next_run_of_quotients(spark):
    rng = random.Random(4)
    shares = {f"s{i:02}": rng.choice((0.5, 3.0, 3.0, 40.0, 900.0)) for i in range(40)}
    df = spark.createDataFrame([(s, t, 1000) for s, t in shares.items()], "source string, target double, available long")
    ranked = sorted((-t / (2 * k + 1), s, k) for s, t in shares.items() for k in range(1000))[:997]
    want = Counter((s, i * 5 // 997) for i, (_, s, _) in enumerate(ranked))
    assert {(r["source"], r["shard"]): r["quota"] for r in quotas(df, blocks=997, shards=5).collect()} == want


def test_odd_rows(spark):
    rows = [(*r, None, s) for r, s in zip(ODD, ["a", None, "b"] * 5)]
    out = mixed(sized(documents(spark, rows))).collect()
    assert len(out) == len(rows)
    assert all(r["taken"] <= 3 * r["size"] for r in out)
    assert mixed(sized(documents(spark, []))).collect() == []
    blank = mixed(sized(documents(spark, [(1, None, None, "a"), (2, " ", None, None)]))).collect()
    assert [(r["size"], r["taken"], r["target"]) for r in blank] == [(0, 0, 0.0)] * 2
