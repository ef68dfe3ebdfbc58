"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cardlens.llm import jaccard_join
from cardlens.llm.jaccard_join import linked, near_duplicates, numbered_sets
from tests.llm.texts import ODD, documents, words


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def brute_force(rows: list[tuple], width: int = 5, percent: int = 75) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and sets[j] and 100 * common >= percent * (len(one) + len(sets[j]) - common):
                group[root(i)] = root(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return out


def corpus(seed: int) -> list[tuple]:
    """Originals with near copies at all distances around the threshold, of small and large sets."""
    rng, rows = random.Random(seed), []
    for size in (3, 5, 6, 9, 14, 25, 40, 44, 60, 90, 200, 400):
        for _ in range(4):
            text = words(rng, size)
            rows.append(" ".join(text))
            for _ in range(5):
                copy = list(text)
                for _ in range(rng.randrange(1 + size // 25)):
                    copy[rng.randrange(len(copy))] = "changed"
                cut = rng.randrange(1 + size // 4)
                rows.append(" ".join(copy[cut:] if rng.random() < 0.5 else copy[:len(copy) - cut]).title())
    rng.shuffle(rows)
    return list(enumerate(rows))


def got(df) -> list[tuple]:
    assert df.columns == ["doc_id", "n_shingles", "component_id"]
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_links_equal_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    assert got(near_duplicates(documents(spark, rows))) == sorted(brute_force(rows), key=repr)


def test_chain_of_copies_in_one_common_passage(spark):
    """Texts that all share a passage, each similar only to its neighbours, stay one component."""
    rng = random.Random(5)
    passage, tail = words(rng, 60), words(rng, 400)
    rows = [(i, " ".join(passage + tail[3 * i:3 * i + 30])) for i in range(60)]
    rows += [(100 + i, " ".join(passage + words(rng, 100))) for i in range(40)]
    assert got(near_duplicates(documents(spark, rows))) == sorted(brute_force(rows), key=repr)


def test_odd_rows(spark):
    assert got(near_duplicates(documents(spark, ODD))) == sorted(brute_force(ODD), key=repr)
    assert got(near_duplicates(documents(spark, []))) == []


def test_one_shared_shingle_links_small_sets(spark):
    # One, two and three runs of five words.
    docs = documents(spark, [(1, "a b c d e"), (2, "a b c d e f"), (3, "v w x y z"), (4, "t u v w x y z")])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, percent=50).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, percent=33).collect()} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_links_of_a_large_group_grow_with_its_texts(spark):
    """60 texts that are all similar have 1,770 pairs; fewer links connect them."""
    text = words(random.Random(7), 200)
    docs = documents(spark, [(i, " ".join(text[:100 + i] + ["changed"] + text[101 + i:])) for i in range(60)])
    sets, _ = numbered_sets(docs)
    pairs = sets.selectExpr("set AS a").join(sets.selectExpr("set AS b")).where("a < b")
    links = [tuple(r) for r in linked(docs, pairs, sets.select("set", "size"), 5, 75).collect()]
    # Each of the 64 meetings of two blocks gives fewer links than it has texts.
    assert len(links) < 16 * 60
    reached = {links[0][0]}
    for _ in range(60):
        reached |= {n for link in links if reached & set(link) for n in link}
    assert len(reached) == 60


def versions(count: int) -> list[tuple]:
    """Versions of one text, about as many similar to each other as not."""
    rng = random.Random(3)
    text, rows = words(rng, 150), []
    for i in range(count):
        copy = list(text)
        for at in rng.sample(range(150), rng.choice((2, 3, 4))):
            copy[at] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(copy)))
    return rows


def test_pairs_written_out_grow_with_the_texts(spark, monkeypatch):
    """120 versions of a text have 7,140 pairs, many of them just not similar."""
    written = []

    def counted(docs, pairs, *rest):
        written.append(pairs.distinct().count())
        return linked(docs, pairs, *rest)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    rows = versions(120)
    assert got(near_duplicates(documents(spark, rows))) == sorted(brute_force(rows), key=repr)
    assert sum(written) < 4 * len(rows)


def test_long_lists_over_many_batches_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SPLIT", 3000)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        rows = versions(60) + [(100 + i, text) for i, text in versions(20)]
        assert got(near_duplicates(documents(spark, rows))) == sorted(brute_force(rows), key=repr)
    finally:
        spark.conf.set(size, before)
