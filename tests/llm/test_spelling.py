"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardlens.llm.spelling import common_words, spelling_variants, word_runs
from tests.llm.texts import ODD, documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] is not None else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_counts() -> dict[str, int]:
    """Short words over few letters, so that repeated letters, ties and long chains of forms occur."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abéß") for _ in range(rng.randrange(1, 8))) for _ in range(500)}
    chain = {"a" * n + "zzzz": 1 << n for n in range(1, 12)}
    return {w: rng.choice((1, 2, 3, 4, 8, 100)) for w in words} | chain | {"🙂🙂x": 5, "🙂x": 50}


def test_every_pair_is_found(spark):
    counts = made_up_counts()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, key string").repartition(3)
    assert {tuple(r) for r in spelling_variants(words).collect()} == by_brute_force(counts)


def test_words_of_odd_documents(spark):
    rows = ODD + [(920, "Straße STRASSE strasse Straßen " * 3), (921, "naïve Naïve NAÏVE it's")]
    got = {r["word"]: r["n"] for r in common_words(word_runs(documents(spark, rows))).collect()}
    assert got == {"words": 4, "naïve": 3, "strasse": 6, "straße": 3, "straßen": 3}
    counts = Counter(got)
    found = spelling_variants(common_words(word_runs(documents(spark, rows))))
    assert {tuple(r) for r in found.collect()} == by_brute_force(counts)


def test_no_words(spark):
    none = common_words(word_runs(documents(spark, [])))
    assert spelling_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(none, ratio=1)
