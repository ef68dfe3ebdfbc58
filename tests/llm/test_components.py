"""Connected components, against a search from every node."""

from __future__ import annotations

import random

from cardlens.llm.components import components


def reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    least = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    return least


def test_smallest_reachable_node(spark):
    rng = random.Random(11)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(55)]
    links += [(100 + i, 101 + i) for i in range(30)] + [(200, 200 + i) for i in range(40)] + links[:9]
    links += [(b, a) for a, b in links[:9]]
    found = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert sorted(found) == sorted(reachable(links).items())
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []
