"""Personal data: rules against plain patterns, and the network on held-out texts.

All numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardlens.llm import personal_data as pd
from cardlens.llm.queries import document_personal_data
from tests.llm.texts import ODD, documents, words

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", "@x.", "@x.yy", ".", "-", " ", "+", "(", ")", "1", "22", "255", "256", "0001", "1.2.3.4", "4111 1111 1111 1111",
              "79927398713", "+1 (555) 555-0100", "é", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        want = [(*m.span(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if fits(kind, m[0])]
        assert pd.by_rules(text) == sorted(want, key=lambda s: (s[0], pd.KINDS.index(s[2]))), text


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    return pd.train([" ".join(words(rng, 40))[:pd.EXCERPT] for _ in range(1500)], epochs=10)


#: Forms that no rule states.
HIDDEN = [("card", "4929 1234 5678 9012"), ("card", "4929123456789012"), ("card", "4929.1234.5678.9012"), ("phone", "(555) 555-0100"),
          ("phone", "555-555-0100"), ("email", "mira.lo(at)example.com"), ("email", "ren7 [at] shavo [dot] org"), ("ip", "10[.]20[.]30[.]40")]


def test_forms_beyond_the_rules_are_found_anywhere(model):
    rng, found, exact, count = random.Random(3), 0, 0, 0
    texts, at = [], []
    for kind, form in HIDDEN * 30:
        form = re.sub("[0-9]", lambda m: str(rng.randrange(1, 10)) if kind != "ip" else m[0], form)
        before = " ".join(words(rng, rng.randrange(1, 120)))
        texts.append(f"{before} {form} {' '.join(words(rng, rng.randrange(1, 120)))}")
        at.append((len(before) + 1, len(before) + 1 + len(form), kind))
    for text, (start, end, kind), spans in zip(texts, at, pd.by_network(texts, model)):
        if pd.by_rules(text):
            continue
        count += 1
        found += any(s < end and start < e for s, e, _ in spans)
        exact += (start, end, kind) in spans
    assert count > 200 and found >= 0.95 * count and exact >= 0.8 * count


def test_plain_texts_are_left_alone(model):
    rng = random.Random(4)
    plain = ["version 3.0 of 2024-05-17", "at 10:45:00 for $1,250.00", "Licensed under CC BY-NC 4.0.", "order 73512 | 46 | 9.5%",
             "token = \"a5a6b8714a59bfca3cab47224b862a3bee98dc2b\""]
    texts = [f"{' '.join(words(rng, 60))} {rng.choice(plain)} {' '.join(words(rng, 60))}" for _ in range(300)]
    assert sum(bool(s) for s in pd.by_network(texts, model)) <= 6


def test_odd_rows(spark, model):
    rows = ODD + [(920, "mail a.b@example.com, or +1 555 555 0100"), (920, "mail a.b@example.com, or +1 555 555 0100"),
                  (921, "9" * 40_000), (922, "a@" * 20_000), (923, "1.2.3.4 " * 5000)]
    got = pd.personal_data(documents(spark, rows), model).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(i) for i, _ in rows)
    by_id = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["found"] if s["by_rule"]] for r in got}
    assert by_id == {i: pd.by_rules(t or "") for i, t in rows}
    assert len(by_id[923]) == 5000 and len(by_id[920]) == 2
    assert pd.personal_data(documents(spark, []), model).collect() == []


def test_training_reads_a_bounded_sample(spark):
    rows = [(i, f"text {i} " * 50) for i in range(900)] + ODD
    found = pd.excerpts(documents(spark, rows), sample=100)
    assert 50 < len(found) < 200 and max(map(len, found)) <= pd.EXCERPT
    assert pd.excerpts(documents(spark, [])) == []
    assert isinstance(pd.train([], epochs=1).letters, np.ndarray)


def test_counts_and_digests_of_documents(spark, sf0001):
    got = {r["doc_id"]: r for r in document_personal_data(spark, sf0001).collect()}
    docs = pq.read_table(f"{sf0001}/documents.parquet").to_pylist()
    assert len(got) == len(docs)
    for doc in docs:
        spans, row = pd.by_rules(doc["text"] or ""), got[doc["doc_id"]]
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        count = Counter(kind for *_, kind in spans)
        assert [row[f"n_{kind}"] for kind in pd.KINDS] == [count[kind] for kind in pd.KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(","))
