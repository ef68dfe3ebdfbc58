"""Secret scans against the same rules in Python, and the ledger's memory. All credentials here are made up."""

from __future__ import annotations

import re
import tempfile
import time

from cardlens.llm.secrets import RULES, Rule, findings, scan_new, update_ledger
from tests.llm.texts import ODD, documents

KEY = "AKIA" + "ABCDEFGH12345678"
MIXED = "abcdefghijklmnopqrstuvwxyz0123456789"
TEXTS = [
    'password = "hunter2-and-more" and PASSWORD:short then Api_Key: abc123',
    f"id {KEY}, {KEY}XYZ and AKIASHORT", "token=0123456789abcdef0123456789abcdef",
    "é🙂 世界 secret: véry secret='abcdef' 🙂 apikey   :   ZZZZZZ", "secret=token=abcdefgh", "deadbeef" * 3 + "X" + "0" * 23,
    "passwd:" + "a" * 5 + " passwd:" + "a" * 6, "-----BEGIN RSA PRIVATE KEY-----\nabc\n-----END RSA PRIVATE KEY-----",
    f"{KEY}{KEY}", "tokentoken: aaaaaa",
    "ghp_" + MIXED + " ghp_" + "x" * 36, "AIza" + MIXED[:35] + " xoxb-12345-abcdef xoxb-xxxxxxxxxxxx", "sk_live_" + MIXED[:24],
    f"eyJhbGciOi.eyJzdWIiOi.{MIXED[:30]}", "see https://ann:Tr0ub4dor@example.org/a and https://ann:xxxxxxx@example.org",
]


def brute_force(text: str | None) -> list[tuple]:
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.value]) >= rule.least and len(set(m[rule.value])) >= rule.varied:
                found.append((m.start(), order, m.end(), rule.kind))
    return sorted(found)


def got(df) -> list[tuple]:
    return sorted(((r["doc_id"], [tuple(x) for x in r["found"]]) for r in df.collect()), key=repr)


def test_findings_equal_those_of_a_plain_scan(spark):
    rows = list(enumerate(TEXTS)) + [(50, TEXTS[0]), *ODD]
    docs = documents(spark, rows)
    assert got(findings(docs, scan_new(docs))) == sorted(((i, brute_force(t)) for i, t in rows), key=repr)
    assert got(findings(documents(spark, []), scan_new(documents(spark, [])))) == []


def test_only_unseen_pairs_of_text_and_rule_are_scanned(spark):
    first = documents(spark, list(enumerate(TEXTS[:4])))
    ledger = spark.createDataFrame(scan_new(first).collect(), scan_new(first).schema)
    assert ledger.count() == 4 * len(RULES)
    assert scan_new(first, ledger).count() == 0
    both = documents(spark, list(enumerate(TEXTS[:6])))
    assert scan_new(both, ledger).count() == 2 * len(RULES)
    newer = (*RULES[:2], Rule("hex", r"[0-9a-f]{30,}", version=2), *RULES[3:])
    more = scan_new(first, ledger, newer)
    assert {(r["kind"], r["version"]) for r in more.collect()} == {("hex", 2)} and more.count() == 4
    kinds = {x["kind"] for r in findings(first, ledger.unionByName(more), newer).collect() for x in r["found"]}
    assert kinds == {"assign", "access", "hex"}


def test_a_stored_ledger_is_scanned_once(spark):
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    docs = documents(spark, [*enumerate(TEXTS), *ODD])
    first = update_ledger(docs, path).count()
    assert first == update_ledger(docs, path).count() > 0
    assert {s["kind"] for row in findings(docs, update_ledger(docs, path)).collect() for s in row["found"]} == {r.kind for r in RULES}


def test_a_text_with_very_many_findings(spark):
    text = "".join(f"{i:032x} é\n" for i in range(100_000))
    begin = time.monotonic()
    found = scan_new(documents(spark, [(1, text)])).where("kind = 'hex'").first()["spans"]
    assert [(s["start"], s["end"]) for s in found] == [(35 * i, 35 * i + 32) for i in range(100_000)]
    assert time.monotonic() - begin < 60
