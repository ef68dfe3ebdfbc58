"""Invariants and brute-force checks over generated inputs and the sf0.01 tables."""

from __future__ import annotations

import random
import re

import regex
from pyspark.sql import functions as F

from cardlens.functions.patterns import card_matches
from cardlens.functions.status import is_approved
from cardlens.functions.text import WORD_PATTERN, words
from cardlens.operators import approvals, rollups, search
from cardlens.sources.tables import card_txns
from tests.conftest import assert_same_rows, rows_of_spark


def brute_card_match(pattern: str, card: str) -> bool:
    if "*" not in pattern and "?" not in pattern:
        return pattern == card
    rx = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, card, flags=re.S) is not None


def test_card_patterns_match_brute_force(spark):
    rng = random.Random(7)
    cards = ["".join(rng.choice("0129%_") for _ in range(rng.randint(0, 6))) for _ in range(60)]
    patterns = ["".join(rng.choice("0129%_*?") for _ in range(rng.randint(1, 5))) for _ in range(40)]
    df = spark.createDataFrame([(c,) for c in cards], "cc_no string")
    got = df.select("cc_no", *[card_matches(p).alias(f"p{i}") for i, p in enumerate(patterns)]).collect()
    for row in got:
        for i, p in enumerate(patterns):
            assert row[f"p{i}"] == brute_card_match(p, row.cc_no), (p, row.cc_no)


def test_words_match_brute_force(spark):
    rng = random.Random(11)
    pool = "abcXYZéÉßñ019_'. -&/!#"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.w) for r in df.select("i", words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == regex.findall(WORD_PATTERN, t.lower()), t


def test_approved_plus_declined_is_all(spark, sf001):
    tx = card_txns(spark, sf001)
    approved = search.search(tx, is_approved()).count()
    declined = search.declined_transactions(tx).count()
    assert approved + declined == tx.select("txn_id").distinct().count()


def test_last_minute_of_each_hour_holds_the_hour(spark, sf001):
    tx = card_txns(spark, sf001)
    metrics = approvals.approval_hour_to_date(tx)
    hour = F.date_trunc("hour", "time")
    last = metrics.groupBy(hour.alias("h")).agg(F.max_by(F.struct("ttl_txn_hr", "approved_txn_hr"), "time").alias("l"))
    sums = metrics.groupBy(hour.alias("h")).agg(F.sum("ttl_txn_min").alias("t"), F.sum("approved_txn_min").alias("a"))
    bad = last.join(sums, "h").where((F.col("l.ttl_txn_hr") != F.col("t")) | (F.col("l.approved_txn_hr") != F.col("a")))
    assert bad.count() == 0


def test_results_survive_repartitioning(spark, sf001):
    tx = card_txns(spark, sf001)
    shuffled = tx.repartition(13, "merchant")
    for op in (rollups.card_rollup_daily, approvals.approval_by_bin, rollups.merchant_day_totals_of):
        assert_same_rows(rows_of_spark(op(shuffled)), rows_of_spark(op(tx)), label=op.__name__)
