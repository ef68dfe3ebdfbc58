"""Published results of the original demo, reproduced from its seed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlens.operators import approvals, dashboard, facets, rollups, search
from tests.rows import SEEDS, ts, txns


@pytest.fixture(scope="module")
def seeds(spark):
    return txns(spark, SEEDS)


def ids(df):
    return sorted(r["txn_id"] for r in df.select("txn_id").collect())


def test_hourly_rollup_golden(seeds):
    got = {(r.cc_no, r.hour): (r.total_amount, r.min_amount, r.max_amount, r.total_count)
           for r in rollups.card_rollup_hourly(seeds).collect()}
    assert got == {
        ("1234123412341234", 2016030911): (200.0, 200.0, 200.0, 1),
        ("1234123412341234", 2016031721): (200.0, 200.0, 200.0, 1),
        ("1234123412341235", 2016030911): (1200.0, 400.0, 800.0, 2),
        ("1234123412341236", 2016030911): (750.0, 750.0, 750.0, 1),
        ("1234123412341237", 2016030912): (1500.0, 1500.0, 1500.0, 1),
    }


def test_yearly_rollup_golden(seeds):
    got = {(r.cc_no, r.year): (r.total_amount, r.min_amount, r.max_amount, r.total_count, r.avg_amount)
           for r in rollups.card_rollup_yearly(seeds).collect()}
    assert got == {
        ("1234123412341234", 2016): (400.0, 200.0, 200.0, 2, 200.0),
        ("1234123412341235", 2016): (1200.0, 400.0, 800.0, 2, 600.0),
        ("1234123412341236", 2016): (750.0, 750.0, 750.0, 1, 750.0),
        ("1234123412341237", 2016): (1500.0, 1500.0, 1500.0, 1, 1500.0),
    }


def test_seed_searches(seeds):
    assert ids(search.transactions_over(seeds, 800)) == ["876302", "982538"]
    assert ids(search.transactions_with_status(seeds, "REJECTED")) == ["876354"]
    assert ids(search.fraud_by_card(seeds, "123412*")) == ["763629", "876354"]
    assert ids(search.fraud_in_last(seeds, "day", "2016-03-18 00:00:00")) == ["763629"]
    assert ids(search.search_text(seeds, "notes", "good")) == ["098765", "876354"]
    assert ids(search.search_items(seeds, "trousers", 110)) == ["098765", "763629"]


def test_seed_counts(seeds):
    d = facets.distinct_counts(seeds).collect()[0]
    assert (d.cards, d.merchants) == (4, 5)
    assert {(r.value, r["count"]) for r in facets.facet_counts(seeds, "cc_provider").collect()} == {
        ("VISA", 4), ("AMEX", 1), ("MASTERCARD", 1)}
    b = approvals.approval_by_bin(seeds).collect()
    assert [(r.bin, r.total, r.approved) for r in b] == [("123412", 6, 5)]
    pie = [(r.value, r.total_amount) for r in dashboard.amount_by_status(seeds).collect()]
    assert pie == [("APPROVED", 3450.0), ("REJECTED", 400.0)]


# Minute counts and the expected hour-to-date totals across midnight.
MINUTES = [
    ("2016-12-02 23:43", 333, 319, 333, 319, 95.7958), ("2016-12-02 23:44", 329, 309, 662, 628, 94.86405),
    ("2016-12-02 23:45", 359, 341, 1021, 969, 94.90695), ("2016-12-02 23:46", 334, 315, 1355, 1284, 94.76015),
    ("2016-12-02 23:47", 371, 351, 1726, 1635, 94.72769), ("2016-12-02 23:48", 359, 341, 2085, 1976, 94.77218),
    ("2016-12-02 23:49", 345, 324, 2430, 2300, 94.65021), ("2016-12-02 23:50", 349, 327, 2779, 2627, 94.53041),
    ("2016-12-02 23:51", 349, 331, 3128, 2958, 94.56522), ("2016-12-02 23:52", 380, 361, 3508, 3319, 94.61231),
    ("2016-12-02 23:53", 345, 324, 3853, 3643, 94.5497), ("2016-12-02 23:54", 366, 350, 4219, 3993, 94.64328),
    ("2016-12-02 23:55", 345, 327, 4564, 4320, 94.65381), ("2016-12-02 23:56", 375, 354, 4939, 4674, 94.63454),
    ("2016-12-02 23:57", 334, 318, 5273, 4992, 94.67097), ("2016-12-02 23:58", 344, 322, 5617, 5314, 94.60566),
    ("2016-12-02 23:59", 343, 326, 5960, 5640, 94.63087), ("2016-12-03 00:00", 368, 356, 368, 356, 96.73913),
    ("2016-12-03 00:01", 339, 325, 707, 681, 96.32249), ("2016-12-03 00:02", 355, 340, 1062, 1021, 96.13936),
    ("2016-12-03 00:03", 352, 338, 1414, 1359, 96.11033),
]


def test_hour_to_date_golden(spark):
    rows = [(ts(m + ":00"), t, a) for m, t, a, *_ in MINUTES]
    minutes = spark.createDataFrame(rows, "time timestamp, ttl_txn_min bigint, approved_txn_min bigint")
    got = approvals.hour_to_date(minutes).orderBy("time").collect()
    assert len(got) == 21
    for r, (_, _, _, th, ah, rate) in zip(got, MINUTES):
        assert (r.ttl_txn_hr, r.approved_txn_hr) == (th, ah)
        assert abs(r.approved_rate_hr - rate) < 1e-4


def test_rate_full_precision(spark):
    df = spark.createDataFrame([(365, 386), (13059, 13706)], "a bigint, n bigint")
    got = [r.r for r in df.select(approvals.rate("a", "n").alias("r")).collect()]
    assert got == [94.55958549222798, 95.27943966146213]


def test_seed_approval_metrics_cover_every_minute(seeds):
    metrics = approvals.approval_metrics(seeds)
    first, last = metrics.agg(F.min("time"), F.max("time")).collect()[0]
    assert (first, last) == (ts("2016-03-09 11:04:00"), ts("2016-03-17 21:04:00"))
    assert metrics.count() == int((last - first).total_seconds() // 60) + 1
