"""Edge cases of the semantics: calendar, gaps, status, periods, parsing, patterns, ties."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardlens.functions.periods import period_start, range_bucket_count
from cardlens.operators import approvals, dashboard, facets, ingest, rollups, search
from cardlens.operators.dedup import latest_per_key, newest_unique
from cardlens.sources.maintenance import expire_rows
from tests.rows import messages, txns


def test_calendar_from_time_not_stored_columns(spark):
    # Stored month 0 and hour 9 as a stream writer would leave them for 21:10 on 5 December.
    tx = txns(spark, [dict(txn_time="2024-12-05 21:10:00", month=11, hour=9),
                      dict(txn_time="2024-01-05 09:10:00", month=0, hour=9)])
    cal = {r.txn_time.month: (r.month, r.hour, r.date_text) for r in ingest.derive_calendar(tx).collect()}
    assert cal == {12: (12, 21, "20241205"), 1: (1, 9, "20240105")}
    hours = sorted(r.hour for r in rollups.card_rollup_hourly(tx).collect())
    assert hours == [2024010509, 2024120521]


def test_hour_to_date_carries_over_gaps_and_restarts_on_the_hour(spark):
    tx = txns(spark, [dict(txn_time="2025-01-01 10:57:10"), dict(txn_time="2025-01-01 10:59:10", status="Rejected"),
                      dict(txn_time="2025-01-01 11:00:10")])
    m = {r.time.strftime("%H:%M"): r for r in approvals.approval_metrics(tx).collect()}
    assert list(m) == ["10:57", "10:58", "10:59", "11:00"]
    assert (m["10:58"].ttl_txn_min, m["10:58"].approved_rate_min, m["10:58"].ttl_txn_hr) == (0, 0.0, 1)
    assert (m["10:59"].ttl_txn_hr, m["10:59"].approved_txn_hr) == (2, 1)
    assert (m["11:00"].ttl_txn_hr, m["11:00"].approved_txn_hr) == (1, 1)


def test_one_per_card_keeps_latest(spark):
    tx = txns(spark, [dict(txn_time="2025-01-01 10:00:00", amount=5.0),
                      dict(txn_time="2025-01-01 12:00:00", amount=7.0)])
    full = rollups.merchant_day_report(tx, broadcast_bytes=0).collect()
    assert {r.total_count for r in full} == {2}
    one = rollups.merchant_day_report(tx, one_per_card=True, broadcast_bytes=0).collect()
    assert [(r.amount, r.total_count, r.total_amount) for r in one] == [(7.0, 1, 7.0)]


def test_status_variants(spark):
    tx = txns(spark, [dict(status="Approved"), dict(status="APPROVED"), dict(status="Rejected"), dict(status=None),
                      dict(status="approved ")])
    assert search.transactions_with_status(tx, "rejected").count() == 1
    assert search.declined_transactions(tx).count() == 2
    counts = {r.status: r["count"] for r in facets.status_counts(tx).collect()}
    assert counts == {"APPROVED": 3, "REJECTED": 1}


def test_in_last_is_inclusive_and_open_ended(spark):
    tx = txns(spark, [dict(txn_time="2025-02-14 00:00:00", tags=["Fraudulent"]),
                      dict(txn_time="2025-02-16 00:00:00", tags=["fraudulent"]),
                      dict(txn_time="2025-02-13 23:59:59.999", tags=["Fraudulent"])])
    assert search.fraud_in_last(tx, "day", "2025-02-15 00:00:00").count() == 2


def test_calendar_month_step_clamps():
    assert period_start("2024-03-31 00:00:00", "month") == datetime(2024, 2, 29)
    assert period_start("2025-03-01 00:00:00", "year") == datetime(2024, 3, 1)


def test_item_parsing(spark):
    df = messages(spark, [
        "4000000000000001;4000;2025-01-01 10:00:00.5;t1;Shop;;DE;a->1.50,b->2,a->3.25;6.75;50",
        "4000000000000002;4000;2025-01-01 10:00:00.5;t2;Shop;;DE;junk,x->abc,y->NaN;1.00;50",
    ])
    got = {r.msg_offset: r["items"] for r in ingest.parse_items(df).collect()}
    assert got == {0: {"a": 3.25, "b": 2.0}, 1: None}


def test_bad_messages_are_set_aside(spark):
    good = "0042000000001001;0042;2024-12-05 21:15:48.56;t-1;Fern & Oak;;DE;Item_1->10.25,Item_2->4.75;15.00;4"
    bad = [
        None,
        "a;b;c",
        good + ";extra",
        good.replace("0042000000001001", "004200000000"),
        good.replace("2024-12-05 21:15:48.56", "2017"),
        good.replace("2024-12-05 21:15:48.56", "2025-02-30 10:00:00.1"),
        good.replace(";15.00;", ";abc;"),
        good.replace(";15.00;", ";NaN;"),
        good.replace(";15.00;", ";;"),
        good[:-2] + ";",
    ]
    df = messages(spark, [good] + bad)
    parsed = {r.msg_offset: r for r in ingest.parse_transactions(df).collect()}
    ok = parsed[0]
    assert not ok.rejected and ok.reject_reason is None
    assert (ok.status, ok.score, ok.location, ok.amount) == ("REJECTED", 4, "", 15.0)
    assert ok.txn_time == datetime(2024, 12, 5, 21, 15, 48, 560000)
    assert (ok.month, ok.hour, ok.txn_date.isoformat()) == (12, 21, "2024-12-05")
    for i in range(1, len(bad) + 1):
        assert parsed[i].rejected and parsed[i].reject_reason, i
        assert parsed[i].txn_id is None and parsed[i].amount is None
    assert ingest.quarantine_messages(df).count() == len(bad)


def test_score_threshold_is_inclusive(spark):
    good = "7310000000002002;7310;2024-01-31 00:00:00.0;t-2;Corner Market;TX;US;Item_9->99.99;99.99;5"
    row = ingest.parse_transactions(messages(spark, [good])).collect()[0]
    assert (row.status, row.location) == ("APPROVED", "TX")


def test_card_patterns(spark):
    tx = txns(spark, [dict(cc_no="1234000000000000"), dict(cc_no="1294000000000000"), dict(cc_no="123%000000000000"),
                      dict(cc_no="5234000000000000")])
    def cards(p):
        return sorted(r.cc_no for r in search.transactions_by_card(tx, p).collect())
    assert cards("123*") == ["123%000000000000", "1234000000000000"]
    assert cards("12?4*") == ["1234000000000000", "1294000000000000"]
    assert cards("123%") == []
    assert cards("1234000000000000") == ["1234000000000000"]


def test_ties_go_to_the_smaller_value(spark):
    tx = txns(spark, [dict(merchant="B", amount=0.1), dict(merchant="B", amount=0.2),
                      dict(merchant="A", amount=0.3), dict(merchant="C", amount=0.05)])
    got = [(r.value, r.total_amount) for r in dashboard.amount_by_merchant(tx, k=2).collect()]
    assert got == [("A", 0.3), ("B", 0.3)]


def test_histogram_starts_at_range_start(spark):
    tx = txns(spark, [dict(txn_time="2025-02-01 03:30:05"), dict(txn_time="2025-02-01 05:30:04.999")])
    h = dashboard.count_histogram(tx, "2025-02-01 03:30:05", "2025-02-01 06:30:05", "1 hour").collect()
    assert [(r.bucket_start.strftime("%H:%M:%S"), r["count"]) for r in h] == [
        ("03:30:05", 1), ("04:30:05", 1), ("05:30:05", 0)]
    assert range_bucket_count("2025-01-31 00:00:00", "2025-04-30 00:00:00", "1 month") == 3


def test_month_histogram_uses_calendar_steps(spark):
    tx = txns(spark, [dict(txn_time="2025-02-28 12:00:00"), dict(txn_time="2025-03-30 12:00:00")])
    h = dashboard.count_histogram(tx, "2025-01-31 00:00:00", "2025-04-30 00:00:00", "1 month").collect()
    # Buckets step from the start by calendar months, clamped to month ends.
    assert [(r.bucket_start.date().isoformat(), r["count"]) for r in h] == [
        ("2025-01-31", 0), ("2025-02-28", 2), ("2025-03-31", 0)]


def test_row_exactly_one_ttl_old_expires(spark):
    tx = txns(spark, [dict(txn_time="2025-02-19 00:00:00"), dict(txn_time="2025-02-19 00:00:00.001"),
                      dict(txn_time="2025-02-21 00:00:00")])
    assert expire_rows(tx, "2025-02-20 00:00:00").count() == 2


def test_copies_and_shared_milliseconds(spark):
    base = dict(txn_time="2025-01-01 10:00:00.123", cc_no="4000000000000001")
    tx = txns(spark, [dict(base, txn_id="x"), dict(base, txn_id="x"), dict(base, txn_id="y")])
    assert search.card_transaction_at(tx, "4000000000000001", "2025-01-01 10:00:00.123").count() == 2
    assert rollups.card_rollup_hourly(tx).collect()[0].total_count == 2


def test_latest_per_key_and_newest_unique(spark):
    tx = txns(spark, [dict(cc_no="1", txn_time="2025-01-01 10:00:00", txn_id="a"),
                      dict(cc_no="1", txn_time="2025-01-01 10:00:00", txn_id="b"),
                      dict(cc_no="2", txn_time="2025-01-02 10:00:00", txn_id="c"),
                      dict(cc_no="2", txn_time="2025-01-02 10:00:00", txn_id="c")])
    got = sorted((r.cc_no, r.txn_id) for r in latest_per_key(tx, ["cc_no"], ["txn_time", "txn_id"]).collect())
    assert got == [("1", "b"), ("2", "c")]
    page = [r.txn_id for r in newest_unique(tx, 2, start_factor=1).collect()]
    assert page == ["c", "a"]


def test_null_amount_group(spark):
    tx = txns(spark, [dict(amount=None), dict(amount=None)])
    r = rollups.card_rollup_daily(tx).collect()[0]
    assert (r.total_amount, r.min_amount, r.avg_amount, r.total_count) == (None, None, None, 2)


def test_empty_search_text_is_an_error(spark):
    tx = txns(spark, [dict()])
    with pytest.raises(ValueError):
        search.search_text(tx, "notes", "  -- ")


def test_words_split_on_hyphen_not_on_dot_or_apostrophe(spark):
    tx = txns(spark, [dict(merchant="Bay-Side Stores"), dict(merchant="Echo.com"), dict(merchant="Macy's")])
    terms = {r.term for r in facets.facet_terms(tx, "merchant").collect()}
    assert terms == {"bay", "side", "stores", "echo.com", "macy's"}
    assert search.search_text(tx, "merchant", "side bay").count() == 1
    assert search.search_text(tx, "merchant", "echo").count() == 0


def test_hot_copies_and_hot_merchant(spark):
    hot = dict(merchant="Hot", txn_id="copy", txn_time="2025-01-01 12:00:00", amount=1.0)
    rows = [hot] * 300 + [dict(merchant="Hot", txn_time=f"2025-01-01 10:{i % 60:02d}:00", amount=2.0)
                          for i in range(100)] + [dict(merchant="Cold", amount=3.0)]
    tx = txns(spark, rows)
    top = dashboard.rows_per_group(tx, "merchant", 5).collect()
    assert sorted((r.grp, r.txn_id) for r in top if r.grp == "Hot")[0] == ("Hot", "copy")
    assert sum(r.grp == "Hot" for r in top) == 5 and sum(r.grp == "Cold" for r in top) == 1
    totals = {r.merchant: (r.total_count, r.total_amount) for r in rollups.merchant_day_totals(
        rollups.merchant_day_detail(tx)).collect()}
    assert totals == {"Hot": (101, 201.0), "Cold": (1, 3.0)}
    assert search.transactions_page(tx, 0, 3).select("txn_id").first().txn_id == "copy"


def test_decline_spike_against_trailing_week(spark):
    from cardlens.operators.alerts import merchant_decline_spikes

    calm = [dict(merchant="M", txn_time=f"2025-01-0{1 + i // 10} 0{i % 10}:00:00", status="Approved")
            for i in range(30)]
    burst = [dict(merchant="M", txn_time=f"2025-01-05 12:0{i}:00", status="Rejected" if i else "Approved")
             for i in range(6)]
    quiet = [dict(merchant="M", txn_time=f"2025-01-05 13:0{i}:00", status="Approved") for i in range(6)]
    out = {r.hour.strftime("%d %H"): r for r in merchant_decline_spikes(txns(spark, calm + burst + quiet)).collect()}
    spike = out["05 12"]
    assert (spike.txns, spike.declines, spike.baseline_rate, spike.spike) == (6, 5, 0.0, True)
    assert not out["05 13"].spike and not out["01 00"].spike


def test_infinite_numbers_and_line_breaks_make_messages_bad(spark):
    from cardlens.operators.ingest import parse_items, parse_transactions

    good = ["4000000000000001", "4000", "2025-01-01 10:00:00.5", "a", "Shop", "CA", "US", "pen->1.5", "1.50", "50"]
    changed = {0: good[0] + "\n", 2: good[2] + "\n", 8: "9" * 400, 9: "50\n"}
    rows = [(0, ";".join(good))] + [(i, ";".join([*good[:i], v, *good[i + 1:]])) for i, v in changed.items() if i] + [
        (1, ";".join([changed[0], *good[1:]])), (7, ";".join([*good[:7], "pen->" + "9" * 400 + ",ink->2", *good[8:]]))]
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    assert {r.msg_offset for r in parse_transactions(df).where("NOT rejected").collect()} == {0, 7}
    assert {r.msg_offset: r["items"] for r in parse_items(df).collect()}[7] == {"ink": 2.0}


def test_own_scoring_rule(spark):
    from cardlens.operators.ingest import parse_transactions

    value = "4000000000000001;4000;2025-01-01 10:00:00.5;a;Shop;CA;US;pen->1.5;{};{}"
    df = spark.createDataFrame([(i, value.format(*x)) for i, x in enumerate([(10, 50), (2000, 50), (10, 3), ("x", 3)])],
                               "msg_offset long, value string")
    rule = (F.col("score") < 5) | (F.col("amount") > 1000)
    got = {r.msg_offset: r.status for r in parse_transactions(df, reject=rule).collect()}
    assert got == {0: "APPROVED", 1: "REJECTED", 2: "REJECTED", 3: None}


def test_status_with_tabs_and_amounts_that_are_no_numbers(spark):
    from cardlens.functions.money import spending_measures
    from cardlens.functions.status import status_equals

    df = spark.createDataFrame([("rejected\t", float("nan")), ("\nRejected ", 2.5), ("other", float("inf"))],
                               "status string, amount double")
    assert df.where(status_equals("rejected")).count() == 2
    assert tuple(df.agg(*spending_measures()).first()) == (2.5, 2.5, 2.5, 2.5, 3)


def test_spans(spark):
    from cardlens.functions.periods import span_start

    assert span_start("2025-02-20 00:00:00", "24h") == span_start("2025-02-20 00:00:00", "1d")
    assert str(span_start("2024-02-29 10:00:00", "1y")) == "2023-02-28 10:00:00"
    with pytest.raises(ValueError):
        span_start("2025-02-20 00:00:00", "7 days")


def test_nothing_to_compact_and_a_range_within_minutes(spark, sf0001):
    from cardlens.operators.approvals import approval_by_minute_filled
    from cardlens.plans import reports
    from cardlens.sources.tables import card_txns

    assert reports.compact_closed_days(spark, sf0001, "2000-01-01").count() == 0
    rows = approval_by_minute_filled(card_txns(spark, sf0001), "2025-02-01 10:00:30", "2025-02-01 10:02:30").collect()
    assert [r.time.minute for r in rows] == [1, 2]


def test_service_report_counts_all_arrivals_and_first_delays(spark):
    from cardlens.operators.service import stream_service_report

    value = "4000000000000001;4000;2025-01-01 10:00:00.5;{};Shop;CA;US;pen->1.5;1.50;50"
    rows = [(0, "10:00:01.5", "a"), (1, "10:00:01.9", "b"), (2, "10:30:00.5", "c"), (3, "11:00:00.5", "a"), (4, "12:00:00.5", None)]
    df = spark.createDataFrame([(i, f"2025-01-01 {t}", value.format(x) if x else None) for i, t, x in rows],
                               "msg_offset long, arrival_time string, value string")
    got = stream_service_report(df.withColumn("arrival_time", F.col("arrival_time").cast("timestamp"))).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 2, 1.4, 1800.0, 1800.0), (1, 1, None, None, None), (1, 1, None, None, None)]
