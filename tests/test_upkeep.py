"""Reports kept up to date batch by batch. All messages are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from cardlens.plans import upkeep
from tests.conftest import assert_same_rows, rows_of_spark
from tests.rows import messages
from tests.test_streaming import msg

CARD = "4000000000000004"


def batch(spark, day: int, offset: int, *sent: tuple[str, str]):
    return messages(spark, [msg(CARD, time, txn_id, 50) for time, txn_id in sent], offset, f"2025-01-{day:02d} 12:00:00")


def counts(spark, base: str) -> dict:
    return {(r["report"], r["period"]): (r["total_count"], r["updated_on"].day) for r in upkeep.read_totals(spark, base).collect()}


def test_a_batch_changes_only_the_periods_it_touches(spark):
    base = tempfile.mkdtemp(prefix="upkeep-")
    first = batch(spark, 2, 0, ("2025-01-01 10:00:00.5", "a"), ("2025-01-02 10:00:00.5", "b"), ("2025-01-02 10:00:00.5", "b"))
    assert upkeep.update_reports(first, base) == ["2025", "202501", "20250101", "20250102"]
    files = set(upkeep._totals(spark, base, dict(upkeep.newest(spark, f"{base}/versions", upkeep.RECORD)["parts"])).inputFiles())
    open_reader = upkeep.read_totals(spark, base)
    # A late transaction of the first day, and a redelivery.
    late = batch(spark, 3, 3, ("2025-01-01 11:00:00.5", "c"), ("2025-01-02 10:00:00.5", "b"))
    assert upkeep.update_reports(late, base) == ["2025", "202501", "20250101"]
    now = set(upkeep._totals(spark, base, dict(upkeep.newest(spark, f"{base}/versions", upkeep.RECORD)["parts"])).inputFiles())
    assert files & now == {f for f in files if "part=20250102" in f}
    want = {("card_hour", 2025010110): (1, 2), ("card_hour", 2025010111): (1, 3), ("card_hour", 2025010210): (1, 2),
            ("card_day", 20250101): (2, 3), ("card_day", 20250102): (1, 2), ("card_month", 202501): (3, 3), ("card_year", 2025): (3, 3),
            ("merchant_day", 20250101): (2, 3), ("merchant_day", 20250102): (1, 2)}
    assert counts(spark, base) == want
    assert open_reader.where("report = 'card_year'").first()["total_count"] == 2
    assert upkeep.update_reports(late, base) == upkeep.update_reports(first, base) == []
    assert counts(spark, base) == want
    detail = upkeep.read_merchant_day(spark, base, date(2025, 1, 1)).collect()
    assert {(r["txn_id"], r["total_count"]) for r in detail} == {("a", 2), ("c", 2)}


def test_a_batch_that_failed_half_way_can_be_run_again(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="upkeep-")
    rows = batch(spark, 2, 0, ("2025-01-01 10:00:00.5", "a"))

    def lost(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(upkeep, "publish", lost)
        with pytest.raises(OSError):
            upkeep.update_reports(rows, base)
    assert counts(spark, base) == {}
    upkeep.update_reports(rows, base)
    assert counts(spark, base)["card_year", 2025] == (1, 2)
    assert upkeep.read_merchant_day(spark, base, date(2025, 1, 1)).count() == 1


def test_leaving_out_earlier_ids_does_not_move_the_transactions_again(spark):
    first = upkeep._first_deliveries(batch(spark, 2, 0, ("2025-01-01 10:00:00.5", "a"), ("2025-01-01 10:00:00.5", "b"), ("2025-01-02 10:00:00.5", "b")))
    fresh = first.join(spark.createDataFrame([("a",)], "txn_id string").hint("merge"), "txn_id", "left_anti")
    # One for the messages, one for the ids.
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [(r["txn_id"], r["txn_date"]) for r in fresh.collect()] == [("b", date(2025, 1, 1))]


def test_runs_of_few_batches_give_what_one_run_gives(spark, sf0001):
    assert_same_rows(rows_of_spark(upkeep.report_upkeep(spark, sf0001, days_a_run=13)), rows_of_spark(upkeep.report_upkeep(spark, sf0001, days_a_run=100)))


def test_no_messages(spark):
    base = tempfile.mkdtemp(prefix="upkeep-")
    assert upkeep.update_reports(messages(spark, []), base) == []
    assert upkeep.read_totals(spark, base).count() == 0
    assert upkeep.read_merchant_day(spark, base, date(2025, 1, 1)).count() == 0
