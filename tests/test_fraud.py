"""Screening, disputes and the risk model. All cards, messages and disputes here are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardlens.operators import disputes, risk
from cardlens.operators.blocklist import merged_periods
from cardlens.operators.cases import fraud_cases
from cardlens.plans import fraud
from cardlens.sources import versions
from cardlens.sources.schemas import BLOCKLIST, CHARGEBACKS
from cardlens.sources.tables import read_table
from cardlens.streaming import runs, screening
from tests.rows import ts, txns
from tests.test_streaming import msg, write_messages

CARD, OTHER = "4000000000000005", "4111110000000006"


def entries(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, k, v, ts(a), ts(b) if b else None) for i, (k, v, a, b) in enumerate(rows)], BLOCKLIST)


def cases(spark, rows: list[dict]):
    base = dict(received_time="2025-02-01 00:00:00", cc_no=CARD, txn_id=None, purchase_day=None, amount=None, reason="fraud")
    full = [{**base, **r, "case_id": i} for i, r in enumerate(rows)]
    return spark.createDataFrame([(r["case_id"], ts(r["received_time"]), r["cc_no"], r["txn_id"], r["purchase_day"] and ts(r["purchase_day"]).date(),
                                   r["amount"], r["reason"]) for r in full], CHARGEBACKS)


def test_screening_restarts_and_reads_the_blocklist_anew(spark):
    src, base = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="screening-")
    versions.replace_table(entries(spark, [
        ("card", CARD, "2025-01-01 10:00:00", "2025-01-01 11:00:00"), ("card", CARD, "2025-01-01 10:30:00", "2025-01-01 12:00:00"),
        ("bin", CARD[:6], "2025-01-01 10:45:00", "2025-01-01 10:45:00"), ("merchant", "shop", "2025-01-01 00:00:00", None)]), f"{base}/list")

    def run() -> dict[str, tuple]:
        query = screening.start_screening(runs.read_messages(spark, src, glob="part-*.parquet"), lambda: versions.read_replaced(spark, f"{base}/list", BLOCKLIST),
                                          f"{base}/t", f"{base}/q", f"{base}/c", once=True)
        query.awaitTermination()
        return {r.txn_id: (r.status, r.reasons) for r in screening.read_decisions(spark, f"{base}/t").collect()}

    write_messages(src, "part-0.parquet", [
        (0, "2025-01-01 10:00:01", msg(CARD, "2025-01-01 10:45:00.0", "a", 1)), (1, "2025-01-01 10:00:01", msg(CARD, "2025-01-01 12:00:00.0", "b", 50)),
        (2, "2025-01-01 10:00:01", msg(OTHER, "2025-01-01 10:00:00.0", "c", 50)), (3, "2025-01-01 10:00:01", "bad")])
    first = {"a": ("REJECTED", ["card", "score"]), "b": ("APPROVED", []), "c": ("APPROVED", [])}
    assert run() == first
    versions.replace_table(entries(spark, [("merchant", "Shop", "2025-01-01 00:00:00", None)]), f"{base}/list")
    write_messages(src, "part-1.parquet", [(4, "2025-01-02 10:00:01", msg(OTHER, "2025-01-02 10:00:00.0", "d", 50)),
                                           (5, "2025-01-02 10:00:01", msg(OTHER, "2025-01-01 10:00:00.0", "c", 50))])
    assert run() == first | {"d": ("REJECTED", ["merchant"])}
    assert spark.read.parquet(f"{base}/q").count() == 1
    assert screening.compact_decisions(spark, f"{base}/t", "2025-01-03") == ["2025-01-01"]
    assert run() == first | {"d": ("REJECTED", ["merchant"])}


def test_cases_are_matched_in_order_of_certainty(spark):
    tx = txns(spark, [dict(txn_id="t1", cc_no=CARD, amount=10.0), dict(txn_id="t1", cc_no=CARD, amount=10.0), dict(txn_id="t2", cc_no=CARD, amount=20.0),
                      dict(txn_id="t3", cc_no=CARD, amount=20.0), dict(txn_id="t4", cc_no=CARD, amount=None)])
    day = "2025-01-01 00:00:00"
    found = disputes.reconcile(cases(spark, [
        dict(txn_id="t1", amount=5.0), dict(txn_id="gone", purchase_day=day, amount=10.0), dict(purchase_day=day, amount=20.0), dict(purchase_day=day),
        dict(amount=10.0), dict(txn_id="t1", received_time="2025-01-15 00:00:00"), dict(txn_id="t2", cc_no=OTHER)]), tx)
    assert {r.case_id: (r.outcome, r.matched_txn_id, r.disputed_before) for r in found.collect()} == {
        0: ("matched", "t1", True), 1: ("matched", "t1", True), 2: ("ambiguous", None, False), 3: ("unmatched", None, False),
        4: ("unmatched", None, False), 5: ("matched", "t1", False), 6: ("matched", "t2", False)}
    assert disputes.reconcile(cases(spark, [dict(txn_id="t1")]), tx.limit(0)).first().outcome == "unmatched"


def test_no_fraud_leaves_the_lift_open(spark):
    tx = txns(spark, [dict(cc_no=CARD), dict(cc_no=OTHER), dict(cc_no=OTHER, merchant=None)])
    row, = disputes.compromise_points(tx, cases(spark, [dict(txn_id="id-0000", reason="quality")])).collect()
    assert (row.cards, row.exposed, row.share, row.lift) == (2, 0, 0.0, None)


def test_one_pass_finds_alerts_and_blocks(spark):
    burst = [dict(txn_id=f"b{i}", cc_no=CARD, txn_time="2025-01-01 10:00:00", country="US") for i in range(4)]
    tx = txns(spark, [*burst, burst[0], dict(txn_id="j", cc_no=CARD, txn_time="2025-01-01 10:30:00", country="FR", amount=None, merchant=None),
                      dict(txn_id="m", cc_no=None, merchant="Bar"), dict(txn_id="m", cc_no=None, merchant="Bar"), dict(cc_no=OTHER)])
    listed = entries(spark, [("merchant", "Bar", "2025-01-01 00:00:00", None), ("card", CARD, "2025-01-01 10:30:00", "2025-01-01 11:00:00")])
    found = fraud_cases(tx, listed)
    assert {r.cc_no: (r.signals, r.flagged, r.flagged_amount, r.place) for r in found.collect()} == {
        CARD: (["blocked", "jump", "velocity"], 5, 40.0, 1), None: (["blocked"], 1, 10.0, 2)}
    # The transactions are read once for this, once for the velocity and twice for the jumps; the blocklist once for each kind.
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 7


def test_merging_periods_again_changes_none(spark):
    listed = entries(spark, [("card", CARD, "2025-01-01 00:00:00", "2025-01-02 00:00:00"), ("card", CARD, "2025-01-02 00:00:00", "2025-01-03 00:00:00"),
                             ("card", CARD, "2025-01-05 00:00:00", "2025-01-04 00:00:00"), ("card", CARD, "2025-01-01 06:00:00", "2025-01-01 07:00:00")])
    merged = merged_periods(listed, cases(spark, [{}, {}]))
    rows = sorted((str(r.blocked_from), str(r.blocked_to), r.entries, r.disputes) for r in merged.collect())
    assert rows == [("2025-01-01 00:00:00", "2025-01-03 00:00:00", 3, 0), ("2025-02-01 00:00:00", "None", 0, 2)]
    again = merged_periods(merged, cases(spark, [{}]).limit(0))
    periods = ["kind", "value", "blocked_from", "blocked_to"]
    assert sorted(again.select(periods).collect(), key=str) == sorted(merged.select(periods).collect(), key=str)


def test_review_table_holds_the_open_cases(spark, sf001):
    out = tempfile.mkdtemp(prefix="cases-")
    found = fraud.chargeback_reconciliation(spark, sf001, out)
    review = spark.read.parquet(f"{out}/review")
    assert review.count() == found.where("outcome != 'matched'").count() > 0


def test_risk_ranks_frauds_and_knows_nothing_later(spark, sf001):
    tx, known = read_table(spark, sf001, "card_txns"), read_table(spark, sf001, "chargebacks")
    as_of, until = "2025-02-01 00:00:00", F.lit("2025-02-10 00:00:00").cast("timestamp")
    path = tempfile.mkdtemp(prefix="model-")
    scored = risk.learn_and_score(tx, known, as_of, f"{path}/a").persist()
    assert scored.where("risk BETWEEN 0 AND 1").count() == scored.count() == scored.select("txn_id").distinct().count() > 0
    assert risk.area_under_roc(scored, known) >= 0.75
    # Without the later transactions and disputes, the others keep their scores.
    early = risk.learn_and_score(tx.where(F.col("txn_time") < until), known.where("received_time < '2025-02-01'"), as_of, f"{path}/b")
    both = early.join(scored.withColumnRenamed("risk", "full"), "txn_id")
    assert both.count() == early.count() > 0 and both.where("abs(risk - full) > 1e-6").count() == 0
    # The saved model scores later transactions.
    from pyspark.ml import PipelineModel

    features = risk.risk_features(tx.where(F.col("txn_time") >= until), tx.where("txn_time < '2025-02-01'"), known.where("received_time < '2025-02-01'"))
    again = risk.risks(features, PipelineModel.load(f"{path}/a")).join(scored.withColumnRenamed("risk", "full"), "txn_id")
    assert again.count() > 0 and again.where("abs(risk - full) > 1e-9").count() == 0


def test_without_known_fraud_no_transaction_is_risky(spark):
    tx = txns(spark, [dict(txn_time="2025-01-01 10:00:00"), dict(txn_time="2025-02-02 10:00:00", amount=None, country=None, status=None, merchant=None)])
    path = tempfile.mkdtemp(prefix="model-")
    assert [r.risk for r in risk.learn_and_score(tx, cases(spark, [{}]).limit(0), "2025-02-01 00:00:00", path).collect()] == [0.0]
