"""The dashboard panel set agrees with the individual operators over the same range."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlens.functions.periods import between_moments
from cardlens.operators import dashboard, facets
from cardlens.operators.dedup import unique_transactions
from cardlens.plans.panels import dashboard_panels
from cardlens.sources.tables import card_txns

START, END = "2025-02-01 00:00:00", "2025-02-07 23:59:59.999"


def test_panels_match_operators(spark, sf001):
    tx = card_txns(spark, sf001)
    panels = dashboard_panels(tx, START, END).cache()
    narrowed = unique_transactions(tx.where(between_moments(START, END)))

    def panel(name):
        return panels.where(F.col("panel") == name)

    n = facets.count_transactions(narrowed).collect()[0]["n"]
    assert panel("count").collect()[0]["value"] == n
    hist = panel("count_histogram")
    assert hist.agg(F.sum("value")).collect()[0][0] == n
    assert hist.count() == 168
    pie = [(r.label, r.value) for r in panel("amount_by_merchant").collect()]
    want = [(r.value, r.total_amount) for r in dashboard.amount_by_merchant(narrowed).collect()]
    assert sorted(pie) == sorted(want)
    page = {r.label for r in panel("table_page").collect()}
    newest = narrowed.orderBy(F.col("txn_time").desc(), F.col("txn_id")).limit(100)
    assert page == {r.txn_id for r in newest.collect()}
    declined = panel("declined_by_country").agg(F.sum("value")).collect()[0][0]
    want_declined = dashboard.declined_by_country(narrowed).agg(F.sum("count")).collect()[0][0]
    assert declined == want_declined
