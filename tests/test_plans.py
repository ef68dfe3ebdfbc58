"""Plan shape: filters reach the Parquet scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import pytest

from cardlens.plans import reports
from cardlens.plans.sql import reference_sql


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_lines(df) -> list[str]:
    """The details block of each Parquet scan in the formatted plan, joined into one line."""
    blocks = plan(df).split("\n\n")
    return [" ".join(b.splitlines()) for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b
            and "Output" in b]


def test_amount_bound_is_pushed_down(spark, sf001):
    (scan,) = scan_lines(reports.transactions_over(spark, sf001))
    assert "GreaterThanOrEqual(amount,1000.0)" in scan


def test_card_prefix_is_pushed_down(spark, sf001):
    (scan,) = scan_lines(reports.transactions_by_card(spark, sf001))
    assert "StringStartsWith(cc_no,004417)" in scan


def test_time_range_is_pushed_down(spark, sf001):
    (scan,) = scan_lines(reports.fraud_in_last(spark, sf001))
    assert "GreaterThanOrEqual(txn_time," in scan


def test_rollup_reads_only_needed_columns(spark, sf001):
    (scan,) = scan_lines(reports.card_rollup_hourly(spark, sf001))
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema.startswith("struct<cc_no:string,txn_time:timestamp,amount:double,txn_id:string>")


@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if hasattr(reports, n)))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, f"{name} evaluates Python: {node}"


def test_time_filters_prune_date_partitions(spark, sf001):
    import tempfile

    from cardlens.operators import facets, search
    from cardlens.sources import maintenance, tables
    from tests.conftest import assert_same_rows, rows_of_spark

    raw = tables.card_txns(spark, sf001)
    out = tempfile.mkdtemp(prefix="days-") + "/t"
    maintenance.compact_closed_days(raw, "2025-03-05", out)
    days = spark.read.parquet(out)
    found = search.fraud_in_last(days, "day", "2025-02-15 00:00:00")
    (scan,) = scan_lines(found)
    assert "PartitionFilters: [isnotnull(txn_date" in scan and "txn_date" in scan.split("PartitionFilters:")[1]
    assert_same_rows(rows_of_spark(found.drop("txn_date")),
                     rows_of_spark(search.fraud_in_last(raw, "day", "2025-02-15 00:00:00")), label="fraud")
    n_days = facets.count_transactions(days, "2025-02-01 00:00:00", "2025-02-07 23:59:59.999").first().n
    n_raw = facets.count_transactions(raw, "2025-02-01 00:00:00", "2025-02-07 23:59:59.999").first().n
    assert n_days == n_raw


def test_merchant_day_totals_read_four_columns(spark, sf001):
    (scan,) = scan_lines(reports.merchant_day_totals(spark, sf001))
    assert "ReadSchema: struct<txn_time:timestamp,amount:double,merchant:string,txn_id:string>" in scan
