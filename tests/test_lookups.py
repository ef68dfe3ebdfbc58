"""Deep pages and look-ups read little of a table. All rows are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from cardlens.operators.search import _holding_ranks, transactions_page
from cardlens.sources.maintenance import compact_closed_days
from tests.rows import ts, txns


def many(spark, n: int = 400):
    return txns(spark, [dict(txn_id=f"{i * 7919 % 1000:04d}", cc_no=f"{i:016d}", txn_time=f"2025-01-{1 + i % 9:02d} {i % 5:02d}:00:{i % 3:02d}")
                        for i in range(n)])


@pytest.mark.parametrize("size", [1, 7, 90, 1000])
def test_pages_found_by_rank_are_those_of_a_full_sort(spark, size):
    rows = many(spark).collect()
    tx = many(spark).unionByName(many(spark, 50))
    want = [r["txn_id"] for r in sorted(rows, key=lambda r: (-r["txn_time"].timestamp(), r["txn_id"]))]
    for page in {0, 3, 399 // size, 400 // size + 1}:
        assert [r["txn_id"] for r in transactions_page(tx, page, size, near=0).collect()] == want[page * size:(page + 1) * size]


def test_undated_rows_come_last_and_a_deep_page_reads_few_minutes(spark):
    tx = many(spark)
    undated = spark.createDataFrame([r.asDict() | {"txn_time": None, "txn_id": f"u{i}"} for i, r in enumerate(tx.limit(3).collect())], tx.schema)
    both = tx.unionByName(undated)
    assert [r["txn_id"] for r in transactions_page(both, 201, 2, near=0).collect()] == ["u2"]
    assert [r["txn_id"] for r in transactions_page(both, 100, 4, near=0).collect()] == ["u0", "u1", "u2"]
    within, newer = _holding_ranks(tx, 200, 210)
    assert tx.where(within).count() < 30 and 190 < newer + 10 <= 210


def test_a_look_up_skips_row_groups_without_the_id(spark):
    out = tempfile.mkdtemp(prefix="closed-") + "/t"
    compact_closed_days(many(spark), ts("2025-02-01"), out)
    # Dictionaries could rule out a value too; without them, only the Bloom filters can.
    stored = spark.read.option("parquet.filter.dictionary.enabled", "false").parquet(out)

    def rows_read(txn_id: str) -> int:
        found = stored.where(f"txn_id = '{txn_id}'")
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read("0500x") == 0
    assert 0 < rows_read(many(spark).first()["txn_id"]) < 100
