"""Compaction of a stream's tables while the stream goes on. All messages are made up for the tests."""

from __future__ import annotations

import tempfile
from pathlib import Path

from cardlens.sources import versions
from cardlens.sources.schemas import INGESTED
from cardlens.sources.tables import ensure_table
from cardlens.streaming import queries, runs
from tests.test_streaming import msg, write_messages

CARD = "4000000000000004"


def test_readers_see_one_state_before_during_and_after(spark):
    src, base, out = (tempfile.mkdtemp(prefix=p) for p in ("msgs-", "ingest-", "minutes-"))

    def arrive(number: int, rows: list[tuple[str, str, int]]) -> dict[str, str]:
        write_messages(src, f"part-{number}.parquet", [
            (10 * number + i, "2025-01-05 00:00:00", msg(CARD, time, txn_id, score)) for i, (time, txn_id, score) in enumerate(rows)])
        runs.run_approvals(spark, src, glob="part-*.parquet", base=out)
        return runs.run_ingest(spark, src, glob="part-*.parquet", base=base)

    def ids() -> list[str]:
        return sorted(r.txn_id for r in queries.read_ingested(spark, table).collect())

    def minutes() -> dict[str, tuple[int, int]]:
        return {r.time.strftime("%d %H:%M"): (r.ttl_txn_min, r.approved_txn_min)
                for r in queries.read_minutes(spark, f"{out}/minutes").collect()}

    table = arrive(0, [("2025-01-01 10:00:00.5", "a", 50), ("2025-01-02 10:00:00.5", "b", 50)])["table"]
    arrive(1, [("2025-01-01 10:00:00.5", "a", 50), ("2025-01-01 10:00:10.5", "c", 1)])
    arrive(2, [("2025-01-03 10:00:00.5", "d", 50)])
    open_reader = queries.read_ingested(spark, table)
    assert queries.compact_transactions(spark, table, "2025-01-03") == ["2025-01-01", "2025-01-02"]
    assert queries.compact_minutes(spark, f"{out}/minutes", "2025-01-03") == ["2025-01-01", "2025-01-02"]
    # A reader that began before sees what it would have seen.
    assert sorted(r.txn_id for r in open_reader.collect()) == ids() == ["a", "b", "c", "d"]
    assert minutes() == {"01 10:00": (2, 1), "02 10:00": (1, 1), "03 10:00": (1, 1)}
    record = versions.newest(spark, f"{table}-compacted/versions", "days map<string,string>")
    merged = spark.read.parquet(f"{table}-compacted/days/{record['days']['2025-01-01']}/txn_date=2025-01-01")
    assert len(merged.inputFiles()) == 1 and merged.count() == 2

    # The stream goes on: a late transaction and a redelivery for a merged day.
    arrive(3, [("2025-01-01 10:00:20.5", "e", 50), ("2025-01-01 10:00:10.5", "c", 1)])
    arrive(4, [("2025-01-04 10:00:00.5", "f", 50)])
    want = {"01 10:00": (3, 2), "02 10:00": (1, 1), "03 10:00": (1, 1), "04 10:00": (1, 1)}
    assert ids() == ["a", "b", "c", "d", "e", "f"] and minutes() == want
    assert queries.compact_transactions(spark, table, "2025-01-03") == ["2025-01-01"]
    queries.compact_minutes(spark, f"{out}/minutes", "2025-01-03")
    assert queries.compact_transactions(spark, table, "2025-01-03") == queries.compact_transactions(spark, table, "2025-01-02") == []
    assert ids() == ["a", "b", "c", "d", "e", "f"] and minutes() == want


def test_only_files_of_the_merged_days_are_opened(spark):
    src, base = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="ingest-")
    for number, txn_id in enumerate("ab"):
        write_messages(src, f"part-{number}.parquet", [(number, "2025-01-05 00:00:00", msg(CARD, "2025-01-01 10:00:00.5", txn_id, 50))])
        table = runs.run_ingest(spark, src, glob="part-*.parquet", base=base)["table"]
    # A file of an open day that cannot be read, made up for the test.
    later = Path(table.removeprefix("file:"), "txn_date=2025-01-09", "writer=other", "batch_id=0")
    later.mkdir(parents=True)
    (later / "part-0.parquet").write_bytes(b"no table")
    assert queries.compact_transactions(spark, table, "2025-01-03") == ["2025-01-01"]


def test_a_table_without_rows_has_nothing_to_merge(spark):
    table = tempfile.mkdtemp(prefix="ingest-") + "/t"
    ensure_table(spark, table, INGESTED, queries.BY_DAY)
    assert queries.compact_transactions(spark, table, "2025-01-03") == []


def test_a_replaced_table_may_be_made_from_itself(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    schema = spark.range(0).schema
    assert versions.read_replaced(spark, path, schema).count() == 0
    versions.replace_table(spark.range(3), path)
    old = versions.read_replaced(spark, path, schema)
    versions.replace_table(old.where("id > 0"), path)
    assert old.count() == 3
    assert sorted(r["id"] for r in versions.read_replaced(spark, path, schema).collect()) == [1, 2]
