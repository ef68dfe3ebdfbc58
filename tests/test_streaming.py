"""Streaming ingest and minute metrics: restart, replay, redelivery and late data.

Message files are written to a fresh folder; the queries process what is
available, stop, and are started again on the same checkpoint.
All messages here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardlens.sources.schemas import INGESTED
from cardlens.streaming import queries, runs


def msg(card: str, time: str, txn_id: str, score: int, amount: str = "10.00") -> str:
    return f"{card};{card[:4]};{time};{txn_id};Shop;CA;US;item->{amount};{amount};{score}"


def write_messages(folder: str, name: str, rows: list[tuple[int, str, str | None]]) -> None:
    table = pa.table({
        "msg_offset": pa.array([r[0] for r in rows], pa.int64()),
        "topic_partition": pa.array([0] * len(rows), pa.int32()),
        "arrival_time": pa.array([datetime.fromisoformat(r[1]).replace(tzinfo=timezone.utc) for r in rows],
                                 pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[2] for r in rows], pa.string()),
    })
    pq.write_table(table, f"{folder}/{name}")


def test_ingest_restart_replay_and_redelivery(spark):
    src, base = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="ingest-")
    card = "4000000000000001"
    write_messages(src, "part-0.parquet", [
        (0, "2025-01-01 10:00:01", msg(card, "2025-01-01 10:00:00.5", "a", 50)),
        (1, "2025-01-01 10:00:02", msg(card, "2025-01-01 10:00:01.25", "b", 2)),
        (2, "2025-01-01 10:00:03", "not;a;message"),
    ])
    paths = runs.run_ingest(spark, src, glob="part-*.parquet", base=base)
    first = queries.read_ingested(spark, paths["table"])
    assert sorted(r.txn_id for r in first.collect()) == ["a", "b"]

    # After a restart: a redelivery of "a", a new transaction, and one bad message.
    write_messages(src, "part-1.parquet", [
        (3, "2025-01-01 10:05:00", msg(card, "2025-01-01 10:00:00.5", "a", 50)),
        (4, "2025-01-01 10:05:01", msg(card, "2025-01-01 10:04:59.999", "c", 70)),
        (5, "2025-01-01 10:05:02", None),
    ])
    paths = runs.run_ingest(spark, src, glob="part-*.parquet", base=base)
    assert spark.read.parquet(paths["table"]).count() == 4
    assert sorted(r.txn_id for r in queries.read_ingested(spark, paths["table"]).collect()) == ["a", "b", "c"]
    bad = queries.read_quarantine(spark, paths["quarantine"]).collect()
    assert sorted(r.msg_offset for r in bad) == [2, 5]

    # Writing the same batch again replaces its earlier rows.
    first = spark.read.schema(INGESTED).parquet(paths["table"]).where("batch_id = 0")
    writer = first.first()["writer"]
    replay = first.drop("writer", "batch_id").withColumns({
        "rejected": F.lit(False), "reject_reason": F.lit(None).cast("string"), "topic_partition": F.lit(0),
        "arrival_time": F.col("txn_time"), "value": F.lit(None).cast("string")})
    queries.write_ingest_batch(replay, 0, paths["table"], paths["quarantine"], writer)
    assert spark.read.parquet(paths["table"]).count() == 4


def test_minute_rows_are_revised_by_late_messages(spark):
    src, base = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="minutes-")
    card = "4000000000000002"
    write_messages(src, "part-0.parquet", [
        (0, "2025-01-01 10:00:01", msg(card, "2025-01-01 10:00:00.5", "a", 50)),
        (1, "2025-01-01 10:01:02", msg(card, "2025-01-01 10:01:01.0", "b", 1)),
    ])
    paths = runs.run_approvals(spark, src, glob="part-*.parquet", base=base)
    # Two days late, plus a redelivery of "a".
    write_messages(src, "part-1.parquet", [
        (2, "2025-01-03 09:00:00", msg(card, "2025-01-01 10:00:30.0", "c", 3)),
        (3, "2025-01-03 09:00:01", msg(card, "2025-01-01 10:00:00.5", "a", 50)),
    ])
    paths = runs.run_approvals(spark, src, glob="part-*.parquet", base=base)
    rows = {r.time.strftime("%H:%M"): r for r in queries.read_minute_metrics(spark, paths["minutes"]).collect()}
    assert (rows["10:00"].ttl_txn_min, rows["10:00"].approved_txn_min) == (2, 1)
    assert rows["10:00"].approved_rate_min == 50.0
    assert (rows["10:01"].ttl_txn_min, rows["10:01"].ttl_txn_hr, rows["10:01"].approved_txn_hr) == (1, 3, 1)


def test_stream_matches_batch_parse(spark, sf0001):
    from cardlens.operators.ingest import valid_transactions
    from cardlens.sources.tables import txn_messages

    streamed = runs.stream_ingest(spark, sf0001)
    batch = valid_transactions(txn_messages(spark, sf0001)).dropDuplicates(["txn_id"])
    cols = ["txn_id", "cc_no", "txn_time", "amount", "score", "status"]
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())


def test_message_copy_resumes_after_last_batch(spark):
    src, base = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="copy-")
    write_messages(src, "part-0.parquet", [(0, "2025-01-01 10:00:01", "a;b"), (1, "2025-01-01 10:00:02", None)])
    first = runs.read_messages_stream(spark, src, glob="part-*.parquet", base=base)
    assert sorted(r.msg_offset for r in first.collect()) == [0, 1]
    write_messages(src, "part-1.parquet", [(2, "2025-01-01 10:00:03", "")])
    again = runs.read_messages_stream(spark, src, glob="part-*.parquet", base=base)
    rows = sorted((r.msg_offset, r.value) for r in again.collect())
    assert rows == [(0, "a;b"), (1, None), (2, "")]


CARD = "4000000000000003"
LATE = [
    [(0, "2025-01-10 10:00:01", msg(CARD, "2025-01-10 10:00:00.5", "a", 50))],
    # A log partition three days behind, with a bad message.
    [(1, "2025-01-07 09:00:00", msg(CARD, "2025-01-07 08:59:59.5", "b", 50)), (2, "2025-01-07 09:00:01", "bad")],
    [(3, "2025-01-13 10:00:00", msg(CARD, "2025-01-13 09:59:59.5", "c", 2))],
    # Redelivered days after later batches have moved on.
    [(4, "2025-01-14 10:00:00", msg(CARD, "2025-01-10 10:00:00.5", "a", 50)),
     (5, "2025-01-08 10:00:00", msg(CARD, "2025-01-10 10:00:30.5", "d", 3))],
]


def test_lagging_partitions_and_late_redeliveries_count_once(spark):
    src, base, out = (tempfile.mkdtemp(prefix=p) for p in ("msgs-", "ingest-", "minutes-"))
    for i, rows in enumerate(LATE):
        write_messages(src, f"part-{i}.parquet", rows)
        paths = runs.run_ingest(spark, src, glob="part-*.parquet", base=base)
        minutes = runs.run_approvals(spark, src, glob="part-*.parquet", base=out)["minutes"]
    assert sorted(r.txn_id for r in queries.read_ingested(spark, paths["table"]).collect()) == ["a", "b", "c", "d"]
    assert [r.msg_offset for r in queries.read_quarantine(spark, paths["quarantine"]).collect()] == [2]
    counts = {r.time.strftime("%d"): (r.ttl_txn_min, r.approved_txn_min) for r in queries.read_minutes(spark, minutes).collect()}
    assert counts == {"07": (1, 1), "10": (2, 1), "13": (1, 0)}


def test_a_new_checkpoint_keeps_what_is_stored(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    for i in (0, 2):
        src = tempfile.mkdtemp(prefix="msgs-")
        write_messages(src, "part-0.parquet", LATE[i])
        source = runs.read_messages(spark, src, glob="part-*.parquet")
        queries.start_ingest(source, f"{base}/t", f"{base}/q", f"{base}/c{i}", once=True).awaitTermination()
        source = runs.read_messages(spark, src, glob="part-*.parquet")
        queries.start_approval_stream(source, f"{base}/m", f"{base}/d{i}", once=True).awaitTermination()
    assert sorted(r.txn_id for r in queries.read_ingested(spark, f"{base}/t").collect()) == ["a", "c"]
    assert queries.read_minutes(spark, f"{base}/m").count() == 2


def test_only_bad_messages_or_none_leave_empty_tables(spark):
    for rows, bad in (([(0, "2025-01-01 10:00:01", "bad")], 1), ([], 0)):
        src = tempfile.mkdtemp(prefix="msgs-")
        write_messages(src, "part-0.parquet", rows)
        paths = runs.run_ingest(spark, src, glob="part-*.parquet")
        assert queries.read_ingested(spark, paths["table"]).count() == 0
        assert queries.read_quarantine(spark, paths["quarantine"]).count() == bad
        assert queries.read_minutes(spark, runs.run_approvals(spark, src, glob="part-*.parquet")["minutes"]).count() == 0
