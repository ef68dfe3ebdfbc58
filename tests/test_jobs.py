"""Refresh jobs, table writers and maintenance."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from cardlens.sources import maintenance, tables
from cardlens.sources.schemas import CARD_TXNS
from tests.rows import txns


def test_overwrite_replaces_and_empty_truncates(spark):
    out = tempfile.mkdtemp(prefix="report-") + "/t"
    tables.overwrite_table(spark.range(5), out)
    tables.overwrite_table(spark.range(2).where("id > 10"), out)
    assert os.path.isdir(out) and spark.read.parquet(out).count() == 0


def test_overwrite_refuses_its_own_input(spark):
    out = tempfile.mkdtemp(prefix="report-") + "/t"
    tables.overwrite_table(spark.range(5), out)
    try:
        tables.overwrite_table(spark.read.parquet(out), out)
    except ValueError:
        return
    raise AssertionError("overwriting the input was allowed")


def test_export_keeps_nulls(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/j"
    tx = txns(spark, [dict(notes=None, items={"a": 1.5}, tags=["X"])])
    tables.export_json(tx, out)
    text = "".join(open(f).read() for f in glob.glob(out + "/*.json"))
    assert '"notes":null' in text and '"items":{"a":1.5}' in text and '"tags":["X"]' in text
    back = tables.read_json(spark, out, CARD_TXNS).collect()[0]
    assert back.asDict() == tx.collect()[0].asDict()


def test_compaction_keeps_every_row_in_few_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="compact-") + "/c"
    tx = tables.card_txns(spark, sf001)
    maintenance.compact_closed_days(tx, "2025-02-01", out, rows_per_file=2_000)
    cols = [F.to_json("items").alias("items") if c == "items" else F.col(c) for c in CARD_TXNS.fieldNames()]
    back = spark.read.parquet(out)
    want = tx.where(F.col("txn_time") < F.lit("2025-02-01 00:00:00Z").cast("timestamp"))
    assert back.select(cols).exceptAll(want.select(cols)).count() == 0
    assert back.count() == want.count()
    per_day = [len(glob.glob(d + "/*.parquet")) for d in glob.glob(out + "/txn_date=*")]
    assert max(per_day) <= 2


def test_compaction_shares_a_large_day_among_tasks(spark):
    out = tempfile.mkdtemp(prefix="compact-") + "/c"
    tx = spark.range(2_200_000).select(
        F.format_string("%06d", F.col("id") % 50_000).alias("cc_no"), F.col("id").cast("string").alias("txn_id"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") % 86_400).alias("txn_time"))
    maintenance.compact_closed_days(tx, "2025-02-01", out)
    sizes = [r["count"] for r in spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 2_200_000
    assert len(sizes) == 3 and max(sizes) < 1_000_000


def test_large_batch_spreads_each_partition(spark):
    out = tempfile.mkdtemp(prefix="append-") + "/t"
    tx = txns(spark, [dict(txn_time=f"2025-01-0{1 + i % 2} 10:00:00", txn_id=f"t{i}") for i in range(40)])
    # Tiny partitions would be merged back by adaptive execution; real batches are far larger.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.append_table(tx, out, 7, rows_per_file=10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    day_files = [len(glob.glob(d + "/batch_id=7/*.parquet")) for d in glob.glob(out + "/txn_date=*")]
    assert len(day_files) == 2 and max(day_files) > 1
    tables.append_table(tx, out, 7, rows_per_file=10)
    assert spark.read.parquet(out).count() == 40
