"""The command-line jobs, run in-process on the small tables."""

from __future__ import annotations

import tempfile

from cardlens.__main__ import main
from cardlens.plans.upkeep import read_totals
from cardlens.streaming.queries import read_minutes


def test_batch_jobs_write_their_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["card-rollups", "--tables", sf0001, "--out", out + "/cards"]) == 0
    assert spark.read.parquet(out + "/cards/card_rollup_year").count() > 0
    assert main(["expire", "--tables", sf0001, "--out", out + "/kept", "--as-of", "2025-02-20 00:00:00"]) == 0
    assert spark.read.parquet(out + "/kept").count() > 0
    assert main(["approval-metrics", "--tables", sf0001, "--out", out + "/minutes"]) == 0
    assert spark.read.parquet(out + "/minutes").count() > 0


def test_upkeep_counts_a_day_and_repair_writes_a_new_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["upkeep", "--tables", sf0001, "--out", out + "/spending", "--day", "2025-02-01"]) == 0
    assert {str(r["updated_on"]) for r in read_totals(spark, out + "/spending").collect()} == {"2025-02-01"}
    assert main(["repair", "--tables", sf0001, "--out", out + "/repaired"]) == 0
    assert spark.read.parquet(out + "/repaired").count() > 0


def test_ingest_job_processes_available_messages(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    args = ["ingest", "--source", sf0001, "--glob", "txn_messages*.parquet", "--table", out + "/t",
            "--quarantine", out + "/q", "--checkpoint", out + "/c", "--once"]
    assert main(args) == 0
    assert spark.read.parquet(out + "/t").count() > 0


def test_screening_reads_the_refreshed_blocklist_and_is_compacted(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["blocklist", "--tables", sf0001, "--blocklist", out + "/list"]) == 0
    assert main(["screen", "--source", sf0001, "--glob", "txn_messages*.parquet", "--table", out + "/s", "--quarantine", out + "/sq",
                 "--blocklist", out + "/list", "--checkpoint", out + "/sc", "--rule", "large=amount >= 50", "--once"]) == 0
    reasons = {r["reason"] for r in spark.read.parquet(out + "/s").selectExpr("explode(reasons) AS reason").distinct().collect()}
    assert {"score", "large"} <= reasons
    assert main(["reconcile", "--tables", sf0001, "--out", out + "/cases"]) == 0
    assert spark.read.parquet(out + "/cases/cases").count() > 0


def test_compaction_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["approvals-stream", "--source", sf0001, "--glob", "txn_messages*.parquet", "--out", out + "/m", "--checkpoint", out + "/c", "--once"]) == 0
    before = sorted(read_minutes(spark, out + "/m").collect())
    assert main(["compact-stream", "--out", out + "/m", "--cutoff", "2025-02-01"]) == 0
    assert sorted(read_minutes(spark, out + "/m").collect()) == before
