"""Ready-made runs of the fraud jobs over a folder of tables.

Beside ``card_txns.parquet`` and ``txn_messages.parquet`` the folder holds ``chargebacks.parquet`` and
``blocklist.parquet``. Jobs that write tables put them under the work folder unless told where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import backtest, disputes, risk
from cardlens.operators.blocklist import merged_periods
from cardlens.operators.cases import fraud_cases
from cardlens.sources.session import use_utc, work_path
from cardlens.sources.tables import overwrite_table, read_table
from cardlens.sources.versions import read_replaced, replace_table
from cardlens.streaming import runs, screening


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def chargeback_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Match each dispute to its transaction; ambiguous and unmatched cases also go to a table for review."""
    out = out or work_path(spark, "reconciliation")
    overwrite_table(disputes.reconcile(*_tables(spark, folder, "chargebacks", "card_txns")), f"{out}/cases")
    cases = spark.read.parquet(f"{out}/cases")
    overwrite_table(cases.where("outcome != 'matched'").select("case_id", "outcome"), f"{out}/review")
    return cases


def compromise_point_report(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Merchants by how many of their cards were misused soon after."""
    return disputes.compromise_points(*_tables(spark, folder, "card_txns", "chargebacks"), days)


def cards_to_reissue(spark: SparkSession, folder: str, as_of: str = "2025-02-01 00:00:00") -> DataFrame:
    """Cards used where card data has probably leaked, and not misused so far."""
    return disputes.cards_to_reissue(*_tables(spark, folder, "card_txns", "chargebacks"), as_of)


def chargeback_risk_model(spark: SparkSession, folder: str, as_of: str = "2025-02-01 00:00:00", model_path: str | None = None) -> DataFrame:
    """Learn from the disputes known at a moment, and score the transactions from then on."""
    return risk.learn_and_score(*_tables(spark, folder, "card_txns", "chargebacks"), as_of, model_path or work_path(spark, "risk-model"))


def rule_backtest(spark: SparkSession, folder: str, rules: dict[str, Column] | None = None) -> DataFrame:
    """What screening rules would have caught among past transactions; by default four common ones."""
    tx, chargebacks = _tables(spark, folder, "card_txns", "chargebacks")
    rules = rules or {"large": F.col("amount") >= 200, "night": F.hour("txn_time") < 7, "abroad": F.col("country") != "US",
                      "burst": F.col("recent") >= 2}
    return backtest.rule_backtest(tx.select("txn_id", "cc_no", "txn_time", "amount", "country", "status"), chargebacks, rules)


def fraud_case_queue(spark: SparkSession, folder: str) -> DataFrame:
    """One case per card and day from all alerts, the most suspicious first."""
    return fraud_cases(*_tables(spark, folder, "card_txns", "blocklist"))


def blocklist_refresh(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Block reported cards, merge periods, and replace the blocklist that screening reads."""
    path = path or work_path(spark, "blocklist")
    periods = merged_periods(*_tables(spark, folder, "blocklist", "chargebacks"))
    replace_table(periods, path)
    return read_replaced(spark, path, periods.schema)


def stream_screening(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Screen the message stream, with a rule of our own for large amounts with a low score."""
    base = base or work_path(spark, "screening")
    rules = screening.score_rule() | {"amount": (F.col("amount") >= 200) & (F.col("score") < 20)}
    query = screening.start_screening(runs._source(spark, folder, runs.MESSAGE_FILES, None), lambda: read_table(spark, folder, "blocklist"),
                                      f"{base}/decisions", f"{base}/quarantine", f"{base}/checkpoint", rules, once=True)
    query.awaitTermination()
    return screening.read_decisions(spark, f"{base}/decisions")
