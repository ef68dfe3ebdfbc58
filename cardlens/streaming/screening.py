"""Screening of streamed transactions against the blocklist and named rules.

The blocklist is read anew for each micro-batch, so a change counts from the next batch on and a query
need not be restarted for it. Decisions are stored like ingested transactions: by day, writer and batch,
so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.status import APPROVED, REJECTED
from cardlens.operators.blocklist import with_blocks
from cardlens.operators.ingest import parse_transactions
from cardlens.sources.schemas import DECISION_COLUMNS, DECISIONS, PARSED_TXN_COLUMNS, QUARANTINE, QUARANTINE_COLUMNS
from cardlens.sources.tables import ensure_table, write_partitions
from cardlens.streaming.compaction import compact_appended, read_appended
from cardlens.streaming.queries import BY_BATCH, BY_DAY, _signed, _trigger, _writer, first_deliveries


def score_rule(threshold: int = 5) -> dict[str, Column]:
    return {"score": F.col("score") < threshold}


def screened(tx: DataFrame, blocklist: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``tx`` with status and reasons: the sorted names of the rules, and kinds of blocklist entries, that reject it.

    A rule whose condition is null does not reject.
    """
    hits = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items()))) if rules else F.array().cast("array<string>")
    reasons = F.array_sort(F.array_distinct(F.concat("blocked", hits)))
    return with_blocks(tx, blocklist).withColumn("reasons", reasons).drop("blocked").withColumn(
        "status", F.when(F.size("reasons") > 0, REJECTED).otherwise(APPROVED))


def write_screened_batch(batch: DataFrame, batch_id: int, blocklist: DataFrame, rules: Mapping[str, Column], table: str,
                         quarantine: str, writer: str) -> None:
    """Decides one micro-batch of parsed messages; bad ones go to the quarantine table."""
    batch = batch.persist()
    try:
        valid = first_deliveries(batch.where(~F.col("rejected")).select("msg_offset", *PARSED_TXN_COLUMNS))
        decided = screened(valid, blocklist, rules).select("msg_offset", *DECISION_COLUMNS, "txn_date").persist()
        write_partitions(_signed(decided, writer, batch_id), table, BY_DAY)
        decided.unpersist()
        bad = batch.where(F.col("rejected")).select(*QUARANTINE_COLUMNS)
        write_partitions(_signed(bad, writer, batch_id), quarantine, BY_BATCH)
    finally:
        batch.unpersist()


def start_screening(messages: DataFrame, blocklist: Callable[[], DataFrame], table: str, quarantine: str, checkpoint: str,
                    rules: Mapping[str, Column] | None = None, trigger: str = "1 second", once: bool = False):
    """Start the screening query; returns the ``StreamingQuery``.

    ``blocklist`` reads the present blocklist and is called for each batch. ``rules`` maps names to conditions
    on the parsed columns that reject a transaction; by default a score below 5.
    """
    rules = score_rule() if rules is None else rules
    ensure_table(messages.sparkSession, table, DECISIONS, BY_DAY)
    ensure_table(messages.sparkSession, quarantine, QUARANTINE, BY_BATCH)
    parsed = parse_transactions(messages, keep=["topic_partition", "arrival_time", "value"])
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: write_screened_batch(df, bid, blocklist(), rules, table, quarantine, _writer(df)))
    return _trigger(writer, trigger, once).start()


def read_decisions(spark: SparkSession, table: str) -> DataFrame:
    """Stored decisions, each ``txn_id`` once, as first delivered."""
    stored = read_appended(spark, table, DECISIONS).select("msg_offset", *DECISION_COLUMNS)
    return first_deliveries(stored).select(*DECISION_COLUMNS)


def compact_decisions(spark: SparkSession, table: str, cutoff: str) -> list[str]:
    """Merges the files of the days before ``cutoff``; returns the merged days."""
    return compact_appended(spark, table, DECISIONS, cutoff, first_deliveries)
