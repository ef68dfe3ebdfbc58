"""Streaming ingest and approval metrics.

Nothing is dropped for being late. Ingest parses and scores every message in
generated JVM code. In ``foreachBatch`` it writes valid rows to a table
partitioned by ``txn_date``, ``writer`` and ``batch_id``, and bad messages to a
quarantine table. The writer is the streaming query, whose id its checkpoint
keeps. A batch replayed after a failure replaces its own earlier output,
while a query with a new checkpoint adds to what others have stored. A
redelivered transaction is collapsed inside its batch and again on read.

The approval query keeps one short row per transaction in the same way. Each
batch then recounts the minutes it touched from these rows and writes absolute
counts. It opens the files of their days only, and of these reads the ones with their hours. A minute's transactions only grow in number,
so its row with the highest total is the current one. Hour-to-date totals
are computed on read. Restarts, replays and redeliveries never count twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.periods import clock_bucket
from cardlens.functions.status import APPROVED
from cardlens.operators.approvals import MINUTE_COLUMNS, hour_to_date, rate
from cardlens.operators.dedup import latest_per_key
from cardlens.operators.ingest import parse_transactions
from cardlens.sources.schemas import (
    APPROVAL_FLAGS, INGESTED, MINUTE_COUNTS, PARSED_TXN_COLUMNS, QUARANTINE, QUARANTINE_COLUMNS,
)
from cardlens.sources.tables import ensure_table, write_partitions
from cardlens.streaming.compaction import compact_appended, read_appended

BY_DAY = ["txn_date", "writer", "batch_id"]
BY_BATCH = ["writer", "batch_id"]


def _trigger(writer, trigger: str, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)


def _writer(batch: DataFrame) -> str:
    """The id of the streaming query that the batch belongs to; a restart on its checkpoint keeps it."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _signed(df: DataFrame, writer: str, batch_id: int) -> DataFrame:
    return df.withColumns({"writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("long")})


def first_deliveries(tx: DataFrame) -> DataFrame:
    """Each ``txn_id`` once, as the message with the smallest offset has it."""
    row = F.struct(*tx.columns)
    return tx.groupBy("txn_id").agg(F.min_by(row, "msg_offset").alias("_row")).select("_row.*")


def write_ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str, writer: str) -> None:
    """Store one micro-batch: valid rows by date and batch, bad messages by batch."""
    batch = batch.persist()
    try:
        valid = first_deliveries(batch.where(~F.col("rejected")).select("msg_offset", *PARSED_TXN_COLUMNS))
        write_partitions(_signed(valid, writer, batch_id), table, BY_DAY)
        bad = batch.where(F.col("rejected")).select(*QUARANTINE_COLUMNS)
        write_partitions(_signed(bad, writer, batch_id), quarantine, BY_BATCH)
    finally:
        batch.unpersist()


def start_ingest(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                 trigger: str = "1 second", once: bool = False, reject: Column | None = None):
    """Start the ingest query; returns the ``StreamingQuery``.

    ``reject`` is the caller's own scoring rule, see ``parse_transactions``.
    """
    ensure_table(messages.sparkSession, table, INGESTED, BY_DAY)
    ensure_table(messages.sparkSession, quarantine, QUARANTINE, BY_BATCH)
    parsed = parse_transactions(messages, keep=["topic_partition", "arrival_time", "value"], reject=reject)
    writer = (parsed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_ingest_batch(df, bid, table, quarantine, _writer(df))))
    return _trigger(writer, trigger, once).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Stored transactions, each ``txn_id`` once."""
    stored = read_appended(spark, table, INGESTED).select("msg_offset", *PARSED_TXN_COLUMNS)
    return first_deliveries(stored).select(*PARSED_TXN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(quarantine).select(*QUARANTINE_COLUMNS)


def _flags(out: str) -> str:
    return f"{out.rstrip('/')}/transactions"


def _minutes(out: str) -> str:
    return f"{out.rstrip('/')}/minutes"


def write_minute_batch(batch: DataFrame, batch_id: int, out: str, writer: str) -> None:
    """Store the transactions of one micro-batch and recount the minutes they fall into."""
    spark = batch.sparkSession
    batch = batch.distinct().persist()
    try:
        write_partitions(_signed(batch, writer, batch_id), _flags(out), BY_DAY)
        hours = {r["txn_date"]: r["hours"] for r in
                 batch.groupBy("txn_date").agg(F.collect_set("hour").alias("hours")).collect()}
        if not hours:
            return
        touched = reduce(or_, ((F.col("txn_date") == day) & F.col("hour").isin(at) for day, at in hours.items()))
        stored = read_appended(spark, _flags(out), APPROVAL_FLAGS, list(hours)).where(touched)
        counts = (stored.join(batch.select("time").distinct(), "time", "left_semi")
                  .select("txn_id", "time", "approved").distinct()
                  .groupBy("time").agg(F.count(F.lit(1)).alias("ttl_txn_min"),
                                       F.count_if("approved").alias("approved_txn_min"))
                  .withColumn("txn_date", F.to_date("time"))).persist()
        try:
            write_partitions(_signed(counts, writer, batch_id), _minutes(out), BY_DAY)
        finally:
            counts.unpersist()
    finally:
        batch.unpersist()


def start_approval_stream(messages: DataFrame, out: str, checkpoint: str, trigger: str = "1 minute",
                          once: bool = False, reject: Column | None = None):
    """Start the minute-approval query; returns the ``StreamingQuery``.

    ``out`` gets two tables: ``transactions`` and ``minutes``. One query at a time may write to it.
    ``reject`` is the caller's own scoring rule, see ``parse_transactions``.
    """
    ensure_table(messages.sparkSession, _flags(out), APPROVAL_FLAGS, BY_DAY)
    ensure_table(messages.sparkSession, _minutes(out), MINUTE_COUNTS, BY_DAY)
    flags = parse_transactions(messages, reject=reject).where(~F.col("rejected")).select(
        "txn_id", clock_bucket("1 minute").alias("time"), (F.col("status") == APPROVED).alias("approved"), "txn_date", "hour")
    writer = (flags.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_minute_batch(df, bid, out, _writer(df))))
    return _trigger(writer, trigger, once).start()


def current_minutes(counts: DataFrame) -> DataFrame:
    """The row with the highest total of each minute."""
    return latest_per_key(counts, ["time"], ["ttl_txn_min"])


def read_minutes(spark: SparkSession, out: str) -> DataFrame:
    """Current per-minute counts: the row with the highest total of each minute."""
    rows = current_minutes(read_appended(spark, _minutes(out), MINUTE_COUNTS))
    return rows.select("time", "ttl_txn_min", "approved_txn_min",
                       rate("approved_txn_min", "ttl_txn_min").alias("approved_rate_min")).select(*MINUTE_COLUMNS)


def read_minute_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Minute rows with calendar parts and hour-to-date totals."""
    return hour_to_date(read_minutes(spark, out).select("time", "ttl_txn_min", "approved_txn_min"))


def compact_transactions(spark: SparkSession, table: str, cutoff: str) -> list[str]:
    """Merges the ingest query's files of the days before ``cutoff``, each ``txn_id`` once; returns the merged days."""
    return compact_appended(spark, table, INGESTED, cutoff, first_deliveries)


def compact_minutes(spark: SparkSession, out: str, cutoff: str) -> list[str]:
    """The same for both tables of the minute-approval query; returns the merged days of the minutes."""
    compact_appended(spark, _flags(out), APPROVAL_FLAGS, cutoff, DataFrame.distinct)
    return compact_appended(spark, _minutes(out), MINUTE_COUNTS, cutoff, current_minutes)
