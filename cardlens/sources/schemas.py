"""Declared schemas. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

ITEMS = MapType(StringType(), DoubleType())
TAGS = ArrayType(StringType())

# The stored transaction table, as written by the stream consumer and the application.
CARD_TXNS = StructType([
    StructField("cc_no", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("txn_time", TimestampType()),
    StructField("amount", DoubleType()),
    StructField("cc_provider", StringType()),
    StructField("country", StringType()),
    StructField("date_text", StringType()),
    StructField("hour", IntegerType()),
    StructField("items", ITEMS),
    StructField("location", StringType()),
    StructField("merchant", StringType()),
    StructField("min", IntegerType()),
    StructField("notes", StringType()),
    StructField("status", StringType()),
    StructField("tags", TAGS),
    StructField("txn_id", StringType()),
    StructField("user_id", StringType()),
])

CARD_TXN_COLUMNS = [f.name for f in CARD_TXNS.fields]

# Raw messages as read from the log: one ';'-separated value per message.
TXN_MESSAGES = StructType([
    StructField("msg_offset", LongType()),
    StructField("topic_partition", IntegerType()),
    StructField("arrival_time", TimestampType()),
    StructField("value", StringType()),
])

# A plain time series for the simple chart.
SENSOR_READINGS = StructType([
    StructField("read_time", TimestampType()),
    StructField("value", DoubleType()),
])

# Disputes raised by card holders.
CHARGEBACKS = StructType([
    StructField("case_id", LongType()),
    StructField("received_time", TimestampType()),
    StructField("cc_no", StringType()),
    StructField("txn_id", StringType()),
    StructField("purchase_day", DateType()),
    StructField("amount", DoubleType()),
    StructField("reason", StringType()),
])

# Cards, BINs and merchants blocked for a time.
BLOCKLIST = StructType([
    StructField("entry_id", LongType()),
    StructField("kind", StringType()),
    StructField("value", StringType()),
    StructField("blocked_from", TimestampType()),
    StructField("blocked_to", TimestampType()),
])

# A transaction parsed from a message.
PARSED_TXN = StructType([
    StructField("txn_id", StringType()),
    StructField("cc_no", StringType()),
    StructField("cc_provider", StringType()),
    StructField("txn_time", TimestampType()),
    StructField("merchant", StringType()),
    StructField("location", StringType()),
    StructField("country", StringType()),
    StructField("items", ITEMS),
    StructField("amount", DoubleType()),
    StructField("score", IntegerType()),
    StructField("status", StringType()),
    StructField("txn_date", DateType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("min", IntegerType()),
])

# A screened transaction with the names of the rules that reject it.
DECISION_COLUMNS = ["txn_id", "cc_no", "merchant", "txn_time", "amount", "score", "status", "reasons"]

PARSED_TXN_COLUMNS = [f.name for f in PARSED_TXN.fields]

# Which streaming query stored a row, and in which of its batches.
WRITTEN_BY = [StructField("writer", StringType()), StructField("batch_id", LongType())]

# The stream's transaction table, partitioned by txn_date, writer and batch_id.
INGESTED = StructType([StructField("msg_offset", LongType()), *PARSED_TXN.fields, *WRITTEN_BY])

DECISIONS = StructType([StructField("msg_offset", LongType()), *(f for f in PARSED_TXN.fields if f.name in DECISION_COLUMNS),
                        StructField("reasons", ArrayType(StringType())), StructField("txn_date", DateType()), *WRITTEN_BY])

QUARANTINE = StructType([*TXN_MESSAGES.fields, StructField("reject_reason", StringType()), *WRITTEN_BY])
QUARANTINE_COLUMNS = ["msg_offset", "topic_partition", "arrival_time", "value", "reject_reason"]

# What the minute counts are made from: one short row per delivered transaction.
APPROVAL_FLAGS = StructType([
    StructField("txn_id", StringType()),
    StructField("time", TimestampType()),
    StructField("approved", BooleanType()),
    StructField("txn_date", DateType()),
    StructField("hour", IntegerType()),
    *WRITTEN_BY,
])
MINUTE_COUNTS = StructType([
    StructField("time", TimestampType()),
    StructField("ttl_txn_min", LongType()),
    StructField("approved_txn_min", LongType()),
    StructField("txn_date", DateType()),
    *WRITTEN_BY,
])

TABLE_SCHEMAS = {
    "card_txns": CARD_TXNS,
    "txn_messages": TXN_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "chargebacks": CHARGEBACKS,
    "blocklist": BLOCKLIST,
}

__all__ = [
    "CARD_TXNS", "CARD_TXN_COLUMNS", "TXN_MESSAGES", "SENSOR_READINGS", "PARSED_TXN",
    "PARSED_TXN_COLUMNS", "INGESTED", "QUARANTINE", "QUARANTINE_COLUMNS", "APPROVAL_FLAGS", "MINUTE_COUNTS",
    "CHARGEBACKS", "BLOCKLIST", "DECISIONS", "DECISION_COLUMNS", "TABLE_SCHEMAS", "ITEMS", "TAGS",
]
