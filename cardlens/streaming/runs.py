"""Run the streaming queries over a folder of message files until caught up.

Each run processes everything available (``availableNow``), stops, and
returns what the query stored, read back. Outputs and checkpoints go to
fresh locations under ``spark.checkpoint.dir`` unless given; starting a
run again with the same locations resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.session import use_utc, work_path
from cardlens.streaming import queries
from cardlens.streaming.messages import read_messages, start_message_copy

MESSAGE_FILES = "txn_messages*.parquet"


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    try:
        sc = spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
    except Exception:
        return False


def _source(spark: SparkSession, folder: str, glob: str, max_files: int | None) -> DataFrame:
    """Message files: a ``txn_messages.parquet`` folder of files if there is one,
    else the files in ``folder`` matching ``glob``."""
    use_utc(spark)
    table = f"{folder.rstrip('/')}/txn_messages.parquet"
    if glob == MESSAGE_FILES and _is_directory(spark, table):
        return read_messages(spark, table, "parquet", max_files_per_trigger=max_files)
    return read_messages(spark, folder, "parquet", glob=glob, max_files_per_trigger=max_files)


def run_ingest(spark: SparkSession, folder: str, glob: str = MESSAGE_FILES, base: str | None = None,
               max_files: int | None = None) -> dict[str, str]:
    base = base or work_path(spark, "ingest")
    paths = {"table": f"{base}/transactions", "quarantine": f"{base}/quarantine",
             "checkpoint": f"{base}/checkpoint"}
    q = queries.start_ingest(_source(spark, folder, glob, max_files), paths["table"], paths["quarantine"],
                             paths["checkpoint"], once=True)
    q.awaitTermination()
    return paths


def run_approvals(spark: SparkSession, folder: str, glob: str = MESSAGE_FILES, base: str | None = None,
                  max_files: int | None = None) -> dict[str, str]:
    base = base or work_path(spark, "approvals")
    paths = {"minutes": f"{base}/minutes", "checkpoint": f"{base}/checkpoint"}
    q = queries.start_approval_stream(_source(spark, folder, glob, max_files), paths["minutes"],
                                      paths["checkpoint"], once=True)
    q.awaitTermination()
    return paths


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message log; the stored transactions, each txn_id once."""
    return queries.read_ingested(spark, run_ingest(spark, folder)["table"])


def stream_approval_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute approval counts from the message stream, as stored."""
    return queries.read_minutes(spark, run_approvals(spark, folder)["minutes"])


def stream_approval_hour_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Minute rows with hour-to-date totals, read back from the stored minute table."""
    return queries.read_minute_metrics(spark, run_approvals(spark, folder)["minutes"])


def read_messages_stream(spark: SparkSession, folder: str, glob: str = MESSAGE_FILES,
                         base: str | None = None) -> DataFrame:
    """Land the raw message stream unchanged and read it back."""
    base = base or work_path(spark, "messages")
    q = start_message_copy(_source(spark, folder, glob, None), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out").select("msg_offset", "topic_partition", "arrival_time", "value")
