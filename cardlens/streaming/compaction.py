"""Compaction of the tables that streaming queries append to.

A query leaves small files in each ``txn_date``, ``writer`` and ``batch_id`` that it stores. Compaction
merges those of closed days into few files beside the table and then publishes a record that says
which batches the merged files replace, see ``cardlens.sources.versions``. The stream goes on, and no
file that a reader may be using is touched. Late rows of a closed day are read from their
small files until the next compaction merges that day again.

The newest batch of a writer may still be incomplete, so it waits for the next compaction as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.sources.session import cut_lineage
from cardlens.sources.tables import write_partitions
from cardlens.sources.versions import newest, publish

#: Days before ``cutoff`` are merged up to a batch of each writer; ``days`` has the folder of each merged day.
RECORD = "cutoff string, batches map<string,long>, days map<string,string>"
#: A file as the ``binaryFile`` source sees it, with the partition columns that its path names.
FILES = ("path string, modificationTime timestamp, length long, content binary, "
         "txn_date date, writer string, batch_id long")


def _beside(table: str) -> str:
    return f"{table.rstrip('/')}-compacted"


def _record(spark: SparkSession, table: str) -> Row | None:
    return newest(spark, f"{_beside(table)}/versions", RECORD)


def _merged_rows(record: Row | None) -> Column:
    """Whether a row of the small files is in the merged ones. Only partition columns are looked at."""
    merged = F.lit(False)
    for writer, batch in (record["batches"] if record else {}).items():
        merged |= (F.col("writer") == writer) & (F.col("batch_id") <= batch)
    return merged & (F.col("txn_date") < F.lit(record["cutoff"] if record else "0001-01-01").cast("date"))


def _merged_days(spark: SparkSession, table: str, schema: StructType, days: dict[str, str]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], schema)
    base = f"{_beside(table)}/days"
    paths = [f"{base}/{folder}/txn_date={day}" for day, folder in days.items()]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())


def _stored_batches(spark: SparkSession, table: str) -> DataFrame:
    """The day, writer and batch of each small file. They stand in its path, so no file is opened."""
    files = spark.read.format("binaryFile")
    if "batch_id" not in files.load(table).columns:  # a table without rows
        return spark.createDataFrame([], "txn_date date, writer string, batch_id long")
    return files.schema(FILES).load(table).select("txn_date", "writer", "batch_id")


def read_appended(spark: SparkSession, table: str, schema: StructType, days: list[date] | None = None) -> DataFrame:
    """The rows of a table as of now: merged files, and the small files since. ``days`` narrows both.

    Repeated deliveries are merged within the merged files only.
    """
    record = _record(spark, table)
    rows = spark.read.schema(schema).parquet(table).where(~_merged_rows(record))
    merged = dict(record["days"]) if record else {}
    if days is not None:
        rows = rows.where(F.col("txn_date").isin(days))
        merged = {day: merged[day] for day in map(str, days) if day in merged}
    return rows.unionByName(_merged_days(spark, table, schema, merged)) if merged else rows


def compact_appended(spark: SparkSession, table: str, schema: StructType, cutoff: str,
                     merge: Callable[[DataFrame], DataFrame], rows_per_file: int = 4_000_000) -> list[str]:
    """Merges the days before ``cutoff`` that have got rows since the last compaction; returns them.

    ``merge`` drops repeated rows of a table; it must give the same for rows that it has merged before.
    Running it again changes nothing, and a run that failed half-way has no effect.
    """
    record = _record(spark, table)
    cutoff = max(str(date.fromisoformat(cutoff)), record["cutoff"] if record else "")
    batches = _stored_batches(spark, table)
    complete = {r["writer"]: r["last"] - 1 for r in batches.groupBy("writer").agg(F.max("batch_id").alias("last")).collect()}
    fresh = _merged_rows(Row(cutoff=cutoff, batches=complete, days={})) & ~_merged_rows(record)
    days = sorted(str(r["txn_date"]) for r in batches.where(fresh).select("txn_date").distinct().collect())
    if not days:
        return []
    # Listed after the batches were, so all files of the complete ones are there.
    stored = spark.read.schema(schema).option("basePath", table).parquet(*(f"{table.rstrip('/')}/txn_date={day}" for day in days))
    known = dict(record["days"]) if record else {}
    before = _merged_days(spark, table, schema, {d: known[d] for d in days if d in known})
    folder = f"merge={uuid.uuid4().hex[:12]}"
    merged = merge(stored.where(fresh).unionByName(before).drop("writer", "batch_id"))
    write_partitions(cut_lineage(merged), f"{_beside(table)}/days/{folder}", ["txn_date"], rows_per_file)
    publish(spark, f"{_beside(table)}/versions", RECORD, (cutoff, complete, known | dict.fromkeys(days, folder)), record)
    return days
