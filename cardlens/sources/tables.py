"""Reading and writing tables.

Readers always pass a declared schema. Writers never write to a location
that the DataFrame being written reads from, because Parquet has no atomic
replace: the job would delete its own input half-way.
"""

from __future__ import annotations

import math
import posixpath
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from cardlens.sources.schemas import CARD_TXNS, SENSOR_READINGS, TABLE_SCHEMAS, TXN_MESSAGES


def table_path(folder: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: StructType, view: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a whole typed table; optionally register it for SQL under ``view``."""
    df = spark.read.schema(schema).format(fmt).load(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_table(spark: SparkSession, folder: str, name: str, view: str | None = None) -> DataFrame:
    """Read one of the known tables (card_txns, txn_messages, sensor_readings)."""
    return scan_table(spark, table_path(folder, name), TABLE_SCHEMAS[name], view)


def card_txns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored transaction table, stored copies included."""
    return scan_table(spark, table_path(folder, "card_txns"), CARD_TXNS)


def txn_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message log as a batch table."""
    return scan_table(spark, table_path(folder, "txn_messages"), TXN_MESSAGES)


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, table_path(folder, "sensor_readings"), SENSOR_READINGS)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch frame that has fewer partitions than the cluster has cores.

    A large table already arrives in many splits and is returned unchanged;
    a small file read as one split would otherwise run CPU-heavy per-row
    work (such as parsing) in a single task.
    """
    if df.isStreaming:
        return df
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    return df if have >= want else df.repartition(want)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty table unless there is one, so readers find it before its first row."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schema).write.partitionBy(*partition_by).parquet(path)


def _location(path: str) -> tuple[str, str, str]:
    """(scheme, authority, normalised path); local paths and file: URIs compare equal."""
    u = urlparse(path)
    if u.scheme in ("", "file"):
        return "", "", posixpath.normpath(u.path if u.scheme else path)
    return u.scheme, u.netloc, posixpath.normpath(u.path)


def _check_not_reading(df: DataFrame, path: str) -> None:
    scheme, host, target = _location(path)
    for f in df.inputFiles():
        fs, fh, fp = _location(f)
        if (fs, fh) == (scheme, host) and (fp == target or fp.startswith(target + "/")):
            raise ValueError(f"refusing to overwrite {path}: the result reads from it")


def with_bloom_filters(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
    """Lets readers skip row groups that lack a looked-up value of these columns. Filters are sized by the values written."""
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    return writer.option("parquet.bloom.filter.adaptive.enabled", "true")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace a table in full. An empty result leaves an empty table, not none."""
    _check_not_reading(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str], rows_per_file: int = 2_000_000) -> str:
    """Overwrite just the partitions ``df`` produces, in files of bounded size.

    A small frame is grouped so each partition gets one file. A large one
    (such as a backlog caught up in one batch) spreads each partition over
    about ``rows / rows_per_file`` files by a hash of its plain columns, so
    no single task writes a whole partition. Pass a persisted or
    checkpointed frame: it is counted first.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_file))
    if buckets == 1:
        grouped = df.repartition(*partition_by)
    else:
        plain = [f.name for f in df.schema.fields
                 if not isinstance(f.dataType, (MapType, ArrayType, StructType))]
        spread_key = F.pmod(F.xxhash64(*[F.col(c) for c in plain]), F.lit(buckets))
        grouped = df.repartition(*partition_by, spread_key)
    (grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path))
    return path


def append_table(df: DataFrame, path: str, batch_id: int | Column, date_from: str = "txn_time",
                 rows_per_file: int = 2_000_000) -> str:
    """Append one batch to a table partitioned by ``txn_date`` and ``batch_id``.

    The write overwrites only the partitions this batch produces, so writing
    the same batch again replaces its earlier rows instead of adding them
    twice. ``txn_date`` is taken from ``date_from`` when absent. File sizes
    are bounded as in :func:`write_partitions`.
    """
    out = df
    if "txn_date" not in out.columns:
        out = out.withColumn("txn_date", F.to_date(F.col(date_from)))
    bid = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    out = out.withColumn("batch_id", bid.cast("long"))
    return write_partitions(out, path, ["txn_date", "batch_id"], rows_per_file)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write rows as JSON lines, keeping null fields as JSON null.

    Maps become objects, arrays arrays, and times ISO-8601 with the zone.
    """
    (df.write.mode(mode).option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
