"""Tables that change while others read them.

A table's versions are small JSON records in a folder of their own. A record names the files that
hold the table's rows, is written after them, and appears at once. Readers take the newest record,
so they see either the old rows or the new ones, never a part of both. Replaced files stay for those who
still read them; remove them by age, as a rule of the storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def newest(spark: SparkSession, folder: str, schema: str) -> Row | None:
    """The newest record of a folder, with its ``version``; None if there is none."""
    try:
        return spark.read.schema(f"version long, {schema}").json(folder).orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(spark: SparkSession, folder: str, schema: str, record: tuple, after: Row | None) -> int:
    """Writes the record that follows ``after``. Fails if another job has published that version before."""
    version = (after["version"] if after else 0) + 1
    rows = spark.createDataFrame([(version, *record)], f"version long, {schema}").drop("version")
    rows.coalesce(1).write.mode("errorifexists").json(f"{folder}/version={version}")
    return version


def replace_table(df: DataFrame, path: str) -> str:
    """Replaces all rows of a table at once. The new rows may be made from the present ones."""
    spark = df.sparkSession
    present = newest(spark, f"{path}/versions", "files string")
    files = f"rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{files}")
    publish(spark, f"{path}/versions", "files string", (files,), present)
    return path


def read_replaced(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The present rows of a table that ``replace_table`` writes."""
    present = newest(spark, f"{path}/versions", "files string")
    if present is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{present['files']}")
