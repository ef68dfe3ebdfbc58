"""Spending reports that are brought up to date with each batch of messages.

A batch adds its new transactions to the stored ones and rewrites the totals of the periods that they fall
in, late ones included; all other files stay. A record published at the end names the files that hold the
present state (see ``cardlens.sources.versions``). So readers see the report's transactions and totals in
step, and a batch that failed half-way has had no effect and can be run again.

A transaction counts once, at its first delivery. To know redeliveries, a batch is compared with the ids
stored so far; of earlier batches only that column is read.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.money import cents, finite
from cardlens.operators.ingest import valid_transactions
from cardlens.operators.rollups import GRAINS, MERCHANT_TOTAL_COLUMNS, period_key
from cardlens.sources.session import cut_lineage, use_utc, work_path
from cardlens.sources.tables import spread, txn_messages, write_partitions
from cardlens.sources.versions import newest, publish

#: ``runs`` are the folders of all counted transactions; ``parts`` has the folder of each period's totals.
RECORD = "runs array<string>, parts map<string,string>"
TRANSACTIONS = ("txn_id string, cc_no string, cc_provider string, txn_time timestamp, merchant string, location string, country string, "
                "items map<string,double>, amount double, status string, counted_on date, txn_date date")
TOTALS = ("report string, name string, period int, cents long, min_amount double, max_amount double, total_count long, "
          "updated_on date, part string")
KEY = ["part", "report", "name", "period"]


def _first_deliveries(messages: DataFrame) -> DataFrame:
    """Each valid transaction in its earliest batch, there at its smallest offset."""
    valid = valid_transactions(messages).withColumn("counted_on", F.to_date("arrival_time"))
    names = [c.split()[0] for c in TRANSACTIONS.split(", ")]
    first = F.min_by(F.struct(*names[1:]), F.struct("counted_on", "msg_offset"))
    # The id stays the grouping key, so the rows are already where a join by id needs them.
    return valid.groupBy("txn_id").agg(first.alias("first")).select("txn_id", "first.*")


def _transactions(spark: SparkSession, base: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], TRANSACTIONS)
    return spark.read.schema(TRANSACTIONS).option("basePath", f"{base}/transactions").parquet(
        *(f"{base}/transactions/{run}" for run in runs)).drop("run")


def _totals(spark: SparkSession, base: str, parts: dict[str, str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).option("basePath", f"{base}/totals").parquet(
        *(f"{base}/totals/{run}/part={part}" for part, run in parts.items())).drop("run")


def _counted(tx: DataFrame) -> DataFrame:
    """Each row of ``tx`` as a total of its own in every report. ``part`` is the day, month or year whose files hold the row."""
    rows = [F.struct(F.lit(f"card_{grain}").alias("report"), F.col("cc_no").alias("name"), period_key(grain).alias("period"),
                     period_key("day" if grain == "hour" else grain).cast("string").alias("part")) for grain in GRAINS]
    rows.append(F.struct(F.lit("merchant_day").alias("report"), F.col("merchant").alias("name"), period_key("day").alias("period"),
                         period_key("day").cast("string").alias("part")))
    return tx.select(cents("amount").alias("cents"), finite("amount").alias("min_amount"), finite("amount").alias("max_amount"),
                     F.lit(1).cast("long").alias("total_count"), F.col("counted_on").alias("updated_on"), F.inline(F.array(*rows)))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEY).agg(
        F.sum("cents").alias("cents"), F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
        F.sum("total_count").alias("total_count"), F.max("updated_on").alias("updated_on"))


def update_reports(messages: DataFrame, base: str, rows_per_file: int = 4_000_000) -> list[str]:
    """Counts the transactions of one or more batches of messages; returns the days, months and years rewritten.

    Batches come in the order of their arrival. Redeliveries, and a batch that is run again, change nothing.
    """
    spark = messages.sparkSession
    record = newest(spark, f"{base}/versions", RECORD)
    runs, parts = (list(record["runs"]), dict(record["parts"])) if record else ([], {})
    run = f"run={uuid.uuid4().hex[:12]}"
    fresh = cut_lineage(_first_deliveries(messages).join(_transactions(spark, base, runs).select("txn_id"), "txn_id", "left_anti"))
    added = _counted(fresh)
    touched = sorted(r["part"] for r in added.select("part").distinct().collect())
    if not touched:
        return []
    write_partitions(fresh, f"{base}/transactions/{run}", ["txn_date"], rows_per_file)
    before = _totals(spark, base, {p: parts[p] for p in touched if p in parts})
    write_partitions(cut_lineage(_summed(added.unionByName(before))), f"{base}/totals/{run}", ["part"], rows_per_file)
    publish(spark, f"{base}/versions", RECORD, ([*runs, run], parts | dict.fromkeys(touched, run)), record)
    return touched


def read_totals(spark: SparkSession, base: str) -> DataFrame:
    """All reports' rows, by report, name and period, with the batch that last changed each."""
    record = newest(spark, f"{base}/versions", RECORD)
    return _totals(spark, base, dict(record["parts"]) if record else {}).select(
        "report", "name", "period", (F.col("cents") / 100.0).alias("total_amount"), "min_amount", "max_amount", "total_count", "updated_on")


def read_merchant_day(spark: SparkSession, base: str, day: date) -> DataFrame:
    """The merchant-day report of one day: its transactions, each with the totals of its merchant."""
    record = newest(spark, f"{base}/versions", RECORD)
    runs, parts = (record["runs"], dict(record["parts"])) if record else ([], {})
    part = f"{day:%Y%m%d}"
    totals = _totals(spark, base, {part: parts[part]} if part in parts else {}).where("report = 'merchant_day'").select(
        F.col("name").alias("merchant"), F.col("period").alias("day"), (F.col("cents") / 100.0).alias("total_amount"),
        *MERCHANT_TOTAL_COLUMNS[1:])
    detail = _transactions(spark, base, runs).where(F.col("txn_date") == F.lit(day)).drop("txn_date", "counted_on")
    return detail.join(totals, "merchant")


def update_from_log(spark: SparkSession, folder: str, base: str, first: date, last: date | None = None) -> list[str]:
    """Counts the messages of the log that arrived on one UTC date, or from one to another."""
    use_utc(spark)
    end = (last or first) + timedelta(days=1)
    arrived = (F.col("arrival_time") >= F.lit(str(first)).cast("timestamp")) & (F.col("arrival_time") < F.lit(str(end)).cast("timestamp"))
    return update_reports(spread(txn_messages(spark, folder).where(arrived)), base)


def report_upkeep(spark: SparkSession, folder: str, base: str | None = None, days_a_run: int = 31) -> DataFrame:
    """Catches up with the whole message log; the reports' rows.

    A backlog is counted in runs of several batches. The result is that of one run for each batch,
    as each row remembers the batch that counted it.
    """
    use_utc(spark)
    base = base or work_path(spark, "upkeep")
    span = txn_messages(spark, folder).agg(F.to_date(F.min("arrival_time")).alias("first"), F.to_date(F.max("arrival_time")).alias("last")).first()
    day = span["first"]
    while day is not None and day <= span["last"]:
        until = min(day + timedelta(days=days_a_run - 1), span["last"])
        update_from_log(spark, folder, base, day, until)
        day = until + timedelta(days=1)
    return read_totals(spark, base)
