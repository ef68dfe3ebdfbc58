"""Ready-made reports over a folder of tables.

Every function takes a ``SparkSession`` and the folder holding
``card_txns.parquet``, ``txn_messages.parquet`` and
``sensor_readings.parquet``, and returns a lazy DataFrame (jobs that write
tables return what they wrote, read back). Parameters default to the
February 2025 review window of the monitoring service; pass others to
look elsewhere. Reports that need a value from the data, such as the
busiest card, find it with a small top-1 aggregate first.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cardlens.functions.periods import parse_moment, time_bounds

from cardlens.operators import approvals, dashboard, facets, ingest, rollups, search, service, sketches, velocity
from cardlens.operators.dedup import latest_per_key as keep_latest
from cardlens.operators.dedup import unique_transactions
from cardlens.sources import maintenance, tables
from cardlens.sources.schemas import CARD_TXN_COLUMNS, CARD_TXNS, PARSED_TXN_COLUMNS, QUARANTINE_COLUMNS
from cardlens.sources.session import use_utc, work_path


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.card_txns(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.spread(tables.txn_messages(spark, folder))


def busiest_card(tx: DataFrame) -> str:
    """The card with the most transactions (ties to the smaller number)."""
    counts = (unique_transactions(tx.select("txn_id", "cc_no")).groupBy("cc_no")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("cc_no")).limit(1).collect()[0]["cc_no"]


# Ingest -------------------------------------------------------------------

def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a parsed transaction or a rejected row with its reason."""
    parsed = ingest.parse_transactions(_messages(spark, folder))
    return parsed.select("msg_offset", "rejected", "reject_reason", *PARSED_TXN_COLUMNS)


def quarantine_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the messages that fail validation to their own table and read it back."""
    out = out or work_path(spark, "quarantine")
    bad = ingest.quarantine_messages(_messages(spark, folder))
    tables.overwrite_table(bad, out)
    return spark.read.parquet(out).select(*QUARANTINE_COLUMNS)


def parse_items(spark: SparkSession, folder: str) -> DataFrame:
    """The basket map of every ten-field message."""
    return ingest.parse_items(_messages(spark, folder))


def score_status(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    """Score and decided status of each valid message."""
    valid = ingest.valid_transactions(_messages(spark, folder), threshold)
    return ingest.score_status(valid, threshold)


def derive_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar columns of every stored row."""
    return ingest.derive_calendar(_tx(spark, folder))


# Tables and jobs ----------------------------------------------------------

def scan_table(spark: SparkSession, folder: str, view: str = "card_txns") -> DataFrame:
    """The whole stored table, registered for SQL as ``view`` and read through SQL."""
    use_utc(spark)
    tables.scan_table(spark, tables.table_path(folder, "card_txns"), CARD_TXNS, view)
    return spark.sql(f"SELECT * FROM {view}")


def latest_per_key(spark: SparkSession, folder: str, keys=("cc_no",), order_by=("txn_time", "txn_id")) -> DataFrame:
    """Each card's last transaction by time then id, as a keyed upsert keeps it."""
    return keep_latest(_tx(spark, folder), list(keys), list(order_by))


def expire_rows(spark: SparkSession, folder: str, as_of: str = "2025-02-20 00:00:00", ttl_seconds: int = 86_400,
                time_col: str = "txn_time", out: str | None = None) -> DataFrame:
    """Write the rows younger than the TTL at ``as_of`` to a new table; read it back."""
    out = out or work_path(spark, "retained")
    maintenance.write_retained(_tx(spark, folder), out, as_of, ttl_seconds, time_col)
    return spark.read.schema(CARD_TXNS).parquet(out)


def compact_closed_days(spark: SparkSession, folder: str, cutoff: str = "2025-02-01",
                        out: str | None = None) -> DataFrame:
    """Rewrite days before ``cutoff`` into a day-partitioned table; read it back."""
    out = out or work_path(spark, "compacted")
    maintenance.compact_closed_days(_tx(spark, folder), cutoff, out)
    return spark.read.schema(StructType([*CARD_TXNS.fields, StructField("txn_date", DateType())])).parquet(out)


def export_json(spark: SparkSession, folder: str, day: str = "2025-02-14", out: str | None = None) -> DataFrame:
    """Write one UTC day's transactions as JSON lines and read them back."""
    out = out or work_path(spark, "export")
    d = parse_moment(day).replace(hour=0, minute=0, second=0, microsecond=0)
    tx = _tx(spark, folder)
    rows = search.search(tx, time_bounds(tx, d, d + timedelta(days=1), end_inclusive=False))
    tables.export_json(rows, out)
    return tables.read_json(spark, out, CARD_TXNS)


def card_rollup_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the four card roll-up tables; all of them, read back, keyed by grain."""
    from cardlens.plans.refresh import card_rollup_refresh as job

    return job(spark, folder, out or work_path(spark, "card-rollups"))


def merchant_day_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the merchant-day report table; read it back."""
    from cardlens.plans.refresh import merchant_day_refresh as job

    return job(spark, folder, out or work_path(spark, "merchant-day"))


def approval_metrics_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the minute metrics table; read it back."""
    from cardlens.plans.refresh import approval_metrics_refresh as job

    return job(spark, folder, out or work_path(spark, "minute-metrics"))


# Look-ups and searches ----------------------------------------------------

def card_day_transactions(spark: SparkSession, folder: str, cc_no: str | None = None,
                          date: str = "2025-02-14") -> DataFrame:
    """One card's transactions on one day, newest first (default: the busiest card)."""
    tx = _tx(spark, folder)
    return search.card_day_transactions(tx, cc_no or busiest_card(tx), date)


def card_transaction_at(spark: SparkSession, folder: str, cc_no: str | None = None, txn_time=None) -> DataFrame:
    """Transactions of a card at an exact time (default: the busiest card's latest)."""
    tx = _tx(spark, folder)
    if cc_no is None:
        cc_no = busiest_card(tx)
    if txn_time is None:
        latest = (tx.where(F.col("cc_no") == F.lit(cc_no))
                  .agg(F.max(F.unix_micros("txn_time")).alias("t")).collect()[0]["t"])
        txn_time = datetime(1970, 1, 1) + timedelta(microseconds=latest)
    return search.card_transaction_at(tx, cc_no, txn_time)


def transactions_over(spark: SparkSession, folder: str, amount: float = 1000.0) -> DataFrame:
    return search.transactions_over(_tx(spark, folder), amount)


def transactions_with_status(spark: SparkSession, folder: str, status: str = "rejected") -> DataFrame:
    return search.transactions_with_status(_tx(spark, folder), status)


def transactions_by_card(spark: SparkSession, folder: str, pattern: str = "004417*") -> DataFrame:
    return search.transactions_by_card(_tx(spark, folder), pattern)


def transactions_by_bin(spark: SparkSession, folder: str, prefix: str = "004417",
                        status: str | None = None) -> DataFrame:
    return search.transactions_by_bin(_tx(spark, folder), prefix, status)


def fraud_by_card(spark: SparkSession, folder: str, pattern: str = "0044*") -> DataFrame:
    return search.fraud_by_card(_tx(spark, folder), pattern)


def fraud_in_last(spark: SparkSession, folder: str, period: str = "day",
                  as_of: str = "2025-02-15 00:00:00") -> DataFrame:
    return search.fraud_in_last(_tx(spark, folder), period, as_of)


def transactions_between(spark: SparkSession, folder: str, start: str = "2025-02-01 00:00:00",
                         end: str = "2025-02-07 23:59:59.999") -> DataFrame:
    return search.transactions_between(_tx(spark, folder), start, end)


def declined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return search.declined_transactions(_tx(spark, folder))


def search_text(spark: SparkSession, folder: str, field: str = "notes", text: str = "Customer discount") -> DataFrame:
    return search.search_text(_tx(spark, folder), field, text)


def search_transactions(spark: SparkSession, folder: str, conditions: search.Conditions | None = None) -> DataFrame:
    """Ad-hoc search; by default February's approved 'market' purchases of 100 to 500."""
    if conditions is None:
        conditions = (search.Conditions().words("merchant", "market").amount_between(100, 500)
                      .status("approved").time_between("2025-02-01 00:00:00", "2025-02-28 23:59:59.999"))
    return search.search_transactions(_tx(spark, folder), conditions)


def search_items(spark: SparkSession, folder: str, item: str = "trousers", low: float | None = 100.0,
                 high: float | None = None) -> DataFrame:
    return search.search_items(_tx(spark, folder), item, low, high)


def merchant_day_transactions(spark: SparkSession, folder: str, merchant: str = "Harborview Outfitters",
                              day: int = 20250214, txn_time=None, txn_id: str | None = None) -> DataFrame:
    return rollups.merchant_day_transactions(_tx(spark, folder), merchant, day, txn_time, txn_id)


def card_year_summary(spark: SparkSession, folder: str, cc_no: str | None = None, year: int = 2025) -> DataFrame:
    tx = _tx(spark, folder)
    return rollups.card_year_summary(tx, cc_no or busiest_card(tx), year)


def transactions_page(spark: SparkSession, folder: str, page: int = 3, size: int = 100) -> DataFrame:
    return search.transactions_page(_tx(spark, folder), page, size)


def rows_per_group(spark: SparkSession, folder: str, field: str = "merchant", n: int = 50) -> DataFrame:
    return dashboard.rows_per_group(_tx(spark, folder), field, n)


# Roll-ups -----------------------------------------------------------------

def card_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.card_rollup_hourly(_tx(spark, folder))


def card_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.card_rollup_daily(_tx(spark, folder))


def card_rollup_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.card_rollup_monthly(_tx(spark, folder))


def card_rollup_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.card_rollup_yearly(_tx(spark, folder))


def merchant_day_detail(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.merchant_day_detail(_tx(spark, folder))


def merchant_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.merchant_day_totals_of(_tx(spark, folder))


def merchant_day_report(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.merchant_day_report(_tx(spark, folder))


def merchant_day_report_one_per_card(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.merchant_day_report(_tx(spark, folder), one_per_card=True)


# Counts and facets --------------------------------------------------------

def count_transactions(spark: SparkSession, folder: str, start: str | None = "2025-02-01 00:00:00",
                       end: str | None = "2025-02-07 23:59:59.999") -> DataFrame:
    return facets.count_transactions(_tx(spark, folder), start, end)


def distinct_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return facets.distinct_merchants(_tx(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return facets.distinct_counts(_tx(spark, folder))


def facet_counts(spark: SparkSession, folder: str, field: str = "cc_provider", k: int | None = None) -> DataFrame:
    return facets.facet_counts(_tx(spark, folder), field, k)


def facet_terms(spark: SparkSession, folder: str, field: str = "merchant", k: int | None = 50) -> DataFrame:
    return facets.facet_terms(_tx(spark, folder), field, k)


def status_counts_in_last(spark: SparkSession, folder: str, period: str = "day",
                          as_of: str = "2025-02-20 00:00:00") -> DataFrame:
    return facets.status_counts_in_last(_tx(spark, folder), period, as_of)


def card_status_counts_in_last(spark: SparkSession, folder: str, prefix: str = "4123", period: str = "month",
                               as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    return facets.card_status_counts_in_last(_tx(spark, folder), prefix, period, as_of)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_counts(_tx(spark, folder))


def approx_cards_per_merchant_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_cards_per_merchant_day(_tx(spark, folder))


def approx_cards_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards per merchant over all days, from merged daily sketches."""
    return sketches.approx_cards_per_merchant(_tx(spark, folder))


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and minute: count and spend over the trailing hour and day."""
    from cardlens.operators.velocity import card_velocity as velocity

    return velocity(_tx(spark, folder))


def merchant_decline_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant-hour's decline rate against its trailing week, with a spike flag."""
    from cardlens.operators.alerts import merchant_decline_spikes as spikes

    return spikes(_tx(spark, folder))


def quarantine_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bad messages per minute of arrival."""
    from cardlens.operators.alerts import quarantine_rate_by_minute as bad_rate

    return bad_rate(_messages(spark, folder))


# Approval metrics ---------------------------------------------------------

def approval_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return approvals.approval_by_minute(_tx(spark, folder))


def approval_by_minute_filled(spark: SparkSession, folder: str, start: str = "2025-02-10 00:00:00",
                              end: str = "2025-02-11 00:00:00") -> DataFrame:
    return approvals.approval_by_minute_filled(_tx(spark, folder), start, end)


def approval_hour_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return approvals.approval_hour_to_date(_tx(spark, folder))


def approval_at_minute(spark: SparkSession, folder: str, minute: str = "2025-02-14 12:34:00") -> DataFrame:
    return approvals.approval_at_minute(_tx(spark, folder), minute)


def approval_by_bin(spark: SparkSession, folder: str, digits: int = 6) -> DataFrame:
    return approvals.approval_by_bin(_tx(spark, folder), digits)


def bin_approval_by_hour(spark: SparkSession, folder: str, digits: int = 6) -> DataFrame:
    """Approval rate per six-digit BIN and clock hour."""
    return approvals.bin_approval_by_hour(_tx(spark, folder), digits)


def confirmed_to_fraud_ratio(spark: SparkSession, folder: str, period: str = "day",
                             as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    return approvals.confirmed_to_fraud_ratio(_tx(spark, folder), period, as_of)


def transactions_per_minute(spark: SparkSession, folder: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    return approvals.transactions_per_minute(_tx(spark, folder), as_of)


def approved_per_minute(spark: SparkSession, folder: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    return approvals.approved_per_minute(_tx(spark, folder), as_of)


# Dashboard ----------------------------------------------------------------

def amount_by_status(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return dashboard.amount_by_status(_tx(spark, folder), k)


def amount_by_merchant(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return dashboard.amount_by_merchant(_tx(spark, folder), k)


def amount_by_provider(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return dashboard.amount_by_provider(_tx(spark, folder), k)


def count_histogram(spark: SparkSession, folder: str, start: str = "2025-02-01 03:30:05",
                    end: str = "2025-02-08 03:30:05", gap: str = "1 hour") -> DataFrame:
    return dashboard.count_histogram(_tx(spark, folder), start, end, gap)


def amount_series_by_status(spark: SparkSession, folder: str, gap: str = "1 hour") -> DataFrame:
    return dashboard.amount_series_by_status(_tx(spark, folder), gap)


def declined_series_by_merchant(spark: SparkSession, folder: str, gap: str = "1 day") -> DataFrame:
    return dashboard.declined_series_by_merchant(_tx(spark, folder), gap)


def declined_by_location(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return dashboard.declined_by_location(_tx(spark, folder), k)


def declined_by_country(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return dashboard.declined_by_country(_tx(spark, folder), k)


def value_series(spark: SparkSession, folder: str, table: str = "sensor_readings", time: str = "read_time",
                 value: str = "value") -> DataFrame:
    use_utc(spark)
    return dashboard.value_series(tables.read_table(spark, folder, table), time, value)


def series_extent(spark: SparkSession, folder: str, table: str = "sensor_readings", time: str = "read_time",
                  value: str = "value") -> DataFrame:
    use_utc(spark)
    return dashboard.series_extent(tables.read_table(spark, folder, table), time, value)


def fraud_dashboard_panels(spark: SparkSession, folder: str, start: str = "2025-02-01 00:00:00",
                           end: str = "2025-02-07 23:59:59.999", conditions: search.Conditions | None = None,
                           gap: str = "1 hour") -> DataFrame:
    from cardlens.plans.panels import dashboard_panels

    return dashboard_panels(_tx(spark, folder), start, end, conditions, gap)


def fraud_tag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the fraud-tag model on the stored transactions and score each one."""
    from cardlens.operators.classifier import fraud_tag_classifier as train_and_score

    scored, _ = train_and_score(_tx(spark, folder))
    return scored


# Monitoring -----------------------------------------------------------------

def transactions_in_span(spark: SparkSession, folder: str, span: str = "7d",
                         as_of: str = "2025-02-20 00:00:00") -> DataFrame:
    """Transactions of the dashboard's relative time picker."""
    return search.transactions_in_span(_tx(spark, folder), span, as_of)


def merchant_chargeback_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed against fraudulent transactions per merchant and month."""
    return approvals.merchant_chargeback_ratio(_tx(spark, folder))


def card_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose trailing hour exceeds fixed limits or their usual level."""
    return velocity.card_velocity_alerts(_tx(spark, folder))


def card_country_jumps(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Cards used in two countries within a time too short for travel."""
    return velocity.card_country_jumps(_tx(spark, folder), gap_minutes)


def stream_service_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rate and delivery delay of the message stream."""
    return service.stream_service_report(_messages(spark, folder))
