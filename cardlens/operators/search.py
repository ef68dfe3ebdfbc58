"""Transaction look-ups and searches.

Each search is a conjunction of ``Column`` predicates applied to the raw
scan, then the matching rows are de-duplicated. Comparisons of bare
columns with literals (card equality or prefix, amount and time ranges)
are pushed into the Parquet reader; case-insensitive and word tests run in
generated code right after the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.patterns import card_matches
from cardlens.functions.periods import parse_moment, period_start, span_start, time_bounds
from cardlens.functions.status import is_declined, status_equals
from cardlens.functions.text import SEARCHABLE_FIELDS, holds_words
from cardlens.operators.dedup import newest_unique, unique_transactions

FRAUD_TAG = "Fraudulent"
MINUTE_US = 60_000_000
DAY_US = 24 * 60 * MINUTE_US


def has_tag(tag: str, tags: str = "tags") -> Column:
    """The tag list holds ``tag``, ignoring case; null tags never match."""
    wanted = F.lit(tag.lower())
    return F.coalesce(F.exists(F.col(tags), lambda t: F.lower(t) == wanted), F.lit(False))


def all_of(*predicates: Column) -> Column:
    """Conjunction of predicates. In a filter a null result drops the row, so a
    null value fails its condition; predicates stay bare so they can be pushed
    into the scan."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cond


def search(tx: DataFrame, *predicates: Column) -> DataFrame:
    """Transactions meeting every predicate, each once; a null value fails."""
    return unique_transactions(tx.where(all_of(*predicates)))


def card_day_transactions(tx: DataFrame, cc_no: str, date: str) -> DataFrame:
    """One card's transactions on one UTC date, newest first, then by id."""
    day = parse_moment(date).replace(hour=0, minute=0, second=0, microsecond=0)
    from datetime import timedelta

    rows = search(tx, F.col("cc_no") == F.lit(cc_no),
                  time_bounds(tx, day, day + timedelta(days=1), end_inclusive=False))
    return rows.orderBy(F.col("txn_time").desc(), F.col("txn_id"))


def card_transaction_at(tx: DataFrame, cc_no: str, txn_time) -> DataFrame:
    """Transactions with this card and exact time; two ids can share both."""
    return search(tx, F.col("cc_no") == F.lit(cc_no), time_bounds(tx, txn_time, txn_time))


def transactions_over(tx: DataFrame, amount: float = 0) -> DataFrame:
    """Amount at or above the bound; null amounts never match."""
    return search(tx, F.col("amount") >= F.lit(float(amount)))


def transactions_with_status(tx: DataFrame, status: str = "rejected") -> DataFrame:
    """Trimmed status equals ``status`` ignoring case."""
    return search(tx, F.col("status").isNotNull(), status_equals(status))


def transactions_by_card(tx: DataFrame, pattern: str) -> DataFrame:
    """Exact card number, or a '*' / '?' wildcard pattern."""
    return search(tx, card_matches(pattern))


def transactions_by_bin(tx: DataFrame, prefix: str, status: str | None = None) -> DataFrame:
    """Cards starting with the six-digit BIN, optionally with one status."""
    preds = [F.col("cc_no").startswith(prefix)]
    if status is not None:
        preds.append(status_equals(status))
    return search(tx, *preds)


def fraud_by_card(tx: DataFrame, pattern: str) -> DataFrame:
    """Rows tagged fraudulent for a card or card pattern, whatever the status."""
    return search(tx, card_matches(pattern), F.col("tags").isNotNull(), has_tag(FRAUD_TAG))


def fraud_in_last(tx: DataFrame, period: str, as_of) -> DataFrame:
    """Rows tagged fraudulent with ``txn_time >= as_of - period`` (no upper bound)."""
    return search(tx, time_bounds(tx, period_start(as_of, period)), F.col("tags").isNotNull(),
                  has_tag(FRAUD_TAG))


def transactions_between(tx: DataFrame, start, end) -> DataFrame:
    """The dashboard time filter: ``start <= txn_time <= end``."""
    return search(tx, time_bounds(tx, start, end))


def transactions_in_span(tx: DataFrame, span: str, as_of) -> DataFrame:
    """Transactions from a span such as ``15m``, ``7d`` or ``1y`` before ``as_of`` up to it, both ends included."""
    return transactions_between(tx, span_start(as_of, span), as_of)


def declined_transactions(tx: DataFrame) -> DataFrame:
    """Everything not approved, missing status included."""
    return search(tx, is_declined())


def search_text(tx: DataFrame, field: str, text: str) -> DataFrame:
    """Rows whose text field holds every word of ``text``, in any order."""
    if field not in SEARCHABLE_FIELDS:
        raise ValueError(f"field must be one of {SEARCHABLE_FIELDS}")
    return search(tx, F.col(field).isNotNull(), holds_words(field, text))


def search_items(tx: DataFrame, item: str, low: float | None = None,
                 high: float | None = None) -> DataFrame:
    """Baskets holding ``item`` (exact name) at a non-null price within the bounds."""
    price = F.try_element_at(F.col("items"), F.lit(item))
    preds = [F.col("items").isNotNull(), price.isNotNull()]
    if low is not None:
        preds.append(price >= F.lit(float(low)))
    if high is not None:
        preds.append(price <= F.lit(float(high)))
    return search(tx, *preds)


@dataclass
class Conditions:
    """Builder of ad-hoc search conditions; every added condition must hold.

    Time ranges are kept apart and resolved against the searched frame, so
    they also bound its date partitions when it has them.
    """

    predicates: list
    time_ranges: list

    def __init__(self):
        self.predicates = []
        self.time_ranges = []

    def resolve(self, df: DataFrame) -> list:
        """All conditions as predicates over ``df``."""
        return self.predicates + [time_bounds(df, start, end) for start, end in self.time_ranges]

    def words(self, field: str, text: str) -> "Conditions":
        if field not in SEARCHABLE_FIELDS:
            raise ValueError(f"field must be one of {SEARCHABLE_FIELDS}")
        self.predicates += [F.col(field).isNotNull(), holds_words(field, text)]
        return self

    def amount_between(self, low: float | None = None, high: float | None = None) -> "Conditions":
        if low is not None:
            self.predicates.append(F.col("amount") >= F.lit(float(low)))
        if high is not None:
            self.predicates.append(F.col("amount") <= F.lit(float(high)))
        return self

    def time_between(self, start=None, end=None) -> "Conditions":
        self.time_ranges.append((start, end))
        return self

    def status(self, value: str) -> "Conditions":
        self.predicates += [F.col("status").isNotNull(), status_equals(value)]
        return self

    def card(self, pattern: str) -> "Conditions":
        self.predicates.append(card_matches(pattern))
        return self

    def tag(self, tag: str) -> "Conditions":
        self.predicates += [F.col("tags").isNotNull(), has_tag(tag)]
        return self


def search_transactions(tx: DataFrame, conditions: Conditions) -> DataFrame:
    """Ad-hoc search: transactions meeting all the given conditions."""
    return search(tx, *conditions.resolve(tx))


def _holding_ranks(tx: DataFrame, first: int, last: int) -> tuple[Column, int]:
    """The times that hold the newest distinct rows from rank ``first`` (from 0) up to ``last``, and how many rows are newer.

    Rows are counted by day, then by minute within the days found; only these counts are put in order. Rows
    without a time count as the oldest.
    """
    within, newer, oldest = F.lit(True), 0, -(1 << 40)
    for step in (DAY_US, MINUTE_US):
        slot = F.coalesce(F.floor(F.unix_micros("txn_time") / F.lit(step)).cast("long"), F.lit(oldest))
        counts = (unique_transactions(tx.where(within).select("txn_id", "txn_time")).groupBy(slot.alias("slot"))
                  .agg(F.count(F.lit(1)).alias("n")))
        through = F.sum("n").over(Window.orderBy(F.desc("slot"))) + newer
        found = (counts.withColumn("through", through).where((F.col("through") > first) & (F.col("through") - F.col("n") < last))
                 .agg(F.min("slot").alias("low"), F.max("slot").alias("high"), F.min(F.col("through") - F.col("n")).alias("newer")).first())
        if found["low"] is None:
            return F.lit(False), first
        newer, undated = found["newer"], F.col("txn_time").isNull()
        if found["high"] == oldest:
            return undated, newer
        before = F.col("txn_time") < F.timestamp_micros(F.lit((found["high"] + 1) * step))
        after = F.col("txn_time") >= F.timestamp_micros(F.lit(found["low"] * step))
        within = before | undated if found["low"] == oldest else before & after
    return within, newer


def transactions_page(tx: DataFrame, page: int = 0, size: int = 100, near: int = 10_000) -> DataFrame:
    """Page ``page`` (from 0) of transactions, newest first, then by id.

    Pages within the ``near`` newest rows come from a top-k. Further ones are located by counts, and only the
    minutes that hold the page are read in full and sorted.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    first, newer = page * size, 0
    if first + size <= near:
        rows = newest_unique(tx, first + size)
    else:
        within, newer = _holding_ranks(tx, first, first + size)
        rows = unique_transactions(tx.where(within))
    return rows.orderBy(F.col("txn_time").desc(), F.col("txn_id")).offset(first - newer).limit(size)
