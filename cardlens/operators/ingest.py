"""Parsing raw messages into scored transactions.

A message is ten fields joined by ';' with no quoting:
cc_no; cc_provider; txn_time; txn_id; merchant; location; country;
items; amount; score. Validation is a chain of built-in checks, so parsing
runs in generated JVM code for batch and streaming alike. No message raises
an error: a bad one is flagged with the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.status import APPROVED, REJECTED
from cardlens.functions.status import score_status as status_from_score
from cardlens.sources.schemas import PARSED_TXN_COLUMNS, QUARANTINE_COLUMNS

FIELD_COUNT = 10
CARD_RE = r"^[0-9]{16}\z"
# yyyy-MM-dd HH:mm:ss with a 1-3 digit fraction, no zone.
TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}\z"
# A plain finite decimal: optional sign, digits, optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"

# Reasons, in the order the checks run.
REASON_NULL = "null value"
REASON_FIELDS = "wrong field count"
REASON_CARD = "card number is not 16 digits"
REASON_TIME = "bad transaction time"
REASON_AMOUNT = "amount is not a finite decimal"
REASON_SCORE = "score is not an integer"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _utc_time(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss.f' as UTC whatever the session zone; null if not a real time."""
    shaped = text.rlike(TIME_RE)
    return F.when(shaped, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _is_finite_decimal(text: Column) -> Column:
    """A plain decimal number that a double can hold: 400 digits would be infinite."""
    return text.rlike(DECIMAL_RE) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A lambda that refers to an outer array expression re-evaluates that
    expression for every element; a bound variable is read instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def items_map(text: str | Column) -> Column:
    """Basket text 'name->price,...' as a map; the last repeated name wins.

    Pieces without '->' or with a price that is not a finite number are
    dropped; names keep case and spaces. No remaining pair gives null.
    The pieces are split, the well-formed pairs kept, and every pair whose
    name appears again later dropped. Each intermediate array is bound once,
    so no lambda re-evaluates the expression that built it.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.split(t, ",")
    pairs = F.transform(pieces, lambda p: F.struct(
        F.when(F.instr(p, "->") > 0, F.substring_index(p, "->", 1)).alias("name"),
        F.when(F.instr(p, "->") > 0, F.substring(p, F.instr(p, "->") + 2, 1 << 30)).alias("price_text"),
    ))
    valid = F.filter(pairs, lambda e: e["name"].isNotNull() & _is_finite_decimal(e["price_text"]))
    typed = F.transform(valid, lambda e: F.struct(e["name"].alias("key"),
                                                  e["price_text"].cast("double").alias("value")))
    last_wins = _bind(typed, lambda arr: F.filter(arr, lambda e, i: ~F.exists(
        F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
        lambda later: later["key"] == e["key"])))
    return _bind(last_wins, lambda arr: F.when(F.size(arr) > 0, F.map_from_entries(arr)))


FIELDS = ["cc_no", "cc_provider", "txn_time", "txn_id", "merchant", "location", "country", "items", "amount",
          "score"]


def _reason(value: Column, parts: Column, ts: Column) -> Column:
    """The first failed check, or null for a valid message."""
    field = {name: _field(parts, i) for i, name in enumerate(FIELDS)}
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(F.size(parts) != F.lit(FIELD_COUNT), F.lit(REASON_FIELDS))
        .when(~field["cc_no"].rlike(CARD_RE), F.lit(REASON_CARD))
        .when(ts.isNull(), F.lit(REASON_TIME))
        .when(~_is_finite_decimal(field["amount"]), F.lit(REASON_AMOUNT))
        .when(~field["score"].rlike(INTEGER_RE) | field["score"].try_cast("int").isNull(), F.lit(REASON_SCORE))
    )


def check_message(value: str | Column = "value") -> tuple[Column, dict[str, Column]]:
    """The reject reason of a message (null when valid) and its raw fields."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ";")
    fields = {name: _field(parts, i) for i, name in enumerate(FIELDS)}
    fields["txn_time_parsed"] = _utc_time(fields["txn_time"])
    return _reason(v, parts, fields["txn_time_parsed"]), fields


def calendar_columns(time_col: str | Column = "txn_time") -> dict[str, Column]:
    """UTC calendar parts of a time: txn_date, year, month 1-12, day, hour 0-23, min."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return {
        "txn_date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "min": F.minute(t),
    }


def parse_transactions(messages: DataFrame, threshold: int = 5,
                       keep: list[str] | None = None, reject: Column | None = None) -> DataFrame:
    """One row per message: ``rejected``, ``reject_reason`` and the parsed columns.

    Invalid messages keep their offset, get ``rejected = true`` and a reason,
    and have every parsed column null. Works on batch and streaming frames.
    ``keep`` names input columns to carry along (by default the partition
    and arrival time when present). ``reject`` is the caller's own rule in
    place of the score threshold: a condition over the parsed columns under
    which a valid transaction gets the status REJECTED, such as
    ``(F.col("score") < 5) | (F.col("amount") > 1000)``. Where it is null
    the transaction is approved.
    """
    # Split and parse the time once; the checks and every output column read them.
    split = messages.select("*", F.split(F.col("value"), ";").alias("_parts"))
    timed = split.select("*", _utc_time(_field(F.col("_parts"), 2)).alias("_ts"))
    flagged = timed.select("*", _reason(F.col("value"), F.col("_parts"), F.col("_ts")).alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    f = {name: _field(F.col("_parts"), i) for i, name in enumerate(FIELDS)}
    txn_time = F.col("_ts")
    cols = {
        "txn_id": f["txn_id"],
        "cc_no": f["cc_no"],
        "cc_provider": f["cc_provider"],
        "txn_time": txn_time,
        "merchant": f["merchant"],
        "location": f["location"],
        "country": f["country"],
        "items": items_map(f["items"]),
        "amount": f["amount"].cast("double"),
        "score": f["score"].cast("int"),
    }
    cols["status"] = status_from_score(f["score"].cast("int"), threshold)
    cols.update(calendar_columns(txn_time))
    out = [F.col("msg_offset"), (~ok).alias("rejected"), F.col("reject_reason")]
    for name in PARSED_TXN_COLUMNS:
        out.append(F.when(ok, cols[name]).alias(name))
    if keep is None:
        keep = [c for c in ("topic_partition", "arrival_time") if c in messages.columns]
    parsed = flagged.select(*out, *keep)
    if reject is None:
        return parsed
    return parsed.withColumn("status", F.when(~F.col("rejected"), F.when(reject, F.lit(REJECTED)).otherwise(F.lit(APPROVED))))


def valid_transactions(messages: DataFrame, threshold: int = 5) -> DataFrame:
    """Parsed transactions of the valid messages, with ``msg_offset`` kept."""
    parsed = parse_transactions(messages, threshold)
    return parsed.where(~F.col("rejected")).select("msg_offset", *PARSED_TXN_COLUMNS,
                                                   *[c for c in ("topic_partition", "arrival_time")
                                                     if c in parsed.columns])


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """The raw messages that fail validation, as read, with the reason."""
    reason, _ = check_message("value")
    return (messages.select("*", reason.alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def parse_items(messages: DataFrame) -> DataFrame:
    """``msg_offset`` and the items map of every message with exactly ten fields."""
    parts = F.split(F.col("value"), ";")
    return (messages.where(F.size(parts) == F.lit(FIELD_COUNT))
            .select("msg_offset", items_map(F.get(parts, 7)).alias("items")))


def score_status(valid: DataFrame, threshold: int = 5) -> DataFrame:
    """``msg_offset``, ``score`` and the status decided by the threshold."""
    return valid.select("msg_offset", "score",
                        status_from_score("score", threshold).alias("status"))


def derive_calendar(tx: DataFrame, time_col: str = "txn_time") -> DataFrame:
    """Calendar columns and the date partition key, from the UTC transaction time.

    Stored calendar columns are ignored: stream-written rows hold 0-based
    months and a 12-hour clock.
    """
    cal = calendar_columns(time_col)
    return tx.select(
        "txn_id", time_col,
        cal["year"].alias("year"), cal["month"].alias("month"), cal["day"].alias("day"),
        cal["hour"].alias("hour"), cal["min"].alias("min"),
        F.date_format(F.col(time_col), "yyyyMMdd").alias("date_text"),
        cal["txn_date"].alias("txn_date"),
    )
