"""Builders for small transaction and message frames used by the unit tests.

All cards, merchants, notes and messages here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from cardlens.sources.schemas import CARD_TXNS, TXN_MESSAGES

DEFAULTS = dict(cc_no="1234123412341234", year=None, month=None, day=None, txn_time="2025-01-01 10:00:00", amount=10.0,
                cc_provider="VISA", country=None, date_text=None, hour=None, items=None, location="",
                merchant="Shop", min=None, notes=None, status="Approved", tags=None, txn_id=None, user_id=None)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def txns(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        row = dict(DEFAULTS)
        row["txn_id"] = f"id-{i:04d}"
        row.update(r)
        if isinstance(row["txn_time"], str):
            row["txn_time"] = ts(row["txn_time"])
        t = row["txn_time"]
        for k, v in (("year", t.year), ("month", t.month), ("day", t.day), ("hour", t.hour), ("min", t.minute)):
            if row[k] is None:
                row[k] = v
        out.append(tuple(row[f.name] for f in CARD_TXNS.fields))
    return spark.createDataFrame(out, CARD_TXNS)


def messages(spark, values: list[str | None], start_offset: int = 0, arrival: str = "2025-01-01 00:00:00"):
    rows = [(start_offset + i, 0, ts(arrival), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TXN_MESSAGES)


# The six seed transactions of the original demo (user names replaced).
SEEDS = [
    dict(txn_id="098765", cc_no="1234123412341234", txn_time="2016-03-09 11:04:19", amount=200.0, cc_provider="VISA",
         merchant="Nordstrom", location="San Francisco", status="Approved", tags=["Suspicious"],
         items={"tshirt": 25.0, "dressshirt": 50.0, "trousers": 125.0}, notes="pretty good clothing", user_id="u1"),
    dict(txn_id="876354", cc_no="1234123412341235", txn_time="2016-03-09 11:04:24", amount=400.0, cc_provider="VISA",
         merchant="Macy", location="San Diego", status="Rejected", tags=["Fraudulent"],
         items={"cap": 25.0, "lamps": 275.0, "trousers": 100.0}, notes="cool stuff-good customer", user_id="u2"),
    dict(txn_id="982538", cc_no="1234123412341235", txn_time="2016-03-09 11:04:53", amount=800.0, cc_provider="VISA",
         merchant="Harrods", location="London", status="Approved", tags=["HighValue"],
         items={"chocolates": 300.0, "electronics": 500.0}, notes="customer likes electronics", user_id="u2"),
    dict(txn_id="092753", cc_no="1234123412341236", txn_time="2016-03-09 11:04:59", amount=750.0,
         cc_provider="MASTERCARD", merchant="GAP", location="San Jose", status="Approved", tags=["HighValue"],
         items={"shoes": 300.0, "belts": 150.0, "clothes": 300.0}, notes="customer likes electronics", user_id="u3"),
    dict(txn_id="876302", cc_no="1234123412341237", txn_time="2016-03-09 12:30:00", amount=1500.0, cc_provider="AMEX",
         merchant="Ann Taylor", location="New York", status="Approved", tags=["HighValue"],
         items={"clothes": 1500.0}, notes="frequent customer", user_id="u4"),
    dict(txn_id="763629", cc_no="1234123412341234", txn_time="2016-03-17 21:04:19", amount=200.0, cc_provider="VISA",
         merchant="Nordstrom", location="San Francisco", status="Approved", tags=["Fraudulent"],
         items={"tshirt": 25.0, "dressshirt": 50.0, "trousers": 125.0}, notes="asked for discounts", user_id="u1"),
]
