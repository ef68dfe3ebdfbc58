"""Command-line entry points for the batch and streaming jobs.

    python -m cardlens card-rollups     --tables DIR --out DIR
    python -m cardlens merchant-day     --tables DIR --out DIR
    python -m cardlens approval-metrics --tables DIR --out DIR
    python -m cardlens compact          --tables DIR --out DIR --cutoff 2025-02-01
    python -m cardlens expire           --tables DIR --out DIR --as-of "2025-02-20 00:00:00"
    python -m cardlens ingest           --source DIR --table DIR --quarantine DIR \
                                        --checkpoint DIR [--trigger "1 second"] [--once]
    python -m cardlens approvals-stream --source DIR --out DIR --checkpoint DIR [--once]
    python -m cardlens screen           --source DIR --table DIR --quarantine DIR --blocklist DIR \
                                        --checkpoint DIR [--rule "amount=amount > 1000"] [--once]
    python -m cardlens compact-stream   --table DIR --out DIR --cutoff 2025-02-01
    python -m cardlens blocklist        --tables DIR --blocklist DIR
    python -m cardlens reconcile        --tables DIR --out DIR
    python -m cardlens upkeep           --tables DIR --out DIR --day 2025-02-01
    python -m cardlens repair           --tables DIR --out DIR

``compact-stream`` takes the table of ``ingest`` and the output of ``approvals-stream``; both
queries may go on meanwhile. ``blocklist`` replaces the list that ``screen`` reads for each batch.
``upkeep`` adds the messages that arrived on one UTC day to the spending reports in ``--out``.

``--tables`` is a folder holding ``card_txns.parquet``; ``--source`` a folder
of message files, or left out for Kafka:

    python -m cardlens ingest --source-format kafka --option kafka.bootstrap.servers=HOST:9092 \
                              --option subscribe=transactions --table DIR ...

``--once`` processes what is available and stops.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="cardlens")
    p.add_argument("job", choices=["card-rollups", "merchant-day", "approval-metrics", "compact", "expire",
                                   "ingest", "approvals-stream", "screen", "compact-stream", "blocklist", "reconcile",
                                   "upkeep", "repair"])
    p.add_argument("--tables")
    p.add_argument("--out")
    p.add_argument("--cutoff")
    p.add_argument("--as-of")
    p.add_argument("--day", type=date.fromisoformat)
    p.add_argument("--ttl", type=int, default=86_400)
    p.add_argument("--source")
    p.add_argument("--source-format", default="parquet")
    p.add_argument("--glob")
    p.add_argument("--table")
    p.add_argument("--quarantine")
    p.add_argument("--checkpoint")
    p.add_argument("--trigger", help="default: 1 second for ingest, 1 minute for approvals-stream")
    p.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                   help="option of the message source, such as subscribe=txns; may be repeated")
    p.add_argument("--reject", help='SQL condition that rejects a transaction; default: "score < 5"')
    p.add_argument("--blocklist", help="folder of the blocklist that screening reads")
    p.add_argument("--rule", action="append", default=[], metavar="NAME=CONDITION",
                   help="SQL condition under which screening rejects, with its name; may be repeated")
    p.add_argument("--once", action="store_true")
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"cardlens-{a.job}").getOrCreate()
    from cardlens.sources.session import use_utc
    from cardlens.sources.tables import card_txns

    use_utc(spark)
    if a.job == "card-rollups":
        from cardlens.plans.refresh import refresh_card_rollups
        refresh_card_rollups(card_txns(spark, a.tables), a.out)
    elif a.job == "merchant-day":
        from cardlens.plans.refresh import refresh_merchant_day_report
        refresh_merchant_day_report(card_txns(spark, a.tables), a.out)
    elif a.job == "approval-metrics":
        from cardlens.plans.refresh import refresh_approval_metrics
        refresh_approval_metrics(card_txns(spark, a.tables), a.out)
    elif a.job == "compact":
        from cardlens.sources.maintenance import compact_closed_days
        compact_closed_days(card_txns(spark, a.tables), a.cutoff, a.out)
    elif a.job == "expire":
        from cardlens.sources.maintenance import write_retained
        write_retained(card_txns(spark, a.tables), a.out, a.as_of, a.ttl)
    elif a.job == "compact-stream":
        from cardlens.streaming.queries import compact_minutes, compact_transactions
        if a.table:
            compact_transactions(spark, a.table, a.cutoff)
        if a.out:
            compact_minutes(spark, a.out, a.cutoff)
    elif a.job == "blocklist":
        from cardlens.plans.fraud import blocklist_refresh
        blocklist_refresh(spark, a.tables, a.blocklist)
    elif a.job == "reconcile":
        from cardlens.plans.fraud import chargeback_reconciliation
        chargeback_reconciliation(spark, a.tables, a.out)
    elif a.job == "upkeep":
        from cardlens.plans.upkeep import update_from_log
        update_from_log(spark, a.tables, a.out, a.day)
    elif a.job == "repair":
        from cardlens.plans.refresh import repair_transactions
        repair_transactions(spark, a.tables, a.out)
    else:
        from cardlens.sources.schemas import BLOCKLIST
        from cardlens.sources.versions import read_replaced
        from cardlens.streaming.messages import read_messages
        from cardlens.streaming.queries import start_approval_stream, start_ingest

        messages = read_messages(spark, a.source, a.source_format, dict(o.split("=", 1) for o in a.option), glob=a.glob)
        reject = expr(a.reject) if a.reject else None
        if a.job == "ingest":
            q = start_ingest(messages, a.table, a.quarantine, a.checkpoint, a.trigger or "1 second", a.once, reject)
        elif a.job == "screen":
            from cardlens.streaming.screening import score_rule, start_screening
            rules = score_rule() | {name: expr(rule) for name, rule in (r.split("=", 1) for r in a.rule)}
            q = start_screening(messages, lambda: read_replaced(spark, a.blocklist, BLOCKLIST), a.table, a.quarantine,
                                a.checkpoint, rules, a.trigger or "1 second", a.once)
        else:
            q = start_approval_stream(messages, a.out, a.checkpoint, a.trigger or "1 minute", a.once, reject)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
