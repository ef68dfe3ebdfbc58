"""cardlens: card-payment analytics on Spark DataFrames.

The package parses and scores raw transaction messages, stores them, and
computes the roll-ups, approval metrics, searches, facets and dashboard data
of a fraud-monitoring service. Everything is a DataFrame expression or a
Spark job, so batch and Structured Streaming share one set of operators.

Layout:

* ``functions``: reusable ``Column`` builders (status, money, words, card
  patterns, periods and time buckets).
* ``sources``: table schemas, readers and writers, and the work folder.
* ``operators``: DataFrame-to-DataFrame operators.
* ``plans``: batch jobs and ready-made reports over a table folder.
* ``streaming``: the streaming ingest and approval-metric queries.

All calendar values are UTC; ``sources.session.use_utc`` pins the session.
"""

__version__ = "0.1.0"
