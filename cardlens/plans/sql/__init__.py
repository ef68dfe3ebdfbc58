"""Reference SQL for the reports, one file per report, named for what it computes.

Each file is DuckDB SQL over the tables registered as views under their
table names (``card_txns``, ``txn_messages``, ``sensor_readings``), with the
reports' default parameters. The test suite compares the Spark reports
with these independent formulations.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
