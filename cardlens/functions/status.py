"""Transaction status predicates.

Stored status varies in case and surrounding spaces ('APPROVED', 'Approved',
'approved ', null). Approval is tested after trimming and lower-casing; a
missing status is never approved, so it counts as declined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "APPROVED"
REJECTED = "REJECTED"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(status: str | Column) -> Column:
    """Without white space around it, tabs and line breaks included."""
    return F.btrim(_col(status), F.lit(" \t\n\x0b\f\r"))


def normalized_status(status: str | Column = "status") -> Column:
    """Status trimmed and upper-cased; null stays null."""
    return F.upper(_stripped(status))


def is_approved(status: str | Column = "status") -> Column:
    """True when the trimmed status equals 'approved' ignoring case; never null."""
    return F.coalesce(F.lower(_stripped(status)) == F.lit("approved"), F.lit(False))


def is_declined(status: str | Column = "status") -> Column:
    """Everything not approved, missing status included."""
    return ~is_approved(status)


def status_equals(value: str, status: str | Column = "status") -> Column:
    """Trimmed status equals ``value`` ignoring case; null never matches."""
    return F.lower(_stripped(status)) == F.lit(value.strip().lower())


def score_status(score: str | Column = "score", threshold: int = 5) -> Column:
    """'REJECTED' when the score is below the threshold, else 'APPROVED'."""
    return F.when(_col(score) < F.lit(threshold), F.lit(REJECTED)).otherwise(F.lit(APPROVED))
