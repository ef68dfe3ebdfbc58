"""Card-number patterns.

A pattern without '*' or '?' must equal the card number exactly. Otherwise
'*' matches any run of characters (empty included), '?' exactly one, and
every other character, '%' and '_' included, only itself. Plain equality and
'prefix*' patterns become ``=`` and ``startswith``, which Parquet can use to
skip row groups; other shapes become an escaped SQL LIKE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_ESCAPE = "\\"


def has_wildcard(pattern: str) -> bool:
    return "*" in pattern or "?" in pattern


def like_pattern(pattern: str) -> str:
    """Translate a card pattern into an SQL LIKE pattern with '\\' as escape."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", _LIKE_ESCAPE):
            out.append(_LIKE_ESCAPE + ch)
        else:
            out.append(ch)
    return "".join(out)


def card_matches(pattern: str, cc_no: str | Column = "cc_no") -> Column:
    """Predicate: the card number matches ``pattern``."""
    if pattern is None or pattern == "":
        raise ValueError("a card pattern is required")
    col = F.col(cc_no) if isinstance(cc_no, str) else cc_no
    if not has_wildcard(pattern):
        return col == F.lit(pattern)
    head, star, tail = pattern.partition("*")
    if star and tail.strip("*") == "" and not has_wildcard(head):
        return col.startswith(head)
    return col.like(like_pattern(pattern))


def card_prefix(prefix: str, cc_no: str | Column = "cc_no") -> Column:
    """Cards starting with ``prefix``, itself read as a pattern with '*' appended."""
    return card_matches(prefix + "*", cc_no)
