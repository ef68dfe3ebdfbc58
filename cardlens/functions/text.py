"""Word matching for text search and term facets.

A word is a maximal run matching ``WORD_PATTERN`` in the lower-cased text:
letters, digits and '_', joined by single apostrophes or dots, so
'Bay-Side' gives two words while "Macy's" and 'Echo.com' give one each.
The pattern is evaluated by the JVM regex engine inside Spark.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, digits and underscore, optionally joined by one apostrophe or dot.
WORD_PATTERN = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"

_WORD_RE = regex.compile(WORD_PATTERN)

# Text fields that can be searched by words.
SEARCHABLE_FIELDS = ("merchant", "notes", "location", "cc_provider", "country", "status", "user_id")


def words(field: str | Column) -> Column:
    """Array of the field's words after lower-casing; null for a null field."""
    col = F.col(field) if isinstance(field, str) else field
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def query_words(text: str) -> list[str]:
    """The distinct words of a query string, in order of first appearance."""
    if text is None:
        raise ValueError("search text is required")
    seen: list[str] = []
    for w in _WORD_RE.findall(text.lower()):
        if w not in seen:
            seen.append(w)
    if not seen:
        raise ValueError(f"search text {text!r} holds no words")
    return seen


def holds_words(field: str | Column, text: str) -> Column:
    """Predicate: every word of ``text`` is among the field's words.

    A substring test on the lower-cased field runs first; it is necessary
    for a word match and much cheaper than extracting all words.
    """
    col = F.col(field) if isinstance(field, str) else field
    wanted = query_words(text)
    lowered = F.lower(col)
    cheap = None
    for w in wanted:
        c = lowered.contains(F.lit(w))
        cheap = c if cheap is None else (cheap & c)
    missing = F.array_except(F.array(*[F.lit(w) for w in wanted]), words(col))
    return col.isNotNull() & cheap & (F.size(missing) == F.lit(0))
