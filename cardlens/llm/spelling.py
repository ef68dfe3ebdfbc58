"""Groups the spellings of a word: misprints with the word that they most likely stand for.

Two words are near if one edit (a character added, left out or replaced) turns one into the
other. They are found by an asymmetric join. The shorter word is cut into disjoint chunks at
fixed places. An edit can change only one chunk, so the longer word holds the other one, moved
by at most one place, and offers the parts of itself that begin there. As many words share half
of their letters, the chunk that the edit changed is cut once more, and what it left of that
joins the key. Words that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.frames import ascii_lower
from cardlens.sources.session import cut_lineage

#: Letters of Latin-1 texts.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Two chunks, each cut into two.
PARTS = 4


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and each run of letters of its text, with A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def common_words(runs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """word and n, its occurrences, of all words with so many letters and occurrences at least."""
    return (runs.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= times))


def _without(length: Column, part: int, longer: int) -> Column:
    """The word without one part of a word of ``length``; the part is longer by ``longer`` here."""
    begin, end = (F.floor(length * i / PARTS).cast("int") for i in (part, part + 1))
    return F.struct(length.alias("length"), F.lit(part).alias("part"), F.substring("word", F.lit(1), begin).alias("before"),
                    F.substring(F.col("word"), end + longer + 1, F.length("word")).alias("after"))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once: word, n, other, other_n. The words must be distinct."""
    length = F.length("word")
    cut = words.select("word", "n", F.explode(F.array(*(_without(length, p, 0) for p in range(PARTS)))).alias("key"))
    longer = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(
        *(_without(length - more, p, more) for more in (0, 1) for p in range(PARTS)))).alias("key"))
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    return (cut.join(longer, "key").where(once & (F.levenshtein("word", "other") == 1))
            .select("word", "n", "other", "other_n").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms lead from it. Each round doubles the steps taken at once."""
    at = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = cut_lineage(at.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if at.where("moved").isEmpty():
            return at.select("word", "root")
        at = at.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``words`` has distinct words and n, their occurrences. A word's form is the most frequent of
    its near words, the first in code-point order on a tie, if it occurs ``ratio`` times as often
    as the word; else null, as is form_n, the form's n. ``ratio`` must exceed 1. The root is the
    last word that the forms lead to, the word itself without a form. n_near counts near words.
    Null words are left out, other columns are ignored, and no words give no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    words = cut_lineage(words.where("word IS NOT NULL").select("word", "n"))
    pairs = near_words(words)
    both = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(likely, F.col("best.other")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")))
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
