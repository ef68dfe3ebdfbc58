"""Finds personal data in texts: by rules, and by a network that also knows forms that no rule states.

The network reads a text in overlapping windows. A span that a window's border cuts is left to the
next window where that one holds all of it; what the windows found is then joined over the whole text.
Found spans never change those of the rules: they are added where no rule has found anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.frames import by_bytes
from cardlens.llm.tagger import Tagger, fit, folded

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

#: Characters of a window, and those that it shares with the next.
WINDOW, SHARED = 256, 48
#: Windows that are read at once, and bytes of text whose windows are cut at once.
TOGETHER, BLOCK = 1024, 4 << 20
#: Excerpts of documents that training reads, at most and on average, and their length.
SAMPLE, EXCERPT = 2500, 96
SEED = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the begin would have been taken too, so looking back saves trying each digit of a long number.
# It follows the first digit, as a search is much faster for a pattern that begins with a set of characters.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digits that a span of each kind has, at least and at most.
DIGITS = {"email": (0, 64), "ip": (4, 12), "card": (12, 19), "phone": (7, 15)}
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_DATE = re.compile(r"[12][0-9]{3}([-./])[0-9]{2}\1[0-9]{2}")


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    match = _DOMAIN.search(text)
    while match:
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done
            match = _DOMAIN.search(text, done)
        else:
            match = _DOMAIN.search(text, match.start() + 1)


def passes_luhn(number: str) -> bool:
    """Whether the digits of a card number fit its check digit."""
    digits = [int(c) for c in reversed(number) if "0" <= c <= "9"]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def by_rules(text: str, check: bool = True) -> list[Span]:
    """The spans that the rules find, in order; without ``check``, card numbers need no right check digit."""
    found = [(*at, "email") for at in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for kind, pattern in (("card", _CARD), ("phone", _PHONE)):
        low, high = DIGITS[kind] if kind == "card" else (9, 15)
        found += [(*m.span(), kind) for m in pattern.finditer(text)
                  if low <= _digits(m[0]) <= high and (kind == "phone" or not check or passes_luhn(m[0]))]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    """By begin, then by kind."""
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


# Training texts ---------------------------------------------------------------

def _number(rng: np.random.Generator, form: str) -> str:
    """The form with a digit for each 9, a small letter for each a and a number up to 255 for each #."""
    return "".join(str(rng.integers(10)) if c == "9" else chr(97 + rng.integers(26)) if c == "a"
                   else str(rng.integers(256)) if c == "#" else c for c in form)


def _word(rng: np.random.Generator) -> str:
    return _number(rng, "a" * int(rng.integers(2, 11)))


def _made_up_email(rng: np.random.Generator) -> str:
    name = rng.choice(["", ".", "_", "-"]).join(_word(rng) for _ in range(rng.integers(1, 3))) + _number(rng, rng.choice(["", ".99", "9", "99"]))
    host = [_word(rng) + _number(rng, rng.choice(["", "9"])) for _ in range(rng.integers(1, 3))] + [_number(rng, rng.choice(["aa", "aaa"]))]
    at, dot = [("@", "."), ("@", "."), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", ".")][rng.integers(5)]
    return name + at + dot.join(host)


#: How numbers of each kind may be written, beyond what the rules know.
FORMS = {
    "ip": ["#.#.#.#", "#.#.#.#", "#[.]#[.]#[.]#", "# . # . # . #"],
    "card": ["9999999999999999", "9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999 999999 99999"],
    "phone": ["+9 (999) 999-9999", "+9 (999) 999-9999", "+99 99 9999 9999", "(999) 999-9999", "999-999-9999", "0999 999 9999", "0099 999 9999999"],
}
#: Numbers that are no personal data.
PLAIN = ["9", "99", "9999", "9.9", "version 9.9", "v9.9.9", "9999-99-99", "99/99/9999", "99:99:99", "$9,999.99", "99%", "999999",
         "99999999", "9999-9999", "(9999)", "| 99 | 999 |", "[99]", "9 999 999", "9" * 24, "a9a99a9a999a9a9a9a99a9a9", "token = \"a9a9999a99a9a9a9a99a9\"",
         "AKIA9A9A9A9A9A9A", "https://a9.aaaaa.aaa/9999", "@aaaaaa", "at 9 dot"]


def _examples(excerpts: list[str], rng: np.random.Generator) -> Iterator[tuple[str, list[Span]]]:
    """Excerpts with made-up personal data and plain numbers put in, and the spans in them."""
    for excerpt in excerpts:
        added: list[Span] = []
        text = excerpt
        for _ in range(rng.integers(0, 3)):
            kind = rng.choice(KINDS) if rng.random() < 0.6 else None
            new = (_made_up_email(rng) if kind == "email" else _number(rng, rng.choice(FORMS[kind] if kind else PLAIN)))
            breaks = [m.start() for m in re.finditer(" ", text)] or [len(text)]
            at = int(rng.choice(breaks))
            if any(s < at < e for s, e, _ in added):
                continue
            before, after = text[:at] + " ", rng.choice(["", "", ".", ","]) + text[at:]
            added = [(s, e, k) if e <= at else (s + len(before) + len(new) + len(after) - len(text), e + len(before) + len(new) + len(after) - len(text), k)
                     for s, e, k in added]
            if kind:
                added.append((len(before), len(before) + len(new), str(kind)))
            text = before + new + after
        yield text, joined(added + by_rules(text, check=False))


def train(excerpts: list[str], seed: int = SEED, epochs: int = 12) -> Tagger:
    """Fits the network on excerpts of texts, labelled by the rules, with made-up personal data among them."""
    rng = np.random.default_rng(seed)
    excerpts = excerpts + [" ".join(_word(rng) for _ in range(20))[:EXCERPT] for _ in range(max(200, 1500 - len(excerpts)))]
    chars = np.full((len(excerpts), EXCERPT + 32), ord("\n"), np.int32)
    tags = np.zeros(chars.shape, np.int64)
    for row, (text, spans) in enumerate(_examples(excerpts, rng)):
        text = text[:chars.shape[1]]
        chars[row, :len(text)] = folded(text)
        for start, end, kind in spans:
            tags[row, start:end] = 2 * KINDS.index(kind) + 2
            tags[row, start:start + 1] -= 1
    return fit(chars, tags, 2 * len(KINDS) + 1, epochs, seed=seed)


def excerpts(docs: DataFrame, sample: int = SAMPLE, length: int = EXCERPT, seed: int = SEED) -> list[str]:
    """About ``sample`` pieces of texts for training, one from each of the documents that a seeded hash picks.

    This is the only part of the corpus that the driver holds.
    """
    rows = docs.where(F.length("text") > 0).select("text")
    count = rows.count()
    luck = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30))
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.greatest(F.length("text") - length, F.lit(1))).cast("int")
    picked = rows.where(luck < (1 << 30) * min(1.0, sample / max(1, count))).select(F.substring("text", place + 1, F.lit(length)).alias("text"))
    return sorted(r["text"] for r in picked.limit(2 * sample).collect())


# Reading texts ----------------------------------------------------------------

def joined(spans: list[Span]) -> list[Span]:
    """Spans that overlap become one, of the kind of the longest."""
    out: list[Span] = []
    longest = 0
    for start, end, kind in sorted(spans):
        if out and start < out[-1][1]:
            first, last, old = out[-1]
            out[-1] = (first, max(last, end), kind if end - start > longest else old)
            longest = max(longest, end - start)
        else:
            out.append((start, end, kind))
            longest = end - start
    return out


def by_network(texts: list[str], model: Tagger) -> list[list[Span]]:
    """The spans that the network finds in each text, from windows over all of it."""
    sizes = np.array([len(t) for t in texts])
    chars = np.append(folded("".join(texts)), np.full(WINDOW, ord("\n"), np.int32))
    step = WINDOW - SHARED
    windows = np.where(sizes > 0, np.maximum(0, -(-(sizes - SHARED) // step)).clip(1), 0)
    of = np.repeat(np.arange(len(texts)), windows)
    begin = step * (np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows))
    first = (np.cumsum(sizes) - sizes)[of] + begin
    length = np.minimum(WINDOW, sizes[of] - begin)
    spans: list[list[Span]] = [[] for _ in texts]
    order = np.argsort(-length, kind="stable")
    for group in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
        at = np.arange(length[group[0]])[:, None]
        tags = model.tags(np.where(at < length[group], chars[first[group] + np.minimum(at, length[group] - 1)], ord("\n"))).T
        for row in np.flatnonzero(tags.any(axis=1)):
            window, size = group[row], int(length[group[row]])
            text, offset = of[window], int(begin[window])
            for start, end, kind in _runs(tags[row, :size]):
                # Cut by a border, but whole in the window before or after: that one decides.
                cut_left = start == 0 and offset > 0 and end < SHARED
                cut_right = end == size and offset + size < sizes[text] and start > size - SHARED
                if not (cut_left or cut_right):
                    spans[text].append((offset + start, offset + end, kind))
    return [[s for s in joined([_whole(text, s) for s in found]) if _likely(text[s[0]:s[1]], s[2])] if found else []
            for text, found in zip(texts, spans)]


def _whole(text: str, span: Span) -> Span:
    """The span, grown over the digits that touch it, and over the letters too if it is an address."""
    start, end, kind = span
    part = str.isalnum if kind == "email" else str.isdigit
    before = _LOCAL.__contains__ if kind == "email" else str.isdigit
    while start and before(text[start]) and before(text[start - 1]):
        start -= 1
    while end < len(text) and part(text[end - 1]) and part(text[end]):
        end += 1
    return start, end, kind


def _likely(found: str, kind: str) -> bool:
    """Whether a span has what any form of its kind needs."""
    low, high = DIGITS[kind]
    return low <= _digits(found) <= high and bool(_AT.search(found) if kind == "email" else not _DATE.fullmatch(found.strip()))


def _runs(tags: np.ndarray) -> Iterator[Span]:
    """The spans of a window's tags: odd tags begin a span, even ones go on."""
    kind = (tags + 1) // 2
    starts = np.flatnonzero((kind > 0) & ((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1)))
    for start in starts.tolist():
        after = np.flatnonzero((kind[start + 1:] != kind[start]) | (tags[start + 1:] % 2 == 1))
        yield start, start + 1 + (int(after[0]) if len(after) else len(tags) - start - 1), KINDS[kind[start] - 1]


FOUND = "array<struct<start:int,end:int,kind:string,by_rule:boolean>>"


def personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """One row per document: doc_id and ``found``, the personal data in the whole text.

    ``found`` has the begin and end of each span in characters, its kind (email, ip, card or phone) and
    whether a rule found it, in order. All that the rules find is there; spans of one kind never
    overlap, those of two kinds may. The network adds spans apart from these. A null or empty text
    has none. Repeated rows, and rows without an id, each keep a row. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BLOCK):
            texts = batch["text"].to_pylist()
            found = [_both(by_rules(text), more) for text, more in zip(texts, by_network(texts, model))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, SPANS)], ["doc_id", "found"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(find, f"doc_id {id_type}, found {FOUND}")


def _both(rules: list[Span], network: list[Span]) -> list[dict]:
    added = [s for s in network if not any(s[0] < end and start < s[1] for start, end, _ in rules)] if network else []
    sure = set(rules)
    return [{"start": s[0], "end": s[1], "kind": s[2], "by_rule": s in sure} for s in in_order(rules + added)]


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_rule", pa.bool_())]))
