"""Aligns the tokens that two tokenizers cut a text into.

The character offsets of the one tokenizer and the spans of the other give coarse cuts. They are
right unless a token is a part of a character, written as single bytes or split by merges; such a
token ends where its decoded bytes end. Wherever tokens of both end, a group of tokens ends.

Both tokenizers begin a new token at a single space between two words. So every block of documents
encodes its distinct words once, joined to long texts, and puts documents together from them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import by_bytes
from cardlens.llm.pieces import SPACE, read_vocabulary
from cardlens.sources.session import work_path

#: Bytes of text in a block; a longer text is a block by itself.
BLOCK = 4 << 20
#: Words whose alignment a worker keeps for its next blocks.
KEPT_WORDS = 300_000
#: Words that are encoded as one text.
JOINED = 4096
#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 24
PAIRS = pa.struct([("code", pa.int64()), ("docs", pa.int64())])

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ends(first: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends: at its span's end if it fills its span, else as its bytes say."""
    whole = last - first == sizes
    total = np.cumsum(sizes)
    anchor = np.maximum.accumulate(np.where(whole, np.arange(len(sizes)), -1))
    known = anchor >= 0
    return np.where(known, last[anchor] - total[anchor], 0) + total


@dataclass
class _Words:
    """Per distinct word: its groups as text, its counts and where its links lie in ``links``."""

    groups: list[str]
    counts: np.ndarray
    first: np.ndarray
    links: np.ndarray
    bad: np.ndarray

    def __add__(self, more: _Words) -> _Words:
        return _Words(self.groups + more.groups, np.concatenate([self.counts, more.counts]),
                      np.concatenate([self.first, more.first + len(self.links)]), np.concatenate([self.links, more.links]),
                      np.concatenate([self.bad, more.bad]))


class Aligner:
    """Two tokenizers of a worker: a byte-level one (A) and one with byte pieces (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(alphabet.get(c, 0) for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace(SPACE, " ").encode()
                        for p in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        self.names = [f"{i}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                      for i in range(size) for end in ends]
        self.kept, self.place = self.words([]), {}

    def tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids and byte ends of both tokenizers' tokens of a space and the text; None if the bytes of either differ."""
        spaced = " " + text
        data = spaced.encode()
        found = self.a.encode(spaced, add_special_tokens=False)
        ids_a, spans = found.ids, np.array(found.offsets, np.int64).reshape(-1, 2)
        pieces = [(p.id, p.begin, p.end) for p in self.b.encode(text, return_type="proto").pieces]
        b = np.array(pieces, np.int64).reshape(-1, 3)
        if (b"".join(map(self.bytes_a.__getitem__, ids_a)) != data
                or b"".join(map(self.bytes_b.__getitem__, b[:, 0].tolist())) != data):
            return None
        ids_a = np.array(ids_a, np.int64)
        if len(data) > len(spaced):
            begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            spans = np.append(begins, len(data))[spans]
        return (ids_a, _ends(spans[:, 0], spans[:, 1], self.sizes_a[ids_a]),
                b[:, 0], _ends(b[:, 1] + 1, b[:, 2] + 1, self.sizes_b[b[:, 0]]))

    def words(self, words: list[str]) -> _Words:
        """Aligns distinct words, each with a space before it. The empty word has no tokens."""
        joined = [i for i, w in enumerate(words) if w and not (w[0].isspace() or w[-1].isspace())]
        todo = [joined[i:i + JOINED] for i in range(0, len(joined), JOINED)]
        todo += [[i] for i in set(range(len(words))).difference(joined) if words[i]]
        groups, counts = [""] * len(words), np.zeros((len(words), 4), np.int64)
        first, links, bad, size = np.zeros(len(words), np.int64), [], np.zeros(len(words), bool), 0
        while todo:
            at = todo.pop()
            found = self.tokens(" ".join(words[i] for i in at))
            if found is None:
                if len(at) == 1:
                    bad[at] = True
                else:
                    todo += [at[:len(at) // 2], at[len(at) // 2:]]
                continue
            ids_a, ends_a, ids_b, ends_b = found
            word_ends = np.cumsum([len(words[i].encode()) + 1 for i in at])
            both = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
            twice = np.diff(both, append=-1) == 0
            cuts, shared = both[~twice], both[twice]
            # Between two cuts lies exactly one overlap of a token of A with one of B.
            links.append(ids_a[np.searchsorted(ends_a, cuts)] * PAIR + ids_b[np.searchsorted(ends_b, cuts)])
            ends = np.stack([np.searchsorted(x, word_ends, "right") for x in (ends_a, ends_b, shared, cuts)], axis=1)
            counts[at] = np.diff(ends, axis=0, prepend=0)
            first[at] = size + ends[:, 3] - counts[at, 3]
            size += len(cuts)
            names = self._listed(ids_a, np.searchsorted(shared, ends_a), ids_b, np.searchsorted(shared, ends_b))
            begin = 0
            for i, end in zip(at, (ends[:, 0] + ends[:, 1]).tolist()):
                groups[i] = "".join(names[begin:end])
                begin = end
        return _Words(groups, counts, first, np.concatenate(links) if links else np.zeros(0, np.int64), bad)

    def known_words(self, words: list[str]) -> tuple[_Words, np.ndarray]:
        """The alignment of all kept and given words, and where it has each of the given ones."""
        place = np.array([self.place.get(w, -1) for w in words], np.int64)
        new = np.flatnonzero(place < 0)
        found = self.kept + self.words([words[i] for i in new])
        place[new] = len(self.kept.groups) + np.arange(len(new))
        if len(found.groups) <= KEPT_WORDS or not self.place:
            self.kept = found
            self.place.update((words[i], int(place[i])) for i in new)
        return found, place

    def _listed(self, ids_a: np.ndarray, of_a: np.ndarray, ids_b: np.ndarray, of_b: np.ndarray) -> list[str]:
        """The ids with what follows them, in order: ``a,a|b;`` for each group."""
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.searchsorted(of_b, of_a)] = 2 * ids_a + (np.diff(of_a, append=-1) != 0)
        order[np.arange(len(ids_b)) + np.searchsorted(of_a, of_b, "right")] = (
            2 * (len(self.bytes_a) + ids_b) + (np.diff(of_b, append=-1) != 0))
        return list(map(self.names.__getitem__, order.tolist()))

    def block(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups, links and times per text; codes and docs once for all.

        ``links`` holds a text's distinct id pairs as places in ``codes``, and ``times`` how often each occurs.
        ``docs`` says how many of the texts hold each pair.
        """
        split = [_BETWEEN_WORDS.split(t) for t in texts]
        coded = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        found, place = self.known_words(coded.dictionary.to_pylist())
        word, of = place[coded.indices.to_numpy()], np.repeat(np.arange(len(texts)), [len(s) for s in split])
        good = np.bincount(of, found.bad[word], len(texts)) == 0
        word, of = word[good[of]], of[good[of]]
        n = np.stack([np.bincount(of, found.counts[word, k], len(texts)) for k in range(4)]).astype(np.int64)
        ends = np.cumsum(np.bincount(of, minlength=len(texts)))
        listed = list(map(found.groups.__getitem__, word.tolist()))
        groups = ["".join(listed[a:b])[:-1] for a, b in zip([0, *ends], ends)]

        codes, place = np.unique(found.links, return_inverse=True)
        many = found.counts[word, 3]
        at = np.arange(many.sum()) + np.repeat(found.first[word] - np.cumsum(many) + many, many)
        held, times = np.unique(np.repeat(of, many) * max(1, len(codes)) + place[at], return_counts=True)
        doc, place = np.divmod(held, max(1, len(codes)))
        offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
        return {"n_a": n[0], "n_b": n[1], "n_groups": n[2], "n_links": n[3], "groups": pa.array(groups, pa.string()),
                "links": pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                "codes": codes, "docs": np.bincount(place, minlength=len(codes))}


_READY: dict[str, Aligner] = {}


def _aligner(key: str, byte_level: str, pieces: bytes) -> Aligner:
    """This worker's tokenizers; they stay loaded between tasks."""
    if key not in _READY:
        _READY.clear()
        _READY[key] = Aligner(byte_level, pieces)
    return _READY[key]


def _totals(docs: pa.Table, weights: pa.Table) -> pa.Table:
    """Adds up what a block's id pairs weigh in each of its documents."""
    weights = weights.sort_by("at")
    docs = docs.combine_chunks()
    links, times = (docs[c].combine_chunks() for c in ("links", "times"))
    place, often = (x.flatten().to_numpy() for x in (links, times))
    of = np.repeat(np.arange(len(docs)), pc.list_value_length(links).to_numpy())
    count, best = (weights[c].to_numpy() for c in ("count", "best"))
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    np.add.at(n_best, of, often * best[place])
    np.add.at(count_sum, of, often * count[place])
    kept = docs.drop_columns(["block", "links", "times"])
    return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def aligned(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None) -> DataFrame:
    """One row per document: how the tokens of its text by two tokenizers correspond.

    ``byte_file`` is a byte-level tokenizer (A) of the tokenizers library, which encodes a space and the
    text; ``piece_file`` a sentencepiece model with byte pieces (B), which adds that space itself. Only the
    driver reads the files. Columns: doc_id; n_a and n_b, the tokens; n_groups; n_links, the pairs of
    tokens that overlap; n_best, the links whose id pair is found in the most documents of all pairs with
    that A id; count_sum, the documents that hold a link's id pair, added up over the links; and groups,
    the ids as ``a,a|b;a|b,b``. To keep less of the groups than the text, pass an expression of
    the columns groups and n_groups.

    A null or empty text has no tokens, nor has one that a tokenizer changes, such as one with U+2581:
    all its numbers are 0 and groups is ''. Repeated rows, and rows without an id, each count and keep a row.
    Other columns are ignored.
    """
    read_vocabulary(piece_file)  # refuses pieces that hold several words
    spark = docs.sparkSession
    byte_level, pieces = Path(byte_file).read_text("utf-8"), Path(piece_file).read_bytes()
    key = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(key, byte_level, pieces)
        for i, batch in enumerate(by_bytes(batches, BLOCK)):
            found = aligner.block(batch["text"].to_pylist())
            block = (TaskContext.get().partitionId() << 32) + i
            numbers = pa.array(np.full(len(batch), block))
            per_text = {k: pa.array(v) for k, v in found.items() if k not in ("codes", "docs")}
            yield pa.RecordBatch.from_pydict({
                "block": numbers, "doc_id": batch["doc_id"], **per_text,
                "pairs": pa.nulls(len(batch), pa.list_(PAIRS))})
            pairs = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in ("codes", "docs")], fields=list(PAIRS))
            yield pa.RecordBatch.from_pydict({
                "block": numbers[:1], "doc_id": pa.nulls(1, batch["doc_id"].type),
                **{k: pa.nulls(1, v.type) for k, v in per_text.items()},
                "pairs": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)})

    numbers = "n_a long, n_b long, n_groups long, n_links long"
    blocks = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(
        align, f"block long, doc_id {id_type}, {numbers}, groups string, links array<int>, times array<int>, "
               "pairs array<struct<code:long,docs:long>>")
    path = work_path(spark, "token-alignment")
    blocks.withColumn("groups", F.col("groups") if groups is None else groups).write.parquet(path)
    blocks = spark.read.parquet(path)

    pairs = blocks.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("at", "pair")).select(
        "block", "at", "pair.code", "pair.docs")
    counts = pairs.groupBy("code").agg(F.sum("docs").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("code") / PAIR)))
    counts = counts.withColumn("best", (F.col("count") == most).cast("int"))
    weights = pairs.join(counts, "code").select(F.col("block").alias("of_block"), "at", "count", "best")
    kept = spark.read.parquet(path).where("pairs IS NULL").drop("pairs")
    group_type = kept.schema["groups"].dataType.simpleString()
    return kept.groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(
        _totals, f"doc_id {id_type}, {numbers}, groups {group_type}, n_best long, count_sum long")
