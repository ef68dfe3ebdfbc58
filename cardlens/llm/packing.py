"""Packing of token ids into rows of equal length for training.

Every text is tokenized whole. A document longer than a row is split into full
rows and a rest, and nothing is dropped. The pieces of a group of documents are
then packed by best fit decreasing: the longest first, each into the row with
the least room that still takes it, found in a segment tree over the room left.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardlens.llm.pieces import SPACE, Kept, read_vocabulary, split_words

LENGTH = 4096
#: Tokens that a task packs at once, 32 MB of ids.
GROUP = 8 << 20


class Rooms:
    """Open rows by the room left in them, in a segment tree."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, row) of a row with the least room that is at least ``size``, or None."""
        at = self.leaves + size
        if not self.some[at]:
            while at > 1 and (at & 1 or not self.some[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.some[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.some[at] += change
            at >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers whose sizes add up to ``length`` at most."""
    rooms, rows = Rooms(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = rooms.take(size)
        if found is None:
            found = length, len(rows)
            rows.append([])
        rows[found[1]].append(piece)
        if found[0] > size:
            rooms.add(found[0] - size, found[1])
    return rows


def packed(docs: DataFrame, model_file: str, length: int = LENGTH, padding: int = 0, group: int = GROUP) -> DataFrame:
    """Rows of token ids with the bounds of the segments in them.

    ``ids`` holds ``length`` little-endian 32-bit ids; read the column as a matrix with
    ``np.frombuffer``. Unused places hold ``padding``. ``cu_lengths`` holds 0 and the end of each segment,
    and ``position_resets`` the places where position ids start again from 0, the padding's
    included. ``doc_ids`` and ``doc_offsets`` say which document a segment is from and at which of its
    tokens it begins. Null and empty texts have no tokens, so no segment. Null ids and repeated
    rows are packed like others. Other columns are ignored.
    """
    read_vocabulary(model_file)  # raises for pieces that hold several words
    model = Path(model_file).read_bytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        space = [library.piece_to_id(SPACE)]
        # No token holds parts of two words, so each word is encoded once and then looked up.
        words = Kept(lambda word: array("i", library.encode(word) if word else space).tobytes())
        pieces: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                ids = np.frombuffer(b"".join(map(words.__getitem__, split_words(text))) if text else b"", np.int32)
                pieces += [(doc_id, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                waiting += len(ids)
                if waiting >= group:
                    yield from _rows(pieces, length, padding)
                    pieces, waiting = [], 0
        yield from _rows(pieces, length, padding)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"ids binary, cu_lengths array<int>, position_resets array<int>, doc_ids array<{id_type}>, doc_offsets array<long>")


def _rows(pieces: list[tuple], length: int, padding: int) -> Iterator[pa.RecordBatch]:
    rows = best_fit(np.array([len(ids) for _, _, ids in pieces], int), length)
    for first in range(0, len(rows), 500):
        out: dict[str, list] = {n: [] for n in ("ids", "cu_lengths", "position_resets", "doc_ids", "doc_offsets")}
        for row in rows[first:first + 500]:
            ids = np.full(length, padding, "<i4")
            ends = np.cumsum([0, *(len(pieces[i][2]) for i in row)]).tolist()
            for i, begin in zip(row, ends):
                ids[begin:begin + len(pieces[i][2])] = pieces[i][2]
            out["ids"].append(ids.tobytes())
            out["cu_lengths"].append(ends)
            out["position_resets"].append(ends if ends[-1] < length else ends[:-1])
            out["doc_ids"].append([pieces[i][0] for i in row])
            out["doc_offsets"].append([pieces[i][1] for i in row])
        bounds = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["ids"], pa.binary()), pa.array(out["cu_lengths"], bounds),
             pa.array(out["position_resets"], bounds), pa.array(out["doc_ids"]),
             pa.array(out["doc_offsets"], pa.list_(pa.int64()))], list(out))
