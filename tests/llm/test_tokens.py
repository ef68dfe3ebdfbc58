"""Token counts and packed rows against the tokenizer's own library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece

from cardlens.llm.packing import best_fit, packed
from cardlens.llm.queries import tokenizer_file
from cardlens.llm.token_counts import token_counts
from tests.llm.texts import ODD, documents, words


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())


def texts() -> list[tuple]:
    rng, out = random.Random(2), []
    alphabet = "abcdefghijklmnop  \n\t.,-_(){}<>0123456789éüß世界🙂▁ ​"
    for _ in range(200):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randrange(80))))
    out += [" ".join(words(rng, 300)), " leading", "trailing  ", "  ", "a  b   c", "<s> </s> <unk> <0x41>", "▁▁ ▁", "İstanbul ﬁ ½ Å"]
    return list(enumerate(out)) + ODD


@pytest.mark.parametrize("chunk", [1 << 18, 13, 1])
def test_counts_equal_the_library(spark, library, chunk):
    rows = [r for r in texts() if chunk > 100 or len(r[1] or "") < 3000]
    got = token_counts(documents(spark, rows), tokenizer_file(), chunk).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    assert token_counts(documents(spark, []), tokenizer_file()).collect() == []
    assert packed(documents(spark, []), tokenizer_file()).collect() == []


@pytest.mark.parametrize("length", [16, 4096])
def test_packed_rows_hold_every_token_once(spark, library, length):
    rows = [(i, t) for i, t in texts() if i is not None and i != 906]
    parts = defaultdict(dict)
    for r in packed(documents(spark, rows), tokenizer_file(), length).collect():
        ids = np.frombuffer(r["ids"], "<i4")
        ends = r["cu_lengths"]
        assert len(ids) == length and ends[0] == 0 and ends[-1] <= length
        assert r["position_resets"] == (ends if ends[-1] < length else ends[:-1])
        for doc_id, at, first, last in zip(r["doc_ids"], r["doc_offsets"], ends, ends[1:]):
            parts[doc_id][at] = ids[first:last].tolist()
    got = {i: [x for at in sorted(p) for x in p[at]] for i, p in parts.items()}
    assert got == {i: ids for i, t in rows if (ids := library.encode(t or ""))}


def test_each_piece_goes_where_it_fits_best():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 800)
    rooms, want = [], []
    for piece in np.argsort(-sizes, kind="stable"):
        fitting = [r for r in range(len(rooms)) if rooms[r] >= sizes[piece]]
        if fitting:
            row = min(fitting, key=lambda r: rooms[r])
        else:
            row = len(rooms)
            rooms.append(100)
        rooms[row] -= sizes[piece]
        want.append(rooms[row])
    rows = best_fit(sizes, 100)
    assert sorted(p for r in rows for p in r) == list(range(800))
    assert sorted(100 - sizes[r].sum() for r in rows) == sorted(rooms)
