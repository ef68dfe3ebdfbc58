"""Aligned tokens against whole texts encoded by both libraries and compared token by token."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardlens.llm import alignment
from cardlens.llm.alignment import aligned
from cardlens.llm.queries import tokenizer_file
from tests.llm.texts import ODD, documents, words

BYTE_FILE = "byte_bpe_50k.json"


def texts() -> list[tuple]:
    rng = random.Random(3)
    alphabet = "abcdefghij  \n\t.,'-_(){}<>0123456789éüß世界🙂𒀀 ​\x1c\x00"
    out = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(300)]
    out += [" ".join(words(rng, 300)), " leading", "trailing  ", "a \n b", "  ", "a  b   c", "<s> </s> <0x41> <|endoftext|>", "a ▁ b",
            "x▁y and more", "İstanbul ﬁ ½ Å", "𒀀𒀁 x𒀀", "don't we'll"]
    return list(enumerate(out)) + ODD


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    first = Tokenizer.from_file(tokenizer_file(BYTE_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file())
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:  # the same vocabulary as plain bytes
        tokens = {int(i): base64.b64decode(t) for t, i in map(bytes.split, ranks)}
    found = []
    for _, text in rows:
        data = (" " + text).encode() if text else b""
        a = [(i, tokens[i]) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if any(b"".join(x for _, x in t) != data for t in (a, b)):
            a, b = [], []
        groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if end_a == end_b:
                groups.append(([a[i][0]], [b[j][0]]))
                end_a, end_b, i, j = end_a + len(a[i][1]), end_b + len(b[j][1]), i + 1, j + 1
            elif end_a < end_b:
                groups[-1][0].append(a[i][0])
                end_a, i = end_a + len(a[i][1]), i + 1
            else:
                groups[-1][1].append(b[j][0])
                end_b, j = end_b + len(b[j][1]), j + 1
            links.append((a[i - 1][0], b[j - 1][0]))
        found.append((len(a), len(b), groups[1:], links))
    held = Counter(pair for *_, links in found for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    return [(i, n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
            for (i, _), (n_a, n_b, groups, links) in zip(rows, found)]


@pytest.mark.parametrize("block", [8 << 20, 300])
def test_equals_whole_texts(spark, monkeypatch, block):
    rows = [r for r in texts() if block > 300 or len(r[1] or "") < 3000]
    monkeypatch.setattr(alignment, "BLOCK", block)
    got = aligned(documents(spark, rows), tokenizer_file(BYTE_FILE), tokenizer_file())
    got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(by_brute_force(rows), key=repr)


def test_no_rows(spark):
    assert aligned(documents(spark, []), tokenizer_file(BYTE_FILE), tokenizer_file()).collect() == []
