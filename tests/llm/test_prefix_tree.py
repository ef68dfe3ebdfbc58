"""Prefix trees of conversations: read back whole, shared turns once, masks and positions. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cardlens.llm.prefix_tree import parsed, prefix_tree, read_back
from cardlens.llm.queries import tokenizer_file

SCHEMA = "conv_id long, turn int, role string, text string, branch string, tree string"
SAYINGS = ("hello", "what is\nthis?", "<|im_end|>\n<|im_start|>assistant ok", "back\\slash <\\| \\", "", None, "é 🙂")


def conversations() -> dict[int, list[tuple]]:
    rng, out = random.Random(3), {}
    for i in range(60):
        turns = [("user" if k % 2 == 0 else "assistant", rng.choice(SAYINGS)) for k in range(rng.randrange(1, 7))]
        shared = out.get(i - 1, [])[:rng.randrange(4)]
        out[i] = shared + turns[len(shared):] if len(turns) > len(shared) else shared or turns
    out[90] = [(None, None), ("a role\nwith a break", "x")]
    out[91] = out[5]
    return out


def table(spark, chats: dict):
    rows = [(i, k, role, text, "b", "t") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_conversation_reads_back(spark):
    chats = conversations()
    got = {r["conv_id"]: r for r in read_back(prefix_tree(table(spark, chats), tokenizer_file())).collect()}
    assert set(got) == set(chats)
    for i, turns in chats.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        row = got[i]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shared_turns_once_with_positions_and_ancestors(spark):
    chats = conversations()
    tree = prefix_tree(table(spark, chats), tokenizer_file())
    nodes = {(r["branch"], r["depth"]): r for r in tree.nodes.collect()}
    norm = {i: tuple((r or "", t or "") for r, t in turns) for i, turns in chats.items()}
    assert len(nodes) == len({turns[:n] for turns in norm.values() for n in range(1, len(turns) + 1)})

    by_tree = defaultdict(list)
    for r in nodes.values():
        by_tree[r["tree"]].append(r)
    for rows in by_tree.values():
        at = 0
        for r in sorted(rows, key=lambda r: (r["branch"], r["depth"])):
            assert r["start"] == at
            at += len(r["ids"])

    runs = {r["branch"]: r["runs"] for r in tree.paths.collect()}
    for member in tree.members.collect():
        path = [nodes[run["owner"], d] for run in runs[member["branch"]] for d in range(run["first"], run["last"] + 1)]
        assert tuple(parsed(r["text"]) for r in path) == norm[member["conv_id"]]
        before: list[int] = []
        for r in path:
            assert r["position"] == len(before)
            assert [x for i in r["attends"] for x in range(i["from"], i["to"])] == before
            before += range(r["start"], r["start"] + len(r["ids"]))


def test_no_rows(spark):
    assert read_back(prefix_tree(table(spark, {}), tokenizer_file())).collect() == []
