"""Chat conversations as prefix trees, so that shared first turns are trained on once.

Conversations that begin with the same turns share the nodes of a tree. A tree's
nodes are laid out depth first as one sequence of tokens. A token's position id is its place in
its conversation, not in the sequence, and each node lists the intervals of the
sequence that hold its ancestors, which are all that it may attend to.

No tree is gathered in one place. Distinct conversations are sorted by their turns. Each
node belongs to the first conversation that has it, and the order of these owners, then
of depth, is the depth-first order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import running_total
from cardlens.llm.pieces import read_vocabulary, transducer
from cardlens.sources.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"((?:[^\\\n]|\\.)*)\n(.*)" + re.escape(END) + "\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """A text in which no control string is left: ``\\`` becomes ``\\\\`` and ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def parsed(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before."""
    role, text = _TURN.fullmatch(turn).groups()
    return re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL), re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class PrefixTree:
    """The trees of a table of conversations.

    nodes: tree, branch and depth (together the depth-first order), text, ids, loss_from and loss_to (tokens of the
    node under the loss mask), start (in the tree's sequence), position (id of the first token) and attends
    (intervals of the sequence with the node's ancestors; inside the node, attention is causal).
    paths: branch, and ``runs`` of (owner, first, last): the nodes, by branch and depth, that make up the conversation.
    members: conv_id, branch and turns.
    """

    nodes: DataFrame
    paths: DataFrame
    members: DataFrame


def prefix_tree(turns: DataFrame, model_file: str) -> PrefixTree:
    """Builds the trees of the rows (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, then of role and text; repeated rows stay
    repeated turns. A null role or text is empty, and rows without a conv_id form one conversation.
    Only texts of the role ``assistant`` are under the loss mask. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # A line break would end the role.
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select("conv_id", F.row_number().over(order).alias("depth"), head.alias("head"),
                        escaped(text).alias("body"), (role == "assistant").alias("loss"))
    # A node is told by all turns up to it: two 64-bit sums over turns and their places.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "head", "body")).over(so_far).alias(f"h{seed}") for seed in (1, 2)))
    rows = cut_lineage(rows.withColumn("node", node))

    chats = cut_lineage(rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path"))
                        .select("conv_id", F.col("path.node").alias("path"), F.element_at("path.node", -1).alias("leaf")))
    # Numbers grow in the order of the sort, with gaps.
    branches = cut_lineage(chats.dropDuplicates(["leaf"]).select("leaf", "path").orderBy("path")
                           .withColumn("branch", F.monotonically_increasing_id()))
    steps = branches.select("branch", F.col("path")[0]["h1"].alias("tree"), F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("branch").alias("owner"), F.min("tree").alias("tree"),
                                       (F.min("depth") + 1).alias("depth"))
    texts = rows.groupBy("node").agg(*(F.first(c).alias(c) for c in ("head", "body", "loss")))
    nodes = cut_lineage(_tokenized(owners.join(texts, "node"), model_file))
    placed = cut_lineage(running_total(nodes, "size", ["tree"], [F.col("owner"), F.col("depth")],
                                       F.shiftright("owner", 12), "start"))

    places = steps.select("branch", "node").join(placed.select("node", "owner", "depth", "start", "size"), "node")
    runs = places.groupBy("branch", "owner").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last"), F.min("start").alias("from"),
        F.max(F.col("start") + F.col("size")).alias("to"))
    paths = cut_lineage(runs.groupBy("branch").agg(
        F.array_sort(F.collect_list(F.struct("owner", "first", "last", "from", "to"))).alias("runs")))

    above = F.filter("runs", lambda r: r["owner"] != F.col("branch"))
    own = F.filter("runs", lambda r: r["owner"] == F.col("branch"))[0]["from"]
    shared = paths.select("branch", above.alias("above"), own.alias("own"))
    interval = "array<struct<from:bigint,to:bigint>>"
    earlier = F.when(F.col("start") > F.col("own"), F.array(F.struct(F.col("own").alias("from"), F.col("start").alias("to"))))
    attends = F.concat(F.transform("above", lambda r: F.struct(r["from"].alias("from"), r["to"].alias("to"))).cast(interval),
                       F.coalesce(earlier, F.array()).cast(interval))
    length = F.aggregate("attends", F.lit(0).cast("long"), lambda total, r: total + r["to"] - r["from"])
    laid_out = (placed.withColumnRenamed("owner", "branch").join(shared, "branch").withColumn("attends", attends)
                .select("tree", "branch", "depth", "text", "ids", "loss_from", "loss_to", "start",
                        length.alias("position"), "attends"))
    members = chats.select("conv_id", "leaf", F.size("path").alias("turns")).join(branches.select("leaf", "branch"), "leaf")
    return PrefixTree(laid_out, paths.select("branch", F.transform("runs", lambda r: F.struct(r["owner"].alias("owner"), r["first"].alias("first"), r["last"].alias("last"))).alias("runs")),
                      members.drop("leaf"))


def _tokenized(nodes: DataFrame, model_file: str) -> DataFrame:
    """Adds the formatted text and its token ids. Template and text are tokenized apart, so the mask is exact."""
    vocabulary = read_vocabulary(model_file)
    key = hashlib.sha256(repr(sorted(vocabulary.items())).encode()).hexdigest()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(key, vocabulary).encode
        for batch in batches:
            texts, ids, bounds = [], [], []
            for head, body, loss in zip(*(batch[c].to_pylist() for c in ("head", "body", "loss"))):
                parts = [memoryview(encode(x)).cast("i").tolist() if x else [] for x in (head, body, END + "\n")]
                texts.append(head + body + END + "\n")
                ids.append(sum(parts, []))
                bounds.append((len(parts[0]), len(parts[0]) + len(parts[1])) if loss else (0, 0))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("node", "owner", "tree", "depth")), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([len(x) for x in ids], pa.int64()), *(pa.array(x, pa.int32()) for x in ([b[0] for b in bounds], [b[1] for b in bounds]))],
                ["node", "owner", "tree", "depth", "text", "ids", "size", "loss_from", "loss_to"])

    return nodes.mapInArrow(tokenize, "node struct<h1:bigint,h2:bigint>, owner long, tree long, depth int, text string, "
                                      "ids array<int>, size long, loss_from int, loss_to int")


def read_back(tree: PrefixTree) -> DataFrame:
    """One row per conversation with what its nodes hold, so the output can be checked against the input.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line break of each turn), loss_chars and
    loss_sha256 (the texts under the loss mask) and formatted_chars. Equal conversations are read once.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, out = None, []
        for batch in batches:
            for at, text, masked in zip(*(batch[c].to_pylist() for c in ("branch", "text", "masked"))):
                if at != branch:
                    branch = at
                    out.append([at, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                role, said = parsed(text)
                row = out[-1]
                row[1] += 1
                row[2].update(f"{role}\n{said}\n".encode())
                if masked:
                    row[3] += len(said)
                    row[4].update(said.encode())
                row[5] += len(text)
            if len(out) > 1:
                yield _digests(out[:-1])
                out = out[-1:]
        if out:
            yield _digests(out)

    steps = tree.paths.select("branch", F.inline("runs")).select(
        "branch", "owner", F.explode(F.sequence("first", "last")).alias("depth"))
    texts = tree.nodes.select(F.col("branch").alias("owner"), "depth", "text", (F.col("loss_to") > F.col("loss_from")).alias("masked"))
    read = (steps.join(texts, ["owner", "depth"]).select("branch", "depth", "text", "masked")
            .repartition("branch").sortWithinPartitions("branch", "depth").mapInArrow(
                digest, "branch long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
    return tree.members.select("conv_id", "branch").join(read, "branch").drop("branch")


def _digests(rows: list[list]) -> pa.RecordBatch:
    names = ["branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*values)], names)
