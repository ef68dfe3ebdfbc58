"""Near-duplicate documents by an exact Jaccard join of their shingle sets.

Every set is ordered by how often the corpus uses its shingles, rarest first.
Two similar sets share a shingle among the first few of each. The join is
size-aware. A large set enters the inverted lists of those first shingles. A
small set enumerates the pairs among them instead, as far as that costs less than
reading the lists: a pair of shingles is shared by far fewer sets than one.

Equal sets count as one. The pairs of a short list are written out, and bit maps of the sets
rule out most of those that are not similar before the sets themselves are compared. A long
list has too many pairs for that. Its sets are sent together to the tasks that compare them, and
only the links that connect them are returned. No link between different sets is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.bucket_table import BUCKETS, added, bucket, table_parts, value_counts
from cardlens.llm.components import components
from cardlens.llm.wordhash import mix, shingle_sets
from cardlens.sources.session import cut_lineage

WIDTH = 5
#: Similarity in hundredths from which two documents are linked.
PERCENT = 75
#: Largest set that may enumerate pairs: it has at most 66.
SMALL = 40
#: Sets of a list whose pairs are written out. A longer list's sets are compared where they meet.
SHORT = 16
#: Buckets in which shingles are counted. More of them tell rare shingles apart in larger corpora.
COUNTED = 1 << 21
#: Shingles in a block of sets that are compared with another block, on average: 16 MB. There are at least LEAST_BLOCKS.
BLOCK = 1 << 21
LEAST_BLOCKS = 8
#: Shingles from which the sets of long lists are dealt into more than one block, so that several tasks compare them.
SPLIT = 1 << 17
#: 64-bit words of a set's bit map.
MAP = 16
_LISTS = "key long, set long, size int, room int"
_MET = "a long, b long, list long, size int"
_BITS = "struct<" + ",".join(f"b{i}:bigint" for i in range(MAP)) + ">"


def first_shingles(size: int, percent: int, common: int) -> int:
    """How many of a set's first shingles hold ``common`` of those it shares with any similar set."""
    return min(size, size - math.ceil(percent * size / 100) + common)


def small_sets(counts: np.ndarray, percent: int) -> int:
    """The largest size for which enumerating pairs costs less than reading the lists.

    A list costs its entry and the other sets in it, whose expected number the bucket counts
    tell; a bucket's usual content is other shingles and does not count.
    """
    others = float((counts * np.maximum(0, counts - np.median(counts))).sum() / max(1, counts.sum()))
    cheaper = [size for size in range(SMALL + 1)
               if math.comb(first_shingles(size, percent, 2), 2) <= first_shingles(size, percent, 1) * (1 + others)]
    return max(cheaper)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that equal sets share."""
    return int(mix(np.uint64([np.add.reduce(mix(shingles)) ^ np.uint64(len(shingles))])).view(np.int64)[0])


def _keys(shingles: np.ndarray, counts: np.ndarray, percent: int, small: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists that a set enters, and how many shingles it can share from there on."""
    size, keys, rooms = len(shingles), [], []
    ordered = shingles[np.argsort(counts[bucket(shingles, COUNTED)], kind="stable")]
    # Sets this small can be similar by a single shingle, which no pair shows.
    if size > small or max(size, 2) * percent <= 100:
        last = first_shingles(size, percent, 1)
        keys.append(ordered[:last])
        rooms.append(size - np.arange(last))
    # A large set also meets small ones, down to the least similar size.
    if size * percent <= small * 100:
        last = first_shingles(size, percent, 2)
        one, two = _pairs(last)
        keys.append(mix(mix(ordered[one]) + ordered[two]))
        rooms.append(size - two + 1)
    return np.concatenate(keys), np.concatenate(rooms)


@cache
def _pairs(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(count, 1)


def bit_map(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle, at a place that its hash tells."""
    bits = np.zeros(64 * MAP, np.uint8)
    bits[(shingles >> np.uint64(40)) % np.uint64(64 * MAP)] = 1
    return np.packbits(bits).view(np.int64)


def numbered_sets(docs: DataFrame, width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, size, set, bits) of every document, and the corpus's shingle counts by bucket."""
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, size int, set long, bits {_BITS}, block int, counts binary"
    layout = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(*columns: pa.Array | None) -> pa.RecordBatch:
            length = max(len(c) for c in columns if c is not None)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(length, f.type) if c is None else c for c, f in zip(columns, layout)], layout.names)

        counts = np.zeros(COUNTED, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            sizes, numbers, maps, shingles, waiting = [], [], [], [], 0
            for found in shingle_sets(batch["text"], width):
                sizes.append(len(found))
                numbers.append(set_number(found))
                maps.append(bit_map(found))
                shingles.append(found)
                waiting += len(found)
                if waiting > COUNTED:
                    counts += np.bincount(bucket(np.concatenate(shingles), COUNTED), minlength=COUNTED)
                    shingles, waiting = [], 0
            if waiting:
                counts += np.bincount(bucket(np.concatenate(shingles), COUNTED), minlength=COUNTED)
            bits = np.stack(maps)
            yield row(batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(numbers, pa.int64()),
                      pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(bits[:, i])) for i in range(MAP)],
                                                 [f"b{i}" for i in range(MAP)]), None, None)
        yield row(None, None, None, None, *table_parts(counts).columns)

    found = cut_lineage(docs.select("doc_id", "text").mapInArrow(measure, schema))
    return found.where("size IS NOT NULL").select("doc_id", "size", "set", "bits"), added(found.where("block IS NOT NULL"))


def shared_lists(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """What the inverted lists bring together: pairs (a, b) of the sets of short ones, and the sets of long ones.

    A long list's set is in ``a`` and has a size; ``list`` is the list's smallest set. Lists of much the same sets mostly
    share it and so become one.
    """
    small = small_sets(counts, percent)
    order = counts.astype(np.int32 if counts.max(initial=0) < 1 << 31 else np.int64)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            rows = 0
            for found in shingle_sets(batch["text"], width):
                number = set_number(found)
                if not len(found) or number in seen:
                    continue
                seen.add(number)
                keys, rooms = _keys(found, order, percent, small)
                for column, values in zip(out, (keys.view(np.int64), np.full(len(keys), number),
                                                np.full(len(keys), len(found), np.int32), rooms.astype(np.int32))):
                    column.append(values)
                rows += len(keys)
                if rows > 500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["key", "set", "size", "room"])
                    out, rows = [[], [], [], []], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["key", "set", "size", "room"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Holds the last rows of a list between batches, however long it is."""
        held, place_held, first_held = np.zeros((0, 4), np.int64), 0, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("key", "set", "size", "room")], axis=1)
            rows = np.concatenate((held, rows))
            fresh = np.ones(len(rows), bool)
            fresh[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            rows = rows[fresh]
            begins = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
            lengths = np.diff(np.append(begins, len(rows)))
            place, first = np.arange(len(rows)) - np.repeat(begins, lengths), np.repeat(rows[begins, 1], lengths)
            if len(held):
                place[:lengths[0]] += place_held
                first[:lengths[0]] = first_held
            new = np.arange(len(rows)) >= len(held)
            yield from _met(rows, place, first, new, percent)
            at = max(begins[-1], len(rows) - SHORT)
            held, place_held, first_held = rows[at:], place[at], first[at]

    entries = docs.select("text").mapInArrow(enter, _LISTS)
    return cut_lineage(entries.repartition("key").sortWithinPartitions("key", "set").mapInArrow(meet, _MET))


def _met(rows: np.ndarray, place: np.ndarray, first: np.ndarray, new: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of the new rows with those before them in a short list, and the new rows of long lists."""
    _, sets, sizes, rooms = rows.T
    for back in range(1, SHORT):
        at = np.flatnonzero(new & (place >= back) & (place < SHORT))
        if not len(at):
            break
        # If the list is the first that two sets share, they have no more in common than the room that is left in each.
        at = at[np.minimum(rooms[at], rooms[at - back]) * (100 + percent) >= (sizes[at] + sizes[at - back]) * percent]
        if len(at):
            yield _meetings(sets[at - back], sets[at], None, None)
    at = np.flatnonzero(new & (place >= SHORT))
    if len(at):
        # Where a list turns out to be long, its sets so far follow.
        turns = at[place[at] == SHORT]
        at = np.concatenate((at, (turns[:, None] - np.arange(1, SHORT + 1)).ravel()))
        yield _meetings(sets[at], None, first[at], sizes[at])


def _meetings(a: np.ndarray, b: np.ndarray | None, lists: np.ndarray | None, sizes: np.ndarray | None) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(a), kind) if c is None else pa.array(c).cast(kind) for c, kind in zip((a, b, lists, sizes), kinds)],
        ["a", "b", "list", "size"])


def possible(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can be similar: sets do not share what has a bit in one map only."""
    one, two = (maps.select(F.col("set").alias(n), F.col("size").alias(f"{n}_size"), F.col("bits").alias(f"{n}_bits"))
                for n in "ab")
    bits = [(F.col(f"a_bits.b{i}"), F.col(f"b_bits.b{i}")) for i in range(MAP)]
    alone = reduce(add, (F.bit_count(a.bitwiseAND(F.bitwise_not(b))) for a, b in bits))
    other_alone = reduce(add, (F.bit_count(b.bitwiseAND(F.bitwise_not(a))) for a, b in bits))
    common = F.least(F.col("a_size") - alone, F.col("b_size") - other_alone)
    return pairs.join(one, "a").join(two, "b").where(
        common * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent).select("a", "b")


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sets in ascending order share ``percent`` hundredths of their union."""
    one, two = sorted((one, two), key=len)
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    common = int((two[at] == one).sum())
    return common * 100 >= (len(one) + len(two) - common) * percent


def links_between(pairs: list[tuple[int, int]], sets: dict[int, np.ndarray], percent: int) -> list[bool]:
    """Which of the pairs link their sets: they are similar, and no pairs before tie them together already.

    These are fewer than the sets, however many of the pairs are similar, and lead to all that the similar pairs lead to.
    """
    parent = {number: number for number in sets}

    def root(number: int) -> int:
        while parent[number] != number:
            parent[number] = number = parent[parent[number]]
        return number

    links = []
    for a, b in pairs:
        of_a, of_b = root(a), root(b)
        links.append(of_a != of_b and similar(sets[a], sets[b], percent))
        if links[-1]:
            parent[of_a] = of_b
    return links


def links_among(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of sets whose links lead to all that the similar pairs lead to.

    Of two blocks, each set of one is compared with those of the other; of a single one, all sets are. Bit maps
    tell which can be similar. The likeliest come first, as what is tied together already is left out.
    """
    sizes = np.array([len(found) for found in sets])
    maps = np.stack([bit_map(found) for found in sets]).view(np.uint64)
    hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    group, links = np.arange(len(sets)), []
    two = blocks.min() != blocks.max()
    theirs = np.flatnonzero(blocks == blocks.max())
    for i in np.flatnonzero(blocks == blocks.min()).tolist():
        others = theirs if two else theirs[:i]
        others = others[group[others] != group[i]]
        common = np.minimum(hidden[i], hidden[others]) + np.bitwise_count(maps[others] & maps[i]).sum(axis=1, dtype=np.int64)
        spare = common * (100 + percent) - (sizes[others] + sizes[i]) * percent
        others = others[np.argsort(-spare, kind="stable")[:int((spare >= 0).sum())]]
        while len(others):
            j, others = int(others[0]), others[1:]
            if similar(sets[i], sets[j], percent):
                links.append((i, j))
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return links


def _texts(docs: DataFrame, wanted: np.ndarray, width: int) -> DataFrame:
    """set and text, once each, of the sets in the wanted buckets."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, found in enumerate(shingle_sets(batch["text"], width)):
                number = set_number(found)
                if number not in seen and wanted[number & (BUCKETS - 1)]:
                    seen.add(number)
                    yield pa.RecordBatch.from_arrays([pa.array([number]), batch["text"].slice(row, 1)], ["set", "text"])

    return docs.select("text").mapInArrow(gather, "set long, text string").dropDuplicates(["set"])


def linked(docs: DataFrame, pairs: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set numbers whose sets are similar, compared in full: enough to connect all that are.

    Sets are dealt into blocks, and a task compares the pairs between two of them. A set is therefore sent to as
    many tasks as there are blocks at most, however many pairs it is in, and no task holds more than two blocks.
    It travels as a text, which takes less room than its shingles.
    """
    pairs = cut_lineage(pairs.distinct())
    named = pairs.select(F.explode(F.array("a", "b")).alias("set"))
    wanted = value_counts(named) > 0
    total = sizes.join(named, "set", "left_semi").agg(F.sum("size")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK))

    def compare(cell: pa.Table, held: pa.Table) -> pa.Table:
        sets = dict(zip(held["set"].to_pylist(), shingle_sets(held["text"], width)))
        links = links_between(list(zip(cell["a"].to_pylist(), cell["b"].to_pylist())), sets, percent)
        return cell.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks))

    cells = pairs.withColumn("cell", block("a") * blocks + block("b"))
    places = cells.select(F.col("a").alias("set"), F.col("cell").alias("place")).distinct().unionByName(
        cells.select(F.col("b").alias("set"), F.col("cell").alias("place")).distinct()).distinct()
    sets = _texts(docs, wanted, width).join(places, "set")
    return cut_lineage(cells.groupBy("cell").cogroup(sets.groupBy("place")).applyInArrow(compare, "a long, b long"))


def linked_in_lists(docs: DataFrame, lists: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set numbers that connect all similar sets of each list (list, set, size).

    A list's sets are dealt into blocks, and a task compares two of them. No pairs are sent, and no task
    holds more than two blocks.
    """
    lists = cut_lineage(lists.distinct())
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK), F.least(F.ceil(F.sum("size") / SPLIT), F.lit(LEAST_BLOCKS)))
    dealt = lists.join(lists.groupBy("list").agg(blocks.alias("blocks")), "list").withColumn(
        "block", F.pmod(F.xxhash64("set"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    places = dealt.select("list", "set", "block", other).select(
        "list", "set", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def compare(held: pa.Table) -> pa.Table:
        numbers = held["set"].to_numpy()
        found = links_among(list(shingle_sets(held["text"], width)), held["block"].to_numpy(), percent)
        links = np.array(found, int).reshape(-1, 2)
        return pa.table({"a": numbers[links[:, 0]], "b": numbers[links[:, 1]]})

    sets = _texts(docs, value_counts(lists.select("set")) > 0, width).join(places, "set")
    return cut_lineage(sets.groupBy("list", "one", "two").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``width`` words, or all its words if there are fewer. Two documents
    are linked when the shared part of their sets is ``percent`` hundredths of the union or more.
    ``component_id`` is the smallest doc_id that links lead to. A text without words, or a null one, is linked
    with nothing and is its own component. Repeated rows keep their rows, and null ids are
    never the smallest. Other columns are ignored.
    """
    members, counts = numbered_sets(docs, width)
    met = shared_lists(docs, counts, width, percent)
    distinct = cut_lineage(members.groupBy("set").agg(F.first("size").alias("size"), F.first("bits").alias("bits")))
    pairs = possible(met.where("list IS NULL").select("a", "b").distinct(), distinct, percent)
    links = linked(docs, pairs, distinct.select("set", "size"), width, percent)
    lists = met.where("list IS NOT NULL").select("list", F.col("a").alias("set"), "size")
    labels = components(links.unionByName(linked_in_lists(docs, lists, width, percent)))

    members = members.join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "set")))
    smallest = members.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
