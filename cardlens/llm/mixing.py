"""Mixing sources to target weights in blocks of equal token counts.

Each source's documents form one stream in a seeded order, cut into blocks of
equal length. The length does not grow with the corpus, so a small source comes
as near to its target in a large mix as in a small one. Sainte-Laguë
apportionment gives the blocks of the mix to sources by the highest quotients. Each shard takes the next run of quotients, so every
first few shards together keep the weights. A source deals its blocks to its
quotas of the shards in a seeded order, and begins anew when it has dealt all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import WORD, numbered, running_total
from cardlens.sources.session import cut_lineage

#: Words of a block at most. A source's blocks are of one length, and quotas count them at that.
BLOCK = 100
#: Blocks that a source with fewer words than this many full ones is cut into, if it has as many words.
LEAST_BLOCKS = 20
#: Blocks that a task lists.
LISTED = 1 << 16
SHARDS = 16
MOST_REPEATS = 3
SEED = 23


def sized(docs: DataFrame, number: str | None = None) -> DataFrame:
    """row, doc_id, source, size and print of every document, a size being its number of words.

    ``print`` is a hash of id and text, so that only equal documents depend on their rows' numbers. The result is stored, so that each text is read once. ``number`` names a column that numbers the rows;
    without it they get numbers.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(f"({WORD})")), F.lit(0)).cast("long").alias("size")
    columns = ["doc_id", "source", size, F.xxhash64("doc_id", "text").alias("print")]
    if number:
        return cut_lineage(docs.select(*columns, F.col(number).alias("row")))
    return numbered(docs.select(*columns))


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_size, weight and target.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share the size
    of all documents. A source gets at most ``repeats`` times its own size, and the others share
    what it cannot take by their weights.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (at % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * repeats)
    # Sources that fill up first come first.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    sources = sources.withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(full), F.lit(0))) / F.sum("weight").over(rest))
    # The first source that does not fill up sees the highest share of those that do not.
    level = F.max(F.when(F.col("most") > F.col("share") * F.col("weight"), F.col("share"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return sources.select("source", "source_size", "weight", target.alias("target"))


def quotas(shares: DataFrame, blocks: int, shards: int = SHARDS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Blocks that each source gives to each shard: source, shard and quota.

    ``shares`` holds source, target and available, its number of blocks. The k-th block of a source,
    from 0, has the quotient target / (2k + 1). The highest quotients win.
    """
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    part = F.col("target") / F.sum("target").over(everything)
    # Rounding moves the last winner's quotient by half a block for each source at most. So most
    # winners are known beforehand, and only a few blocks of each source are ranked.
    upto = (shares.where(F.col("target") > 0)
            .select("source", "target", part.alias("part"), (F.col("available") * repeats).alias("most"),
                    (F.count("*").over(everything) / 2).alias("slack"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .withColumn("seats", F.expr(f"((shard + 1) * {blocks}L + {shards - 1}) div {shards}"))
            .withColumn("sure", F.least("most", F.greatest(
                F.lit(0), F.floor((F.col("seats") - F.col("slack")) * F.col("part") - 0.5))))
            .withColumn("last", F.least("most", F.ceil((F.col("seats") + F.col("slack")) * F.col("part")) + 1))
            .withColumn("left", F.col("seats") - F.sum("sure").over(shard))
            .withColumn("k", F.explode_outer(F.when(F.col("last") > F.col("sure"), F.sequence("sure", F.col("last") - 1)))))
    rank = F.row_number().over(shard.orderBy(F.desc_nulls_last(F.col("target") / (2 * F.col("k") + 1)),
                                             F.col("source").asc_nulls_last(), "k"))
    upto = (upto.withColumn("won", F.col("k").isNotNull() & (rank <= F.col("left")))
            .groupBy("source", "shard").agg((F.first("sure") + F.count_if("won")).alias("upto")))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return upto.select("source", "shard", (F.col("upto") - before).alias("quota")).where("quota > 0")


def mixed(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = BLOCK,
          shards: int = SHARDS, repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The rows of ``sizes`` with source_size, target, taken, copies and shards.

    ``taken`` is the number of a document's words in the mix, repeats counted: at most ``repeats`` times
    its size. ``shards`` lists the shards that take some, and how many words each. ``copies`` is for uses that need whole documents: how often the mix takes
    the block with a word of the document picked by a seeded hash, so the copies of a source also come
    near its target. Documents without words are not taken. Null sources form one source.
    The result is the same on each run. ``sizes`` comes from ``sized``.
    """
    sources = targets(sizes, weights, repeats).withColumn("available", F.least("source_size", F.greatest(
        F.ceil(F.col("source_size") / block), F.lit(LEAST_BLOCKS))))
    sources = cut_lineage(sources)
    # Targets in blocks of the source's own length. Rounded, they are what the highest quotients give.
    shares = sources.select("source", "available", (
        F.col("target") * F.col("available") / F.greatest("source_size", F.lit(1))).alias("target"))
    seats, listed = shares.agg(F.sum(F.floor(F.col("target") + 0.5)), F.sum("available")).first()
    quota = quotas(shares, seats or 0, shards, repeats)
    end = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    # A source's run of blocks for each shard, by the place where it ends.
    runs = cut_lineage(quota.withColumn("run", F.struct(end.alias("end"), "shard")).groupBy(F.col("source").alias("of")).agg(
        F.sum("quota").alias("quota"), F.array_sort(F.collect_list("run")).alias("runs")))
    pool = (sources.join(runs, F.col("source").eqNullSafe(F.col("of")))
            .select("of", "available", F.explode(F.sequence(
                F.lit(0).cast("long"), F.col("available") - 1, F.lit(LISTED).cast("long"))).alias("first"))
            .repartition(1 + (listed or 0) // LISTED, "of", "first")
            .select("of", "available", F.lit(1).alias("one"), F.explode(F.sequence(
                F.col("first"), F.least(F.col("first") + LISTED, "available") - 1)).alias("block"))
            .withColumn("luck", F.xxhash64(F.lit(seed), "of", "block")))
    pool = running_total(pool, "one", ["of"], [F.col("luck"), F.col("block")], F.shiftright("luck", 52), "rank")
    pool = (pool.join(runs.withColumnRenamed("of", "by"), F.col("of").eqNullSafe(F.col("by"))).where("rank < quota")
            .select("of", "block", "runs", F.explode(F.sequence("rank", F.col("quota") - 1, "available")).alias("at"))
            .select("of", "block", F.expr("filter(runs, run -> run.end > at)[0].shard").alias("shard")))

    key = F.xxhash64(F.lit(seed), "print")
    placed = running_total(sizes.withColumn("key", key), "size", ["source"],
                           [F.col("key"), F.col("doc_id"), F.col("row")], F.shiftright("key", 52))
    placed = placed.join(sources.select(F.col("source").alias("in"), "source_size", "target", "available"),
                         F.col("source").eqNullSafe(F.col("in"))).drop("in")
    # Block b holds the words from ceil(b * source_size / available) on.
    block_of = "({} * available) div source_size"
    last = F.expr(block_of.format("(before + size - 1)"))
    spread = (placed.where(F.col("size") > 0)
              .withColumn("word", F.col("before") + F.pmod(F.xxhash64(F.lit(seed), "key"), "size"))
              .withColumn("own", F.expr(block_of.format("word")))
              .withColumn("block", F.explode(F.sequence(F.expr(block_of.format("before")), last)))
              .withColumn("from", F.expr("greatest(before, (block * source_size + available - 1) div available)"))
              .withColumn("to", F.expr("least(before + size, ((block + 1) * source_size + available - 1) div available)")))
    taken = (spread.join(pool, (F.col("source").eqNullSafe(F.col("of"))) & (spread["block"] == pool["block"]))
             .groupBy("row", "shard").agg(F.sum(F.col("to") - F.col("from")).alias("words"),
                                          F.count_if(F.col("own") == spread["block"]).alias("copies"))
             .groupBy("row").agg(F.sum("words").alias("taken"), F.sum("copies").alias("copies"),
                                 F.array_sort(F.collect_list(F.struct("shard", "words"))).alias("shards")))
    return (placed.join(taken, "row", "left")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"),
                    F.coalesce("shards", F.array().cast("array<struct<shard:int,words:bigint>>")).alias("shards")))
