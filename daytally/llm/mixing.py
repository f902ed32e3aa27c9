"""Mixing sources to target weights, in shards that are shuffled on their own.

Each source's documents are dealt into blocks by a hash.  A source's target
asks for whole passes over its blocks and part of another one.  The blocks that
are drawn are then split among the output shards by a tree: at each node, half
of the node's blocks go left, and how many of each source do is drawn from the
multivariate hypergeometric distribution, so every shard is a fair sample of the
whole mix and the quotas add up exactly.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 32
SEED = 17
_SMALL = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_passes: int) -> DataFrame:
    """source, source_size and target for each source.

    Targets go by weight and add up to `share` of all words.  A source is asked
    for `most_passes` times its size at most; what it can't give goes to the
    others by weight.  Sorted by how soon they are full, the first source that
    isn't full tells the level of all that aren't.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_passes))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    given = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weighing = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(whole) - given) / weighing
    sources = sources.withColumn("level", level).withColumn("turn", F.row_number().over(full))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("turn", "level"))
    level = F.min(open_level).over(whole)["level"]
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", target.alias("target"))


def _drawn(total: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of the `marked` ones among `total` come in `draws`, for a uniform chance from 0 to 1.

    Inverts the hypergeometric distribution within eight standard deviations.
    """
    share = marked / F.greatest(total, F.lit(1.0))
    mean = draws * share
    spread = 8 * F.sqrt(mean * (1 - share) * (total - draws) / F.greatest(total - 1, F.lit(1.0))) + 1
    low = F.floor(F.greatest(F.lit(0.0), draws - (total - marked), mean - spread)).cast("long")
    high = F.greatest(low, F.ceil(F.least(draws, marked, mean + spread)).cast("long"))

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (draws - k) / ((k + 1) * F.greatest(total - marked - draws + k + 1, F.lit(1.0)))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
    weights = F.aggregate(
        F.sequence(low, high),
        start,
        lambda s, k: F.struct(next_weight(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
        lambda s: s["sum"],
    )
    begin = F.struct(F.lit(1.0).alias("weight"), (chance * weights).alias("left"), low.alias("k"))
    return F.aggregate(
        F.sequence(low, high),
        begin,
        lambda s, k: F.struct(
            next_weight(s["weight"], k).alias("weight"),
            (s["left"] - s["weight"]).alias("left"),
            F.when(s["left"] > 0, k).otherwise(s["k"]).alias("k"),
        ),
        lambda s: s["k"],
    )


def _draw_left(seed: int, level: int) -> Callable[[Column, Column], Column]:
    """One source's step at a node: how many of its blocks go left, and what that leaves to draw."""

    def step(state: Column, q: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard", q["source"]), F.lit(1 << 52))
        k = _drawn(state["total"], q["blocks"], state["draws"], (chance + 0.5) / float(1 << 52)).cast("double")
        # the array binds k once, since both the rest of the draws and the list need it
        return F.transform(
            F.array(k),
            lambda k: F.struct(
                (state["total"] - q["blocks"]).alias("total"),
                (state["draws"] - k).alias("draws"),
                F.concat(state["left"], F.array(k)).alias("left"),
            ),
        )[0]

    return step


def shard_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """source, shard, start and end: which of a source's drawn blocks (from 0) each shard gets.

    `quotas` has source and blocks; `shards` is a power of two.
    """
    listed = F.sort_array(F.collect_list(F.struct("source", F.col("blocks").cast("double").alias("blocks"))))
    nodes = quotas.where(F.col("blocks") > 0).agg(listed.alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(shards.bit_length() - 1):
        if level == 8:
            nodes = nodes.repartition("shard")
        total = F.aggregate("quotas", F.lit(0.0), lambda s, q: s + q["blocks"])
        begin = F.struct(total.alias("total"), F.floor(total / 2).cast("double").alias("draws"), F.array().cast("array<double>").alias("left"))

        split = nodes.withColumn("left", F.aggregate("quotas", begin, _draw_left(seed, level), lambda s: s["left"]))
        halves = F.array(
            F.struct(
                (F.col("shard") * 2).alias("shard"),
                F.zip_with("quotas", "left", lambda q, n: F.struct(q["source"].alias("source"), n.alias("blocks"))).alias("quotas"),
            ),
            F.struct(
                (F.col("shard") * 2 + 1).alias("shard"),
                F.zip_with(
                    "quotas", "left", lambda q, n: F.struct(q["source"].alias("source"), (q["blocks"] - n).alias("blocks"))
                ).alias("quotas"),
            ),
        )
        nodes = split.select(F.inline(halves))
    flat = nodes.select("shard", F.inline("quotas")).withColumn("blocks", F.col("blocks").cast("long"))
    order = Window.partitionBy("source").orderBy("shard")
    end = F.sum("blocks").over(order)
    return flat.select("source", "shard", (end - F.col("blocks")).alias("start"), end.alias("end"))


def _few(rows: DataFrame) -> DataFrame:
    """The rows, marked for broadcast if a count shows that they are few."""
    return F.broadcast(rows) if rows.count() <= _SMALL else rows


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, size, source_size, target, taken and shards for each row of `docs`.

    `shards` lists the output shard of each copy that the mix takes; `taken` is
    their words.  Whole documents are taken: in the one block of a source that
    its target cuts, those that still fit, in random order, so a source misses
    its target by less than its smallest document left out.  Null sources are a
    source of their own; texts without words are never taken.  Rows that share
    a doc_id are decided alike.  Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")))
    targets = source_targets(sizes, weights, share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    cut = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long")
    targets = stored(targets.withColumn("passes", passes).withColumn("cut", cut))
    few = _few(targets.withColumnRenamed("source", "of"))
    dealt = sizes.join(few, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("cut")))

    # blocks in random order: every whole pass draws all, the last one as many as have room below the target
    blocks = dealt.groupBy("source", "target", "source_size", "passes", "block").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    blocks = blocks.withColumn("room", rest - F.sum("words").over(order) + F.col("words"))
    blocks = blocks.withColumn("rank", F.row_number().over(order) - 1).withColumn(
        "held", F.count("*").over(Window.partitionBy("source"))
    )
    in_last = F.col("room") > 0
    turns = F.filter(F.sequence(F.lit(0), F.col("passes")), lambda p: (p < F.col("passes")) | in_last)
    draws = stored(
        blocks.select("source", "block", "passes", "room", "words", "rank", "held", F.explode(turns).alias("turn")).withColumn(
            "draw", F.col("turn") * F.col("held") + F.col("rank")
        )
    )

    quotas = draws.groupBy("source").agg(F.count("*").alias("blocks"))
    shards = 1 << max(0, math.ceil(math.log2(max(1, draws.count()) / SHARD_BLOCKS)))
    ranges = shard_quotas(quotas, shards, seed).where(F.col("end") > F.col("start"))
    given = ranges.select(F.col("source").alias("of"), "shard", F.explode(F.sequence("start", F.col("end") - 1)).alias("drawn"))
    placed = draws.join(given, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") == F.col("drawn")))
    edge = (F.col("turn") == F.col("passes")) & (F.col("room") < F.col("words"))
    placed = stored(
        placed.groupBy("source", "block").agg(
            F.sort_array(F.collect_list(F.struct("turn", "shard", edge.alias("edge")))).alias("copies"),
            F.max(F.when(edge, F.col("room"))).alias("room"),
        )
    )

    few = _few(placed.select(F.col("source").alias("of"), F.col("block").alias("in"), "copies", "room"))
    dealt = dealt.join(few, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")), "left")
    fitting = _few(_fitting(dealt.where(F.col("room").isNotNull() & (F.col("size") > 0)), seed))
    chosen = F.col("fits").isNotNull()
    copies = F.filter("copies", lambda c: ~c["edge"] | chosen)
    listed = F.when((F.col("size") > 0) & F.col("copies").isNotNull(), F.transform(copies, lambda c: c["shard"]))
    mixed = dealt.join(fitting, F.col("doc_id") == F.col("fits"), "left").withColumn(
        "shards", F.coalesce(listed, F.array().cast("array<int>"))
    )
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "shards")


def _fitting(rows: DataFrame, seed: int) -> DataFrame:
    """The documents that fit in the room of their source's cut block, tried in random order.

    A source has one such block at most, so a list never holds more than a block.
    """
    turn = F.xxhash64(F.lit(seed + 2), "doc_id").alias("turn")
    tried = rows.groupBy("source").agg(
        F.sort_array(F.collect_set(F.struct(turn, "doc_id", "size"))).alias("tried"), F.max("room").alias("room")
    )
    begin = F.struct(F.col("room").alias("room"), F.array().cast("array<long>").alias("ids"))
    taken = F.aggregate(
        "tried",
        begin,
        lambda s, d: F.when(
            d["size"] <= s["room"],
            F.struct((s["room"] - d["size"]).alias("room"), F.concat(s["ids"], F.array(d["doc_id"])).alias("ids")),
        ).otherwise(s),
        lambda s: s["ids"],
    )
    return tried.select(F.explode(taken).alias("fits"))


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of `docs` that the mix takes, a row for each copy, shard after shard and shuffled within each."""
    mixed = mix_sources(docs, **options)
    once = mixed.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("taken_id"), F.explode("shards").alias("shard"))
    joined = docs.join(once, docs["doc_id"] == once["taken_id"])
    # a shard's rows may come in several files, so that a large one isn't left to a single task
    part = F.pmod(F.xxhash64(docs["doc_id"]), F.lit(8))
    shuffled = joined.repartition(once["shard"], part).sortWithinPartitions(once["shard"], F.xxhash64(docs["doc_id"], F.lit(SEED)))
    return shuffled.select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes, and its source's size and target."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
