"""Mixes text sources to target weights and deals the mix out among shards.

Each source is cut into blocks of documents in an order fixed by a hash. A source whose
target exceeds its size is taken whole as often as it fits, then in part. The blocks to take
are dealt to shards by a splitting tree: every node halves its shards and draws how many
blocks of each source go left from the multivariate hypergeometric distribution, so every
shard gets the exact quotas of a random deal. Each shard then takes its own run of each
source's permuted blocks and shuffles its documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue.llm.common import WORD, cut, free_name, table, text_or_empty

#: Blocks over all sources at most (one per source at least), and documents in a block at least.
MAX_BLOCKS, BLOCK_DOCS = 65_536, 32
#: Words that a shard aims at, and shards at most. Where shards must be larger, each is laid out in
#: pieces of about that size, so no task grows with the corpus.
SHARD_WORDS, MAX_SHARDS = 4_000_000, 4_096
#: Sources whose blocks are small enough in number to broadcast.
MAX_BROADCAST_SOURCES = 65_536
FIRST_KEY, LAST_KEY = -(1 << 63), (1 << 63) - 1


def _source_tag(source: Column) -> Column:
    """A join key for a source; null gets one of its own."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source.cast("string")))


def _uniform(*seed: Column) -> Column:
    """A repeatable number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: Sequence[float] | Mapping[str | None, float],
                   share: float, max_repeats: float) -> DataFrame:
    """Adds `target` to rows of (source, source_size).

    `share` of all sizes is dealt by weight. A target stops at `max_repeats` times its source's
    size and the excess is dealt again among the others. A list of weights is repeated over the
    sources in code-point order, null last; a mapping names them, others weigh nothing.
    """
    everything = Window.partitionBy()
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(w))).otherwise(weight)
    else:
        place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
        weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats)).withColumn(
        "fills_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(float("inf")))
    by_level = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    # If all sources that fill up earlier are full, what does a unit of weight get here?
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - full) / F.when(left > 0, left)
    levels = ranked.withColumn("level", level)
    unit = F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                    F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at"))).over(everything)
    return levels.withColumn("unit", unit).select(
        "source", "source_size",
        F.when(F.col("weight") <= 0, 0.0).otherwise(F.least("most", F.coalesce("unit", F.lit(float("inf"))) * F.col("weight"))).alias("target"))


def hypergeometric(population: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many of `marked` items are among `draws` of a `population`, by inverting the distribution.

    The sum runs over ten standard deviations on both sides of the mean, beyond which no double
    between 0 and 1 can point.
    """
    p, m, n = (c.cast("double") for c in (population, marked, draws))
    mean = n * m / p
    reach = 10 * F.sqrt(mean * (p - m) / p * (p - n) / F.greatest(p - 1, F.lit(1.0))) + 10
    low = F.greatest(F.lit(0.0), n - (p - m), F.floor(mean - reach).cast("double"))
    high = F.least(m, n, F.ceil(mean + reach).cast("double"))
    steps = F.sequence(low.cast("long"), high.cast("long"))

    def following(weight: Column, k: Column) -> Column:
        return weight * (m - k) * (n - k) / ((k + 1) * (p - m - n + k + 1))

    total = F.aggregate(steps, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), lambda a, k: F.struct(
        following(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum")), lambda a: a["sum"])
    start = F.struct(F.lit(1.0).alias("w"), (uniform * total).alias("left"), low.cast("long").alias("k"))
    drawn = F.aggregate(steps, start, lambda a, k: F.struct(
        following(a["w"], k).alias("w"), (a["left"] - a["w"]).alias("left"),
        F.when(a["left"] > a["w"], k + 1).otherwise(a["k"]).alias("k")), lambda a: a["k"])
    return F.when((population <= 0) | (marked <= 0) | (draws <= 0), F.lit(0).cast("long")).otherwise(
        F.least(drawn, high.cast("long")))


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Splits one row's array `quotas` (blocks per source) among shards: rows of (first, quotas)."""
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        half = F.floor(F.col("shards") / 2).cast("int")
        nodes = nodes.withColumn("half", half).withColumn("total", total).withColumn(
            "draws", F.floor(F.col("total") * F.col("half") / F.col("shards")))

        def deal(a: Column, i: Column) -> Column:
            q = F.get("quotas", i)
            k = hypergeometric(a["population"], q, a["draws"], _uniform(F.lit(seed), F.col("first"), F.col("shards"), i))
            return F.struct((a["population"] - q).alias("population"), (a["draws"] - k).alias("draws"),
                            F.concat(a["left"], F.array(k)).alias("left"))

        start = F.struct(F.col("total").alias("population"), F.col("draws").cast("long").alias("draws"),
                         F.array().cast("array<bigint>").alias("left"))
        left = F.aggregate(F.sequence(F.lit(0), F.size("quotas") - 1), start, deal, lambda a: a["left"])
        nodes = nodes.withColumn("left", F.when(F.col("half") > 0, left))
        right = F.zip_with("quotas", "left", lambda q, k: q - k)
        halves = F.array(F.struct("first", F.col("half").alias("shards"), F.col("left").alias("quotas")),
                         F.struct((F.col("first") + F.col("half")).alias("first"),
                                  (F.col("shards") - F.col("half")).alias("shards"), right.alias("quotas")))
        same = F.array(F.struct("first", "shards", "quotas"))
        nodes = nodes.select(F.explode(F.when(F.col("half") > 0, halves).otherwise(same)).alias("n")).select("n.*")
    return nodes.select("first", "quotas")


def _block_plan(rows: DataFrame, weights: Sequence[float] | Mapping[str | None, float], share: float,
                max_repeats: float) -> DataFrame:
    """Each block with its place in its source, and how much of that source the mix takes.

    A source is taken whole `passes` times; `rest` are the words that a last pass still takes, from
    the first block on. `before` and `upto` are the source's words before a block and with it.
    """
    blocks = cut(rows.groupBy("tag", "source", "block").agg(F.sum("size").alias("words")))
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = (source_targets(sizes, weights, share, max_repeats)
               .withColumn("tag", _source_tag(F.col("source"))).drop("source")
               .withColumn("passes", whole.cast("int"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))))
    order = Window.partitionBy("tag").orderBy("block")
    return cut(blocks.drop("source").join(targets, "tag")
               .withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words")))


def _last_documents(rows: DataFrame, plan: DataFrame, few_sources: bool) -> tuple[DataFrame, DataFrame]:
    """How the last pass ends inside a block: the key range it takes there, and one document to fill up.

    It takes the block's first documents that fit. What is still missing then is made up by the one
    other document of the source that comes closest to it.
    """
    last = plan.filter((F.col("before") < F.col("rest")) & (F.col("upto") > F.col("rest"))).select("tag", "block", "before", "rest")
    inside = rows.join(last, ["tag", "block"]).withColumn(
        "upto", F.col("before") + F.sum("size").over(Window.partitionBy("tag").orderBy("key")))
    fitting = inside.filter(F.col("upto") <= F.col("rest")).groupBy("tag", "block").agg(
        F.max("key").alias("to_key"), F.max("upto").alias("upto"))
    ends = cut(last.join(fitting, ["tag", "block"], "left").select(
        "tag", F.col("block").alias("last_block"), "to_key", (F.col("rest") - F.coalesce("upto", "before")).alias("gap")))
    unused = rows.join(F.broadcast(ends) if few_sources else ends, "tag").filter(  # one row for each source
        (F.col("block") > F.col("last_block"))
        | ((F.col("block") == F.col("last_block")) & (F.col("key") > F.coalesce("to_key", F.lit(FIRST_KEY)))))
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = unused.filter(miss < F.col("gap")).groupBy("tag").agg(F.min(F.struct(miss.alias("miss"), "key", "block")).alias("f"))
    return ends.filter("to_key IS NOT NULL"), filler


def _takes(plan: DataFrame, ends: DataFrame, filler: DataFrame, seed: int) -> DataFrame:
    """One row for each use of a block (tag, block, pass, keys), numbered by `nth` in a random order per source."""
    def use(number: Column, from_key: Column, to_key: Column) -> list[Column]:
        return [number.alias("pass"), F.struct(from_key.alias("from_key"), to_key.alias("to_key")).alias("keys")]

    first, last = F.lit(FIRST_KEY), F.lit(LAST_KEY)
    whole = plan.filter("passes > 0").select("tag", "block", *use(F.explode(F.sequence(F.lit(1), F.col("passes"))), first, last))
    part = plan.filter(F.col("upto") <= F.col("rest")).select("tag", "block", *use(F.lit(0), first, last))
    end = ends.select("tag", F.col("last_block").alias("block"), *use(F.lit(0), first, F.col("to_key")))
    extra = filler.select("tag", F.col("f.block").alias("block"), *use(F.lit(-1), F.col("f.key"), F.col("f.key")))
    order = Window.partitionBy("tag").orderBy(F.xxhash64(F.lit(seed), "tag", "block", "pass"), "block", "pass")
    return cut(whole.unionByName(part).unionByName(end).unionByName(extra).withColumn("nth", F.row_number().over(order)))


def _deal(takes: DataFrame, shards: int, seed: int) -> DataFrame:
    """`takes` with the shard that each one goes to: every shard gets a run of each source's permuted blocks."""
    counts = takes.groupBy("tag").agg(F.count("*").alias("n"))
    listed = counts.agg(F.array_sort(F.collect_list(F.struct("tag", "n"))).alias("l")).filter(F.size("l") > 0)
    quotas = shard_quotas(listed.select(F.col("l.n").alias("quotas")), shards, seed)
    deal = quotas.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("i", "n")).join(
        listed.select(F.posexplode("l.tag").alias("i", "tag")), "i").filter("n > 0")
    runs = deal.withColumn("upto", F.sum("n").over(Window.partitionBy("tag").orderBy("shard")))
    return takes.join(runs.select("tag", "shard", F.explode(F.expr("sequence(upto - n + 1, upto)")).alias("nth")), ["tag", "nth"])


def draw(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float], share: float = 1.0,
         max_repeats: float = 2.0, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", out_col: str = "mix") -> DataFrame:
    """`docs` with `out_col`: a struct of size, source_size, target and the `draws` of each row.

    Sizes count words. Each draw is one use of the document, with its shard, a place in it and the
    piece of the shard that this place lies in. Texts of any length count whole; a column called
    `out_col` is replaced.
    A null source is a source; null and empty texts have size 0 and may be drawn, which adds
    nothing. Rows that repeat an id are drawn together. An empty table gives an empty result.
    The same rows and seed give the same draws.
    """
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    row_key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = cut(docs.select(F.col(source_col).cast("string").alias("source"), row_key.alias("key"), size.alias("size"))
               .withColumn("tag", _source_tag(F.col("source"))))
    count, sources = rows.groupBy("tag").agg(F.count("*").alias("n")).agg(F.sum("n"), F.count("*")).first()
    few_sources = sources <= MAX_BROADCAST_SOURCES
    slots = max(1, min(MAX_BLOCKS, (count or 0) // BLOCK_DOCS) // max(1, sources))
    rows = rows.withColumn("block", F.pmod(F.col("key"), F.lit(slots)))

    plan = _block_plan(rows, weights, share, max_repeats)
    takes = _takes(plan, *_last_documents(rows, plan, few_sources), seed)
    words = plan.groupBy("tag").agg(F.first("target").alias("t")).agg(F.sum("t")).first()[0] or 0
    shards = max(1, min(MAX_SHARDS, math.ceil(words / SHARD_WORDS)))
    pieces = max(1, math.ceil(words / shards / SHARD_WORDS))
    dealt = _deal(takes, shards, seed)

    uses = dealt.groupBy("tag", "block").agg(F.collect_list(F.struct("shard", "pass", "keys")).alias("takes"))
    tag, block, key, mixed = (free_name(docs, n) for n in ("mix_tag", "mix_block", "mix_key", "mix_plan"))
    placed = cut(plan.join(uses, ["tag", "block"], "left").select(
        F.col("tag").alias(tag), F.col("block").alias(block),
        F.struct("source_size", "target", F.coalesce("takes", F.array()).alias("takes")).alias(mixed)))
    if few_sources:  # then there are at most MAX_BLOCKS rows
        placed = F.broadcast(placed)
    keyed = docs.withColumn(key, row_key).withColumn(tag, _source_tag(F.col(source_col))).withColumn(
        block, F.pmod(F.col(key), F.lit(slots)))
    mine = F.filter(F.col(mixed)["takes"], lambda t: F.col(key).between(t["keys"]["from_key"], t["keys"]["to_key"]))

    def placed_draw(take: Column) -> Column:
        place = F.xxhash64(F.col(key), take["shard"], take["pass"])
        piece = F.floor((place / float(1 << 64) + 0.5) * pieces).cast("int")  # a run of the shard's places
        return F.struct(take["shard"].alias("shard"), piece.alias("piece"), place.alias("place"))

    draws = F.transform(mine, placed_draw)
    return keyed.join(placed, [tag, block]).withColumn(out_col, F.struct(
        size.alias("size"), F.col(mixed)["source_size"].alias("source_size"), F.col(mixed)["target"].alias("target"),
        draws.alias("draws"))).drop(tag, block, key, mixed)


def mix(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float], **options) -> DataFrame:
    """The mixed corpus: one row of `docs` for each draw, with mix_shard and mix_place.

    The rows of a shard lie together, in the order of mix_place, which is a random one; those of a
    large shard lie in several partitions, each a run of places. Options and odd cases are those of `draw`.
    """
    out, shard, piece, place = (free_name(docs, n) for n in ("mix", "mix_shard", "mix_piece", "mix_place"))
    drawn = draw(docs, weights, out_col=out, **options).select(*docs.columns, F.explode(F.col(out)["draws"]).alias(out))
    dealt = drawn.withColumns({c: F.col(out)[n] for c, n in ((shard, "shard"), (piece, "piece"), (place, "place"))})
    return dealt.drop(out).repartition(shard, piece).sortWithinPartitions(shard, place).drop(piece)


#: Weights of the sources in code-point order, repeating, and the mix's size against all words.
SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS = (5, 2, 1), 1.5, 2.0


def source_mix(spark, base: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    drawn = draw(table(spark, base, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    return drawn.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.size("mix.draws")).alias("taken"), F.col("mix.draws.shard").alias("shards"))
