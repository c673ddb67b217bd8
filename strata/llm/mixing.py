"""Mix sources to target weights, with exact quotas for every output shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import checkpointed

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SHARDS = 64
SHARD_BYTES = 256 << 20
BLOCKS_PER_SHARD = 16
SEED = 17
# Columns that a mix adds.
ADDED = ("size", "shard", "pass", "taken", "position")


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def position(seed: int, pass_: Column | str) -> Column:
    """Random key that orders the documents of a shard."""
    return _draw(seed + 2, "doc_id", pass_)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Words each source should give, from one row (source, size) per source.

    Sources in code point order, null last, take the weights in turn and share
    the size of the whole corpus. A target stops at `most` times its source's
    size and the rest is shared by weight again: all targets below their stop
    sit at one level per unit of weight, found by passing the sources in the
    order in which they reach their stops.
    """
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "size", weight.cast("double").alias("weight"), (F.col("size") * most).alias("stop"))
    every = Window.partitionBy()
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "n")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    left = F.sum("size").over(every) - F.coalesce(F.sum("stop").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left)
    fits = F.max(F.when(F.col("level") <= F.col("stop") / F.col("weight"), F.col("level"))).over(every)
    return level.select("source", F.col("size").alias("source_size"),
                        F.least(F.col("stop").cast("double"), F.coalesce(fits, F.lit(0.0)) * F.col("weight")).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws that one shard takes from each source.

    Walks from the root to the shard's leaf. Each node splits the draws left to
    it between its halves by a multivariate hypergeometric draw seeded by the
    node, so all shards see the same tree and together take every draw once.
    """
    low, high, first = 0, shards, np.zeros(len(quotas), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        take = int(quotas.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quotas, take, method="marginals")
        if shard < middle:
            high, quotas = middle, left
        else:
            low, quotas, first = middle, quotas - left, first + left
    return first, quotas


def plan_draws(sized: DataFrame, shards: int, blocks: int, seed: int) -> DataFrame:
    """Which blocks of each source go to which shard, from rows with doc_id, source, size and block.

    A source's blocks are drawn in permuted order, again from the first when all
    are used. The last draw, which completes the target, ends at the document in
    position `cut_at`, of which `cut_share` is taken. The plan has at most
    `blocks` x 3 rows per source.
    """
    spark = sized.sparkSession
    stored = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).where("words > 0")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")))
    same = F.col("b.source").eqNullSafe(F.col("t.source"))
    order = Window.partitionBy("b.source").orderBy(_draw(seed, "b.block"), "b.block")
    drawn = (stored.alias("b").join(targets.alias("t"), same)
             .select("b.source", "b.block", "words", "source_size", "target",
                     (F.row_number().over(order) - 1).alias("place"),
                     F.count("*").over(Window.partitionBy("b.source")).alias("stored"),
                     (F.sum("words").over(order) - F.col("words")).alias("before"))
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
             .withColumn("part", (F.col("target") - F.col("before") - F.col("pass") * F.col("source_size")) / F.col("words"))
             .where("part > 0")
             .select("source", "block", "pass", "part", (F.col("part") * F.col("words")).alias("goal"),
                     (F.col("pass") * F.col("stored") + F.col("place")).alias("draw")))
    in_order = Window.partitionBy("source").orderBy("cut_at")
    cuts = (sized.alias("r").join(drawn.where("part < 1").alias("d"), F.col("r.source").eqNullSafe(F.col("d.source")) & (F.col("r.block") == F.col("d.block")))
            .groupBy("d.source", "goal", position(seed, "d.pass").alias("cut_at")).agg(F.sum("size").alias("size"))
            .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
            .where("before < goal AND goal <= before + size")
            .select("source", "cut_at", ((F.col("goal") - F.col("before")) / F.col("size")).alias("cut_share")))
    quotas = drawn.groupBy("source").agg(F.count("*").alias("n")).orderBy("source").collect()
    names, counts = [r.source for r in quotas], np.array([r.n for r in quotas], np.int64)

    def leaves(batches):
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, taken = split_quotas(counts, shards, shard, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(names), pa.int64()), pa.array(names, pa.string()), pa.array(first), pa.array(taken)],
                    names=["shard", "source", "first", "taken"])

    dealt = (spark.range(shards).mapInArrow(leaves, "shard long, source string, first long, taken long")
             .where("taken > 0")
             .select("shard", "source", F.explode(F.expr("sequence(first, first + taken - 1)")).alias("draw")))
    return (drawn.alias("d").join(dealt.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                  & (F.col("d.draw") == F.col("s.draw")))
            .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("part") < 1), "left")
            .select("d.source", "block", "pass", "shard", "cut_at", "cut_share"))


def shard_count(docs: DataFrame, octets: Column | None = None) -> int:
    """Shards of about SHARD_BYTES of text each, SHARDS at least."""
    size = docs.agg(F.sum(F.octet_length("text") if octets is None else octets)).first()[0] or 0
    return max(SHARDS, -(-size // SHARD_BYTES))


def mix_sources(docs: DataFrame, shards: int | None = None, seed: int = SEED, words: Column | None = None) -> DataFrame:
    """Every row of `docs` with size, and one row for each time the mix takes it.

    Adds size, shard, pass, taken (words this draw takes) and position, a random
    key that orders a shard; input columns of these names are replaced. Documents
    are taken whole until their source's target is met, and only the one that
    reaches it is cut to its leading words. A row the mix never draws appears once
    with a null shard. Null sources form a source of their own; null and empty
    texts have size 0 and are never taken; equal rows are dealt apart only by
    pass; reruns agree. The number of shards follows the size of the corpus unless
    given, and each source has BLOCKS_PER_SHARD blocks for every shard. Sizes are
    the words of `text`, or what the expression `words` says.
    """
    docs = docs.drop(*ADDED)
    shards = shards or shard_count(docs)
    blocks = shards * BLOCKS_PER_SHARD
    block = F.pmod(_draw(seed + 1, "doc_id"), F.lit(blocks))
    size = (word_count("text") if words is None else words).alias("size")
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", size, block.alias("block"))
    # The plan looks at the sizes several times, at the texts once.
    draws = plan_draws(checkpointed(sized.drop("doc")), shards, blocks, seed)
    at = position(seed, "w.pass")
    taken = (F.when(F.col("shard").isNull(), F.lit(None)).when(F.col("cut_at").isNull() | (at < F.col("cut_at")), F.col("size"))
             .when(at == F.col("cut_at"), F.round(F.col("cut_share") * F.col("size"))).otherwise(0).cast("long"))
    joined = sized.alias("x").join(draws.alias("w"), F.col("x.source").eqNullSafe(F.col("w.source"))
                                   & (F.col("x.block") == F.col("w.block")) & (F.col("size") > 0), "left")
    return joined.select("doc.*", "size", "shard", "pass", taken.alias("taken"), at.alias("position"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: rows of `docs`, dealt to shards and shuffled within each."""
    drawn = mix_sources(docs).where("taken > 0")
    spaced = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    lead = F.array_join(F.slice(spaced, F.lit(1), F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), lead).otherwise(F.col("text"))
    return (drawn.withColumn("text", text).repartition("shard").sortWithinPartitions("shard", "position")
            .select(*[c for c in docs.columns if c not in ADDED], "shard", "pass"))


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = checkpointed(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", word_count("text").alias("words"), F.octet_length("text").alias("octets")))
    drawn = mix_sources(docs, shard_count(docs, F.col("octets")), words=F.col("words"))
    targets = source_targets(docs.groupBy("source").agg(F.sum("words").alias("size")))
    return (drawn.groupBy("doc_id", "source").agg(F.first("size").alias("size"), F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"))
            .alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", "taken"))
