"""Mixes sources to target weights in blocks of equal length.

Sainte-Lague's method hands out blocks one by one, each to the source with the
highest quotient weight / (2 * blocks held + 1), so quotas are whole numbers that
follow the targets as closely as whole numbers can.  A source's quota is handed
on to its shards in the same way, and each shard fills its quota by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, store

BLOCK_WORDS = 128

# Words of one source that are put in order together.
SHARD_WORDS = 1_000_000


def water_fill(sizes: list[int], weights: list[float], most_repeats: int) -> list[float]:
    """Share out the sum of all sizes by weight.

    No source gets more than ``most_repeats`` times its size; what is above is
    shared again among the others by their weights.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, free = np.zeros(len(size)), np.ones(len(size), bool)
    while free.any():
        target[free] = (size.sum() - target[~free].sum()) * weight[free] / weight[free].sum()
        above = free & (target > most_repeats * size)
        if not above.any():
            break
        target[above] = most_repeats * size[above]
        free &= ~above
    return target.tolist()


def apportion(weights: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Hand out ``blocks`` by highest quotients, no more than ``most`` to each; ties go to the first.

    A source holds round(weight * level) blocks when all quotients above
    1 / (2 * level) are served.  Bisection finds the last level that does not
    hand out too many; the few blocks left over go one by one.
    """
    weights, most = np.asarray(weights, float), np.where(np.asarray(weights) > 0, most, 0)
    blocks = min(blocks, int(most.sum()))
    if blocks <= 0:
        return np.zeros(len(weights), np.int64)

    def held(level: float) -> np.ndarray:
        return np.minimum(np.floor(weights * level + 0.5), most).astype(np.int64)

    low, high = 0.0, (most.max() + 1) / weights[weights > 0].min()
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if held(level).sum() <= blocks else (low, level)
    quota = held(low)
    while (left := blocks - int(quota.sum())) > 0:
        quotient = np.where(quota < most, weights / (2 * quota + 1), -1.0)
        quota[np.argsort(-quotient, kind="stable")[: min(left, int((quotient > 0).sum()))]] += 1
    return quota


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    The mix is as long as all documents together.  Sources, in the order of
    their names and null last, get the given weights, repeating.  Returns ``id,
    size, source_size, target, taken`` for every row: words in the text (null
    or blank: 0), words and target words of its source, and words taken with
    repeats counted.  Within a shard, documents stand in an order drawn from the
    seed and are taken round after round until the quota is full, so only the
    last one can be taken in part.  The result depends on the rows and the seed
    alone.  The number of sources has to fit the driver: one row for each.
    """
    spark = docs.sparkSession

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.split()) if t else 0 for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    sizes = store(
        docs.select(F.col(id).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")), "sizes"
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    size = [r["size"] for r in totals]
    target = water_fill(size, [weights[i % len(weights)] for i in range(len(size))], most_repeats)
    most = np.array(size) * most_repeats // BLOCK_WORDS + 1
    blocks = apportion(np.array(target), round(sum(size) / BLOCK_WORDS), most)
    plan = spark.createDataFrame(
        [(r.source, s, t, int(b), s // SHARD_WORDS + 1) for r, s, t, b in zip(totals, size, target, blocks)],
        "of string, source_size long, target double, blocks long, shards long",
    )
    order = F.xxhash64(F.lit(seed), F.col("id"))
    dealt = sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod(order, "shards"))
    shards = dealt.groupBy("of", "blocks", "shard").agg(F.sum("size").alias("size"))

    def share(shards: pd.DataFrame) -> pd.DataFrame:
        words = shards["size"].to_numpy()
        order = shards["shard"].argsort().to_numpy()
        quota = np.zeros(len(words), np.int64)
        most = words[order] * most_repeats // BLOCK_WORDS + 1
        quota[order] = apportion(words[order], int(shards["blocks"].iloc[0]), most)
        return pd.DataFrame({
            "in_source": shards["of"], "in_shard": shards["shard"], "shard_size": words,
            "quota": np.minimum(quota * BLOCK_WORDS, words * most_repeats),
        })

    quotas = shards.groupBy("of").applyInPandas(share, "in_source string, in_shard long, shard_size long, quota long")
    before = Window.partitionBy("of", "shard").orderBy(order, "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    shard_size = F.greatest("shard_size", F.lit(1))
    rest = F.col("quota") % shard_size
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    taken = F.when(F.col("size") > 0, F.floor(F.col("quota") / shard_size) * F.col("size") + part)
    return placed.join(
        store(quotas, "quotas"), F.col("of").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard"))
    ).select(F.col("id").alias(id), "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


MIX_WEIGHTS = (5, 2, 1)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents' sources, weighted 5, 2, 1 and so on, takes of each document."""
    return mix_sources(read_table(spark, folder, "documents"), MIX_WEIGHTS)
