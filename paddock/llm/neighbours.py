"""Exact nearest vectors by integer inner product, term at a time.

Every component of a vector is a term, and a term's postings are the vectors in
which it is not zero.  A query adds its weighted postings, term after term, to
one dense array of scores, and the best of the array are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table
from paddock.session import fresh_dir

# Queries that are sent to all tasks together: about 1 MB for vectors of 100 components.
QUERIES_AT_ONCE = 1_024

SCALE = 1_024


def to_integers(embedding: str) -> Column:
    """Scaled and rounded-down components; null for a vector that is null or has one that is no finite number."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def postings(lists: pa.ListArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each term the rows that have it and their values."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    there = values != 0
    row, term, values = row[there], term[there], values[there]
    order = np.argsort(term, kind="stable")
    cuts = np.searchsorted(term[order], np.arange(1, lengths.max(initial=0)))
    return np.split(row[order], cuts), np.split(values[order], cuts)


def select_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids; of equal scores the smaller ids."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for every query, itself excluded.

    Returns ``query_id, rank, vec_id, score``; ranks start at 1 and equal scores
    go by smaller id.  Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id; a missing component at
    the end of a shorter vector counts as zero.  Queries go to the tasks in blocks
    of bounded size, and each task hands on only k rows for a query.
    """
    spark = vectors.sparkSession
    out = fresh_dir(spark, "nearest")
    integers = [F.col(id).alias("id"), to_integers(embedding).alias("vector")]
    there = vectors.select(*integers).where("id is not null and vector is not null")
    asked = queries.select(*integers).where("id is not null and vector is not null").dropDuplicates(["id"])
    blocks = asked.count() // QUERIES_AT_ONCE + 1

    def search(block: list[tuple[int, list[int]]]):
        highest = max((abs(x) for _, vector in block for x in vector), default=0)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in block]
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch.column("id").to_numpy()
                rows, values = postings(batch.column("vector"))
                top = max((int(np.abs(v.astype(float)).max(initial=0)) for v in values), default=0)
                # Whole numbers of any size where a sum could leave 64 bits.
                exact = object if highest * top * max(len(rows), 1) >= 2**62 else np.int64
                for q, (query, vector) in enumerate(block):
                    scores = np.zeros(len(ids), exact)
                    for weight, row, value in zip(vector, rows, values):
                        if weight and len(row) == len(ids):
                            scores += value.astype(exact, copy=False) * weight
                        elif weight:
                            scores[row] += value.astype(exact, copy=False) * weight
                    if exact is object:
                        scores = np.clip(scores, -(2**63) + 1, 2**63 - 1).astype(np.int64)
                    other = ids != query
                    found = select_best(scores[other], ids[other], k)
                    best[q] = select_best(*map(np.concatenate, zip(best[q], found)), k)
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(np.array([q for q, _ in block], np.int64), [len(s) for s, _ in best]),
                "vec_id": np.concatenate([np.empty(0, np.int64), *(i for _, i in best)]),
                "score": np.concatenate([np.empty(0, np.int64), *(s for s, _ in best)]),
            })

        return task

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for number in range(blocks):
        block = [
            (r.id, r.vector) for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").collect()
        ]
        found = there.mapInArrow(search(block), "query_id long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
    return spark.read.parquet(out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
