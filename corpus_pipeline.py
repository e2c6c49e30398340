"""Turns a table of documents into token ids for training, stage by stage.

Each stage takes the documents that the one before it kept, as a table, and
applies one operator to all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, mixing, personal_data, simhash, toxicity
from paddock.llm.tables import read_table, store

SHINGLE_WORDS = 3
MOST_BITS = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; the classifier learns from the folder's labels."""
    seen = ~toxicity.is_held_out()
    labels = read_table(spark, folder, "labels").where(seen)
    model = toxicity.train_toxicity(docs.where(seen), labels)
    return toxicity.score_toxicity(docs, model, score="__score").where(F.col("__score") < toxicity.TOXIC_SCORE).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together.
    """
    groups = simhash.near_duplicates(docs, words_per_shingle=SHINGLE_WORDS, bits=MOST_BITS)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out whole documents so that the sources reach their target weights.

    A document at the edge of the mix is written whole if at least half of it is taken.
    """
    taken = mixing.mix_sources(docs, mixing.MIX_WEIGHTS)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    copies = taken.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(times).alias("copies"))
    chosen = docs.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoder = bpe.BytePairEncoder(bpe.read_ranks(bpe.default_ranks_path()))
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), encoder)
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
