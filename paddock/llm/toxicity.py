"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Positive-unlabelled learning never trusts an unlabelled text to be clean.  The
unlabelled texts hold toxic ones at a known rate (the class prior), so the risk
on clean texts is the risk on unlabelled texts minus the toxic share of it.
That difference cannot be negative in truth; where a fitted classifier makes it
negative, it is overfitting, and the step goes the other way.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

# Texts that a classifier is fitted on at most; the driver holds their features (about 100 MB).
FITTED_TOXIC = 4_000
FITTED_UNLABELLED = 8_000

# A word counts as itself and by its beginnings, so that inflected forms share weights.
PREFIX_LENGTHS = (4, 5, 6)
EDGES = ".,;:!?\"'()[]*#$%&|<>-_"

# A feature takes part if this many standard errors separate its rates in toxic and other texts.
LEAST_SIGNAL = 4.0

TOXIC_SCORE = 0.7
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word."""
    word = word.strip(EDGES)
    parts = {f"={word}", *(word[:n] for n in PREFIX_LENGTHS if len(word) >= n)} if word else ()
    return tuple(zlib.crc32(part.encode()) for part in parts)


@dataclass
class ToxicityModel:
    """A linear classifier over word features; ``weights`` has only features that matter."""

    weights: dict[int, float]
    bias: float

    def __post_init__(self) -> None:
        self._known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str) -> float:
        """Probability, from 0 to 1, that a text is toxic."""
        words = set(text.lower().split())
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        for word in words.difference(self._known):
            self._known[word] = tuple(f for f in word_features(word) if f in self.weights)
        features = set().union(*map(self._known.__getitem__, words))
        margin = self.bias + sum(self.weights[f] for f in sorted(features))
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400) -> ToxicityModel:
    """Fit a classifier by the non-negative risk for a class prior.

    Each text is an array of distinct features.  Without toxic or without
    unlabelled texts there is nothing to learn, and every text scores the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel({}, start)
    p, u = len(toxic), len(unlabelled)
    row = np.repeat(np.arange(p + u, dtype=np.int32), [len(x) for x in [*toxic, *unlabelled]])
    every = np.concatenate([*toxic, *unlabelled])
    features = np.unique(every)
    column = np.searchsorted(features, every).astype(np.int32)
    in_toxic = np.bincount(column[row < p], minlength=len(features)) / p
    in_rest = np.bincount(column[row >= p], minlength=len(features)) / u
    both = (in_toxic * p + in_rest * u) / (p + u)
    signal = (in_toxic - in_rest) / np.sqrt(both * (1 - both) * (1 / p + 1 / u) + 1e-12)
    kept = np.flatnonzero(np.abs(signal) >= LEAST_SIGNAL)
    place = np.full(len(features), -1, np.int32)
    place[kept] = np.arange(len(kept), dtype=np.int32)
    used = place[column] >= 0
    row, column = row[used], place[column[used]]

    weights, bias = np.zeros(len(kept)), start
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, weights[column], minlength=p + u)
        toxic_side = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        loss_as_clean = np.logaddexp(0, margin)
        clean_risk = loss_as_clean[p:].mean() - prior * loss_as_clean[:p].mean()
        as_clean = np.concatenate([np.full(p, -prior / p), np.full(u, 1 / u)]) * toxic_side
        as_toxic = np.concatenate([np.full(p, -prior / p), np.zeros(u)]) * (1 - toxic_side)
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(column, slope[row], minlength=len(kept)) + 1e-4 * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - float(change[-1])
    return ToxicityModel(dict(zip(features[kept].tolist(), weights.tolist())), bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from the documents that ``labels`` (id, toxic) marks and from unlabelled text.

    Takes a fixed draw of at most FITTED_TOXIC toxic texts and FITTED_UNLABELLED
    texts of any kind; the class prior is the toxic share of all labels.
    """

    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        found = (set().union(*map(word_features, set((t or "").lower().split()))) for t in texts.to_pylist())
        return pa.array([sorted(f) for f in found], pa.list_(pa.int64()))

    def draw(rows: DataFrame, most: int) -> list[np.ndarray]:
        drawn = rows.orderBy(F.xxhash64(F.lit("fit"), id), id).select(id).limit(most)
        texts = docs.join(F.broadcast(drawn.distinct()), id).select(features(F.col(text)).alias("f"))
        return [
            part for lists in texts.toArrow().column("f").chunks
            for part in np.split(lists.flatten().to_numpy().astype(np.uint32), np.cumsum(np.diff(lists.offsets.to_numpy()))[:-1])
            if len(lists)
        ]

    toxic = labels.where("toxic = 1").select(id).distinct()
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    return fit(draw(toxic, FITTED_TOXIC), draw(docs, FITTED_UNLABELLED), share or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the column ``score``, from 0 to 1, for every whole text (null counts as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t or "") for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(score, scores(F.col(text)))


def is_held_out(id: str = "doc_id") -> Column:
    """A third of all documents, told by their ids, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def train_on_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """A classifier from the documents and labels of a data folder, without the held-out third."""
    seen = ~is_held_out()
    docs = read_table(spark, folder, "documents").select("doc_id", "text").where(seen)
    return train_toxicity(docs, read_table(spark, folder, "labels").where(seen))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, the held-out third included."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_on_folder(spark, folder)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
