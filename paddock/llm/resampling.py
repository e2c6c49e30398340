"""Draws the documents that are most like a target set, by importance resampling.

Each text is seen as a bag of words and short word sequences, hashed into
buckets.  A bucket's gain is how much more often the target has it than the
corpus, as a logarithm.  A document's weight is the mean gain of what it holds.
Adding random noise of the right shape to the weights and taking the highest
sums draws documents without replacement, each in proportion to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import number_rows, read_table, store

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def hash_features(text: bytes, patterns: list[regex.Pattern]) -> list[list[int]]:
    """Hashes of a text's words, of its word pairs, and so on: one list for each pattern.

    With single spaces between all words, a sequence is a stretch of the text
    itself, so a search for overlapping matches yields it as it is hashed.
    """
    spaced = b" ".join(text.translate(WORD_BYTES).split())
    return [[crc32(match[0]) for match in pattern.finditer(spaced, overlapped=True)] for pattern in patterns]


def add_features(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """Add ``__buckets``, the packed bucket numbers of a text, and ``__words``, its number of words."""
    sources = [rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * more + rb"(?![^ ])" for more in range(longest)]
    kind = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<buckets:binary,words:long>")
    def read(texts: pa.Array) -> pa.Array:
        patterns = [regex.compile(source) for source in sources]
        found, words = [], []
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            hashes = hash_features(text, patterns)
            found.append((np.array(sum(hashes, []), np.uint32) % np.uint32(buckets)).astype(kind).tobytes())
            words.append(len(hashes[0]))
        return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(words, pa.int64())], ["buckets", "words"])

    # Marked so that Spark keeps the result as one column instead of reading the text once for each field.
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(*kept, read.asNondeterministic()(F.col(text)).alias("__read")).select(
        *kept, F.col("__read.buckets").alias("__buckets"), F.col("__read.words").alias("__words")
    )


def count_buckets(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    summed = features.select("__buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    # One row for each bucket.
    for row in summed.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths, rounded down, of the logarithm by which the target's share of a bucket exceeds the corpus'."""
    n, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * n / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    id: str = "doc_id",
    text: str = "text",
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of all documents of ``least_words`` or more, so that they resemble the ``target`` texts.

    Returns ``id, n_features, weight, score, rank`` for every row: the word
    sequences of up to ``longest`` words, their mean gain, the weight with the
    noise of the document's id, and the place among the drawn, null for the
    others.  Null and blank texts have no features and weigh 0.  A row without an
    id has no noise, hence no score, and is not drawn.  The result depends on the
    rows and the seed alone; of equal scores the smaller id comes first.
    """
    features = store(
        add_features(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", longest, buckets).drop("text"), "features"
    )
    wanted = add_features(target.select(F.col(text).alias("text")), "text", longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(features, buckets), count_buckets(wanted, buckets)))
    kind = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<n:long,weight:long>")
    def weigh(packed: pa.Array) -> pa.Array:
        found = [np.frombuffer(p, kind) for p in packed.to_pylist()]
        weights = [int(gains.value[f].sum()) // max(len(f), 1) for f in found]
        return pa.StructArray.from_arrays([pa.array(list(map(len, found)), pa.int64()), pa.array(weights, pa.int64())], ["n", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2**32)))
    weighed = features.select("id", "__words", weigh.asNondeterministic()("__buckets").alias("of"))
    scored = weighed.select(
        "id",
        F.col("of.n").alias("n_features"),
        F.col("of.weight").alias("weight"),
        (F.col("of.weight") + noise).alias("score"),
        ((F.col("__words") >= least_words) & F.col("id").isNotNull()).alias("eligible"),
    )
    numbered = number_rows(scored, F.desc("eligible"), F.desc("score"), F.col("id"), name="number")
    drawn = numbered.agg(F.floor(F.count_if("eligible") * percent / 100)).first()[0]
    return numbered.select(
        F.col("id").alias(id), "n_features", "weight", "score", F.when(F.col("number") <= drawn, F.col("number")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=25)
