"""Removes passages that occur earlier in the corpus, by factoring each text against the rest.

Relative Lempel-Ziv parsing writes a text as factors: runs copied from a
reference, and words that are new.  Here the reference is all earlier text, cut
into blocks by the hash of every window of words, so that a block answers which
document has a window first.  A text's factors are then its longest runs of
windows that have an earlier source.  Every window that straddles two sources is
looked up like any other, which settles the factor boundaries exactly.

Two equal windows share the smallest hash among the short phrases inside them.
Only windows whose smallest phrase occurs twice can repeat, so a first pass over
these phrases, an eighth of all positions, spares the rest of the text the
lookup.  Which phrases occur twice is kept in a bit table; a false hit there
costs a lookup and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.tables import read_table, store

PHRASE_WORDS = 8

# Size of the bit table: 16 bits for each repeated phrase, from 128 KB to 256 MB.
LEAST_TABLE_BITS = 20
MOST_TABLE_BITS = 31

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given the hashes of the words."""
    count = max(len(words) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(length):
        hashes = hashes * MULTIPLIER + words[step : step + count]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIXER
    return hashes ^ (hashes >> np.uint64(29))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.array([xxh64_intdigest(word) for word in words], np.uint64)


def lowest_phrases(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its smallest phrase hash; and the hash at every place that is smallest somewhere."""
    phrases = window_hashes(words, min(PHRASE_WORDS, length))
    inside = length - min(PHRASE_WORDS, length) + 1
    count = max(len(phrases) - inside + 1, 0)
    if not count:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    lowest = phrases[:count].copy()
    for step in range(1, inside):
        np.minimum(lowest, phrases[step : step + count], out=lowest)
    highest = np.zeros(len(phrases), np.uint64)
    for step in range(inside):
        np.maximum(highest[step : step + count], lowest, out=highest[step : step + count])
    return lowest, phrases[highest == phrases]


class PhraseTable:
    """A bit for every phrase hash that occurs more than once, addressed by the hash's first bits."""

    def __init__(self, bits: int, places: np.ndarray, masks: np.ndarray):
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(2**bits // 64, np.uint64)
        self.table[places] = masks

    def has(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> self.shift
        return (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def repeated_phrases(docs: DataFrame, text: str, length: int) -> PhraseTable:
    """Count the smallest phrases of all windows in all texts and note those that occur twice."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for t in batch.column(0).cast(pa.binary()).to_pylist():
                found.append(lowest_phrases(hash_words((t or b"").split()), length)[1])
            phrase, count = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"phrase": phrase.view(np.int64), "n": count.astype(np.int64)})

    counted = docs.select(text).mapInArrow(phrases, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    twice = store(counted.where("n > 1").select("phrase"), "repeated-phrases")
    bits = int(np.clip(np.ceil(np.log2(16 * twice.count() + 1)), LEAST_TABLE_BITS, MOST_TABLE_BITS))
    place = F.shiftrightunsigned("phrase", 64 - bits)
    masks = (
        twice.select(F.shiftright(place, 6).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
        .groupBy("place")
        .agg(F.bit_or("bit").alias("mask"))
        .toArrow()
    )
    return PhraseTable(bits, masks.column("place").to_numpy(), masks.column("mask").to_numpy().view(np.uint64))


def candidates(words: np.ndarray, length: int, table: PhraseTable) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that may occur elsewhere."""
    lowest, _ = lowest_phrases(words, length)
    starts = np.flatnonzero(table.has(lowest))
    return starts, window_hashes(words, length)[starts] if len(starts) else np.empty(0, np.uint64)


def factors(words: np.ndarray, length: int, table: PhraseTable, first_here: np.ndarray) -> list[tuple[int, int]]:
    """Start and end, in words, of the runs that are copied from earlier text.

    ``first_here`` holds the hashes of the windows that no earlier document has.
    """
    starts, hashes = candidates(words, length, table)
    if not len(starts):
        return []
    new = np.zeros(len(starts), bool)
    new[np.unique(hashes, return_index=True)[1]] = True
    copied = starts[~(new & np.isin(hashes, first_here))]
    if not len(copied):
        return []
    gap = np.flatnonzero(np.diff(copied) > length)
    return list(zip(copied[np.append(0, gap + 1)].tolist(), (copied[np.append(gap, len(copied) - 1)] + length).tolist()))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    windows are judged on the texts as they come in.  Returns ``id, n_words,
    factors, kept``: the words in the text, the removed runs (start and end in
    words) and the words that stay, joined by single spaces.  Null and blank
    texts have no words.  Rows that share an id count as one document's place,
    so none of them is earlier than another.
    """
    spark = docs.sparkSession
    table: Broadcast[PhraseTable] = spark.sparkContext.broadcast(repeated_phrases(docs, text, length))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for start in range(0, len(texts), 500):
                found = [np.unique(candidates(hash_words((t or b"").split()), length, table.value)[1]) for t in texts[start : start + 500]]
                rows = np.repeat(np.arange(start, start + len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(np.concatenate(found).view(np.int64))], ["id", "window"]
                )

    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    first = texts.mapInArrow(windows, f"id {kind}, window long").groupBy("window").agg(F.min("id").alias("first_id"))
    first_in = first.groupBy("first_id").agg(F.collect_list("window").alias("first_here"))

    @F.arrow_udf("struct<n_words:long,factors:array<struct<start:long,stop:long>>,kept:string>")
    def parse(texts: pa.Array, first_here: pa.Array) -> pa.Array:
        parsed = []
        for t, here in zip(texts.cast(pa.binary()).to_pylist(), first_here):
            words = (t or b"").split()
            known = here.values.to_numpy().view(np.uint64) if here.is_valid else np.empty(0, np.uint64)
            removed = factors(hash_words(words), length, table.value, known)
            kept, at = [], 0
            for start, stop in removed:
                kept += words[at:start]
                at = stop
            parsed.append({
                "n_words": len(words),
                "factors": [{"start": start, "stop": stop} for start, stop in removed],
                "kept": b" ".join(kept + words[at:]).decode(),
            })
        return pa.array(parsed, pa.struct([
            ("n_words", pa.int64()),
            ("factors", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ("kept", pa.string()),
        ]))

    joined = texts.join(first_in, F.col("id").eqNullSafe(F.col("first_id")), "left")
    return joined.select(F.col("id").alias(id), parse("text", "first_here").alias("parsed")).select(id, "parsed.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For all documents, the words that repeat earlier text and a digest of the others."""
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, f: total + f["stop"] - f["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
