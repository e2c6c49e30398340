"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.hamming import group_fingerprints
from paddock.llm.tables import read_table, store

HASH_SEED = 42

# Shingles of one text whose bits are counted together.
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The bits set in over half of the hashes of a text's shingles, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) > words_per_shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[start : start + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, bits: int = 2
) -> DataFrame:
    """Fingerprint every whole text and group the documents whose fingerprints are close.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Two documents are linked if their fingerprints differ in ``bits`` bits at
    most, and a group holds all that links reach.  Returns ``id, fingerprint,
    component_id``: one row for each row of the input, the fingerprint as a
    signed integer, and the smallest id of the group.  A null, empty or blank
    text has the fingerprint zero and is linked like any other.  Rows with equal
    ids stay separate rows; a null id is never the smallest unless no other is.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t or b"", words_per_shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    prints = store(docs.select(F.col(id).alias("id"), fingerprints(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    grouped = distinct.join(group_fingerprints(distinct, bits), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(store(members, "fingerprint-groups"), "fingerprint").select(
        F.col("id").alias(id), "fingerprint", "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
