"""Writes token ids to compact files and reads them back.

Ids are ranked by how often the corpus uses them, so that the common ones are
small numbers.  Each rank takes as many bytes as it needs, one to four.  Its
length is written apart, as two bits: the control bytes hold four lengths each.
A reader looks each control byte up in a table of lengths and then knows where
all ranks lie, without going through them one by one.

A folder of token files holds two Parquet tables.  ``tokens`` has one row for
each document, in the order of their ids: ``id, part, start_in_part, n_tokens,
control, data``.  ``ranks`` lists the token ids by rank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.bpe import slices_by_length
from paddock.llm.tables import read_table, store
from paddock.session import fresh_dir

# The id that closes each document.
END_ID = 2

# Units remembered by one Python worker, and how many of those learned first stay when there are more.
REMEMBERED_UNITS = 300_000
KEPT_UNITS = 100_000

# Texts, and new units, are encoded together up to this many characters.
TEXT_CHARS = 1_000_000
UNIT_CHARS = 3_000

# White space as byte-level tokenizers know it.
SPACE = "".join(
    map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# A text falls into units that are encoded independently of each other: a Latin word, what follows it up to
# the next white space, both with one space before them, and white space without the character next to these.
LATIN = "A-Za-z" + "".join(f"{chr(first)}-{chr(last)}" for first, last in [(0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x24F)])
UNIT = re.compile(f" ?[{LATIN}]++(?=[\\x00-\\x7F]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

# Lengths in bytes of the four ranks whose lengths a control byte holds, the first in its lowest bits.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1

LENGTH_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class UnitTokenizer:
    """A byte-level tokenizer that remembers the ids of the units it has met.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.__setstate__(tokenizer.to_str())

    def __getstate__(self) -> str:
        return self.tokenizer.to_str()

    def __setstate__(self, state: str) -> None:
        self.tokenizer = Tokenizer.from_str(state)
        self.tokenizer.encode_special_tokens = True
        self.line_end = self._ids("\n")[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, units: set[str]) -> None:
        """Encode new units, many at a time: one on each line, told apart by the id of the line end."""
        if len(self.known) > REMEMBERED_UNITS:
            # Common units are met, and so learned, before rare ones.
            self.known = dict(islice(self.known.items(), KEPT_UNITS))
        lines = []
        for unit in units.difference(self.known):
            if unit.isspace():
                self.known[unit] = array("I", self._ids(unit)).tobytes()
            else:
                lines.append(unit)
        for few in slices_by_length(lines, UNIT_CHARS):
            ids = np.array(self._ids("\n".join(few) + "\n"), np.uint32)
            packed, start = ids.tobytes(), 0
            for unit, end in zip(few, (4 * np.flatnonzero(ids == self.line_end)).tolist()):
                self.known[unit] = packed[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        units = [UNIT.findall(text) for text in texts]
        self._learn(set(chain.from_iterable(units)))
        return [b"".join(map(self.known.__getitem__, u)) for u in units]


def tokenize(docs: DataFrame, tokenizer: Tokenizer, end: int | None = END_ID, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the token ids of every whole text as packed little-endian 32-bit integers.

    ``end`` is put behind each text's ids unless it is None.  A null text counts
    as empty.  A column that is already called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(UnitTokenizer(tokenizer))
    closing = b"" if end is None else np.uint32(end).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        packed = []
        for few in slices_by_length(texts.fill_null("").to_pylist(), TEXT_CHARS):
            packed += [ids + closing for ids in shared.value.encode(few)]
        return pa.array(packed, pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def halve(packed: pa.Array) -> pa.Array:
    """Pack the ids of each document that has none above 65,535 as 16-bit integers."""
    rows = [np.frombuffer(row, "<u4") for row in packed.fill_null(b"").to_pylist()]
    return pa.array([ids.astype("<u2" if ids.max(initial=0) < 2**16 else "<u4").tobytes() for ids in rows], pa.binary())


def flat_ids(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The ids of many documents in a row, given how many each has, which tells their size."""
    rows = zip(packed.to_pylist(), (4 * counts).tolist())
    return np.concatenate([np.empty(0, "<u4"), *(np.frombuffer(row, "<u4" if len(row) == size else "<u2") for row, size in rows)])


def compress(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document, given all ranks in a row and the counts of the documents."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()
    # A document begins with a control byte of its own.
    controls = -(-counts // 4)
    slot = np.arange(len(ranks)) + np.repeat(4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts), counts)
    codes = np.zeros(4 * int(controls.sum()), np.uint8)
    codes[slot] = lengths - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2).astype(np.uint8)).sum(1, dtype=np.uint8).tobytes()
    sizes = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return cut(control, np.concatenate([[0], np.cumsum(controls)])), cut(data, sizes)


def cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def decompress(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The ranks of many documents in a row."""
    controls = -(-counts // 4)
    slot = np.arange(int(counts.sum())) + np.repeat(4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts), counts)
    lengths = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].ravel()[slot].astype(np.int64)
    whole = np.frombuffer(b"".join(data) + bytes(3), np.uint8)
    four_bytes = np.lib.stride_tricks.as_strided(whole, (len(whole) - 3, 4), (1, 1))
    return four_bytes[np.cumsum(lengths) - lengths].copy().view("<u4").ravel() & LENGTH_MASKS[lengths]


def rank_ids(tokens: DataFrame) -> np.ndarray:
    """All ids in use, the most frequent first and equally frequent ones by their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(flat_ids(batch.column("ids"), batch.column("n_tokens").to_numpy()), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": used, "n": total[used]})

    counted = tokens.select("n_tokens", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row for each entry of the vocabulary.
    ranked = counted.orderBy(F.desc("n"), "token").select("token").toArrow()
    return ranked.column("token").to_numpy().astype(np.uint32)


def write_token_files(tokens: DataFrame, folder: str, id: str = "doc_id", ids: str = "ids") -> None:
    """Write the ids of all documents to a new folder, in ascending order of the documents' ids.

    ``ids`` holds packed 32-bit integers, as ``tokenize`` makes them; null counts
    as none.  A null document id comes first; rows that share an id stand in the
    order of their token ids.
    """
    spark = tokens.sparkSession
    # Read twice: to rank the ids and to write them.
    n_tokens = F.coalesce(F.octet_length(ids) / 4, F.lit(0)).cast("long")
    tokens = store(tokens.select(F.col(id).alias("id"), n_tokens.alias("n_tokens"), F.arrow_udf(halve, "binary")(ids).alias("ids")), "token-ids")
    by_rank = rank_ids(tokens)
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "token": by_rank.astype(np.int64)})).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            control, data = compress(shared.value[flat_ids(batch.column("ids"), counts)], counts)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "part": np.full(len(counts), part),
                "start_in_part": before + np.cumsum(counts) - counts,
                "n_tokens": counts,
                "control": pa.array(control, pa.binary()),
                "data": pa.array(data, pa.binary()),
            })
            before += int(counts.sum())

    ordered = tokens.repartitionByRange("id", "ids").sortWithinPartitions("id", "ids")
    kind = tokens.schema["id"].dataType.simpleString()
    ordered.mapInArrow(
        encode, f"id {kind}, part long, start_in_part long, n_tokens long, control binary, data binary"
    ).write.parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Read a folder of token files: ``id, start, n_tokens, ids`` of each document.

    ``start`` counts the ids of all documents before it.
    """
    by_rank = spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("token").toArrow().column("token").to_numpy()
    shared = spark.sparkContext.broadcast(by_rank.astype("<u4"))
    tokens = spark.read.parquet(f"{folder}/tokens")

    @F.arrow_udf("binary")
    def decode(n_tokens: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        counts = n_tokens.to_numpy(zero_copy_only=False)
        ranks = decompress(control.to_pylist(), data.to_pylist(), counts)
        return pa.array(cut(shared.value[ranks].tobytes(), 4 * np.concatenate([[0], np.cumsum(counts)])), pa.binary())

    # One row for each part of the files, so few enough for every task.
    parts = tokens.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return tokens.join(F.broadcast(parts), tokens["part"] == parts["of_part"]).select(
        F.col("id").alias(id),
        (F.col("before") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        decode("n_tokens", "control", "data").alias(ids),
    )


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and list what the files hold of each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = fresh_dir(spark, "token-files")
    write_token_files(tokenize(docs, Tokenizer.from_file(default_tokenizer_path())), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
