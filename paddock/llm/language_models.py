"""Scores documents by cross-entropy difference between two n-gram models.

One model knows the texts one would like to have more of, the other the whole
corpus.  Both are word-pair models with the same vocabulary and smoothing, so
the difference of their losses on a text tells how much more it is like the
target than like the corpus at large.

Every word and every word pair of the corpus has its counts in the models,
however rare it is.  So many counts fit no single machine, so they are cut into
parts by key.  Each group of texts sends its distinct words and pairs to the
parts, which add up the counts and return them in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.repeats import hash_words, window_hashes
from paddock.llm.tables import read_table

# Weight, in words, of the single-word estimate in that for a pair.
PAIR_SMOOTHING = 50.0

# Bytes of text that are scored together, and bytes of text for each part of the counts.
GROUP_BYTES = 4 << 20
PART_BYTES = 32 << 20
LEAST_PART_BITS = 11

# The key of a text's beginning.  Those of words are even, those of pairs odd.
START = np.uint64(0)
PAIR = np.uint64(1)


@dataclass
class PairModels:
    """The texts of the corpus in groups, and the counts of each group's words and pairs, cut into parts by key."""

    docs: DataFrame
    texts: DataFrame
    counts: DataFrame
    part_bits: int


def read_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of some texts, each text led by its beginning; which are beginnings; the texts' lengths."""
    split = [(text or b"").split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    first = (np.cumsum(lengths) - lengths)[lengths > 0]
    stream = np.insert(hash_words([word for words in split for word in words]) & ~PAIR, first, START)
    begins = np.zeros(len(stream), bool)
    begins[first + np.arange(len(first))] = True
    return stream, begins, lengths


def pair_keys(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The key of every word together with what stands before it."""
    return window_hashes(stream, 2)[~begins[1:]] | PAIR


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second ones, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=START))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def text_groups(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, Column, int]:
    """The texts with the group of each, the group of an id in the column ``id``, and the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    group = F.pmod(F.xxhash64("id"), F.lit(size // GROUP_BYTES + 1))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # Texts without an id are in no target, so any group will do for them.
    spread = F.pmod(F.xxhash64("text"), F.lit(size // GROUP_BYTES + 1))
    return texts.withColumn("group", F.when(F.col("id").isNull(), spread).otherwise(group)), group, size


def count_keys(texts: DataFrame, target: DataFrame, bits: int) -> DataFrame:
    """For each group of texts and each part, the sorted keys and their counts in the target and in all texts."""

    def count(group: pa.Table, wanted: pa.Table) -> pa.Table:
        # A side without rows has no columns either.
        stream, begins, lengths = read_keys(group.column("text").cast(pa.binary()).to_pylist() if group.num_rows else [])
        is_wanted = np.zeros(group.num_rows, bool)
        if group.num_rows and wanted.num_rows:
            is_wanted = pc.is_in(group.column("id"), value_set=wanted.column("id").combine_chunks().drop_null()).to_numpy()
        in_wanted = np.repeat(is_wanted, lengths + (lengths > 0))
        pairs = pair_keys(stream, begins)
        keys, in_all = np.unique(np.concatenate([stream, pairs]), return_counts=True)
        found, n = np.unique(np.concatenate([stream[in_wanted], pairs[in_wanted[~begins]]]), return_counts=True)
        in_target = np.zeros(len(keys), np.int64)
        in_target[np.searchsorted(keys, found)] = n
        # Every part is asked, also for no key at all, since each answers with its share of the totals.
        parts = np.arange(2**bits if group.num_rows else 0)
        ends = np.searchsorted(keys >> np.uint64(64 - bits), parts.astype(np.uint64), side="right").tolist()
        slices = [slice(a, b) for a, b in zip([0, *ends], ends)]
        return pa.Table.from_pydict({
            "group": pa.array(np.full(len(parts), group.column("group")[0].as_py() if len(parts) else 0)),
            "part": pa.array(parts),
            "keys": pa.array([pack_keys(keys[s]) for s in slices], pa.binary()),
            "in_target": pa.array([pack(in_target[s]) for s in slices], pa.binary()),
            "in_all": pa.array([pack(in_all[s]) for s in slices], pa.binary()),
        })

    return (
        texts.groupBy("group")
        .cogroup(target.groupBy("group"))
        .applyInArrow(count, "group long, part long, keys binary, in_target binary, in_all binary")
    )


def train_pair_models(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text") -> PairModels:
    """Count words and word pairs in all documents, and apart in those whose id ``target`` holds."""
    texts, group, size = text_groups(docs, id, text)
    bits = max(LEAST_PART_BITS, int(size // PART_BYTES).bit_length())
    wanted = target.select(F.col(id).cast(docs.schema[id].dataType).alias("id")).distinct().withColumn("group", group)
    return PairModels(docs, texts, count_keys(texts, wanted, bits), bits)


def add_up(part: pa.Table) -> pa.Table:
    """Answer each group that asks with the counts, over all counted groups, of the keys it sent."""
    keys = [unpack_keys(k) for k in part.column("keys").to_pylist()]
    counted = part.column("counted").to_pylist()
    every = np.concatenate([np.empty(0, np.uint64), *(k for k, c in zip(keys, counted) if c)])
    order = np.argsort(every, kind="stable")
    every = every[order]
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    known = every[starts]
    words = (known & PAIR == 0) & (known != START)
    asks = np.flatnonzero(part.column("asks").to_numpy())
    # Keys that no counted group has find the place after the last one, where the count is zero.
    places = []
    for i in asks:
        place = np.searchsorted(known, keys[i])
        place[np.append(known, START)[place] != keys[i]] = len(known)
        places.append(place)
    answers = {"group": part.column("group").take(pa.array(asks)), "part": part.column("part").take(pa.array(asks))}
    for name in ("in_target", "in_all"):
        n = np.concatenate([np.empty(0, np.int64), *(unpack(n) for n, c in zip(part.column(name).to_pylist(), counted) if c)])[order]
        sums = np.add.reduceat(n, starts) if len(starts) else n
        answers[name] = pa.array([pack(np.append(sums, 0)[place]) for place in places], pa.binary())
        answers[f"{name}_words"] = pa.array(np.full(len(asks), sums[words].sum()))
    answers["n_distinct"] = pa.array(np.full(len(asks), words.sum()))
    return pa.Table.from_pydict(answers)


def mean_losses(group: pa.Table, answers: pa.Table) -> pa.Table:
    """The loss per word of each text of a group under both models, given the counts of the group's keys."""
    stream, begins, lengths = read_keys(group.column("text").cast(pa.binary()).to_pylist())
    place = np.unique(np.concatenate([stream, pair_keys(stream, begins)]), return_inverse=True)[1]
    single, pair = place[: len(stream)], place[len(stream) :]
    word, before = single[~begins], single[:-1][~begins[1:]]
    text = np.repeat(np.arange(len(lengths)), lengths)
    answers = answers.sort_by("part")
    n_distinct = answers.column("n_distinct").to_numpy().sum()
    means = []
    for name in ("in_target", "in_all"):
        n = np.concatenate([np.empty(0), *(unpack(a) for a in answers.column(name).to_pylist())])
        # One more word stands for all that the corpus of the models lacks.
        share = (n[word] + 1) / (answers.column(f"{name}_words").to_numpy().sum() + n_distinct + 1)
        loss = np.log((n[before] + PAIR_SMOOTHING) / (n[pair] + PAIR_SMOOTHING * share))
        means.append(np.bincount(text, loss, minlength=len(lengths)) / np.maximum(lengths, 1))
    return pa.Table.from_arrays(
        [group.column("id"), pa.array(lengths), *(pa.array(m, mask=lengths == 0) for m in means)],
        ["id", "n_words", "target_loss", "background_loss"],
    )


def score_by_cross_entropy(docs: DataFrame, models: PairModels, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Loss per word of every whole text under both models, and their difference.

    Returns ``id, n_words, target_loss, background_loss, difference``; the lower
    the difference, the more a text is like the target.  A text without words
    has null losses.
    """
    # The models' own corpus asks with the rows that carry its counts, so these are made and moved once.
    own = docs is models.docs
    texts = models.texts if own else text_groups(docs, id, text)[0]
    rows = models.counts.withColumns({"counted": F.lit(True), "asks": F.lit(own)})
    if not own:
        asked = count_keys(texts, texts.select("id", "group").where("false"), models.part_bits)
        rows = rows.union(asked.withColumns({"counted": F.lit(False), "asks": F.lit(True)}))
    answers = rows.groupBy("part").applyInArrow(
        add_up, "group long, part long, in_target binary, in_target_words long, in_all binary, in_all_words long, n_distinct long"
    )
    kind = docs.schema[id].dataType.simpleString()
    scored = (
        texts.groupBy("group")
        .cogroup(answers.groupBy("group"))
        .applyInArrow(mean_losses, f"id {kind}, n_words long, target_loss double, background_loss double")
    )
    return scored.withColumnRenamed("id", id).withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def likeness_to_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like those labelled as good than like the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1")
    return score_by_cross_entropy(docs, train_pair_models(docs, good))
