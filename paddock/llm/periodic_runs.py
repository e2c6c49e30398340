"""Finds stretches of words that repeat themselves, such as a phrase pasted ten times in a row.

Sort all places of a text by the words that follow them, and places with a common
beginning stand together: the intervals of equal beginnings form a tree.  Going
up that tree, two places meet at the longest beginning they share.  If their
left words differ too, the pair can be extended on neither side.  When such a
maximal pair lies so close together that its two copies overlap, everything from
the first place to the end of the second copy has the distance as its period.
This stretch is a whole run, so nothing has to be extended afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.bpe import slices_by_length
from paddock.llm.repeats import window_hashes

# Texts are searched together up to this many characters.
CHARS_AT_ONCE = 4_000_000

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, each text closed by a number of its own; and where each text starts."""
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers: dict[bytes, int] = {}
    fresh = count(len(texts))
    coded = np.empty(int(sizes.sum()), np.int64)
    for i, (words, start) in enumerate(zip(texts, starts.tolist())):
        for word in set(words).difference(numbers):
            numbers[word] = next(fresh)
        coded[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        coded[start + len(words)] = i
    return coded, starts


def repeated_places(words: np.ndarray, text: np.ndarray, shared: int) -> np.ndarray:
    """Places whose next ``shared`` words occur again in the same text, and the places up to the end of these words.

    They are told by a 64-bit hash, so a place too many may come along; it does no harm.
    """
    hashes = window_hashes(words.astype(np.uint64), shared)
    hashes = window_hashes(np.stack([hashes, text[: len(hashes)].astype(np.uint64)], 1).ravel(), 2)[::2]
    order = np.argsort(hashes)
    same = np.flatnonzero(np.diff(hashes[order]) == 0)
    again = np.zeros(len(words), bool)
    again[order[same]] = again[order[same + 1]] = True
    found = again.copy()
    for step in range(1, shared + 1):
        found[step:] |= again[:-step]
    return np.flatnonzero(found)


def sort_places(words: np.ndarray, text: np.ndarray, places: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Order places so that equal beginnings stand together; with how many words each shares with the next.

    Fewer than ``shared`` common words count as none.  The compared length
    doubles from round to round, and only places that are still alike go on.
    """
    group = text[places]
    padded = np.append(words, np.zeros(shared, np.int64))
    for step in range(shared):
        group = np.unique(group * (words.max() + 1) + padded[places + step], return_inverse=True)[1]
    by = np.argsort(group, kind="stable")
    order, group = places[by], group[by]
    # The rank of a place is the slot in which its group begins.
    slot = np.arange(len(order))
    head = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, slot, 0))
    rank = np.zeros(len(words), np.int64)
    rank[order] = head
    at = np.zeros(len(words), np.int64)
    at[places] = np.arange(len(places))
    ranks, length = [rank[places]], shared
    size = np.bincount(head, minlength=len(order))
    open_slots = slot[size[head] > 1]
    while len(open_slots):
        key = head[open_slots] * len(order) + rank[order[open_slots] + length]
        by = np.argsort(key, kind="stable")
        order[open_slots], key = order[open_slots[by]], key[by]
        first = np.diff(key, prepend=-1) != 0
        head[open_slots] = np.maximum.accumulate(np.where(first, open_slots, 0))
        rank[order[open_slots]] = head[open_slots]
        ranks.append(rank[places])
        length *= 2
        open_slots = open_slots[~(first & np.append(first[1:], True))]

    one, other = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][at[one + common]] == ranks[level][at[other + common]]
        common += np.where(same, shared << level, 0)
    for _ in range(shared - 1):
        common += words[one + common] == words[other + common]
    return order, np.append(np.where(common >= shared, common, 0), 0)


def close_maximal_pairs(
    order: list[int], common: list[int], left: dict[int, int], exponent: int, length: int
) -> dict[tuple[int, int], int]:
    """Start and length of every run, with its period, from the tree of equal beginnings.

    Each interval holds its places in text order, and the class of each place is
    its left word.  A pair counts if its classes differ and the places are no
    further apart than their common words allow.  Between the first two places of
    a run no other place shares as many words, so only neighbours have to be
    compared.  The smaller interval always goes into the larger one.
    """
    runs: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], shared: int) -> list[int]:
        few, many = sorted((one, other), key=len)
        reach = shared // (exponent - 1)
        for place in few:
            at = bisect_left(many, place)
            for neighbour in many[max(at - 1, 0) : at + 1]:
                first, period = min(place, neighbour), abs(place - neighbour)
                if period <= reach and period + shared >= length and left[place] != left[neighbour]:
                    run = first, period + shared
                    runs[run] = min(period, runs.get(run, period))
        for place in few:
            insort(many, place)
        return many

    waiting: list[tuple[int, list[int]]] = []
    for place, shared in zip(order, common):
        places = [place]
        while waiting and waiting[-1][0] >= max(shared, 1):
            above, others = waiting.pop()
            places = join(others, places, above)
        if shared:
            waiting.append((shared, places))
    return runs


def runs_of_texts(texts: list[list[bytes]], exponent: int = 4, length: int = 6) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of all runs of each text, given its words; by start, then period."""
    # The fewest words that the two copies of a pair have in common.
    shared = min(max((exponent - 1) * period, length - period) for period in range(1, length + 1))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words, starts = number_words(texts)
    if len(words) <= shared:
        return found
    text = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(words)))
    places = repeated_places(words, text, shared)
    if not len(places):
        return found
    order, common = sort_places(words, text, places, shared)
    left = dict(zip(places.tolist(), words[places - 1].tolist()))
    for (start, size), period in close_maximal_pairs(order.tolist(), common.tolist(), left, exponent, length).items():
        found[text[start]].append((int(start - starts[text[start]]), size, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_periodic_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed", exponent: int = 4, length: int = 6
) -> DataFrame:
    """Add every run of each whole text, and the text with each run cut down to its first period.

    A run is a longest stretch of words with one smallest period that it holds
    ``exponent`` times or more, and that has at least ``length`` words.
    ``runs`` lists start, length and period in words, by start, then period;
    ``collapsed`` holds the words that stay, joined by single spaces.  Null and
    blank texts have no runs and an empty ``collapsed``.  Rows keep their place
    and their other columns, apart from columns with these two names, which are
    replaced.  An empty table stays empty.
    """

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        found: list[list[tuple[int, int, int]]] = []
        kept: list[bytes] = []
        for few in slices_by_length(texts.cast(pa.binary()).fill_null(b"").to_pylist(), CHARS_AT_ONCE):
            split = [t.split() for t in few]
            in_few = runs_of_texts(split, exponent, length)
            found += in_few
            kept += [b" ".join(collapse(words, r)) for words, r in zip(split, in_few)]
        ends = np.cumsum([0, *map(len, found)])
        columns = np.array([run for r in found for run in r], np.int64).reshape(-1, 3)
        flat = pa.StructArray.from_arrays([pa.array(c) for c in columns.T], fields=list(RUN_TYPE))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(kept, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"],
        )

    # Marked so that Spark keeps the result as one column instead of searching once for each field.
    searched = search.asNondeterministic()(F.col(text))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (runs, collapsed)]
    return docs.select(*kept, searched.alias("__runs")).select(
        *kept, F.col("__runs.runs").alias(runs), F.col("__runs.collapsed").alias(collapsed)
    )


def summarize_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How many runs each text has, its longest one, and digests of all runs and of what stays.

    Of equally long runs the one that starts first counts, then the one with the
    smaller period.  Without runs the four columns of the longest one are null.
    """
    found = find_periodic_runs(docs.select(id, text), text)
    # Runs come by start, then period, so only a longer one takes the place of an earlier one.
    longest = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id,
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
