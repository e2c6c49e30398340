"""Byte-pair encoding with one remembered token per byte prefix.

The encoding of a byte string has a useful property: cut it after any of its
tokens and what stands before the cut is the encoding of those bytes.  So each
prefix of a string has exactly one possible last token, and a table of these
last tokens is all the state an encoder needs.  A longer string only adds
entries (exact appends), and walking the table from the end gives the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

# Splits a text into the pieces that are encoded one by one: contractions, words, numbers and
# punctuation with one leading space, and runs of white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pieces remembered by one Python worker, and how many of those learned first stay when there are more.
REMEMBERED_PIECES = 300_000
KEPT_PIECES = 100_000

# Texts are split together up to this many characters, so that their new pieces share prefixes.
CHARS_AT_ONCE = 1_000_000

# Ids are decoded together up to this many, or the ids of one text.
IDS_AT_ONCE = 100_000

# How far past its own end the split pattern looks before it settles on a piece.
LOOKAHEAD = 3


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairEncoder:
    """Encodes and decodes texts with a fixed table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The two tokens whose merge makes each token; single bytes have none.  Tokens that merging
        # never makes from their own bytes are left out: they only stand for a whole piece.
        self.halves: dict[int, tuple[int, int] | None] = {}
        for token, rank in ranks.items():
            parts = self._merge_to_two(token)
            if len(token) == 1:
                self.halves[rank] = None
            elif len(parts) == 2:
                self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.made = {self.tokens[rank]: rank for rank in self.halves}
        self._restart()

    def _restart(self) -> None:
        self._split = regex.compile(SPLIT_PATTERN)
        self._piece_ids: dict[str, bytes] = {}
        self._seams: dict[tuple[int, int], bool] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_piece_ids", "_seams")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._restart()

    def _merge_to_two(self, token: bytes) -> list[bytes]:
        """Merge a token's bytes, lowest rank first, until two parts (or no merge) are left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def are_adjacent(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, joined, are encoded as just these two tokens.

        Undo the merges that made the two tokens, latest first, and look at the
        tokens that touch at the seam: if they could have merged with each
        other before the undone merge took place, they would have.  Of equal
        merges the left one comes first.
        """
        limit = len(self.ranks) + 1
        while True:
            joined = self.made.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < limit:
                return False
            left_halves, right_halves = self.halves[left], self.halves[right]
            if left_halves and (not right_halves or left > right):
                limit, left = left, left_halves[1]
            elif right_halves:
                limit, right = right + 1, right_halves[0]
            else:
                return True

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete the table of last tokens: ``last[n - 1]`` belongs to the first n bytes."""
        made, seams = self.made, self._seams
        if len(seams) >= REMEMBERED_PIECES:
            seams.clear()
        # Only one token fits, so any order will do; most tokens of unknown words are short.
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = made.get(piece[start:end])
                if token is None:
                    continue
                if start:
                    seam = (last[start - 1], token)
                    fits = seams.get(seam)
                    if fits is None:
                        fits = seams[seam] = self.are_adjacent(*seam)
                    if not fits:
                        continue
                last.append(token)
                break
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """Ids of the whole string whose table of last tokens is given."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def split(self, text: str, start: int = 0) -> list[str]:
        return self._split.findall(text, start)

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces.

        In sorted order a piece shares its beginning with the one before it, and
        with it the entries of the table of last tokens.
        """
        before, last = b"", []
        for piece in sorted(map(str.encode, pieces)):
            if piece in self.ranks:
                self._piece_ids[piece.decode()] = array("i", [self.ranks[piece]]).tobytes()
                continue
            shared = 0
            for one, other in zip(before, piece):
                if one != other:
                    break
                shared += 1
            before, last = piece, self.extend(piece, last[:shared])
            self._piece_ids[piece.decode()] = array("i", self.walk_back(last)).tobytes()

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        split = [self._split.findall(text) for text in texts]
        if len(self._piece_ids) >= REMEMBERED_PIECES:
            # Common pieces are met, and so learned, before rare ones.
            self._piece_ids = dict(islice(self._piece_ids.items(), KEPT_PIECES))
        self._learn(set().union(*split).difference(self._piece_ids))
        return [b"".join(map(self._piece_ids.__getitem__, pieces)) for pieces in split]

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed([text])[0]).tolist()

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a list of ids; an id outside the table raises KeyError."""
        return b"".join(map(self.tokens.__getitem__, ids))


class TokenBytes:
    """The bytes of all tokens in one array, so that whole columns of ids are decoded at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.sizes = np.full(max(ranks.values()) + 1, -1)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        in_order = b"".join(sorted(ranks, key=ranks.__getitem__))
        self.data = np.frombuffer(in_order, np.uint8)
        known = np.maximum(self.sizes, 0)
        self.starts = np.cumsum(known) - known

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of many lists of ids that stand in a row; an id outside the table raises KeyError."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.sizes) and self.sizes[ids].min() >= 0):
            raise KeyError("an id stands for no token")
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        decoded = self.data[places].tobytes()
        cuts = ends[np.append(0, np.cumsum(counts))].tolist()
        return [decoded[a:b] for a, b in zip(cuts, cuts[1:])]


class EncodedText:
    """A text kept together with its encoding, so that edits re-encode only what they touch."""

    def __init__(self, encoder: BytePairEncoder, text: str = ""):
        self.encoder = encoder
        self.text = ""
        self._pieces: list[str] = []
        self._last: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:stop]``.

        Pieces that end well before the edit stay.  Behind the edit, splitting
        stops as soon as a piece starts where an old one started.
        """
        ends = list(accumulate(map(len, self._pieces)))
        keep = bisect_right(ends, start - LOOKAHEAD)
        at = ends[keep - 1] if keep else 0
        shift = len(new) - (stop - start)
        old_starts = {end - len(piece) + shift: i for i, (piece, end) in enumerate(zip(self._pieces, ends)) if end - len(piece) >= stop}
        self.text = self.text[:start] + new + self.text[stop:]
        pieces, last, rest = [], [], len(self._pieces)
        for match in self.encoder._split.finditer(self.text, at):
            if match.start() in old_starts and match.start() >= start + len(new):
                rest = old_starts[match.start()]
                break
            piece = match.group()
            old = keep + len(pieces)
            known = []
            if old < len(self._pieces) and piece.startswith(self._pieces[old]):
                known = list(self._last[old])
            pieces.append(piece)
            last.append(self.encoder.extend(piece.encode(), known))
        self._pieces[keep:rest] = pieces
        self._last[keep:rest] = last

    @property
    def ids(self) -> list[int]:
        ids: list[int] = []
        for piece, last in zip(self._pieces, self._last):
            whole = self.encoder.ranks.get(piece.encode())
            ids += [whole] if whole is not None else self.encoder.walk_back(last)
        return ids


def slices_by_length(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Cut texts into runs of about ``chars`` characters, one text at least; only one run is held at a time."""
    few, size = [], 0
    for text in texts:
        few.append(text)
        size += len(text)
        if size >= chars:
            yield few
            few, size = [], 0
    if few:
        yield few


def encode_texts(docs: DataFrame, encoder: BytePairEncoder, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the token ids of every whole text (null counts as empty).

    Rows keep their place and their other columns; no shuffle.  An empty text
    has an empty list.  A column that is already called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        packed: list[bytes] = []
        for few in slices_by_length((t.as_py() or "" for t in texts), CHARS_AT_ONCE):
            packed += shared.value.encode_packed(few)
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        values = pa.py_buffer(b"".join(packed))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, values])
        )

    # Marked so that Spark keeps the ids as a column: otherwise every later function that reads them,
    # such as decoding, would encode the texts again.
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_ids(docs: DataFrame, encoder: BytePairEncoder, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded``: the bytes that every list of ids stands for (null: none).

    A column that is already called ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenBytes(encoder.ranks))

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy()
        ids = lists.flatten().to_numpy()
        ends = np.append(0, np.cumsum(counts))
        decoded, first = [], 0
        while first < len(counts):
            stop = max(int(np.searchsorted(ends, ends[first] + IDS_AT_ONCE, "right")) - 1, first + 1)
            decoded += shared.value.decode(ids[ends[first] : ends[stop]], counts[first:stop])
            first = stop
        return pa.array(decoded, pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    encoder = BytePairEncoder(read_ranks(default_ranks_path()))
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), encoder)
    return decode_ids(encoded, encoder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
