"""Token files, resampling and periodic runs against plain versions, on small rows that the tests build."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import periodic_runs, resampling, token_files
from paddock.llm.tables import number_rows
from tests.llm.test_corpus_operators import ODD_TEXTS, random_texts, table


def read_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_token_files_give_back_the_ids_of_every_text(spark, scratch):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    spaces = ["a  b", " a \n\n b", "\n\n\na\t\tb  ", "x \x1c y\x85z\xa0\xa0w", "it's  we'll  <|endoftext|> 'tis 12 345", "\r\n \r\n"]
    texts = [*ODD_TEXTS, *spaces, *random_texts("a b's cd, 12\n éf \U0001f600", 80)]
    docs = table(spark, texts).selectExpr("*", "1 part", "2 n_tokens", "'x' ids").repartition(5)
    token_files.write_token_files(token_files.tokenize(docs, tokenizer), scratch)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, scratch).orderBy("doc_id").collect(), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, read_ids(row.ids)) == (start, len(ids), ids)
        start += len(ids)


def test_units_stay_right_after_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_UNITS", 30)
    monkeypatch.setattr(token_files, "KEPT_UNITS", 10)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer_path())
    remembering = token_files.UnitTokenizer(tokenizer)
    for seed in range(20):
        draw = random.Random(seed)
        texts = [" ".join(f"w{draw.randint(0, 99)}" for _ in range(20)) for _ in range(3)]
        assert [read_ids(ids) for ids in remembering.encode(texts)] == [tokenizer.encode(t).ids for t in texts]


def test_ranks_of_every_length_survive_compression():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    counts = np.array([0, 5, 0, 3, 1, 0])
    control, data = token_files.compress(ranks, counts)
    assert [len(c) for c in control] == [0, 2, 0, 1, 1, 0] and sum(map(len, data)) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    assert token_files.decompress(control, data, counts).tolist() == ranks.tolist()


def test_token_files_of_repeated_and_missing_ids_and_of_empty_tables(spark, scratch):
    rows = [(2, "b"), (None, "a"), (1, None), (2, "a"), (2, "b")]
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer_path())
    tokens = token_files.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer)
    token_files.write_token_files(tokens, f"{scratch}/few")
    found = token_files.read_token_files(spark, f"{scratch}/few").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (1, 2, 1), (2, 3, 2), (2, 5, 2), (2, 7, 2)]
    token_files.write_token_files(tokens.where("false"), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def plain_draw(texts: dict, targets: list, percent: int) -> dict:
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return words + [" ".join(pair) for pair in zip(words, words[1:])]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    held = {i: features(text) for i, text in texts.items()}
    corpus = Counter(bucket(f) for found in held.values() for f in found)
    target = Counter(bucket(f) for text in targets for f in features(text))
    n, wanted = corpus.total() + 10_000, target.total() + 10_000
    rows, eligible = {}, []
    for i, found in held.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * n / ((corpus[b] + 1) * wanted))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows[i] = [len(found), weight, score, None]
        if len(found) >= 39:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_matches_a_plain_version(spark):
    texts = [*ODD_TEXTS, *random_texts("The the CAT-dog naïve 12 Öl öl x_y a.b", 150), "x\x00y \x7f z"]
    targets = ["the cat dog", None, "naïve öl Öl"]
    docs = table(spark, texts).selectExpr("*", "1 weight", "'x' score", "2 id").repartition(6)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in targets], "text string"), 25).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain_draw(dict(enumerate(texts)), targets, 25)


def test_draw_from_nothing_and_from_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (None, None)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(docs, docs, 100).collect()] == [None, None]
    assert resampling.resample(docs.where("false"), docs.where("false"), 100).count() == 0


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(0, 1_000, 1, 7).selectExpr("id", "id % 10 as tens", "1 as __size_of")
    numbered = number_rows(rows, rows["tens"].desc(), rows["id"], name="n").collect()
    expected = sorted(range(1_000), key=lambda i: (-(i % 10), i))
    assert [r.id for r in sorted(numbered, key=lambda r: r.n)] == expected and {r.n for r in numbered} == set(range(1, 1_001))


def plain_runs(words: list, exponent: int, length: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(length, exponent * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("exponent", "length"), [(4, 6), (2, 2), (3, 9)])
def test_runs_match_a_search_of_every_period(exponent, length):
    draw = random.Random(exponent)
    texts: list[list[bytes]] = [[], [b"a"], [b"a"] * 7]
    for _ in range(600):
        letters = draw.choice([b"ab", b"abc"])
        text = draw.choices([b"a", b"b", b"c"], k=draw.randint(0, 9))
        for _ in range(draw.randint(0, 3)):
            phrase = [bytes([b]) for b in draw.choices(letters, k=draw.randint(1, 6))]
            text += (phrase * 8)[: draw.randint(1, 40)] + [bytes([b]) for b in draw.choices(letters, k=draw.randint(0, 4))]
        texts.append(text)
    assert periodic_runs.runs_of_texts(texts, exponent, length) == [plain_runs(t, exponent, length) for t in texts]


def test_collapsed_texts_and_digests(spark):
    texts = [*ODD_TEXTS, "so " + "buy now " * 5 + "buy it it it it it it", "x y " * 3, "a b " * 20_000]
    docs = table(spark, texts).selectExpr("*", "1 start", "2 runs", "3 longest", "4 words")
    found = periodic_runs.find_periodic_runs(docs, runs="runs").orderBy("doc_id").collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "start", "runs", "longest", "words", "collapsed"}
    summary = {r.doc_id: r for r in periodic_runs.summarize_runs(docs).collect()}
    for row, text in zip(found, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 4, 6) if len(words) < 1_000 else [(0, 40_000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [tuple(r) for r in row.runs] == runs and row.collapsed == kept
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected = (len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2])
        assert tuple(summary[row.doc_id])[1:] == (*expected, sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest())
    assert periodic_runs.find_periodic_runs(docs.where("false")).count() == 0
