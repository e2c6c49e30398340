"""Token ids against a public tokenizer library, and learned scores on held-out rows."""

from __future__ import annotations

import math
import random

import pytest
import tiktoken

import corpus_pipeline
from paddock.llm import bpe, language_models, toxicity
from paddock.llm.tables import read_table, store


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(bpe.read_ranks(bpe.default_ranks_path()))


@pytest.fixture(scope="module")
def other(encoder):
    return tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_ids_equal_the_other_library_and_decode_to_the_text(spark, encoder, other):
    draw = random.Random(1)
    texts = [None, "", "a" * 5_000, " " * 3_000 + "x", "it's we'll 　 12½ \U0001f600\U0001f600"]
    texts += ["".join(draw.choices("ab 'srtéñß中\n\t1.!\U0001f600", k=draw.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.decode_ids(bpe.encode_texts(docs, encoder), encoder).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_edits_give_the_ids_of_the_whole_text(encoder, other):
    draw = random.Random(2)
    letters = "ab 'sréll\n\t  1é中\U0001f600"
    for _ in range(200):
        text = bpe.EncodedText(encoder, "".join(draw.choices(letters, k=30)))
        for _ in range(8):
            start = draw.randint(0, len(text.text))
            text.replace(start, min(len(text.text), start + draw.randint(0, 4)), "".join(draw.choices(letters, k=draw.randint(0, 5))))
            text.append(draw.choice(letters))
            assert text.ids == other.encode_ordinary(text.text)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = toxicity.toxicity_of_documents(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    rows = scored.toPandas()
    toxic = rows["toxic"] == 1
    assert rows.loc[toxic, "predicted"].mean() > 0.85
    assert rows.loc[~toxic, "predicted"].mean() < 0.03


def test_toxicity_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_cross_entropy_difference_prefers_the_target(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(60) for words in (["sun", "sea", "sand"], ["tax", "form", "fee"])]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    models = language_models.train_pair_models(docs, docs.where("doc_id < 60 and doc_id % 2 = 0"))
    rows = {r.doc_id: r.difference for r in language_models.score_by_cross_entropy(docs, models).collect()}
    assert max(rows[i] for i in range(60, 120, 2)) < min(rows[i] for i in range(61, 120, 2))
    assert rows[120] is None and rows[121] is None


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    # Nearly all of the corpus is one common word, so that a pair seen three times is under a millionth of it.
    texts = ["common " * 400_000] * 10 + ["rare find", "rare find", "rare find", "find rare", "unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    models = language_models.train_pair_models(docs, docs.where("doc_id in (10, 11)"))
    rows = {r.doc_id: r for r in language_models.score_by_cross_entropy(docs, models).collect()}
    counts = {"target": (4, 2, 2, 2, 2, 2), "background": (4_000_009, 15, 4, 4, 3, 3)}
    for model, (total, starts, rare, find, start_rare, rare_find) in counts.items():
        share = [(n + 1) / (total + 4 + 1) for n in (rare, find)]
        first = -math.log((start_rare + 50 * share[0]) / (starts + 50))
        second = -math.log((rare_find + 50 * share[1]) / (rare + 50))
        assert rows[12][f"{model}_loss"] == pytest.approx((first + second) / 2)
    others = spark.createDataFrame([(1, "rare find"), (2, "word of another corpus")], "doc_id long, text string")
    apart = {r.doc_id: r for r in language_models.score_by_cross_entropy(others, models).collect()}
    assert apart[1].difference == pytest.approx(rows[12].difference) and apart[2].n_words == 4


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, small):
    docs = read_table(spark, small, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0)], docs.schema)
    docs = docs.union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = store(stage(spark, docs, small), "stage")
        assert after.columns == docs.columns
        docs = after
    encoded = store(corpus_pipeline.STAGES[-1][1](spark, docs, small), "stage")
    assert encoded.where("n_tokens > 0").count() > 0
