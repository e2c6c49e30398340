"""Each operator against a brute-force version on small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paddock.llm import mixing, neighbours, outliers, pages, personal_data, repeats, simhash

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ein Wort zu viel \U0001f600", "The " * 90, "x" * 50_000]


def random_texts(words: str, count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words.split(), k=draw.randint(0, 60))) for _ in range(count)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_fingerprints_and_groups_match_all_pairs(spark):
    base = random_texts("a b c d e f g h i j k l m n o p q r s t u v", 120)
    near = [t + " z" for t in base[:40]] + [t.replace("a", "A") for t in base[40:60]]
    texts = [*ODD_TEXTS, *base, *near]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {
        i: (p, g) for i, (p, g) in enumerate(zip(prints, group))
    }


def test_links_join_dense_clusters():
    """Many fingerprints a bit or two apart, which no vantage point can divide."""
    from paddock.llm.hamming import links_among

    draw = np.random.default_rng(3)
    centre = np.uint64(0x0123456789ABCDEF)
    flips = np.uint64(1) << draw.integers(0, 64, (3_000, 2)).astype(np.uint64)
    prints = np.unique(np.append(centre ^ flips[:, 0] ^ flips[:, 1], draw.integers(0, 2**63, 500).astype(np.uint64)))
    root = {int(p): int(p) for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links_among(prints, 2).tolist():
        assert (a ^ b).bit_count() <= 6
        root[find(a)] = find(b)
    for p in prints:
        for q in prints[np.bitwise_count(prints ^ p) <= 2]:
            assert find(int(p)) == find(int(q))


def test_repeated_windows_are_removed_exactly(spark):
    texts = [*ODD_TEXTS, *random_texts("a b", 150), *random_texts("x y z", 60, seed=2)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), " ".join(w for w, g in zip(words, gone) if not g))
    rows = repeats.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in rows} == expected
    assert all(f.stop - f.start >= 20 for r in rows for f in r.factors)


def base_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            passes = {
                "email": True,
                "ip": max(map(int, re.findall("[0-9]+", match[0])), default=0) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if passes[kind]:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def test_many_matches_in_one_text_keep_their_places(spark):
    """Made-up addresses, more than one block of them, with characters outside the basic plane between."""
    text = "".join(f"\U0001f600 u{i}@example.org, " for i in range(1000))
    [row] = personal_data.find_personal_data(table(spark, [text])).collect()
    expected = [(m.start(), m.end()) for m in re.finditer(r"u[0-9]+@example\.org", text)]
    assert [(s.start, s.stop) for s in row.spans] == expected
    [row] = personal_data.mask_personal_data(table(spark, [text + "end"])).collect()
    assert row.text == "😀 [EMAIL], " * 1000 + "end"


def test_overlapping_spans_are_masked_once_also_across_blocks(spark, monkeypatch):
    """Made-up numbers: the address lies inside the phone number, which begins before it."""
    monkeypatch.setattr(personal_data, "BLOCK", 1)
    texts = ["+1 1.2.3.4 5678901 x 9.9.9.9", "a@b.co 1.2.3.4"]
    masked = [r.text for r in personal_data.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["[PHONE] x [IP]", "[EMAIL] [IP]"]


def test_personal_data_matches_the_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    texts = [
        "a@b.co_x@c.de 1.2.3.4.5.6.7.8 a.b@c", "+1 (906) 555-1234 \U0001f600 4111 1111 1111 1111 256.1.1.1 001.2.3.4",
        "4111-1111-1111-1112 +12 +1 2 3 4 5 6 7 8 9", *ODD_TEXTS,
    ]
    rows = personal_data.find_personal_data(table(spark, texts)).collect()
    for row in rows:
        assert [(s.start, s["rank"], s.kind, s.stop) for s in row.spans if s["rank"] < 4] == base_spans(row.text or "")


def test_further_kinds_need_a_checksum_or_context_and_are_masked(spark):
    # All numbers here are made up for the test.
    texts = [
        "iban DE89 3704 0044 0532 0130 00 ok", "iban DE88 3704 0044 0532 0130 00 ok", "my ssn 123-45-6789", "part 123-45-6789",
        "mail jo@example.org now", None,
    ]
    masked = [r.text for r in personal_data.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["iban [IBAN] ok", texts[1], "my ssn [NATIONAL_ID]", texts[3], "mail [EMAIL] now", None]


def test_very_long_runs_do_not_stall_the_patterns(spark):
    texts = ["1" * 60_000, "a." * 40_000, "a@" + "b." * 40_000 + "c", "+1" + " " * 60_000, "0 " * 40_000 + "1"]
    counts = [len(r.spans) for r in personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert counts == [0, 0, 1, 0, 0]


def test_nearest_vectors_are_exact_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 5) / 1024]) for i in range(300)]
    rows += [(300, None), (400, [1.0, None]), (401, [float("nan")] * 5), (402, [float("inf")]), (500, [0.5]), (None, [1.0] * 5), (501, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows if i is not None and i < 300 or i in (500, 501)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_scores_beyond_64_bits_are_held_at_the_limit(spark):
    vectors = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [-1e30])], "vec_id long, embedding array<double>")
    scores = {r.vec_id: r.score for r in neighbours.nearest(vectors, vectors.where("vec_id = 0"), 2).collect()}
    assert scores == {1: 2**63 - 1, 2: -(2**63) + 1}


def test_counts_and_outliers(spark):
    words = "the quick brown fox jumps over a lazy dog while seven small birds watch from one old tree".split()
    draw = random.Random(4)
    clean = [" ".join(draw.choices(words, k=200)) for _ in range(60)]
    texts = [*ODD_TEXTS, *clean, " ".join(w + "###" for w in clean[0].split()), clean[1].upper()]
    docs = table(spark, texts).selectExpr("*", "'en' lang", "if(doc_id % 2 = 0, 'web', null) source")
    rows = {r.doc_id: r for r in outliers.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        inside = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(found), sum(map(len, found)), len(inside))
        assert rows[i].base_failed == (len(found) < 50 or 100 * len(inside) > 50 * len(found))
    passed = [i for i in range(len(ODD_TEXTS), len(ODD_TEXTS) + 60) if not rows[i].base_failed]
    assert passed and all(rows[i].kept for i in passed)
    assert not rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept


@pytest.mark.parametrize("blocks", [0, 1, 7, 100, 1_000])
def test_apportionment_follows_the_highest_quotients(blocks):
    weights, most = np.array([53.0, 24, 23, 0, 0.5]), np.array([600, 600, 40, 9, 9])
    held = np.zeros(5, int)
    for _ in range(min(blocks, 1_249)):
        quotient = np.where((held < most) & (weights > 0), weights / (2 * held + 1), -1)
        held[int(np.argmax(quotient))] += 1
    assert mixing.apportion(weights, blocks, most).tolist() == held.tolist()


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    sizes = {"a": 300, "b": 200, "c": 400, None: 20}
    rows = [(s, "w " * draw.randint(0, 90)) for s, n in sizes.items() for _ in range(n)] + [("a", None), ("empty", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    first = mixing.mix_sources(docs, (5, 2, 1)).toPandas()
    again = mixing.mix_sources(docs.repartition(7), (5, 2, 1)).toPandas()
    assert first.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()
    assert len(first) == len(rows) and (first["taken"] <= 3 * first["size"]).all()
    sources = first.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(sources["taken"] - sources["target"]) <= mixing.BLOCK_WORDS * 1.5).all()


def test_marked_articles_and_pages_without_marks(spark):
    # Made-up pages.
    marked = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav>Menu</nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>four&nbsp;five<div class=comments>no</div></article><footer>F"
    )
    same = "our site has many fine things for you"
    plain = [f"<body><div>{same}</div><p>story {i} told in words {i} of its own</p></body>" for i in range(4)]
    rows = [(0, "https://a.example/x", marked), (1, None, None), (2, "https://a.example/y", "")]
    rows += [(10 + i, "https://b.example/", html) for i, html in enumerate(plain)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B one two three four five" and found[1] == found[2] == ""
    assert [same in found[10 + i] for i in range(4)] == [False] * 4
    assert [f"{i} told in words {i} of its own" in found[10 + i] for i in range(4)] == [True] * 4


def test_comments_and_teasers_are_not_the_article(spark):
    # Made-up pages.
    bodies = [
        "<div>the long story</div><article class='comment'>nice</article>",
        "<div>the long story</div><article class='teaser'>next</article>",
        "<div>the long story</div><article>one</article><article>two</article>",
        "<!-- <article> --><script>'<main>'</script><div>the long story</div>",
        "<div>aside</div><article>the long story</article><article class='card'>next</article>",
    ]
    rows = [(i, f"https://{i}.example/", html) for i, html in enumerate(bodies)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "the long story", 1: "the long story next", 2: "the long story one two", 3: "the long story", 4: "the long story"}


def test_passages_are_counted_over_the_whole_host(spark):
    # Made-up pages.
    notice = "this offer ends soon so hurry up"
    rows = [(i, "https://large.example/", f"<p>page {i}</p>" + f"<div>{notice}</div>" * (i % 3_000 == 0)) for i in range(9_000)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"page {i}" for i in range(9_000)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert mixing.mix_sources(docs, (1,)).count() == 0
    assert outliers.judge_quality(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors, 10).count() == 0
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("count", [12, 29, 60])
def test_junk_is_rejected_in_sources_of_any_size(spark, count):
    words = "the quick brown fox jumps over a lazy dog while seven small birds watch from one old tree".split()
    draw = random.Random(count)
    rows = [("en", "web", " ".join(draw.choices(words, k=200))) for _ in range(80)]
    rows += [("en", None, " ".join(draw.choices(words, k=200))) for _ in range(count)]
    rows += [("en", "few", " ".join(draw.choices(words, k=200))) for _ in range(count)]
    rows += [("en", "few", " ".join(w + "###" for w in draw.choices(words, k=200))), ("xx", "one", "#### " * 30 + " ".join(words * 4))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    kept = {r.doc_id: r.kept for r in outliers.judge_quality(docs).collect()}
    assert len(kept) == len(rows) and not kept[len(rows) - 1] and not kept[len(rows) - 2]
    assert all(kept[i] for i in range(len(rows) - 2))


def test_names_that_only_mention_a_sidebar_lose_no_article(spark):
    # Made-up pages.
    story = "<article><h2 id='social-effects'>Effects</h2><p>the long story</p><div class='related-work'>and more</div></article>"
    around = ["page has-sidebar", "site no-comments", "sidebar", "comments"]
    rows = [(i, f"https://{i}.example/", f"<body><div class='{name}'>{story}</div></body>") for i, name in enumerate(around)]
    rows.append((9, "https://9.example/", f"<body>{story}<div class='related-posts'>next</div><div id='cookie-notice'>ok</div></body>"))
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"Effects the long story and more"} and len(found) == 5
