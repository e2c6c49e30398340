"""Extracts the main text of web pages.

Where a page marks one article, the mark-up decides: the article's blocks are
kept, without menus, adverts, forms and the like.  Comments and teasers are no
such article.  Pages without one, or with several, are compared with the others
of their host: a passage that stands on several pages of the whole host is
boilerplate, and what is left of a page is its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.repeats import hash_words, window_hashes
from paddock.llm.tables import read_table, store

# Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template textarea title svg iframe object select".split())
# Elements around the article, or inside it, that are not part of it.
ASIDE = frozenset("nav header footer aside form button dialog menu".split())
# Words that tell the same of any element, if its class, id or role consists of them.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer comment comments reply replies share sharing social related "
    "newsletter subscribe".split()
)
# Words that may stand beside those without changing what they say.
PLAIN_WORDS = frozenset(
    "area bar block box button buttons container content form inner item items left link links list main outer page panel post posts "
    "right section site slot top bottom unit widget wrap wrapper".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())
# Articles that only point to another page.
TEASER_WORDS = frozenset("teaser teasers card cards preview previews excerpt excerpts snippet snippets".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img br".split()
)

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# A passage of this many words on this many pages of a host is boilerplate.
PASSAGE_WORDS = 6
PASSAGE_PAGES = 3


def name_words(attributes: str) -> list[set[str]]:
    """The words of each name in an element's class, id and role."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    return [set(re.findall("[a-z]+", name)) for name in names.split()]


def is_aside(names: list[set[str]]) -> bool:
    """Whether a whole name says that an element is no part of the text; ``has-sidebar`` or ``related-work`` does not."""
    return any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS for words in names)


def text_blocks(html: str, by_name: bool = True) -> list[tuple[int, str]]:
    """The visible blocks of a page in order, each with the number of the marked article it stands in, or 0.

    If names alone leave nothing of a page, they stand around its text, so the
    page is read again without them.
    """
    blocks: list[tuple[int, str]] = []
    articles = 0
    parts: list[str] = []
    # Open elements: name, whether their content is left out, the article they belong to.
    open_: list[tuple[str, bool, int]] = [("", False, 0)]

    def end_block() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((open_[-1][2], text))
        parts.clear()

    at = 0
    while match := TAG.search(html, at):
        if not open_[-1][1]:
            parts.append(html[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
            if open_[-1][0] == "p" and not match[1]:
                open_.pop()
        if match[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == name:
                    if name not in INLINE or not any(x[0] not in INLINE for x in open_[depth:]):
                        del open_[depth:]
                    break
            continue
        if name in SILENT:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in EMPTY:
            names = name_words(match[3]) if match[3] and name not in HEADINGS else []
            left_out = open_[-1][1] or name in ASIDE and not (name == "header" and open_[-1][2] > 0)
            if name == "article":
                left_out = left_out or any(words & COMMENT_WORDS for words in names)
            elif name not in ("html", "body", "main"):
                left_out = left_out or by_name and is_aside(names)
            article = open_[-1][2]
            if not article and (name == "main" or name == "article" and not any(words & TEASER_WORDS for words in names)):
                articles += 1
                article = articles
            open_.append((name, left_out, article))
    if not open_[-1][1]:
        parts.append(html[at:])
    end_block()
    return blocks if blocks or not by_name else text_blocks(html, by_name=False)


def marked_article(blocks: list[tuple[int, str]]) -> str | None:
    """The text of the one marked article that has any; None if there is no such article or more than one."""
    if len({article for article, _ in blocks if article}) != 1:
        return None
    return " ".join(text for article, text in blocks if article)


def page_passages(blocks: list[str]) -> tuple[list[str], np.ndarray]:
    """The words of a page, and the hash of the passage that starts at each."""
    words = [word for block in blocks for word in block.split()]
    return words, window_hashes(hash_words([word.encode() for word in words]), PASSAGE_WORDS).view(np.int64)


def without_passages(blocks: list[str], repeated: np.ndarray) -> str:
    """The text of a page without the words of repeated passages."""
    words, passages = page_passages(blocks)
    kept = np.ones(len(words), bool)
    starts = np.flatnonzero(np.isin(passages, repeated))
    for step in range(PASSAGE_WORDS):
        kept[starts + step] = False
    return " ".join(word for word, keep in zip(words, kept) if keep)


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``id, url, text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A null or empty page, or one
    without text, has an empty text.  Passages repeated inside a marked article
    stay.  A page without such a mark and without a readable host is compared
    with the other pages that lack one.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    @F.arrow_udf("struct<text:string,blocks:array<string>>")
    def parse(texts: pa.Array) -> pa.Array:
        articles, others = [], []
        for text in texts.to_pylist():
            blocks = text_blocks(text)
            articles.append(marked_article(blocks))
            others.append(None if articles[-1] is not None else [block for _, block in blocks])
        return pa.StructArray.from_arrays([pa.array(articles, pa.string()), pa.array(others, pa.list_(pa.string()))], ["text", "blocks"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(page_passages(blocks)[1]) for blocks in batch.column("blocks").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("host").take(rows), pa.array(np.concatenate([np.empty(0, np.int64), *found]))],
                ["id", "host", "passage"],
            )

    @F.arrow_udf("string")
    def strip(blocks: pa.Array, repeated: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), repeated)
        return pa.array([without_passages(b, r.values.to_numpy() if r.is_valid else np.empty(0, np.int64)) for b, r in pairs], pa.string())

    # Stored, so that every page is parsed once.
    read = store(rows.select("id", "url", parse("html").alias("page")).select("id", "url", "page.*"), "parsed-pages")
    unmarked = read.where("text is null").withColumn("host", F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))))
    kind = pages.schema[id].dataType.simpleString()
    found = unmarked.select("id", "host", "blocks").mapInArrow(passages, f"id {kind}, host string, passage long")
    repeated = found.groupBy("host", "passage").agg(F.count("*").alias("n")).where(F.col("n") >= PASSAGE_PAGES)
    of_page = found.join(repeated, ["host", "passage"], "left_semi").groupBy("host", "id").agg(F.collect_set("passage").alias("repeated"))
    of_page = of_page.select(F.col("host").alias("of_host"), F.col("id").alias("of_id"), "repeated")
    compared = unmarked.join(of_page, (F.col("host") == F.col("of_host")) & F.col("id").eqNullSafe(F.col("of_id")), "left").select(
        "id", "url", strip("blocks", "repeated").alias("text")
    )
    return read.where("text is not null").select("id", "url", "text").union(compared).withColumnRenamed("id", id)


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, with its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
