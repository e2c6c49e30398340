"""Finds and masks personal data with DataFrame functions only.

Patterns propose spans, checks on their digits confirm them (Luhn for cards,
mod 97 for bank accounts), and words close by raise a span's score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

# Characters before and behind a span in which its context words are looked for.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.6
# Matches of one text that are collected together.
BLOCK = 128


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``present`` is a cheap test that every text with a match passes.  The
    patterns never try a start inside a run they have already rejected, and
    never give characters back, so a very long run costs one pass.
    """

    name: str
    present: str
    pattern: str
    context: str
    score: float
    always: bool = True


# Spans of these kinds are always reported.
BASE_KINDS = (
    Kind(
        "email",
        r"@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"mail|contact|write",
        0.9,
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"(?:[0-9][ -]?){12}", r"[0-9](?:[ -]?[0-9])++", r"card|visa|credit|pay", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"phone|tel|call|mobile|fax", 0.7),
)

# Spans of these kinds need a checksum or a context word, and give way to the kinds above.
FURTHER_KINDS = (
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}[ A-Z0-9]",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        r"iban|account|bank|konto|compte|cuenta",
        0.8,
        always=False,
    ),
    Kind(
        "national_id",
        r"[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"ssn|social security|tax id",
        0.4,
        always=False,
    ),
    Kind(
        "local_phone",
        r"[0-9]{3}[ -][0-9]{4}",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9-])",
        r"phone|tel|call|mobile|fax",
        0.4,
        always=False,
    ),
)

SPAN = "array<struct<start:bigint,rank:int,kind:string,stop:bigint,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Remainder of an account number: its first four characters go last, letters count from 10."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        value = F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step)


def _is_valid(kind: str, found: Column) -> Column:
    """The check that a match has to pass."""
    if kind == "ip":
        part = "0*(?:[0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return _mod_97(found) == 1
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""

    def cut(held: Column) -> Column:
        last = F.floor(F.greatest(F.size(held) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(held, i * BLOCK + 1, F.lit(BLOCK)))

    return _with(items, cut)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of one kind, in code points; the end is exclusive.

    Each match comes with the text since the last one and the characters behind
    it, so no match needs a walk through the whole text.  Spans are collected
    block by block, because an array is copied whenever it grows.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    behind = F.regexp_extract_all(text, F.lit(f"{kind.pattern}(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))
    matches = F.zip_with(found, behind, lambda f, b: F.struct(f.alias("found"), b.alias("behind")))
    # The piece behind the last match has no partner.
    pieces = F.zip_with(F.split(text, kind.pattern, -1), matches, lambda a, m: F.struct(a.alias("before"), m.alias("match")))
    none = F.array().cast(SPAN)

    def add(state: Column, piece: Column) -> Column:
        match = piece["match"]["found"]
        start = state["at"] + F.length(piece["before"])
        stop = start + F.length(match)
        ahead = F.right(F.concat(state["ahead"], piece["before"]), F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(ahead, match, piece["match"]["behind"]))
        score = F.least(F.lit(1.0), F.when(near.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0) + kind.score)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), stop.alias("stop"), score.alias("score")
        )
        spans = F.when(_is_valid(kind.name, match), F.concat(state["spans"], F.array(span).cast(SPAN)))
        return F.struct(
            stop.alias("at"),
            F.right(F.concat(ahead, match), F.lit(CONTEXT_CHARS)).alias("ahead"),
            spans.otherwise(state["spans"]).alias("spans"),
        )

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["ahead"].alias("ahead"), none.alias("spans"))
        return F.aggregate(
            block, start, add,
            lambda new: F.struct(new["at"].alias("at"), new["ahead"].alias("ahead"), F.concat(state["spans"], new["spans"]).alias("spans")),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("ahead"), none.alias("spans"))
    whole = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    spans = F.aggregate(_in_blocks(whole), start, add_block, lambda state: state["spans"])
    if not kind.always:
        spans = F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.present), spans).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the column ``spans``: personal data in every whole text, ordered by place.

    A span holds start and end (exclusive) in code points, kind and score.  A
    null or empty text has none.  Base kinds may overlap each other; further
    kinds are left out where they overlap a base kind.  Row-wise, no shuffle.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base, more = "__base_spans", "__more_spans"
    found = docs.withColumns({
        base: F.concat(*(_spans(whole, kind, i) for i, kind in enumerate(BASE_KINDS))),
        more: F.concat(*(_spans(whole, kind, i) for i, kind in enumerate(FURTHER_KINDS, len(BASE_KINDS)))),
    })
    apart = F.filter(
        more,
        lambda new: ~F.exists(base, lambda old: (old["start"] < new["stop"]) & (new["start"] < old["stop"])),
    )
    return found.withColumn(spans, F.array_sort(F.concat(F.col(base), apart))).drop(base, more)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put the kind in brackets, such as [EMAIL], in the place of every span; other text stays.

    Overlapping spans become one mask, named for the first.  Null texts stay null.
    """
    spans = "__spans"

    def mask_block(state: Column, block: Column) -> Column:
        """Mask the spans of a block in the piece of text that holds them, so that none needs a walk through all of it."""
        begin = state["at"]
        length = F.greatest(begin, F.array_max(F.transform(block, lambda span: span["stop"]))) - begin

        def mask(piece: Column) -> Column:
            def add(inner: Column, span: Column) -> Column:
                before = F.substring(piece, (inner["at"] - begin + 1).cast("int"), (span["start"] - inner["at"]).cast("int"))
                masked = F.struct(
                    span["stop"].alias("at"),
                    F.concat(inner["out"], before, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"),
                )
                inside = F.struct(F.greatest(inner["at"], span["stop"]).alias("at"), inner["out"].alias("out"))
                return F.when(span["start"] >= inner["at"], masked).otherwise(inside)

            return F.aggregate(
                block, F.struct(begin.alias("at"), F.lit("").alias("out")), add,
                lambda new: F.struct(new["at"].alias("at"), F.concat(state["out"], new["out"]).alias("out")),
            )

        return _with(F.substring(text, (begin + 1).cast("int"), length.cast("int")), mask)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        _in_blocks(F.col(spans)),
        start,
        mask_block,
        lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))),
    )
    found = find_personal_data(docs, text, spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).drop(spans)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: a count for each base kind and the places of all spans."""

    def places(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
            ),
            ",",
        )

    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *(
            F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(kind.name)), False))
            .cast("long")
            .alias(f"n_{kind.name}")
            for kind in BASE_KINDS
        ),
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
