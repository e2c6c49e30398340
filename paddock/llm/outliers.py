"""Quality rules: fixed limits, then robust multivariate outliers in each language and source.

The usual mean and covariance are pulled towards the very texts they should
expose.  The minimum-covariance-determinant estimate uses only the most central
part of each group: measure every text's distance, keep the nearest three
quarters, estimate again from these, and repeat.  Where this ends depends on
where it starts, so it is done from two starts, and the estimate with the smaller
determinant counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, store

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Share of a group that its estimate rests on, and how often it is refined.
CENTRAL_SHARE = 0.75
REFINEMENTS = 4

# A group with fewer texts is judged by the estimate of the wider group around it: a source by that of
# its language, a language by that of the whole corpus.  Only a corpus with fewer texts has no estimate.
LEAST_ROWS = 30

# One start takes the texts without any extreme statistic, the other every third text, drawn by hash.
STARTS = (0, 1)
DRAWN = 3

# A text is rejected if its squared distance exceeds this: in a normal group of six statistics, one
# text in some ten million.
FARTHEST = 45.0

# Middle of the chi-squared distribution with six degrees of freedom.
CHI_SQUARED_MEDIAN = 5.348

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_distinct long"

# The statistics that are compared: transformed so that clean texts lie in a compact cloud, each with
# the least spread that counts as a real difference.
STATISTICS: dict[str, tuple[str, float]] = {
    "length_of_words": ("ln((word_chars + 50) / (n_words + 10))", 0.06),
    "symbols": ("sqrt(n_symbols / (word_chars + 50))", 0.04),
    "repeated_lines": ("sqrt(n_dup_lines / (n_words + 50))", 0.04),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 50))", 0.10),
    "capitals": ("sqrt(n_upper / (word_chars + 50))", 0.06),
    "variety": ("ln((n_distinct + 20) / pow(n_words + 20, 0.85))", 0.15),
}


def count_text(text: bytes) -> tuple[int, ...]:
    """Counts over one whole text, in the order of COUNTS."""
    words = text.split()
    solid = text.translate(None, WHITE_SPACE)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        once: set = set()
        twice = {w for w in windows if w in once or once.add(w)}
        inside = np.zeros(len(words), bool)
        starts = np.flatnonzero(np.fromiter((w in twice for w in windows), bool, len(windows)))
        for step in range(3):
            inside[starts + step] = True
        repeated = int(inside.sum())
    return (
        len(words),
        len(solid.decode(errors="replace")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(solid) - len(solid.translate(None, UPPER)),
        len(set(words)),
    )


def text_counts(text: str) -> Column:
    @F.arrow_udf(f"struct<{', '.join(f'{n}:{t}' for n, t in (c.split() for c in COUNTS.split(', ')))}>")
    def count(texts: pa.Array) -> pa.Array:
        columns = zip(*(count_text(t or b"") for t in texts.cast(pa.binary()).to_pylist()))
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 7, names)

    return count(F.col(text))


def _distance() -> Column:
    """Squared Mahalanobis distance of the statistics from the group's centre."""
    size = len(STATISTICS)
    away = [F.col(name) - F.col("centre")[i] for i, name in enumerate(STATISTICS)]
    terms = [
        away[i] * away[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)
    ]
    return sum(terms[1:], terms[0])


def _estimates(central: DataFrame, groups: list[str]) -> DataFrame:
    """Centre and inverse covariance of each group, from sums that Spark adds up in parts."""
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = central.groupBy(*groups).agg(
        F.array(*(F.avg(n) for n in names)).alias("centre"),
        F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)).alias("covariance"),
    )
    least = np.array([spread for _, spread in STATISTICS.values()]) ** 2

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverses, spreads = [], []
            for values in frame["covariance"]:
                matrix = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, values):
                    matrix[i, j] = matrix[j, i] = value
                matrix += np.diag(least)
                inverses.append(np.linalg.inv(matrix).ravel())
                spreads.append(np.linalg.slogdet(matrix)[1])
            yield frame.drop(columns="covariance").assign(inverse=inverses, log_determinant=spreads)

    schema = ", ".join([*(f"{g} {central.schema[g].dataType.simpleString()}" for g in groups), "centre array<double>", "inverse array<double>", "log_determinant double"])
    return store(sums.mapInPandas(invert, schema), "group-estimates")


def _with_estimates(rows: DataFrame, estimates: DataFrame, groups: list[str]) -> DataFrame:
    renamed = estimates.withColumnsRenamed({g: f"__{g}" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups]
    return rows.join(renamed, same, "left").drop(*(f"__{g}" for g in groups))


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts, the fixed rules' verdict and the outlier verdict for every document.

    Returns ``id``, the counts of whole texts, ``base_failed`` (too few words or
    too many repeated ones), ``distance`` and ``kept``.  Only documents that
    pass the fixed rules shape a group's estimate.  A null group value is a
    group of its own; a null text counts as empty.  Small groups are judged by
    the wider group around them.
    """
    keys = [f"group_{i}" for i in range(len(groups))]
    counted = docs.select(F.col(id).alias("id"), *(F.col(g).alias(k) for g, k in zip(groups, keys)), text_counts(text).alias("c"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = store(counted.select("id", *keys, "c.*").withColumn("base_failed", failed), "text-counts").withColumns(
        {name: F.expr(formula) for name, (formula, _) in STATISTICS.items()}
    )
    # Every text is judged within the narrowest group that is large enough; depth 0 is the whole corpus.
    sizes = rows.groupBy(*keys).agg(F.count_if(~F.col("base_failed")).alias("rows"))
    depth = F.lit(0)
    for wide in range(1, len(keys) + 1):
        depth = F.when(F.sum("rows").over(Window.partitionBy(*keys[:wide])) >= LEAST_ROWS, wide).otherwise(depth)
    sized = _with_estimates(rows, store(sizes.select(*keys, depth.alias("depth")), "group-depths"), keys)
    within = ["depth", *keys]
    rows = sized.withColumns({k: F.when(F.col("depth") > i, F.col(k)) for i, k in enumerate(keys)})
    judging = store(rows.select(*within).distinct(), "judging-groups").withColumn("judges", F.lit(True))
    members = sized.where("not base_failed").withColumn("depth", F.explode(F.array(*map(F.lit, range(len(keys) + 1)))))
    members = members.withColumns({k: F.when(F.col("depth") > i, F.col(k)) for i, k in enumerate(keys)})
    passed = _with_estimates(members, judging, within).where("judges").drop("judges")
    ranges = passed.groupBy(*within).agg(
        F.count("*").alias("rows"),
        *(F.percentile_approx(n, F.array(F.lit(0.1), F.lit(0.9)), 1_000).alias(f"{n}_range") for n in STATISTICS),
    ).where(F.col("rows") >= LEAST_ROWS)
    inside = F.lit(True)
    for n in STATISTICS:
        inside = inside & F.col(n).between(F.col(f"{n}_range")[0], F.col(f"{n}_range")[1])
    drawn = F.pmod(F.xxhash64("id"), F.lit(DRAWN)) == 0
    begun = _with_estimates(passed, ranges, within).where("rows is not null").withColumn("start", F.explode(F.array(*map(F.lit, STARTS))))
    estimates = _estimates(begun.where(F.when(F.col("start") == 0, inside).otherwise(drawn)), ["start", *within])
    from_starts = passed.withColumn("start", F.explode(F.array(*map(F.lit, STARTS))))
    for _ in range(REFINEMENTS):
        measured = _with_estimates(from_starts, estimates, ["start", *within]).where("centre is not null").withColumn("distance", _distance())
        limits = store(
            measured.groupBy("start", *within).agg(F.percentile_approx("distance", CENTRAL_SHARE, 1_000).alias("limit")), "central-limits"
        )
        measured = measured.drop("centre", "inverse", "log_determinant")
        estimates = _estimates(_with_estimates(measured, limits, ["start", *within]).where("distance <= limit"), ["start", *within])
    tightest = estimates.groupBy(*within).agg(F.min_by(F.struct("centre", "inverse"), F.struct("log_determinant", "start")).alias("best"))
    estimates = store(tightest.select(*within, "best.*"), "group-estimates")
    spread = _with_estimates(passed, estimates, within).withColumn("distance", _distance())
    scale = store(
        spread.groupBy(*within).agg(
            F.greatest(F.percentile_approx("distance", 0.5, 1_000) / CHI_SQUARED_MEDIAN, F.lit(1.0)).alias("scale")
        ),
        "distance-scales",
    )
    measured = _with_estimates(rows, estimates, within).withColumn("distance", _distance())
    distance = F.col("distance") / F.col("scale")
    return _with_estimates(measured, scale, within).select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= FARTHEST, F.lit(True))).alias("kept"),
        distance.alias("distance"),
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for all documents, by language and source."""
    return judge_quality(read_table(spark, folder, "documents"))
