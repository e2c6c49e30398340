"""Driver strength ratings from finishing order.

PageRank on the who-beat-whom graph is computed without materialising the
graph.  Every classified driver of a race points at every better-placed one,
so the rank a driver receives from a race is a suffix sum, over the
worse-placed entrants of that race, of ``score / out_weight``.  One iteration
is therefore a join of the scores onto the (cached, race-clustered) entries,
one range-framed window per race and a per-driver sum: linear in the number
of results, with no pair of drivers ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.state import DropHistory
from paddock.session import fresh_dir
from paddock.sources.tables import materialize, read_table, write_overwrite

DAMPING = 0.85

# The scores of so many drivers (16 bytes each) are sent to every task of a step.
FEW_DRIVERS = 5_000_000
ENTRIES_IN_PART = 2_000_000


def race_entries(results: DataFrame) -> DataFrame:
    """One row per classified driver and race with the best position held."""
    return (
        results.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("pos"))
    )


def pagerank_scores(entries: DataFrame, damping: float = DAMPING, tol: float = 1e-6,
                    max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """Stationary PageRank of the finishing-order graph.

    Edges run from each driver to every driver placed strictly ahead in the
    same race, weighted by the number of such races.  Dangling drivers (no
    out-edge) spread their score evenly over all nodes.

    With even spreading the stationary vector is proportional to the
    solution of ``y = 1 + damping * A y`` (A the column-normalised edge
    matrix), so the iteration needs no global sum per step: ``y`` is
    iterated lazily, written to the shared folder every ``check_every``
    steps (which also cuts the plan), and normalised once at the end.  Stops when the
    normalised scores each move by less than the share ``tol`` between
    checkpoints, and raises if they still move after ``max_iter`` steps.
    """
    spark = entries.sparkSession
    work = fresh_dir(spark, "pagerank")
    per_race = Window.partitionBy("race_id").orderBy("pos")
    better = F.count(F.lit(1)).over(per_race.rangeBetween(Window.unboundedPreceding, -1))
    worse = F.count(F.lit(1)).over(per_race.rangeBetween(1, Window.unboundedFollowing))
    counted = entries.select("race_id", "driver_id", "pos", better.alias("n_better"), worse.alias("n_worse"))
    nodes = (
        counted.where((F.col("n_better") > 0) | (F.col("n_worse") > 0))
        .groupBy("driver_id").agg(F.sum("n_better").cast("double").alias("out_w"))
    )
    nodes = materialize(nodes, f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id BIGINT, score DOUBLE")
    edges = materialize(
        counted.join(nodes, "driver_id")
        .select("race_id", "driver_id", "pos", "out_w"),
        f"{work}/edges",
    )
    # Placed and sorted once, in as many parts as there are cores while they are small.
    parts = spark.sparkContext.defaultParallelism + edges.count() // ENTRIES_IN_PART
    edges = edges.repartition(parts, "race_id").sortWithinPartitions("race_id", "pos").persist()
    y = nodes.select("driver_id", "out_w", F.lit(1.0).alias("y"))
    prev = None
    for i in range(max_iter):
        vec = y.select("driver_id", "y")
        if n <= FEW_DRIVERS:
            # The entries then stay where they are, race by race; only scores are shuffled.
            vec = F.broadcast(vec)
        joined = edges.join(vec, "driver_id")
        share = F.when(F.col("out_w") > 0, F.col("y") / F.col("out_w")).otherwise(0.0)
        inflow = F.sum(share).over(per_race.rangeBetween(1, Window.unboundedFollowing))
        y = (
            joined.select("driver_id", "out_w", F.coalesce(inflow, F.lit(0.0)).alias("inflow"))
            .groupBy("driver_id")
            .agg(F.first("out_w").alias("out_w"), F.sum("inflow").alias("inflow"))
            .select("driver_id", "out_w", (F.lit(1.0) + damping * F.col("inflow")).alias("y"))
        )
        if (i + 1) % check_every == 0:
            y = materialize(y, f"{work}/y-{i + 1}")
            if prev is not None and _normalised_change(y, prev) < tol:
                break
            prev = y
    else:
        raise RuntimeError(f"scores still move after {max_iter} steps")
    y = materialize(y, f"{work}/y-final")
    edges.unpersist()
    total = y.agg(F.sum("y")).first()[0]
    return y.select("driver_id", (F.col("y") / F.lit(total)).alias("score"))


def _normalised_change(y: DataFrame, prev: DataFrame) -> float:
    """Largest relative change of a score after scaling each vector to sum 1."""
    both = y.select("driver_id", "y").join(prev.select("driver_id", F.col("y").alias("p")), "driver_id")
    sums = both.agg(F.sum("y").alias("Y"), F.sum("p").alias("P")).first()
    return both.agg(
        F.max(F.abs(F.col("y") / F.lit(sums["Y"]) * F.lit(sums["P"]) / F.col("p") - 1))
    ).first()[0]


def driver_strength_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PageRank strength of every driver with a finishing-order edge."""
    scores = pagerank_scores(race_entries(DropHistory(spark, raw_dir).results))
    return scores.withColumn(
        "strength_rank", F.rank().over(Window.orderBy(F.col("score").desc()))
    )


# --- Season ratings from pairwise finishing order ----------------------------------------------

ELO_BASE = 1500.0
# Most points that a whole season can move a rating by, however many races it has.
SEASON_K = 160.0


def race_changes(rated: DataFrame, k: float = SEASON_K) -> DataFrame:
    """Adds ``change``, the rating change of each entrant of a race from pairwise finishing order.

    Each entrant plays every other entrant of the race: it scores 1 against
    those it finished ahead of, 0.5 on a tie and 0 otherwise, against an
    expectation from the rating gap.  The change is the mean of (score -
    expected), times the race's share of ``k``: a season's races share it
    equally.  The window holds one race, which is bounded by its entrants.
    """
    rows = rated.withColumn("__strength", F.pow(F.lit(10.0), F.col("rating") / 400.0))
    rivals = F.collect_list(F.struct("order", "__strength")).over(Window.partitionBy("race_id"))
    rows = rows.withColumn("__rivals", rivals)

    def won(rival: Column) -> Column:
        # An entrant among its own rivals ties with itself as expected, which adds nothing.
        score = F.when(F.col("order") < rival["order"], 1.0).when(F.col("order") == rival["order"], 0.5).otherwise(0.0)
        return score - F.col("__strength") / (F.col("__strength") + rival["__strength"])

    total = F.aggregate("__rivals", F.lit(0.0), lambda sum, rival: sum + won(rival))
    mean = total / F.nullif(F.size("__rivals") - 1, F.lit(0))
    return rows.withColumn("change", F.coalesce(F.lit(k) / F.col("season_races") * mean, F.lit(0.0))).drop("__strength", "__rivals")


def elo_entries(h: DropHistory) -> DataFrame:
    """One row per driver and race with a finishing order, with season and date."""
    races = h.raw_races_current().select("race_id", "race_year", "race_date")
    entries = (
        h.results.where(F.col("position_order").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id").agg(F.min("position_order").alias("order"))
        .join(races, "race_id", "inner")
    )
    held = entries.groupBy("race_year").agg(F.count_distinct("race_id").alias("season_races"))
    return entries.join(held, "race_year")


def elo_ratings(entries: DataFrame, k: float = SEASON_K, base: float = ELO_BASE) -> DataFrame:
    """Elo ratings with one rating period per season.

    Within a season every race is scored against the ratings the drivers
    held when the season began, so all races of a season are computed in
    parallel.  The season's changes are summed into the ratings that start the
    next season: one Spark job per season, which reads that season's entries
    only.  Each result row reports the rating before the race (the
    season-start rating plus earlier changes that season, in date order),
    the change and the rating after.
    """
    spark = entries.sparkSession
    work = fresh_dir(spark, "elo")
    write_overwrite(entries, f"{work}/entries", ["race_year"])
    entries = read_table(spark, f"{work}/entries", entries.schema)
    seasons = [r[0] for r in entries.select("race_year").distinct().orderBy("race_year").collect()]
    ratings = spark.createDataFrame([], "driver_id BIGINT, rating DOUBLE, starts ARRAY<STRUCT<race_year: INT, rating: DOUBLE>>")
    for season in seasons:
        rated = entries.where(F.col("race_year") == season).join(ratings.select("driver_id", "rating"), "driver_id", "left").withColumn(
            "rating", F.coalesce("rating", F.lit(base))
        )
        raced = race_changes(rated, k).groupBy("driver_id").agg(F.first("rating").alias("start"), F.sum("change").alias("change"))
        start = F.struct(F.lit(season).cast("int").alias("race_year"), F.col("start").alias("rating"))
        none = F.array().cast("array<struct<race_year:int,rating:double>>")
        ratings = ratings.join(raced, "driver_id", "full_outer").select(
            "driver_id",
            F.coalesce(F.col("start") + F.col("change"), F.col("rating")).alias("rating"),
            F.when(F.col("start").isNotNull(), F.concat(F.coalesce("starts", none), F.array(start))).otherwise(F.col("starts")).alias("starts"),
        )
        ratings = materialize(ratings, f"{work}/ratings-{season}")
    season_start = ratings.select("driver_id", F.explode("starts").alias("s")).select("driver_id", "s.race_year", "s.rating")
    w = Window.partitionBy("driver_id", "race_year").orderBy("race_date", "race_id")
    before = F.coalesce(F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    out = race_changes(entries.join(season_start, ["driver_id", "race_year"]), k).select(
        "race_id", "race_year", "race_date", "driver_id", F.col("order").alias("finish_order"),
        (F.col("rating") + before).alias("rating_before"), "change",
    )
    return out.withColumn("rating_after", F.col("rating_before") + F.col("change"))


def season_period_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elo rating of every driver with seasons as rating periods, reported for every race."""
    return elo_ratings(elo_entries(DropHistory(spark, raw_dir)))
