"""Streams over user events: sessions, follow-up events and users who have gone silent.

Events arrive in any order and some arrive twice.  The answers do not depend on
that: what is kept of the events seen so far are first and last times, which can
be merged in any order and any number of times, so a late or a replayed batch
needs no special treatment.  These summaries are stored by day, and a batch
rewrites only the days that its events fall on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from paddock.session import fresh_dir
from paddock.sources.tables import overwrite_partitions, read_table, table_exists, touched_partitions

SESSION_PAUSE_MINUTES = 30
FOLLOW_UP_MINUTES = 60
SILENCE_HOURS = 24

FILES_PER_BATCH = 1000


def seconds(text_or_column: str | Column) -> Column:
    return F.unix_micros(text_or_column) / 1_000_000


def stream_events(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The events of a Parquet table as a stream, some files at a time; rows without a time are left out.

    ``path`` is a pattern, which also matches a table that is a single file.
    """
    stored = spark.read.parquet(path).schema
    events = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return events.withColumn("ts", F.col("ts").cast("timestamp")).where("ts IS NOT NULL")


def keep_first_and_last(events: DataFrame, keys: Sequence[str], folder: str) -> StreamingQuery:
    """Keep the first and last time of each key and day in ``folder``/days; returns the running query."""
    table = f"{folder}/days"

    def extremes(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", *keys).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = extremes(batch.select("day", *keys, F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))).persist()
        try:
            if table_exists(spark, table):
                new_and_old = touched_partitions(read_table(spark, table, new.schema), new, "day").unionByName(new)
                overwrite_partitions(extremes(new_and_old), table, "day")
            else:
                overwrite_partitions(new, table, "day")
        finally:
            new.unpersist()

    dated = events.withColumn("day", F.unix_date(F.to_date("ts")))
    return (
        dated.writeStream.foreachBatch(fold).option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True).start()
    )


def start_user_sessions(events: DataFrame, folder: str, pause_minutes: int = SESSION_PAUSE_MINUTES) -> StreamingQuery:
    """Summarize events for :func:`read_user_sessions`; returns the running query.

    Events of one user in the same slot, as long as a pause, always belong together.
    """
    slot = F.floor(seconds("ts") / (60 * pause_minutes)).alias("slot")
    return keep_first_and_last(events.where("user_id IS NOT NULL").select("ts", "user_id", slot, "event_id"),
                               ["user_id", "slot", "event_id"], folder)


def read_user_sessions(spark: SparkSession, folder: str, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """The sessions of all events taken in so far; a pause of more than ``pause_minutes`` starts a new one."""
    events = read_table(spark, f"{folder}/days")
    # A user has few slots, however many events fall into them, so even the busiest fits a window.
    slots = events.groupBy("user_id", "slot").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = seconds("first_ts") - seconds(F.lag("last_ts").over(in_order))
    begins = F.when(F.coalesce(pause > 60 * pause_minutes, F.lit(True)), F.col("first_ts"))
    slots = slots.withColumn("begins", begins).select(
        "user_id", "slot", "last_ts", F.last("begins", ignorenulls=True).over(in_order).alias("session_start")
    )
    ends = slots.groupBy("user_id", "session_start").agg(F.max("last_ts").alias("session_end"))
    counts = events.join(slots.drop("last_ts"), ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.countDistinct("event_id").alias("events")
    )
    return ends.join(counts, ["user_id", "session_start"]).select("user_id", "session_start", "session_end", "events")


def stream_user_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions of every user, from events that stream in."""
    folder = fresh_dir(spark, "user-sessions")
    start_user_sessions(stream_events(spark, f"{raw_dir}/events*.parquet"), folder).awaitTermination()
    return read_user_sessions(spark, folder)


def start_idle_users(events: DataFrame, folder: str) -> StreamingQuery:
    """Summarize events for :func:`read_idle_users`; returns the running query."""
    return keep_first_and_last(events.select("ts", "user_id"), ["user_id"], folder)


def read_idle_users(spark: SparkSession, folder: str, hours: int = SILENCE_HOURS) -> DataFrame:
    """Every silence of more than ``hours`` in the events taken in so far, each once.

    The latest event of all, also of one without a user, tells the time.  A silence
    of a day or more begins with the last event of some day, so one row for each
    user and day is enough.
    """
    if hours < 24:
        raise ValueError("a silence has to last a day at least")
    days = read_table(spark, f"{folder}/days")
    now = days.agg(F.max("last_ts").alias("now"))
    following = F.lead("first_ts").over(Window.partitionBy("user_id").orderBy("day"))
    last = days.where("user_id IS NOT NULL").withColumn("following", following).crossJoin(F.broadcast(now))
    silence = seconds(F.coalesce("following", "now")) - seconds("last_ts")
    return last.where(silence > 3600 * hours).select("user_id", F.col("last_ts").alias("silent_since"))


def stream_idle_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users who went silent for more than a day, from events that stream in."""
    folder = fresh_dir(spark, "idle-users")
    start_idle_users(stream_events(spark, f"{raw_dir}/events*.parquet"), folder).awaitTermination()
    return read_idle_users(spark, folder)


def start_follow_ups(events: DataFrame, later_events: DataFrame, folder: str, minutes: int = FOLLOW_UP_MINUTES,
                     lateness: str | None = None) -> StreamingQuery:
    """Join each event with the later ones of its user within ``minutes``; returns the running query.

    ``lateness`` is how late an event may arrive, such as ``2 days``.  Spark then
    forgets events that nothing can follow any more, and leaves out what arrives
    later still.  Without it every event is remembered, and none is left out.
    """
    first = events.where("user_id IS NOT NULL").select("user_id", "event_id", F.col("ts").alias("event_ts"))
    later = later_events.select(F.col("user_id").alias("of_user"), F.col("event_id").alias("follow_id"), F.col("ts").alias("follow_ts"))
    if lateness:
        first, later = first.withWatermark("event_ts", lateness), later.withWatermark("follow_ts", lateness)
    within = F.expr(f"follow_ts > event_ts AND follow_ts <= event_ts + INTERVAL {int(minutes)} MINUTES")
    joined = first.join(later, (F.col("user_id") == F.col("of_user")) & within).drop("of_user")
    return (
        joined.writeStream.format("parquet").option("path", f"{folder}/pairs")
        .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start()
    )


def read_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs found so far; events that arrived twice count once."""
    schema = "user_id bigint, event_id bigint, event_ts timestamp, follow_id bigint, follow_ts timestamp"
    return spark.read.schema(schema).parquet(f"{folder}/pairs").distinct()


def stream_follow_up_events(spark: SparkSession, raw_dir: str, first: str = "view", later: str = "purchase") -> DataFrame:
    """Each view with the purchases that the same user made within the next hour, as both stream in."""
    folder, path = fresh_dir(spark, "follow-ups"), f"{raw_dir}/events*.parquet"
    start_follow_ups(
        stream_events(spark, path).where(F.col("event_type") == first),
        stream_events(spark, path).where(F.col("event_type") == later),
        folder,
    ).awaitTermination()
    return read_follow_ups(spark, folder)


# --- stated in SQL (DuckDB dialect), for checking -----------------------------------

USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, ts, event_id,
         coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTES, true) AS is_start
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, n"""

FOLLOW_UP_EVENTS_SQL = """
SELECT DISTINCT a.user_id, a.event_id, a.ts AS event_ts, b.event_id AS follow_id, b.ts AS follow_ts
FROM events a JOIN events b ON b.user_id = a.user_id AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 60 MINUTES
WHERE a.event_type = 'view' AND b.event_type = 'purchase'"""

IDLE_USERS_SQL = """
WITH times AS (SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, ts AS silent_since FROM times
QUALIFY coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts), (SELECT max(ts) FROM events)) > ts + INTERVAL 24 HOURS"""
