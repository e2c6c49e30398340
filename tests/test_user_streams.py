"""User streams against SQL over the same events, and with events that arrive late, twice and in any order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from paddock.streaming import users
from tests.oracle import same_rows

CASES = [
    (users.stream_user_sessions, users.USER_SESSIONS_SQL),
    (users.stream_follow_up_events, users.FOLLOW_UP_EVENTS_SQL),
    (users.stream_idle_users, users.IDLE_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, data_root, folder, query, sql):
    ok, detail = same_rows(query(spark, str(data_root / folder)), str(data_root / folder), sql)
    assert ok, detail


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_order_and_repeats_of_arrival_do_not_matter(spark, tmp_path, monkeypatch, query, sql):
    """Events made up for the test, with pauses that are just as long as the limits and a microsecond longer."""
    monkeypatch.setattr(users, "FILES_PER_BATCH", 1)
    draw, rows = random.Random(7), []
    steps = [timedelta(minutes=30), timedelta(minutes=60), timedelta(hours=24), timedelta(minutes=1), timedelta(0)]
    for user in (1, 2, 3, None):
        at = datetime(2024, 1, 1, 23, 40)
        for _ in range(40):
            at += draw.choice(steps) + timedelta(microseconds=draw.choice([0, 0, 1]))
            rows.append((draw.randint(0, 99), at, user, draw.choice(["view", "purchase", "View", None])))
    rows += [(1, None, 1, "view"), *draw.sample(rows, 30)]
    draw.shuffle(rows)
    folder = str(tmp_path)
    for start in range(0, len(rows), 50):
        batch = spark.createDataFrame(rows[start : start + 50], "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string")
        batch.coalesce(1).write.mode("append").parquet(f"{folder}/events.parquet")
    ok, detail = same_rows(query(spark, folder), folder, sql)
    assert ok, detail
