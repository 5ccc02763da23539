"""Streaming sessions against a plain pass over each user's events; the events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from millrace.streaming import sessions
from millrace.streaming.jobs import parquet_stream


def expected(rows: list[tuple]) -> set[tuple]:
    users: dict = {}
    for event, ts, user, kind in {row for row in rows if row[1] and row[2] is not None}:
        users.setdefault(user, []).append((ts, kind))
    found = set()
    for user, events in users.items():
        events.sort(key=lambda e: e[0])
        start = 0
        for i in range(1, len(events) + 1):
            if i == len(events) or events[i][0] - events[i - 1][0] > dt.timedelta(minutes=30):
                part = events[start:i]
                found.add((user, part[0][0], part[-1][0], len(part), sum(k == "purchase" for _, k in part)))
                start = i
    return found


def test_sessions_are_right_after_late_and_repeated_events_and_restarts(spark, scratch):
    rng = random.Random(8)
    begin = dt.datetime(1969, 12, 31, 20)
    rows = [
        (i, begin + dt.timedelta(seconds=rng.choice([0, 1, 1800]) + 60 * rng.randint(0, 3000)), rng.choice([1, 2, 3, None]), rng.choice(["view", "purchase", "Purchase", None]))
        for i in range(300)
    ]
    rows += [(500, begin, 9, "view"), (501, begin + dt.timedelta(minutes=30), 9, "view"), (502, begin + dt.timedelta(minutes=60, microseconds=1), 9, "view")]
    rows += [(1, None, 1, "view"), (None, begin, 7, None), (None, begin, 7, None), (500, begin, 9, "purchase")]
    rng.shuffle(rows)
    seen = []
    for part in range(3):
        arriving = rows[part::3] + rng.sample(seen, min(len(seen), 30))
        seen += arriving
        spark.createDataFrame(arriving, sessions.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sessions.follow_events(parquet_stream(spark, f"{scratch}/in", sessions.EVENT_SCHEMA, files_per_batch=1), f"{scratch}/state")
        got = {tuple(row) for row in sessions.current_sessions(spark, f"{scratch}/state").collect()}
        assert got == expected(seen)


def test_sessions_of_a_folder_match_a_pass_over_its_events(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "events.parquet")).select("event_id", "ts", "user_id", "event_type").collect()
    got = {tuple(row) for row in sessions.streaming_user_sessions(spark, odd).collect()}
    assert got == expected([tuple(row) for row in rows]) and len(got) > 100
