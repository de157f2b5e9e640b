"""Visits to the web shop against a plain walk over all events, in batches and across restarts."""

import datetime as dt
import random

import pandas as pd
import pytest

from ledgerframe import jobs
from ledgerframe.streaming import sessions

START = dt.datetime(2024, 5, 1)
PAUSE = dt.timedelta(minutes=30)


def expected_visits(events):
    """``events`` are (event_id, ts, user_id, event_type)."""
    known = sorted((e for e in events if e[1] is not None and e[2] is not None), key=lambda e: e[1])
    visits, latest = {}, {}
    for event_id, ts, user, kind in known:
        if user not in latest or ts - visits[latest[user]][0] > PAUSE:
            latest[user] = (user, ts)
            visits[latest[user]] = [ts, set(), set()]
        visit = visits[latest[user]]
        visit[0] = ts
        visit[1].add(event_id)
        if kind == "purchase":
            visit[2].add(event_id)
    return {(*key, end, len(ids), len(bought)) for key, (end, ids, bought) in visits.items() if known[-1][1] - end > PAUSE}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_of_the_event_table(spark, data_root, folder):
    events = pd.read_parquet(f"{data_root}/{folder}/events.parquet", columns=["event_id", "ts", "user_id", "event_type"])
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in events.astype(object).values.tolist()]
    found = jobs.stream_user_sessions(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, found)) == sorted(expected_visits(rows))


def test_visits_over_batches_and_restarts(spark, scratch):
    random.seed(1)
    minutes = sorted(random.choices(range(0, 3000, 5), k=400))
    events = [(i % 390, START + dt.timedelta(minutes=m), random.choice([1, 2, 3, None]), random.choice(["purchase", "view"]), 0.0, None) for i, m in enumerate(minutes)]
    # A pause of exactly 30 minutes goes on with the visit, a longer one doesn't.
    late = START + dt.timedelta(days=3)
    events += [(900 + i, late + t, 7, "view", 0.0, None) for i, t in enumerate([PAUSE * 0, PAUSE, 2 * PAUSE + dt.timedelta(milliseconds=1), 9 * PAUSE])]
    arrived = f"{scratch}/events"
    for start in range(0, len(events), 101):
        batch = events[start : start + 101]
        spark.createDataFrame(batch + batch[:3], sessions.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(arrived)
        stream = spark.readStream.schema(sessions.EVENT_SCHEMA).parquet(arrived)
        found = sessions.run_to_end(spark, stream, f"{scratch}/visits", state_partitions=3)
        assert sorted(map(tuple, found.collect())) == sorted(expected_visits([e[:4] for e in events[: start + 101]]))
