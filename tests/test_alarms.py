"""Episodes of invalid requests against a plain replay of each client's requests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from corolla.sources.tables import SCHEMAS, read_table
from corolla.streaming.alarms import HISTORY, invalid_episodes, stream_client_alarms

START = datetime(2026, 5, 1)


def replay(requests) -> list[tuple]:
    """Episodes of (request_id, received_at, client_id, invalid) rows, one request after the other."""
    clients, found = {}, []
    for number, at, client, invalid in sorted(requests, key=lambda r: (r[1], r[0])):
        if client is None:
            continue
        latest, episode = clients.setdefault(client, ([], []))
        latest.append(invalid)
        if episode:
            episode[0][4] += invalid
            if not any(latest[-5:]):
                episode.pop()[3] = at
        elif sum(latest[-5:]) >= 3:
            episode.append([number, client, at, None, 1])
            found.append(episode[0])
    return sorted(map(tuple, found))


def made_up(seed: int, n: int) -> list[tuple]:
    """Requests whose clients fail for a while now and then; some share a time, some have no client."""
    rng, failing, rows = random.Random(seed), {}, []
    for i in rng.sample(range(10 * n), n):
        client = rng.choice(["a", "a", "a", "A", "b ", "b", None])
        if rng.random() < 0.1:
            failing[client] = not failing.get(client)
        rows.append((i, START + timedelta(seconds=len(rows) // 3), client, rng.random() < (0.7 if failing.get(client) else 0.1)))
    return rows


def test_episodes_equal_a_replay(spark):
    for seed, stretch in ((1, 7), (2, 10), (3, 100_000)):
        rows = made_up(seed, 1500)
        expected = replay(rows)
        assert len(expected) > 5
        random.Random(seed).shuffle(rows)
        assert sorted(map(tuple, invalid_episodes(spark.createDataFrame(rows, HISTORY), stretch).collect())) == expected
    assert invalid_episodes(spark.createDataFrame([], HISTORY)).count() == 0


def test_restarts_retries_and_order_change_nothing(spark, scratch):
    # the bodies are made up for the test
    good = '{"sepalLength": 5, "sepalWidth": 3, "petalLength": 1, "petalWidth": 1}'
    rows = made_up(4, 600)
    arrivals = [(i, client, None, at, "[]" if invalid else good) for i, at, client, invalid in rows]
    retries = [(i, client, None, at + timedelta(minutes=9), body) for i, client, _, at, body in arrivals[::7]]
    arrivals += retries
    random.Random(5).shuffle(arrivals)
    for part in range(3):
        spark.createDataFrame(arrivals[part::3], SCHEMAS["predict_requests"]).coalesce(2).write.mode("append").parquet(f"{scratch}/source")
        found = stream_client_alarms(spark, scratch, f"{scratch}/source", f"{scratch}/out", max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == replay(rows)


def test_whole_table(spark, small):
    from corolla.plans.requests import checked_requests

    checked = checked_requests(read_table(spark, small, "predict_requests")).selectExpr(
        "request_id", "received_at", "client_id", "reason is not null")
    assert sorted(map(tuple, stream_client_alarms(spark, small).collect())) == replay(map(tuple, checked.collect()))
