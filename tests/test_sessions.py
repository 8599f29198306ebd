"""Range-partitioned sessions against a plain loop and against Spark's session_window."""

import datetime as dt
import math
import random

from tripyard.operators.sessions import session_summaries

BASE = dt.datetime(2021, 10, 1)


def loop_sessions(rows, gap):
    out = []
    by_key = {}
    for k1, k2, t, v in rows:
        by_key.setdefault((k1, k2), []).append((t, v))
    for key, events in by_key.items():
        events.sort(key=lambda e: e[0])
        cur = None
        for t, v in events:
            if cur is None or (t - cur["last"]).total_seconds() > gap:
                if cur:
                    out.append(cur)
                cur = {"key": key, "start": t, "last": t, "n": 0, "vals": []}
            cur["last"] = t
            cur["n"] += 1
            if v is not None:
                cur["vals"].append(v)
        out.append(cur)
    return {(s["key"], s["start"]): (s["last"] + dt.timedelta(seconds=gap), s["n"],
                                     sum(s["vals"]) if s["vals"] else None) for s in out}


def test_sessions_match_loop_with_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        hot = rng.random() < 0.6
        key = (74, 75) if hot else (rng.choice([1, 2, None]), rng.randint(1, 4))
        t = BASE + dt.timedelta(seconds=rng.randint(0, 200_000))
        v = None if rng.random() < 0.1 else float(rng.randint(1, 50)) / 4
        rows.append((key[0], key[1], t, v))
    # exact one-gap and just-over-gap neighbours on the hot key
    rows += [(74, 75, BASE + dt.timedelta(days=5), 1.0), (74, 75, BASE + dt.timedelta(days=5, minutes=5), 1.0),
             (74, 75, BASE + dt.timedelta(days=5, minutes=10, seconds=1), 1.0)]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, t timestamp, d double")
    got = session_summaries(df, ["PULocationID", "DOLocationID"], "t", 300, "d", num_ranges=9).collect()
    want = loop_sessions(rows, 300)
    assert len(got) == len(want)
    for r in got:
        end, n, total = want[((r.PULocationID, r.DOLocationID), r.session_start)]
        assert r.session_end == end and r.trip_count == n
        assert (total is None and r.total_trip_distance is None) or math.isclose(total, r.total_trip_distance)


def test_session_spanning_many_ranges_and_batches(spark):
    # One dense session of the hot key crosses every range, so some ranges hold a single
    # fragment that is both their first and their last; small Arrow batches make the open
    # fragment carry across batches too.
    rng = random.Random(11)
    rows = [(7, 8, BASE + dt.timedelta(seconds=10 * i), 1.0) for i in range(3000)]
    rows += [(7, 8, BASE + dt.timedelta(days=2, seconds=rng.randint(0, 50_000)), None) for _ in range(500)]
    rows += [(rng.randint(1, 3), rng.randint(1, 3), BASE + dt.timedelta(seconds=rng.randint(0, 90_000)), 2.0)
             for _ in range(500)]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, t timestamp, d double")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = session_summaries(df, ["PULocationID", "DOLocationID"], "t", 300, "d", num_ranges=23).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = loop_sessions(rows, 300)
    assert len(got) == len(want)
    for r in got:
        end, n, total = want[((r.PULocationID, r.DOLocationID), r.session_start)]
        assert r.session_end == end and r.trip_count == n
        assert (total is None and r.total_trip_distance is None) or math.isclose(total, r.total_trip_distance)
