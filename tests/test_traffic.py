"""Trips under way, travel times between zones, and predicted durations, on made-up trips."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tripyard.plans import durations, traffic

DAY = dt.datetime(2021, 3, 1)
FACTS = "service_type string, pickup_locationid bigint, dropoff_locationid bigint, pickup_datetime timestamp, dropoff_datetime timestamp"


def test_a_trip_of_days_counts_on_every_date(spark):
    hour = dt.timedelta(hours=1)
    rows = [("Green", 1, 2, DAY + 23 * hour, DAY + 73 * hour), ("Green", 1, 2, DAY + 23 * hour, DAY + 24 * hour), ("Green", 1, 2, DAY + 24 * hour, DAY + 25 * hour),
            ("Green", 1, 2, DAY + 72 * hour, DAY + 72 * hour), ("Green", 1, 2, DAY + 74 * hour, DAY + 75 * hour), ("Yellow", 1, 2, DAY, DAY + hour)]
    got = {(r.service_type, r.trip_date.day): (r.trips_started, r.peak_trips, r.peak_time, round(r.avg_trips, 6)) for r in traffic.trips_under_way(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {("Green", 1): (2, 2, DAY + 23 * hour, round(2 / 24, 6)), ("Green", 2): (1, 2, DAY + 24 * hour, round(25 / 24, 6)),
                   ("Green", 4): (1, 1, DAY + 72 * hour, round(2 / 24, 6)), ("Yellow", 1): (1, 1, DAY, round(1 / 24, 6))}


def test_chains_of_trips_equal_shortest_paths(spark):
    draw, zones = random.Random(3), 30
    pairs = [(a, b, draw.randrange(60, 3000)) for a in range(zones) for b in draw.sample(range(zones), 2)] + [(100, 101, 50), (101, 102, 50)]
    rows = [("Green", a, b, DAY, DAY + dt.timedelta(seconds=s + extra)) for a, b, s in pairs for extra in (-10, 0, 35)]
    facts = spark.createDataFrame(rows + [("Green", 1, 2, DAY, DAY), ("Green", 5, 5, DAY, DAY + dt.timedelta(1))], FACTS)
    got = {(r.pickup_locationid, r.dropoff_locationid): (r.travel_seconds, r.legs, r.trips) for r in traffic.complete_times(traffic.direct_times(facts)).collect()}
    direct = {}
    for a, b, s in pairs:
        if a != b:
            direct.setdefault((a, b), []).extend([s - 10, s, s + 35])
    best = {k: (float(np.median(v)), 1) for k, v in direct.items()}
    nodes = {n for k in best for n in k}
    for mid in nodes:
        for a in nodes:
            for b in nodes - {a}:
                if (a, mid) in best and (mid, b) in best:
                    chain = tuple(x + y for x, y in zip(best[a, mid], best[mid, b]))
                    best[a, b] = min(best.get((a, b), chain), chain)
    expected = {k: (*v, 0) for k, v in best.items()} | {k: (float(np.median(v)), 1, len(v)) for k, v in direct.items()}
    assert got == expected and max(legs for _, legs, _ in got.values()) > 2


def test_durations_are_learned_from_earlier_trips(spark):
    draw, rows = random.Random(5), []
    for i in range(1500):
        miles, zone = draw.uniform(0.3, 12), draw.choice([1, 2])
        at = DAY + dt.timedelta(minutes=37 * i)
        seconds = int(240 * miles**0.8 * (1.6 if zone == 1 else 1) * draw.uniform(0.9, 1.1))
        rows.append(("Green", f"t{i}", at, at + dt.timedelta(seconds=seconds), zone, 3, 1, None if i % 50 == 0 else miles))
    schema = "service_type string, tripid string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_locationid bigint, dropoff_locationid bigint, passenger_count bigint, trip_distance double"
    facts = spark.createDataFrame(rows, schema)
    found = durations.predict_later_trips(facts, "2021-03-25")
    assert found.count() == facts.where("pickup_datetime >= '2021-03-25'").count() > 100
    off = found.select(F.percentile(F.abs(F.col("predicted_seconds") / F.col("actual_seconds") - 1), F.lit(0.5)), F.min("predicted_seconds")).first()
    assert off[0] < 0.12 and off[1] > 0
    assert durations.predict_later_trips(facts, "2020-01-01").count() == 0
