"""Sketch-based reports stay within their stated error against exact brute force."""

import math

from pyspark.sql import functions as F

from tripyard.plans import jobs


def test_approx_fare_percentiles_within_rank_error(spark, medium_dir):
    approx = {(r.service_type, r.pickup_year, r.pickup_month): r
              for r in jobs.approx_monthly_fare_percentiles(spark, medium_dir).collect()}
    facts = jobs.Warehouse(spark, medium_dir).trip_facts()
    from tripyard.plans.marts import valid_fares
    groups = {}
    for r in valid_fares(facts).select("service_type", "pickup_year", "pickup_month",
                                       F.col("fare_amount").cast("double").alias("f")).collect():
        groups.setdefault((r.service_type, r.pickup_year, r.pickup_month), []).append(r.f)
    assert approx.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for p, name in ((0.97, "p97"), (0.95, "p95"), (0.90, "p90")):
            lo = max(0, math.floor((p - 0.01) * (n - 1)))
            hi = min(n - 1, math.ceil((p + 0.01) * (n - 1)))
            got = getattr(approx[key], name)
            assert got in values and values[lo] <= got <= values[hi], (key, name)


def test_approx_distinct_within_five_percent(spark, medium_dir):
    got = {(r.service, r.pickup_month): r.locations for r in jobs.approx_distinct_pickup_locations(spark, medium_dir).collect()}
    y = spark.read.parquet(f"{medium_dir}/yellow_trips.parquet").select(
        F.lit("yellow").alias("s"), F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("m"), "PULocationID")
    g = spark.read.parquet(f"{medium_dir}/green_trips.parquet").select(
        F.lit("green").alias("s"), F.trunc(F.to_date("lpep_pickup_datetime"), "month").alias("m"), "PULocationID")
    exact = {(r.s, r.m): r.n for r in y.union(g).groupBy("s", "m").agg(F.count_distinct("PULocationID").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_route_p90_within_rank_error(spark, medium_dir):
    from tripyard.plans.marts import with_trip_duration

    approx = {(r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid): r.trip_duration_p90
              for r in jobs.approx_route_duration_p90(spark, medium_dir).collect()}
    groups = {}
    for r in with_trip_duration(jobs.Warehouse(spark, medium_dir).fhv_facts()).collect():
        key = (r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid)
        groups.setdefault(key, []).append(float(r.trip_duration))
    assert approx.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        lo, hi = math.floor(0.89 * (n - 1)), min(n - 1, math.ceil(0.91 * (n - 1)))
        assert approx[key] in values and values[lo] <= approx[key] <= values[hi], key
