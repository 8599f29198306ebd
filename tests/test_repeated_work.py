"""Jobs do heavy work once, and repeated tasks change nothing (rows are made up)."""

from __future__ import annotations

import re

from tripyard.plans import jobs, layout, marts, reconcile
from tripyard.plans.warehouse import Warehouse


def test_growth_reads_each_service_once(spark, small_dir):
    growth = marts.quarterly_revenue_growth(Warehouse(spark, small_dir).trip_facts())
    plan = growth._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet .*green_trips", plan)) == 1
    assert len(re.findall(r"FileScan parquet .*yellow_trips", plan)) == 1


def test_outcomes_move_each_trip_once_whatever_its_key(spark, scratch):
    columns = "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, source_file string"
    time = "timestamp_ntz'2021-03-01 10:00:00' + make_dt_interval(0, 0, 0, id)"
    shared = spark.range(600).selectExpr("2", "null", f"if(id < 3, null, timestamp_ntz'2021-03-01 10:00:00' + make_dt_interval(0, 0, id div 4))", "1", "1", "'a'")
    single = spark.range(50).selectExpr("1", time, time, "if(id = 7, 99, 1)", "1", "if(id = 8, null, 'b')")
    twice = single.limit(20)
    no_vendor = spark.range(40).selectExpr("null", "null", time, "1", "1", "'c'")
    rows = shared.union(single).union(twice).union(no_vendor)
    rows.toDF(*[c.split()[0] for c in columns.split(", ")]).write.parquet(f"{scratch}/trips")
    trips, zones = spark.read.schema(columns).parquet(f"{scratch}/trips"), spark.createDataFrame([(1, "Here", "One")], "locationid long, borough string, zone string")

    outcomes = reconcile.row_outcomes(trips, "green", zones)
    plan = outcomes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    rejected = outcomes.where("outcome <> 'loaded'")
    counts = {r.source_file: r[2:] for r in reconcile.outcome_counts(trips, rejected, "Green").collect()}
    assert counts == {"a": (600, 0, 599, 0, 1), "b": (68, 0, 19, 1, 48), None: (2, 0, 1, 0, 1), "c": (40, 40, 0, 0, 0)}
    kept = outcomes.where("outcome = 'loaded' AND source_file = 'a'").first()
    assert str(kept.lpep_dropoff_datetime) == "2021-03-01 10:00:00"


def test_second_layout_query_writes_nothing(spark, small_dir, monkeypatch):
    first = jobs.vendors_in_dropoff_period(spark, small_dir).collect()
    monkeypatch.setattr(layout, "publish_table", None)
    assert sorted(map(str, jobs.vendors_in_dropoff_period(spark, small_dir).collect())) == sorted(map(str, first))


def test_database_load_reads_back_in_parallel(spark, small_dir):
    loaded = jobs.load_trips_to_database(spark, small_dir)
    month = spark.read.parquet(f"{small_dir}/green_trips.parquet").where("source_file LIKE '%2019-10%'")
    assert loaded.rdd.getNumPartitions() == 8
    assert loaded.count() == month.count() > 0
