"""Queries whose output is not fixed row for row, checked by their laws instead."""

import json

from pyspark.sql import functions as F

from tripyard.plans import jobs
from tripyard.plans.warehouse import Warehouse
from tripyard.streaming import jobs as stream_jobs


def test_dataset_file_stats_account_for_every_row(spark, small_dir):
    stats = jobs.dataset_file_stats(spark, small_dir, n_files=4).collect()
    rows = spark.read.parquet(f"{small_dir}/yellow_trips.parquet").count()
    assert len(stats) == 4
    assert sum(r.rows for r in stats) == rows
    assert all(r.file_size > 0 for r in stats)


def test_green_json_publish_round_trips(spark, small_dir):
    published = stream_jobs.publish_green_trips_json(spark, small_dir).collect()
    source = spark.read.parquet(f"{small_dir}/green_trips.parquet").where(F.col("source_file").contains("2019-10"))
    assert len(published) == source.count()
    docs = sorted((json.loads(m.value) for m in published), key=lambda d: json.dumps(d, sort_keys=True))
    rows = sorted(
        ({
            "lpep_pickup_datetime": r.lpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S"),
            "lpep_dropoff_datetime": r.lpep_dropoff_datetime.strftime("%Y-%m-%d %H:%M:%S"),
            "PULocationID": None if r.PULocationID is None else str(r.PULocationID),
            "DOLocationID": None if r.DOLocationID is None else str(r.DOLocationID),
            "passenger_count": None if r.passenger_count is None else str(r.passenger_count),
            "trip_distance": r.trip_distance, "tip_amount": r.tip_amount,
        } for r in source.collect()),
        key=lambda d: json.dumps({**d, "trip_distance": None, "tip_amount": None}, sort_keys=True))
    assert all(m.key is None for m in published)
    for doc in docs:
        assert all(v is None or isinstance(v, str) for v in doc.values())
    got = sorted((d["lpep_pickup_datetime"], d["PULocationID"], float(d["trip_distance"])) for d in docs)
    want = sorted((d["lpep_pickup_datetime"], d["PULocationID"], d["trip_distance"]) for d in rows)
    assert got == want


def test_dev_sample_is_a_subset_of_staging(spark, small_dir):
    sample = jobs.staging_dev_sample(spark, small_dir)
    full = jobs.stage_green_trips(spark, small_dir)
    assert sample.count() == min(100, full.count())
    assert sample.exceptAll(full).count() == 0


def test_preview_returns_table_rows(spark, small_dir):
    preview = jobs.trip_preview(spark, small_dir, n=7)
    table = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    assert preview.count() == 7
    assert preview.exceptAll(table).count() == 0


def test_every_trip_is_loaded_or_rejected(spark, small_dir):
    report = jobs.trip_row_reconciliation(spark, small_dir).collect()
    assert all(r.raw_rows == r.no_vendor + r.superseded + r.unknown_zone + r.loaded for r in report)
    assert sum(r.loaded for r in report) == jobs.trip_facts(spark, small_dir).count()
    wh = Warehouse(spark, small_dir)
    for service in ("green", "yellow"):
        rejected = spark.table(wh.table_name(f"rejected_{service}_trips")).count()
        assert rejected == sum(r.raw_rows - r.loaded for r in report if r.service_type.lower() == service)


def test_mart_refresh_publishes_the_whole_mart_and_can_run_again(spark, small_dir):
    def published():
        return sorted(map(str, spark.table(Warehouse(spark, small_dir).table_name("monthly_zone_revenue")).collect()))

    whole = sorted(map(str, jobs.monthly_zone_revenue(spark, small_dir).collect()))
    first = sorted(map(str, jobs.revenue_mart_refresh(spark, small_dir).collect()))
    assert published() == whole
    assert sorted(map(str, jobs.revenue_mart_refresh(spark, small_dir).collect())) == first
    assert published() == whole
