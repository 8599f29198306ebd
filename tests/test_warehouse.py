"""The whole warehouse build: dependency order, reruns, and blocked publication."""

import pytest
from pyspark.sql import functions as F

from tripyard.plans import jobs, marts
from tripyard.plans.warehouse import PublicationBlocked, Warehouse


def test_build_reports_every_model_and_reruns_identically(spark, small_dir):
    first = {r.model: (r.layer, r.kind, r.rows) for r in jobs.build_trip_marts(spark, small_dir).collect()}
    assert list(first) == [
        "stage_green_trips", "stage_yellow_trips", "stage_fhv_trips", "zone_dimension", "trip_facts", "fhv_trip_facts",
        "monthly_zone_revenue", "quarterly_revenue_growth", "monthly_fare_percentiles", "fhv_route_duration_p90",
        "recent_trips",
    ]
    assert first["stage_green_trips"][:2] == ("staging", "view")
    assert first["trip_facts"][:2] == ("core", "table")
    assert first["trip_facts"][2] > 0
    second = {r.model: (r.layer, r.kind, r.rows) for r in jobs.build_trip_marts(spark, small_dir).collect()}
    assert second == first


def test_null_total_blocks_the_mart(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    facts = wh.trip_facts().withColumn("total_amount", F.lit(None).cast("decimal(18,2)"))
    with pytest.raises(PublicationBlocked):
        wh.publish_revenue_mart(marts.monthly_zone_revenue(facts))
