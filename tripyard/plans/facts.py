"""Fact tables: staged trips enriched with pickup and dropoff zones and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import calendar_columns
from tripyard.operators.relational import bounded_broadcast

TRIP_FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "pickup_year", "pickup_quarter", "pickup_year_qtr", "pickup_month", "previous_pickup_year_qtr",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
]

FHV_FACT_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "pickup_year", "pickup_quarter", "pickup_year_qtr", "pickup_month", "previous_pickup_year_qtr",
    "sr_flag", "affiliated_base_number",
]


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones a trip may start or end in: every zone whose borough is not ``Unknown``."""
    return dim.where(F.col("borough") != "Unknown").select("locationid", "borough", "zone")


def join_zone_roles(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner-join the zones twice, as pickup and as dropoff; a miss on either drops the trip.

    The dimension is broadcast (behind a row bound), so the large side is never shuffled.
    """
    zones = bounded_broadcast(known_zones(dim))
    pu = zones.select(
        F.col("locationid").alias("_pu_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    do = zones.select(
        F.col("locationid").alias("_do_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")
    )
    out = trips.join(pu, F.col("pickup_locationid") == F.col("_pu_id"), "inner")
    out = out.join(do, F.col("dropoff_locationid") == F.col("_do_id"), "inner")
    return out.drop("_pu_id", "_do_id")


def trip_facts(green_staged: DataFrame, yellow_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Union staged green and yellow trips tagged by service, keep trips whose zones are both
    known, and add zone names and calendar columns.  A trip id may repeat across services."""
    trips = green_staged.withColumn("service_type", F.lit("Green")).unionByName(
        yellow_staged.withColumn("service_type", F.lit("Yellow"))
    )
    enriched = join_zone_roles(trips, dim).withColumns(calendar_columns("pickup_datetime"))
    return enriched.select(*TRIP_FACT_COLUMNS)


def fhv_facts(fhv_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips with both zones known, zone names and calendar columns."""
    enriched = join_zone_roles(fhv_staged, dim).withColumns(calendar_columns("pickup_datetime"))
    return enriched.select(*FHV_FACT_COLUMNS)
