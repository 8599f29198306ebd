"""Ad-hoc reports over raw trip tables.

Each report is written so Spark can push its period filter into the Parquet scan (the
filter compares raw timestamps, not derived dates) and reduces rows before any sort or
join: bands are one conditional aggregate, top-k lists sort only per-task candidates,
and zone lookups are broadcast behind a row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    base_id,
    date_range_filter,
    days_between,
    ntz,
    parse_timestamp,
    seconds_between,
    truncate_time,
)
from tripyard.operators.relational import (
    bounded_broadcast,
    join_lookup,
    rows_at_max,
    top_k,
    union_common,
    with_position,
)
from tripyard.sources.files import sql_over_view

# Distance bands in miles: an edge value belongs to the lower band.
DISTANCE_BANDS = [
    ("up_to_1", None, 1.0),
    ("1_to_3", 1.0, 3.0),
    ("3_to_7", 3.0, 7.0),
    ("7_to_10", 7.0, 10.0),
    ("over_10", 10.0, None),
]


def distance_bands(trips: DataFrame, pickup: str, dropoff: str, start: str, end: str) -> DataFrame:
    """Trips per distance band among trips that start and end within [start, end].

    One scan with one conditional count per band; every band is reported, even at 0.
    """
    lo, hi = ntz(start), ntz(end)
    period = trips.where(
        (F.col(pickup) >= lo) & (F.col(pickup) <= hi) & (F.col(dropoff) >= lo) & (F.col(dropoff) <= hi)
    )
    d = F.col("trip_distance")
    counts = []
    for name, low, high in DISTANCE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (d > low)
        if high is not None:
            cond = cond & (d <= high)
        counts.append(F.count_if(d.isNotNull() & cond).alias(name))
    totals = period.agg(*counts)
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("band"), F.col(n).alias("trips")) for n, _, _ in DISTANCE_BANDS]))
        .alias("b")
    ).select("b.band", "b.trips")


def longest_trip_day(trips: DataFrame, pickup: str) -> DataFrame:
    """Pickup dates of the trips with the largest distance (ties can give several dates)."""
    return rows_at_max(trips, "trip_distance").select(
        F.to_date(pickup).alias("pickup_date"), F.col("trip_distance")
    ).distinct()


def top_pickup_zones(trips: DataFrame, zones: DataFrame, pickup: str, day: str, min_total: float = 200.0) -> DataFrame:
    """Pickup zone names whose total amount on ``day`` exceeds ``min_total``, by trip count.

    Trips whose location is missing from the lookup keep a null zone, which forms its own
    group.
    """
    names = bounded_broadcast(zones.select(F.col("locationid").alias("_zid"), F.col("zone")))
    day_trips = trips.where(date_range_filter(pickup, day, day)).select("PULocationID", "total_amount")
    grouped = (
        day_trips.join(names, F.col("PULocationID") == F.col("_zid"), "left")
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("double")).alias("total_amount_sum"))
        .where(F.col("total_amount_sum") > min_total)
    )
    ranked = with_position(grouped, [F.col("trips").desc(), F.col("zone").asc_nulls_last()])
    return ranked.select("position", "zone", "trips", "total_amount_sum")


def largest_tips_from_zone(
    trips: DataFrame, zones: DataFrame, pickup: str, pickup_zone: str, start: str, end: str, k: int = 5
) -> DataFrame:
    """Dropoff zones of the ``k`` largest tips on trips from ``pickup_zone`` in the period."""
    names = bounded_broadcast(zones.select(F.col("locationid").alias("_zid"), F.col("zone")))
    origin_ids = bounded_broadcast(zones.where(F.col("zone") == pickup_zone).select(F.col("locationid").alias("_oid")))
    from_zone = trips.where(date_range_filter(pickup, start, end)).join(
        origin_ids, F.col("PULocationID") == F.col("_oid"), "left_semi"
    )
    named = from_zone.join(names, F.col("DOLocationID") == F.col("_zid"), "left").select(
        F.col("zone").alias("dropoff_zone"), F.col("tip_amount")
    )
    order = [F.col("tip_amount").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()]
    return top_k(named, order, k).select("position", "dropoff_zone", "tip_amount")


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-null pickup location ids."""
    return trips.agg(F.count_distinct("PULocationID").alias("locations"))


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included)."""
    return trips.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def trip_row_counts(trips: DataFrame) -> DataFrame:
    """All rows, rows with a vendor, and all rows in millions."""
    return trips.agg(F.count(F.lit(1)).alias("all_rows"), F.count("VendorID").alias("vendor_rows")).withColumn(
        "all_rows_millions", F.col("all_rows") / F.lit(1_000_000.0)
    )


def latest_dropoffs_in_period(trips: DataFrame, dropoff: str, start: str, end: str, k: int = 100) -> DataFrame:
    """The ``k`` latest dropoff times whose date lies in [start, end], newest first."""
    rows = trips.where(date_range_filter(dropoff, start, end)).select(F.col(dropoff).cast("timestamp").alias(dropoff))
    return top_k(rows, [F.col(dropoff).desc()], k).select("position", dropoff)


def trip_preview(trips: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return trips.limit(n)


def monthly_trips_all_services(yellow: DataFrame, green: DataFrame, fhv: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Trips and zero-distance trips per service and pickup month, from all four services.

    The services are unioned on three columns and aggregated once.
    """
    parts = [
        yellow.select(F.lit("yellow").alias("service"), F.col("tpep_pickup_datetime").cast("timestamp").alias("t"),
                      F.col("trip_distance").alias("d")),
        green.select(F.lit("green").alias("service"), F.col("lpep_pickup_datetime").cast("timestamp").alias("t"),
                     F.col("trip_distance").alias("d")),
        fhv.select(F.lit("fhv").alias("service"), parse_timestamp("pickup_datetime").alias("t"),
                   F.lit(None).cast("double").alias("d")),
        hvfhv.select(F.lit("fhvhv").alias("service"), F.col("pickup_datetime").cast("timestamp").alias("t"),
                     F.lit(None).cast("double").alias("d")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.where(F.col("t").isNotNull())
        .groupBy("service", F.trunc(F.to_date("t"), "month").alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.when(F.col("service").isin("yellow", "green"), F.count_if(F.col("d") == 0)).alias("zero_distance_trips"),
        )
    )


def approx_distinct_pickup_locations(yellow: DataFrame, green: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup locations per service and pickup month (HyperLogLog++)."""
    rows = yellow.select(F.lit("yellow").alias("service"), F.col("tpep_pickup_datetime").alias("t"), "PULocationID") \
        .unionByName(green.select(F.lit("green").alias("service"), F.col("lpep_pickup_datetime").alias("t"), "PULocationID"))
    return rows.groupBy("service", F.trunc(F.to_date("t"), "month").alias("pickup_month")).agg(
        F.approx_count_distinct("PULocationID", rsd).alias("locations")
    )


def shared_trip_columns(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows on the columns they share, with their own pickup and dropoff
    times renamed to ``pickup_datetime``/``dropoff_datetime`` and a lower-case service tag."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
    return union_common({"green": g, "yellow": y}, tag="service_type")


LOCATION_REVENUE_PARTS = [
    ("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"), ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"), ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"), ("congestion_surcharge", "congestion_surcharge"),
]


LOCATION_REVENUE_SQL = """
SELECT PULocationID AS revenue_zone,
       date_trunc('MONTH', CAST(pickup_datetime AS TIMESTAMP)) AS revenue_month,
       service_type,
       {sums},
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM {view}
GROUP BY 1, 2, 3
"""


def monthly_location_revenue(green: DataFrame, yellow: DataFrame, view: str = "trips_data") -> DataFrame:
    """Monthly revenue per pickup location id and service from every raw row, as Spark
    SQL over a session view of both services' shared columns."""
    sums = ",\n       ".join(f"sum({src}) AS revenue_monthly_{name}" for name, src in LOCATION_REVENUE_PARTS)
    return sql_over_view(shared_trip_columns(green, yellow), view, LOCATION_REVENUE_SQL.format(sums=sums, view=view))


def hourly_zone_revenue(trips: DataFrame, pickup: str, since: str) -> DataFrame:
    """Revenue and trips per pickup hour and location since ``since``."""
    return (
        trips.where(F.col(pickup) >= ntz(since))
        .groupBy(
            truncate_time("hour", pickup).alias("hour"),
            F.col("PULocationID").alias("zone"),
        )
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue side by side per location, with the zone's details.

    The full outer join aligns two aggregates (sort-merge on hour and zone); the zone
    lookup is then a broadcast inner join.
    """
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full_outer")
    details = bounded_broadcast(zones.select(
        F.col("locationid").cast("bigint").alias("locationid"), "borough", F.col("zone").alias("zone_name"), "service_zone"))
    return both.join(details, F.col("zone").cast("bigint") == F.col("locationid"), "inner").select(
        "hour", "locationid", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
        "borough", "zone_name", "service_zone",
    )


def trips_on_day(trips: DataFrame, pickup: str, day: str) -> DataFrame:
    """Trips whose pickup falls on the calendar date ``day``."""
    return trips.where(date_range_filter(pickup, day, day)).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Longest duration as calendar days x 24, and as true elapsed hours."""
    return trips.agg(
        F.max(days_between(pickup, dropoff) * 24).cast("bigint").alias("day_hours"),
        F.max(seconds_between(pickup, dropoff) / F.lit(3600.0)).alias("elapsed_hours"),
    )


def least_frequent_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The pickup location with the fewest trips (ties to the smallest id), then its zone.

    The rarest id is found from the per-id counts first; only that one row is looked up.
    """
    counts = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    rarest = counts.agg(F.min(F.struct("trips", "PULocationID")).alias("r")).select("r.PULocationID", "r.trips") \
        .where(F.col("PULocationID").isNotNull())
    return join_lookup(rarest, zones, "PULocationID", "locationid", {"zone": "zone"}, how="left").select(
        "PULocationID", "trips", "zone")


def hvfhv_base_ids(hvfhv: DataFrame) -> DataFrame:
    """A short base id per high-volume trip, with its pickup and dropoff dates."""
    return hvfhv.select(
        base_id("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def trips_for_license(hvfhv: DataFrame, licence: str = "HL0103") -> DataFrame:
    """High-volume trips of one licence holder with times and locations."""
    return hvfhv.where(F.col("hvfhs_license_num") == licence).select(
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
    )
