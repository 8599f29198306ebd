"""Staging models: typed, renamed and deduplicated trips, and the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    MONEY,
    parse_timestamp,
    payment_description,
    source_month,
    surrogate_key,
    timestamp_text,
)
from tripyard.operators.relational import dedupe_first

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]

# Raw columns both taxi services carry into the staged rows.
RAW_STAGED_COLUMNS = ["RatecodeID", "PULocationID", "DOLocationID", "store_and_fwd_flag", "passenger_count",
                      "trip_distance", *MONEY_COLUMNS, "payment_type"]

TIME_COLUMNS = {"green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
                "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime")}


def stage_trips(raw: DataFrame, service: str, dev_limit: int | None = None) -> DataFrame:
    """Stage raw green or yellow trips.

    Rows without a vendor are dropped.  Rows sharing vendor and pickup time keep one
    survivor: the earliest dropoff, then every other column ascending, nulls last, so the
    survivor does not depend on file order.  ``tripid`` hashes vendor and pickup time.
    Codes become BIGINT, money and distance DECIMAL(18,2); a missing payment type becomes
    0 and is described from the raw code.  Yellow trips have trip type 1; neither
    service reports an e-hail fee.
    """
    pickup, dropoff = TIME_COLUMNS[service]
    keys = ["VendorID", pickup]
    order = [dropoff] + [c for c in raw.columns if c not in ("VendorID", pickup, dropoff)]
    # Rows that tie on every column up to the last one staged give the same staged row,
    # so the ordering stops there and unused trailing columns never reach the shuffle.
    used = set(RAW_STAGED_COLUMNS) | ({"trip_type"} if service == "green" else set())
    order = order[: max(i for i, c in enumerate(order) if c in used) + 1]
    with_vendor = raw.where(F.col("VendorID").isNotNull()).select(*keys, *order)
    trips = dedupe_first(with_vendor, keys, order)
    trip_type = F.col("trip_type").cast("bigint") if service == "green" else F.lit(1).cast("bigint")
    staged = trips.select(
        surrogate_key(F.col("VendorID"), timestamp_text(pickup)).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").try_cast(MONEY).alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[F.col(c).try_cast(MONEY).alias(c) for c in MONEY_COLUMNS[:5]],
        F.lit(0).cast(MONEY).alias("ehail_fee"),
        *[F.col(c).try_cast(MONEY).alias(c) for c in MONEY_COLUMNS[5:]],
        F.coalesce(F.col("payment_type"), F.lit(0)).cast("bigint").alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
    )
    if dev_limit is not None:
        staged = dev_sample(staged, dev_limit)
    return staged


def dev_sample(staged: DataFrame, n: int = 100) -> DataFrame:
    """Development build: the first ``n`` staged rows by trip id (off by default)."""
    return staged.orderBy("tripid", "pickup_datetime").limit(n)


FHV_STAGED_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "sr_flag", "affiliated_base_number",
]


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips: drop rows without a base, parse times, add a trip id.

    There is no dedupe, so repeated rows stay and ``tripid`` is not unique.
    """
    pickup = parse_timestamp("pickup_datetime")
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        surrogate_key(F.col("dispatching_base_num"), timestamp_text(pickup)).alias("tripid"),
        F.col("dispatching_base_num"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        pickup.alias("pickup_datetime"),
        parse_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("bigint").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def normalize_fhv_landing(raw: DataFrame) -> DataFrame:
    """Type a landed for-hire file: parse both time texts, missing location ids become 0."""
    return raw.select(
        F.col("dispatching_base_num"),
        parse_timestamp("pickup_datetime").alias("pickup_datetime"),
        parse_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        F.coalesce(F.col("PUlocationID").cast("bigint"), F.lit(0).cast("bigint")).alias("PUlocationID"),
        F.coalesce(F.col("DOlocationID").cast("bigint"), F.lit(0).cast("bigint")).alias("DOlocationID"),
        F.col("SR_Flag").cast("double").alias("SR_Flag"),
        F.col("Affiliated_base_number"),
        source_month("source_file").alias("source_month"),
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup as a dimension; the service zone ``Boro`` is renamed ``Green``."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        F.col("borough"),
        F.col("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )
