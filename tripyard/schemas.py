"""Declared schemas for every boundary: landed trip files, staged models and messages.

Column order follows the files as published by the city, which matters for CSV.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Green monthly trip file, 20 columns in file order.
GREEN_TRIPS = _schema(
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TimestampType()),
    ("lpep_dropoff_datetime", TimestampType()),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", IntegerType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", IntegerType()),
    ("trip_type", IntegerType()),
    ("congestion_surcharge", DoubleType()),
)

# Yellow monthly trip file: 18 core columns, then airport_fee (added in 2021).
YELLOW_CORE = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
)
YELLOW_TRIPS = StructType(YELLOW_CORE.fields + [StructField("airport_fee", DoubleType(), True)])

# For-hire trips as landed from CSV by a loose reader: times are text, ids doubles.
FHV_LANDED = _schema(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", StringType()),
    ("dropOff_datetime", StringType()),
    ("PUlocationID", DoubleType()),
    ("DOlocationID", DoubleType()),
    ("SR_Flag", DoubleType()),
    ("Affiliated_base_number", StringType()),
)

# High-volume for-hire trips.
HVFHV_TRIPS = _schema(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampType()),
    ("dropoff_datetime", TimestampType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("SR_Flag", StringType()),
)

# Zone lookup.
TAXI_ZONES = _schema(
    ("locationid", LongType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("service_zone", StringType()),
)

# A broker record as a Kafka source delivers it.
BROKER_RECORD = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Delimited ride message fields, by position.
DELIMITED_RIDE = _schema(
    ("vendor_id", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", FloatType()),
    ("payment_type", IntegerType()),
    ("total_amount", FloatType()),
)

# Avro ride key and value records (no field nullable).
AVRO_RIDE_KEY = _schema(("vendor_id", IntegerType()))
AVRO_RIDE_VALUE = _schema(
    ("vendor_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", FloatType()),
    ("payment_type", IntegerType()),
    ("total_amount", FloatType()),
)

SERVICE_SCHEMAS = {"green": GREEN_TRIPS, "yellow": YELLOW_TRIPS}
