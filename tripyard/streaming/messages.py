"""Broker messages: decoders and encoders for delimited, JSON and Avro ride records.

Every function maps a DataFrame with the broker record columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``) to another, so the same code runs
on a batch dump of a topic and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tripyard.functions.avro import from_framed_avro, to_framed_avro
from tripyard.functions.columns import (
    MONEY,
    decimal_from_text,
    float_from_text,
    from_epoch_millis,
    int_from_text,
    parse_timestamp,
    split_item,
    text_or_empty,
)
from tripyard.schemas import AVRO_RIDE_KEY, AVRO_RIDE_VALUE, BROKER_RECORD

RECORD_ID = ["topic", "partition", "offset"]
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


# Sources ----------------------------------------------------------------------------

def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               stream: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def file_source_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file pattern."""
    return path[:-1] + f"[{path[-1]}]" if path.endswith(".parquet") else path


def read_topic_dump(spark: SparkSession, path: str, topic: str | None = None, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic dumped as Parquet with the broker record columns.

    As a stream, the folder is read with the file source: each new file is a new set
    of records, and the checkpoint remembers which files were processed.
    """
    if stream:
        reader = spark.readStream.schema(BROKER_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(file_source_path(path))
    else:
        df = spark.read.parquet(path)
    df = df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    return df.where(F.col("topic") == topic) if topic is not None else df


def distinct_records(df: DataFrame) -> DataFrame:
    """Each broker record once: redelivered copies share (topic, partition, offset)."""
    return df.dropDuplicates(RECORD_ID)


# Delimited rides --------------------------------------------------------------------

DELIMITER = ", "


def decode_delimited(df: DataFrame) -> DataFrame:
    """Split the value on ``", "`` and type each position; a bad field is null on its own."""
    text = F.col("value").cast("string")

    def item(i: int) -> Column:
        return split_item(text, DELIMITER, i)

    return df.select(
        "partition",
        "offset",
        int_from_text(item(0)).alias("vendor_id"),
        parse_timestamp(item(1)).alias("tpep_pickup_datetime"),
        parse_timestamp(item(2)).alias("tpep_dropoff_datetime"),
        int_from_text(item(3)).alias("passenger_count"),
        float_from_text(item(4)).alias("trip_distance"),
        int_from_text(item(5)).alias("payment_type"),
        float_from_text(item(6)).alias("total_amount"),
    )


def encode_delimited(df: DataFrame, key: str | None, values: list[str | Column]) -> DataFrame:
    """String key and a value of fields joined by ``", "``; null is written as ``""``."""
    key_col = F.col(key).cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.concat_ws(DELIMITER, *[text_or_empty(v) for v in values]).alias("value"))


def ride_delimited_fields(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> list[Column]:
    return [
        F.col("VendorID"),
        F.date_format(pickup, TIME_TEXT),
        F.date_format(dropoff, TIME_TEXT),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("payment_type"),
        F.col("total_amount"),
    ]


# JSON rides and events --------------------------------------------------------------

JSON_RIDE_FIELDS = [
    ("vendor_id", "VendorID"), ("tpep_pickup_datetime", "tpep_pickup_datetime"),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime"), ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"), ("rate_code_id", "RatecodeID"), ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("pu_location_id", "PULocationID"), ("do_location_id", "DOLocationID"), ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"), ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"), ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"), ("congestion_surcharge", "congestion_surcharge"),
]

# Fields sent as JSON strings; the other ids and counts are sent as numbers.
JSON_STRING_FIELDS = {"vendor_id", "store_and_fwd_flag", "payment_type", "trip_distance", "fare_amount", "extra",
                      "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
                      "congestion_surcharge"}


def text_schema(names: list[str]) -> StructType:
    """Every field as text: numbers sent as strings or numbers are both kept."""
    return StructType([StructField(n, StringType(), True) for n in names])


def loose_json(value: Column, names: list[str]) -> Column:
    """Parse a JSON object with every field read as text.

    Malformed input gives null, and so does an object with text before or after it: the
    value is read as the only element of an array, which further text breaks.
    """
    text = F.regexp_replace(value.cast("string"), r"^\s+|\s+\z", "")
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(text_schema(names)), {"mode": "PERMISSIVE"})
    return F.when(text.startswith("{") & text.endswith("}") & (F.size(items) == 1), F.get(items, 0))


def scalar_or_first(text: Column) -> Column:
    """A value sent either as a plain string or as a one-element array of one."""
    first = F.get(F.from_json(text, "array<string>"), 0)
    return F.when(F.trim(text).startswith("["), first).otherwise(text)


def decode_json_rides(df: DataFrame) -> DataFrame:
    """Typed ride columns from loosely typed JSON ride messages."""
    names = [n for n, _ in JSON_RIDE_FIELDS]
    parsed = df.select("partition", "offset", F.col("key").cast("string").alias("_key"),
                       loose_json(F.col("value"), names).alias("j"))
    def j(name: str) -> Column:
        return F.col(f"j.{name}")

    return parsed.select(
        "partition",
        "offset",
        int_from_text(F.col("_key")).alias("key_location"),
        int_from_text(j("vendor_id")).alias("vendor_id"),
        parse_timestamp(scalar_or_first(j("tpep_pickup_datetime"))).alias("tpep_pickup_datetime"),
        parse_timestamp(scalar_or_first(j("tpep_dropoff_datetime"))).alias("tpep_dropoff_datetime"),
        int_from_text(j("passenger_count")).alias("passenger_count"),
        decimal_from_text(j("trip_distance"), MONEY).alias("trip_distance"),
        int_from_text(j("pu_location_id")).alias("pu_location_id"),
        int_from_text(j("do_location_id")).alias("do_location_id"),
        int_from_text(j("payment_type")).alias("payment_type"),
        decimal_from_text(j("fare_amount"), MONEY).alias("fare_amount"),
        decimal_from_text(j("tip_amount"), MONEY).alias("tip_amount"),
        decimal_from_text(j("total_amount"), MONEY).alias("total_amount"),
    )


def encode_json_rides(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                      dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Yellow rows as JSON keyed by pickup location; ids renamed, amounts as strings."""
    fields = []
    for name, src in JSON_RIDE_FIELDS:
        c = F.col(src)
        if src in (pickup, dropoff):
            c = F.date_format(c, TIME_TEXT)
        elif name in JSON_STRING_FIELDS:
            c = c.cast("string")
        fields.append(c.alias(name))
    return df.select(
        F.col("PULocationID").cast("string").alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


GREEN_JSON_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                     "passenger_count", "trip_distance", "tip_amount"]


def encode_json_green(df: DataFrame) -> DataFrame:
    """Green rows as unkeyed JSON of seven fields, every value a string (or null)."""
    fields = [
        (F.date_format(c, TIME_TEXT) if c.endswith("datetime") else F.col(c).cast("string")).alias(c)
        for c in GREEN_JSON_FIELDS
    ]
    return df.select(F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def decode_events(df: DataFrame) -> DataFrame:
    """Test events: ``test_data`` as INT and epoch milliseconds as a UTC timestamp."""
    parsed = df.select("partition", "offset", "timestamp",
                       loose_json(F.col("value"), ["test_data", "event_timestamp"]).alias("j"))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        int_from_text(F.col("j.test_data")).alias("test_data"),
        from_epoch_millis(F.col("j.event_timestamp")).alias("event_timestamp"),
    )


def decode_green_trips(df: DataFrame, *more: str) -> DataFrame:
    """Green trip messages: times and passenger count stay text; ids and amounts typed.
    Columns named in ``more`` are passed on."""
    parsed = df.select("partition", "offset", "timestamp", *more, loose_json(F.col("value"), GREEN_JSON_FIELDS).alias("j"))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        F.col("j.lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        F.col("j.lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        int_from_text(F.col("j.PULocationID")).alias("PULocationID"),
        int_from_text(F.col("j.DOLocationID")).alias("DOLocationID"),
        F.col("j.passenger_count").alias("passenger_count"),
        float_from_text(F.col("j.trip_distance")).alias("trip_distance"),
        float_from_text(F.col("j.tip_amount")).alias("tip_amount"),
        *more,
    )


# Avro rides --------------------------------------------------------------------------

def encode_avro_rides(df: DataFrame, key_schema_id: int = 1, value_schema_id: int = 2) -> DataFrame:
    """Five typed ride fields as framed Avro keyed by vendor; rows with a null in a
    non-nullable field are not published."""
    cols = ["VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount"]
    rows = df.where(F.col("VendorID").isNotNull() & F.col("passenger_count").isNotNull()
                    & F.col("payment_type").isNotNull() & F.col("trip_distance").isNotNull()
                    & F.col("total_amount").isNotNull())
    return rows.select(
        to_framed_avro(AVRO_RIDE_KEY, key_schema_id, F.col("VendorID")).alias("key"),
        to_framed_avro(AVRO_RIDE_VALUE, value_schema_id, *[F.col(c) for c in cols]).alias("value"),
    )


def decode_avro_rides(df: DataFrame) -> DataFrame:
    """Typed key and value fields of framed Avro rides; records without a value are skipped."""
    decoded = df.where(F.col("value").isNotNull()).select(
        "partition", "offset",
        from_framed_avro(AVRO_RIDE_KEY, F.col("key")).alias("k"),
        from_framed_avro(AVRO_RIDE_VALUE, F.col("value")).alias("v"),
    )
    return decoded.select("partition", "offset", F.col("k.vendor_id").alias("key_vendor_id"), "v.*")


# Sinks ---------------------------------------------------------------------------------

def write_messages(messages: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Write ``key``/``value`` messages to a Kafka topic, or append them to a Parquet
    message log at ``folder`` (one sub-folder per topic) when no broker is given."""
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers is not None:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        out.withColumn("topic", F.lit(topic)).write.mode("append").parquet(f"{folder.rstrip('/')}/topic={topic}")
