"""Land messages of several formats in typed tables that only ever show whole micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.streaming import messages as msg

RIDE_ID = ["topic", "partition", "offset"]
RIDE_FIELDS = {"vendor_id": "int", "passenger_count": "int", "trip_distance": "float", "payment_type": "int", "total_amount": "float"}
DECODERS = {"rides_csv": msg.decode_delimited, "rides_json": msg.decode_json_rides, "rides_avro": msg.decode_avro_rides}
LOADED, QUARANTINED = "loaded", "quarantined"


def decode_rides(records: DataFrame) -> DataFrame:
    """The five ride fields of every record with a value, whatever its topic's format."""
    parts = [decode(records.where((F.col("topic") == topic) & F.col("value").isNotNull())).select(
        F.lit(topic).alias("topic"), "partition", "offset", *[F.col(c).cast(kind).alias(c) for c, kind in RIDE_FIELDS.items()])
        for topic, decode in DECODERS.items()]
    rides = parts[0]
    for part in parts[1:]:
        rides = rides.unionByName(part)
    return rides


def write_together(folder: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write a micro-batch to several tables, which show its rows once all are written.

    Every table gets a folder for the batch, and a last write records the batch.  A batch that
    fails in between stays hidden, and running it again replaces what it had written.
    """
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
    spark = next(iter(tables.values())).sparkSession
    spark.range(1).select(F.lit(batch_id).cast("long").alias("written")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batches/batch={batch_id}")


def read_written(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Rows of a table of :func:`write_together`, without those of unfinished batches."""
    done = F.broadcast(spark.read.schema("written long").parquet(f"{folder}/batches").select("written"))  # one row per micro-batch
    return spark.read.schema(f"{schema}, batch long").parquet(f"{folder}/{name}").join(done, F.col("batch") == F.col("written"), "left_semi").drop("batch")


def ride_landing_sink(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that loads complete rides and sets the others aside."""
    complete = F.lit(True)
    for field in RIDE_FIELDS:
        complete &= F.col(field).isNotNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.persist()
        try:
            rides = decode_rides(records)
            write_together(folder, batch_id, {LOADED: rides.where(complete), QUARANTINED: rides.where(~complete)})
        finally:
            records.unpersist()

    return write


def landed_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables together, with the ``status`` of every row."""
    schema = "topic string, partition int, offset long, " + ", ".join(f"{c} {kind}" for c, kind in RIDE_FIELDS.items())
    loaded, aside = (read_written(spark, folder, name, schema).withColumn("status", F.lit(name)) for name in (LOADED, QUARANTINED))
    return loaded.unionByName(aside)
