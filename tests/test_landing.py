"""Rides of three message formats in two tables.  The records are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tripyard.streaming import jobs, landing

RECORD = "key binary, value binary, topic string, partition int, offset long"
JSON = '{"vendor_id": "2", "passenger_count": 1, "trip_distance": "1.1", "payment_type": "1", "total_amount": "%s"}'
ROWS = [(None, b"1, 2021-01-01 00:00:00, 2021-01-01 00:05:00, 2, 1.5, 1, 9.5", "rides_csv", 0, 0), (None, b"1, , ", "rides_csv", 0, 1), (None, None, "rides_csv", 0, 2),
        (None, (JSON % "7.3").encode(), "rides_json", 0, 0), (None, (JSON % "").encode(), "rides_json", 0, 1), (None, b"other", "elsewhere", 0, 0)]


def test_every_format_is_loaded_or_set_aside(spark, scratch):
    sink = landing.ride_landing_sink(scratch)
    records = spark.createDataFrame(ROWS, RECORD)
    sink(records.where("offset = 0"), 0)
    sink(records.where("offset > 0"), 1)
    sink(records.where("offset > 0"), 1)
    got = {(r.topic, r.offset): (r.status, r.vendor_id, r.total_amount) for r in landing.landed_rides(spark, scratch).collect()}
    assert got == {("rides_csv", 0): ("loaded", 1, 9.5), ("rides_csv", 1): ("quarantined", 1, None),
                   ("rides_json", 0): ("loaded", 2, pytest.approx(7.3)), ("rides_json", 1): ("quarantined", 2, None)}


def test_a_batch_that_fails_between_its_tables_stays_hidden(spark, scratch):
    rows, boom = spark.range(3), F.raise_error(F.lit("stopped here"))
    landing.write_together(scratch, 0, {"a": rows, "b": rows})
    with pytest.raises(Exception, match="stopped here"):
        landing.write_together(scratch, 1, {"a": rows, "b": rows.withColumn("id", boom.cast("long"))})
    assert [landing.read_written(spark, scratch, t, "id long").count() for t in "ab"] == [3, 3]
    landing.write_together(scratch, 1, {"a": rows, "b": rows})
    assert [landing.read_written(spark, scratch, t, "id long").count() for t in "ab"] == [6, 6]


def test_dumped_topics_agree_with_their_decoders(spark, small_dir):
    landed = jobs.land_ride_topics(spark, small_dir)
    decoded = jobs.decode_delimited_rides(spark, small_dir).count() + jobs.decode_json_rides(spark, small_dir).count() + jobs.decode_avro_rides(spark, small_dir).count()
    assert landed.count() == decoded == jobs.land_ride_topics(spark, small_dir).select("topic", "partition", "offset").distinct().count()
    complete = F.col("vendor_id").isNotNull() & F.col("passenger_count").isNotNull() & F.col("trip_distance").isNotNull() & F.col("payment_type").isNotNull() & F.col("total_amount").isNotNull()
    assert landed.where(complete != (F.col("status") == "loaded")).isEmpty()
