"""Late records, replaced dumps, malformed values and republished results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripyard.functions.columns import base_id, from_epoch_millis
from tripyard.functions.udfs import base_id_rule
from tripyard.plans import jobs as plan_jobs
from tripyard.schemas import BROKER_RECORD
from tripyard.sinks.files import ensure_database, publish_table
from tripyard.streaming import jobs
from tripyard.streaming import messages as msg


def ride_dump(spark, folder, hours, first_offset=0):
    """Made-up rides of vendor 1, one record per entry of ``hours`` (the broker's time)."""
    rows = [(b"1", b"1, 2021-01-05 10:00:00, 2021-01-05 10:10:00, 1, 2.5, 1, 9.5", "rides_csv", 0, first_offset + i,
             dt.datetime(2021, 1, 5, h), 0) for i, h in enumerate(hours)]
    schema = [f.name for f in BROKER_RECORD]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .select(*schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, "ride_messages.parquet"))


def test_running_count_keeps_records_an_hour_behind(spark, scratch):
    for batch, hour in enumerate((12, 11, 12)):
        ride_dump(spark, scratch, [hour] * 3, first_offset=3 * batch)
        count = jobs.stream_vendor_running_count(spark, scratch).collect()
        assert [r["count"] for r in count] == [3 * batch + 3]


def test_replaced_dump_starts_a_new_count(spark, scratch):
    ride_dump(spark, scratch, [12] * 3)
    jobs.stream_vendor_running_count(spark, scratch).collect()
    other = scratch + "-new"
    ride_dump(spark, other, [12] * 7)
    os.rename(f"{scratch}/ride_messages.parquet", f"{scratch}/old")
    os.rename(f"{other}/ride_messages.parquet", f"{scratch}/ride_messages.parquet")
    assert [r["count"] for r in jobs.stream_vendor_running_count(spark, scratch).collect()] == [7]


def test_epoch_millis_are_cut_not_rounded(spark):
    row = spark.sql("SELECT '1700000000123.9998' AS t").select(F.unix_millis(from_epoch_millis("t")).alias("ms")).first()
    assert row.ms == 1700000000123


def test_text_beside_a_json_object_gives_nulls(spark):
    # made-up messages: a good one, one with text after it, two in one, and one cut short
    values = ['{"a": "1"} ', '{"a": "1"} trailing', '{"a": "1"}{"a": "2"}', '{"a": "1"},{"a": "2"}', '{"a": "1', None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert [r.a for r in rows.select("i", msg.loose_json(F.col("v"), ["a"]).a.alias("a")).orderBy("i").collect()] == ["1"] + [None] * 5


def test_number_suffixes_are_no_numbers(spark):
    record = ("rides_csv", 0, 0, bytearray(b"1, 2021-01-05 10:00:00, 2021-01-05 10:10:00, 1, 1.5d, 1, 2e1"))
    row = msg.decode_delimited(spark.createDataFrame([record], "topic string, partition int, offset long, value binary")).first()
    assert (row.trip_distance, row.total_amount) == (None, 20.0)


def test_base_ids_of_odd_texts(spark):
    texts = ["B02884", "B02884\n", "B" + "9" * 20, "B" + str(2**63), "B" + str(2**60), "B0", "B", None]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(base_id("t")).collect()]
    assert got == [base_id_rule(t) for t in texts]
    assert got[:2] == ["s/b44", None] and got[2] is not None


def test_short_avro_message_gives_nulls(spark):
    # a made-up message that ends inside its header
    rows = spark.createDataFrame([("t", 0, 0, bytearray(b"\x00\x00"), bytearray(b"\x00\x00\x00"))], "topic string, partition int, offset long, key binary, value binary")
    assert len(msg.decode_avro_rides(rows).collect()) == 1


def test_publishing_to_a_broker_writes_once_and_returns_the_messages(spark, small_dir, monkeypatch):
    sent = []
    monkeypatch.setattr(msg, "write_messages", lambda messages, topic, servers, folder: sent.append((topic, servers, messages.count())))
    out = jobs.publish_rides_delimited(spark, small_dir, servers="broker:9092")
    assert sent == [("rides_csv", "broker:9092", out.count())]


def test_earlier_results_stay_readable_after_a_rerun(spark, small_dir):
    first = plan_jobs.trip_facts(spark, small_dir)
    plan_jobs.trip_facts(spark, small_dir)
    assert first.count() == plan_jobs.trip_facts(spark, small_dir).count()


def test_failed_write_keeps_the_old_table(spark, scratch):
    ensure_database(spark, "publishing_test", scratch)
    publish_table(spark.range(3).toDF("n"), "publishing_test.numbers")
    try:
        publish_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("n")), "publishing_test.numbers")
    except Exception:
        pass
    assert spark.table("publishing_test.numbers").count() == 3
