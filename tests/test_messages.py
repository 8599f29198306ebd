"""Message codecs: decoding dirty records, and encode-then-decode round trips.

Message payloads here are made up for the tests.
"""

import datetime as dt
import json
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripyard.functions.avro import MAGIC, decode_records, encode_records
from tripyard.streaming import messages as msg


# One record at a time, to compare with.

def zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = z = 0
    while True:
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (z >> 1) ^ -(z & 1), pos


def encode_record(schema_id: int, kinds, values) -> bytes:
    parts = [MAGIC, struct.pack(">I", schema_id)]
    for kind, v in zip(kinds, values):
        parts.append(zigzag_varint(int(v)) if kind == "int" else struct.pack("<f", float(v)))
    return b"".join(parts)


def decode_record(kinds, message) -> tuple[int, list]:
    """Return the schema id and field values of one framed record."""
    schema_id = struct.unpack(">I", message[1:5])[0]
    pos, out = 5, []
    for kind in kinds:
        if kind == "int":
            v, pos = read_varint(message, pos)
        else:
            v = struct.unpack("<f", message[pos:pos + 4])[0]
            pos += 4
        out.append(v)
    return schema_id, out


def records(spark, values, key=None, topic="t"):
    rows = [(key.encode() if key else None, v.encode() if v is not None else None, topic, 0, i,
             dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_decode_delimited_dirty_fields(spark):
    values = ["2, 2021-01-01 00:00:01, 2021-01-01 00:10:00, 1", "112, 2021-01-01 00:00:01, x, , 1.4e0, N/A, 12.5"]
    out = msg.decode_delimited(records(spark, values)).orderBy("offset").collect()
    assert out[0].vendor_id == 2 and out[0].passenger_count == 1 and out[0].trip_distance is None
    assert out[1].vendor_id == 112 and out[1].tpep_dropoff_datetime is None and out[1].passenger_count is None
    assert abs(out[1].trip_distance - 1.4) < 1e-6 and out[1].payment_type is None and out[1].total_amount == 12.5


def test_decode_events(spark):
    values = ['{"test_data": "", "event_timestamp": 1700000000123.456}', '{"test_data": "7", "event_timestamp": "1"}',
              "test_data=5", '{"test_data": 3}']
    out = msg.decode_events(records(spark, values)).orderBy("offset").collect()
    assert out[0].test_data is None and out[0].event_timestamp == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert out[1].test_data == 7 and out[1].event_timestamp == dt.datetime(1970, 1, 1, 0, 0, 0, 1000)
    assert out[2].test_data is None and out[2].event_timestamp is None
    assert out[3].test_data == 3 and out[3].event_timestamp is None


def test_json_rides_accept_both_timestamp_shapes(spark):
    a = {"vendor_id": "1", "tpep_pickup_datetime": ["2021-01-01 00:46:56"], "trip_distance": "2.64", "pu_location_id": 5}
    b = {"vendor_id": 2, "tpep_pickup_datetime": "2021-01-01 01:00:00", "total_amount": "1e1"}
    values = [json.dumps(a), json.dumps(b), json.dumps(a)[:40]]
    out = msg.decode_json_rides(records(spark, values, key="5")).orderBy("offset").collect()
    assert out[0].tpep_pickup_datetime == dt.datetime(2021, 1, 1, 0, 46, 56) and float(out[0].trip_distance) == 2.64
    assert out[1].vendor_id == 2 and float(out[1].total_amount) == 10.0
    assert out[2].vendor_id is None and out[2].key_location == 5


def test_json_publish_round_trip(spark, medium_dir):
    rides = spark.read.parquet(f"{medium_dir}/yellow_trips.parquet").limit(500)
    encoded = msg.encode_json_rides(rides).collect()
    original = rides.collect()
    for row, m in zip(original, encoded):
        doc = json.loads(m.value)
        assert m.key == str(row.PULocationID)
        assert (None if doc["vendor_id"] is None else int(doc["vendor_id"])) == row.VendorID
        assert doc["tpep_pickup_datetime"] == row.tpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S")
        assert float(doc["total_amount"]) == row.total_amount
        assert doc["passenger_count"] == row.passenger_count


def test_delimited_publish_then_decode(spark, medium_dir):
    rides = spark.read.parquet(f"{medium_dir}/yellow_trips.parquet")
    encoded = msg.encode_delimited(rides, "VendorID", msg.ride_delimited_fields())
    framed = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"))
    decoded = msg.decode_delimited(framed)
    assert decoded.count() == rides.count()
    assert decoded.where(F.col("vendor_id").isNull()).count() == rides.where(F.col("VendorID").isNull()).count()
    assert decoded.where(F.col("passenger_count").isNull()).count() == rides.where(F.col("passenger_count").isNull()).count()


def test_zigzag_and_float_layout():
    assert zigzag_varint(0) == b"\x00" and zigzag_varint(-1) == b"\x01" and zigzag_varint(2) == b"\x04"
    assert zigzag_varint(64) == b"\x80\x01"
    msg_bytes = encode_record(17, ["int", "float"], [2, 1.5])
    assert msg_bytes == b"\x00\x00\x00\x00\x11\x04" + struct.pack("<f", 1.5)
    assert decode_record(["int", "float"], msg_bytes) == (17, [2, 1.5])


def test_avro_publish_round_trip(spark, medium_dir):
    rides = spark.read.parquet(f"{medium_dir}/yellow_trips.parquet")
    framed = msg.encode_avro_rides(rides, 16, 17).select("key", "value", F.lit(0).alias("partition"),
                                                          F.monotonically_increasing_id().alias("offset"))
    decoded = msg.decode_avro_rides(framed)
    kept = rides.where("VendorID IS NOT NULL AND passenger_count IS NOT NULL AND payment_type IS NOT NULL")
    assert decoded.count() == kept.count()
    assert decoded.where("key_vendor_id <> vendor_id").count() == 0
    want = kept.select(F.sum(F.col("total_amount").cast("float").cast("double"))).first()[0]
    got = decoded.select(F.sum(F.col("total_amount").cast("double"))).first()[0]
    assert abs(want - got) < 1e-6 * abs(want)


def test_avro_decode_matches_broker_dump(spark, medium_dir):
    dump = spark.read.parquet(f"{medium_dir}/ride_messages.parquet").where("topic = 'rides_avro'")
    decoded = msg.decode_avro_rides(dump).collect()
    for row in decoded[:50]:
        assert row.key_vendor_id == row.vendor_id
    assert len(decoded) == dump.where("value IS NOT NULL").count()


def test_whole_columns_are_coded_like_single_records():
    # Made-up records.
    draw = np.random.default_rng(5)
    edges = [0, 1, -1, 63, 64, -64, -65, 8191, 8192, 2**31 - 1, -(2**31)]
    whole = np.array(edges + draw.integers(-(2**31), 2**31, 500).tolist(), np.int32)
    part = draw.standard_normal(len(whole)).astype(np.float32)
    kinds = ["int", "float", "int"]
    coded = encode_records(17, kinds, [whole, part, whole[::-1]])
    assert coded.to_pylist() == [encode_record(17, kinds, r) for r in zip(whole.tolist(), part.tolist(), whole[::-1].tolist())]
    for messages in (coded, coded.slice(7, 20)):
        columns, complete = decode_records(kinds, messages)
        assert complete.all()
        assert list(zip(*(c.tolist() for c in columns))) == [tuple(decode_record(kinds, m)[1]) for m in messages.to_pylist()]
    cut = pa.array([m[:n] for m in coded.to_pylist()[:20] for n in range(len(m))], pa.binary())
    assert not decode_records(kinds, cut)[1].any()
