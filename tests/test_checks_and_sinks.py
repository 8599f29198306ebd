"""Rows behind data checks, writes that must not overwrite, and a stubbed broker.  Rows are made up."""

import os
from collections import Counter

import pytest

from tripyard.operators import quality
from tripyard.plans import jobs
from tripyard.sinks.files import schema_location, write_parquet
from tripyard.session import shared_dir
from tripyard.sources.files import table_path
from tripyard.streaming import jobs as stream_jobs
from tripyard.streaming import messages as msg


def test_failing_rows_of_every_check(spark):
    staged = spark.createDataFrame([("a", 1, 2, 1), ("a", 1, 2, 1), ("b", 9, 2, 2), ("c", None, 8, 7), (None, 1, 1, None)],
                                   "tripid string, pickup_locationid bigint, dropoff_locationid bigint, payment_type bigint")
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    got = Counter((r.check_name, r.tripid) for r in quality.failing_rows(staged, zones).collect())
    assert got == {("tripid_unique", "a"): 2, ("tripid_not_null", None): 1, ("pickup_locationid_in_zones", "b"): 1, ("dropoff_locationid_in_zones", "c"): 1,
                   ("payment_type_accepted", "c"): 1, ("payment_type_accepted", None): 1}


def test_failing_rows_agree_with_the_report(spark, small_dir):
    counted = {r.check_name: r.failures for r in jobs.staging_quality_report(spark, small_dir).where("model = 'stage_green_trips'").collect()}
    listed = Counter(r.check_name for r in jobs.staging_check_failures(spark, small_dir).collect())
    assert {k: v for k, v in counted.items() if v} == listed


def test_write_parquet_does_not_overwrite(spark, scratch):
    path = os.path.join(scratch, "once")
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    write_parquet(spark.range(5), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_revenue_report_as_a_table(spark, small_dir):
    database = schema_location(spark, shared_dir(spark, "report-tests"), "report_tests")
    paths = table_path(small_dir, "green_trips"), table_path(small_dir, "yellow_trips")
    first = jobs.monthly_location_revenue_report(spark, *paths, table=f"{database}.revenue")
    again = jobs.monthly_location_revenue_report(spark, *paths, table=f"{database}.revenue")
    assert first.count() == again.count() == jobs.monthly_location_revenue(spark, small_dir).count() > 0


def test_counts_go_to_the_broker(spark, small_dir, scratch, monkeypatch):
    """The broker is a stub: it hands out the dumped topic and takes in messages.

    The tables get a path of their own, as streams over a known one resume.
    """
    sent, tables = {}, os.path.join(scratch, "tables")
    os.symlink(small_dir, tables)

    def read_topic(session, servers, topic, starting_offsets="earliest", stream=True):
        assert (servers, stream) == ("broker:9092", True)
        return msg.read_topic_dump(session, table_path(tables, "ride_messages"), topic, stream=True)

    def write_messages(messages, topic, servers=None, folder=None):
        assert (topic, servers) == ("ride_counts", "broker:9092")
        sent.update({(r.key, r.value.rpartition(", ")[0]): r.value for r in messages.collect()})

    monkeypatch.setattr(msg, "read_topic", read_topic)
    monkeypatch.setattr(msg, "write_messages", write_messages)
    view = stream_jobs.stream_ride_counts_to_topic(spark, tables, servers="broker:9092").collect()
    assert sorted(sent.values()) == sorted(r.value for r in view) and view
