"""Parquet footers as a table, and the layouts and loads that rest on them.  Rows are made up."""

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripyard.plans import jobs, layout
from tripyard.session import shared_dir
from tripyard.sinks.files import schema_location
from tripyard.sources.footers import groups_within, parquet_footers

START = dt.datetime(2021, 1, 1)


@pytest.fixture()
def database(spark):
    return schema_location(spark, shared_dir(spark, "footer-tests"), "footer_tests")


def write(path, columns, rows_per_group=1000):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=rows_per_group)


def test_footers_tell_types_ranges_and_bytes(spark, scratch):
    n = 2500
    write(f"{scratch}/a/x.parquet", {"k": pa.array(range(n), pa.int32()), "t": [START + dt.timedelta(minutes=i) for i in range(n)], "s": ["a"] * n, "e": pa.array([None] * n, pa.int64())})
    write(f"{scratch}/a/empty.parquet", {"k": pa.array([], pa.int32())})
    footers = parquet_footers(spark, f"{scratch}/a")
    got = {(r.row_group, r.column_name): r for r in footers.collect() if "x.parquet" in r.file_path}
    own = pq.ParquetFile(f"{scratch}/a/x.parquet").metadata
    assert {k: r.bytes for k, r in got.items()} == {(g, own.schema.column(c).name): own.row_group(g).column(c).total_compressed_size for g in range(3) for c in range(4)}
    assert (got[1, "k"].lowest, got[1, "k"].highest, got[2, "k"].rows) == (1000, 1999, 500)
    assert {c: got[0, c].column_type for c in "ktse"} == {"k": "INT", "t": "TIMESTAMP", "s": "STRING", "e": "BIGINT"}
    assert [r.column_type for r in footers.where("rows = 0").collect()] == ["INT"]

    micros = int((START + dt.timedelta(minutes=2100) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    kept = [groups_within(footers.where("rows > 0"), bounds).count() for bounds in ({"k": (5, 999)}, {"k": (999, 1000)}, {"t": (micros, micros)}, {"e": (1, 1)}, {"k": (1, 1), "t": (micros, micros)})]
    assert kept == [1, 2, 1, 0, 0]


def test_layout_bytes_equal_the_footers_of_files_read(spark, small_dir):
    got = {r.layout: r for r in jobs.vendor_trips_by_layout_bytes(spark, small_dir).collect()}
    table = jobs._yellow_layout(spark, small_dir, "yellow_plain")
    expected = 0
    for path in glob.glob(layout.table_folder(spark, table).removeprefix("file:") + "/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        expected += sum(meta.row_group(g).column(c).total_compressed_size for g in range(meta.num_row_groups) for c in range(meta.num_columns)
                        if meta.schema.column(c).name in ("VendorID", "tpep_pickup_datetime"))
    assert got["plain"].bytes == expected and 0 < got["partitioned_by_pickup_date"].rows < got["plain"].rows


def test_filters_on_either_zone_skip_most_files(spark, database):
    # A third of the rows share one pair of zones.
    pu, do = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 50 + 50), F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id", F.lit(1)) % 50 + 50)
    trips = spark.range(60_000).select("id", pu.cast("int").alias("pu"), do.cast("int").alias("do"))
    table = layout.write_clustered_by_both(trips, f"{database}.by_both", "pu", "do", rows_per_block=500)
    stored = spark.table(table)
    footers = parquet_footers(spark, layout.table_folder(spark, table))
    rows = layout.rows_read_per_value(footers, stored, ["pu", "do"]).collect()
    assert stored.exceptAll(trips).isEmpty() and stored.count() == 60_000 and footers.agg(F.max("rows")).first()[0] <= 500
    for column in ("pu", "do"):
        read = [r.rows_read for r in rows if r.column_name == column]
        assert sum(read) / len(read) < 60_000 / 3
    assert all(r.trips <= r.rows_read for r in rows) and sum(r.trips for r in rows) == 120_000
