"""Landing, layouts and sinks on small files written by the tests (rows are made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tripyard.plans import layout
from tripyard.schemas import GREEN_TRIPS
from tripyard.sinks.files import schema_location
from tripyard.sources.files import read_csv_typed, read_drifted


def yellow_like(spark, rows):
    return spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp, source_file string")


def test_drifted_months_union_as_double(spark, scratch):
    a = spark.createDataFrame([(1,), (2,)], StructType([StructField("PUlocationID", LongType())]))
    b = spark.createDataFrame([(3.0,)], StructType([StructField("PUlocationID", DoubleType())]))
    a.write.parquet(os.path.join(scratch, "m1"))
    b.write.parquet(os.path.join(scratch, "m2"))
    frames = [spark.read.parquet(os.path.join(scratch, m)) for m in ("m1", "m2")]
    out = read_drifted(frames, StructType([StructField("PUlocationID", DoubleType()), StructField("SR_Flag", DoubleType())]))
    assert sorted(r[0] for r in out.collect()) == [1.0, 2.0, 3.0]
    assert out.schema["PUlocationID"].dataType == DoubleType()


def test_typed_csv_fails_on_bad_field(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    header = ",".join(f.name for f in GREEN_TRIPS.fields)
    good = "2,2019-10-01 00:00:00,2019-10-01 00:10:00,N,1,1,2,1,1.5,10,0,0.5,0,0,,0.3,10.8,1,1,2.5"
    bad = good.replace("1.5", "abc")
    with open(path, "w") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, path, GREEN_TRIPS).collect()
    with open(path, "w") as fh:
        fh.write("\n".join([header, good, good]) + "\n")
    df = read_csv_typed(spark, path, GREEN_TRIPS)
    assert df.count() == 2 and df.where(F.col("ehail_fee").isNull()).count() == 2


def test_partitioned_layout_prunes_and_matches_plain(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    db = schema_location(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "layout_test")
    layout.write_partitioned_clustered(trips, f"{db}.by_pickup", "tpep_pickup_datetime", "pickup_date")
    table = spark.table(f"{db}.by_pickup")
    a = layout.vendors_in_period(table, "tpep_pickup_datetime", "2019-06-01", "2019-06-30", partition_col="pickup_date")
    b = layout.vendors_in_period(trips, "tpep_pickup_datetime", "2019-06-01", "2019-06-30")
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_a_large_table_is_written_in_more_ranges(spark):
    day = spark.range(400).selectExpr("if(id = 9, null, 1) AS VendorID", "timestamp_ntz'2021-03-01 00:00:00' + make_dt_interval(0, 0, id) AS t")
    db = schema_location(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ranges_test")
    for table, rows_per_range in ((f"{db}.few", 500_000), (f"{db}.more", 10)):
        layout.write_partitioned_clustered(day, table, "t", "day", rows_per_range=rows_per_range)
        assert spark.table(table).drop("day").exceptAll(day).isEmpty() and spark.table(table).count() == 400
    assert len(spark.table(f"{db}.few").inputFiles()) <= 8 < 30 <= len(spark.table(f"{db}.more").inputFiles()) <= 40


def test_scan_footprint_counts_the_files_a_pruned_scan_opens(spark, small_dir):
    import pyarrow.parquet as pq

    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    db = schema_location(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "footprint_test")
    layout.write_partitioned_clustered(trips, f"{db}.by_dropoff", "tpep_dropoff_datetime", "dropoff_date")
    table = spark.table(f"{db}.by_dropoff")
    in_range = F.col("dropoff_date").between(dt.date(2021, 3, 1), dt.date(2021, 3, 15))
    whole = layout.scan_footprint(table, "all").first()
    pruned = layout.scan_footprint(table, "range", in_range).first()

    def local(path):
        return path[len("file:"):] if path.startswith("file:") else path

    files = [local(f) for f in table.inputFiles()]
    wanted = [f for f in files if "2021-03-01" <= f.split("dropoff_date=")[1][:10] <= "2021-03-15"]
    assert (whole.files, whole.bytes) == (len(files), sum(os.path.getsize(f) for f in files))
    assert whole.rows == trips.count()
    assert pruned.files == len(wanted) and pruned.bytes == sum(os.path.getsize(f) for f in wanted)
    assert pruned.rows == sum(pq.ParquetFile(f).metadata.num_rows for f in wanted)
    assert 0 < pruned.bytes < whole.bytes


def test_materialize_routes_layers(spark):
    from tripyard.sinks.files import materialize
    target = schema_location(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "materialize_core")
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "facts", "table", "core", target, "stage").count() == 1
    assert spark.catalog.tableExists(f"{target}.facts")
    assert materialize(df, "stg", "view", "staging", target, "stage").count() == 1
    assert spark.catalog.tableExists("stage_stg")
    with pytest.raises(ValueError):
        materialize(df, "x", "index", "core", target)
