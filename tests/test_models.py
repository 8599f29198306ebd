"""Models and marts on small hand-built trips (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripyard.operators import quality
from tripyard.operators.relational import dedupe_first, exact_percentiles
from tripyard.plans import facts, marts, reports, staging
from tripyard.schemas import GREEN_TRIPS, TAXI_ZONES

T0 = dt.datetime(2020, 1, 15, 10, 0)


def green_row(**kw):
    base = dict(VendorID=2, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
                store_and_fwd_flag="N", RatecodeID=1, PULocationID=1, DOLocationID=2, passenger_count=1,
                trip_distance=1.5, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
                ehail_fee=None, improvement_surcharge=0.3, total_amount=12.3, payment_type=1, trip_type=1,
                congestion_surcharge=2.5)
    base.update(kw)
    return tuple(base[f.name] for f in GREEN_TRIPS.fields) + ("green_tripdata_2020-01.parquet",)


def green_df(spark, rows):
    schema = StructType(GREEN_TRIPS.fields + [StructField("source_file", StringType(), True)])
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def zones(spark):
    rows = [(1, "Alpha", "North End", "Boro Zone"), (2, "Alpha", "South End", "Yellow Zone"),
            (3, "Beta", "North End", "Airports"), (25, "Unknown", "NA", None)]
    return spark.createDataFrame(rows, TAXI_ZONES)


def test_dedupe_survivor_is_fixed_regardless_of_order(spark):
    rows = [green_row(fare_amount=f, lpep_dropoff_datetime=None if m is None else T0 + dt.timedelta(minutes=m))
            for f, m in [(30.0, 10), (20.0, 10), (25.0, 5), (5.0, None)]]
    for perm in (rows, rows[::-1], rows[1:] + rows[:1]):
        out = staging.stage_trips(green_df(spark, perm).repartition(4), "green").collect()
        assert len(out) == 1
        assert out[0].fare_amount == Decimal("25.00")


def test_dedupe_nulls_sort_last(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 7, "c")], "k int, o int, v string")
    assert dedupe_first(df, ["k"], ["o"]).first().v == "b"


def test_staging_types_and_defaults(spark):
    rows = [green_row(VendorID=None), green_row(payment_type=None), green_row(VendorID=1, payment_type=7)]
    out = {r.vendorid: r for r in staging.stage_trips(green_df(spark, rows), "green").collect()}
    assert set(out) == {1, 2}
    assert (out[2].payment_type, out[2].payment_type_description) == (0, "EMPTY")
    assert (out[1].payment_type, out[1].payment_type_description) == (7, "EMPTY")
    assert out[2].ehail_fee == Decimal("0.00")


def test_zone_dimension_renames_boro(spark, zones):
    out = {r.locationid: r.service_zone for r in staging.zone_dimension(zones).collect()}
    assert out == {1: "Green Zone", 2: "Yellow Zone", 3: "Airports", 25: None}


def test_facts_keep_known_zones_and_share_trip_ids(spark, zones):
    green = staging.stage_trips(green_df(spark, [
        green_row(), green_row(PULocationID=None, lpep_pickup_datetime=T0 + dt.timedelta(hours=1)),
        green_row(PULocationID=0, lpep_pickup_datetime=T0 + dt.timedelta(hours=2)),
        green_row(DOLocationID=25, lpep_pickup_datetime=T0 + dt.timedelta(hours=3))]), "green")
    yellow_like = green.withColumn("trip_type", F.lit(1).cast("bigint"))
    out = facts.trip_facts(green, yellow_like, staging.zone_dimension(zones)).collect()
    assert len(out) == 2
    assert {r.service_type for r in out} == {"Green", "Yellow"}
    assert len({r.tripid for r in out}) == 1
    assert out[0].pickup_year_qtr == "2020/Q1" and out[0].previous_pickup_year_qtr == "2019/Q1"
    relationship = quality.check_relationship(green, "pickup_locationid", zones, "locationid").collect()
    assert [r.pickup_locationid for r in relationship] == [0]


def test_zone_names_merge_ids(spark, zones):
    green = staging.stage_trips(green_df(spark, [
        green_row(PULocationID=1), green_row(PULocationID=3, lpep_pickup_datetime=T0 + dt.timedelta(minutes=1))]), "green")
    f = facts.trip_facts(green, green.limit(0), staging.zone_dimension(zones))
    out = marts.monthly_zone_revenue(f).collect()
    assert len(out) == 1 and out[0].total_monthly_trips == 2 and out[0].revenue_zone == "North End"


def test_growth_join_cases(spark):
    rows = [("Green", "2021/Q1", "2020/Q1", Decimal("150.00")), ("Green", "2020/Q1", "2019/Q1", Decimal("100.00")),
            ("Green", "2021/Q2", "2020/Q2", Decimal("5.00")), ("Green", "2020/Q2", "2019/Q2", Decimal("0.00")),
            ("Green", "2021/Q3", "2020/Q3", Decimal("1.00"))]
    trips = spark.createDataFrame(rows, "service_type string, pickup_year_qtr string, previous_pickup_year_qtr string, "
                                        "total_amount decimal(18,2)")
    out = {r.pickup_year_qtr: r.revenue_growth for r in marts.quarterly_revenue_growth(trips).collect()}
    assert out["2021/Q1"] == 50.0
    assert out["2021/Q2"] is None
    assert out["2021/Q3"] is None


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    (p90,) = exact_percentiles(F.col("v"), [0.9])
    assert df.agg(p90).first()[0] == pytest.approx(3.7)


def test_nth_slowest_ties_give_no_second(spark, zones):
    p90 = spark.createDataFrame(
        [(2019, 11, 1, 2, 9.0), (2019, 11, 1, 3, 9.0), (2019, 11, 1, 1, 5.0)],
        "pickup_year int, pickup_month int, pickup_locationid bigint, dropoff_locationid bigint, trip_duration_p90 double")
    assert marts.nth_slowest_destination(p90, zones, 2019, 11, 2).count() == 0
    third = marts.nth_slowest_destination(p90, zones, 2019, 11, 3).collect()
    assert [r.dropoff_zone for r in third] == ["North End"]


def test_distance_band_edges(spark):
    rows = [green_row(trip_distance=d) for d in (1.0, 3.0, 7.0, 10.0, None, 10.5)]
    out = dict(reports.distance_bands(green_df(spark, rows), "lpep_pickup_datetime", "lpep_dropoff_datetime",
                                      "2020-01-01 00:00:00", "2020-02-01 00:00:00").collect())
    assert out == {"up_to_1": 1, "1_to_3": 1, "3_to_7": 1, "7_to_10": 1, "over_10": 1}


def test_longest_trip_hours_calendar_and_elapsed(spark):
    a = dt.datetime(2020, 1, 1, 23, 59)
    df = spark.createDataFrame([(a, a + dt.timedelta(minutes=2))], "p timestamp, d timestamp")
    row = reports.longest_trip_hours(df, "p", "d").first()
    assert row.day_hours == 24 and row.elapsed_hours == pytest.approx(1 / 30)


def test_quality_report_counts_planted_faults(spark, zones):
    staged = spark.createDataFrame(
        [("a", 1, 2, 1), ("a", 1, 2, 1), (None, 99, 2, 0), ("b", None, 7, 3)],
        "tripid string, pickup_locationid bigint, dropoff_locationid bigint, payment_type bigint")
    mart = spark.createDataFrame([(None,), (Decimal("1.00"),)], "revenue_monthly_total_amount decimal(28,2)")
    out = {r.check_name: (r.failures, r.status) for r in quality.staging_report(staged, zones, mart).collect()}
    assert out == {
        "tripid_unique": (2, "warn"), "tripid_not_null": (1, "warn"), "pickup_locationid_in_zones": (1, "warn"),
        "dropoff_locationid_in_zones": (1, "warn"), "payment_type_accepted": (1, "warn"),
        "revenue_monthly_total_amount_not_null": (1, "fail"),
    }


def test_percentile_over_keeps_every_row(spark):
    from tripyard.operators.relational import percentile_over
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), (None, 5.0)], "k string, v double")
    out = sorted(percentile_over(df, ["k"], "v", 0.9, "p90").collect(), key=lambda r: r.v)
    assert [r.p90 for r in out] == pytest.approx([3.7, 3.7, 3.7, 3.7, 5.0])


def test_staging_survivor_with_a_key_holding_a_third_of_rows(spark):
    import random
    rng = random.Random(5)
    rows = []
    for i in range(900):
        hot = i % 3 == 0
        pickup = T0 if hot else T0 + dt.timedelta(seconds=i)
        drop = None if rng.random() < 0.1 else T0 + dt.timedelta(minutes=rng.randint(1, 30))
        rows.append(green_row(lpep_pickup_datetime=pickup, lpep_dropoff_datetime=drop,
                              fare_amount=float(rng.randint(1, 40)), tip_amount=rng.choice([None, 1.0, 2.0])))
    rng.shuffle(rows)
    out = staging.stage_trips(green_df(spark, rows).repartition(12), "green")
    got = {r.pickup_datetime: r for r in out.collect()}
    assert len(got) == 601
    hot_rows = [r for r in rows if r[1] == T0]

    def nulls_last(v):
        return (v is None, v if v is not None else 0)

    names = [f.name for f in green_df(spark, rows[:1]).schema.fields]
    order = [names.index(c) for c in names if c not in ("VendorID", "lpep_pickup_datetime")]
    order.remove(names.index("lpep_dropoff_datetime"))
    order.insert(0, names.index("lpep_dropoff_datetime"))
    best = min(hot_rows, key=lambda r: tuple(nulls_last(r[i]) for i in order))
    survivor = got[T0]
    assert survivor.dropoff_datetime == best[2]
    assert survivor.fare_amount == Decimal(str(best[names.index("fare_amount")])).quantize(Decimal("0.01"))
    assert survivor.tip_amount == (None if best[names.index("tip_amount")] is None
                                   else Decimal(str(best[names.index("tip_amount")])).quantize(Decimal("0.01")))
