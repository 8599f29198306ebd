"""Plan shape: pruning and pushdown reach the scan, lookups are broadcast, no Python in
the model plans, and aggregates combine before the shuffle."""

from tripyard.plans import facts, marts, reports, staging
from tripyard.sources.files import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_broadcast_zones_and_stay_in_jvm(spark, medium_dir):
    green = staging.stage_trips(read_table(spark, medium_dir, "green_trips"), "green")
    yellow = staging.stage_trips(read_table(spark, medium_dir, "yellow_trips"), "yellow")
    zones = staging.zone_dimension(read_table(spark, medium_dir, "taxi_zones"))
    p = plan(marts.monthly_zone_revenue(facts.trip_facts(green, yellow, zones)))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_dedupe_keeps_one_row_per_key_before_the_shuffle(spark, medium_dir):
    staged = staging.stage_trips(read_table(spark, medium_dir, "green_trips"), "green")
    p = plan(staged)
    assert p.count("WindowGroupLimit") == 2
    assert p.rindex("WindowGroupLimit") > p.index("Exchange hashpartitioning")  # plans list the last step first


def test_period_filter_reaches_parquet(spark, medium_dir):
    green = read_table(spark, medium_dir, "green_trips")
    df = reports.trips_on_day(green, "lpep_pickup_datetime", "2019-10-18")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in p
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz>" in p


def test_projection_prunes_columns(spark, medium_dir):
    yellow = read_table(spark, medium_dir, "yellow_trips")
    p = plan(reports.distinct_pickup_locations(yellow))
    assert "ReadSchema: struct<PULocationID:int>" in p


def test_staging_reads_only_columns_it_keeps(spark, medium_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for table, service in (("green_trips", "green"), ("yellow_trips", "yellow")):
        p = plan(staging.stage_trips(read_table(spark, medium_dir, table), service))
        read_schema = p[p.index("ReadSchema: "):].split("\n")[0]
        assert "source_file" not in read_schema and "congestion_surcharge" not in read_schema
        assert "payment_type" in read_schema and "total_amount" in read_schema


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from tripyard.operators.relational import bounded_broadcast

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.createDataFrame([(i, "z" * 50) for i in range(20)], "k bigint, name string")

        def joined(d):
            return plan(facts.join(d, "k"))

        assert "BroadcastHashJoin" in joined(bounded_broadcast(dim))
        assert "BroadcastHashJoin" not in joined(bounded_broadcast(dim, max_rows=19))
        # 20 rows of 8 + 50 bytes is 1160 bytes
        assert "BroadcastHashJoin" in joined(bounded_broadcast(dim, max_bytes=1160))
        assert "BroadcastHashJoin" not in joined(bounded_broadcast(dim, max_bytes=1159))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_broadcast_measure_handles_nested_and_null_values(spark):
    from tripyard.operators.relational import bounded_broadcast

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.createDataFrame([(1, None, ["a", "b"], {"x": 1.0}), (2, "n", None, None)],
                                    "k bigint, name string, tags array<string>, attrs map<string,double>")
        p = plan(spark.range(10).withColumnRenamed("id", "k").join(bounded_broadcast(dim), "k"))
        assert "BroadcastHashJoin" in p
        assert "BroadcastHashJoin" not in plan(
            spark.range(10).withColumnRenamed("id", "k").join(bounded_broadcast(dim, max_bytes=20), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
