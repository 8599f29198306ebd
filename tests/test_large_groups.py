"""Percentiles of large groups, long base numbers, tables over several paths, and refreshed marts.

All rows here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.functions.columns import base_id
from tripyard.functions.udfs import base_id_rule
from tripyard.operators.relational import percentiles_of_groups
from tripyard.plans import jobs, marts
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.files import external_table
from tripyard.session import configure


def test_percentiles_of_a_group_over_many_ranges(spark):
    draw = np.random.default_rng(4)
    groups = {"big": draw.standard_normal(30_000), "small": np.array([3.0, 1.0, 1.0, 2.0]), None: np.array([7.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("small", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.p0, r.p1, r.p2) for r in percentiles_of_groups(df, ["k"], "v", [0, 0.9, 1], num_ranges=20).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key] == pytest.approx(tuple(np.quantile(values, [0, 0.9, 1])))


def test_base_ids_of_any_length(spark):
    draw = random.Random(2)
    numbers = ["B" + "".join(draw.choice("0123456789") for _ in range(n)) for n in [*range(1, 45), 100, 400]] + ["B" + "0" * 50, "B" + "0" * 40 + "7", "B", "Bx1", "B1\n", None]
    got = {r.b: r.id for r in configure(spark).createDataFrame([(n,) for n in numbers], "b string").select("b", base_id("b").alias("id")).collect()}
    assert got == {n: base_id_rule(n) for n in numbers}


def test_one_table_over_several_paths(spark, scratch):
    for folder, low in (("a-1", 0), ("a-2", 5), ("b", 10)):
        spark.range(low, low + 5).write.parquet(os.path.join(scratch, folder))
    table = external_table(spark, "several_paths", [f"{scratch}/a-*", f"{scratch}/b"])
    assert sorted(r.id for r in table.collect()) == list(range(15))
    spark.sql("DROP VIEW several_paths")


def test_refreshed_mart_equals_a_new_one(spark, small_dir):
    jobs.revenue_mart_refresh(spark, small_dir, "2021-03").collect()
    wh = Warehouse(spark, small_dir)
    refreshed, new = spark.table(wh.table_name("monthly_zone_revenue")), marts.monthly_zone_revenue(wh.trip_facts())
    assert refreshed.columns == new.columns and refreshed.dtypes == new.dtypes
    assert refreshed.exceptAll(new).isEmpty() and new.exceptAll(refreshed).isEmpty()


@pytest.mark.parametrize("name", ["monthly_location_revenue", "hourly_zone_revenue", "hourly_service_comparison", "dataset_file_stats", "backfill_trip_months",
                                  "revenue_mart_refresh", "trip_row_reconciliation"])
def test_earlier_results_stay_readable(spark, small_dir, name):
    first = getattr(jobs, name)(spark, small_dir)
    getattr(jobs, name)(spark, small_dir)
    assert first.count() >= 0 and first.select(F.count("*")).first()
