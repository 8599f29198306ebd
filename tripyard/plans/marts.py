"""Marts over the fact tables: revenue, growth, fare percentiles and ranks, durations."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import growth_pct, seconds_between, truncate_time
from tripyard.operators.relational import (
    approx_percentiles,
    bounded_broadcast,
    exact_percentiles,
    percentile_over,
    rank_desc,
)

REVENUE_PARTS = [
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("ehail_fee", "ehail_fee"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
]


def _mean(c: str):
    """Mean of non-null values as a double, from the exact sum (null when none)."""
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service: eight sums, trip count, two means.

    Ids that share a zone name fall into one group.  One partial-then-final hash
    aggregate: each task combines its rows before the shuffle.
    """
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        truncate_time("month", "pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in REVENUE_PARTS],
        F.count("tripid").alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_monthly_passenger_count"),
        _mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


REVENUE_KEYS = {"revenue_zone": "string", "revenue_month": "timestamp", "service_type": "string"}
MEANS = {"passenger_count": "avg_monthly_passenger_count", "trip_distance": "avg_monthly_trip_distance"}
SUMMED = [*[source for _, source in REVENUE_PARTS], *MEANS]


def revenue_parts(facts: DataFrame) -> DataFrame:
    """What the monthly revenue mart adds up: trips, and the sum and number of each measure.

    Unlike the mart, these can be brought up to date by adding and taking away trips.
    """
    sums = [F.sum(c).cast("decimal(28,2)").alias(c) for c in SUMMED]
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"), truncate_time("month", "pickup_datetime").alias("revenue_month"), F.col("service_type"),
    ).agg(F.count("tripid").alias("trips"), *sums, *[F.count(c).alias(f"n_{c}") for c in SUMMED])


def adjusted_parts(parts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Parts of the mart after some trips were taken out and others put in."""
    numbers = ["trips", *SUMMED, *[f"n_{c}" for c in SUMMED]]
    less = removed.select(*REVENUE_KEYS, *[(-F.col(c)).alias(c) for c in numbers])
    both = parts.unionByName(less).unionByName(added).groupBy(*REVENUE_KEYS)
    return both.agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in numbers]).where("trips > 0")


def revenue_from_parts(parts: DataFrame) -> DataFrame:
    """The monthly revenue mart, as :func:`monthly_zone_revenue` gives it."""
    def total(c: str):
        return F.when(F.col(f"n_{c}") > 0, F.col(c))

    return parts.select(
        *REVENUE_KEYS, *[total(source).alias(f"revenue_monthly_{name}") for name, source in REVENUE_PARTS], F.col("trips").alias("total_monthly_trips"),
        *[(total(c).cast("double") / F.nullif(f"n_{c}", F.lit(0))).alias(name) for c, name in MEANS.items()])


def quarterly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Revenue per service and quarter, the same quarter a year earlier, and growth in percent.

    Year over year looks up the prior quarter's label, never an offset, so a missing quarter
    gives null instead of a neighbour.  The lookup runs over the aggregated quarters of a
    service, a few dozen rows, so the facts are read once.
    """
    current = facts.groupBy("service_type", "pickup_year_qtr", "previous_pickup_year_qtr").agg(
        F.sum("total_amount").alias("current_revenue")
    )
    quarters = F.collect_list(F.struct("pickup_year_qtr", "current_revenue")).over(Window.partitionBy("service_type"))
    prior = F.filter("_quarters", lambda q: q["pickup_year_qtr"] == F.col("previous_pickup_year_qtr"))
    return current.withColumn("_quarters", quarters).withColumn("previous_revenue", F.get(prior, 0)["current_revenue"]).select(
        "service_type",
        "pickup_year_qtr",
        "current_revenue",
        "previous_pickup_year_qtr",
        "previous_revenue",
        growth_pct("current_revenue", "previous_revenue").alias("revenue_growth"),
    )


def best_worst_growth_quarter(growth: DataFrame, year: int = 2020) -> DataFrame:
    """Per service, the quarter of ``year`` with the highest and with the lowest growth;
    ties go to the earlier quarter label."""
    rows = growth.where(
        F.col("revenue_growth").isNotNull() & F.col("pickup_year_qtr").startswith(f"{year}/")
    )
    picked = rows.groupBy("service_type").agg(
        F.min(F.struct((-F.col("revenue_growth")).alias("g"), F.col("pickup_year_qtr").alias("q"))).alias("best"),
        F.min(F.struct(F.col("revenue_growth").alias("g"), F.col("pickup_year_qtr").alias("q"))).alias("worst"),
    )
    best = picked.select("service_type", F.lit("best").alias("kind"), F.col("best.q").alias("pickup_year_qtr"),
                         (-F.col("best.g")).alias("revenue_growth"))
    worst = picked.select("service_type", F.lit("worst").alias("kind"), F.col("worst.q").alias("pickup_year_qtr"),
                          F.col("worst.g").alias("revenue_growth"))
    return best.unionByName(worst)


def valid_fares(facts: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance, paid by cash or credit card."""
    return facts.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card")
    )


FARE_PERCENTILES = (0.97, 0.95, 0.90)


def monthly_fare_percentiles(facts: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """p97, p95 and p90 of valid fares per service, year and month.

    Exact by default (continuous, interpolated); ``approximate`` uses the quantile
    sketch for very large months.
    """
    fn = (lambda c: approx_percentiles(c, FARE_PERCENTILES, accuracy)) if approximate else (
        lambda c: exact_percentiles(c, FARE_PERCENTILES))
    p97, p95, p90 = fn(F.col("fare_amount"))
    return valid_fares(facts).groupBy("service_type", "pickup_year", "pickup_month").agg(
        p97.alias("p97"), p95.alias("p95"), p90.alias("p90")
    )


def fares_above_monthly_percentile(facts: DataFrame, p: float = 0.95, name: str = "p95") -> DataFrame:
    """Valid trips whose fare lies above the ``p``-th percentile of their service and month.

    Fares are whole cents, so four decimals hold the interpolated percentile of a two-decimal
    ``p`` and the comparison is exact.  The valid fares are stored first, since both the
    percentiles and the list read them.
    """
    trip = ["service_type", "tripid", "pickup_datetime", "pickup_zone", "dropoff_zone", "trip_distance", "fare_amount"]
    fares = valid_fares(facts).select(*trip, "pickup_year", "pickup_month").checkpoint()
    limit = percentile_over(fares, ["service_type", "pickup_year", "pickup_month"], "fare_amount", p, name)
    return limit.select(*trip, F.col(name).cast("decimal(18,4)").alias(name)).where(F.col("fare_amount") > F.col(name))


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the monthly revenue mart that were added or removed, or whose trip count or
    total differs, with both values before and after."""
    keys = ["revenue_zone", "revenue_month", "service_type"]

    def measures(mart: DataFrame, when: str) -> DataFrame:
        return mart.select(*keys, F.col("total_monthly_trips").alias(f"trips_{when}"),
                           F.col("revenue_monthly_total_amount").alias(f"total_{when}"))

    change = (F.when(F.col("trips_before").isNull(), "added").when(F.col("trips_after").isNull(), "removed")
              .when(~F.col("trips_before").eqNullSafe(F.col("trips_after")) | ~F.col("total_before").eqNullSafe(F.col("total_after")), "updated"))
    joined = measures(before, "before").join(measures(after, "after"), keys, "full")
    return joined.select(*keys, change.alias("change"), "trips_before", "trips_after", "total_before", "total_after").where("change is not null")


def monthly_fare_rank(facts: DataFrame) -> DataFrame:
    """Months ranked by total valid fare within service and year, with the percent rank."""
    totals = valid_fares(facts).groupBy("service_type", "pickup_year", "pickup_month").agg(
        F.sum("fare_amount").alias("total_fare")
    )
    rank, pct = rank_desc(["service_type", "pickup_year"], "total_fare")
    return totals.select(
        "service_type", "pickup_year", "pickup_month", "total_fare",
        rank.cast("int").alias("fare_rank"), pct.alias("fare_percentile_rank"),
    )


def with_trip_duration(fhv: DataFrame) -> DataFrame:
    """For-hire trips with both times and their duration in whole seconds (negatives kept)."""
    return fhv.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()).withColumn(
        "trip_duration", seconds_between("pickup_datetime", "dropoff_datetime")
    )


def route_duration_p90(fhv: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """p90 trip duration per year, month and pickup-dropoff location pair."""
    durations = with_trip_duration(fhv)
    pct = (approx_percentiles(F.col("trip_duration"), [0.9], accuracy) if approximate
           else exact_percentiles(F.col("trip_duration"), [0.9]))[0]
    return durations.groupBy("pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid").agg(
        pct.alias("trip_duration_p90")
    )


def borough_duration_p90(fhv: DataFrame) -> DataFrame:
    """p90 trip duration per month and borough pair, over trips (not over zone results)."""
    durations = with_trip_duration(fhv)
    (pct,) = exact_percentiles(F.col("trip_duration"), [0.9])
    return durations.groupBy("pickup_year", "pickup_month", "pickup_borough", "dropoff_borough").agg(
        pct.alias("trip_duration_p90")
    )


def nth_slowest_destination(
    p90: DataFrame,
    dim: DataFrame,
    year: int = 2019,
    month: int = 11,
    n: int = 2,
    origins: Sequence[str] | None = None,
) -> DataFrame:
    """Per origin zone name, the destinations whose p90 duration ranks ``n``-th slowest.

    Ties share a rank, so a tie can give several rows and a gap none.  Origins match
    without regard to case; by default every pickup zone is an origin.
    """
    zones = bounded_broadcast(dim.where(F.col("borough") != "Unknown").select("locationid", "zone"))
    month_rows = p90.where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    named = month_rows.join(
        zones.select(F.col("locationid").alias("_pu"), F.col("zone").alias("pickup_zone")),
        F.col("pickup_locationid") == F.col("_pu"),
    ).join(
        zones.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone")),
        F.col("dropoff_locationid") == F.col("_do"),
    )
    if origins:
        named = named.where(F.lower("pickup_zone").isin([o.lower() for o in origins]))
    rank, _ = rank_desc(["pickup_zone"], "trip_duration_p90")
    ranked = named.withColumn("_rank", rank)
    return ranked.where(F.col("_rank") == n).select(
        "pickup_zone", "dropoff_zone", "pickup_locationid", "dropoff_locationid", "trip_duration_p90"
    )


def recent_trips(facts: DataFrame, days_back: int | None = None, as_of: str | _dt.date | None = None) -> DataFrame:
    """Trips picked up on or after ``as_of - days_back`` days; there is no upper bound.

    ``days_back`` comes from the argument, else the session setting
    ``tripyard.recent_trips.days_back``, else 30.  ``as_of`` defaults to today.
    """
    if days_back is None:
        configured = facts.sparkSession.conf.get("tripyard.recent_trips.days_back", None)
        days_back = int(configured) if configured else 30
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    cutoff = F.date_sub(anchor, int(days_back)).cast("timestamp")
    return facts.where(F.col("pickup_datetime") >= cutoff)


def trips_by_service(facts: DataFrame) -> DataFrame:
    """Rows and non-null trip ids per service."""
    return facts.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("trips"), F.count("tripid").alias("trip_ids")
    )
