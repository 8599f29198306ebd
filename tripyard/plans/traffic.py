"""Taxis under way at once, and travel times between all zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import seconds_between

DAY_SECONDS = 86_400
#: More than the legs of any chain.
LEGS = 1 << 16


def trips_under_way(facts: DataFrame) -> DataFrame:
    """Daily peak and average of the trips of each service that are under way at once.

    A trip counts from its pickup to just before its dropoff.  Trips are reduced to the net
    change at each moment, and days to their net change overall.  The latter, a row per
    service and day, give the trips under way at midnight, so that every day can be followed
    by itself.
    """
    trips = facts.where("dropoff_datetime > pickup_datetime").select("service_type", "pickup_datetime", "dropoff_datetime")
    ends = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                             F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))))
    moments = trips.select("service_type", ends.alias("e")).groupBy("service_type", "e.at").agg(
        F.sum("e.change").alias("change"), F.sum("e.started").alias("started")).withColumn("trip_date", F.to_date("at"))

    day = ["service_type", "trip_date"]
    earlier = Window.partitionBy("service_type").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*day).agg(F.sum("change").alias("change"), F.sum("started").alias("trips_started")).select(
        *day, "trips_started", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change")).where("trips_started > 0")
    midnights = days.select(*day, F.col("trip_date").cast("timestamp").alias("at"), "change", "trips_started")
    steps = moments.join(days.select(*day), day, "left_semi").select(*day, "at", "change", F.lit(0).cast("bigint").alias("trips_started")).unionByName(midnights)

    steps = steps.groupBy(*day, "at").agg(F.sum("change").alias("change"), F.sum("trips_started").alias("trips_started"))
    by_time = Window.partitionBy(*day).orderBy("at")
    until = F.coalesce(F.lead("at").over(by_time), F.date_add("trip_date", 1).cast("timestamp"))
    counted = steps.withColumn("trips", F.sum("change").over(by_time)).withColumn("seconds", (F.unix_micros(until) - F.unix_micros("at")) / 1e6)
    return counted.groupBy(*day).agg(
        F.sum("trips_started").alias("trips_started"), F.max("trips").alias("peak_trips"),
        F.min(F.struct((-F.col("trips")).alias("order"), "at"))["at"].alias("peak_time"),
        (F.sum(F.col("trips") * F.col("seconds")) / DAY_SECONDS).alias("avg_trips"))


def direct_times(*facts: DataFrame) -> DataFrame:
    """Median duration and number of trips for every ordered pair of different zones."""
    pair = ["pickup_locationid", "dropoff_locationid"]
    trips = None
    for own in facts:
        timed = own.select(*pair, seconds_between("pickup_datetime", "dropoff_datetime").alias("seconds")).where("pickup_locationid <> dropoff_locationid AND seconds > 0")
        trips = timed if trips is None else trips.unionByName(timed)
    return trips.groupBy(*pair).agg(F.count("*").alias("trips"), F.percentile("seconds", F.lit(0.5)).alias("travel_seconds"))


def complete_times(direct: DataFrame) -> DataFrame:
    """Travel times of all pairs of zones that trips connect, directly or by a chain.

    Each pass joins the best chains end to end, which doubles their length, until none gets
    faster.  A pass joins three zones at a time, so its work depends on the number of zones,
    not of trips.  Of equally fast chains the one with the fewest legs counts.
    """
    # Medians are whole or half seconds, so a way is one number, half seconds before legs, that adds up.
    way = (F.col("travel_seconds") * 2).cast("bigint") * LEGS + 1
    best = direct.select(F.col("pickup_locationid").alias("a"), F.col("dropoff_locationid").alias("b"), way.alias("way")).checkpoint()
    state = None
    while (found := best.agg(F.count("*"), F.sum("way")).first()) != state:
        state = found
        onward = best.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("way").alias("next"))
        longer = best.join(onward, "b").where("a <> c").select("a", F.col("c").alias("b"), (F.col("way") + F.col("next")).alias("way"))
        best = best.unionByName(longer).groupBy("a", "b").agg(F.min("way").alias("way")).checkpoint()
    pair = [F.col("a").alias("pickup_locationid"), F.col("b").alias("dropoff_locationid")]
    ways = F.struct((F.floor(F.col("way") / LEGS) / 2).alias("seconds"), (F.col("way") % LEGS).cast("int").alias("legs"))
    chains = best.select(*pair, ways.alias("way")).join(direct, ["pickup_locationid", "dropoff_locationid"], "left")
    return chains.select(
        "pickup_locationid", "dropoff_locationid", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.when(F.col("trips").isNull(), F.col("way.legs")).otherwise(1).alias("legs"), F.coalesce("travel_seconds", "way.seconds").alias("travel_seconds"))
