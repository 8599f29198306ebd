"""Trip durations predicted from what is known at pickup."""

from __future__ import annotations

from math import pi

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import seconds_between

LEAST_TRIPS = 5


def _features() -> dict[str, Column]:
    """Numbers that are known at pickup; a missing distance counts as a short trip."""
    distance = F.greatest(F.coalesce(F.col("trip_distance").cast("double"), F.lit(1.0)), F.lit(0.05))
    hour = (F.hour("pickup_datetime") + F.minute("pickup_datetime") / 60) * (2 * pi / 24)
    return {
        "log_distance": F.log(distance), "log_distance_2": F.log(distance) ** 2, "no_distance": (F.coalesce(F.col("trip_distance"), F.lit(0)) <= 0).cast("double"),
        "hour_sin": F.sin(hour), "hour_cos": F.cos(hour), "hour_sin_2": F.sin(hour * 2), "hour_cos_2": F.cos(hour * 2),
        "weekend": F.dayofweek("pickup_datetime").isin(1, 7).cast("double"), "green": (F.col("service_type") == "Green").cast("double"),
        "passengers": F.coalesce(F.col("passenger_count").cast("double"), F.lit(1.0)),
    }


def predict_later_trips(facts: DataFrame, learn_before: str) -> DataFrame:
    """Predict the duration of every trip picked up from ``learn_before`` on.

    A linear model of the logarithm of the seconds learns from all earlier trips whose speed is
    plausible.  Zones then correct it: what trips from a zone, and then to a zone,
    typically took compared with the model shifts later trips.  Returns ``service_type, tripid,
    actual_seconds, predicted_seconds``; without earlier trips there are no rows.
    """
    timed = facts.withColumn("actual_seconds", seconds_between("pickup_datetime", "dropoff_datetime")).where("actual_seconds > 0")
    known = timed.select("service_type", "tripid", "pickup_datetime", "pickup_locationid", "dropoff_locationid", "actual_seconds",
                         F.log("actual_seconds").alias("label"), *[c.alias(n) for n, c in _features().items()]).checkpoint()
    earlier = F.col("pickup_datetime") < F.lit(learn_before).cast("timestamp")
    past = known.where(earlier)
    usual = past.where("actual_seconds BETWEEN 30 AND 4 * 3600")
    learn, later = (past if usual.isEmpty() else usual), known.where(~earlier)
    if learn.isEmpty():
        return later.select("service_type", "tripid", "actual_seconds", F.lit(0.0).alias("predicted_seconds")).limit(0)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_features()), outputCol="features"),
                             LinearRegression(loss="squaredError", regParam=0.001, solver="normal")]).fit(learn)
    zones = ["pickup_locationid", "dropoff_locationid"]
    rest = model.transform(learn).select(*zones, (F.col("label") - F.col("prediction")).alias("rest"))
    found = model.transform(later).select("service_type", "tripid", "actual_seconds", *zones, "prediction")
    for zone in zones:
        typical = F.when(F.count("*") >= LEAST_TRIPS, F.percentile_approx("rest", 0.5, 1000))
        shifts = rest.groupBy(zone).agg(F.coalesce(typical, F.lit(0.0)).alias("shift")).checkpoint()
        rest = rest.join(shifts, zone).withColumn("rest", F.col("rest") - F.col("shift")).drop("shift")
        found = found.join(shifts, zone, "left").withColumn("prediction", F.col("prediction") + F.coalesce("shift", F.lit(0.0))).drop("shift")
    seconds = F.exp(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(12.0)))
    return found.select("service_type", "tripid", "actual_seconds", seconds.alias("predicted_seconds"))
