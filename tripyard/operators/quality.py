"""Data checks.  Each check finds offending rows; the report counts them per check.

Row-level checks are evaluated together in one aggregate pass (``count_if``); the
uniqueness check needs a grouping on the tested column, which is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.relational import bounded_broadcast


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs more than once (every such row)."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1").select(col)
    return df.join(repeated, col, "left_semi")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_relationship(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``col`` has no match in ``parent.key``."""
    keys = bounded_broadcast(parent.select(F.col(key).alias("_parent_key")).distinct())
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is null or outside ``values``."""
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def count_null(df: DataFrame, col: str) -> int:
    return df.where(F.col(col).isNull()).count()


def _status(failures, severity: str):
    return F.when(failures == 0, "pass").otherwise("warn" if severity == "warn" else "fail")


STAGED_CHECKS = {
    "tripid_unique": "tripid", "tripid_not_null": "tripid", "pickup_locationid_in_zones": "pickup_locationid",
    "dropoff_locationid_in_zones": "dropoff_locationid", "payment_type_accepted": "payment_type",
}


ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def failing_rows(staged: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """The rows that each check of :func:`staged_checks` counts, with the check's name.  A row
    comes once for every check it fails."""
    zones = zones_raw.select(F.col("locationid").cast("bigint").alias("locationid"))
    parts = []
    for name, col in STAGED_CHECKS.items():
        if name.endswith("_unique"):
            rows = check_unique(staged, col)
        elif name.endswith("_not_null"):
            rows = check_not_null(staged, col)
        elif name.endswith("_in_zones"):
            rows = check_relationship(staged, col, zones, "locationid")
        else:
            rows = check_accepted_values(staged, col, ACCEPTED_PAYMENT_TYPES)
        parts.append(rows.select(F.lit(name).alias("check_name"), *staged.columns))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def staged_checks(staged: DataFrame, zones_raw: DataFrame, model: str) -> DataFrame:
    """Failures per check on one staged model, as warnings; a check whose column the model
    lacks is left out.

    One pass groups staged rows by trip id, carrying counts of the row-level failures;
    the zone checks are broadcast joins folded into that pass as flags.
    """
    names = [name for name, col in STAGED_CHECKS.items() if col in staged.columns]
    zone_ids = bounded_broadcast(zones_raw.select(F.col("locationid").cast("bigint").alias("_zid")).distinct())
    flagged = (
        staged.select(*dict.fromkeys(STAGED_CHECKS[name] for name in names))
        .join(zone_ids.withColumnRenamed("_zid", "_pu_hit"), F.col("pickup_locationid") == F.col("_pu_hit"), "left")
        .join(zone_ids.withColumnRenamed("_zid", "_do_hit"), F.col("dropoff_locationid") == F.col("_do_hit"), "left")
    )
    row_failures = {
        "pickup_locationid_in_zones": F.col("pickup_locationid").isNotNull() & F.col("_pu_hit").isNull(),
        "dropoff_locationid_in_zones": F.col("dropoff_locationid").isNotNull() & F.col("_do_hit").isNull(),
        "payment_type_accepted": ~F.coalesce(F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES), F.lit(False)),
    }
    per_id = flagged.groupBy("tripid").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(row_failures[name]).alias(name) for name in names if name in row_failures]
    )
    failures = {name: F.col(name) for name in names} | {
        "tripid_unique": F.when(F.col("tripid").isNotNull() & (F.col("n") > 1), F.col("n")),
        "tripid_not_null": F.when(F.col("tripid").isNull(), F.col("n")),
    }
    totals = per_id.agg(*[F.coalesce(F.sum(failures[name]), F.lit(0)).alias(name) for name in names])
    stacked = totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("failures")) for name in names])))
    return stacked.select("check_name", F.lit(model).alias("model"), F.lit("warn").alias("severity"), "failures",
                          _status(F.col("failures"), "warn").alias("status"))


def staging_report(green_staged: DataFrame, zones_raw: DataFrame, revenue_mart: DataFrame) -> DataFrame:
    """Failures per check on staged green trips (warnings) and the revenue mart (an error)."""
    mart_nulls = revenue_mart.agg(F.count_if(F.col("revenue_monthly_total_amount").isNull()).cast("bigint").alias("failures"))
    errors = mart_nulls.select(
        F.lit("revenue_monthly_total_amount_not_null").alias("check_name"),
        F.lit("monthly_zone_revenue").alias("model"),
        F.lit("error").alias("severity"),
        "failures",
        _status(F.col("failures"), "error").alias("status"),
    )
    return staged_checks(green_staged, zones_raw, "stage_green_trips").unionByName(errors)
