"""Follow every raw trip to the trip facts: loaded, or rejected and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.relational import bounded_broadcast, dedupe_first
from tripyard.plans.facts import known_zones
from tripyard.plans.staging import TIME_COLUMNS

REJECTED = ("no_vendor", "superseded", "unknown_zone")


def frequent_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that may hold more rows than a task's share; never more than shuffle partitions."""
    share = 1 / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(F.struct(*keys).alias("key")).stat.freqItems(["key"], max(share, 1e-4))
    return found.select(F.explode("key_freqItems").alias("key")).select("key.*")


def row_outcomes(raw: DataFrame, service: str, dim: DataFrame) -> DataFrame:
    """Raw green or yellow trips with the column ``outcome``.

    ``no_vendor``: the vendor is null.  ``superseded``: staging keeps another row with the same
    vendor and pickup time; of exact copies one is kept.  ``unknown_zone``: a location is
    missing from the zones or of an unknown borough.  ``loaded``: the row is in the facts.

    Rows meet the others of their vendor and time once, in one shuffle.  For a vendor and time
    shared by very many rows, the kept row is found first and broadcast, so those rows are
    spread over all tasks.  ``raw`` is read from Parquet files, whose row positions tell exact
    copies apart.
    """
    pickup, dropoff = TIME_COLUMNS[service]
    keys, place = [pickup, "VendorID"], ["_file", "_row"]
    order = [dropoff, *[c for c in raw.columns if c not in (*keys, dropoff)]]
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    with_vendor = placed.where(F.col("VendorID").isNotNull())

    same_key = F.col(pickup).eqNullSafe(F.col("_time")) & (F.col("VendorID") == F.col("_vendor"))
    often = with_vendor.join(F.broadcast(frequent_keys(with_vendor, keys).toDF("_time", "_vendor")), same_key, "left_semi")
    firsts = dedupe_first(often, keys, [*order, *place]).select(*keys, *place).toDF("_time", "_vendor", "_first_file", "_first_row")
    found = placed.join(F.broadcast(firsts), same_key, "left").select(
        *raw.columns,
        F.when(F.col("VendorID").isNull() | F.col("_vendor").isNotNull(), F.xxhash64(*place)).alias("_spread"),
        ((F.col("_file") == F.col("_first_file")) & (F.col("_row") == F.col("_first_row"))).alias("_is_first"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_spread").orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    found = found.withColumn("_kept", F.coalesce("_is_first", rank == 1))

    zones = bounded_broadcast(known_zones(dim).select("locationid").distinct())
    for role, location in (("_pu", "PULocationID"), ("_do", "DOLocationID")):
        found = found.join(zones.withColumnRenamed("locationid", role), F.col(location) == F.col(role), "left")
    outcome = (F.when(F.col("VendorID").isNull(), "no_vendor").when(~F.col("_kept"), "superseded")
               .when(F.col("_pu").isNull() | F.col("_do").isNull(), "unknown_zone").otherwise("loaded"))
    return found.select(*raw.columns, outcome.alias("outcome"))


def outcome_counts(raw: DataFrame, rejected: DataFrame, service_type: str) -> DataFrame:
    """Rows and rows of every outcome per monthly file; what wasn't rejected is loaded."""
    rows = raw.select("source_file", F.lit("raw_rows").alias("outcome")).unionByName(rejected.select("source_file", "outcome"))
    counts = rows.groupBy(F.lit(service_type).alias("service_type"), "source_file").agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("raw_rows", *REJECTED)])
    return counts.withColumn("loaded", F.expr(f"raw_rows - {' - '.join(REJECTED)}"))
