"""Parquet and catalog sinks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.files import ensure_database


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet dataset; ``mode`` is ``errorifexists`` (fail if present) or ``overwrite``."""
    df.write.mode(mode).parquet(path)
    return path


def write_repartitioned(df: DataFrame, path: str, n: int, mode: str = "overwrite") -> str:
    """Write exactly ``n`` balanced files (a round-robin shuffle)."""
    df.repartition(n).write.mode(mode).parquet(path)
    return path


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a report as one file.

    ``repartition(1)`` adds a shuffle after the aggregate, so the aggregate itself keeps
    its parallelism; only the already small result meets in one task.
    """
    writer = df.repartition(1).write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "overwrite",
    dynamic: bool = True,
) -> str:
    """Write a dataset partitioned by columns; with ``dynamic`` only the partitions present
    in ``df`` are replaced and all others stay untouched."""
    writer = df.write.mode(mode).partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def schema_location(spark: SparkSession, root: str, schema: str) -> str:
    """Create the schema (database) at ``root/<schema>.db`` when missing; return its name."""
    ensure_database(spark, schema, f"{root.rstrip('/')}/{schema}.db")
    return schema


def publish_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    fmt: str = "parquet",
    location: str | None = None,
    max_rows_per_file: int = 0,
) -> str:
    """Replace a catalog table with ``df``.

    Every run writes a new folder below ``location`` (the schema folder by default), and the
    table switches to it once the write is complete.  A failed write leaves the old table, and
    results read from an earlier run stay readable.
    ``sort_within`` clusters rows inside each file so min/max statistics let filters
    skip row groups.
    """
    spark = df.sparkSession
    if location is None:
        db, _, table = name.rpartition(".")
        db_uri = spark.sql(f"DESCRIBE DATABASE {db or 'default'}").where("info_name = 'Location'").first()[1]
        location = f"{db_uri.rstrip('/')}/{table}"
    location = f"{location.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.format(fmt).option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name


def view_name(schema: str, model: str) -> str:
    """Session views cannot carry a schema qualifier, so the schema prefixes the name."""
    return f"{schema}_{model}"


def publish_view(df: DataFrame, schema: str, model: str) -> str:
    """Expose a lazy model as a session view (nothing is computed until it is read)."""
    name = view_name(schema, model)
    df.createOrReplaceTempView(name)
    return name


def materialize(df: DataFrame, model: str, kind: str, layer: str, target: str, staging: str | None = None) -> DataFrame:
    """Publish a model as a ``table`` or ``view``.

    Core models go to the ``target`` schema; every other layer goes to ``staging``,
    which defaults to the target.  Returns the published model.
    """
    schema = target if layer == "core" or staging is None else staging
    spark = df.sparkSession
    if kind == "table":
        return spark.table(publish_table(df, f"{schema}.{model}"))
    if kind == "view":
        return spark.table(publish_view(df, schema, model))
    raise ValueError(f"unknown kind {kind!r}")
