"""Table layouts for cheaper period scans: plain, date-partitioned and clustered.

A filter on the stored date column prunes whole partitions; sorting rows by vendor
inside each file lets Parquet min/max statistics skip row groups for a vendor filter.
A filter on ``to_date(ts)`` prunes nothing, so queries filter the stored column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import date_range_filter
from tripyard.operators.relational import bounded_broadcast, with_position
from tripyard.sinks.files import publish_table
from tripyard.sources.footers import groups_within, parquet_footers


def with_date_partition(df: DataFrame, ts: str, name: str) -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(ts)))


def write_plain(df: DataFrame, table: str) -> str:
    return publish_table(df, table)


def write_partitioned_clustered(
    df: DataFrame, table: str, ts: str, date_col: str, cluster_by: Sequence[str] = ("VendorID",),
    rows_per_range: int = 500_000,
) -> str:
    """Write ``df`` partitioned by the date of ``ts`` and sorted by ``cluster_by`` in each file.

    Range partitioning on (date, cluster keys, ts) gives each task a contiguous slice, so
    a task writes few files, and a busy day is split across tasks by its timestamps.  There
    are at least as many ranges as the session has shuffle partitions: adaptive coalescing
    would otherwise fold a small table into one task that opens every date's file in turn.
    A large table gets more, so that a task can sort its rows in memory however many there are.
    """
    dated = with_date_partition(df, ts, date_col)
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_range))
    ranged = dated.repartitionByRange(n, F.col(date_col), *[F.col(c) for c in cluster_by], F.col(ts))
    return publish_table(ranged, table, partition_by=[date_col], sort_within=list(cluster_by))


def vendors_in_period(trips: DataFrame, pickup: str, start: str, end: str,
                      partition_col: str | None = None) -> DataFrame:
    """Distinct vendors with a pickup dated in [start, end] (a null vendor gives one null row).

    On a table partitioned by pickup date pass ``partition_col`` so the filter prunes
    partitions; otherwise the timestamp range is pushed to the Parquet scan.
    """
    cond = date_range_filter(pickup, start, end)
    if partition_col is not None:
        cond = F.col(partition_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return trips.where(cond).select("VendorID").distinct()


def vendor_trips_in_period(trips: DataFrame, pickup: str, vendor: int, start: str, end: str,
                           partition_col: str | None = None) -> DataFrame:
    """Trips of one vendor with a pickup dated in [start, end]; null vendors never match."""
    cond = date_range_filter(pickup, start, end)
    if partition_col is not None:
        cond = F.col(partition_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return trips.where(cond & (F.col("VendorID") == vendor)).agg(F.count(F.lit(1)).alias("trips"))


def partition_row_counts(table: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition value, largest first (ties by value), with their position."""
    counts = table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("trips"))
    ranked = with_position(counts, [F.col("trips").desc(), F.col(partition_col).asc_nulls_first()])
    return ranked.select("position", partition_col, "trips")


def scan_footprint(table: DataFrame, layout: str, partition_filter: Column | None = None) -> DataFrame:
    """Files, bytes and rows a scan of ``table`` opens, one row labelled ``layout``.

    ``partition_filter`` may only test partition columns: it prunes whole folders, and
    every file left is opened.  The file of each row comes from the ``_metadata``
    column; grouping by file combines map-side, so the shuffle carries one row per file
    per task, and no data column is read.
    """
    scoped = table.where(partition_filter) if partition_filter is not None else table
    per_file = scoped.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    ).select(F.lit(layout).alias("layout"), "files", "bytes", "rows")


def table_folder(spark: SparkSession, table: str) -> str:
    """Folder that holds the files of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]


def read_footprint(footers: DataFrame, layout: str, columns: Sequence[str], bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """What a query reads on one layout: row groups, rows, and bytes of its ``columns``.

    Row groups whose footers rule out the ``bounds`` are skipped.
    """
    read = footers.join(groups_within(footers, bounds), ["file_path", "row_group"], "left_semi").where(F.col("column_name").isin(*columns))
    groups = read.groupBy("file_path", "row_group").agg(F.max("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    return groups.agg(F.count("*").alias("row_groups"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).select(
        F.lit(layout).alias("layout"), "row_groups", "rows", "bytes")


def share_before(df: DataFrame, column: str) -> DataFrame:
    """``value, share``: for each value of a code column, the share of rows with a smaller one."""
    counts = df.groupBy(F.col(column).alias("value")).count()  # a row per code, so one task orders them
    order = Window.orderBy("value")
    before = F.coalesce(F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select("value", (before / F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("share"))


def write_clustered_by_both(df: DataFrame, table: str, first: str, second: str, rows_per_block: int = 10_000) -> str:
    """Write ``df`` so that a filter on either column alone skips most files.

    Each value is placed by the share of rows below it, and the bits of both places are
    interleaved into one number (a Z-order curve).  Rows close on the curve are close in both
    columns, and every file takes a stretch of it.  The other columns split a pair of
    values that fills several files.
    """
    files = max(1, round(df.count() / rows_per_block * 4 / 3))
    bits = max(1, math.ceil(math.log2(files) / 2) + 2)
    curve = F.lit(0).cast("long")
    placed = df
    for which, column in enumerate((first, second)):
        places = share_before(df, column).select(F.col("value").alias(f"_v{which}"), F.floor(F.col("share") * (1 << bits)).alias(f"_p{which}"))
        placed = placed.join(bounded_broadcast(places), F.col(column).eqNullSafe(F.col(f"_v{which}")), "left")
        for bit in range(bits):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(f"_p{which}", bit).bitwiseAND(1), 2 * bit + 1 - which))
    order = ["_curve", first, second, "_rest"]
    placed = placed.withColumn("_curve", curve).withColumn("_rest", F.xxhash64(*df.columns))
    ranged = placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns)
    return publish_table(ranged, table, max_rows_per_file=rows_per_block)


def rows_read_per_value(footers: DataFrame, table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every value of the columns, the rows that have it and those of the row groups that
    a filter for it alone reads."""
    groups = footers.where(F.col("column_name").isin(*columns)).select("column_name", "rows", F.explode(F.sequence("lowest", "highest")).alias("value"))
    read = groups.groupBy("column_name", "value").agg(F.sum("rows").alias("rows_read"))
    values = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns])).alias("v"))
    return values.groupBy("v.column_name", "v.value").agg(F.count("*").alias("trips")).join(read, ["column_name", "value"])
