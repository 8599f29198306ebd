"""Relational operators shared by the models and reports.

Each is a short composition of DataFrame operations chosen for the plan it produces:
aggregates that combine map-side before the shuffle, broadcast joins only behind a size
bound, and ordered results that sort only what was already reduced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import ensure_checkpoint_dir

# Largest dimension we are willing to copy to every executor: rows, and bytes of values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Bytes per value of fixed-width types; text, binary and nested values are measured.
FIXED_WIDTHS = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    width = FIXED_WIDTHS.get(type(field.dataType))
    if width is not None:
        return F.lit(width)
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``dim`` for a broadcast join only when it provably has at most ``max_rows``
    rows and ``max_bytes`` bytes of values.

    Both are measured in one job over ``limit(max_rows + 1)``, so a large table costs one
    small job; above either bound the join is left to Spark (sort-merge, or AQE's
    runtime choice).
    """
    sized = dim.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(sum((_value_bytes(f) for f in dim.schema.fields), F.lit(0)).cast("bigint")).alias("bytes"),
    ).first()
    if sized["rows"] <= max_rows and (sized["bytes"] or 0) <= max_bytes:
        return F.broadcast(dim)
    return dim


def null_last_key(cols: Iterable[str | Column]) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls after values."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.extend([col.isNull(), col])
    return F.struct(*parts)


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` ascending, nulls last.

    Spark keeps only the first row of each key in every task before the shuffle, so a key
    that holds a large share of the rows sends no more than one row per task.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    return df.withColumn("_place", place).where("_place = 1").select(*df.columns)


def join_lookup(
    df: DataFrame,
    dim: DataFrame,
    left_key: str | Column,
    dim_key: str,
    columns: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a small dimension on one key and add ``columns`` (new name -> dim column)."""
    picked = dim.select(F.col(dim_key).alias("_lookup_key"), *[F.col(src).alias(dst) for dst, src in columns.items()])
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    joined = df.join(bounded_broadcast(picked), left == F.col("_lookup_key"), how)
    return joined.drop("_lookup_key")


def union_common(frames: dict[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """Union frames on the columns they all share, in the first frame's order, tagged by name."""
    names = list(frames)
    shared = [c for c in frames[names[0]].columns if all(c in f.columns for f in frames.values())]
    parts = [frames[n].select(*shared, F.lit(n).alias(tag)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of an already small result 1..n in ``order``.

    The window has no partition, so only use it on reduced results (a top-k or an
    aggregate over a bounded key such as zones or dates).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position; Spark plans a per-task top-k."""
    return with_position(df.orderBy(*order).limit(k), order, name)


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the column's maximum (ties kept), via a scalar subquery."""
    top = df.select(F.max(col))
    return df.where(F.col(col) == top.scalar())


def percentiles_of_groups(df: DataFrame, keys: Sequence[str], col: str, ps: Sequence[float], num_ranges: int | None = None) -> DataFrame:
    """Exact continuous percentiles ``p0, p1, ...`` of ``col`` per group, for groups of any size.

    Values are counted first, and the counts are dealt over ranges in order of group and
    value.  Every range numbers its own values after the total of the ranges before it, so no
    task holds a whole group.  For values that mostly repeat, :func:`exact_percentiles` is
    cheaper.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(col).cast("double")
    counts = df.where(value.isNotNull()).groupBy(*keys, value.alias("_v")).agg(F.count("*").alias("_n"))
    ranged = counts.repartitionByRange(n, *keys, "_v").withColumn("_range", F.spark_partition_id()).checkpoint()
    by_group = Window.partitionBy(*keys)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_own")).select(
        "*", F.sum("_own").over(by_group).alias("_all"),
        F.coalesce(F.sum("_own").over(by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    totals = totals.select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col("_range").alias("_r"), "_all", "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy("_range", *keys).orderBy("_v"))
    placed = ranged.join(totals, [F.col("_range") == F.col("_r"), *same]).withColumn("_end", end)
    found = []
    for i, p in enumerate(ps):
        place = F.lit(float(p)) * (F.col("_all") - 1)

        def value_at(at: Column) -> Column:
            return F.max(F.when((at >= F.col("_end") - F.col("_n")) & (at < F.col("_end")), F.col("_v")))

        low, high, part = value_at(F.floor(place)), value_at(F.ceil(place)), F.max(place - F.floor(place))
        found.append((low + (high - low) * part).alias(f"p{i}"))
    return placed.groupBy(*keys).agg(*found)


def exact_percentiles(values: Column, ps: Sequence[float]) -> list[Column]:
    """Continuous percentiles (interpolated at p*(n-1)) as doubles, one column per p.

    Spark's ``percentile`` keeps a value-to-count map per group and merges the maps
    map-side, so a large group with repeating values (cents, whole seconds) stays small.
    """
    arr = F.percentile(values.cast("double"), F.array(*[F.lit(p) for p in ps]))
    return [arr.getItem(i) for i in range(len(ps))]


def approx_percentiles(values: Column, ps: Sequence[float], accuracy: int = 10_000) -> list[Column]:
    """Percentiles from Spark's quantile sketch; each result is one of the group's values."""
    arr = F.percentile_approx(values.cast("double"), [float(p) for p in ps], accuracy)
    return [arr.getItem(i) for i in range(len(ps))]


def rank_desc(partition: Sequence[str], measure: str) -> tuple[Column, Column]:
    """Descending rank with gaps, and percent rank, within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return F.rank().over(w), F.percent_rank().over(w)


def percentile_over(df: DataFrame, keys: Sequence[str], col: str, p: float, name: str) -> DataFrame:
    """Every row with its group's exact percentile of ``col`` in column ``name``.

    The percentiles come from :func:`percentiles_of_groups` and are joined back on the keys,
    so no group is ever gathered whole into one task as a window over the group would.
    """
    per_group = percentiles_of_groups(df, keys, col, [p]).withColumnRenamed("p0", name)
    renamed = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = [df[k].eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])
