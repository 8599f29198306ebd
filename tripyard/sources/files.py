"""File and catalog sources for landed trip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _listing(spark: SparkSession, path: str) -> DataFrame:
    """``modificationTime, path, tag`` of every file of a dataset; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("modificationTime", "path", F.md5(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))).alias("tag"))


def first_file_tag(spark: SparkSession, path: str) -> str:
    """Short tag of the oldest file of a dataset, which changes when the dataset is replaced
    but not when files are added."""
    return _listing(spark, path).orderBy("modificationTime", "path").select(F.substring("tag", 1, 12)).first()[0]


def dataset_tag(spark: SparkSession, path: str) -> str:
    """Tag of all files of a dataset, which changes when any is added, removed or replaced."""
    return str(_listing(spark, path).agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64("tag"))).cast("string")).first()[0])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_parquet_tree(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Every Parquet file below ``root`` (all months), ignoring folder-name partitions."""
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_csv_raw(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Header CSV with every column as text: the raw values before any typing."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType) -> DataFrame:
    """Plain or gzip header CSV read with a declared schema.

    The header is checked against the schema and a field that does not parse fails the
    job (``FAILFAST``) instead of turning into null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIME_TEXT)
        .csv(path)
    )


def infer_csv_schema(spark: SparkSession, path: str | Sequence[str], sampling_ratio: float = 1.0) -> StructType:
    """Column types inferred from the data (every row at ratio 1.0)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("timestampFormat", TIME_TEXT)
        .option("timestampNTZFormat", TIME_TEXT)
        .csv(path)
        .schema
    )


def type_label(dtype) -> str:
    """Coarse type name of an inferred CSV column: INT, DOUBLE, TIMESTAMP or STRING."""
    if isinstance(dtype, (IntegerType, ShortType)):
        return "INT"
    if isinstance(dtype, (LongType, DoubleType, FloatType, DecimalType)):
        return "DOUBLE"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "TIMESTAMP"
    return "STRING"


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column of an inferred schema: position, name and coarse type."""
    rows = [(i + 1, f.name, type_label(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def external_table(
    spark: SparkSession, name: str, path: str | Sequence[str], schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Register (or replace) a catalog table over existing files and return it.

    Several paths, which may hold wildcards, become one view over all their files.  Columns
    then come from the files or from ``schema``, by name.
    """
    if isinstance(path, str):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
        return spark.table(name)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) if schema else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + " UNION ALL ".join(f"SELECT {columns} FROM {fmt}.`{p}`" for p in path))
    return spark.table(name)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def read_drifted(frames: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Union reads whose column types drift between months into one declared schema.

    Each group is read on its own and cast; missing columns become null.
    """
    parts = []
    for df in frames:
        cols = []
        for field in schema.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_stats(df: DataFrame) -> DataFrame:
    """File path, size in bytes and rows of every file behind a file-based DataFrame."""
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def load_seed(spark: SparkSession, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    """A small lookup CSV with lower-case column names; ``key`` typed, other columns text
    exactly as written (an empty field is null)."""
    raw = read_csv_raw(spark, path)
    return raw.select(
        *[
            (F.col(c).cast(key_type) if c.lower() == key.lower() else F.col(c)).alias(c.lower())
            for c in raw.columns
        ]
    )


def sql_over_view(df: DataFrame, name: str, text: str) -> DataFrame:
    """Register ``df`` as a session view called ``name`` and run Spark SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(text)
