"""Parquet footers as a table: what every file and row group holds, without reading any rows."""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Python workers need this module's task code; ship it with the task (by value) so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER = ("file_path string, row_group int, rows long, column_name string, column_type string, bytes long, "
          "nulls long, lowest long, highest long")
TYPE_NAMES = {"int32": "INT", "int64": "BIGINT", "double": "DOUBLE", "string": "STRING"}


def _whole(value) -> int | None:
    """A bound as a whole number: microseconds since 1970 for times, null for other kinds."""
    if isinstance(value, dt.datetime):
        return (value.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return value if isinstance(value, int) else None


def _rows_of(path: str) -> list[tuple]:
    """One row per row group and column of a file.  A file without row groups has one for each column."""
    store, inner = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    with store.open_input_file(inner) as file:
        footer = pq.ParquetFile(file).metadata
    schema = footer.schema.to_arrow_schema()
    kinds = {f.name: "TIMESTAMP" if pa.types.is_timestamp(f.type) else TYPE_NAMES.get(str(f.type), str(f.type).upper()) for f in schema}
    if not footer.num_row_groups:
        return [(path, None, 0, name, kind, 0, 0, None, None) for name, kind in kinds.items()]
    rows = []
    for number in range(footer.num_row_groups):
        group = footer.row_group(number)
        for i in range(group.num_columns):
            column, low, high, nulls = group.column(i), None, None, None
            if (known := column.statistics) is not None:
                nulls = known.null_count
                if known.has_min_max:
                    low, high = _whole(known.min), _whole(known.max)
            name = column.path_in_schema.split(".")[0]
            rows.append((path, number, group.num_rows, name, kinds[name], column.total_compressed_size, nulls, low, high))
    return rows


def parquet_footers(spark: SparkSession, *paths: str) -> DataFrame:
    """Rows, bytes, type and range of every column in every row group below ``paths``.

    Tasks read the footers of the files that Spark lists, so the store must be one that
    Python workers can open.  ``lowest`` and ``highest`` are known for whole
    numbers and times.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(list(paths)).select("path")

    def read(batches):
        for batch in batches:
            rows = [row for path in batch.column("path").to_pylist() for row in _rows_of(path)]
            names = [c.split()[0] for c in FOOTER.split(", ")]
            kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, kinds[f.split()[1]]) for c, f in zip(columns, FOOTER.split(", "))], names)

    slots = spark.sparkContext.defaultParallelism
    return listed.repartition(slots).mapInArrow(read, FOOTER)


def groups_within(footers: DataFrame, bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """``file_path, row_group`` of the row groups that may hold rows within the bounds of every
    column, as a reader judges them by their footers."""
    inside = F.lit(True)
    for name, (low, high) in bounds.items():
        overlaps = (F.col("lowest") <= high) & (F.col("highest") >= low)
        empty = F.coalesce(F.col("nulls") == F.col("rows"), F.lit(False))
        inside &= (F.col("column_name") != name) | F.coalesce(overlaps, ~empty)
    return footers.groupBy("file_path", "row_group").agg(F.bool_and(inside).alias("kept")).where("kept").drop("kept")
