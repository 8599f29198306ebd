"""Session windows that stay parallel when one key holds a large share of the events.

Spark's ``session_window`` aggregation shuffles every event of a key to one task before
merging sessions.  Here events are range-partitioned on (keys, time) instead, so a busy
key spans many tasks.  Each task cuts its ordered slice into session fragments and
emits one summary row per fragment.  Only the first and the last fragment of a range
can continue across a range boundary, so only those (at most two per range) are merged
by key in a second pass; every other fragment is already a whole session.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

# Python workers need this module's task code; ship it with the task (by value) so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _same_key(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Row-wise key equality where two nulls are equal."""
    same = np.ones(len(a), dtype=bool)
    for c in a.columns:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        both_null = pd.isna(x) & pd.isna(y)
        with np.errstate(invalid="ignore"):
            same &= both_null | (~pd.isna(x) & ~pd.isna(y) & (x == y))
    return same


def _fragments(keys: Sequence[str], gap_us: int):
    """Cut each ordered partition into fragments, carrying the open one across batches.

    The partition's first and last fragments are flagged ``_edge``: they may continue a
    session that a neighbouring range started or ends.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        first_pending = True

        def flagged(frame: pd.DataFrame, last: bool = False) -> pd.DataFrame:
            nonlocal first_pending
            frame = frame.reset_index(drop=True)
            edge = np.zeros(len(frame), dtype=bool)
            if len(frame):
                edge[0] |= first_pending
                edge[-1] |= last
                first_pending = False
            return frame.assign(_edge=edge)

        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[list(keys)].reset_index(drop=True)
            t = pdf["_t"].to_numpy(dtype="int64")
            v = pdf["_v"].astype("float64").to_numpy()
            prev_k = k.shift(1)
            starts = ~_same_key(k, prev_k)
            starts[1:] |= (t[1:] - t[:-1]) > gap_us
            starts[0] = True
            frag = np.cumsum(starts) - 1
            has_v = ~np.isnan(v)
            grouped = pd.DataFrame({"frag": frag, "t": t, "v": np.where(has_v, v, 0.0), "hv": has_v.astype("int64")})
            agg = grouped.groupby("frag", sort=True).agg(
                _start=("t", "min"), _last=("t", "max"), _count=("t", "size"), _vsum=("v", "sum"), _vcnt=("hv", "sum"))
            first_rows = np.flatnonzero(starts)
            out = pd.concat([k.iloc[first_rows].reset_index(drop=True), agg.reset_index(drop=True)], axis=1)
            if carry is not None:
                joins = (_same_key(carry[list(keys)].reset_index(drop=True), out[list(keys)].iloc[:1].reset_index(drop=True))[0]
                         and out["_start"].iloc[0] - carry["_last"].iloc[0] <= gap_us)
                if joins:
                    out.loc[0, "_start"] = carry["_start"].iloc[0]
                    for c in ("_count", "_vsum", "_vcnt"):
                        out.loc[0, c] = out[c].iloc[0] + carry[c].iloc[0]
                else:
                    yield flagged(carry)
            carry = out.iloc[-1:].reset_index(drop=True)
            if len(out) > 1:
                yield flagged(out.iloc[:-1])
        if carry is not None:
            yield flagged(carry, last=True)

    return cut


def session_summaries(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    value: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Sessions per key on ``ts``: a gap longer than ``gap_seconds`` starts a new one.

    Returns the keys, ``session_start`` (first event), ``session_end`` (last event plus
    the gap), ``trip_count`` and the sum and mean of the non-null ``value`` as doubles.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap_us = int(gap_seconds * 1_000_000)
    events = df.where(F.col(ts).isNotNull()).select(
        *keys, F.unix_micros(F.col(ts).cast("timestamp")).alias("_t"), F.col(value).cast("double").alias("_v"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_t")]
    ranged = events.repartitionByRange(n, *order).sortWithinPartitions(*order)
    key_fields = [f for f in events.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("_start", LongType()), StructField("_last", LongType()),
                                      StructField("_count", LongType()), StructField("_vsum", DoubleType()),
                                      StructField("_vcnt", LongType()), StructField("_edge", BooleanType())])
    fragments = ranged.mapInPandas(_fragments(keys, gap_us), schema)
    # Edge fragments meet per key; any other fragment is alone in its group, since a key
    # never has two fragments starting at the same time.
    fragments = fragments.withColumn("_grp", F.when(~F.col("_edge"), F.col("_start")))
    w = Window.partitionBy(*keys, "_grp").orderBy("_start")
    new_session = F.coalesce(F.col("_start") - F.lag("_last").over(w) > gap_us, F.lit(True))
    numbered = fragments.withColumn("_sid", F.sum(new_session.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_grp", "_sid").agg(
        F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("_count").alias("trip_count"),
        F.sum("_vsum").alias("_vsum"), F.sum("_vcnt").alias("_vcnt"))
    return merged.select(
        *keys,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
        F.when(F.col("_vcnt") > 0, F.col("_vsum") / F.col("_vcnt")).alias("avg_trip_distance"),
        F.when(F.col("_vcnt") > 0, F.col("_vsum")).alias("total_trip_distance"),
    )
