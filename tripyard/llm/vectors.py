"""Labelled vectors that can be compared with each other."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column, dimensions: int) -> np.ndarray:
    """A list column as a matrix of doubles, one row a vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column.flatten(), math.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.float64)


def labelled_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> tuple[DataFrame, int]:
    """``vec_id, label, embedding`` of the rows that can be compared, and their dimension.

    Left out: rows without an id, a label or a vector, vectors with a null or non-finite
    component, and vectors whose length isn't the usual one.  Rows that share an id count as
    one vector, the smallest by label and components.
    """
    chosen = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding")).where(
        "vec_id is not null and label is not null and size(embedding) > 0")
    usual = chosen.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return chosen, 0
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = chosen.where((F.size("embedding") == usual.n) & finite)
    return kept.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding"), usual.n
