"""Hashed character n-grams of whole batches, and bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hashed_ngrams(texts: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Buckets of all n-grams: ``(starts, [buckets of each size])``.

    Text ``i`` has the n-grams at ``starts[i]:starts[i + 1]``.  Spaces pad every text, so no
    n-gram spans two texts and even an empty text has a few.
    """
    pad = " " * max(sizes)
    filled = pc.fill_null(texts, "")
    codes = np.frombuffer((pad.join(filled.to_pylist()) + pad).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(filled).to_numpy(zero_copy_only=False) + len(pad), dtype=np.int64)])
    found, value = [], codes * FACTORS[0]
    for size in range(1, max(sizes) + 1):
        if size > 1:
            value[:1 - size] += codes[size - 1:] * FACTORS[size - 1]
        if size in sizes:
            mixed = (value ^ (value >> np.uint64(31))) * FACTORS[-size]
            found.append((mixed >> np.uint64(64 - bits)).astype(np.int32))
    return starts, found


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``label, text`` of at most ``most`` labelled documents, chosen by a hash of the id.

    ``labels`` has the columns ``doc_id, label``; rows with a null in either don't count.
    """
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").repartition(16, "doc_id").select("label", "text").checkpoint()


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, as text, falls into one of ``folds`` parts."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
