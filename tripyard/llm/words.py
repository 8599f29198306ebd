"""Whole-batch word splitting shared by the text operators.

Texts reach Python as Arrow batches.  The helpers here cut a batch into slices that hold
a bounded amount of text and split all texts of a slice at once, so no operator loops
over characters in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from tripyard.session import configure, ensure_checkpoint_dir

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators: the library's own, small Arrow batches so
    that long texts don't fill a worker's memory, and removal of shuffle files once a step has
    ended, since the steps are checkpointed."""
    configure(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def slices(batches, text_column: str, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS):
    """Cut record batches into slices of about ``max_bytes`` of text.

    Every slice has at least one row, so one very long text forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = int(np.searchsorted(total, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of every text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)), np.uint64, len(texts))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order.  Sorting beats the hash table of ``np.unique`` here."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


LANES = np.uint64(0x0101010101010101)
LANE_LIMIT = 255


def set_bits(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many of each text's 64-bit hashes set each bit, highest bit first.

    ``owner`` is the sorted text index of each hash.  Bits are summed eight to a number, in
    runs short enough that a byte holds the count.
    """
    ones = np.zeros((texts, 64), np.int64)
    if not len(hashes):
        return ones
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    runs = np.flatnonzero(place % LANE_LIMIT == 0)
    of_text = owner[runs]
    texts_found, at = np.unique(of_text, return_index=True)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, runs).view(np.uint8).reshape(-1, 8)
        ones[texts_found, 63 - shift - 8 * np.arange(8)[:, None]] = np.add.reduceat(lanes, at, axis=0, dtype=np.int64).T
    return ones


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words (runs without ASCII white space) of all texts, one after another.

    Returns ``(starts, words)``: text ``i`` has ``words[starts[i]:starts[i + 1]]``.  Null and
    blank texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces = lists.flatten()
    filled = pc.not_equal(pc.binary_length(pieces), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return before[offsets], pieces.filter(filled)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for every text ``i``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]
