"""Registry-framed Avro for the two flat ride records, without the Avro package.

A framed message is a zero byte, a 4-byte big-endian schema id, then the Avro binary
encoding of a flat record: ``int`` fields as zig-zag variable-length integers and
``float`` fields as 4 little-endian bytes.  Spark's own ``from_avro``/``to_avro`` need
an extra package; these functions code whole Arrow batches and cover flat ride schemas only.
"""

from __future__ import annotations

import sys
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import FloatType, IntegerType, StructType

MAGIC = b"\x00"
#: Most bytes of a 32-bit integer.
INT_BYTES = 5

# Python workers need this module's task code; ship it with the task (by value) so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_records(schema_id: int, kinds: Sequence[str], columns: Sequence[np.ndarray]) -> pa.Array:
    """Framed records of whole columns.

    Every record has a row of bytes, wide enough for the longest, and a mask of those it uses.
    """
    rows = len(columns[0])
    header = np.frombuffer(MAGIC + struct.pack(">I", schema_id), np.uint8)
    parts, used = [np.tile(header, (rows, 1))], [np.ones((rows, len(header)), bool)]
    for kind, column in zip(kinds, columns):
        if kind == "int":
            whole = column.astype(np.int64)
            number = ((whole << 1) ^ (whole >> 63)).astype(np.uint64)
            groups = number[:, None] >> (np.uint64(7) * np.arange(INT_BYTES, dtype=np.uint64))
            wanted = np.column_stack([np.ones(rows, bool), groups[:, 1:] > 0, np.zeros(rows, bool)])
            parts.append(((groups & np.uint64(0x7F)) | wanted[:, 1:] * np.uint64(0x80)).astype(np.uint8))  # the top bit says that more follow
            used.append(wanted[:, :-1])
        else:
            parts.append(np.ascontiguousarray(column, "<f4").view(np.uint8).reshape(rows, 4))
            used.append(np.ones((rows, 4), bool))
    data, mask = np.hstack(parts), np.hstack(used)
    ends = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(data[mask])])


def decode_records(kinds: Sequence[str], messages: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Field columns of framed records, and which records are whole.

    All records are read at once, field by field, each from its own place in the data.
    """
    starts = np.frombuffer(messages.buffers()[1], np.int32)[messages.offset:messages.offset + len(messages) + 1]
    buffer = messages.buffers()[2]
    data = np.append(np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8), np.zeros(8, np.uint8))
    place, end, columns = starts[:-1].astype(np.int64) + 5, starts[1:].astype(np.int64), []
    whole = place <= end
    for kind in kinds:
        place = np.minimum(place, len(data) - 8)
        near = data[place[:, None] + np.arange(INT_BYTES)]
        if kind == "int":
            last = near < 0x80
            size = last.argmax(axis=1) + 1
            whole &= last.any(axis=1)
            taken = np.arange(INT_BYTES) < size[:, None]
            number = (((near & 0x7F).astype(np.int64) << (7 * np.arange(INT_BYTES))) * taken).sum(axis=1)
            value = (number >> 1) ^ -(number & 1)
            columns.append(value.astype(np.int32))
            whole &= columns[-1] == value
        else:
            size = 4
            columns.append(np.ascontiguousarray(near[:, :4]).view("<f4").ravel())
        place = place + size
        whole &= place <= end
    return columns, whole


def _kinds(schema: StructType) -> list[str]:
    kinds = []
    for f in schema.fields:
        if isinstance(f.dataType, IntegerType):
            kinds.append("int")
        elif isinstance(f.dataType, FloatType):
            kinds.append("float")
        else:
            raise ValueError(f"unsupported Avro field type {f.dataType}")
    return kinds


def to_framed_avro(schema: StructType, schema_id: int, *cols: Column) -> Column:
    """Framed Avro bytes of the record built from ``cols`` (in schema order, none null)."""
    kinds = _kinds(schema)

    @arrow_udf("binary")
    def encode(*columns: pa.Array) -> pa.Array:
        return encode_records(schema_id, kinds, [c.to_numpy(zero_copy_only=False) for c in columns])

    return encode(*cols)


def from_framed_avro(schema: StructType, col: Column) -> Column:
    """The record fields of framed Avro bytes as a struct; null bytes give a null
    struct, and malformed bytes a struct of nulls."""
    kinds, names = _kinds(schema), schema.fieldNames()

    @arrow_udf(schema)
    def decode(messages: pa.Array) -> pa.Array:
        columns, whole = decode_records(kinds, pc.fill_null(messages, b""))
        return pa.StructArray.from_arrays([pa.array(c, mask=~whole) for c in columns], names)

    return F.when(col.isNotNull(), decode(col))
