"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.bpe import encode_corpus

PIECES_PER_GROUP = 50_000


def token_pieces(docs: DataFrame, definition: str, sequence_length: int = 4096, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` per piece.  A null or blank text is
    the end id alone.
    """
    def cut(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        rows = []
        for i in range(len(doc_ids)):
            tokens = np.append(ids[starts[i]:starts[i + 1]], end_id).astype("<u4")
            rows += [(i, at // sequence_length, at, len(part), zlib.crc32(part.tobytes()))
                     for at in range(0, len(tokens), sequence_length) for part in (tokens[at:at + sequence_length],)]
        row, piece, start, length, crc = np.array(rows, np.int64).T
        return pa.record_batch([doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                               ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return encode_corpus(docs, definition, cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long", doc_id, text)


class OpenBins:
    """Open bins by remaining room, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, longest first, each into the tightest open bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, unused = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take_tightest(length)
        room, number = found or (capacity, unused)
        unused += found is None
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            opened.add(room - length, number)
    return bins, offsets


def pack(pieces: DataFrame, sequence_length: int = 4096, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``sequence_length``.

    Pieces are dealt at random into groups of about ``pieces_per_group``, which are packed
    side by side.  Only the last few sequences of a group have room left, so grouping costs
    less than one sequence in a thousand.  An empty table gives an empty result.
    """
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // pieces_per_group))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pack_group")]

    def pack_group(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(table["length"].to_numpy(), sequence_length)
        first = table["pack_group"][0].as_py() << 40
        return table.select(columns).append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(groups)).alias("pack_group"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return dealt.groupBy("pack_group").applyInArrow(pack_group, f"{schema}, sequence_id long, offset long")
