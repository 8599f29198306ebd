"""Remove passages that an earlier document already holds, by seeds and window hashes.

A passage is a window of ``window`` consecutive words.  Short seeds chosen by winnowing join
the documents.  Around every seed that two documents share, the hashes of all windows are
compared, and each word inside a repeated window goes.  Equal hashes are grouped, so no two
documents have to be paired up, however many share a passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import slices, split_words, text_hashes

SEED_WORDS = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
TURN = np.uint64(0xC2B2AE3D27D4EB4F)


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * MIX) ^ (right + TURN)
    mixed ^= mixed >> np.uint64(29)
    mixed *= TURN
    return mixed ^ (mixed >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, built from runs of 1, 2, 4, ... words."""
    power, span, result, done = words, 1, None, 0
    while True:
        if length & span:
            if result is None:
                result = power
            else:
                end = len(words) - done - span + 1
                result = _combine(result[:max(end, 0)], power[done:done + max(end, 0)])
            done += span
        if done == length:
            return result
        power = _combine(power[:-span], power[span:]) if len(power) > span else power[:0]
        span *= 2


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in every run of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        span += step
    return at


class Passages:
    """Windows of a run of texts: where they start, their hashes and their seeds."""

    def __init__(self, texts: pa.Array, window: int):
        self.starts, words = split_words(texts)
        coded = words.dictionary_encode()
        hashes = text_hashes(coded.dictionary)[coded.indices.to_numpy()]
        count = np.maximum(np.diff(self.starts) - window + 1, 0)
        self.owner = np.repeat(np.arange(len(count)), count)
        self.place = np.arange(len(self.owner)) - np.repeat(np.cumsum(count) - count, count)
        self.first = np.cumsum(count) - count
        if not len(self.owner):
            self.seed_at, self.seed, self.hash = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            return
        begin = self.starts[self.owner] + self.place
        seeds = sequence_hashes(hashes, SEED_WORDS)
        self.seed_at = leftmost_minimum(seeds, window - SEED_WORDS + 1)[begin]
        self.seed = seeds[self.seed_at].view(np.int64)
        self.hash = sequence_hashes(hashes, window)[begin].view(np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of consecutive windows with the same seed: their first window and length."""
        first = np.flatnonzero(np.diff(self.seed_at, prepend=-1))
        return first, np.diff(np.append(first, len(self.seed_at)))


def _covered(spans: list[dict], window: int, words: int) -> np.ndarray:
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, [s["place"] for s in spans], 1)
    np.add.at(change, [s["place"] + s["windows"] + window - 1 for s in spans], -1)
    return np.cumsum(change[:-1]) > 0


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space after them."""
    begin = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for start, stop in edges.reshape(-1, 2):
        kept.append(text[at:begin[start]])
        at = begin[stop]
    return b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a window whose word sequence also starts in a document with
    a smaller id.

    Returns the columns of ``docs`` with the shortened text, plus ``n_words`` and
    ``n_removed``, which replace columns of these names.  Windows are judged on the input, not on what is left.  Rows that share an
    id take nothing from each other, rows without an id stay whole and take nothing, and a
    null text stays null.  The input must be repeatable, such as a written table.

    Every window belongs to its smallest seed, so equal windows have equal seeds.  Only seeds
    found under several ids go on.  Whole stretches of windows around a seed are compared
    first, which settles copies at once.  Where the surroundings of a seed differ, the first
    document of each variant compares its windows by hash.  No step pairs up the documents
    of a group: each compares itself with the smallest id of its group.
    """
    key = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text_key")]
    texts = docs.select(*key, F.col(text).alias("text")).where("_id is not null")
    id_type = texts.schema["_id"].dataType.simpleString()

    def seeds_of(batches):
        for part in slices(batches, "text"):
            found = Passages(part.column("text"), window)
            first, length = found.stretches()
            if len(first):
                last = found.hash[first + length - 1].view(np.uint64)
                whole = _combine(_combine(found.hash[first].view(np.uint64), last), length.astype(np.uint64))
                row = pa.array(found.owner[first])
                yield pa.record_batch([part.column("_id").take(row), part.column("_text_key").take(row), pa.array(found.seed[first]),
                                       pa.array(whole.view(np.int64)), pa.array(found.place[first], pa.int32()), pa.array(length, pa.int32())],
                                      ["_id", "_text_key", "seed", "stretch", "place", "windows"])

    def extended(batches):
        for part in slices(batches, "text"):
            found = Passages(part.column("text"), window)
            spans = part.column("spans")
            row = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            place, length = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            at = np.repeat(found.first[row] + place, length) + inside
            owner = pa.array(found.owner[at])
            yield pa.record_batch([part.column("_id").take(owner), part.column("_text_key").take(owner), pa.array(found.seed[at]),
                                   pa.array(found.hash[at]), pa.array(found.place[at], pa.int32())],
                                  ["_id", "_text_key", "seed", "hash", "place"])

    keys = f"_id {id_type}, _text_key long, seed long"
    seeds = texts.mapInArrow(seeds_of, f"{keys}, stretch long, place int, windows int")
    joined = seeds.groupBy("seed").agg(F.min("_id").alias("lo"), F.max("_id").alias("hi"), (F.min("stretch") < F.max("stretch")).alias("varied"))
    joined = joined.where("lo < hi").select("seed", "varied").checkpoint()  # a table of its own, so that Spark can split a join on a common seed
    shared = seeds.join(joined, "seed").checkpoint()
    earliest = shared.groupBy("seed", "stretch").agg(F.min("_id").alias("earliest")).checkpoint()  # likewise for a common passage
    shared = shared.join(earliest, ["seed", "stretch"])
    copies = shared.where("_id > earliest").select("_id", "_text_key", "place", "windows")

    def by_document(spans: DataFrame) -> DataFrame:
        return spans.groupBy("_id", "_text_key").agg(F.collect_list(F.struct("place", "windows")).alias("spans"))

    variants = by_document(shared.where("_id = earliest and varied"))
    windows = texts.join(variants, ["_id", "_text_key"]).mapInArrow(extended, f"{keys}, hash long, place int").checkpoint()
    firsts = windows.groupBy("seed", "hash").agg(F.min("_id").alias("lo"), F.max("_id").alias("hi")).where("lo < hi").checkpoint()
    repeated = windows.join(firsts, ["seed", "hash"]).where("_id > lo").select("_id", "_text_key", "place", F.lit(1).alias("windows"))
    spans = by_document(copies.unionByName(repeated))

    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    found = spans.select(F.col("_id").alias("_repeat_id"), F.col("_text_key").alias("_repeat_key"), F.col("spans").alias("_repeat_spans"))
    marked = docs.join(found, (key[0] == F.col("_repeat_id")) & (key[1] == F.col("_repeat_key")), "left")

    def shorten(batches):
        for part in slices(batches, text):
            old = part.column(text)
            starts, _ = split_words(old)
            count, removed, new = np.diff(starts), np.zeros(part.num_rows, np.int64), old.to_pylist()
            for i in np.flatnonzero(part.column("_repeat_spans").is_valid()).tolist():
                gone = _covered(part.column("_repeat_spans")[i].as_py(), window, int(count[i]))
                removed[i] = gone.sum()
                new[i] = cut_words(new[i].encode(), gone).decode()
            yield pa.record_batch([pa.array(new, pa.string()) if c == text else part.column(c) for c in columns]
                                  + [pa.array(count), pa.array(removed)], [*columns, "n_words", "n_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return marked.select(*columns, "_repeat_spans").mapInArrow(shorten, f"{schema}, n_words long, n_removed long")
