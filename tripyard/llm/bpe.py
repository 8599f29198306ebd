"""BPE encoding and decoding of a corpus through a table of its distinct words.

A tokenizer that drops white space encodes every word on its own, and words repeat.  So
the corpus is split into words, each distinct word is encoded once, and the ids go back to
the positions the word came from.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm.words import split_words, text_hashes

BLOCK_BYTES = 16 << 20
WORDS_AT_ONCE = 1 << 19


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer, as text that tasks can carry.  ``path`` is the file; by
    default, ``name`` in the folder that the TOKENIZER_DIR setting gives."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def piece_table(definition: str) -> pa.Array:
    """The text piece of every id, ids being positions.  An id without a piece has null."""
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    pieces = [None] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces, pa.string())


def decode_texts(definition: str, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Text of every run ``ids[starts[i]:starts[i + 1]]``: its pieces joined by spaces, as a
    tokenizer without a decoder of its own writes them."""
    pieces = piece_table(definition).take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pieces), " ")


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, equal places of the numbers side by side."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, count: int) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(data, count * 4, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _blocks(batches, buckets: int):
    """The task's documents in blocks: ``(block, ids, word starts, word codes, words, bucket of each)``."""
    task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def block():
        table = pa.Table.from_batches(held).combine_chunks()
        starts, words = split_words(table["text"].chunk(0))
        coded = words.dictionary_encode()
        return (task << 32) + number, table["doc_id"].chunk(0), starts, coded.indices.to_numpy(), coded.dictionary, text_hashes(coded.dictionary) % buckets

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield block()
            number, held, size = number + 1, [], 0
    if held:
        yield block()


def encode_corpus(docs: DataFrame, definition: str, summarise: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
                  schema: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row's text and return what ``summarise`` makes of the ids.

    ``summarise(doc_ids, ids, starts)`` gets a run of documents, whose ids are
    ``ids[starts[i]:starts[i + 1]]``, and returns rows of ``schema``.  Null and blank texts
    have no ids.  Nulls and repeats in ``doc_id`` pass through, and other columns are
    ignored.

    The input is read twice and must be repeatable, such as a written table: once for the
    distinct words of every block of documents, once for the positions of the words.  Word
    lists travel as one row per block and word range.  A word that every document has thus
    moves once a block, and what is shuffled is less than the text.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()

    def word_lists(batches):
        for block, _, _, _, words, bucket in _blocks(batches, buckets):
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            bounds = pa.array(np.append(first, len(order)), pa.int32())
            lists = pc.binary_join(pa.ListArray.from_arrays(bounds, words.take(pa.array(order))), "\n")
            yield pa.record_batch([pa.array(np.full(len(found), block)), pa.array(found, pa.int32()), lists.cast(pa.string())], ["block", "bucket", "words"])

    def encode_words(batches):
        tokenizer, known = load_tokenizer(definition), {}
        for batch in batches:
            sizes, ids = [], []
            for words in batch.column("words").to_pylist():
                words = words.split("\n")
                new = [w for w in words if w not in known]
                for w, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    known[w] = np.array(found.ids, "<u4").tobytes()
                coded = [known[w] for w in words]
                sizes.append(_pack(np.fromiter(map(len, coded), np.int64, len(coded)) // 4))
                ids.append(_pack(np.frombuffer(b"".join(coded), "<u4")))
                words_in, ids_in = len(coded), sum(map(len, coded)) // 4
                sizes[-1], ids[-1] = (words_in, sizes[-1]), (ids_in, ids[-1])
            yield pa.record_batch([batch.column("block"), batch.column("bucket"),
                                   pa.array([n for n, _ in sizes], pa.int32()), pa.array([x for _, x in sizes], pa.binary()),
                                   pa.array([n for n, _ in ids], pa.int32()), pa.array([x for _, x in ids], pa.binary())],
                                  ["block", "bucket", "n_words", "sizes", "n_ids", "ids"])

    def positions(batches):
        for block, doc_ids, starts, codes, words, bucket in _blocks(batches, buckets):
            yield pa.record_batch([pa.array([block]), pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                                   pa.array([np.diff(starts).tolist()], pa.list_(pa.int32())),
                                   pa.array([len(codes)], pa.int64()), pa.array([_pack(codes)], pa.binary()),
                                   pa.array([len(words)], pa.int64()), pa.array([_pack(bucket)], pa.binary())],
                                  ["block", "doc_ids", "lengths", "n_codes", "codes", "n_words", "buckets"])

    def join_ids(texts: pa.Table, words: pa.Table):
        lists = sorted(words.to_pylist(), key=lambda r: r["bucket"])
        sizes = np.concatenate([_unpack(r["sizes"], r["n_words"]) for r in lists] or [np.zeros(0, np.uint32)]).astype(np.int64)
        flat = np.concatenate([_unpack(r["ids"], r["n_ids"]) for r in lists] or [np.zeros(0, np.uint32)])
        for row in texts.to_pylist():
            order = np.argsort(_unpack(row["buckets"], row["n_words"]), kind="stable")
            begin, size = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            begin[order], size[order] = np.cumsum(sizes) - sizes, sizes
            codes = _unpack(row["codes"], row["n_codes"])
            starts = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
            doc_ids = texts["doc_ids"].combine_chunks().flatten()
            at = 0
            while at < len(doc_ids):
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + WORDS_AT_ONCE, side="right")) - 1)
                part = codes[starts[at]:starts[to]]
                length = size[part]
                total = np.concatenate([[0], np.cumsum(length)])
                ids = flat[np.repeat(begin[part] - total[:-1], length) + np.arange(total[-1])]
                yield summarise(doc_ids.slice(at, to - at), ids, total[starts[at:to + 1] - starts[at]])
                at = to

    lists = chosen.mapInArrow(word_lists, "block long, bucket int, words string").repartition("bucket")
    encoded = lists.mapInArrow(encode_words, "block long, bucket int, n_words int, sizes binary, n_ids int, ids binary")
    texts = chosen.mapInArrow(positions, f"block long, doc_ids array<{id_type}>, lengths array<int>, n_codes long, codes binary, n_words long, buckets binary")

    def joined(texts_of_block: pa.Table, words_of_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(join_ids(texts_of_block, words_of_block)))

    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(joined, schema)
