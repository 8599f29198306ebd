"""Nearest vectors by inner product, with one-bit codes and exact reranking."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROTATION_SEED = 7
QUERIES_AT_ONCE = 64


def _matrix(column, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column.flatten(), math.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def random_rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, int]:
    """``vec_id, embedding`` of the vectors that can be searched, and their dimension.

    Left out: null, empty and zero vectors, vectors that hold a null or non-finite
    component, rows without an id, and vectors whose length isn't the usual one.  Rows that
    share an id count as one vector, the smallest of them.
    """
    chosen = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    dimensions = chosen.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if dimensions is None:
        return chosen, 0
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = chosen.where((F.size("embedding") == dimensions.n) & finite & F.exists("embedding", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), dimensions.n


def one_bit_codes(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add ``code, length, agreement``: the signs of the rotated vector as packed bits, its
    norm, and the inner product of the unit vector with its own code."""
    rotation = random_rotation(dimensions)

    def encode(batches):
        for batch in batches:
            turned = _matrix(batch.column("embedding"), dimensions).astype(np.float32) @ rotation
            length = np.linalg.norm(turned.astype(np.float64), axis=1)
            agreement = np.abs(turned).sum(axis=1, dtype=np.float64) / (length * math.sqrt(dimensions))
            bits = np.packbits(turned > 0, axis=1)
            codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(bits.shape[1]), len(bits), [None, pa.py_buffer(np.ascontiguousarray(bits))])
            yield pa.record_batch([*batch.columns, codes.cast(pa.binary()), pa.array(length), pa.array(agreement)],
                                  [*batch.schema.names, "code", "length", "agreement"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(encode, f"{fields}, code binary, length double, agreement double")


def rounding_of_products(lengths: np.ndarray, dimensions: int) -> np.ndarray:
    """By how much two inner products in single precision may be in the wrong order.

    ``lengths`` are products of both vectors' norms.  Infinite where a sum may overflow.
    """
    single = np.finfo(np.float32)
    return (dimensions * lengths).astype(np.float32) * 4 * single.eps + dimensions * single.tiny


def contenders(products: np.ndarray, rounding: float, k: int) -> np.ndarray:
    """Which products can be among the ``k`` largest; one that isn't a number always can."""
    if len(products) <= k:
        return np.ones(len(products), bool)
    return ~(products < np.partition(products, -k)[-k] - rounding)


def search_block(queries: pa.Table, vectors: pa.Table, dimensions: int, k: int, confidence: float) -> pa.Table:
    """The ``k`` nearest vectors of a block for every query of a block.

    A code gives an estimate of each inner product and a bound of its error.  Vectors whose
    upper bound reaches the k-th best lower bound are compared exactly: a matrix product in
    single precision rules out all but the best, and those are scored in double precision.
    """
    ids, data = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"], dimensions)
    codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32).T * 2 - 1
    length, agreement = vectors["length"].to_numpy(), np.minimum(vectors["agreement"].to_numpy(), 1)
    scale = (length / (agreement * math.sqrt(dimensions))).astype(np.float32)
    spread = (confidence * length * np.sqrt((1 - agreement**2) / agreement**2 / max(dimensions - 1, 1))).astype(np.float32)

    query_ids, points, rotation = queries["vec_id"].to_numpy(), _matrix(queries["embedding"], dimensions), random_rotation(dimensions)
    found = []
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        part = points[at:at + QUERIES_AT_ONCE].astype(np.float32)
        estimate = (part @ rotation) @ signs * scale
        error = np.linalg.norm(part, axis=1)[:, None] * spread
        estimate[query_ids[at:at + QUERIES_AT_ONCE, None] == ids] = -np.inf
        least = np.partition(estimate - error, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        likely = estimate + error >= least[:, None]
        exact = points[at:at + QUERIES_AT_ONCE].astype(np.float64)
        products = part @ data.T
        rounding = rounding_of_products(np.linalg.norm(exact, axis=1) * length.max(), dimensions)
        for i in range(len(part)):
            row = np.flatnonzero(likely[i] & (ids != query_ids[at + i]))
            row = row[contenders(products[i, row], rounding[i], k)]
            score = (data[row].astype(np.float64) * exact[i]).sum(axis=1)
            best = np.lexsort((ids[row], -score))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[row][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
            confidence: float = 3.0, vectors_per_block: int = 16_384, queries_per_block: int = 8_192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query``
    (a condition on ``vec_id``) holds, the row itself left out.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the smaller id.
    ``score`` is the exact inner product in double precision.  All rows are indexed and
    searched.  ``confidence`` widens the error bounds: at 3, about one vector in a thousand
    that belongs in the result falls outside.  See :func:`usable_vectors` for rows that take
    no part.

    Queries meet vectors in blocks of bounded size, so neither side is broadcast or held
    whole.
    """
    usable, dimensions = usable_vectors(vectors, vec_id, embedding)
    if not dimensions:
        return usable.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    coded = one_bit_codes(usable, dimensions).checkpoint()
    chosen = coded.where(is_query).select("vec_id", "embedding")
    blocks = max(1, -(-coded.count() // vectors_per_block))
    query_blocks = max(1, -(-chosen.count() // queries_per_block))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not queries.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search_block(queries, block, dimensions, k, confidence)

    keys = ["query_block", "block"]
    found = dealt(chosen, "query_block", query_blocks, "block", blocks).groupBy(*keys).cogroup(
        dealt(coded, "block", blocks, "query_block", query_blocks).groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
