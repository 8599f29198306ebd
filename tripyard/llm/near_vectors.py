"""Near copies among labelled vectors: every pair of one label with a high cosine is linked.

Vectors with the same signs on a few random planes share a bucket.  Within a bucket only codes
are compared: one bit per dimension of the rotated vector, with a correction factor that makes
the estimated inner product unbiased, and a bound of its error.  Vectors that may have a near
copy are fetched and compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.neighbours import random_rotation
from tripyard.llm.vectors import labelled_vectors, matrix

PLANE_SEED = 11
ROWS_AT_ONCE = 512
CODED = "vec_id long, label string, embedding array<double>, keys array<int>, code binary, levels binary, factor float, spread float"


def bucket_plan(rows: int, bucket_rows: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket key and number of keys per vector.

    Two vectors at the angle of ``least_cosine`` fall on the same side of a random plane with
    probability ``1 - angle / pi``.  There are enough keys that they share one with probability
    ``recall``, at every size of the table; closer vectors do so more often.
    """
    bits = max(0, math.ceil(math.log2(max(rows, 1) / bucket_rows)))
    shared = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, 1 if shared == 1 else math.ceil(math.log(1 - recall) / math.log(1 - shared))


def encode(vectors: DataFrame, dimensions: int, bits: int, tables: int) -> DataFrame:
    """Unit vectors with their bucket keys and codes; zero vectors are left out.

    ``code`` has the signs of the rotated vector and ``levels`` the vector itself in 255 steps,
    as the other side of an estimate.  ``factor`` turns the product of a code with a unit vector
    into an unbiased estimate of the inner product, and ``spread`` is the standard deviation of
    the estimate for perpendicular vectors.
    """
    rotation = random_rotation(dimensions).astype(np.float64)
    planes = np.random.default_rng(PLANE_SEED).standard_normal((dimensions, tables * bits))

    def encoded(batches):
        for batch in batches:
            data = matrix(batch.column("embedding"), dimensions)
            data /= np.maximum(np.abs(data).max(axis=1, initial=0, keepdims=True), 1e-300)  # so that no square overflows
            length = np.linalg.norm(data, axis=1)
            kept = np.flatnonzero(length)
            unit = data[kept] / length[kept, None]
            turned = unit @ rotation
            agreement = np.minimum(np.abs(turned).sum(axis=1) / math.sqrt(dimensions), 1)
            sides = (unit @ planes > 0).reshape(len(unit), tables, bits)
            keys = (sides * (1 << np.arange(bits))).sum(axis=2, dtype=np.int64).astype(np.int32)
            largest = np.abs(turned).max(axis=1, initial=0)
            levels = np.rint(turned / largest[:, None] * 127).astype(np.int8)
            scale = largest / 127 / math.sqrt(dimensions)
            spread = np.sqrt((1 - agreement**2) / max(dimensions - 1, 1)) / agreement
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(kept)), batch.column("label").take(pa.array(kept)),
                pa.FixedSizeListArray.from_arrays(pa.array(unit.ravel()), dimensions).cast(pa.list_(pa.float64())),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), tables).cast(pa.list_(pa.int32())),
                pa.array([x.tobytes() for x in np.packbits(turned > 0, axis=1)], pa.binary()),
                pa.array([np.float32(s).tobytes() + x.tobytes() for s, x in zip(scale, levels)], pa.binary()),
                pa.array((1 / agreement).astype(np.float32)), pa.array(spread.astype(np.float32))],
                ["vec_id", "label", "embedding", "keys", "code", "levels", "factor", "spread"])

    return vectors.select("vec_id", F.col("label").cast("string"), "embedding").mapInArrow(encoded, CODED)


def in_cells(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Add ``side, other`` so that a group by ``keys`` and ``cell`` has about ``2 * most`` rows.

    A larger group is dealt into chunks, and every two chunks meet in a cell of their own.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > most).select(*keys, F.ceil(F.col("count") / most).alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1)).cast("long")
    dealt = rows.join(large, keys, "left").withColumn("side", F.pmod(F.xxhash64("vec_id"), chunks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    return dealt.withColumn("cell", F.struct(F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))).drop("chunks", "other")


def likely_copies(table: pa.Table, dimensions: int, least_cosine: float, confidence: float) -> np.ndarray:
    """Which vectors of a cell may have a near copy in it, judged by their codes."""
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    levels = np.frombuffer(b"".join(table["levels"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    points = levels[:, 4:].view(np.int8).astype(np.float32) * levels[:, :4].copy().view(np.float32)
    least = least_cosine - confidence * table["spread"].to_numpy() * math.sqrt(1 - least_cosine**2)
    least = least / table["factor"].to_numpy()
    side, likely = table["side"].to_numpy(), np.zeros(table.num_rows, bool)
    one_side = len(set(side.tolist())) == 1
    for at in range(0, len(signs), ROWS_AT_ONCE):
        near = signs[at:at + ROWS_AT_ONCE] @ points.T >= least[at:at + ROWS_AT_ONCE, None]
        rows = np.arange(len(near))
        near[rows, rows + at] = False
        if not one_side:
            near &= side[at:at + ROWS_AT_ONCE, None] != side
        likely[at:at + ROWS_AT_ONCE] |= near.any(axis=1)
        likely |= near.any(axis=0)
    return likely


def exact_links(table: pa.Table, dimensions: int, least_cosine: float) -> pa.Table:
    """``vec_id, n_links, nearest`` of the vectors of a cell that have a near copy in it.

    A pair counts in the first bucket that both share only.  ``nearest`` is the smallest id
    that the vector reaches through links of the cell.
    """
    ids, unit = table["vec_id"].to_numpy(), matrix(table["embedding"], dimensions)
    keys = np.array(table["keys"].to_pylist())
    number, side = table["number"][0].as_py(), table["side"].to_numpy()
    near = np.zeros((len(ids), len(ids)), bool)
    for at in range(0, len(ids), ROWS_AT_ONCE):
        near[at:at + ROWS_AT_ONCE] = unit[at:at + ROWS_AT_ONCE] @ unit.T >= least_cosine
    near |= near.T
    np.fill_diagonal(near, False)
    if len(set(side.tolist())) > 1:
        near &= side[:, None] != side
    for earlier in range(number):
        near &= keys[:, earlier, None] != keys[:, earlier]
    row, column = np.nonzero(near)
    reached = ids.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, row, before[column])
        if (before == reached).all():
            break
    linked = near.any(axis=1)
    return pa.table({"vec_id": ids[linked], "n_links": near.sum(axis=1)[linked], "nearest": reached[linked]})


def near_copies(vectors: DataFrame, least_cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                recall: float = 0.999, confidence: float = 4.0, bucket_rows: int = 1024, most_at_once: int = 1024) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for every id: the number of other vectors
    linked to it, the smallest id that it reaches by links, and whether that is its own.  No pair
    below the limit is linked.  A pair right at the limit is found with probability
    ``recall``, a closer one with more.  Vectors that are zero or left out by
    :func:`labelled_vectors` have no links; rows without an id are not returned.
    """
    usable, dimensions = labelled_vectors(vectors, vec_id, embedding, label)
    every = vectors.select(F.col(vec_id).alias("vec_id")).where("vec_id is not null").distinct()
    if not dimensions:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    largest = vectors.where(F.col(label).isNotNull()).groupBy(label).count().agg(F.max("count")).first()[0]
    bits, tables = bucket_plan(largest, bucket_rows, least_cosine, recall)
    coded = encode(usable, dimensions, bits, tables).checkpoint()

    bucket = ["label", "number", "key"]
    codes = coded.select("vec_id", "label", F.posexplode("keys").alias("number", "key"), "code", "levels", "factor", "spread")

    def likely(table: pa.Table) -> pa.Table:
        found = pa.array(likely_copies(table, dimensions, least_cosine, confidence))
        return table.select(["vec_id", *bucket]).filter(found)

    members = in_cells(codes, bucket, most_at_once).groupBy(*bucket, "cell").applyInArrow(
        likely, "vec_id long, label string, number int, key int").distinct().checkpoint()
    whole = in_cells(members, bucket, most_at_once).join(coded.select("vec_id", "embedding", "keys"), "vec_id")
    found = whole.groupBy(*bucket, "cell").applyInArrow(
        lambda table: exact_links(table, dimensions, least_cosine), "vec_id long, n_links long, nearest long").checkpoint()

    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("nearest").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return every.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
