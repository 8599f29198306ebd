"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.words import set_bits, slices, split_words

HASH_SEED = 42


def shingle_hashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text: ``(hashes, text index of each)``.

    A text with fewer words than a shingle has one shingle, its whole word sequence.
    """
    starts, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    counts = np.diff(starts)
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(size + 1) - 1
    begin = end - size
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_buffer().to_pybytes()
    per_text = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + starts[owner]
    last = np.minimum(first + shingle_words, starts[owner + 1]) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(begin[first].tolist(), end[last].tolist())
    return np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), np.uint64, len(owner)), owner


def majority_bits(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The 64-bit fingerprint of each text: the bits set in over half of its hashes."""
    total = np.bincount(owner, minlength=texts)
    return np.packbits(set_bits(hashes, owner, texts) * 2 > total[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every row; null and blank texts have fingerprint 0."""
    def of_batches(batches):
        for part in slices(batches, "text"):
            hashes, owner = shingle_hashes(part.column("text"), shingle_words)
            bits = majority_bits(hashes, owner, part.num_rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(of_batches, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _rotated(fingerprint: Column, bits: int) -> Column:
    return fingerprint if not bits else F.shiftleft(fingerprint, bits).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - bits))


def ring_links(prints: DataFrame, max_bits: int = 2, segments: int = 8, crowd: int = 1000) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join all within ``max_bits``.

    The fingerprint is a ring of ``segments``.  If two differ in at most ``max_bits`` bits,
    then from some segment on, every chain of ``n`` consecutive segments differs in at most
    ``n * max_bits / segments`` bits.  While that budget is under one, the segments must be
    equal, so they form the join key; the longer chains then prune the candidates before
    the full comparison.

    A key shared by over ``crowd`` fingerprints isn't compared pair by pair.  Its members
    instead link through the fingerprints half the distance away: two that are within
    ``max_bits`` always share such a point, and two that share one are within it.
    """
    if max_bits < 2 or max_bits % 2 or 64 % segments or segments <= max_bits:
        raise ValueError("max_bits must be even and segments a divisor of 64 above it")
    width = 64 // segments
    exact = -(-segments // max_bits) - 1
    turned = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), _rotated(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)])).alias("r"))
    keyed = turned.select("fingerprint", "r.ring", F.struct(F.col("r.at").alias("at"), F.shiftrightunsigned("r.ring", 64 - exact * width).alias("chain")).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > crowd).select("key").checkpoint()

    few = keyed.join(crowded, "key", "left_anti")
    left, right = few.alias("l"), few.alias("r")
    differ = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    within = F.col("l.key") == F.col("r.key")
    within &= F.col("l.fingerprint") < F.col("r.fingerprint")
    for chain in range(exact + 1, segments + 1):
        within &= F.bit_count(F.shiftrightunsigned(differ, 64 - chain * width)) <= chain * max_bits // segments
    pairs = left.join(right, within).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))

    points = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct().withColumn("point", F.col("fingerprint"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    for _ in range(max_bits // 2):
        points = points.select("fingerprint", F.explode(F.transform(flips, lambda x: F.col("point").bitwiseXOR(x))).alias("point"))
    hubs = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a <> z").select("point", "a")
    through = points.join(hubs, "point").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``doc_id, fingerprint, component_id`` for every row, ``component_id`` being the
    smallest id reachable over links.  Rows without an id come back with the component of
    their fingerprint.  An empty table gives an empty result, and further columns of
    ``docs`` are ignored.
    """
    prints = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(ring_links(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
