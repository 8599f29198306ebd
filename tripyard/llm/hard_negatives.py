"""Hard negatives for contrastive training: rows of another label that score almost as high as
a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cover_tree import CoverTree
from tripyard.llm.vectors import labelled_vectors, matrix

FOUND = "anchor_id long, window long, row_id long, score long"


def search_block(anchors: pa.Table, block: pa.Table, dimensions: int, steps: int, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of a block in every score window of every anchor."""
    points, ids = np.floor(matrix(block["embedding"], dimensions) * steps), block["vec_id"].to_numpy()
    names, label = np.unique(np.array(block["label"].to_pylist()), return_inverse=True)
    tree = CoverTree(points, ids)
    queries, found = np.floor(matrix(anchors["embedding"], dimensions) * steps), []
    wanted_of = {name: (label == i) == same_label for i, name in enumerate(names.tolist())}
    other = np.full(len(ids), not same_label)
    for query, anchor, name, low, high in zip(queries, *(anchors[c].to_pylist() for c in ("vec_id", "label", "low", "high"))):
        wanted = wanted_of.get(name, other) & (ids != anchor)
        for window, (rows, scores) in enumerate(tree.search(query, np.array(low, np.float64), np.array(high, np.float64), wanted, k)):
            found.append((np.full(len(rows), anchor), np.full(len(rows), window), rows, scores.astype(np.int64)))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "window", "row_id", "score"), columns)))


def best_rows(anchors: DataFrame, rows: DataFrame, dimensions: int, steps: int, same_label: bool, k: int, rows_per_block: int) -> DataFrame:
    """``anchor_id, window, row_id, score, rank`` of the ``k`` best rows in every window.

    ``anchors`` has arrays ``low`` and ``high``, a window each.  Anchors meet the other rows in
    blocks of bounded size, at least one for every core.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    blocks, anchor_blocks = max(least, -(-rows.count() // rows_per_block)), max(1, -(-anchors.count() // rows_per_block))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    keys = ["anchor_block", "block"]
    found = dealt(anchors, "anchor_block", anchor_blocks, "block", blocks).groupBy(*keys).cogroup(
        dealt(rows, "block", blocks, "anchor_block", anchor_blocks).groupBy(*keys)).applyInArrow(
            lambda a, b: search_block(a, b, dimensions, steps, same_label, k), FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        steps: int = 256, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                        rows_per_block: int = 65_536) -> DataFrame:
    """Rows of another label that score between ``least_percent`` of a positive's score and all of it.

    Anchors are the rows where ``is_anchor`` (a condition on ``vec_id``) holds, and an anchor's
    positives are its best other rows of the same label.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score`` with up to ``negatives`` rows for every
    anchor and positive, higher scores first and ties by smaller id.  A positive without any such
    row has none.

    Scores are inner products of the components in whole ``steps`` of one, so they are exact as
    long as they stay below 2**53.  Rows that :func:`labelled_vectors` leaves out take no part;
    zero vectors do.
    """
    usable, dimensions = labelled_vectors(vectors, vec_id, embedding, label)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not dimensions:
        return usable.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = usable.withColumn("label", F.col("label").cast("string")).checkpoint()
    anchors = rows.where(is_anchor)
    everything = F.array(F.lit(-float("inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    nearest = best_rows(anchors.select("*", *everything), rows, dimensions, steps, True, positives, rows_per_block).select(
        "anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("window")).checkpoint()

    scores = nearest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("s"))
    low = F.transform("s.positive_score", lambda p: F.ceil(p * least_percent / 100).cast("double"))
    high = F.transform("s.positive_score", lambda p: p.cast("double"))
    windows = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select(*rows.columns, low.alias("low"), high.alias("high")).checkpoint()
    hard = best_rows(windows, rows, dimensions, steps, False, negatives, rows_per_block)
    return nearest.join(hard, ["anchor_id", "window"]).select(
        *[F.col(c) for c in columns[:3]], F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
