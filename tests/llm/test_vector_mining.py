import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm.cover_tree import CoverTree
from tripyard.llm.hard_negatives import mine_hard_negatives
from tripyard.llm.near_vectors import near_copies
from tripyard.llm.words import prepare

SCHEMA = "vec_id long, label int, embedding array<double>, score string, key string"


def usable(rows, zero):
    kept = {i: (str(label), np.array(v, float)) for i, label, v, *_ in rows
            if i is not None and label is not None and v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and (zero or any(v))}
    return dict(sorted(kept.items()))


def vectors(seed, groups, size, spread):
    """Random directions, each with ``size`` vectors around it, in three labels."""
    draw = np.random.default_rng(seed)
    centres = np.repeat(draw.standard_normal((groups, 16)), size, axis=0)
    points = centres + spread * draw.standard_normal(centres.shape)
    points *= draw.uniform(0.5, 2, (len(points), 1))
    return [(i, int(i // size % 3 if i % 5 else i % 3), p.tolist(), "x", "x") for i, p in enumerate(points)]


# Made-up vectors: nulls, wrong length, not finite, all zero, equal ones and very large ones.
ODD = [(1000, None, [1.0] * 16, "x", "x"), (1001, 1, None, "x", "x"), (1002, 1, [1.0, None] * 8, "x", "x"), (1003, 1, [math.inf] * 16, "x", "x"), (1004, 1, [0.0] * 16, "x", "x"),
       (1005, 1, [1.0] * 3, "x", "x"), (1006, 1, [], "x", "x"), (None, 1, [1.0] * 16, "x", "x"), (1100, 2, [2.0] * 16, "x", "x"), (1107, 2, [2.0] * 16, "x", "x"), (1108, 1, [2.0] * 16, "x", "x")]


@pytest.mark.parametrize("size, most_at_once", [(1, 2048), (12, 2048), (150, 40)])
def test_near_copies_match_brute_force(spark, size, most_at_once):
    rows = vectors(size, 600 // size, size, 0.15) + ODD + [(1200, 2, [1e200] * 16, "x", "x")]
    frame = prepare(spark).createDataFrame(rows, SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_copies(frame, bucket_rows=16, most_at_once=most_at_once).collect()}
    known = usable(rows, zero=False)
    ids, points = np.array(list(known)), np.array([v / np.abs(v).max() for _, v in known.values()])
    points /= np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([label for label, _ in known.values()])
    near = (points @ points.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(near, component, ids.max()).min(axis=1))
    expected = {i: (0, i, True) for i, *_ in rows if i is not None}
    expected |= {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), component.tolist())}
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= expected[i][0] for i in found)
    links = sum(n for n, _, _ in expected.values())
    assert sum(n for n, _, _ in found.values()) >= 0.99 * links
    if size > 1:
        assert links > 1000


def test_equal_vectors_and_no_vectors(spark):
    frame = prepare(spark).createDataFrame([(i, 1, [1.0, 2.0], "x", "x") for i in range(300)], SCHEMA)
    assert {(r.n_links, r.component_id) for r in near_copies(frame, most_at_once=100).collect()} == {(299, 0)}
    assert near_copies(frame.limit(0)).collect() == []
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("size", [1, 40])
def test_hard_negatives_match_brute_force(spark, size):
    rows = vectors(size, 800 // size, size, 0.3) + ODD
    known = {i: (label, np.floor(v * 256)) for i, (label, v) in usable(rows, zero=True).items()}
    expected = []
    for anchor, (label, point) in known.items():
        if anchor % 100:
            continue
        ranked = sorted((-int(v @ point), i, own == label) for i, (own, v) in known.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            hard = [r for r in ranked if not r[2] and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            expected += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(hard)]
    frame = prepare(spark).createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 100 == 0, rows_per_block=200)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_cover_tree_splits_groups_and_covers_them():
    points = np.floor(256 * np.array([v for _, _, v, *_ in vectors(3, 40, 100, 0.02)]))
    tree = CoverTree(points, np.arange(len(points)))
    leaves = [rows for rows in tree.rows if rows is not None]
    assert len(leaves) > 20 and sorted(np.concatenate(leaves).tolist()) == list(range(len(points)))
    for centre, radius, rows in zip(tree.centre, tree.radius, tree.rows):
        if rows is not None:
            assert np.linalg.norm(tree.lifted[rows] - tree.lifted[centre], axis=1).max() <= radius + 1e-9
    query = points[7]
    (ids, scores), = tree.search(query, np.array([-np.inf]), np.array([np.inf]), np.ones(len(points), bool), 10)
    assert ids.tolist() == np.lexsort((np.arange(len(points)), -(points @ query)))[:10].tolist()
