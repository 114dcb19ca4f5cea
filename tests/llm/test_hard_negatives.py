"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import hard_negatives
from fleetpulse.llm.hard_negatives import Questions, cover_tree, mine_hard_negatives, search


def _groups(rng, n, width):
    """Vectors around few centres, with many exact copies of one."""
    centres = rng.normal(size=(5, width))
    rows = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) * rng.choice([0.01, 0.3], (n, 1))
    rows[: n // 3] = centres[0]
    return rng.permutation(rows)


def _plain(rows, is_anchor):
    usable = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in usable), default=0)
    padded = np.array([[*np.floor(256 * np.array(r[1])), *[0] * (width - len(r[1]))] for r in usable])
    score = lambda a, b: int(padded[a] @ padded[b])
    found = set()
    for a, (anchor, _, label) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        order = lambda rows: sorted(rows, key=lambda i: (-score(a, i), usable[i][0]))[:5]
        for p in order(i for i, r in enumerate(usable) if r[2] == label and r[0] != anchor):
            high = score(a, p)
            fits = [i for i, r in enumerate(usable) if r[2] != label and 80 * high <= 100 * score(a, i) <= 100 * high]
            found |= {(anchor, usable[p][0], k + 1, usable[n][0], high, score(a, n)) for k, n in enumerate(order(fits))}
    return found


@pytest.mark.parametrize("block", [1 << 21, 2000])
def test_equals_comparing_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_COMPONENTS", block)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(_groups(rng, 900, 6))]
    rows += [(1000, None, 1), (1010, [1.0] * 6, None), (1020, [1.0, None], 2), (1030, [float("nan")] * 6, 1), (1040, [1.0, 2.0], 3), (1050, [], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string").repartition(4)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    expected = _plain(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 500
    assert set(found) == expected


def test_no_rows_give_no_rows(spark):
    table = spark.createDataFrame([], "vec_id string, embedding array<float>, label string")
    assert mine_hard_negatives(table, F.lit(True)).collect() == []


def test_the_tree_leaves_out_far_groups():
    """Rows of a far group are never compared: they may even hold wrong scores."""
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(2000, 8)) + 20, rng.normal(size=(2000, 8)) - 20
    points = np.concatenate([near, far])
    tree = cover_tree(points)
    assert tree.children and sum(len(c.members) for c in _nodes(tree)) == len(points)
    asked = near[:10]
    ids, labels = np.arange(len(points)), np.zeros(len(points), int)
    limits = np.full(10, -np.inf), np.full(10, np.inf)
    question, row, _ = search(points, ids, labels, Questions(asked, labels[:10], np.full(10, -1), True, *limits, 3))
    best = np.argsort(-(asked @ points.T), axis=1, kind="stable")[:, :3]
    assert row.reshape(10, 3).tolist() == best.tolist()
    assert question.tolist() == np.repeat(np.arange(10), 3).tolist()


def _nodes(node):
    yield node
    for child in node.children:
        yield from _nodes(child)
