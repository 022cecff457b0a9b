import math

import numpy as np

from streamfit.llm import hard_negatives as module
from streamfit.llm.hard_negatives import BoxTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, tree int, part string"


def by_all_pairs(rows, anchors, positives=5, negatives=3):
    sound = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, q, label in sound:
        if i in anchors:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j, other) for j, v, other in sound if j != i)
            for s, p, _ in [x for x in scored if x[2] == label][:positives]:
                fits = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
                out |= {(i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(fits[:negatives], 1)}
    return out


def mined(spark, rows, anchors):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    return [tuple(r) for r in hard_negatives(table, table.where(table.vec_id.isin(anchors))).collect()]


def made_up_rows(n, size, labels, seed):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((labels * 2, size)) / math.sqrt(size) + 0.1
    return [(i, (centres[i % (labels * 2)] + random.choice([0.02, 0.2]) * random.standard_normal(size)).round(2).tolist(), i % labels) for i in range(n)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows(2500, 6, 5, 1)
    odd = [(3000, None, 1), (3001, [math.nan] * 6, 1), (3002, [1.0, None, 1.0, 1.0, 1.0, 1.0], 2), (3003, rows[7][1], None), (None, rows[7][1], 2),
           (3004, [math.inf] * 6, 0), (3005, [], 3), (3006, [0.5, 0.5], 4), (3007, [0.0] * 6, 0), rows[10], rows[10], (3008, rows[10][1], 1), (3009, rows[10][1], 0)]
    anchors = [0, 10, 11, 500, 2499, 3000, 3001, 3003, 3005, 3006, 3007, 3008]
    monkeypatch.setattr(module, "ANCHORS", 5)
    got = mined(spark, rows + odd, anchors)
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(rows + odd, anchors)
    assert len({r[0] for r in got}) > 5


def test_search_skips_boxes_and_keeps_ties():
    random = np.random.default_rng(2)
    x = np.floor(random.standard_normal((5000, 3)) * 20)
    ids, labels = random.permutation(5000), random.integers(0, 3, 5000)
    tree, q = BoxTree(ids, labels, x), np.array([5.0, -3.0, 1.0])
    scores = x @ q
    for same, lo, hi in ((True, -np.inf, np.inf), (False, 20, 60), (False, 1e9, 2e9)):
        fits = ((labels == 1) == same) & (scores >= lo) & (scores <= hi) & (ids != 17)
        expected = sorted(zip(-scores[fits], ids[fits]))[:7]
        assert tree.search(17, 1, q, same, [(lo, hi)], 7) == [[(-s, i) for s, i in expected]]


def test_empty_tables_and_one_label(spark):
    assert mined(spark, [], [1]) == []
    assert mined(spark, [(i, [1.0, 2.0], 4) for i in range(6)], [1]) == []
