import math

import numpy as np

from streamfit.llm.vector_duplicates import BLOCK, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string, n int"


def linked(vectors, least):
    """Links and components of (id, vector, label) by comparing all pairs."""
    sound = [(i, np.array(v, float), label) for i, v, label in vectors if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    n, root = {i: 0 for i, _, _ in vectors}, {i: i for i, _, _ in vectors}
    for at, (i, v, a) in enumerate(sound):
        for j, w, b in sound[:at]:
            if a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                n[i], n[j] = n[i] + 1, n[j] + 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (n[i], root[i], root[i] == i) for i in n}


def results(spark, vectors, **settings):
    rows = spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in vectors], SCHEMA).repartition(3)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(rows, **settings).collect()}


def test_equals_all_pairs(spark):
    random = np.random.default_rng(3)
    near = lambda v, by: (v + by * random.standard_normal(len(v)) / math.sqrt(len(v)) * np.linalg.norm(v)).tolist()
    vectors = []
    for group in range(12):
        centre = random.standard_normal(16)
        vectors += [(near(centre, by), group % 3) for by in random.choice([0, 0.05, 0.15, 0.3], 1 + 2 * group)]
    vectors += [([0.0] * 16, 1), (None, 1), ([], 1), (vectors[9][0], None), ([1.0, None] * 8, 1), ([math.nan] * 16, 1), ([math.inf] * 16, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1e30, 2e30], 1), ([1e-30, 2e-30], 2)]
    vectors += [(vectors[5][0], vectors[5][1])] * 4
    order = random.permutation(len(vectors))
    vectors = [(int(i), *vectors[k]) for i, k in enumerate(order)]
    assert results(spark, vectors) == linked(vectors, 0.93)


def test_group_wider_than_a_block(spark):
    random = np.random.default_rng(4)
    size = 2 * BLOCK + 100
    vectors = [(i, (np.ones(8) + 0.02 * random.standard_normal(8)).tolist(), 7) for i in range(size)]
    assert set(results(spark, vectors).values()) == {(size - 1, 0, False), (size - 1, 0, True)}


def test_empty_table_and_missing_ids(spark):
    assert results(spark, []) == {}
    assert results(spark, [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1)]) == {3: (0, 3, True)}


def test_finds_the_links_of_a_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert results(spark, rows) == linked(rows, 0.93)
