import random
import tracemalloc

import numpy as np

from streamfit.llm.toxicity import fit_severity, toxicity
from tests.llm.rows import table


def rows(n, seed=1):
    """Made-up texts; a third hold invented insults, some inflected, and one label in twenty is wrong."""
    r = random.Random(seed)
    plain = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 9))) for _ in range(800)]
    texts, bad = [], []
    for _ in range(n):
        words, is_bad = r.choices(plain, k=r.randint(10, 300)), r.random() < 0.33
        for _ in range(r.randint(2, 6) * is_bad):
            words.insert(r.randrange(len(words)), r.choice(["Zounder", "quibbler!", "vexatos" + r.choice(plain)]))
        texts.append(" ".join(words))
        bad.append(is_bad)
    return texts, bad, [b != (r.random() < 0.05) for b in bad]


def test_held_out_documents_are_graded_right(spark):
    texts, bad, labels = rows(900)
    grades = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels) if i % 3], "doc_id long, grade int")
    got = {r.doc_id: r for r in toxicity(table(spark, texts), grades).collect()}
    held = [i for i in range(900) if i % 3 == 0]
    assert sum(got[i].toxic == bad[i] for i in held) / len(held) > 0.97
    assert all(0 <= got[i].severity <= 2 for i in held)


def test_grades_are_ordered(spark):
    texts = ["fine words here"] * 120 + ["some nuisance here"] * 40 + ["some nuisance outrage here"] * 40
    texts = [f"{t} {i} {i * 7} {i * 11} {i * 13} {i * 17}" for i, t in enumerate(texts)]
    grades = spark.createDataFrame([(i, max(0, i // 40 - 2)) for i in range(200)], "doc_id long, grade int")
    s = [r.severity for r in toxicity(table(spark, texts), grades).orderBy("doc_id").collect()]
    assert s[5] < 0.3 < s[130] < 1.6 < s[180]


def test_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert toxicity(table(spark, []), none).count() == 0
    got = toxicity(table(spark, [None, "", "a b", (None, "x"), (7, "word " * 100_000)]), none).collect()
    assert len(got) == 4 and not any(r.toxic for r in got)


def test_fitting_takes_less_memory_than_the_words():
    r = np.random.default_rng(2)
    grades = (r.random(3000) < 0.1).astype(np.int64)
    words = [np.unique(np.append(r.integers(100, 90_000, 500), r.integers(0, 20, 5) if g else [])).astype(np.uint64) for g in grades]
    tracemalloc.start()
    model = fit_severity(words, grades)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(range(20)) <= set(model.words.tolist()) and peak < sum(w.nbytes for w in words)
