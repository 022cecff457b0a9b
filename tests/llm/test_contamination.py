import random
import re

from streamfit.llm.contamination import benchmark_overlap
from tests.llm.rows import noisy_texts, table


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for i, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if n else set()
        for j in range(len(own) - n + 1):
            if tuple(own[j:j + n]) in windows:
                hit |= set(range(j, j + n))
                found.add(i)
    return len(own), len(hit), sorted(found)


def test_finds_what_brute_force_finds(spark):
    r = random.Random(3)
    texts = noisy_texts(3, 70, 8)
    items = [(i, " ".join((t or "").split()[k:k + r.choice([3, 12, 40])])) for i, (t, k) in enumerate((r.choice(texts[5:]), r.randrange(5)) for _ in range(12))]
    items += [(50, None), (51, ""), (52, "w1 W2, w3"), (52, "w1 W2, w3"), (53, "nowhere to be found"), (None, "w1")]
    texts += ["before w1 w2-W3 after", " ".join(["w1 w2 w3"] * 30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {x.doc_id: (x.n_words, x.n_hit, x.item_ids) for x in benchmark_overlap(table(spark, texts), bench).collect()}
    assert got == {i: expected(t, [x for x in items if x[0] is not None]) for i, t in enumerate(texts)}


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = table(spark, [(1, "a b c"), (1, "a b c"), (None, "a b c")])
    assert [tuple(x)[:4] for x in benchmark_overlap(docs, none).collect()] == [(1, 3, 0, [])] * 2
    one = spark.createDataFrame([(9, "B c")], "item_id long, text string")
    assert [tuple(x)[:4] for x in benchmark_overlap(docs, one).collect()] == [(1, 3, 2, [9])] * 2
    assert benchmark_overlap(table(spark, []), one).count() == 0
