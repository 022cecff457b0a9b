import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from streamfit.llm.target_sampling import draw_like_target, span_checksums
from tests.llm.rows import noisy_texts, table


def features(text, longest):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn(texts, target, percent, longest, buckets, least_words=20, seed=2024):
    """The same draw in plain Python."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for x in all_texts for f in features(x, longest)[1]) for all_texts in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = {}
    for i, x in enumerate(texts):
        words, found = features(x, longest)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        out[i][4] = rank
    return out


def test_checksums_of_spans_of_any_length():
    data = np.random.default_rng(5).integers(0, 256, 5000, np.uint8)
    spans = [(0, 1), (3, 64), (10, 65), (0, 5000), (4999, 1), (17, 128), (17, 129), (2, 7)]
    starts, lengths = map(np.array, zip(*spans))
    assert span_checksums(data, starts, lengths).tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in spans]


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 97, 50)])
def test_draw_equals_plain_python(spark, longest, buckets, percent):
    texts = noisy_texts(11) + ["x" * 200_000 + " end", "a-B_c\x7fd 9é", "word " * 300_000]
    target = ["the w1 w2", None, "", "w3 É w3", "w3 É w3"]
    items = spark.createDataFrame([(f"item{i}", t, i) for i, t in enumerate(target)], "item_id string, text string, doc_id int")
    got = draw_like_target(table(spark, texts).withColumnsRenamed({"n_chars": "weight", "lang": "rank"}), items, percent=percent, longest=longest, buckets=buckets)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == drawn(texts, target, percent, longest, buckets)


def test_empty_tables_and_missing_ids(spark):
    none = table(spark, [])
    assert draw_like_target(none, none).count() == 0
    got = draw_like_target(table(spark, [(None, "lost " * 30), (4, "kept " * 30), (4, "kept " * 30)]), none, percent=100).collect()
    assert sorted((r.doc_id, r["rank"]) for r in got) == [(4, 1), (4, 2)]
