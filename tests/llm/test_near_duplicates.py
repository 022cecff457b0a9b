import random
import re

import pytest

from streamfit.llm.components import components
from streamfit.llm.near_duplicates import near_duplicates
from tests.llm.rows import noisy_texts, table


def smallest_reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def expected(texts, k):
    """Groups from comparing all pairs of sets."""
    sets = {}
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in smallest_reachable(ids, links).items()}


@pytest.mark.parametrize("seed,k", [(1, 2), (2, 5)])
def test_groups_equal_those_of_all_pairs(spark, seed, k):
    r = random.Random(seed)
    texts = noisy_texts(seed, 60, 40)
    base = [f"b{i}" for i in range(120)]
    for n in range(40):  # a chain of edits: neighbours are similar, ends are not
        base[(n * 7) % 120] = f"e{n}"
        texts.append(" ".join(base))
    texts = list(enumerate(texts))
    r.shuffle(texts)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(table(spark, texts), k).collect()}
    assert got == expected(texts, k)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = near_duplicates(table(spark, [(3, "a b c d e f"), (3, "a b c d e f"), (7, "A b c d e f"), (None, "a"), (8, None)])).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in rows) == [(3, 3, True), (3, 3, True), (7, 3, False), (8, 8, True)]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(300, 300), (None, 4)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 5 for i in range(200, 260)}}
