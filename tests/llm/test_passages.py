import re

import pytest

from streamfit.llm.passages import repeated_passages
from tests.llm.rows import noisy_texts, table


def expected(texts, window):
    """What is left of each text, by looking up every window in all earlier ones."""
    seen, out = set(), {}
    for i, text in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                gone |= set(range(s, s + window))
            seen.add(key)
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.mark.parametrize("seed,window", [(1, 20), (2, 20), (3, 7), (4, 4)])
def test_removes_what_brute_force_removes(spark, seed, window):
    texts = list(enumerate(noisy_texts(seed, 90, 6 if window < 20 else 12)))
    texts.append((200, " ".join(["same"] * 70)))
    got = {r.doc_id: (r.n_words, sum(s.end - s.first for s in r.spans), r.kept_text) for r in repeated_passages(table(spark, texts), window).collect()}
    assert got == expected(texts, window)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    long = " ".join(f"a{i}" for i in range(30))
    assert repeated_passages(table(spark, [])).count() == 0
    rows = repeated_passages(table(spark, [(None, long), (4, long), (4, long), (5, long)])).collect()
    assert sorted((r.doc_id, r.kept_text) for r in rows) == [(4, long), (4, long), (5, "")]


def test_one_text_longer_than_a_slice(spark):
    text = " ".join(str(i) for i in range(400_000))
    rows = repeated_passages(table(spark, [text, "x" * 3_000_000 + " " + text])).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [400_000, 400_001]
    assert rows[0].kept_text == text and rows[1].kept_text == "x" * 3_000_000
