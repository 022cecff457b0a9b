"""Small tables of documents that the tests of text operators share. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, schema=SCHEMA, parts=3):
    """A table of documents with the given texts; ids count up from 0 unless (id, text) pairs are given."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t) if t is not None else None) for i, t in pairs]
    return spark.createDataFrame(rows, schema).repartition(parts)


def noisy_texts(seed: int, n: int = 60, vocabulary: int = 12) -> list[str | None]:
    """Texts from few words, with copies, near copies, shared passages, and null, empty and odd ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["É", "it's", "x***", "Ab"]
    say = lambda k: [r.choice(words) for _ in range(k)]
    shared = [say(30) for _ in range(3)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "The the"]
    while len(texts) < n:
        kind = r.random()
        if kind < 0.25 and len(texts) > 8:
            t = (r.choice(texts[5:]) or "").split()
            if t and r.random() < 0.7:
                t[r.randrange(len(t))] = "changed"
        else:
            t = say(r.choice([3, 15, 60, 150]))
            if kind > 0.6:
                at = r.randrange(len(t))
                t[at:at] = r.choice(shared)[r.randrange(6):]
        texts.append(r.choice([" ", " \n", "\t"]).join(t))
    return texts
