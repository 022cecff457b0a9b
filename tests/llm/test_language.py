import random

import numpy as np

from streamfit.llm import byte_rnn, language
from streamfit.llm.language import languages
from tests.llm.rows import table


def test_gradients_equal_differences():
    r = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in byte_rnn.start(3).items()}
    data, labels = r.integers(97, 110, (9, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, slopes = byte_rnn.gradients(p, data, labels)
    for k, values in p.items():
        at = (0, int(data[0, 0])) if k.endswith("in") else (0, 0)
        kept, losses = values[at], []
        for move in (1e-3, -1e-3):
            values[at] = kept + move
            losses.append(byte_rnn.gradients(p, data, labels)[0])
        values[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-3 - slopes[k][at]) < 1e-4


def test_held_out_texts_of_two_made_up_languages(spark):
    r = random.Random(1)
    say = lambda parts: " ".join("".join(r.choices(parts, k=3)) for _ in range(60))
    texts = [say(["ka", "lo", "mi"] if i % 2 else ["str", "ung", "ech"]) for i in range(300)] + [None, "", "12 !?"]
    docs = table(spark, texts)
    training = docs.where("doc_id < 200").selectExpr("doc_id", "text", "if(doc_id % 2 = 1, 'x', 'y') AS lang")
    got = {g.doc_id: g for g in languages(docs, training).collect()}
    assert sum(got[i].lang_pred == ("x" if i % 2 else "y") for i in range(200, 300)) >= 98
    assert [(got[i].lang_pred, got[i].score) for i in (300, 301, 302)] == [("und", 0)] * 3
    assert {g.lang_pred for g in languages(docs, training.limit(0)).collect()} == {"und"}
    assert languages(docs.limit(0), training.limit(0)).count() == 0


def test_a_rare_language_is_learnt_from_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 60)
    r = random.Random(4)
    say = lambda parts: " ".join("".join(r.choices(parts, k=3)) for _ in range(60))
    start = "0 " * 80  # the first piece of every text says nothing
    texts = [start + say(["str", "ung", "ech"] if i % 40 == 0 else ["ka", "lo", "mi"]) for i in range(2000)]
    docs = table(spark, texts)
    training = docs.where("doc_id < 1600").selectExpr("doc_id", "text", "if(doc_id % 40 = 0, 'rare', 'common') AS lang")
    got = {g.doc_id: g.lang_pred for g in languages(docs.where("doc_id >= 1600"), training).collect()}
    assert sum(lang == ("rare" if i % 40 == 0 else "common") for i, lang in got.items()) >= 396 and [got[i] for i in range(1600, 2000, 40)].count("rare") >= 9
