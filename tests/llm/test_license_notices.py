import random
import re

import regex

from streamfit.llm.license_notices import CHARS_PER_ERROR, NOTICES, PHRASES, license_notices
from tests.llm.rows import noisy_texts, table


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p := phrase.split())] == p)


def test_phrases_stand_where_a_word_by_word_search_finds_them(spark):
    texts = noisy_texts(4, 30) + ["MIT License", "the mit-license. Summit license; mit licenses", "CC BY cc by CC-BY-NC 4.0", "é gnu general\npublic license, Apache License",
                                  "apache\x00license mit licenseé", "x " * 50_000 + "cc by " * 500]
    got = {r.doc_id: (r.n_words, sorted((s.first_word, s.label) for s in r.spans if s.exact)) for r in license_notices(table(spark, texts)).collect()}
    assert got == {i: places(t) for i, t in enumerate(texts)}


def test_notices_are_found_with_a_few_errors(spark):
    texts = ["Intro. Permision is hereby granted, free of charge to any persn obtaining a copy of this sofware and more",
             "Redistribution and use in source and binary form, with or without modifications are permitted",
             "words that grant no permission and charge nobody"]
    got = license_notices(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.label, s.first_word) for s in r.spans] for r in got] == [[("mit", 1)], [("bsd", 0)], []]
    assert 0.9 < got[0].spans[0].score < 1


def test_variants_and_repeated_notices(spark):
    # Made-up sentences around the names of licenses.
    cc = "Licensed under a Creative Commons Attribution"
    texts = [f"{cc}-NonCommercial-NoDerivatives 4.0 licence", f"{cc} Share Alike", f"{cc} 4.0, non commercial", "released under the MIT license " * 3,
             "distributed under the bost software license", "to be distributed under a soft license"]
    got = license_notices(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.label, s.first_word) for s in r.spans if not s.exact] for r in got] == [
        [("cc-by-nc-nd", 3)], [("cc-by-sa", 3)], [("cc-by", 3)], [("mit", 0), ("mit", 5), ("mit", 10)], [("bsl", 0)], []]


def test_notices_equal_a_search_without_seeds(spark):
    r = random.Random(5)
    texts = []
    for _ in range(60):
        words = [r.choice(["some", "text", "license", "under", "the"]) for _ in range(r.randint(0, 12))]
        notice = list(r.choice(list(NOTICES)))
        for _ in range(r.randint(0, 10)):  # some have more errors than allowed
            notice[r.randrange(len(notice))] = r.choice(["", "x", "e"])
        texts.append(" ".join([*words, *"".join(notice).split(), *words]))
    got = {d.doc_id: {s.label for s in d.spans if not s.exact} for d in license_notices(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == {label for n, label in NOTICES.items() if regex.search(rf"\b(?:{n}){{e<={len(n) // CHARS_PER_ERROR}}}\b", text)}, text


def test_empty_table_and_rows_without_an_id(spark):
    assert license_notices(table(spark, [])).count() == 0
    assert [tuple(r) for r in license_notices(table(spark, [(None, "cc by"), (1, None), (1, None)])).collect()] == [(1, 0, [])] * 2
