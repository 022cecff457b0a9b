"""License notices in documents, exact and with small errors.

A notice with at most k errors, cut into k+1 pieces, holds at least one piece unchanged. One pass over
a text finds all pieces; only around those does a bounded-error match check the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.sources.tables import read_table

#: Phrases whose words name a license wherever they stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Short notices, in lower case without punctuation, and the license that each one states.
NOTICES = {
    "licensed under the gnu general public license version": "gpl",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "under the terms of the eclipse public license": "epl",
    "distributed under the boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "waived all copyright and related or neighboring rights": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Words behind "creative commons attribution" that name a variant, and what each adds to the label.
CREATIVE_COMMONS = {"noncommercial": "nc", "non commercial": "nc", "sharealike": "sa", "share alike": "sa",
                    "noderivatives": "nd", "no derivatives": "nd", "noderivs": "nd", "no derivs": "nd"}

#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12

_TO_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _variant(text: str, at: int) -> str:
    """What the words from `at` on add to the label of a Creative Commons license."""
    found = ""
    while name := next((n for n in CREATIVE_COMMONS if text.startswith(f" {n}", at) and text[at + len(n) + 1:at + len(n) + 2] in ("", " ")), None):
        found, at = f"{found}-{CREATIVE_COMMONS[name]}", at + len(name) + 1
    return found


class NoticeFinder:
    """Finds phrases and notices in plain text: lower-case words joined by one space."""

    def __init__(self) -> None:
        import ahocorasick
        import regex

        self.patterns, pieces = [], {}
        for notice, label in NOTICES.items():
            errors = len(notice) // CHARS_PER_ERROR
            size = len(notice) / (errors + 1)
            for i in range(errors + 1):
                at = round(i * size)
                pieces.setdefault(notice[at:round((i + 1) * size)], []).append((len(self.patterns), at))
            self.patterns.append((regex.compile(rf"(?b)\b(?:{notice}){{e<={errors}}}\b"), len(notice), errors, label))
        for phrase in PHRASES:
            pieces.setdefault(phrase, []).append((-1, phrase))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def find(self, text: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Character places of the phrases with their labels; start, end, label and score of each notice."""
        phrases, notices, ends = [], [], {}
        for last, (size, owners) in self.pieces.iter(text):
            start = last + 1 - size
            for number, at in owners:
                if number < 0:
                    if (start == 0 or text[start - 1] == " ") and (last + 1 == len(text) or text[last + 1] == " "):
                        phrases.append((start, PHRASES[at]))
                    continue
                pattern, length, errors, label = self.patterns[number]
                end = ends.get(number, 0)
                if start < end:  # inside a notice already found
                    continue
                lo = max(start - at - errors, end)
                # The borders of words are judged by the characters around the span.
                found = pattern.search(text, lo, min(lo + length + 3 * errors + 1, len(text)))
                if found:
                    ends[number] = found.end()
                    if label == "cc-by":
                        label += _variant(text, found.end())
                    notices.append((found.start(), found.end(), label, 1 - sum(found.fuzzy_counts) / length))
        return phrases, notices


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder()
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lo in range(0, len(texts), 500):
            rows = []
            for doc_id, raw in zip(batch["doc_id"].slice(lo, 500).to_pylist(), texts[lo:lo + 500]):
                words = (raw.as_py() or b"").translate(_TO_PLAIN).split(b" ")
                words = [w for w in words if w]
                text = b" ".join(words).decode()
                phrases, notices = finder.find(text)
                word = at = 0
                spans = []
                marks = sorted([(s, s + 1, label, 1.0, True) for s, label in phrases] + [(s, e, label, score, False) for s, e, label, score in notices])
                for start, end, label, score, exact in marks:
                    word, at = word + text.count(" ", at, start), start
                    length = text.count(" ", start, end) + 1 if not exact else None
                    spans.append({"first_word": word, "n_words": length, "label": label, "score": score, "exact": exact})
                rows.append({"doc_id": doc_id, "n_words": len(words), "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([
    ("first_word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("score", pa.float64()), ("exact", pa.bool_())])))])


def license_notices(docs: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `n_words` and `spans`, the phrases (`exact`) and notices found in it.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. A span has its
    first word (from 0), its `label` and a `score` from 0 to 1; notices also have their length in words.

    Null and empty texts have no words and no spans. Rows without an id are left out, other columns
    are ignored, and repeated rows each get their result.
    """
    return identified(docs).mapInArrow(_scan, "doc_id long, n_words long, spans array<struct<first_word: long, n_words: long, label: string, score: double, exact: boolean>>")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names, where, and how surely."""
    found = license_notices(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels("spans").alias("labels"), F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"), "spans")
