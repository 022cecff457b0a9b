"""Toxicity of documents as an ordered grade, by cumulative-link regression on the words they use.

One weight for each telling word moves a document along a single scale; thresholds cut the scale into
grades, so all grades share the weights. The expected grade is the document's severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.llm.words import PLAIN, hashed_words, mix, release_memory, sequences, signed
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

#: The model is fitted on at most so many labelled documents, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 12_000
#: A word is looked at if so many of those documents, and such a share of them, use it.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.002
#: Standard deviations by which a word must tell more than chance.
CHANCE = 4.5
#: Words longer than so many bytes also count by their beginnings, which inflected forms share.
STEMS = (4, 5, 6, 7, 8)
PENALTY = 1e-5
STEPS = 600
#: Orders in which the smallest five-word hash is taken; near copies share one of them almost surely.
ORDERS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of telling words and stems, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of a grade above each threshold."""
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _descend(doc: np.ndarray, word: np.ndarray, grades: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of zero or more for each word, and thresholds, by proximal gradient steps with momentum."""
    n, top = len(grades), int(grades.max())
    share = (np.bincount(grades, minlength=top + 1)[::-1].cumsum()[::-1][1:] + 0.5) / (n + 1)
    cuts = ahead_cuts = -np.log(share / (1 - share))
    weights = ahead = np.zeros(size)
    momentum = 1.0
    # Each parameter's own step, from a bound on the curvature that counts the features of its documents.
    features = 1 + np.bincount(doc, minlength=n)
    step, cut_step = 4 * n / np.bincount(word, features[doc], size), 4 / features.mean()
    for _ in range(STEPS):
        score = np.bincount(doc, ahead[word], n)
        a = _sigmoid(np.append(ahead_cuts, np.inf)[grades] - score)
        b = _sigmoid(np.append(-np.inf, ahead_cuts)[grades] - score)
        likely = np.maximum(a - b, 1e-9)
        to_cuts = np.zeros(top + 2)
        np.add.at(to_cuts, grades + 1, -a * (1 - a) / likely / n)
        np.add.at(to_cuts, grades, b * (1 - b) / likely / n)
        new = np.maximum(ahead - step * (np.bincount(word, ((1 - a - b) / n)[doc], size) + PENALTY), 0)
        new_cuts = np.maximum.accumulate(ahead_cuts - cut_step * to_cuts[1:-1])  # thresholds stay in order
        follow = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, ahead_cuts = (x + (momentum - 1) / follow * (x - old) for x, old in ((new, weights), (new_cuts, cuts)))
        ahead_cuts = np.maximum.accumulate(ahead_cuts)
        weights, cuts, momentum = new, new_cuts, follow
    return weights, cuts


def _places(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where those of the document's words that are among the sorted `words` stand there."""
    at = np.searchsorted(words, row)
    at[at == len(words)] = 0
    return at[words[at] == row] if len(words) else at[:0]


def fit_severity(rows: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Fit on the distinct hashes of words and stems of each document and its grade from 0.

    Only telling words get a weight: those that documents above grade 0 use more often than chance would
    have it. Grades of 0 and 1 alone are refined: documents of grade 1 with more telling words than half
    of those that have any become grade 2. Without rows, or with one grade only, there are none and no document is above grade 0.
    """
    if not len(rows) or not grades.max() or not (grades == 0).any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 20.0))
    # Only words of documents above grade 0 can tell; the others' words are looked up one document at a time, which takes little memory.
    n, share = len(rows), (grades > 0).mean()
    words, worse = np.unique(np.concatenate([r for r, g in zip(rows, grades) if g]), return_counts=True)
    used = worse.copy()
    for row, grade in zip(rows, grades):
        if not grade:
            used[_places(words, row)] += 1
    keep = (used >= max(LEAST_DOCUMENTS, LEAST_SHARE * n)) & (worse - used * share > CHANCE * np.sqrt(used * share * (1 - share)))
    if not keep.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 20.0))
    words = words[keep]
    own = [_places(words, row) for row in rows]
    doc, word = np.repeat(np.arange(n), [len(o) for o in own]), np.concatenate(own)
    if grades.max() == 1:
        telling = np.bincount(doc, minlength=n)
        grades = grades + ((grades > 0) & (telling > np.median(telling[(grades > 0) & (telling > 0)])))
    weights, cuts = _descend(doc, word, grades, len(words))
    return SeverityModel(words[weights > 0], weights[weights > 0], cuts)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and stems of each document, and its smallest hashes of five words, of which near copies share some."""
    for batch in batches:
        for part in hashed_words(batch["text"], PLAIN, STEMS):
            runs, rows = sequences(part.words, 5), []
            for i in range(part.hi - part.lo):
                a, b = part.bounds[i], part.bounds[i + 1]
                own = np.unique(np.concatenate([part.words[a:b], *part.stems[:, a:b]]))
                own = own[own != 0]
                few = runs[a:b - 4] if b - a >= 5 else own.sum(dtype=np.uint64, keepdims=True)
                least = [mix(few * order).min() for order in ORDERS]
                rows.append({"grade": batch["grade"][part.lo + i].as_py(), "least": signed(np.array(least)), "words": signed(own)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("grade", pa.int32()), ("least", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))]))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            for part in hashed_words(batch["text"], PLAIN, STEMS):
                n, score = part.hi - part.lo, np.zeros(part.hi - part.lo)
                if len(m.words):
                    pairs = [np.zeros(0, np.int64)]
                    for features in (part.words, *part.stems):
                        at = np.minimum(np.searchsorted(m.words, features), len(m.words) - 1)
                        places = np.flatnonzero(m.words[at] == features)
                        pairs.append((part.text_of(places) - part.lo) * len(m.words) + at[places])
                    pairs = np.unique(np.concatenate(pairs))
                    score = np.bincount(pairs // len(m.words), m.weights[pairs % len(m.words)], n)
                above = m.above(score)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.lo, n), pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["doc_id", "severity", "toxic_probability"])
    return run


def _telling(used: Column, worse: Column, n: int, share: float) -> Column:
    """Whether documents above grade 0 use a word more often than chance would have it."""
    return (used >= max(LEAST_DOCUMENTS, LEAST_SHARE * n)) & (worse - used * share > CHANCE * F.sqrt(used * share * (1 - share)))


def _found(words):
    """Which of the sorted `words` each document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [signed(words.value[_places(words.value, w.values.to_numpy().view(np.uint64))]) for w in batch["words"]]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(own, pa.list_(pa.int64()))], ["grade", "words"])
    return run


def train_severity(docs: DataFrame, grades: DataFrame) -> SeverityModel:
    """Fit a model on a bounded sample of the documents that `grades` (`doc_id`, `grade` from 0) covers.

    Spark counts the words of the sample; only the telling ones reach the driver, by document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    named = grades.where("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    sample = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = identified(docs).join(F.broadcast(sample), "doc_id").select("text", "grade").mapInArrow(_features, "grade int, least array<long>, words array<long>")
    rows = rows.withColumn("place", F.struct("grade", F.monotonically_increasing_id().alias("row"))).checkpoint()
    # Of near copies, which share one of their smallest hashes, only the first of the lowest grade counts.
    hashes = rows.select("place", F.explode("least").alias("hash"))
    firsts = hashes.groupBy("hash").agg(F.min("place").alias("first"))
    copies = hashes.join(firsts, "hash").where("place > first").select("place").distinct()
    own = rows.join(copies, "place", "left_anti").select("grade", "words").checkpoint()

    n, worse = own.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("grade") > 0).cast("long")), F.lit(0))).first()
    if not worse or worse == n:
        return fit_severity([], np.zeros(0, np.int64))
    used = own.select((F.col("grade") > 0).cast("long").alias("worse"), F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("used"), F.sum("worse").alias("worse"))
    telling = used.where(_telling(F.col("used"), F.col("worse"), n, worse / n)).select("word").toArrow()["word"].to_numpy()
    words = spark.sparkContext.broadcast(np.sort(telling.view(np.uint64)))
    found = own.mapInArrow(_found(words), "grade int, words array<long>").toArrow()
    return fit_severity([np.array(w, np.int64).view(np.uint64) for w in found["words"].to_pylist()], found["grade"].to_numpy().astype(np.int64))


def toxicity(docs: DataFrame, grades: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `severity` (the expected grade), `toxic_probability` (of a grade above 0) and `toxic`.

    `grades` gives known grades by `doc_id`, 0 for text that is fine and more for worse. A document is
    `toxic` if a grade above 0 is the likelier outcome. Null and empty texts use no words, so they get
    the grade of such text. Without grades, or with 0 only, nothing is toxic. Rows without an id are
    left out, other columns are ignored, and repeated rows each get their result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_severity(docs, grades))
    release_memory()  # training took in all words of the sample
    scored = identified(docs).mapInArrow(_score(model), "doc_id long, severity double, toxic_probability double")
    return scored.withColumn("toxic", F.col("toxic_probability") >= 0.5)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from a table of labels that say whether a document is `toxic`; null labels are no grades."""
    return labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).cast("int").alias("grade"))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The expected toxicity grade of every document, learnt from the labelled ones."""
    return toxicity(read_table(spark, root, "documents"), label_grades(read_table(spark, root, "labels")))
