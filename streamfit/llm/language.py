"""The language of documents, from a recurrent network that labels every byte of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamfit.llm import byte_rnn
from streamfit.llm.documents import identified
from streamfit.sources.tables import read_table

#: The network is trained on at most so many documents, as many of each language, in the order of a hash of their ids.
TRAINING_DOCUMENTS = 8_000
#: So many pieces are taken from each of them, evenly from the whole text.
PIECES = 4
_ROWS = 256


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces from the whole of each text; the last one of a longer text is left out, as it may be almost empty."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            rows = byte_rnn.cut(np.frombuffer(text.as_py(), np.uint8))
            places = np.unique((np.arange(PIECES) + 0.5) / PIECES * max(len(rows) - 1, 1) // 1).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array([rows[i].tobytes() for i in places], pa.binary())], ["lang", "piece"])


def _picked(known: DataFrame) -> DataFrame:
    """Ids of at most `TRAINING_DOCUMENTS` documents, shared out evenly among the languages, so that rare ones are learnt too."""
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    languages = sizes.count()
    each = max(1, TRAINING_DOCUMENTS // max(1, languages))
    sizes = F.broadcast(sizes) if languages <= TRAINING_DOCUMENTS else sizes  # else a common language would land in one task
    # Thinned out before ranking: no task ranks much more than it keeps, however common the language.
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    few = known.select("doc_id", "lang").join(sizes, "lang").where(chance * F.col("n") <= 1.5 * each + 20)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return few.withColumn("rank", rank).where(F.col("rank") <= each).select("doc_id", "lang").distinct()


def train_language_model(docs: DataFrame) -> tuple[list[str], dict[str, np.ndarray]]:
    """The languages of the rows with `text` and `lang`, and a network trained on a bounded sample of each."""
    known = docs.where("doc_id IS NOT NULL AND length(text) > 0 AND lang IS NOT NULL").select("doc_id", "lang", "text")
    sample = known.join(F.broadcast(_picked(known)), ["doc_id", "lang"]).select("lang", "text").mapInArrow(_pieces, "lang string, piece binary").toArrow()
    names = sorted(set(sample["lang"].to_pylist()))
    if not names:
        return [], {}
    rows = sorted(zip(sample["piece"].to_pylist(), sample["lang"].to_pylist()))
    pieces = np.frombuffer(b"".join(p for p, _ in rows), np.uint8).reshape(-1, byte_rnn.PIECE)
    return names, byte_rnn.train(pieces, np.array([names.index(lang) for _, lang in rows]), len(names))


def _has_letter(text: str | None) -> bool:
    return next((True for c in text or "" if c.isalpha()), False)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, network = model.value
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                texts = batch["text"].slice(lo, _ROWS)
                readable = np.array([_has_letter(t) for t in texts.to_pylist()], bool) & bool(names)
                langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                if readable.any():
                    cut = [byte_rnn.cut(np.frombuffer(t.as_py(), np.uint8)) for t in texts.cast(pa.binary()).filter(pa.array(readable))]
                    first = np.cumsum([0, *map(len, cut[:-1])])
                    sums, letters = (np.add.reduceat(x, first) for x in byte_rnn.label_sums(network, np.concatenate(cut)))
                    share = sums / np.maximum(letters, 1)[:, None]
                    langs[readable] = np.array(names, object)[share.argmax(axis=1)]
                    scores[readable] = np.clip(share.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, _ROWS), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])
    return run


def languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `lang_pred` and `score`, the mean probability of that language over the letters.

    `training` has `doc_id`, `text` and `lang`; only texts and languages are learnt from. Null texts and
    texts without a letter are `und` with a score of 0, as are all if `training` has no usable row. Rows
    without an id are left out, other columns are ignored, and repeated rows each get their result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_language_model(training))
    return identified(docs).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, by a checksum of the id, is never trained on."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    return languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
