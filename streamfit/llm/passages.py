"""Removal of passages that an earlier document already holds, by looking up blocks of text.

Each text is cut into blocks: the runs of 20-word windows whose smallest 6-word hash is the same
occurrence. Equal windows pick equal anchors, so the blocks of the whole corpus form an index in
which a text can be factored: a block that an earlier text holds word for word extends the current
factor. Where a factor ends, the block's anchor is known but its words differ, and there single
windows are looked up. Together this finds every window that starts earlier, while only about one
row for eight words is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.llm.words import SPACED, Slice, hashed_words, lowest_places, mix, sequences, signed
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

WINDOW = 20
ANCHOR = 6


def _blocks(part: Slice, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, window hashes, and for each window its block's number; then each block's anchor and words."""
    anchor = min(ANCHOR, window)
    starts = np.flatnonzero(part.left() >= window)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return starts, none, starts, none, none
    short = sequences(part.words, anchor)
    places = lowest_places(short, window - anchor + 1)[starts]
    hashes = sequences(part.words, window)[starts]
    fresh = np.append(True, places[1:] != places[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1
    words = mix(hashes[first] * np.uint64(3) + mix(hashes[last] + (last - first + 1).astype(np.uint64)))
    return starts, hashes, np.cumsum(fresh) - 1, short[places[first]], words


def _rows(ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each id and content, the second column being the content's hash."""
    key = next(reversed(columns.values()))
    _, keep = np.unique(mix(key) + ids.view(np.uint64), return_index=True)
    return pa.RecordBatch.from_pydict({"doc_id": ids[keep]} | {k: signed(v[keep]) for k, v in columns.items()})


def _index(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for part in hashed_words(batch["text"], SPACED):
                starts, _, block, anchor, words = _blocks(part, window)
                if len(starts):
                    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
                    yield _rows(ids[part.text_of(starts[first])], anchor=anchor, block=words)
    return run


def _edges(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["edges"]))
            ids, edges = batch["doc_id"].to_numpy(), batch["edges"]
            for part in hashed_words(batch["text"], SPACED):
                starts, hashes, block, _, words = _blocks(part, window)
                if not len(starts):
                    continue
                at = part.text_of(starts)
                wanted = edges.slice(part.lo, part.hi - part.lo)
                owner = np.repeat(ids[part.lo:part.hi], pc.list_value_length(wanted).to_numpy())
                keys = mix(wanted.flatten().to_numpy().view(np.uint64)) + owner.view(np.uint64)
                keep = np.isin(mix(words[block]) + ids[at].view(np.uint64), keys)
                if keep.any():
                    yield _rows(ids[at[keep]], window=hashes[keep])
    return run


def _factors(covered: np.ndarray, window: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the word runs that windows starting at `covered` cover in a text of `n` words."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, covered, 1)
    np.add.at(change, covered + window, -1)
    inside = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _parse(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for part in hashed_words(batch["text"], SPACED):
                starts, hashes, block, _, words = _blocks(part, window)
                cut = np.searchsorted(starts, part.bounds)
                out = {"doc_id": batch["doc_id"].slice(part.lo, part.hi - part.lo), "n_words": np.diff(part.bounds), "spans": [], "kept_text": []}
                for i in range(part.hi - part.lo):
                    text, known = texts[part.lo + i].as_py() or b"", batch["known"][part.lo + i].values
                    kept, spans = text.split(), []
                    own = slice(cut[i], cut[i + 1])
                    h = hashes[own]
                    if len(h):
                        seen = np.ones(len(h), bool)
                        seen[np.unique(h, return_index=True)[1]] = False
                        if known is not None and len(known):
                            known = known.to_numpy().view(np.uint64)
                            seen |= np.isin(h, known) | np.isin(words[block[own]], known)
                        if seen.any():
                            a, b = _factors(starts[own][seen] - part.bounds[i], window, len(kept))
                            spans = [{"first": int(x), "end": int(y)} for x, y in zip(a, b)]
                            kept = [w for x, y in zip([0, *b], [*a, len(kept)]) for w in kept[x:y]]
                    out["spans"].append(spans)
                    out["kept_text"].append(b" ".join(kept).decode())
                yield pa.RecordBatch.from_pydict(out, schema=_PARSED)
    return run


_PARSED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: `doc_id`, `n_words`, `spans` of repeated words and `kept_text` without them.

    Words are what stands between ASCII white space. A word is repeated if a run of `window` words
    that covers it also starts earlier: in a document with a smaller id, or further up in the same.
    `spans` are word positions from 0, ends exclusive. `kept_text` joins the other words by one space.

    A null or empty text has no words and an empty `kept_text`, as has one that is repeated in full;
    texts shorter than `window` are kept. Rows without an id are left out, other columns are ignored,
    and rows that repeat an id count as one document, so exact repeats of a row get the same result.
    """
    docs = identified(docs)
    checkpoint_root(docs.sparkSession)
    blocks = docs.mapInArrow(_index(window), "doc_id long, anchor long, block long")
    repeated = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("anchor")
    # Most anchors occur once; what follows needs only the others.
    shared = blocks.join(repeated, "anchor").select("doc_id", "anchor", "block").checkpoint()
    firsts = shared.groupBy("anchor", "block").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    factors = shared.join(firsts.where("copies > 1"), ["anchor", "block"]).where("doc_id > first_id").select("doc_id", F.col("block").alias("known"))

    varied = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    edges = firsts.join(varied, "anchor").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_list("block").alias("edges"))
    by_id = docs.repartition("doc_id")
    windows = by_id.join(edges, "doc_id", "left").mapInArrow(_edges(window), "doc_id long, window long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    singles = windows.join(earliest, "window").where("doc_id > first_id").select("doc_id", F.col("window").alias("known"))

    known = factors.unionAll(singles).groupBy("doc_id").agg(F.collect_list("known").alias("known"))
    return by_id.join(known, "doc_id", "left").mapInArrow(_parse(window), "doc_id long, n_words long, spans array<struct<first: long, end: long>>, kept_text string")


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words that stand earlier are removed."""
    parsed = repeated_passages(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "spans")
