"""Drawing the documents that read most like a target collection.

Runs of words are counted in hashed buckets, once over all documents and once over the target texts. The
logarithm of how much more often the target uses a bucket is its gain, and a document weighs the sum
of its gains. Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement, each in proportion to the exponential of its weight.

The hash is CRC-32, computed for all runs of a batch at once. It is linear: each byte adds a value that
depends only on the byte and its distance from the end, and the run's length adds a constant. A table
holds these values, and an exclusive-or over each run's bytes gives its checksum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.llm.words import PLAIN, SLICE_BYTES
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

#: Distances from the end that the table covers; longer runs are folded in blocks of as many bytes.
BLOCK = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, and what each byte of a checksum adds `BLOCK` bytes later."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    later = lambda x: (x >> np.uint32(8)) ^ step[x & np.uint32(255)]
    places = [step]
    for _ in range(BLOCK - 1):
        places.append(later(places[-1]))
    moved = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(BLOCK):
        moved = later(moved)
    return np.concatenate(places), moved


_PLACES, _MOVED = _tables()
_CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of `data` (bytes) that begins at one of `starts`; no length may be 0."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-lengths // BLOCK)
    head = np.cumsum(blocks) - blocks
    sizes = np.full(blocks.sum(), BLOCK)
    sizes[head] = lengths - (blocks - 1) * BLOCK
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    distance = np.repeat(ends - 1, sizes) - place
    value = data[place + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]
    parts = np.bitwise_xor.reduceat(_PLACES[distance * 256 + value], ends - sizes)
    out = parts[head]
    longer, at = np.flatnonzero(blocks > 1), 1
    while len(longer):
        x = out[longer]
        out[longer] = parts[head[longer] + at] ^ np.bitwise_xor.reduce([_MOVED[i][x >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])
        at += 1
        longer = longer[blocks[longer] > at]
    constants = _CONSTANTS[np.minimum(lengths, BLOCK)]
    for i in np.flatnonzero(blocks > 1):
        constants[i] = zlib.crc32(bytes(int(lengths[i])))
    return out ^ constants


def _word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The text of each run of up to `longest` words, the run's checksum, and the run's number of words.

    Comes in pieces of about a megabyte; the words of a run are joined by one space.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        part, first = data[offsets[lo]:offsets[hi]], offsets[lo:hi] - offsets[lo]
        inside = PLAIN.inside[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[first] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        text = np.searchsorted(first, start, side="right") - 1 + lo
        # The words again, each followed by one space.
        size = end - start
        place = np.cumsum(size + 1) - size - 1
        joined = np.full(int((size + 1).sum()), 32, np.uint8)
        spaces = np.zeros(len(joined), bool)
        spaces[place + size] = True
        joined[~spaces] = _LOWER[part[inside]]
        for n in range(1, longest + 1):
            own = np.flatnonzero(text[n - 1:] == text[:len(text) - n + 1]) if len(text) >= n else np.zeros(0, np.int64)
            length = place[own + n - 1] + size[own + n - 1] - place[own]
            cuts = np.searchsorted(np.cumsum(length), np.arange(SLICE_BYTES, length.sum() + SLICE_BYTES, SLICE_BYTES), side="left") + 1
            for a, b in zip(np.append(0, cuts[:-1]), cuts):
                yield text[own[a:b]], span_checksums(joined, place[own[a:b]], length[a:b]), n
        lo = hi


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, sums, _ in _word_runs(batch["text"], longest):
                total += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    return run


def _weigh(longest: int, gains):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            n = len(batch)
            words, features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            for text, sums, length in _word_runs(batch["text"], longest):
                found = np.bincount(text, minlength=n)
                features += found
                words += found * (length == 1)
                weight += np.bincount(text, gain[sums % np.uint32(len(gain))], n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words, features, weight.astype(np.int64)))], ["doc_id", "n_words", "n_features", "weight"])
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of up to `longest` words of the column `text` fall in each bucket."""
    counted = texts.select(F.col("text").cast("string")).mapInArrow(_count(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counted.collect():
        out[r.bucket] = r.n
    return out


def _ranked(scored: DataFrame, draws: int) -> DataFrame:
    """`scored` with `rank`, from 1, for its `draws` highest scores; no task sees more than a range of them."""
    ordered = scored.repartitionByRange(F.desc("score"), "doc_id").sortWithinPartitions(F.desc("score"), "doc_id").checkpoint()
    placed = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    before, total = [], 0
    for part, n in sorted(placed.groupBy("part").count().collect()):
        before.append((part, total))
        total += n
    starts = scored.sparkSession.createDataFrame(before, "part int, before long")
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(starts), "part").select(*scored.columns, F.when(rank <= draws, rank).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """For each document: `doc_id`, `n_words`, `n_features`, `weight`, `score`, and `rank` if it is drawn.

    Features are the runs of 1 to `longest` words, repeats counted. Words are runs of letters, digits and
    non-ASCII characters, with A-Z read as a-z. Of the documents with at least `least_words` words,
    `percent` of a hundred are drawn, those with the highest scores; ties go to the smaller id.
    Weights and scores are in thousandths, rounded down.

    Null and empty texts have no features and a weight of 0. Rows without an id are left out, other
    columns are ignored, and rows that repeat an id are drawn one by one. An empty target makes all
    weights depend on the documents alone, and an empty table of documents gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = identified(docs)
    have, want = bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)
    all_have, all_want = int(have.sum()) + buckets, int(want.sum()) + buckets
    gains = [math.floor(1000 * math.log(float((int(t) + 1) * all_have) / float((int(s) + 1) * all_want))) for s, t in zip(have, want)]
    shared = docs.sparkSession.sparkContext.broadcast(np.array(gains, float))
    weighed = docs.mapInArrow(_weigh(longest, shared), "doc_id long, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    long_enough = scored.where(F.col("n_words") >= least_words)
    return _ranked(long_enough, long_enough.count() * percent // 100).unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def sample_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
