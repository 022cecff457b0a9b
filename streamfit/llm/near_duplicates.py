"""Groups of near-duplicate documents, by MinHash bands and odd sketches.

A document's set of word shingles gives 192 MinHash samples. Bands of six samples bring similar
documents together, and an odd sketch, the parity of hashed samples in 512 bits, tells from the bits
in which two sketches differ how similar the sets are. Pairs that pass are confirmed on the full sets.

A hot group never makes all its pairs. First each document is compared with the likeliest of its
bands' smallest documents, which joins up most of every group. Then only bands that still hold several
groups are looked at again, and there only pairs between different groups that share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.components import components
from streamfit.llm.documents import identified
from streamfit.llm.words import SPACED_FOLDED, hashed_words, mix, sequences, signed
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

ROWS, BANDS = 6, 32
SAMPLES = ROWS * BANDS
SKETCH_WORDS = 8
#: Pairs whose sketches put them this far below the wanted similarity are not looked at further.
MARGIN = 0.15
#: Times that what is left over is compared with single members of the large groups, before it is with all.
TURNS = 1
#: Tables of at most so many pairs (16 bytes each) are broadcast.
BROADCAST_PAIRS = 2_000_000
#: Shingles are counted by so many hash values; the table of counts takes 8 bytes for each.
COUNTERS = 1 << 18

_seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_XOR, _TIMES = _seeds[:SAMPLES].astype(np.uint32)[:, None], (_seeds[SAMPLES:].astype(np.uint32) | np.uint32(1))[:, None]


def _sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """The index and the distinct shingle hashes of each text; fewer than `k` words make one shingle."""
    for part in hashed_words(texts, SPACED_FOLDED):
        shingles = sequences(part.words, k)
        for i in range(part.hi - part.lo):
            a, b = part.bounds[i], part.bounds[i + 1]
            yield part.lo + i, np.unique(shingles[a:b - k + 1] if b - a >= k else sequences(part.words[a:b], int(b - a)) if b > a else shingles[:0])


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of the hashed orders of a set."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, ((low[at:at + 512] ^ _XOR) * _TIMES).min(axis=1), out=least)
    return least


def _sketch(samples: np.ndarray) -> np.ndarray:
    bits = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) & np.uint64(64 * SKETCH_WORDS - 1)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for _, shingles in _sets(batch["text"], k):
                samples = _samples(shingles)
                sizes.append(len(shingles))
                keys.append(int(signed(mix(np.bitwise_xor.reduce(mix(shingles)) + shingles.sum(dtype=np.uint64)).reshape(1))[0]) if len(shingles) else None)
                rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
                h = np.arange(BANDS, dtype=np.uint64)
                for j in range(ROWS):
                    h = mix(h * np.uint64(31) + rows[:, j])
                bands.append(signed(h))
                sketches.append(_sketch(samples))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])
    return run


def _confirm(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both) and both > 0
                    for (_, x), (_, y) in zip(_sets(batch["text_a"], k), _sets(batch["text_b"], k))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _shingle_counts(k: int):
    """How many sets hold the shingles of each hash value, added up for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, shingles in _sets(batch["text"], k):
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["value", "n"])
    return run


def _rarest(k: int, percent: int, counts):
    """The rarest shingles of each set, one a row: `left` is how many the set has from there on.

    Sets list their shingles in one common order, rare ones first. What two sets share thus stands at
    or after the first shingle they share, which bounds their similarity. Listed are the shingles that
    can be the first one shared with a set similar enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, lefts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, shingles in _sets(batch["text"], k):
                n = len(shingles)
                order = np.argsort(counts.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                firsts.append(shingles[order[:n - -(-percent * n // 100) + 1]])
                lefts.append(n - np.arange(len(firsts[-1])))
                ids.append(np.full(len(firsts[-1]), batch["doc_id"][i].as_py(), np.int64))
                sizes.append(np.full(len(firsts[-1]), n))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, [signed(f) for f in firsts], lefts, sizes)], ["doc_id", "shingle", "left", "size"])
    return run


def _similarity(x: str, y: str):
    """The estimated Jaccard similarity of two sets, from the bits in which their odd sketches differ."""
    odd = sum(F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_WORDS))
    n = 64 * SKETCH_WORDS
    return 1 + F.log(F.greatest(1 - 2 * odd / n, F.lit(1e-9))) * n / (4 * SAMPLES)


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """For each document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Words are what stands between ASCII white space, with A-Z read as a-z; a set holds the distinct
    runs of `k` words, or all words as one run if there are fewer. Documents are linked if their sets'
    Jaccard similarity is at least `percent` per cent. `component_id` is the smallest id that can be
    reached over links, and the document with that id is `kept`.

    Null texts and texts without words have empty sets and no links, so they are kept. A pair at the
    limit is missed with a probability of about 6 in 100,000, more similar ones hardly ever. Rows
    without an id are left out, other columns are ignored, and exact repeats of a row get the same result.
    """
    docs = identified(docs)
    checkpoint_root(docs.sparkSession)
    # Only what later steps compare is stored: the texts themselves are read again where needed.
    signed_docs = docs.mapInArrow(_signatures(k), "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>").checkpoint()
    equal = signed_docs.where("set_key IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("rep"))
    # Of documents with equal sets, only the one with the smallest id is compared with others.
    reps = signed_docs.join(equal.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "bands", "sketch").checkpoint()
    sketches = reps.select("doc_id", "sketch")
    buckets = reps.select("doc_id", F.explode("bands").alias("band"))

    def sized(ids: DataFrame, n: int) -> DataFrame:
        return F.broadcast(ids) if n <= BROADCAST_PAIRS else ids

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs that their sketches let through, with the estimate."""
        both = pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a").join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b")
        return both.select("a", "b", _similarity("x", "y").alias("likeness")).where(F.col("likeness") >= percent / 100 - MARGIN)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough; only the texts of pairs are moved."""
        pairs = pairs.select("a", "b").checkpoint()
        n = pairs.count()
        with_a = docs.withColumnsRenamed({"doc_id": "a", "text": "text_a"}).join(sized(pairs, n), "a")
        with_b = docs.withColumnsRenamed({"doc_id": "b", "text": "text_b"}).join(sized(pairs.select("b").distinct(), n), "b", "left_semi")
        return with_a.join(with_b, "b").mapInArrow(_confirm(k, percent), "a long, b long").distinct()

    heads = buckets.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # Most bands have one document; from here on only the others matter.
    shared = buckets.join(heads.select("band", "b"), "band").checkpoint()
    first = alike(shared.where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct())
    likeliest = lambda pairs: pairs.groupBy("a").agg(F.max_by("b", "likeness").alias("b"))
    groups = components(confirmed(likeliest(first)))

    def joined_by(links: DataFrame) -> DataFrame:
        """The groups after `links` are added to them."""
        return components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(links))

    def several_groups() -> DataFrame:
        """The rows of bands in which more than one group meets, with the largest of them."""
        placed = shared.select("band", "doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        shares = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("share"))
        mixed = shares.groupBy("band").agg(F.max_by("component", "share").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("band", "largest")
        return placed.join(mixed, "band").checkpoint()

    for turn in range(TURNS):
        # Documents outside their bands' largest groups meet one member of each, another one every time.
        several = several_groups()
        member = several.where("component = largest").groupBy("band").agg(F.max_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("b"))
        met = several.where("component <> largest").join(member, "band").select(F.col("doc_id").alias("a"), "b").distinct()
        groups = joined_by(confirmed(likeliest(alike(met))))

    # Every other pair of groups has a side outside a band's largest group. Of those pairs, only the ones whose
    # first shared shingle leaves room for enough others are looked at.
    mixed = several_groups().groupBy("doc_id", "component").agg(F.max(F.col("component") != F.col("largest")).alias("outside")).checkpoint()
    texts = docs.join(sized(mixed.select("doc_id"), mixed.count()), "doc_id", "left_semi")
    counts = np.zeros(COUNTERS, np.int64)
    found = texts.mapInArrow(_shingle_counts(k), "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).toArrow()
    counts[found["value"].to_numpy()] = found["n"].to_numpy()
    rare = texts.mapInArrow(_rarest(k, percent, docs.sparkSession.sparkContext.broadcast(counts)), "doc_id long, shingle long, left long, size long").join(mixed, "doc_id").checkpoint()
    x, y = (rare.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "left", "size", "component", "outside")]) for side in "ab")
    across = x.where("outside_a").join(y, "shingle").where(
        f"component_a <> component_b AND (NOT outside_b OR doc_id_a < doc_id_b) AND {100 + percent} * least(left_a, left_b) >= {percent} * (size_a + size_b)")
    groups = joined_by(confirmed(alike(across.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())))

    placed = equal.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select("set_key", "n_shingles", F.coalesce("component", "rep").alias("component"))
    joined = signed_docs.select("doc_id", "n_shingles", "set_key").join(placed, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on sets of two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), k=2)
