"""Benchmark text inside training documents, found by winnowing.

Of every six consecutive hashes of five words the smallest is kept, on both sides. A shared run of ten
words then always shares a kept hash. Training hashes that the benchmark has too mark places, and
around those the ten-word windows are compared, which extends each hit to all words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.llm.words import PLAIN, Slice, hashed_words, lowest_places, sequences, signed
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

WINDOW = 10
SEED = 5
#: Tables of hashes and places with at most this many rows (about 32 bytes each) are broadcast.
BROADCAST_ROWS = 1_000_000


def _kept(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes that winnowing keeps for windows of `length` words; short windows are kept whole."""
    seed = min(length, SEED) if length == WINDOW else length
    starts = np.flatnonzero(part.left() >= length)
    hashes = sequences(part.words, seed)
    places = np.unique(lowest_places(hashes, length - seed + 1)[starts]) if len(starts) else starts
    return places, hashes[places]


def _columns(names: list[str], length: int, *columns: np.ndarray) -> pa.RecordBatch:
    n = len(columns[0])
    return pa.RecordBatch.from_arrays([pa.array(np.full(n, length, np.int32)), *map(pa.array, columns)], ["length", *names])


def _document_seeds(lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for part in hashed_words(batch["text"], PLAIN):
                for length in lengths:
                    places, hashes = _kept(part, length)
                    at = part.text_of(places)
                    yield _columns(["doc_id", "place", "seed"], length, ids[at], places - part.bounds[at - part.lo], signed(hashes))
    return run


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each item, with a flag and the hash of each seed that winnowing keeps."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for part in hashed_words(batch["text"], PLAIN):
            sizes = np.diff(part.bounds)
            for length in range(1, WINDOW + 1):
                own = np.repeat(sizes >= WINDOW if length == WINDOW else sizes == length, sizes)
                places, seeds = _kept(part, length)
                starts = np.flatnonzero((part.left() >= length) & own)
                for flag, at, h in ((True, places[own[places]], seeds[own[places]]), (False, starts, sequences(part.words, length)[starts])):
                    yield _columns(["item_id", "is_seed", "hash"], length, ids[part.text_of(at)], np.full(len(at), flag), signed(h))


def _windows_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that hold one of the `hits` of a document."""
    for batch in batches:
        ids, hits = batch["doc_id"].to_numpy(), batch["hits"]
        for part in hashed_words(batch["text"], PLAIN):
            own = hits.slice(part.lo, part.hi - part.lo)
            base = np.repeat(part.bounds[:-1], pc.list_value_length(own).to_numpy())
            flat, left = own.flatten(), part.left()
            place, lengths = flat.field("place").to_numpy() + base, flat.field("length").to_numpy()
            for length in np.unique(lengths):
                seed = SEED if length == WINDOW else length
                near = place[lengths == length]
                text = part.text_of(near)
                starts = near[:, None] - np.arange(length - seed + 1)
                starts = np.unique(starts[starts >= part.bounds[text - part.lo][:, None]])
                starts = starts[left[starts] >= length]
                at = part.text_of(starts)
                yield _columns(["doc_id", "start", "hash"], int(length), ids[at], starts - part.bounds[at - part.lo], signed(sequences(part.words, int(length))[starts]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = [np.diff(part.bounds) for part in hashed_words(batch["text"], PLAIN)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(n) if n else np.zeros(0, np.int64))], ["doc_id", "n_words"])


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` (`start`, `length`) of benchmark text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. Ten consecutive
    words of an item make a window; an item with fewer words is one window, and one without words has
    none. `n_hit` counts the words inside any occurrence of a window, `item_ids` lists the items with one.

    Null and empty texts have no words. Rows without an id are left out on both sides, other columns
    are ignored, repeats of an item count once, and exact repeats of a document get the same result.
    """
    docs = identified(docs)
    checkpoint_root(docs.sparkSession)
    items = identified(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    windows = items.mapInArrow(_item_windows, "length int, item_id long, is_seed boolean, hash long").distinct().checkpoint()
    sizes = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    seeds = windows.where("is_seed").select("length", F.col("hash").alias("seed")).distinct()
    wanted = windows.where("NOT is_seed").select("length", "item_id", "hash")

    # The kept hashes of all documents meet those of the benchmark; only common ones go on.
    places = docs.mapInArrow(_document_seeds(sorted(sizes)), "length int, doc_id long, place long, seed long")
    hits = places.join(_sized(seeds, sum(sizes.values())), ["length", "seed"], "left_semi").select("doc_id", "length", "place").checkpoint()
    by_doc = hits.groupBy("doc_id").agg(F.collect_set(F.struct("place", "length")).alias("hits"))
    near = docs.join(_sized(by_doc, hits.count()), "doc_id").select("doc_id", "text", "hits").mapInArrow(_windows_around, "length int, doc_id long, start long, hash long")
    # Each window of a document meets its items once, however often it occurs there.
    own = near.groupBy("doc_id", "length", "hash").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    items_of = wanted.groupBy("length", "hash").agg(F.collect_set("item_id").alias("item_ids"))
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    found = own.join(_sized(items_of, sum(sizes.values())), ["length", "hash"]).groupBy("doc_id").agg(together("spans"), together("item_ids"))

    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"), F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["n"]
    counted = docs.mapInArrow(_count_words, "doc_id long, n_words long").join(found, "doc_id", "left")
    return counted.select("doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), "spans")


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    found = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids")
