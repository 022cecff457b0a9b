"""Groups of vectors that point in nearly the same direction, found by sorting them several times.

Each pass hashes every vector a few times: a hash is the axis, with its sign, that the vector lies nearest
to after a random rotation. Sorted by its concatenated hashes, a vector has most close ones near by, so it
is compared only with the few rows that follow. A pair that one pass separates meets in another. Links
from all passes are united into groups, and inside each group all links are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.components import components
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

#: Passes over the vectors, hashes joined in each sort key, and rows that each one is compared with.
PASSES, HASHES, WINDOW = 10, 4, 32
#: Vectors of which all pairs are looked at together when links inside a group are counted.
BLOCK = 1024


def _directions(vectors: pa.Array) -> np.ndarray:
    """Lists of equal lengths as the rows of a matrix, each of length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _even(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut wherever the vectors' length changes."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(np.diff(sizes)) + 1, len(sizes)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _rotated_keys(x: np.ndarray, turn: int, hashes: int) -> np.ndarray:
    """The sort key of each row of `x` in pass `turn`; as many hashes are joined as fit in 63 bits."""
    size = x.shape[1]
    random, key = np.random.default_rng([turn, size]), np.zeros(len(x), np.int64)
    for _ in range(min(hashes, int(63 / np.log2(2 * size + 1)))):
        turned = x @ random.standard_normal((size, size))
        axis = np.abs(turned).argmax(axis=1)
        key = key * (2 * size) + 2 * axis + (turned[np.arange(len(x)), axis] < 0)
    return key


def _keyed(passes: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _even(batches):
            x = _directions(batch["vector"])
            for turn in range(passes):
                added = [pa.array(np.full(len(x), turn, np.int32)), pa.array(_rotated_keys(x, turn, hashes))]
                yield pa.RecordBatch.from_arrays([*added, *batch.columns], ["pass", "key", *batch.schema.names])
    return run


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `n` places the smallest that links between places `i` and `j` lead to."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _neighbours(least: float, window: int):
    """Links that join what rows at most `window` places apart have in common, in the order in which they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _even(batches):
            now = [batch[c].to_numpy() for c in ("pass", "label", "vec_id")] + [_directions(batch["vector"])]
            if held is not None and held[3].shape[1] == now[3].shape[1]:
                now = [np.concatenate(p) for p in zip(held, now)]
            turn, label, ids, x = now
            found = [np.zeros((2, 0), np.int64)]
            for lo in range(0, len(ids), window):
                i, j = np.nonzero(x[lo:lo + window] @ x[lo:lo + 2 * window].T >= least)
                found.append(np.stack([i, j])[:, (j > i) & (j - i <= window)] + lo)
            i, j = np.concatenate(found, axis=1)
            same = (turn[i] == turn[j]) & (label[i] == label[j])
            root = _roots(len(ids), i[same], j[same])
            moved = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
            held = [p[-window:] for p in now]
    return run


def _count_links(least: float):
    """For the rows of one block, or of two, how many of the rows (of the other block) each is linked with."""
    def run(rows: pa.Table) -> pa.Table:
        out = []
        # Where vectors differ in length, so do their components.
        for size in pc.unique(pc.list_value_length(rows["vector"])):
            part = rows.filter(pc.equal(pc.list_value_length(rows["vector"]), size))
            block, ids, group, copies = (part[c].to_numpy() for c in ("block", "vec_id", "component", "copies"))
            x = _directions(part["vector"].combine_chunks())
            first = block == part["a"][0].as_py()
            other = first if part["a"][0] == part["b"][0] else ~first
            linked = (x[first] @ x[other].T >= least) & (group[first][:, None] == group[other])
            out.append((ids[first], linked @ copies[other]))
            if other is not first:
                out.append((ids[other], copies[first] @ linked))
        return pa.table({"vec_id": np.concatenate([i for i, _ in out]), "n": np.concatenate([n for _, n in out]).astype(np.int64)})
    return run


def _links_within(members: DataFrame, least: float) -> DataFrame:
    """For each vector, `n`: all rows of its component that it is linked with, itself and its copies included.

    Components are laid out one after the other and cut into blocks, so a large one spans several, and
    each pair of its blocks is compared in a group of its own.
    """
    laid = members.repartitionByRange("component", "vec_id").sortWithinPartitions("component", "vec_id").checkpoint()
    rows = laid.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK))
    spans = rows.select("component", F.col("block").alias("a")).distinct()
    pairs = spans.join(spans.withColumnRenamed("a", "b"), "component").where("a <= b").select("a", "b").distinct()
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    counted = rows.join(sides, "block").groupBy("a", "b").applyInArrow(_count_links(least), "vec_id long, n long")
    return counted.groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_vectors(vectors: DataFrame, least: float = 0.93, passes: int = PASSES, hashes: int = HASHES, window: int = WINDOW) -> DataFrame:
    """For each row: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors (`vec_id`, `embedding`, `label`) are linked if their labels are equal and their cosine is at
    least `least`. `n_links` counts the other rows linked with this one, `component_id` is the smallest id
    that links lead to, and `kept` marks the row that has it. Links between vectors that no chain of close
    neighbours joins in any pass are missed; more passes or a wider window find more of them.

    Rows with a null label, a null, empty or zero vector, or a null or non-finite component keep to
    themselves, and vectors of different lengths are never linked. Rows without an id are left out, and
    other columns are ignored. Rows that repeat an id with the same vector count as copies; with another
    vector, they share one component.
    """
    checkpoint_root(vectors.sparkSession)
    kind = vectors.schema["embedding"].dataType.simpleString()
    vector = F.col("embedding") if kind == "array<float>" else F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("name"), vector.alias("vector")).where("vec_id IS NOT NULL")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("name").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    # Equal vectors with equal labels have equal keys; they are compared once, as one vector with copies.
    size = F.size("vector")
    keyed = rows.select("*", *[F.when(sound, F.xxhash64(F.lit(i), "name", size, "vector")).alias(f"k{i}") for i in range(2)])
    distinct = keyed.where("k0 IS NOT NULL").groupBy("k0", "k1").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first(F.xxhash64("name", size)).alias("label"), F.first("vector").alias("vector")).checkpoint()

    sides = distinct.select("vec_id", "label", "vector")
    sorted_passes = sides.mapInArrow(_keyed(passes, hashes), "pass int, key long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sides.schema))
    ranged = sorted_passes.repartitionByRange("pass", "label", "key", "vec_id").sortWithinPartitions("pass", "label", "key", "vec_id")
    joined = components(ranged.mapInArrow(_neighbours(least, window), "a long, b long"))
    known = joined.unionByName(joined.select(F.col("component").alias("id"), "component").distinct()).withColumnRenamed("id", "vec_id")
    members = distinct.select("vec_id", "copies", "vector").join(known, "vec_id")
    found = known.join(_links_within(members, least), "vec_id")

    groups = distinct.select("k0", "k1", "vec_id", "copies").join(found, "vec_id", "left").select(
        "k0", "k1", F.coalesce("n", "copies").alias("n"), F.coalesce("component", "vec_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "k0", "k1").join(groups, ["k0", "k1"], "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near duplicates of each other, and which one of each group to keep."""
    return near_vectors(read_table(spark, root, "embeddings"))
