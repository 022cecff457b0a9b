"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Scores are inner products of integer vectors. The rows are cut into ranges, and each range is packed into a
tree of bounding boxes: sorted by label and then tile by tile along the coordinates, so that neighbours
share a leaf. An anchor's inner product with anything in a box lies between two sums, which take
each coordinate's lower or upper bound by the anchor's sign. The boxes are searched from the highest upper
sum down. A box is left out if its interval misses the wanted scores, or if it lies strictly below the last
row that would be returned, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from streamfit.session import checkpoint_root

#: Rows in a tree, and anchors that are looked up in one go.
TREE_ROWS, ANCHORS = 32_768, 4_096
#: Rows in a leaf, and boxes in a larger box.
LEAF, FAN = 256, 16


def _tiled(x: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
    """The indices `rows` of `x`, leaf by leaf: sorted along the first axis, cut into slabs, each tiled along the others."""
    leaves = -(-len(rows) // LEAF)
    if leaves < 2 or not len(axes):
        yield rows
        return
    slabs = int(np.ceil(leaves ** (1 / len(axes)) - 1e-9))
    size = -(-leaves // slabs) * LEAF
    ordered = rows[np.argsort(x[rows, axes[0]], kind="stable")]
    for lo in range(0, len(rows), size):
        yield from _tiled(x, ordered[lo:lo + size], axes[1:])


class BoxTree:
    """Integer vectors with ids and labels in nested bounding boxes; the label is one more side of each box."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        axes = np.argsort(-x.var(axis=0), kind="stable") if len(x) else np.zeros(0, int)
        order = np.concatenate([np.zeros(0, int), *(tile for label in np.unique(labels) for tile in _tiled(x, np.flatnonzero(labels == label), axes))])
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.levels: list[tuple[np.ndarray, ...]] = []
        low = high = np.column_stack([self.labels, self.x])
        step = LEAF
        while len(low) > 1 or not self.levels and len(low):
            cuts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((low, high))
            step = FAN

    def search(self, anchor: int, label: int, q: np.ndarray, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window, (score, id) of the `k` best rows of the same label, or of other ones, whose score lies in it.

        Higher scores come first, and smaller ids where they tie. The row with the anchor's id is left out.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        queue: list[tuple[float, int, int, float]] = []

        def wanted(upper: float, lower: float) -> bool:
            return any(upper >= lo and lower <= hi and (len(b) < k or upper >= -b[-1][0]) for (lo, hi), b in zip(windows, best))

        def add(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] for side in self.levels[level])
            mixed = (low[:, 0] <= label) & (high[:, 0] >= label) if same else (low[:, 0] != label) | (high[:, 0] != label)
            upper = high[:, 1:] @ up + low[:, 1:] @ down
            lower = low[:, 1:] @ up + high[:, 1:] @ down
            for i in np.flatnonzero(mixed):
                if wanted(upper[i], lower[i]):
                    heapq.heappush(queue, (-upper[i], level, first + int(i), lower[i]))

        if self.levels:
            add(len(self.levels) - 1, 0, 1)
        while queue:
            upper, level, box, lower = heapq.heappop(queue)
            if not wanted(-upper, lower):
                continue
            if level:
                add(level - 1, box * FAN, (box + 1) * FAN)
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            scores, ids = self.x[rows] @ q, self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != anchor)
            for w, (lo, hi) in enumerate(windows):
                least = max(lo, -best[w][-1][0]) if len(best[w]) == k else lo
                inside = np.flatnonzero(fits & (scores >= least) & (scores <= hi))
                if len(inside):
                    top = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    best[w] = sorted([*best[w], *zip((-scores[top]).tolist(), ids[top].tolist())])[:k]
        return [[(int(-s), i) for s, i in b] for b in best]


def _integers(vectors: pa.ChunkedArray, scale: int, size: int) -> np.ndarray:
    """Each component times `scale`, rounded down, with zeros behind shorter vectors."""
    vectors = vectors.combine_chunks()
    n = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(n), size))
    out[np.arange(size) < n[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def _found(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names=names)


def _search(scale: int, k: int, between: tuple[int, int] | None):
    """Search one tree for the anchors that come with it: for the nearest rows of their label, or with `between` for those of others."""
    names = ["anchor_id", "vec_id", "score"] if between is None else ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _found([], names)
        size = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors))
        labels, anchor_labels = rows["label"].to_numpy(), anchors["label"].to_numpy()
        x, ids = _integers(rows["vector"], scale, size), rows["vec_id"].to_numpy()
        once = np.unique(np.column_stack([ids, labels, x.view(np.int64)]), axis=0, return_index=True)[1] if len(np.unique(ids)) < len(ids) else np.arange(len(ids))
        codes = np.unique(np.concatenate([labels, anchor_labels]), return_inverse=True)[1]
        tree = BoxTree(ids[once], codes[:len(labels)][once], x[once])
        out = []
        for i, (anchor, q) in enumerate(zip(anchors["vec_id"].to_pylist(), _integers(anchors["vector"], scale, size))):
            label = codes[len(labels) + i]
            if between is None:
                out += [(anchor, found, score) for score, found in tree.search(anchor, label, q, True, [(-np.inf, np.inf)], k)[0]]
            else:
                positives = anchors["positives"][i].as_py()
                windows = [(-(-between[0] * p["score"] // 100), between[1] * p["score"] // 100) for p in positives]
                for p, best in zip(positives, tree.search(anchor, label, q, False, windows, k)):
                    out += [(anchor, p["vec_id"], p["score"], found, score) for score, found in best]
        return _found(out, names)
    return run


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score` for each hard negative.

    Both tables hold `vec_id`, `embedding` and `label`. An anchor's positives are the `positives` other rows
    of its label that score highest. For each one, the `negatives` highest rows of other labels are returned
    whose score lies between the two percentages of the positive's. Components are multiplied by
    `scale` and rounded down, so that scores are whole numbers; they are exact up to 2^53. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. A shorter vector
    counts as if it ended in zeros. Exact repeats of a row count once, and other columns are
    ignored. Anchors without a positive or a fitting negative have no rows in the result.
    """
    checkpoint_root(vectors.sparkSession)

    def sound(df: DataFrame) -> DataFrame:
        kind = df.schema["embedding"].dataType.simpleString()
        vector = F.col("embedding") if kind == "array<float>" else F.col("embedding").cast("array<double>")
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("label"), vector.alias("vector"), F.col("label").isNotNull().alias("labelled"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(F.col("labelled") & F.col("vec_id").isNotNull() & finite).drop("labelled")

    rows, asking = sound(vectors), sound(anchors)
    n, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    trees = max(1, -(-n // TREE_ROWS), min(2 * cores, n // 1024))
    place = ["label", F.try_element_at("vector", F.lit(1)), "vec_id"]
    laid = rows.repartitionByRange(trees, *place).checkpoint()
    trees, groups = laid.rdd.getNumPartitions(), 1 + asking.count() // ANCHORS
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    packed = laid.withColumn("tree", F.spark_partition_id())
    labelled = packed.select("label", F.col("tree").alias("in_tree")).distinct()
    sides = packed.select("*", every(groups, "part")).groupBy("tree", "part")
    asking = asking.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))

    near = sides.cogroup(asking.join(labelled, "label").withColumnRenamed("in_tree", "tree").groupBy("tree", "part")).applyInArrow(
        _search(scale, positives, None), "anchor_id long, vec_id long, score long")
    matches = _best(near, ["anchor_id"], positives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("positives"))
    matched = asking.join(matches.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    far = sides.cogroup(matched.select("*", every(trees, "tree")).groupBy("tree", "part")).applyInArrow(
        _search(scale, negatives, between), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _best(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
