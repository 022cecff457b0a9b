"""Exact nearest neighbours of many queries, with ties, by cells of space.

Space is cut into cells that hold about equally many points. A query is compared with its own cell first. The
k-th nearest point found there bounds how far its neighbours can be, so it meets only the few other cells that reach into
that distance. Within a cell, small blocks of queries are compared with small blocks of points in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit.session import checkpoint_root

#: A cell holds about so many points, or more where there would be too many cells for every task to know.
CELL_POINTS, MOST_CELLS = 20_000, 2_000
#: The cuts between cells come from about so many sampled points. They only lay out the work: every point is in a cell.
SAMPLED = 100_000
#: About so many queries meet a cell in one task.
BUNDLE = 20_000
#: Points of a block, and queries that are compared with the same blocks.
BLOCK, TOGETHER = 64, 8
#: Distances that differ by less are equal.
TIE = 1e-9
#: Box distances computed at once.
_CELLS = 200_000


def _cut(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Places of the points of each block: halves along the widest coordinate until they are small enough."""
    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= size:
            yield own
            continue
        widest = np.ptp(points[own], axis=0).argmax()
        order = np.argpartition(points[own, widest], len(own) // 2)
        todo += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]


def cuts_of_space(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of cuts that leaves at most `size` of `points` in a cell, unless they are all in one place.

    Each node has its axis (-1 for a cell), where it is cut, and the two nodes below.
    """
    axes, cuts, below = [], [], []
    todo = [(np.arange(len(points)), None)]
    while todo:
        own, parent = todo.pop()
        node, spread = len(axes), np.ptp(points[own], axis=0)
        if parent is not None:
            below[parent[0]][parent[1]] = node
        axes.append(-1 if len(own) <= size or not spread.any() else int(spread.argmax()))
        cuts.append(0.0)
        below.append([node, node])
        if axes[node] >= 0:
            x = points[own, axes[node]]
            middle = np.median(x)
            cuts[node] = float(middle if middle < x.max() else x[x < middle].max())
            todo += [(own[x <= cuts[node]], (node, 0)), (own[x > cuts[node]], (node, 1))]
    return np.array(axes), np.array(cuts), np.array(below)


def cell_of(tree: tuple[np.ndarray, np.ndarray, np.ndarray], points: np.ndarray) -> np.ndarray:
    """The number of the cell that each point lies in."""
    axes, cuts, below = tree
    node = np.zeros(len(points), np.int64)
    while (inner := np.flatnonzero(axes[node] >= 0)).size:
        at = node[inner]
        node[inner] = below[at, (points[inner, axes[at]] > cuts[at]).astype(int)]
    return node


def _matrix(column) -> np.ndarray:
    """A column of arrays of the same length as a matrix."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _placed(trees):
    """The rows with the `cell` that each lies in; a kind without cuts has a single one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kinds, at, cell = batch["kind"].to_numpy(zero_copy_only=False), _matrix(batch["at"]), np.zeros(len(batch), np.int64)
                for kind, tree in trees.value.items():
                    rows = np.flatnonzero(kinds == kind)
                    cell[rows] = cell_of(tree, at[rows])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])
    return run


def other_cells(q: np.ndarray, home: np.ndarray, bound: np.ndarray, boxes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a cell, other than its own, that can hold one of its `k` nearest points or a tie.

    `bound` is the distance that its k-th nearest point doesn't exceed. Where its own cell holds too few points to tell, the
    bound follows from the `boxes` around the cells' points: their numbers, sizes, lower and upper corners.
    """
    cell, n, low, high = boxes
    pairs = []
    for lo in range(0, len(q), max(1, _CELLS // len(cell))):
        part = slice(lo, lo + max(1, _CELLS // len(cell)))
        at, most = q[part, None], bound[part].copy()
        if (open_ := np.flatnonzero(np.isinf(most))).size:
            far = np.sqrt((np.maximum(np.abs(at[open_] - low), np.abs(at[open_] - high)) ** 2).sum(axis=2))
            order = far.argsort(axis=1)
            enough = n[order].cumsum(axis=1) >= k
            most[open_] = np.where(enough.any(axis=1), np.take_along_axis(far, order, 1)[np.arange(len(open_)), enough.argmax(axis=1)], np.inf)
        near = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=2))
        row, box = np.nonzero((near <= most[:, None] * (1 + TIE) + TIE) & (cell != home[part, None]))
        pairs.append((row + lo, cell[box]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _reached(boxes, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].to_numpy(zero_copy_only=False)
            for kind, own in boxes.value.items():
                if (rows := np.flatnonzero(kinds == kind)).size:
                    part = batch.take(pa.array(rows))
                    row, cell = other_cells(_matrix(part["at"]), part["cell"].to_numpy(), part["bound"].to_numpy(), own, k)
                    met = part.select(["query", "kind", "at", "bound"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*met.columns, pa.array(cell)], [*met.schema.names, "cell"])
    return run


def _distances(q: np.ndarray, points: np.ndarray) -> np.ndarray:
    total = np.zeros((len(q), len(points)))
    for a, b in zip(q.T, points.T):
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def _kth(distance: np.ndarray, k: int, bound: np.ndarray) -> np.ndarray:
    """The `k`-th smallest distance of each row, or its `bound` if that is less."""
    return np.minimum(bound, np.partition(distance, k - 1, axis=1)[:, k - 1]) if distance.shape[1] >= k else bound


def _nearest(k: int):
    """For every query its nearest points in this cell, with ties, none farther away than `bound`, and the new bound."""
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        bound, found = queries["bound"].to_numpy().copy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(points):
            q, p = _matrix(queries["at"]), _matrix(points["at"])
            blocks = list(_cut(p, BLOCK))
            low, high = np.array([p[b].min(axis=0) for b in blocks]), np.array([p[b].max(axis=0) for b in blocks])
            middle = (low + high) / 2
            for own in _cut(q, BLOCK):
                # The blocks around the same place give a bound for each query.
                around = ((middle - np.median(q[own], axis=0)) ** 2).sum(axis=1).argsort()[:3]
                bound[own] = _kth(_distances(q[own], p[np.concatenate([blocks[b] for b in around])]), k, bound[own])
                # Then all blocks within the bound are compared, apart for queries with a wide one.
                own = own[bound[own].argsort()]
                for some in np.split(own, range(TOGETHER, len(own), TOGETHER)):
                    gap = np.maximum(np.maximum(low - q[some].max(axis=0), q[some].min(axis=0) - high), 0)
                    reached = np.flatnonzero(np.sqrt((gap ** 2).sum(axis=1)) <= bound[some[-1]] * (1 + TIE) + TIE)
                    if len(reached):
                        at = np.concatenate([blocks[b] for b in reached])
                        distance = _distances(q[some], p[at])
                        bound[some] = _kth(distance, k, bound[some])
                        row, point = np.nonzero(distance < bound[some, None] + TIE)
                        found.append((some[row], at[point], distance[row, point]))
        row, point, distance = (np.concatenate(x) for x in zip(*found))
        order = row.argsort(kind="stable")
        ends = pa.array(np.searchsorted(row[order], np.arange(len(queries) + 1)), pa.int32())
        values = points["value"].to_numpy()[point[order]] if len(points) else np.zeros(0)
        near = pa.StructArray.from_arrays([pa.array(distance[order]), pa.array(values, pa.float64())], ["distance", "value"])
        return pa.table({"query": queries["query"], "kind": queries["kind"], "at": queries["at"], "cell": queries["cell"], "bound": bound, "near": pa.ListArray.from_arrays(ends, near)})
    return run


_QUERY = "query long, kind string, at array<double>"


def _compared(queries: DataFrame, points: DataFrame, k: int, tasks: int) -> DataFrame:
    """Every query compared with the points of its `cell`; where many meet a cell, they are dealt over several tasks."""
    bundles = F.broadcast(queries.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / BUNDLE).alias("bundles")))
    asked = queries.join(bundles, ["kind", "cell"]).select("query", "kind", "at", "cell", "bound", F.pmod(F.xxhash64("query"), "bundles").alias("bundle"))
    known = points.join(bundles, ["kind", "cell"]).select("kind", "at", "cell", "value", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bundles") - 1)).alias("bundle"))
    key = ["kind", "cell", "bundle"]
    # The rows are few for the work they make, so their size must not decide the number of tasks.
    return asked.repartition(tasks, *key).groupBy(*key).cogroup(known.repartition(tasks, *key).groupBy(*key)).applyInArrow(_nearest(k), f"{_QUERY}, cell long, bound double, near array<struct<distance: double, value: double>>")


def nearest_neighbours(queries: DataFrame, points: DataFrame, *, kind: str, coordinates: Sequence[str], value: str, k: int) -> DataFrame:
    """The distinct `kind` and `coordinates` of `queries`, each with `neighbours`: the nearest `points` of its kind.

    Distance is Euclidean. All points no farther away than the `k`-th nearest are neighbours, so ties are
    included; where there are fewer than `k` points, all are. `neighbours` holds a struct of `distance` and `value` for
    each, nearest first, and is empty for a kind without points. Rows with a null have no place and are left out.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    complete = lambda df, cols: df.select(*cols).dropna()
    at = F.array(*[F.col(c).cast("double") for c in coordinates])
    asked = complete(queries, [kind, *coordinates]).distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint()
    known = complete(points, [kind, *coordinates, value]).select(F.col(kind).cast("string").alias("kind"), at.alias("at"), F.col(value).cast("double").alias("value")).checkpoint()
    n = known.count()
    share = min(1.0, SAMPLED / max(n, 1))
    size = max(1, int(share * max(CELL_POINTS, n / MOST_CELLS)))
    sample = known.select("kind", "at").sample(share, seed=1).toPandas()
    trees = spark.sparkContext.broadcast({name: cuts_of_space(np.stack(own["at"].to_list()), size) for name, own in sample.groupby("kind")})
    laid = known.mapInArrow(_placed(trees), "kind string, at array<double>, value double, cell long").checkpoint()
    corner = lambda of: F.array(*[of(F.col("at")[i]) for i in range(len(coordinates))])
    around = laid.groupBy("kind", "cell").agg(F.count(F.lit(1)).alias("n"), corner(F.min).alias("low"), corner(F.max).alias("high")).toPandas()
    boxes = spark.sparkContext.broadcast({name: (own["cell"].to_numpy(), own["n"].to_numpy(), np.stack(own["low"].to_list()), np.stack(own["high"].to_list()))
                                          for name, own in around.groupby("kind")})

    tasks = max(1, 2 * len(around))
    places = asked.select("query", F.col(kind).cast("string").alias("kind"), at.alias("at")).mapInArrow(_placed(trees), f"{_QUERY}, cell long")
    home = _compared(places.withColumn("bound", F.lit(float("inf"))), laid, k, tasks).checkpoint()
    others = home.select("query", "kind", "at", "cell", "bound").mapInArrow(_reached(boxes, k), f"{_QUERY}, bound double, cell long").checkpoint()
    found = home.select("query", "near").unionByName(_compared(others, laid, k, tasks).select("query", "near")).where(F.size("near") > 0)
    sorted_ = found.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    last = F.coalesce(F.get("near", F.lit(k - 1))["distance"], F.lit(float("inf")))
    kept = sorted_.select("query", F.filter("near", lambda p: p["distance"] < last + TIE).alias("neighbours"))
    none = F.array().cast("array<struct<distance: double, value: double>>")
    return asked.join(kept, "query", "left").select(kind, *coordinates, F.coalesce("neighbours", none).alias("neighbours"))
