"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from streamfit.session import checkpoint_root


#: Graphs of at most so many links are looked up in a broadcast table (16 bytes a node); larger ones are shuffled.
BROADCAST_LINKS = 1_000_000
#: Links for one task; small graphs thus take few tasks and leave few shuffle files.
TASK_LINKS = 50_000


def _toward_smallest(links: DataFrame, all_neighbours: bool, small: bool) -> DataFrame:
    """Link the neighbours of each node, or only the smaller ones and the node itself, to the smallest of them."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if all_neighbours else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(F.broadcast(least) if small else least, "a")
    if all_neighbours:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return out.where("a > b")


def components(links: DataFrame) -> DataFrame:
    """For each node `a` or `b` of `links` but the smallest of its component: `id` and `component`, the smallest.

    Alternates two steps that move links towards smaller nodes until every component is a star; the
    number of rounds grows with the logarithm of the longest chain. Each round is checkpointed. The
    result may be passed in again together with new links, which takes fewer rounds than all links.
    Links with a null end and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    stars = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return stars.coalesce(1 + new[0] // TASK_LINKS).select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, small = new, new[0] <= BROADCAST_LINKS
        stars = stars.coalesce(1 + new[0] // TASK_LINKS)
        stars = _toward_smallest(_toward_smallest(stars, True, small), False, small).distinct().checkpoint()
