"""Fingerprints of documents from which the differing paragraphs of two versions can be recovered.

A fingerprint is an invertible Bloom lookup table. Every paragraph's digest is added to three cells,
each holding a count, the exclusive or of its digests and that of their checks. A cell with a single
digest gives it away; taking that digest out of its other cells bares the next one, until all are known.
Subtracting two tables of one size cancels what both texts have and leaves the differing paragraphs.

Digests are dealt to small tables, one for every few paragraphs, so a fingerprint grows with its text. To compare
two texts, small table is subtracted from small table and the difference is peeled; one that doesn't give away
all its digests is built again for both texts with more cells. Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamfit.llm.documents import identified
from streamfit.sources.tables import read_table

#: Cells for each of the three hashes of a small table, tried one after the other.
WIDTHS = (4, 8, 32, 512, 4096)
#: Digests of one text that a small table gets on average, at most.
PER_TABLE = 3
#: The columns with the digests of differing paragraphs.
DIFFERING = ("edited_removed", "edited_added", "next_removed", "next_added")
_CELL = "array<struct<n:int,d:bigint,c:int>>"
_FOUND = "array<struct<n:int,d:bigint>>"


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's paragraphs: lines, and in them sentences."""
    parts = F.filter(F.split(text, r"\n+|(?<=[.!?])[ \t]+"), lambda p: F.length(p) > 0)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _slot(digest: Column, i: int, width: int) -> Column:
    """The digest's cell among the `width` cells of hash `i`."""
    return F.shiftrightunsigned(digest, 20 + 12 * i).bitwiseAND(F.lit(width - 1).cast("long"))


def _check(digest: Column) -> Column:
    return F.hash(digest, F.lit(7))


def _struct(n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digests.cast("long").alias("d"), checks.cast("int").alias("c"))


def table(digests: Column, width: int) -> Column:
    """The cells of the digests' lookup table."""
    zero = _struct(F.lit(0), F.lit(0), F.lit(0))
    slots = F.sequence(F.lit(0).cast("long"), F.lit(width - 1).cast("long"))

    def third(h: int) -> Column:
        add = lambda i: lambda a, d: F.when(_slot(d, h, width) == i, _struct(a["n"] + 1, a["d"].bitwiseXOR(d), a["c"].bitwiseXOR(_check(d)))).otherwise(a)
        return F.transform(slots, lambda i: F.aggregate(digests, zero, add(i)))

    return F.concat(*map(third, range(3)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def subtracted(a: Column, b: Column) -> Column:
    """The cells of one table minus those of another of the same size; what both hold cancels out."""
    return F.zip_with(a, b, lambda x, y: _struct(x["n"] - y["n"], x["d"].bitwiseXOR(y["d"]), x["c"].bitwiseXOR(y["c"])))


def peeled(cells: Column, rounds: Column, width: int) -> Column:
    """The digests in a difference of tables, with `n` 1 for the first table's and -1 for the second's; null if some can't be recovered."""
    def take(state: Column, bare: Column) -> Column:
        own = F.array(*[(_slot(bare["d"], i, width) + i * width).cast("int") for i in range(3)])
        left = lambda own: F.transform(state["cells"], lambda c, i: F.when(
            F.array_contains(own, i), _struct(c["n"] - bare["n"], c["d"].bitwiseXOR(bare["d"]), c["c"].bitwiseXOR(bare["c"]))).otherwise(c))
        return F.struct(_bound(own, left).alias("cells"), F.concat(state["found"], F.array(F.struct(bare["n"].alias("n"), bare["d"].alias("d")))).alias("found"))

    def step(state: Column, _: Column) -> Column:
        bare = F.get(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["c"] == _check(c["d"]))), F.lit(0))
        return _bound(bare, lambda bare: F.when(bare.isNull(), state).otherwise(take(state, bare)))

    start = F.struct(cells.alias("cells"), F.array().cast(_FOUND).alias("found"))
    done = lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["d"] != 0)), s["found"])
    return F.aggregate(F.when(rounds > 0, F.sequence(F.lit(1), rounds)).otherwise(F.array().cast("array<int>")), start, step, done)


def _dealt(digests: Column, tables: Column) -> Column:
    """The digests in `tables` squared groups; dealing twice costs each digest few comparisons."""
    numbers = F.sequence(F.lit(0).cast("long"), tables - 1)
    low = lambda d: F.pmod(d, tables)
    high = lambda d: F.pmod(F.shiftrightunsigned(d, 53), tables)
    once = F.transform(numbers, lambda i: F.filter(digests, lambda d: low(d) == i))
    return F.flatten(F.transform(once, lambda own: F.transform(numbers, lambda i: F.filter(own, lambda d: high(d) == i))))


def _tables(size: Column) -> Column:
    """The root of the number of small tables for so many digests, a power of two."""
    doublings = F.ceil(F.log2(F.greatest(size, F.lit(1)) / F.lit(float(PER_TABLE))) / 2)
    return F.pow(F.lit(2.0), F.greatest(doublings, F.lit(0))).cast("long")


def written(digests: Column) -> Column:
    """The fingerprint as a string: small tables separated by `;`, cells by `,`, and count, digests and checks by `:`. Empty cells are empty."""
    cell = lambda c: F.when((c["n"] == 0) & (c["d"] == 0), "").otherwise(F.concat_ws(":", c["n"], c["d"], c["c"]))
    small = lambda own: F.array_join(F.transform(table(own, WIDTHS[0]), cell), ",")
    return _bound(_tables(F.size(digests)), lambda n: F.array_join(F.transform(_dealt(digests, n), small), ";"))


def read(fingerprint: Column) -> Column:
    """The small tables of a written fingerprint, each an array of cells."""
    part = lambda cell, i: F.coalesce(F.get(F.split(cell, ":"), F.lit(i)).try_cast("long"), F.lit(0))
    cells = lambda small: F.transform(F.split(small, ","), lambda c: _struct(part(c, 0), part(c, 1), part(c, 2)))
    return F.transform(F.split(fingerprint, ";"), cells).cast(f"array<{_CELL}>")


def stored_difference(a: Column, b: Column) -> Column:
    """The digests in which two written fingerprints of as many small tables differ, for each small table; null where it holds too many."""
    return F.zip_with(read(a), read(b), lambda x, y: peeled(subtracted(x, y), F.lit(6 * WIDTHS[0]), WIDTHS[0]))


def difference(a: Column, b: Column) -> Column:
    """The digests that only one of two texts has, with `n` 1 for the first's and -1 for the second's."""
    def small(x: Column, y: Column) -> Column:
        tries = [peeled(subtracted(table(x, w), table(y, w)), F.size(x) + F.size(y), w) for w in WIDTHS]
        return F.when(x == y, F.array().cast(_FOUND)).otherwise(F.coalesce(*tries))

    return _bound(_tables(F.greatest(F.size(a), F.size(b))), lambda n: F.flatten(F.zip_with(_dealt(a, n), _dealt(b, n), small)))


def _likeness(a: str, b: str, differing: str) -> Column:
    """The share of paragraphs that two texts have in common, from how many they have and how many differ."""
    different, all_ = F.size(differing), F.size(a) + F.size(b)
    return F.when(all_ == 0, 1.0).otherwise((all_ - different) / (all_ + different))


def with_next(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` with `next_text`, the text of the next larger id; the largest is followed by the smallest.

    Ids are dealt to ranges of about equal size, so no task sorts more than one range. The first row of
    each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    # Several ranges for each task even out what the tasks get; the number is fixed, as the work is in the texts, not in their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * tasks
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or [0]))
    wide = math.isqrt(len(cuts)) + 1
    groups = [cuts[i:i + wide] for i in range(0, len(cuts), wide)]
    # The group of cuts that holds the range, then the place in it.
    passed = lambda values: F.size(F.filter(values, lambda c: c <= F.col("doc_id")))
    group = F.greatest(passed(F.array(*[F.lit(g[0]).cast("long") for g in groups])) - 1, F.lit(0))
    inner = F.array(*[F.array(*[F.lit(c).cast("long") for c in g]) for g in groups])
    ranged = docs.withColumn("group", group).withColumn("range", F.col("group") * wide + passed(inner[F.col("group")])).drop("group")
    first = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    ahead = [(r["doc_id"], first[i - 1]["range"]) for i, r in enumerate(first)]
    # One row for each range, of which there are as many as shuffle partitions.
    sent = F.broadcast(spark.createDataFrame(ahead, "doc_id long, range int"))
    heads = docs.where(F.col("doc_id").isin([i for i, _ in ahead])).join(sent, "doc_id").select("doc_id", "text", "range", F.lit(True).alias("sent"))
    rows = ranged.select("doc_id", "text", "range", F.lit(False).alias("sent")).unionAll(heads)
    return rows.repartition(tasks, "range").withColumn("next_text", F.lead("text").over(Window.partitionBy("range").orderBy("sent", "doc_id"))).where("NOT sent").select("doc_id", "text", "next_text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike the versions and neighbours are.

    The edited version has the last half of the characters replaced by as many, or all, from the start
    of the next document in order of `doc_id`. Returns `doc_id`, `n_chars`, `edited_text`, `fingerprint`,
    `edited_fingerprint`, and `near_edited` and `near_next`, the shares of common paragraphs. The digests
    of the paragraphs that differ are in `edited_removed` and `edited_added`, those that only the text or
    only its edited version has, and likewise in `next_removed` and `next_added` for the next document.

    Null and empty texts have no paragraphs, and two such texts are fully alike. Rows without an id are
    left out, other columns are ignored, and rows that repeat an id follow each other.
    """
    docs = identified(docs).withColumn("text", F.coalesce("text", F.lit("")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    texts = with_next(docs).withColumn("edited_text", edited)
    versions = {"own": "text", "edited": "edited_text", "next": "next_text"}
    digests = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited_text", *[paragraphs(F.col(text)).alias(v) for v, text in versions.items()])
    apart = digests.select("*", written(F.col("own")).alias("fingerprint"), written(F.col("edited")).alias("edited_fingerprint"),
                           *[difference(F.col("own"), F.col(v)).alias(f"apart_{v}") for v in ("edited", "next")])
    near = [_likeness("own", v, f"apart_{v}").alias(f"near_{v}") for v in ("edited", "next")]
    side = lambda v, n: F.transform(F.filter(f"apart_{v}", lambda x: x["n"] == n), lambda x: x["d"])
    sides = [side(v, n).alias(f"{v}_{how}") for v in ("edited", "next") for how, n in (("removed", 1), ("added", -1))]
    return apart.select("doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", *near, *sides)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document beside those of an edited version and of the next document."""
    found = fingerprints(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next", *DIFFERING)
