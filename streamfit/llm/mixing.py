"""Document rates that bring a corpus to target weights of its domains.

A classifier learnt from labelled documents gives each document a soft membership in every domain; a
document's own label, where it has one, weighs in as strong evidence.
Projected gradient steps then fit a rate of zero or more for each document, the number of times it is
expected in the mix, so that the domains' expected token totals match the targets. Of all such rates the fit
finds those that differ least from 1, token by token: they follow from one number a domain, so a step reads the totals from all
documents and changes only these numbers.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamfit.llm.documents import identified
from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

#: The classifier is fitted on at most so many labelled documents of each domain, taken in the order of a hash of their ids,
TRAINING_DOCUMENTS = 1_000
#: and counts all their words, in so many hashed buckets.
BUCKETS = 1 << 16
#: How far a label is trusted when the text says nothing.
TRUST = 0.99
#: Without targets, a domain's weight is its share of the tokens to this power, which lifts small domains.
TEMPERING = 0.7
STEPS, TOLERANCE = 200, 0.002
_CHANCES = 1 << 20


def _words(text: str) -> Column:
    return F.explode_outer(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[ \\n\\t\\r]"))


def _bucket(word: str) -> Column:
    return F.when(F.col(word) != "", F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")).alias("bucket")


def _chance(*what) -> Column:
    """A number from 0 to 1 that depends only on the document's id."""
    return F.pmod(F.xxhash64("doc_id", *what), F.lit(_CHANCES)) / _CHANCES


def _training_documents(known: DataFrame) -> DataFrame:
    """Up to `TRAINING_DOCUMENTS` labelled documents of each domain."""
    sizes = known.groupBy("domain").agg(F.count(F.lit(1)).alias("size"))
    # Most documents of a large domain are passed over first, so that no task ranks them all.
    few = known.join(sizes, "domain").where(_chance() * F.col("size") <= 2 * TRAINING_DOCUMENTS + 100)
    place = F.row_number().over(Window.partitionBy("domain").orderBy(_chance(), "doc_id"))
    return few.withColumn("place", place).where(F.col("place") <= TRAINING_DOCUMENTS).select("doc_id", "domain")


def _word_scores(docs: DataFrame, known: DataFrame, domains: list[str]) -> DataFrame:
    """For each bucket of words, how much more likely each domain makes it than their mean."""
    words = docs.join(F.broadcast(_training_documents(known)), "doc_id").select("domain", _words("text").alias("word")).select("domain", _bucket("word")).where("bucket IS NOT NULL")
    counts = words.groupBy("bucket", "domain").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = dict.fromkeys(domains, 0) | {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    logs = [F.log((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)) + 0.1) / (n + 0.1 * BUCKETS)) for d, n in totals.items()]
    by_bucket = counts.groupBy("bucket").agg(F.array(*logs).alias("logs"))
    mean = F.aggregate("logs", F.lit(0.0), lambda a, x: a + x) / max(len(totals), 1)
    return by_bucket.select("bucket", *[(F.col("logs")[i] - mean).alias(f"s{i}") for i in range(len(totals))])


def memberships(docs: DataFrame, labels: DataFrame) -> tuple[list[str], DataFrame]:
    """The domains in `labels` (`doc_id`, `domain`), and `doc_id`, `n_tokens` and `p0`, `p1`, ... for each document.

    Tokens are what stands between white space. The evidence of a text's words is divided by the root
    of their number, so that long texts keep a soft membership. Labels of documents that aren't in
    `docs` are ignored.
    """
    docs = identified(docs)
    known = labels.where("doc_id IS NOT NULL AND domain IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").checkpoint()
    domains = [r["domain"] for r in known.select("domain").distinct().orderBy("domain").collect()]
    scores = _word_scores(docs, known, domains)
    sums = [F.coalesce(F.sum(f"s{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))]
    tokens = F.count("bucket")
    words = docs.select("doc_id", _words("text").alias("word")).select("doc_id", _bucket("word"))
    scored = words.join(F.broadcast(scores), "bucket", "left").groupBy("doc_id").agg(tokens.alias("n_tokens"), *sums).join(known, "doc_id", "left")
    told = math.log(TRUST / (1 - TRUST) * max(len(domains) - 1, 1))
    logits = [F.col(f"s{i}") / F.sqrt(F.greatest("n_tokens", F.lit(1))) + F.when(F.col("domain") == d, told).otherwise(0.0) for i, d in enumerate(domains)]
    top = F.greatest(*logits, F.lit(-1e9)) if logits else F.lit(0.0)
    shifted = scored.select("doc_id", "n_tokens", *[F.exp(x - top).alias(f"e{i}") for i, x in enumerate(logits)])
    total = sum((F.col(f"e{i}") for i in range(len(domains))), F.lit(0.0))
    return domains, shifted.select("doc_id", "n_tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in range(len(domains))])


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """For each document: `doc_id`, `n_tokens`, `memberships` (domain to probability), `rate` and `copies`.

    `labels` gives the domain of some documents; `weights` the wanted share of each domain's tokens, by
    default a tempered form of their shares now. The mix is as large as it must be for no domain to
    lose tokens, so small domains are repeated. `copies` is `rate` rounded up or down by a hash of the id, but at least 1
    for every document that doesn't mostly belong to domains of weight 0; only those can drop out.

    A weight for a domain that no document is labelled with is an error. Where no rates reach the weights, as may
    happen if texts of different domains look alike, the closest ones are returned and a warning is logged. Texts
    without tokens or a label belong to all domains alike and keep a rate of 1 or so. Without labels every
    rate is 1. Rows without an id are left out, other columns are ignored, and rows that repeat an id
    count as one document with all their tokens.
    """
    checkpoint_root(docs.sparkSession)
    domains, members = memberships(docs, labels)
    if unknown := sorted(set(weights or {}) - set(domains)):
        raise ValueError(f"no document is labelled with these domains that have a weight: {', '.join(unknown)}")
    members = members.checkpoint()
    parts = [F.col(f"p{i}") for i in range(len(domains))]
    pull, wanted = [0.0] * len(domains), [1.0] * len(domains)

    def rate() -> Column:
        # A constant array is handed to compiled code as data, so all steps run the same code.
        moved = F.zip_with(F.array(*parts).cast("array<double>"), F.array(*map(F.lit, pull)).cast("array<double>"), lambda p, x: p * x)
        return F.greatest(F.lit(0.0), F.aggregate(moved, F.lit(1.0), lambda a, x: a + x))

    def totals() -> list[float]:
        return list(members.withColumn("rate", rate()).agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col("n_tokens") * p * F.col("rate")), F.lit(0.0)) for p in parts]).first())[1:]

    have = totals()
    if sum(have) > 0:
        wanted = [(weights or {}).get(d, 0.0) if weights else (n / sum(have)) ** TEMPERING for d, n in zip(domains, have)]
        if min(wanted) < 0 or not sum(wanted):
            raise ValueError("weights must be zero or more, and one of the labelled domains must have one")
        size = max(n / w for n, w in zip(have, wanted) if w)
        targets, now = [w * size for w in wanted], have
        off = lambda: max(abs(t - n) for t, n in zip(targets, now)) / (sum(targets) / len(targets))
        for _ in range(STEPS):
            if off() <= TOLERANCE:
                break
            pull = [x + (t - n) / max(a, 1e-9) for x, t, n, a in zip(pull, targets, now, have)]
            now = totals()
        if off() > TOLERANCE:
            logging.getLogger(__name__).warning("after %d steps a domain's tokens are still %.1f %% of the mean target off", STEPS, 100 * off())
    rated = members.select("doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), F.array(*parts).cast("array<double>")).alias("memberships"), rate().alias("rate"), *parts)
    rounded = F.floor("rate") + (_chance(F.lit("copies")) < F.col("rate") - F.floor("rate")).cast("int")
    unwanted = sum((p for p, w in zip(parts, wanted) if not w), F.lit(0.0))
    return rated.withColumn("copies", F.when(unwanted > 0.5, rounded).otherwise(F.greatest(rounded, F.lit(1))).cast("long")).drop(*[f"p{i}" for i in range(len(domains))])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should appear for the sources to reach tempered weights."""
    docs = read_table(spark, root, "documents")
    return mix(docs, docs.select("doc_id", F.col("source").alias("domain")))
