import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfit.llm.mixing import mix, mix_documents
from tests.llm.rows import table

# Made-up words of two domains.
TEXTS = [" ".join(f"{'ax' if i % 4 else 'by'}{(i * 7 + j * 3) % 11}" for j in range(20 + i % 5)) for i in range(80)]


def totals(spark, weights):
    labels = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(0, 80, 3)], "doc_id long, domain string")
    rows = mix(table(spark, TEXTS), labels, weights).collect()
    sums = {d: sum(r.n_tokens * r.memberships[d] * r.rate for r in rows) for d in "ab"}
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    assert all(r.copies > 0 for r in rows if weights["b"] or r.memberships["a"] > 0.5)
    assert all((r.memberships["a"] > 0.5) == (r.doc_id % 4 > 0) for r in rows)
    return sums["a"] / (sums["a"] + sums["b"])


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_expected_tokens_match_the_weights(spark, share):
    assert totals(spark, {"a": share, "b": 1 - share}) == pytest.approx(share, abs=0.01)


def test_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert mix(table(spark, []), none).count() == 0
    assert [r.rate for r in mix(table(spark, [None, "", "a b"]), none).collect()] == [1, 1, 1]
    some = spark.createDataFrame([(2, "x"), (2, "x"), (None, "y"), (1, None)], "doc_id long, domain string")
    assert {r.doc_id: r.n_tokens for r in mix(table(spark, [(0, None), (1, ""), (2, "a b"), (None, "c")]), some).collect()} == {0: 0, 1: 0, 2: 2}


def test_a_domain_with_a_single_label_is_known(spark):
    docs = spark.range(4500).selectExpr("id AS doc_id", "concat('w', id % 7) AS text")
    rare = docs.orderBy(F.xxhash64("doc_id").desc()).first()["doc_id"]
    labels = docs.select("doc_id", F.when(F.col("doc_id") == rare, "rare").otherwise("common").alias("domain"))
    rows = mix(docs, labels, {"rare": 0.25, "common": 0.75}).collect()
    assert sum(r.rate * r.memberships["rare"] for r in rows) / sum(r.rate for r in rows) == pytest.approx(0.25, abs=0.01)


def test_a_weight_without_labels_is_an_error(spark):
    labels = spark.createDataFrame([(0, "a"), (99, "c")], "doc_id long, domain string")
    with pytest.raises(ValueError, match="b, c"):
        mix(table(spark, ["x", "y"]), labels, {"a": 0.5, "b": 0.3, "c": 0.2})


def test_sources_reach_tempered_weights(spark, tmp_path):
    # Two thirds of the documents come from one source; the texts don't tell the sources apart.
    rows = [(i, f"some words w{i % 5}", "en", "big" if i % 3 else f"small{i % 2}") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rates = {r.doc_id: r.rate for r in mix_documents(spark, str(tmp_path)).collect()}
    share = sum(rates[i] for i, _, _, source in rows if source == "big") / sum(rates.values())
    assert share == pytest.approx((2 / 3) ** 0.7 / ((2 / 3) ** 0.7 + 2 * (1 / 6) ** 0.7), abs=0.02)


def test_rates_are_the_least_squares_fit_and_every_document_stays(spark):
    labels = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(0, 80, 5)], "doc_id long, domain string")
    rows = mix(table(spark, TEXTS + [None, "unknown words"]), labels, {"a": 1.0, "b": 1.1, "c": 1.2}).collect()
    n, p = np.array([r.n_tokens for r in rows]), np.array([[r.memberships[d] for d in "abc"] for r in rows])
    have, weights = n @ p, np.array([1.0, 1.1, 1.2])
    targets = weights * max(have / weights)
    pull = np.linalg.solve(p.T @ (n[:, None] * p), targets - have)
    assert [r.rate for r in rows] == pytest.approx(list(1 + p @ pull), abs=0.02)
    assert min(r.copies for r in rows) > 0
