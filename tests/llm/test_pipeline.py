import pytest

from corpus_pipeline import STAGES, drop_near_duplicates, drop_toxic, mix_sources, run

SCHEMA = "doc_id long, text string, source string, times int, rated_id string, copy_of_row long, doc string"


def say(i, n=60):
    return " ".join(f"word{(i * 31 + j * (i + 3)) % 997}" for j in range(n))


def folder(spark, path, texts):
    """Tables made up for the test; `texts` are (doc_id, text, source)."""
    spark.createDataFrame([(i, t, s, 1, "x", 2, "y") for i, t, s in texts], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i, t, _ in texts if i is not None and i >= 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", say(5, 30)), (None, "x"), ("b2", None)], "item_id string, text string").selectExpr("xxhash64(item_id) item_id", "text").write.parquet(f"{path}/benchmark.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


def ids(rows):
    return sorted((r["doc_id"] for r in rows.collect()), key=str)


def test_each_stage_keeps_clean_rows_and_all_columns(spark, tmp_path):
    texts = [(i, say(i), "abc"[i % 3]) for i in range(20)]
    texts += [(30, say(2), "a"), (40, None, "a"), (41, "", None), (None, say(77), "b"), (50, say(50), "b"), (50, say(50), "b"), (60, "before " + say(5, 40), "c")]
    docs = folder(spark, tmp_path, texts)
    assert ids(drop_toxic(spark, docs, str(tmp_path))) == ids(docs)
    once = drop_near_duplicates(spark, docs, str(tmp_path))
    assert 30 not in ids(once) and {2, 40, 41, None} <= set(ids(once))
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    assert set(ids(docs)) == {None, *range(20), 40, 41, 50} - {5}


def test_all_stages_give_tokens_of_every_kept_document(spark, tmp_path):
    folder(spark, tmp_path, [(i, say(i), "ab"[i % 2]) for i in range(6)])
    tokens = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == {0, 1, 2, 3, 4}


def test_empty_table(spark, tmp_path):
    folder(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("share", [0.02, 0.5])
def test_mixing_repeats_small_sources_and_drops_nothing(spark, tmp_path, share):
    texts = [(i, say(i), "small" if i < 100 * share else "large") for i in range(100)]
    docs = folder(spark, tmp_path, texts)
    assert set(ids(mix_sources(spark, docs, str(tmp_path)))) == set(range(100))
