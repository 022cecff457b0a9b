"""The model store: numbered atomic commits, latest by listing, no silent replacement."""

import pytest

from streamfit.operators.store import ModelStore, write_atomically


def test_commits_are_numbered_and_latest_comes_from_the_listing(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    assert store.latest() is None and store.read().count() == 0
    for b in (0, 1, 3):
        store.commit(query_id="q", batch=b, n_rows=5, rmse=1.0 + b, weights=[float(b)] * 10, intercept=0.5,
                     rows_seen=5 * (b + 1), eta0=0.01, power_t=0.25, alpha=1e-4)
    assert store.version_numbers() == [1, 2, 3]
    latest = store.latest()
    assert latest.version == 3 and latest.batch == 3 and latest.weights == (3.0,) * 10
    assert [r["version"] for r in store.read().orderBy("version").collect()] == [1, 2, 3]


def test_numbering_can_continue_another_store(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    store.base_version = 589
    v = store.commit(query_id="q", batch=0, n_rows=1, rmse=1.0, weights=[0.0] * 10, intercept=0.0,
                     rows_seen=1, eta0=0.01, power_t=0.25, alpha=1e-4, center=[1.0] * 5, scale=[2.0] * 5)
    assert v == 590 and store.latest().center == (1.0,) * 5


def test_a_published_path_is_never_replaced(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    path = str(tmp_path / "doc")
    write_atomically(df, path)
    with pytest.raises(Exception):
        write_atomically(df, path)
    assert spark.read.parquet(path).count() == 1


def commit(store, batch):
    return store.commit(query_id="q", batch=batch, n_rows=5, rmse=1.0 / (batch + 3), weights=[batch / 7] * 10, intercept=0.5,
                        rows_seen=5, eta0=0.01, power_t=0.25, alpha=1e-4)


def test_compaction_changes_nothing_for_readers_and_writers(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    assert store.compact() == 0
    for b in range(5):
        commit(store, b)
    before = store.read().orderBy("version").collect()
    assert store.compact() == 5 and store.compact() == 0
    assert store.read().orderBy("version").collect() == before
    assert len(store.read().inputFiles()) == 1
    assert store.latest_number() == 5 and store.latest().batch == 4
    for b in range(5, 9):
        assert commit(store, b) == b + 1
    assert store.latest_number() == 9
    everything = store.read().orderBy("version").collect()
    assert everything[:5] == before and [r["version"] for r in everything] == list(range(1, 10))
    assert store.compact() == 4
    assert store.read().orderBy("version").collect() == everything and len(store.read().inputFiles()) == 2


def test_a_version_committed_during_compaction_is_neither_lost_nor_doubled(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path / "store"))
    commit(store, 0)
    single = store._single_versions

    def slow(numbers):
        rows = single(numbers)
        commit(ModelStore(spark, store.path), 1)
        return rows

    monkeypatch.setattr(store, "_single_versions", slow)
    assert store.compact() == 1
    monkeypatch.undo()
    assert [r["version"] for r in store.read().orderBy("version").collect()] == [1, 2]


def test_a_writer_with_an_old_listing_cannot_reuse_a_number(spark, tmp_path, monkeypatch):
    store, late = ModelStore(spark, str(tmp_path / "store")), ModelStore(spark, str(tmp_path / "store"))
    commit(store, 0)
    monkeypatch.setattr(late, "next_version", lambda: 2)
    commit(store, 1)
    store.compact()
    with pytest.raises(FileExistsError):
        commit(late, 7)
    assert store.latest().batch == 1
