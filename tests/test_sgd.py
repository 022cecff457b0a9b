"""Ordered SGD on executors equals the sequential per-row loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import streamfit.operators.sgd as sgd
from streamfit.operators.sgd import (LinearState, SGDSettings, batch_rmse, chunk_map, compose,
                                     fit_ordered, prequential_errors, sequential_fit)


def _rows(n, d=3, seed=0, batches=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = x @ rng.normal(size=d) + 0.5 + rng.normal(scale=0.1, size=n)
    order = rng.permutation(n)
    batch = np.sort(rng.integers(0, batches, size=n))
    return x, y, order, batch


def _df(spark, x, y, order, batch):
    data = [(int(batch[i]), int(order[i]), [float(v) for v in x[i]], float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(data, "batch long, k long, features array<double>, label double")


def _sequential_by_batch(x, y, order, batch, settings, theta0=None, t0=0):
    idx = sorted(range(len(y)), key=lambda i: (batch[i], order[i]))
    theta = np.zeros(x.shape[1] + 1) if theta0 is None else theta0
    out = {}
    t = t0
    for b in sorted(set(batch)):
        sel = [i for i in idx if batch[i] == b]
        theta = sequential_fit(x[sel], y[sel], theta, t, settings)
        t += len(sel)
        out[int(b)] = (theta.copy(), t)
    return out


def test_chunk_maps_compose_to_the_sequential_loop():
    x, y, _, _ = _rows(60)
    s = SGDSettings()
    direct = sequential_fit(x, y, np.zeros(4), 0, s)
    m = compose(chunk_map(x[:25], y[:25], 0, s), chunk_map(x[25:], y[25:], 25, s))
    composed = m[:, :4] @ np.zeros(4) + m[:, 4]
    assert np.allclose(direct, composed, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("chunk_rows", [5, 17, 1000])
def test_fit_ordered_matches_sequential_whatever_the_chunking(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(sgd, "MIN_CHUNK_ROWS", 3)
    x, y, order, batch = _rows(150, seed=chunk_rows)
    s = SGDSettings(eta0=0.05)
    fit = fit_ordered(_df(spark, x, y, order, batch).repartition(5), batch_col="batch", order_cols=["k"],
                      n_features=3, settings=s, chunk_rows=chunk_rows)
    want = _sequential_by_batch(x, y, order, batch, s)
    got = {r["batch"]: r for r in fit.batches.collect()}
    assert set(got) == set(want)
    for b, (theta, t) in want.items():
        assert got[b]["rows_seen"] == t
        assert np.allclose(got[b]["weights"] + [got[b]["intercept"]], theta, rtol=1e-10, atol=1e-10)


def test_tree_scan_path_matches_sequential(spark, monkeypatch):
    monkeypatch.setattr(sgd, "LOCAL_FOLD_LIMIT", 4)
    monkeypatch.setattr(sgd, "TREE_FAN", 3)
    monkeypatch.setattr(sgd, "MIN_CHUNK_ROWS", 2)
    x, y, order, batch = _rows(120, seed=3, batches=5)
    s = SGDSettings(eta0=0.05)
    fit = fit_ordered(_df(spark, x, y, order, batch), batch_col="batch", order_cols=["k"], n_features=3,
                      settings=s, chunk_rows=6)
    want = _sequential_by_batch(x, y, order, batch, s)
    for r in fit.batches.collect():
        assert np.allclose(r["weights"] + [r["intercept"]], want[r["batch"]][0], rtol=1e-10, atol=1e-10)


def test_warm_start_equals_one_uninterrupted_fit(spark):
    x, y, order, batch = _rows(100, seed=5, batches=1)
    s = SGDSettings(eta0=0.05, power_t=0.3, alpha=1e-3)
    df = _df(spark, x, y, order, batch)
    first = df.filter(F.col("k") < 40)
    rest = df.filter(F.col("k") >= 40)
    a = fit_ordered(first, batch_col="batch", order_cols=["k"], n_features=3, settings=s).final
    b = fit_ordered(rest, batch_col="batch", order_cols=["k"], n_features=3, settings=s, start=a).final
    whole = fit_ordered(df, batch_col="batch", order_cols=["k"], n_features=3, settings=s).final
    assert b.rows_seen == whole.rows_seen == 100
    assert np.allclose(b.theta, whole.theta, rtol=1e-10, atol=1e-10)


def test_one_step_by_hand(spark):
    # One message trained on a zero model (t = 1, eta = 0.01).
    x = [1.5, 4.0, 8.0, 6.0, 7.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    df = spark.createDataFrame([(0, 0, x, 150.0)], "batch long, k long, features array<double>, label double")
    r = batch_rmse(fit_ordered(df, batch_col="batch", order_cols=["k"], n_features=10)).first()
    assert np.allclose(r["weights"], [2.25, 6, 12, 9, 10.5, 1.5, 0, 0, 0, 0])
    assert r["intercept"] == pytest.approx(1.5)
    assert r["rmse"] == pytest.approx(103.875)
    assert float(np.dot(r["weights"], x) + r["intercept"]) == pytest.approx(253.875)


def test_prequential_errors_match_the_loop(spark):
    x, y, order, batch = _rows(90, seed=9, batches=3)
    s = SGDSettings(eta0=0.05)
    fit = fit_ordered(_df(spark, x, y, order, batch), batch_col="batch", order_cols=["k"], n_features=3,
                      settings=s, chunk_rows=13)
    got = {r["batch"]: r for r in prequential_errors(fit).collect()}
    idx = sorted(range(len(y)), key=lambda i: (batch[i], order[i]))
    theta = np.zeros(4)
    sse = {}
    cnt = {}
    for t, i in enumerate(idx, start=1):
        xt = np.append(x[i], 1.0)
        g = theta @ xt - y[i]
        sse[batch[i]] = sse.get(batch[i], 0.0) + g * g
        cnt[batch[i]] = cnt.get(batch[i], 0) + 1
        eta = s.eta0 / t ** s.power_t
        shrink = np.ones(4)
        shrink[:3] = 1 - s.alpha * eta
        theta = shrink * theta - eta * g * xt
    for b in sse:
        assert got[int(b)]["n_rows"] == cnt[b]
        assert got[int(b)]["prequential_rmse"] == pytest.approx(np.sqrt(sse[b] / cnt[b]), rel=1e-10)


def test_non_finite_model_is_refused(spark):
    df = spark.createDataFrame([(0, i, [1e200, 1e200], 1e300) for i in range(5)],
                               "batch long, k long, features array<double>, label double")
    with pytest.raises(ValueError):
        fit_ordered(df, batch_col="batch", order_cols=["k"], n_features=2, settings=SGDSettings(eta0=1.0))


def test_empty_input_returns_the_start_model(spark):
    df = spark.createDataFrame([], "batch long, k long, features array<double>, label double")
    start = LinearState(np.array([1.0, 2.0]), 3.0, 7)
    fit = fit_ordered(df, batch_col="batch", order_cols=["k"], n_features=2, start=start)
    assert fit.rows is None and fit.final.rows_seen == 7 and fit.batches.count() == 0


def test_chunked_lookbacks_equal_plain_windows(spark):
    from pyspark.sql import Window

    from streamfit.operators.ordered import previous_row, running_max_before
    rng = np.random.default_rng(11)
    # Rows made up for the test: one key holds most rows, orders have gaps.
    keys = rng.choice(["hot", "a", "b"], p=[0.8, 0.1, 0.1], size=400)
    orders = rng.permutation(2000)[:400]
    data = [(str(k), int(o), float(rng.normal())) for k, o in zip(keys, orders)]
    df = spark.createDataFrame(data, "k string, o long, v double")
    w = Window.partitionBy("k").orderBy("o")
    want_max = {(r["k"], r["o"]): r["m"] for r in df.select(
        "k", "o", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    got_max = {(r["k"], r["o"]): r["prior_max"] for r in running_max_before(df, "k", "o", "v", chunk=7).collect()}
    assert got_max == want_max
    want_prev = {(r["k"], r["o"]): (r["po"], r["pv"]) for r in df.select(
        "k", "o", F.lag("o").over(w).alias("po"), F.lag("v").over(w).alias("pv")).collect()}
    got_prev = {(r["k"], r["o"]): (r["prev_o"], r["prev_v"]) for r in previous_row(df, "k", "o", ["v"], chunk=7).collect()}
    assert got_prev == want_prev


def test_partial_fit_predict_and_rmse_helpers(spark):
    from pyspark.ml.linalg import Vectors

    from streamfit.functions.linalg import to_dense
    from streamfit.operators.metrics import rmse
    from streamfit.operators.models import StoredModel, predict
    from streamfit.operators.sgd import partial_fit
    x, y, order, batch = _rows(50, seed=21, batches=1)
    df = _df(spark, x, y, order, batch)
    state = partial_fit(df, LinearState.zero(3), ["k"], settings=SGDSettings(eta0=0.05))
    want = _sequential_by_batch(x, y, order, batch, SGDSettings(eta0=0.05))[0][0]
    assert np.allclose(state.theta, want, rtol=1e-10, atol=1e-10)
    from streamfit.spec import FeatureSpec
    spec3 = FeatureSpec(numeric=("a", "b", "c"), flags=(), label="y", categories=(), category_input="t",
                        numeric_defaults=(0.0, 0.0, 0.0), numeric_bounds=((0, 1),) * 3)
    model = StoredModel(version=1, weights=tuple(state.weights), intercept=state.intercept)
    scored = predict(df, model, spec3, features_col="features")
    got = rmse(scored).first()
    pred = x @ state.weights + state.intercept
    assert got["n_rows"] == 50 and got["rmse"] == pytest.approx(np.sqrt(np.mean((pred - y) ** 2)), rel=1e-10)
    vec = spark.createDataFrame([(Vectors.sparse(3, [1], [2.0]),)], ["v"]).select(to_dense(F.col("v"))).first()[0]
    assert vec == [0.0, 2.0, 0.0]


def test_scaled_fold_equals_fitting_scaled_rows(spark):
    from streamfit.operators.sgd import fold_ordered, prepare_ordered
    x, y, order, batch = _rows(80, seed=31, batches=3)
    s = SGDSettings(eta0=0.05)
    center, scale = [0.3, -0.2], [2.0, 0.5]
    xs = x.copy()
    xs[:, :2] = (xs[:, :2] - center) / scale
    prepared = prepare_ordered(_df(spark, x, y, order, batch), batch_col="batch", order_cols=["k"], chunk_rows=11)
    fit = fold_ordered(prepared, spark, n_features=3, settings=s, scaling=(center, scale), order_cols=("k",))
    want = _sequential_by_batch(xs, y, order, batch, s)
    got = {r["batch"]: r for r in batch_rmse(fit).collect()}
    for b, (theta, _) in want.items():
        assert np.allclose(got[b]["weights"] + [got[b]["intercept"]], theta, rtol=1e-10, atol=1e-10)
        sel = batch == b
        pred = xs[sel] @ theta[:-1] + theta[-1]
        assert got[b]["rmse"] == pytest.approx(np.sqrt(np.mean((pred - y[sel]) ** 2)), rel=1e-10)
    pre = {r["batch"]: r for r in prequential_errors(fit).collect()}
    assert set(pre) == set(want)
