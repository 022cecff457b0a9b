"""Topic and history jobs without SQL, checked against Python and NumPy over the decoded rows."""

import datetime
import math
import os

import numpy as np
import pytest

from streamfit.operators.sgd import SGDSettings, sequential_fit
from streamfit.plans import history, topic, training
from tests.python_decoder import FIELDS, decode_bytes, is_training
from tests.history_parser import history_rows

MEASURES = FIELDS[:6]
FLAGS = FIELDS[6:]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def training_rows(spark, root):
    out = []
    for r in spark.read.parquet(f"{root}/feed_messages.parquet").collect():
        rec = decode_bytes(r["value"])
        if is_training(rec):
            out.append((r["partition"], r["offset"], r["timestamp"], rec))
    return out


def _day(ts):
    return ts.replace(tzinfo=datetime.timezone.utc).date() if ts.tzinfo is None else ts.astimezone(
        datetime.timezone.utc).date()


def _x(rec, center=None, scale=None):
    nums = [rec[f] for f in FIELDS[:5]]
    if center is not None:
        nums = [(v - c) / s for v, c, s in zip(nums, center, scale)]
    return nums + [1.0 if rec[f] else 0.0 for f in FLAGS]


def test_daily_profile_and_first_day_stats(spark, root, training_rows):
    by_day = {}
    for _, _, ts, rec in training_rows:
        by_day.setdefault(_day(ts), []).append(rec)
    got = {(r["day"], r["field"]): r for r in topic.daily_feature_profile(spark, root).collect()}
    assert len(got) == 6 * len(by_day)
    for d, recs in by_day.items():
        for f in MEASURES:
            v = np.array([rec[f] for rec in recs])
            g = got[(d, f)]
            assert g["n_rows"] == len(v)
            assert g["mean"] == pytest.approx(v.mean(), rel=1e-9)
            assert g["stddev"] == pytest.approx(v.std(), rel=1e-9, abs=1e-9)
            assert (g["min_value"], g["max_value"]) == (v.min(), v.max())
    first = by_day[min(by_day)]
    stats = {r["position"]: r for r in topic.feature_standardization_stats(spark, root).collect()}
    for i, f in enumerate(FIELDS[:5], start=1):
        v = np.array([rec[f] for rec in first])
        assert stats[i]["feature"] == f and stats[i]["n_rows"] == len(v)
        assert stats[i]["center"] == pytest.approx(v.mean(), rel=1e-9)
        assert stats[i]["scale"] == pytest.approx(v.std() if v.std() != 0 else 1.0, rel=1e-9)


def _fuel(rec):
    on = [c for c, f in zip("DENXZ", FLAGS) if rec[f]]
    return on[0] if len(on) == 1 else "invalid"


def test_label_quantiles_within_rank_tolerance(spark, root, training_rows):
    groups = {}
    for _, _, _, rec in training_rows:
        groups.setdefault(_fuel(rec), []).append(rec["CO2_Emissions"])
    got = {r["fuel_type"]: r for r in topic.label_quantiles_by_fuel_type(spark, root).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        v = sorted(vals)
        n = len(v)
        assert got[k]["n_rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_records_and_replay_counts(spark, root, training_rows):
    counts = {}
    for p, _, ts, rec in training_rows:
        key = tuple(rec[f] + 0.0 if f in MEASURES else rec[f] for f in FIELDS)
        c = counts.setdefault(key, [0, set(), ts, ts])
        c[0] += 1
        c[1].add(p)
        c[2] = min(c[2], ts)
        c[3] = max(c[3], ts)
    est = topic.distinct_payload_estimate(spark, root).first()
    assert est["n_rows"] == len(training_rows)
    assert abs(est["distinct_records"] - len(counts)) <= 0.05 * len(counts)
    got = {tuple(r[f] for f in FIELDS): r for r in topic.record_replay_counts(spark, root).collect()}
    assert len(got) == len(counts)
    for k, (n, parts, lo, hi) in counts.items():
        g = got[k]
        assert (g["n_messages"], g["n_partitions"], g["first_timestamp"], g["last_timestamp"]) == (n, len(parts), lo, hi)


def test_reconcile_lists_topic_records_missing_from_history(spark, root, training_rows):
    hist = {tuple(r[f] for f in FIELDS) for r in history_rows(spark, root)}
    missing = {}
    for _, _, ts, rec in training_rows:
        key = tuple(rec[f] for f in FIELDS)
        if key not in hist:
            m = missing.setdefault(key, [0, ts])
            m[0] += 1
            m[1] = min(m[1], ts)
    got = {tuple(r[f] for f in FIELDS): (r["n_messages"], r["first_timestamp"])
           for r in history.reconcile_topic_with_history(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in missing.items()}


def _by_day_loop(training_rows, center=None, scale=None):
    rows = sorted(training_rows, key=lambda r: (_day(r[2]), r[2], r[0], r[1]))
    x = np.array([_x(r[3], center, scale) for r in rows])
    y = np.array([r[3]["CO2_Emissions"] for r in rows])
    days = [_day(r[2]) for r in rows]
    out = {}
    theta = np.zeros(11)
    start = 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or days[i] != days[start]:
            theta = sequential_fit(x[start:i], y[start:i], theta, start, SGDSettings())
            pred = x[start:i] @ theta[:-1] + theta[-1]
            out[days[start]] = (theta.copy(), i, i - start, math.sqrt(np.mean((pred - y[start:i]) ** 2)))
            start = i
    return out


def test_train_topic_by_day_matches_the_loop(spark, root, training_rows):
    want = _by_day_loop(training_rows)
    got = {r["day"]: r for r in training.train_topic_by_day(spark, root).collect()}
    assert set(got) == set(want)
    for d, (theta, seen, n, rmse) in want.items():
        g = got[d]
        assert (g["rows_seen"], g["n_rows"]) == (seen, n)
        assert np.allclose(g["weights"] + [g["intercept"]], theta, rtol=1e-8, atol=1e-8)
        assert g["rmse"] == pytest.approx(rmse, rel=1e-8)


def test_standardized_training_by_day_matches_the_loop(spark, root, training_rows):
    first_day = min(_day(r[2]) for r in training_rows)
    first = np.array([_x(r[3])[:5] for r in training_rows if _day(r[2]) == first_day])
    center = first.mean(axis=0)
    scale = np.where(first.std(axis=0) == 0, 1.0, first.std(axis=0))
    want = _by_day_loop(training_rows, center, scale)
    got = {r["day"]: r for r in training.standardized_training_by_day(spark, root).collect()}
    for d, (theta, seen, n, rmse) in want.items():
        g = got[d]
        assert np.allclose(g["center"], center) and np.allclose(g["scale"], scale)
        assert np.allclose(g["weights"] + [g["intercept"]], theta, rtol=1e-8, atol=1e-8)
        assert g["rmse"] == pytest.approx(rmse, rel=1e-8)


def test_history_fit_and_least_squares_floor(spark, root):
    rows = history_rows(spark, root)
    x = np.array([_x(r) for r in rows])
    y = np.array([r["CO2_Emissions"] for r in rows])
    theta = sequential_fit(x, y, np.zeros(11), 0, SGDSettings())
    got = training.incremental_fit_history(spark, root).first()
    assert got["rows_seen"] == len(rows)
    assert np.allclose(got["weights"] + [got["intercept"]], theta, rtol=1e-8, atol=1e-8)
    pred = x @ theta[:-1] + theta[-1]
    assert got["rmse"] == pytest.approx(math.sqrt(np.mean((pred - y) ** 2)), rel=1e-8)
    a = np.hstack([x, np.ones((len(y), 1))])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    floor = math.sqrt(np.mean((a @ w - y) ** 2))
    assert training.least_squares_baseline(spark, root).first()["rmse"] == pytest.approx(floor, rel=1e-6)
