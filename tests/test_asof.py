"""As-of lookup on rows the test builds: ties, exact instants, nothing before, many ranges."""

import datetime

import pytest

import streamfit.operators.asof as asof
from streamfit.operators.asof import asof_key

T0 = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)


def _t(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


@pytest.mark.parametrize("range_rows", [3, 1_000])
def test_asof_key_edge_cases(spark, monkeypatch, range_rows):
    monkeypatch.setattr(asof, "DEFAULT_RANGE_ROWS", range_rows)
    # Commits and requests made up for the test.
    versions = spark.createDataFrame(
        [(1, _t(10)), (2, _t(20)), (3, _t(20)), (4, _t(50)), (5, _t(45))], "version long, committed_at timestamp")
    requests = spark.createDataFrame(
        [(100, _t(5)), (101, _t(10)), (102, _t(19)), (103, _t(20)), (104, _t(47)), (105, _t(60)),
         (106, _t(30))], "request_id long, submitted_at timestamp")
    got = {r["request_id"]: r["v"] for r in asof_key(requests, "submitted_at", versions, "committed_at",
                                                       "version", out_col="v", range_rows=range_rows).collect()}
    assert got == {100: None, 101: 1, 102: 1, 103: 3, 104: 5, 105: 4, 106: 3}


def test_asof_key_matches_brute_force_on_many_rows(spark):
    import random
    rng = random.Random(7)
    versions = [(v, _t(rng.randint(0, 5000))) for v in range(1, 80)]
    reqs = [(i, _t(rng.randint(-100, 5100))) for i in range(600)]
    got = {r["request_id"]: r["v"] for r in asof_key(
        spark.createDataFrame(reqs, "request_id long, submitted_at timestamp"), "submitted_at",
        spark.createDataFrame(versions, "version long, committed_at timestamp"), "committed_at", "version",
        out_col="v", range_rows=37).collect()}
    for i, ts in reqs:
        cands = [(c, v) for v, c in versions if c <= ts]
        assert got[i] == (max(cands)[1] if cands else None)
