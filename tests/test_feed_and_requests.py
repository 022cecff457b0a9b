"""Lost feed records, request drift and streamed request scoring, against plain Python."""

from collections import Counter

import numpy as np
import pytest

from streamfit.operators.distributions import compare_distributions
from streamfit.plans import feed, requests, streams, topic
from streamfit.spec import VEHICLE


@pytest.mark.parametrize("tables", ["sf0001", "odd_root"])
def test_lost_records_equal_a_count_of_both_sides(spark, tables, request):
    root = request.getfixturevalue(tables)
    key = lambda r: tuple(r[f] for f in VEHICLE.fields)
    lines = [r for r in feed.decode_feed_lines(spark, root).collect() if r["training"]]
    sent, held, last = Counter(map(key, lines)), Counter(map(key, topic.topic_training_rows(spark, root).collect())), {}
    for r in lines:
        if r["received_at"] is not None:
            last[key(r)] = max(last.get(key(r), r["received_at"]), r["received_at"])
    got = feed.find_lost_feed_records(spark, root).collect()
    assert len(got) == len({key(r) for r in got})
    assert {key(r): (r["n_lines"], r["n_messages"], r["n_missing"], r["last_received_at"]) for r in got} == {
        k: (n, held[k], n - held[k], last.get(k)) for k, n in sent.items() if n > held[k]}


def test_distances_equal_those_of_sorted_values(spark):
    r = np.random.default_rng(3)
    a, b = r.normal(size=(400, 2)).round(1), np.c_[r.normal(0.5, 2, 700).round(1), np.full(700, 9.0)]
    table = lambda x: spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    got = compare_distributions(table(a), table(b), ["x", "y"]).orderBy("position").collect()
    for i, row in enumerate(got):
        values = np.unique(np.r_[a[:, i], b[:, i]])
        at_most = [np.searchsorted(np.sort(x[:, i]), values, side="right") / len(x) for x in (a, b)]
        assert (row["position"], row["feature"], row["n_left"], row["n_right"]) == (i + 1, "xy"[i], 400, 700)
        assert row["distance"] == pytest.approx(np.abs(at_most[0] - at_most[1]).max())
        assert (row["left_mean"], row["right_mean"]) == pytest.approx((a[:, i].mean(), b[:, i].mean()))
    assert got[1]["distance"] == 1
    for left, right in ((a, b[:0]), (a[:0], b[:0])):
        rows = compare_distributions(table(left), table(right), ["x", "y"]).collect()
        assert len(rows) == 2 and all(r["n_left"] == len(left) and r["n_right"] == 0 and r["distance"] is None for r in rows)


def test_request_drift_counts_all_rows(spark, sf0001):
    rows = requests.compare_requests_with_training_data(spark, sf0001).collect()
    valid = requests.validate_requests(spark, sf0001).filter("valid").count()
    assert len(rows) == 10 and {r["n_requests"] for r in rows} == {valid}
    assert {r["n_training_rows"] for r in rows} == {topic.topic_training_rows(spark, sf0001).count()}


def test_streamed_request_scores_equal_the_batch_scores(spark, sf0001):
    columns = ["request_id", "model_version", "violations", "prediction", "prediction_text"]
    bag = lambda df: sorted(map(repr, df.select(columns).collect()))
    assert bag(streams.score_requests_stream_refreshing(spark, sf0001)) == bag(requests.predict_requests_latest_model(spark, sf0001))
