"""Nearest neighbours against all distances."""

import numpy as np
import pytest

from streamfit.operators import neighbours
from streamfit.operators.neighbours import nearest_neighbours
from streamfit.operators.records import fuel_type_of_flags
from streamfit.operators.requests import fill_defaults
from streamfit.plans.history import history_training_rows
from streamfit.plans.requests import compare_predictions_with_similar_vehicles, predict_requests_latest_model
from streamfit.spec import VEHICLE


def brute_force(point, known, k=5):
    distance = np.sqrt(((known[:, :-1] - point) ** 2).sum(axis=1))
    near = distance < (np.sort(distance)[k - 1] if len(known) >= k else np.inf) + 1e-9
    return distance[near], np.sort(known[near, -1])


def test_equals_all_distances_with_ties_and_rare_kinds(spark):
    random = np.random.default_rng(3)
    points = [("a" if i % 9 else "b", *map(float, random.integers(0, 12, 3)), float(i)) for i in range(3000)] + [("c", 1.0, 1.0, 1.0, 1.0), ("c", 2.0, 1.0, 1.0, 2.0)]
    queries = [(k, *map(float, random.integers(-2, 14, 3))) for k in "abcd" for _ in range(40)] + [("a", 0.0, 0.0, 0.0)] * 3 + [(None, 1.0, 1.0, 1.0), ("a", None, 1.0, 1.0)]
    q = spark.createDataFrame(queries, "kind string, x double, y double, z double")
    p = spark.createDataFrame([*points, ("a", 1.0, 1.0, None, 1.0)], "kind string, x double, y double, z double, v double").repartition(5)
    got = nearest_neighbours(q, p, kind="kind", coordinates=("x", "y", "z"), value="v", k=5).collect()
    assert {tuple(r)[:4] for r in got} == {r for r in queries if None not in r} and len(got) == len({r for r in queries if None not in r})
    for r in got:
        known = np.array([x[1:] for x in points if x[0] == r["kind"]]).reshape(-1, 4)
        distance, values = brute_force([r["x"], r["y"], r["z"]], known)
        assert sorted(n["value"] for n in r["neighbours"]) == values.tolist()
        assert [n["distance"] for n in r["neighbours"]] == pytest.approx(np.sort(distance).tolist())
    assert nearest_neighbours(q.limit(0), p, kind="kind", coordinates=("x",), value="v", k=5).count() == 0
    assert {len(r["neighbours"]) for r in nearest_neighbours(q, p.limit(0), kind="kind", coordinates=("x",), value="v", k=5).collect()} == {0}


def test_similar_vehicles_of_every_valid_request(spark, sf0001):
    vehicles = {}
    for r in history_training_rows(spark, sf0001).withColumn("fuel", fuel_type_of_flags()).collect():
        vehicles.setdefault(r["fuel"], set()).add((*[r[n] for n in VEHICLE.numeric], r["CO2_Emissions"]))
    vehicles = {fuel: np.array(sorted(own)) for fuel, own in vehicles.items()}
    valid = {r["request_id"]: r["prediction"] for r in predict_requests_latest_model(spark, sf0001).collect() if not r["violations"]}
    asked = {r["request_id"]: r for r in fill_defaults(spark.read.parquet(f"{sf0001}/score_requests.parquet")).collect()}
    got = compare_predictions_with_similar_vehicles(spark, sf0001).collect()
    assert sorted(r["request_id"] for r in got) == sorted(valid)
    for r in got:
        q = asked[r["request_id"]]
        distance, co2 = brute_force([q[n] for n in VEHICLE.numeric], vehicles.get(q["fuel_type"], np.zeros((0, 6))))
        assert r["prediction"] == pytest.approx(valid[r["request_id"]])
        assert r["n_neighbours"] == len(co2)
        facts = (max(distance), co2[0], np.median(co2), co2[-1]) if len(co2) else (None,) * 4
        assert tuple(r)[3:] == (pytest.approx(facts) if len(co2) else facts)


def test_points_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 50)
    monkeypatch.setattr(neighbours, "BUNDLE", 30)
    random = np.random.default_rng(5)
    known = np.column_stack([random.integers(0, 25, (4000, 3)), np.arange(4000)]).astype(float)
    known[:900, :3] = 7.0
    places = np.unique(random.integers(-3, 30, (500, 3)), axis=0).astype(float)
    p = spark.createDataFrame([("a", *map(float, r)) for r in known], "kind string, x double, y double, z double, v double")
    q = spark.createDataFrame([("a", *map(float, r)) for r in places], "kind string, x double, y double, z double")
    got = nearest_neighbours(q, p, kind="kind", coordinates=("x", "y", "z"), value="v", k=5).collect()
    assert len(got) == len(places)
    for r in got:
        assert sorted(n["value"] for n in r["neighbours"]) == brute_force([r["x"], r["y"], r["z"]], known)[1].tolist()


def test_a_query_meets_few_cells():
    points = np.random.default_rng(7).normal(size=(40_000, 5))
    cell = neighbours.cell_of(neighbours.cuts_of_space(points, 400), points)
    numbers, n = np.unique(cell, return_counts=True)
    assert len(numbers) >= 100 and n.max() <= 400
    boxes = numbers, n, np.array([points[cell == c].min(axis=0) for c in numbers]), np.array([points[cell == c].max(axis=0) for c in numbers])
    q = points[:200]
    bound = np.array([np.sort(np.sqrt(((points[cell == c] - x) ** 2).sum(axis=1)))[4] for c, x in zip(cell, q)])
    query, _ = neighbours.other_cells(q, cell[:200], bound, boxes, 5)
    assert len(query) / len(q) < len(numbers) / 4
