from collections import Counter

import numpy as np
import pytest

from wayfare.operators import segments as ops
from wayfare.plans import passengers as pplans
from wayfare.plans import segments as plans

# Passenger rows below are made up for the tests.
FEATURE_SCHEMA = "id bigint, age int, sex string, freq double, maxd int, mind int, wpercent double, mnum bigint"


def _features(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_zscores_use_sample_deviation_and_constant_columns_give_zero(spark):
    rows = [(i + 1, a, "F", 5.0, 10, 1, 0.5, 3) for i, a in enumerate([1, 2, 3])]
    z, _ = ops.standardized_features(_features(spark, rows))
    got = {r["id"]: (r["z_age"], r["z_freq"]) for r in z.collect()}
    assert got == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0)}


def test_rows_with_null_feature_are_left_out(spark):
    rows = [(1, None, "F", 1.0, 1, 1, 0.0, 1), (2, 30, None, 2.0, 2, 1, 0.5, 2), (3, 40, "M", 3.0, 5, 0, 1.0, 1)]
    feats = _features(spark, rows)
    assert ops.null_feature_rows(feats) == 1
    z, _ = ops.standardized_features(feats)
    assert sorted(r["id"] for r in z.collect()) == [2, 3]


def test_far_apart_groups_are_recovered(spark):
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    pid = 0
    for g, centre in enumerate([0.0, 100.0, 200.0]):
        for _ in range(20):
            pid += 1
            v = centre + rng.normal(0, 1, 6)
            rows.append((pid, int(v[0]), "M", float(v[1]), int(v[2]), int(v[3]), float(v[4]), int(v[5])))
            truth[pid] = g
    model = ops.fit_segments(_features(spark, rows), k=3)
    pred = {r["id"]: r["prediction"] for r in ops.assign_segments(model, _features(spark, rows)).collect()}
    mapping = {}
    for pid, g in truth.items():
        mapping.setdefault(g, set()).add(pred[pid])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 3


@pytest.fixture(scope="module")
def fitted(spark, sf001, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("segments"))
    assigned, model, path = plans.fitted_segments(spark, sf001, model_dir)
    rows = assigned.select("id", "prediction", "z").collect()
    return assigned, model, path, rows


def test_segments_cover_every_complete_passenger(spark, sf001, fitted):
    assigned, model, _, rows = fitted
    feats = pplans.passenger_features(spark, sf001)
    assert len(rows) == feats.count() - ops.null_feature_rows(feats)
    sizes = {r["prediction"]: r["passengers"] for r in ops.cluster_sizes(assigned).collect()}
    assert sum(sizes.values()) == len(rows)
    assert set(sizes) <= {0, 1, 2}


def test_each_passenger_is_assigned_its_nearest_centre(spark, fitted):
    _, model, _, rows = fitted
    centres = np.array([list(r)[1:] for r in ops.cluster_centers(spark, model).orderBy("prediction").collect()])
    z = np.array([r["z"].toArray() for r in rows])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.array([r["prediction"] for r in rows])).all()


def test_cost_matches_recomputation(spark, fitted):
    assigned, model, _, rows = fitted
    cost = ops.cluster_cost(assigned, ops.cluster_centers(spark, model)).first()["cost"]
    # The fit reports the cost against the centres of its last round, before
    # their final move (at most the convergence tolerance), so allow for that.
    assert cost == pytest.approx(ops.kmeans_model(model).summary.trainingCost, rel=1e-3)
    z = np.array([r["z"].toArray() for r in rows])
    centres = np.array([list(r)[1:] for r in ops.cluster_centers(spark, model).orderBy("prediction").collect()])
    pred = np.array([r["prediction"] for r in rows])
    assert cost == pytest.approx(float(((z - centres[pred]) ** 2).sum()), rel=1e-9)


def test_reloaded_model_predicts_the_same(spark, sf001, fitted):
    _, _, path, rows = fitted
    scored = plans.score_passengers_with_saved_model(spark, sf001, path)
    again = {r["id"]: r["prediction"] for r in scored.collect()}
    assert again == {r["id"]: r["prediction"] for r in rows}


def test_elbow_costs_are_bounded(spark, sf0001):
    feats = pplans.passenger_features(spark, sf0001)
    z, _ = ops.standardized_features(feats)
    total = sum(sum(v * v for v in r[1:]) for r in z.collect())
    costs = ops.kmeans_elbow(feats, ks=(2, 3, 4)).collect()
    assert [r["k"] for r in costs] == [2, 3, 4]
    assert all(0 <= r["cost"] <= total + 1e-6 for r in costs)


def test_separately_called_jobs_describe_the_same_segments(spark, sf001):
    segments = plans.passenger_segments(spark, sf001).collect()
    sizes = Counter(r["prediction"] for r in segments)
    assert {r["prediction"]: r["passengers"] for r in plans.cluster_sizes(spark, sf001).collect()} == sizes
    profiles = plans.segment_profiles(spark, sf001).collect()
    assert {r["prediction"]: r["passengers"] for r in profiles} == sizes
    scored = {r["id"]: r["prediction"] for r in plans.score_passengers_with_saved_model(spark, sf001).collect()}
    assert scored == {r["id"]: r["prediction"] for r in segments}


def test_jobs_use_a_given_model(spark, sf001, fitted):
    assigned, model, path, _ = fitted
    assert plans.cluster_centers(spark, sf001, path).collect() == ops.cluster_centers(spark, model).collect()
    cost = plans.cluster_cost(spark, sf001, path).first()["cost"]
    assert cost == pytest.approx(ops.cluster_cost(assigned, ops.cluster_centers(spark, model)).first()["cost"])
