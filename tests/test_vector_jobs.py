"""Digit-vector jobs: DuckDB brute force for neighbours, laws for samples and
splits, brute-force repeated hold-outs, and optimality of the lasso fit."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from orrery.plans import vectors as J
from orrery.plans import vectors_sql as Q
from orrery.sources.tables import read_table
from tests.support import assert_same_rows, data_root, duck, duck_rows, spark_rows

CASES = [
    (J.nearest_vectors_job, Q.NEAREST_VECTORS_SQL),
    (J.knn_regressor_job, Q.KNN_REGRESSOR_SQL),
    (J.distance_r2_job, Q.DISTANCE_R2_SQL),
    (J.label_digits_job, Q.LABEL_DIGITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


def _clustered(spark, rows=1200, clusters=12):
    """Made-up vectors around far-apart centres; a third of them are copies of one vector."""
    rng = np.random.default_rng(1)
    x = rng.normal(scale=50, size=(clusters, 6))[rng.integers(0, clusters, rows)] + rng.normal(size=(rows, 6))
    x[: rows // 3] = x[0]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, features array<double>"), x


def test_repeated_holdout_brute_force(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {r.trial: (r.n_test, r.r2) for r in J.repeated_holdout_job(spark, d, trials=4).collect()}
    v = read_table(spark, d, "digit_vectors").select("vec_id", "features").collect()
    feats = {r.vec_id: np.array(r.features) for r in v}
    ys = {i: np.array([f[0::2].mean(), f[1::2].mean()]) for i, f in feats.items()}
    for t in range(4):
        parts = {r.vec_id: r.part for r in J.train_test_split_job(spark, d, seed=t).collect()}
        train = [i for i, p in parts.items() if p == "train"]
        test = [i for i, p in parts.items() if p == "test"]
        preds = []
        for q in test:
            ds = sorted((float(np.sqrt(((feats[q] - feats[c]) ** 2).sum())), c) for c in train)[:5]
            zero = [c for dd, c in ds if dd == 0]
            if zero:
                preds.append(np.mean([ys[c] for c in zero], axis=0))
            else:
                w = np.array([1 / dd for dd, _ in ds])
                preds.append((w[:, None] * np.array([ys[c] for _, c in ds])).sum(0) / w.sum())
        truth = np.array([ys[q] for q in test])
        u = np.linalg.norm(truth - np.array(preds), axis=1).mean()
        vv = np.linalg.norm(truth - truth.mean(0), axis=1).mean()
        assert got[t][0] == len(test)
        assert got[t][1] == pytest.approx(1 - u / vv, rel=1e-9)


def test_lasso_is_optimal(spark):
    d = os.path.join(data_root(), "sf0.01")
    coef = J.lasso_regressor_job(spark, d).collect()
    rows = read_table(spark, d, "digit_vectors").where("label is not null").collect()
    x = np.array([r.features for r in rows])
    for dim in (0, 1):
        y = x[:, dim::2].mean(axis=1)
        c = {r.term: r.coef for r in coef if r.dim == dim}
        w = np.array([c[i] for i in range(64)])
        b = c[-1]

        def objective(w, b):
            return ((y - x @ w - b) ** 2).sum() / (2 * len(y)) + np.abs(w).sum()

        base = objective(w, b)
        rng = np.random.default_rng(0)
        for _ in range(200):
            step = rng.normal(scale=1e-3, size=64) * (rng.random(64) < 0.2)
            assert objective(w + step, b + rng.normal(scale=1e-3)) >= base * (1 - 1e-4)


def test_trees(spark):
    d = os.path.join(data_root(), "sf0.01")
    out = J.digit_tree_classifier_job(spark, d).collect()
    n = read_table(spark, d, "digit_vectors").where("label is not null").count()
    assert len(out) == math.ceil(0.2 * n)
    assert sum(r.correct for r in out) / len(out) > 0.3
    preds = J.tree_regressor_job(spark, d).collect()
    assert all(len(r.pred) == 2 for r in preds)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    for job, sql in ((J.train_test_split_job, Q.TRAIN_TEST_SPLIT_SQL), (J.bootstrap_sample_job, Q.BOOTSTRAP_SAMPLE_SQL),
                     (J.nested_size_samples_job, Q.NESTED_SIZE_SAMPLES_SQL)):
        assert_same_rows(spark_rows(job(spark, d)), duck_rows(con, sql))
