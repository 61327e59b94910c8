"""Evaluation jobs against DuckDB statements, plus closed-form Beta checks."""

import os

import pytest
from pyspark.sql import functions as F

from orrery.functions.stats import beta_cdf, beta_hdi, beta_ppf
from orrery.operators import evaluation as E
from orrery.plans import evaluation as J
from orrery.plans import evaluation_sql as Q
from tests.support import assert_same_rows, data_root, duck, duck_rows, spark_rows

CASES = [
    (J.run_accuracy_job, Q.RUN_ACCURACY_SQL),
    (J.accuracy_posterior_job, Q.ACCURACY_POSTERIOR_SQL),
    (J.summarize_trials_job, Q.SUMMARIZE_TRIALS_SQL),
    (J.summarize_draws_job, Q.SUMMARIZE_DRAWS_SQL),
    (J.draw_histogram_job, Q.DRAW_HISTOGRAM_SQL),
    (J.draw_density_job, Q.DRAW_DENSITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_beta_known_values():
    # 86 of 100 correct: Beta(87, 15).
    assert beta_ppf(0.5, 87, 15) == pytest.approx(0.8553, abs=1e-4)
    assert beta_ppf(0.025, 87, 15) == pytest.approx(0.7784, abs=1e-4)
    assert beta_ppf(0.975, 87, 15) == pytest.approx(0.9144, abs=1e-4)
    lo, hi = beta_hdi(0.95, 87, 15)
    assert lo == pytest.approx(0.7836, abs=1e-4)
    assert hi == pytest.approx(0.9184, abs=1e-4)
    assert beta_cdf(hi, 87, 15) - beta_cdf(lo, 87, 15) == pytest.approx(0.95, abs=1e-9)
    lo, hi = beta_hdi(0.95, 12189, 1813)
    assert (lo, hi) == (pytest.approx(0.8649, abs=1e-4), pytest.approx(0.8761, abs=1e-4))


def test_credible_interval_edges(spark):
    # All right, all wrong and a mixed run, with a copied row and a null label.
    rows = [(i, "all_right", "m", "small", i, 1, 1) for i in range(10)]
    rows += [(100 + i, "all_wrong", "m", "small", i, 1, 0) for i in range(10)]
    rows += [(200 + i, "mixed", "m", "small", i, 1, int(i < 86)) for i in range(100)]
    rows += [(0, "all_right", "m", "small", 0, 1, 1), (999, "mixed", "m", "small", 5, None, 1)]
    df = spark.createDataFrame(rows, "outcome_id long, run_id string, model string, test_set string,"
                                     " item_id long, label int, prediction int")
    out = {r.run_id: r for r in E.credible_interval(df).collect()}
    assert out["all_right"].hd_high == 1.0 and out["all_wrong"].hd_low == 0.0
    m = out["mixed"]
    assert m.median == pytest.approx(0.8553, abs=1e-4)
    assert (m.hd_high - m.hd_low) <= (m.eq_high - m.eq_low)


def test_posterior_density_integrates_to_one(spark):
    dens = J.posterior_density_job(spark, os.path.join(data_root(), "sf0.01")).toPandas()
    for _, g in dens.groupby("run_id"):
        g = g.sort_values("point_no")
        xs, ys = g["x"].to_numpy(), g["density"].to_numpy()
        area = float(((ys[1:] + ys[:-1]) / 2 * (xs[1:] - xs[:-1])).sum())
        assert area == pytest.approx(1.0, abs=1e-3)


def test_subsample_sizes_and_repeatability(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    a = J.subsample_job(spark, data_dir)
    b = J.subsample_job(spark.newSession(), data_dir)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = dict(a.groupBy("run_id").count().collect())
    runs = (J.read_table(spark, data_dir, "model_outcomes").groupBy("run_id")
            .agg(F.countDistinct("outcome_id").alias("d")).collect())
    for r in runs:
        assert sizes.get(r.run_id, 0) == min(100, r.d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subsample_and_density_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    assert_same_rows(spark_rows(J.subsample_job(spark, d)), duck_rows(con, Q.SUBSAMPLE_SQL))
    assert_same_rows(spark_rows(J.posterior_density_job(spark, d), digits=7), duck_rows(con, Q.POSTERIOR_DENSITY_SQL, digits=7))
