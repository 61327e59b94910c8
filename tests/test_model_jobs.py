"""Laws of the jobs that fit a model, and of the small jobs that reshape its inputs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions import text as TX
from orrery.operators import bars
from orrery.plans import market, text, vectors
from orrery.sources.tables import read_table
from tests.support import data_root


def folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def least_svr_objective(x, y, c, epsilon):
    """A lower bound of the objective that nears its minimum: the dual problem, one multiplier at a time."""
    pull, weights, squares = np.zeros(len(y)), np.zeros(x.shape[1]), (x ** 2).sum(axis=1)
    for _ in range(2000):
        for i in range(len(y)):
            free = pull[i] - (x[i] @ weights - y[i]) / squares[i]
            new = np.clip(np.sign(free) * max(abs(free) - epsilon / squares[i], 0), -c, c)
            if new != pull[i]:
                weights += (new - pull[i]) * x[i]
                pull[i] = new
    return pull @ y - epsilon * abs(pull).sum() - weights @ weights / 2


def test_sweep_agrees_with_repeated_holdout(spark):
    swept = {(r.model, r.param): r for r in vectors.regressor_sweep_job(spark, folder("sf0.001"), trials=2).collect()}
    assert len(swept) == 9 + 8 + 11 + 1 and all(r.trials == 2 and r.mean_r2 <= 1 for r in swept.values())
    scores = [r.r2 for r in vectors.repeated_holdout_job(spark, folder("sf0.001"), trials=2).collect()]
    assert swept["knn", 5.0].mean_r2 == pytest.approx(np.mean(scores))
    assert swept["knn", 5.0].sd_r2 == pytest.approx(np.std(scores))
    # the targets are linear in the features: from some penalty on, a larger one changes nothing
    assert swept["svr", 1e5].mean_r2 == pytest.approx(swept["svr", 10.0].mean_r2, abs=1e-3)


def test_direction_tree_and_its_confidence(spark):
    rows = market.direction_tree_job(spark, folder()).toPandas()
    assert ((rows.prediction == 1.0) == (rows.prob_up > 0.5)).all()
    assert not rows.duplicated(["symbol", "bar_date"]).any()
    features = market.direction_features_job(spark, folder())
    assert len(rows) / features.count() == pytest.approx(0.2, abs=0.01)
    assert rows.prob_up.nunique() <= 32  # leaves of a tree of depth 5
    found = market.direction_confidence_job(spark, folder()).first()
    assert (found.n, found.k) == (len(rows), (rows.target == rows.prediction).sum())
    draws = np.random.default_rng(1).beta(found.k + 1, found.n - found.k + 1, 200_000)
    assert [found.ci_low, found.ci_high] == pytest.approx(np.quantile(draws, [0.025, 0.975]), abs=1e-3)


def test_replicated_features(spark):
    features = market.direction_features_job(spark, folder("sf0.001"))
    copies = market.replicate_features_job(spark, folder("sf0.001"), 2)
    assert copies.count() == 4 * features.count()
    assert {r.copy for r in copies.select("copy").distinct().collect()} == {0, 1, 2, 3}
    assert copies.drop("copy").distinct().exceptAll(features.distinct()).count() == 0


def test_copies_are_made_by_many_tasks(spark):
    copies = bars.replicate(spark.range(1000).coalesce(1), 3).withColumn("task", F.spark_partition_id())
    rows = [r["count"] for r in copies.groupBy("task").count().collect()]
    assert sum(rows) == 8000
    assert max(rows) <= 8000 / 4


def test_generated_text(spark, tmp_path):
    # A made-up play and made-up prompts.
    play = "ORA: Wait, wait.\n\nNEXT: Go on, and wait.\n\n" * 3
    spark.createDataFrame([(1, play)], "doc_id long, text string").write.parquet(str(tmp_path / "corpus_docs.parquet"))
    prompts = [(1, "word", "Wiat,  on", 4), (2, "char", "Go", 5), (3, "word", None, 3), (4, "word", "", 0), (5, "word", "x", -1)]
    spark.createDataFrame(prompts, "prompt_id long, unit string, prompt string, steps int") \
        .write.parquet(str(tmp_path / "prompts.parquet"))
    rows = {r.prompt_id: r for r in text.generate_text_job(spark, str(tmp_path), seed=3).collect()}
    assert {i: len(r.tokens) for i, r in rows.items()} == {1: 4, 2: 5, 4: 0, 5: 0}
    known = {r.token for r in text.word_vocabulary_job(spark, str(tmp_path)).collect()}
    assert set(rows[1].tokens) <= known and set(rows[2].tokens) <= set(play)
    assert rows[2].text == "Go" + "".join(rows[2].tokens)
    spaced = " ".join(["Wiat,  on", *rows[1].tokens])
    for mark in TX.MARKS:
        spaced = spaced.replace(f" {mark}", mark)
    assert rows[1].text == spaced.replace("\n ", "\n")
