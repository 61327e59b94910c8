"""Jobs over classifier outcomes and sampler draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.operators import evaluation as E
from orrery.sources.tables import read_table


def run_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per classifier run and test set, over distinct scored outcomes."""
    return E.run_accuracy(read_table(spark, data_dir, "model_outcomes"))


def accuracy_posterior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's Beta posterior of accuracy under a uniform prior, test sets pooled."""
    return E.accuracy_posterior(read_table(spark, data_dir, "model_outcomes"))


def credible_interval_job(spark: SparkSession, data_dir: str, prob: float = 0.95) -> DataFrame:
    """Each run's posterior median with equal-tailed and highest-density intervals."""
    return E.credible_interval(read_table(spark, data_dir, "model_outcomes"), prob)


def posterior_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's posterior density on 201 grid points over mean ± 10 sd."""
    return E.posterior_density(read_table(spark, data_dir, "model_outcomes"))


def summarize_trials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: number of runs, mean run accuracy and its population sd."""
    return E.summarize_trials(read_table(spark, data_dir, "model_outcomes"))


def subsample_job(spark: SparkSession, data_dir: str, m: int = 100, seed: int = 0) -> DataFrame:
    """Per run, up to m distinct outcome ids drawn without replacement from a seed."""
    return E.subsample(read_table(spark, data_dir, "model_outcomes"), m, seed)


def summarize_draws_job(spark: SparkSession, data_dir: str, prob: float = 0.95) -> DataFrame:
    """Per run, after warm-up: mean, sd, median and narrowest interval of the draws."""
    return E.summarize_draws(read_table(spark, data_dir, "sampler_draws"), prob)


def draw_histogram_job(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each run's kept draws, empty bins included."""
    return E.draw_histogram(read_table(spark, data_dir, "sampler_draws"), bins)


def draw_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each run's kept draws on 101 grid points."""
    return E.draw_density(read_table(spark, data_dir, "sampler_draws"))
