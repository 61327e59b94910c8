"""Model evaluation: accuracy per run, its Beta posterior and credible
intervals, and summaries of posterior draws (moments, median, narrowest
interval, histogram, kernel density).

A uniform prior with ``k`` correct out of ``n`` gives exactly the posterior
Beta(k + 1, n - k + 1), so the posterior is computed in closed form from two
counts instead of being sampled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.stats import (beta_highest_density, beta_log_density, beta_quantile)
from orrery.operators.ranking import sorted_index


def scored_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with copies of an ``outcome_id`` collapsed and rows lacking a
    label or prediction left out.  Copies are exact, so any one of them stands
    for the rest; the dedup shuffle is on the uniform id, not on the run."""
    return (outcomes.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            .dropDuplicates(["outcome_id"]))


def _counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("k"))


def run_accuracy(outcomes: DataFrame) -> DataFrame:
    """n, k and accuracy per ``(run_id, test_set)``, with the run's model."""
    scored = scored_outcomes(outcomes)
    return scored.groupBy("run_id", "test_set").agg(
        F.max("model").alias("model"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("k"),
    ).select("run_id", "test_set", "model", "n", "k", (F.col("k") / F.col("n")).alias("accuracy"))


def beta_posterior(counts: DataFrame) -> DataFrame:
    """Beta(k + 1, n - k + 1) with its mean and standard deviation."""
    alpha = (F.col("k") + 1).cast("double")
    beta = (F.col("n") - F.col("k") + 1).cast("double")
    total = alpha + beta
    return counts.select(
        "*", alpha.alias("alpha"), beta.alias("beta"),
        (alpha / total).alias("mean"),
        F.sqrt(alpha * beta / (total * total * (total + 1.0))).alias("sd"))


def accuracy_posterior(outcomes: DataFrame) -> DataFrame:
    """Per run (test sets pooled): n, k and the Beta posterior of accuracy."""
    counts = _counts(scored_outcomes(outcomes), ["run_id"])
    return beta_posterior(counts).select("run_id", "n", "k", "alpha", "beta", "mean", "sd")


def credible_interval(outcomes: DataFrame, prob: float = 0.95) -> DataFrame:
    """Posterior median, equal-tailed and highest-density intervals per run.

    Quantiles come from the regularised incomplete beta function in an
    Arrow-batched UDF that sees one row per run."""
    post = accuracy_posterior(outcomes)
    a, b = F.col("alpha"), F.col("beta")
    hdi = beta_highest_density(F.lit(prob), a, b)
    return post.select(
        "run_id",
        beta_quantile(F.lit(0.5), a, b).alias("median"),
        beta_quantile(F.lit((1 - prob) / 2), a, b).alias("eq_low"),
        beta_quantile(F.lit((1 + prob) / 2), a, b).alias("eq_high"),
        hdi.alias("hdi"),
    ).select("run_id", "median", "eq_low", "eq_high",
             F.col("hdi.low").alias("hd_low"), F.col("hdi.high").alias("hd_high"))


def posterior_density(outcomes: DataFrame, points: int = 201, spread: float = 10.0) -> DataFrame:
    """The Beta posterior density of each run on an even grid over mean ± 10 sd,
    kept inside (0, 1).  The grid is a narrow explode of a sequence; the density
    is a native expression (log-gamma by a Stirling series)."""
    post = accuracy_posterior(outcomes)
    lo = F.greatest(F.col("mean") - spread * F.col("sd"), F.lit(1e-6))
    hi = F.least(F.col("mean") + spread * F.col("sd"), F.lit(1 - 1e-6))
    grid = post.select("run_id", "alpha", "beta", lo.alias("lo"), hi.alias("hi"),
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    x = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point_no") / float(points - 1)
    with_x = grid.withColumn("x", x)
    return with_x.select(
        "run_id", F.col("point_no").cast("int"), "x",
        F.exp(beta_log_density(F.col("x"), F.col("alpha"), F.col("beta"))).alias("density"))


def summarize_trials(outcomes: DataFrame) -> DataFrame:
    """Per model: the number of runs and the mean and population standard
    deviation of run accuracies (test sets pooled, each run weighted equally)."""
    scored = scored_outcomes(outcomes)
    per_run = scored.groupBy("run_id").agg(
        F.max("model").alias("model"),
        (F.count_if(F.col("prediction") == F.col("label")) / F.count(F.lit(1))).alias("acc"))
    return per_run.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg("acc").alias("mean_acc"),
        F.coalesce(F.stddev_pop("acc"), F.lit(0.0)).alias("sd_acc"))


def subsample(outcomes: DataFrame, m: int = 100, seed: int = 0) -> DataFrame:
    """Per run, ``min(m, size)`` distinct outcome ids drawn without replacement:
    the ``m`` smallest seeded hash draws.  The rank filter becomes a group limit
    that keeps only ``m`` rows per run and partition before the shuffle, so a
    very large run never reaches one task whole."""
    from pyspark.sql import Window

    from orrery.functions.columns import hash_key

    distinct = outcomes.select("run_id", "outcome_id").dropDuplicates(["outcome_id"])
    keyed = distinct.withColumn("_h", hash_key(seed, F.col("outcome_id")))
    w = Window.partitionBy("run_id").orderBy("_h", "outcome_id")
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= m).select("run_id", "outcome_id"))


# ------------------------------------------------------------------ posterior draws
def kept_draws(draws: DataFrame) -> DataFrame:
    """Draws after warm-up, NaN values left out, chains pooled."""
    return draws.where(~F.col("warmup") & ~F.isnan("value")).select("run_id", "value", "draw_id")


def summarize_draws(draws: DataFrame, prob: float = 0.95) -> DataFrame:
    """Mean, sample sd, exact median and narrowest ``prob`` interval per run.

    Positions come from :func:`sorted_index`, so no run is ever sorted in one task.
    The narrowest interval pairs position ``i`` with ``i + m`` (``m =
    floor(prob·n)``) through an equi-join on ``(run_id, position)`` and keeps
    the least width, ties to the smallest ``i``."""
    kept = kept_draws(draws)
    stats = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"))
    ranked = sorted_index(kept, ["value", "draw_id"], "pos", ["run_id"]) \
        .join(stats.select("run_id", "n"), "run_id")
    ranked = ranked.cache()
    mid = ranked.where((F.col("pos") == F.floor((F.col("n") - 1) / 2))
                       | (F.col("pos") == F.ceil((F.col("n") - 1) / 2)))
    median = mid.groupBy("run_id").agg(F.avg("value").alias("median"))
    span = F.floor(F.lit(prob) * F.col("n")).cast("bigint")
    lower = ranked.select("run_id", F.col("pos").alias("i"), F.col("value").alias("lo_v"),
                          (F.col("pos") + span).alias("pos"))
    upper = ranked.select("run_id", "pos", F.col("value").alias("hi_v"))
    pairs = lower.join(upper, ["run_id", "pos"], "inner")
    narrowest = pairs.groupBy("run_id").agg(
        F.min_by(F.struct("lo_v", "hi_v"), F.struct(F.col("hi_v") - F.col("lo_v"), F.col("i")))
        .alias("hpd"))
    return (stats.join(median, "run_id", "left").join(narrowest, "run_id", "left")
            .select("run_id", "n", "mean", "sd", "median",
                    F.col("hpd.lo_v").alias("hpd_low"), F.col("hpd.hi_v").alias("hpd_high")))


def draw_histogram(draws: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each run's kept draws, all ``bins`` bins listed
    (empty ones with count 0); the top value falls in the last bin."""
    kept = kept_draws(draws)
    rng = kept.groupBy("run_id").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / float(bins)
    binned = kept.join(rng, "run_id").select(
        "run_id",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int"),
                           F.lit(bins - 1))).alias("bin"))
    counts = binned.groupBy("run_id", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = rng.select("run_id", "lo", "hi",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["run_id", "bin"], "left")
            .select("run_id", F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * width + width).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def draw_density(draws: DataFrame, points: int = 101) -> DataFrame:
    """Gaussian kernel density of each run's kept draws on ``points`` even grid
    points from the least to the greatest value, bandwidth ``s·n^(-1/5)``.

    Every draw contributes to each grid point; the contributions are summed
    with a partial aggregate per (run, point) before the shuffle, so the work
    is ``points`` times the draws and a large run spreads over many tasks."""
    kept = kept_draws(draws)
    stats = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    contrib = kept.join(stats, "run_id").select(
        "run_id", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"), "value")
    x = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point_no") / float(points - 1)
    z = (x - F.col("value")) / F.col("h")
    summed = contrib.groupBy("run_id", "point_no").agg(
        F.sum(F.exp(-0.5 * z * z)).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return summed.select(
        "run_id", F.col("point_no").cast("int"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point_no") / float(points - 1)).alias("x"),
        (F.col("_k") * norm / (F.col("n") * F.col("h"))).alias("density"))
