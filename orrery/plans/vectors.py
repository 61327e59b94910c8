"""Jobs over the digit vectors: samples and splits, nearest neighbours,
regressors onto the 2-D stand-in target, their distance-R² and the digit tree.
"""

from __future__ import annotations

import functools
import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.models import supervised as SV
from orrery.models.regressors import NeighborRegressor
from orrery.operators import neighbors as NB
from orrery.operators import sampling as S
from orrery.operators import voting as VT
from orrery.session import run_folder
from orrery.sources.tables import read_table

DIGIT_SPLIT_SEED = 0
#: Trials whose models are fitted side by side.
FITS_AT_ONCE = 8


def _vectors(spark, data_dir):
    return read_table(spark, data_dir, "digit_vectors").select("vec_id", "features", "label")


def _with_target(df: DataFrame) -> DataFrame:
    return df.withColumn("y", NB.stand_in_target("features"))


def bootstrap_sample_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded sample of digit vectors drawn with replacement (2% by default)."""
    return S.bootstrap_sample(_vectors(spark, data_dir), "vec_id", seed)


def train_test_split_job(spark: SparkSession, data_dir: str, seed: int = 0, test_size: float = 0.2) -> DataFrame:
    """Digit vectors split into exact-size training and test parts from a seed."""
    return S.train_test_split(_vectors(spark, data_dir), "vec_id", seed, test_size)


def nested_size_samples_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Nested samples at 10%, 20%, ... 100% of the digit vectors."""
    return S.nested_size_samples(_vectors(spark, data_dir), "vec_id", seed)


def nearest_vectors_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each digit vector's k nearest other vectors by Euclidean distance."""
    v = _vectors(spark, data_dir).cache()
    return NB.knn(v, v, k).select(F.col("query_id").alias("vec_id"), "rank", "neighbor_id", "distance")


def knn_predictions(train: DataFrame, queries: DataFrame, k: int = 5, group_col: str | None = None) -> DataFrame:
    """Distance-weighted k-nearest-neighbour placement of ``queries`` from
    ``train`` rows ``(vec_id, features, y)``: ``(query_id, pred)``."""
    groups = [group_col] if group_col else []
    neigh = NB.knn(queries, train, k, group_col=group_col, exclude_self=False)
    targets = train.select(*groups, F.col("vec_id").alias("neighbor_id"), "y")
    return NB.weighted_mean_targets(neigh.join(targets, groups + ["neighbor_id"]), groups + ["query_id"])


def knn_regressor_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Unlabelled vectors placed by the distance-weighted 5 nearest labelled vectors."""
    v = _with_target(_vectors(spark, data_dir)).cache()
    train = v.where(F.col("label").isNotNull())
    queries = v.where(F.col("label").isNull())
    return knn_predictions(train, queries, k).select(F.col("query_id").alias("vec_id"), "pred")


def label_digits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled vectors labelled by the vote of their nearest labelled ones: ``(vec_id, prediction, share)``.

    Distance, number of neighbours and weights are those that label most of the labelled vectors
    right.  The scores of all settings are stored in a fresh run folder, as ``settings``."""
    votes = VT.votes_of_settings(_vectors(spark, data_dir).checkpoint()).checkpoint()
    scores_path = os.path.join(run_folder(spark, "label_digits"), "settings")
    VT.score_settings(votes).write.parquet(scores_path)
    best = VT.best_setting(spark.read.parquet(scores_path)).select("metric", "place")

    def of_best(votes: str) -> Column:
        value = F.get(F.col(f"votes.{votes}"), F.col("place"))
        return F.when(~F.isnan(value), value)

    return (votes.where(F.col("label").isNull()).join(F.broadcast(best), "metric")
            .select("vec_id", of_best("winners").cast("int").alias("prediction"), of_best("shares").alias("share")))


def distance_r2_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Distance-R² of the nearest-neighbour placements of the unlabelled vectors."""
    v = _with_target(_vectors(spark, data_dir)).cache()
    preds = knn_predictions(v.where(F.col("label").isNotNull()), v.where(F.col("label").isNull()), k)
    scored = preds.join(v.select(F.col("vec_id").alias("query_id"), "y"), "query_id")
    return NB.distance_r2(scored).select("n", "u", "v", "r2")


def repeated_holdout_job(spark: SparkSession, data_dir: str, trials: int = 100, test_size: float = 0.2,
                         estimator: Estimator | None = None) -> DataFrame:
    """Distance-R² of a regressor, by default the nearest neighbours, over seeded 80/20 splits."""
    return repeated_holdout(_with_target(_vectors(spark, data_dir)), trials, test_size, estimator)


def trial_splits(v: DataFrame, trials: int, test_size: float) -> DataFrame:
    """``(trial, vec_id, part)`` for trial seeds 0 .. trials-1, each split as in
    :func:`orrery.operators.sampling.train_test_split`."""
    from orrery.functions.columns import hash_key
    from orrery.operators.ranking import sorted_index

    n = v.count()
    n_test = S.holdout_count(n, test_size)
    keyed = (v.select("vec_id").withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
             .withColumn("_h", hash_key(F.concat(F.col("trial").cast("string"), F.lit(":split")), F.col("vec_id"))))
    placed = sorted_index(keyed, ["_h", "vec_id"], "_pos", ["trial"])
    return placed.select("trial", "vec_id", F.when(F.col("_pos") < n_test, "test").otherwise("train").alias("part"))


def repeated_holdout(v: DataFrame, trials: int = 100, test_size: float = 0.2,
                     estimator: Estimator | None = None) -> DataFrame:
    """Distance-R² of ``estimator`` over seeded hold-outs: ``(trial, n_test, r2)``.

    The estimator, such as those of :mod:`orrery.models.regressors`, learns ``y`` from ``features`` and
    its model adds ``pred``; it is fitted once per trial.  All estimators get the same splits.
    Nearest neighbours, the default, share one search among all trials.  The models read their
    rows when the result is computed."""
    estimator = estimator or NeighborRegressor()
    v = v.select("vec_id", "features", "y").checkpoint()
    splits = trial_splits(v, trials, test_size).checkpoint()
    if isinstance(estimator, NeighborRegressor):
        near = holdout_neighbors(v, splits, estimator.getOrDefault("k"), metric=estimator.getOrDefault("metric"))
        if estimator.weigh:
            preds = NB.weighted_mean_targets(near.select("trial", "query_id", F.inline("near")), ["trial", "query_id"], estimator.weigh)
        else:
            preds = NB.with_mean_target(near, estimator.getOrDefault("weights")).drop("near")
        scored = preds.join(v.select(F.col("vec_id").alias("query_id"), "y"), "query_id").select("trial", "y", "pred").checkpoint()
    else:
        rows = splits.join(v, "vec_id").cache()
        parts = []
        for trial in range(trials):
            own = rows.where(F.col("trial") == trial)
            model = estimator.fit(own.where(F.col("part") == "train"))
            parts.append(model.transform(own.where(F.col("part") == "test")).select("trial", "y", "pred"))
        scored = functools.reduce(DataFrame.unionByName, parts)
    return NB.distance_r2(scored, ["trial"]).select(F.col("trial").cast("int"), F.col("n").alias("n_test"), "r2")


def digit_tree_classifier_job(spark: SparkSession, data_dir: str, seed: int = DIGIT_SPLIT_SEED) -> DataFrame:
    """A ten-class tree on labelled digit vectors, scored on a held-out fifth."""
    labelled = _vectors(spark, data_dir).where(F.col("label").isNotNull()).cache()
    parts = S.train_test_split(labelled, "vec_id", seed, 0.2)
    data = SV.with_vector(labelled.join(parts, "vec_id")).withColumn("lbl", F.col("label").cast("double")).cache()
    model = SV.fit_tree_classifier(data.where(F.col("part") == "train"), "lbl", max_depth=SV.MAX_TREE_DEPTH)
    scored = model.transform(data.where(F.col("part") == "test"))
    return scored.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         (F.col("prediction").cast("int") == F.col("label")).alias("correct"))


def tree_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression trees from features to the 2-D target, placing unlabelled vectors."""
    v = SV.with_vector(_with_target(_vectors(spark, data_dir))).cache()
    models = SV.fit_tree_regressors(v.where(F.col("label").isNotNull()), 2)
    return SV.predict_dims(models, v.where(F.col("label").isNull()), ["vec_id"])


def lasso_regressor_job(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1-penalised linear coefficients from features to each target dimension."""
    v = SV.with_vector(_with_target(_vectors(spark, data_dir))).where(F.col("label").isNotNull()).cache()
    return SV.coefficient_rows(spark, SV.fit_lasso(v, 2, alpha))


def neighbor_affinities_job(spark: SparkSession, data_dir: str, perplexity: float = 30.0) -> DataFrame:
    """Symmetric t-SNE neighbour affinities of the digit vectors."""
    from orrery.models.tsne import neighbor_affinities

    return neighbor_affinities(_vectors(spark, data_dir).select("vec_id", "features").cache(), perplexity)


def _sample_points(spark, data_dir, seed: int = 0) -> DataFrame:
    v = _vectors(spark, data_dir)
    drawn = S.bootstrap_sample(v, "vec_id", seed).select("vec_id").distinct()
    return v.join(drawn, "vec_id", "left_semi").select("vec_id", "features").cache()


def tsne_layout_job(spark: SparkSession, data_dir: str, perplexity: float = 30.0, n_iter: int = 300,
                    seed: int = 0) -> DataFrame:
    """A 2-D t-SNE layout of a seeded 2% bootstrap sample of the digit vectors
    (distinct rows): ``(vec_id, x, y)``."""
    from orrery.models.tsne import neighbor_affinities, tsne_layout

    sample = _sample_points(spark, data_dir, seed)
    layout, _ = tsne_layout(neighbor_affinities(sample, perplexity), sample.select("vec_id"), n_iter=n_iter, seed=seed)
    return layout.select(F.col("id").alias("vec_id"), "x", "y")


def reusable_embedding_job(spark: SparkSession, data_dir: str, perplexity: float = 30.0, n_iter: int = 300,
                           seed: int = 0) -> DataFrame:
    """Fit a layout on a seeded 2% sample, learn features -> coordinates with one
    regression tree per coordinate, and place every digit vector:
    ``(vec_id, x, y)``.  Placing rows is a narrow map, so it scales with the table."""
    from orrery.models.tsne import ReusableEmbedding

    emb = ReusableEmbedding(perplexity, n_iter, "tree", seed).fit(_sample_points(spark, data_dir, seed))
    return emb.transform(_vectors(spark, data_dir))


def linear_svr_job(spark: SparkSession, data_dir: str, c: float = 1.0, epsilon: float = 0.1) -> DataFrame:
    """Linear SVR per target dimension on the labelled rows: ``(dim, term, coef)``,
    term -1 being the intercept."""
    from orrery.models.svr import fit_linear_svr_many, problem_rows

    v = _with_target(_vectors(spark, data_dir)).where(F.col("label").isNotNull())
    rows = problem_rows(v, "features", "y", F.array(F.lit(1.0), F.lit(1.0)))
    theta = fit_linear_svr_many(rows, [c, c], [epsilon, epsilon], [0, 1])
    out = []
    for d in range(2):
        out.append((d, -1, float(theta[d, -1])))
        out.extend((d, i, float(val)) for i, val in enumerate(theta[d, :-1]))
    return spark.createDataFrame(out, "dim int, term int, coef double")


def holdout_neighbors(v: DataFrame, splits: DataFrame, k: int, list_size: int = 40,
                      metric: str = "euclidean") -> DataFrame:
    """For every trial and test row, its ``k`` nearest training rows, nearest first: ``(trial, query_id, near)``
    with ``near`` an array of ``(distance, neighbor_id, y)``.

    Every row's ``list_size`` nearest rows are found once, and each carries the trials that test it as bits of
    whole numbers.  So a row's list is at hand for all its trials, and the training rows among its first are
    picked without joining anything per trial.  Rows whose list holds fewer than ``k`` training rows in some
    trial are searched again exactly against that trial's training rows."""
    n = v.count()
    size = min(list_size, max(1, n - 1))
    tested = splits.where(F.col("part") == "test")
    words = (tested.agg(F.max("trial")).first()[0] or 0) // 63 + 1
    word, bit = F.floor(F.col("trial") / 63), F.expr("shiftleft(1L, cast(trial % 63 as int))")
    trials = tested.groupBy("vec_id").agg(
        F.collect_list("trial").alias("trials"),
        F.array(*(F.bit_or(F.when(word == w, bit).otherwise(0)) for w in range(words))).alias("bits"))
    rows = v.select("vec_id", "y").join(trials, "vec_id", "left").checkpoint()
    others = rows.select(F.col("vec_id").alias("neighbor_id"), "y", "bits")
    lists = (NB.knn(v, v, size, metric=metric).join(others, "neighbor_id").groupBy(F.col("query_id").alias("vec_id"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", "distance", "neighbor_id", "y", "bits"))).alias("near")))
    tests = (rows.where(F.col("trials").isNotNull()).join(lists, "vec_id", "left").checkpoint()
             .select(F.col("vec_id").alias("query_id"), F.coalesce("near", F.array()).alias("near"), F.explode("trials").alias("trial")))

    def trains(neighbor: Column) -> Column:
        bits = F.get(neighbor["bits"], word.cast("int"))
        return F.coalesce(bits.bitwiseAND(bit) == 0, F.lit(True))

    def placed(neighbor: Column) -> Column:
        return F.struct(*(neighbor[c].alias(c) for c in ("distance", "neighbor_id", "y")))

    near = tests.select("trial", "query_id", F.transform(F.slice(F.filter("near", trains), 1, k), placed).alias("near"))
    if size < n - 1:
        short = near.where(F.size("near") < k).select("trial", "query_id").checkpoint()
        if not short.isEmpty():
            short_q = short.join(v.withColumnRenamed("vec_id", "query_id"), "query_id") \
                .select("trial", F.col("query_id").alias("vec_id"), "features")
            trial_train = splits.where(F.col("part") == "train").join(short.select("trial").distinct(), "trial",
                                                                       "left_semi").join(v, "vec_id") \
                .select("trial", "vec_id", "features")
            redo = (NB.knn(short_q, trial_train, k, group_col="trial", exclude_self=False, metric=metric)
                    .join(others, "neighbor_id").groupBy(F.col("trial").cast("int").alias("trial"), "query_id")
                    .agg(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id", "y"))).alias("near")))
            near = near.where(F.size("near") >= k).unionByName(redo)
    return near.where(F.size("near") > 0)


def _r2_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    return NB.distance_r2(scored, keys)


def regressor_sweep_job(spark: SparkSession, data_dir: str, trials: int = 20, test_size: float = 0.2) -> DataFrame:
    """Mean and population sd of distance-R² over ``trials`` seeded hold-outs for
    k-nearest neighbours (k = 1..9), regression trees (depth 1, 4, ..., 19 and
    none), linear SVR (C = 1e-5 .. 1e5) and the lasso baseline (alpha 1).

    Every setting uses the same splits.  kNN settings share one neighbour
    search; each tree is grown once per trial and dimension and cut at every
    depth (greedy splits do not depend on the depth limit); all SVR problems
    are solved together in the same Spark passes."""
    import numpy as np
    import pandas as pd

    from orrery.models.svr import fit_linear_svr_many

    v = _with_target(_vectors(spark, data_dir)).select("vec_id", "features", "y").checkpoint(eager=True)
    splits = trial_splits(v, trials, test_size).checkpoint(eager=True)
    truth = v.select(F.col("vec_id").alias("query_id"), "y")
    results = []

    # k nearest neighbours, k = 1..9
    near = (holdout_neighbors(v, splits, 9).select("trial", "query_id", F.posexplode("near").alias("_r", "n"))
            .select("trial", "query_id", "n.*", (F.col("_r") + 1).alias("_r")).checkpoint(eager=True))
    for k in range(1, 10):
        preds = NB.weighted_mean_targets(near.where(F.col("_r") <= k), ["trial", "query_id"])
        r2 = _r2_by(preds.join(truth, "query_id"), ["trial"])
        results.append(r2.select(F.lit("knn").alias("model"), F.lit(float(k)).alias("param"),
                                 F.lit(f"KNN({k})").alias("label"), "trial", "r2"))

    depths = [1, 4, 7, 10, 13, 16, 19, SV.MAX_TREE_DEPTH]
    cs = [10.0 ** e for e in range(-5, 6)]
    # every vector once, with its weight (1 for training) in each trial
    member = splits.groupBy("vec_id").agg(F.map_from_entries(F.collect_list(
        F.struct("trial", (F.col("part") == "train").cast("double")))).alias("m"))
    weights = F.array(*[F.coalesce(F.col("m")[F.lit(t)], F.lit(0.0)) for t in range(trials)])
    data = SV.with_vector(v.join(member, "vec_id").select("features", "y", weights.alias("w"))).cache()
    data.count()
    folder = run_folder(spark, "regressor_sweep")

    def fit(trial: int) -> tuple[list, np.ndarray]:
        train = data.where(F.col("w")[trial] > 0)
        trees = [SV.tree_nodes(model, os.path.join(folder, f"tree-{trial}-{d}"))
                 for d, model in enumerate(SV.fit_tree_regressors(train, 2))]
        return trees, np.array([[*model.coefficients.toArray(), model.intercept] for model in SV.fit_lasso(train, 2, 1.0)])

    # a fit is a long row of short jobs, so several trials share the cores
    with ThreadPool(FITS_AT_ONCE) as pool:
        fitted = pool.map(inheritable_thread_target(spark)(fit), range(trials), chunksize=1)

    # linear SVR: every (C, trial, dimension) problem solved in the same passes
    problems = [(c, t, d) for c in cs for t in range(trials) for d in range(2)]
    rows = data.select(F.col("features").alias("x"), "y", "w")
    theta = fit_linear_svr_many(rows, [c for c, _, _ in problems], [0.1] * len(problems),
                                [d for _, _, d in problems], weight_of=[t for _, t, _ in problems])
    data.unpersist()
    learned = spark.sparkContext.broadcast((fitted, theta.reshape(len(cs), trials, 2, -1)))

    def score(batches):
        fitted, svr = learned.value
        for pdf in batches:
            for trial, own in pdf.groupby("trial"):
                trees, lasso = fitted[trial]
                x = np.stack(own["features"].to_numpy())
                x1 = np.hstack([x, np.ones((len(x), 1))])
                cut = zip(*(SV.predict_at_depths(tree, x, depths) for tree in trees))
                placed = [("tree", float(depth), np.column_stack(pred)) for depth, pred in zip(depths, cut)]
                placed.append(("lasso", 1.0, x1 @ lasso.T))
                placed.extend(("svr", c, x1 @ coef[trial].T) for c, coef in zip(cs, svr))
                for model, param, pred in placed:
                    yield pd.DataFrame({"model": model, "param": param, "trial": trial, "y": own["y"].to_numpy(), "pred": list(pred)})

    test_rows = splits.where(F.col("part") == "test").join(v, "vec_id")
    scored = test_rows.select("trial", "features", "y").mapInPandas(
        score, "model string, param double, trial int, y array<double>, pred array<double>")
    r2 = _r2_by(scored, ["model", "param", "trial"])
    label = F.when(F.col("model") == "lasso", F.lit("Lasso(1)")).when(
        F.col("model") == "svr", F.concat(F.lit("SVR("), F.format_string("%.0e", "param"), F.lit(")"))).when(
        F.col("param") == float(SV.MAX_TREE_DEPTH), F.lit("Tree(None)")).otherwise(
        F.concat(F.lit("Tree("), F.col("param").cast("int").cast("string"), F.lit(")")))
    results.append(r2.select("model", "param", label.alias("label"), "trial", "r2"))

    allr = results[0]
    for r in results[1:]:
        allr = allr.unionByName(r)
    return allr.groupBy("model", "param", "label").agg(
        F.count(F.lit(1)).cast("int").alias("trials"), F.avg("r2").alias("mean_r2"),
        F.coalesce(F.stddev_pop("r2"), F.lit(0.0)).alias("sd_r2"))
