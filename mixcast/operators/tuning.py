"""Expanding-window time-series cross-validation and penalty search, per unit.

Folds are row predicates on each unit's 0-based position.  As they expand, each
row is marked with the first fold it trains and read once for all of them;
moments are merged per (unit, fold) and shared by every penalty of a grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.operators.fit import merged_moments, partial_moments, prediction, solve_models
from mixcast.operators.score import evaluate
from mixcast.spec import DATE, DEFAULT_FOLDS, FEATURES, RIDGE_ALPHA_GRID, SERIES, TARGET


def cv_folds(design: DataFrame, n_splits: int | Column = DEFAULT_FOLDS, gap: int = 0,
             test_size: int | None = None, keys: Sequence[str] = (SERIES,), date: str = DATE) -> DataFrame:
    """Assign design rows to folds: ``keys, fold, date, role`` ('train' or 'test') plus the row's columns.

    With ``t = test_size`` or ``n // (k + 1)``, fold ``f`` tests positions
    ``[s, s + t)`` with ``s = n - (k - f + 1) t`` and trains on ``[0, s - gap)``.
    Units with ``t = 0`` get no rows.  ``n_splits`` may be a Column (per-configuration fold counts).
    """
    k = n_splits if isinstance(n_splits, Column) else F.lit(int(n_splits))
    t = F.lit(int(test_size)) if test_size is not None else F.floor(F.col("n") / (k + 1)).cast("int")
    i = F.col("row_index") - 1
    rows = design.withColumn("_t", t).where(F.col("_t") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(1), k)))
    s = F.col("n") - (k - F.col("fold") + 1) * F.col("_t")
    role = F.when((i >= s) & (i < s + F.col("_t")), F.lit("test")).when(i < s - gap, F.lit("train"))
    return rows.withColumn("role", role).where(F.col("role").isNotNull()).drop("_t")


def mark_folds(design: DataFrame, n_splits: int | Column = DEFAULT_FOLDS, gap: int = 0,
               test_size: int | None = None) -> DataFrame:
    """The folds of ``cv_folds`` without a copy of any row: ``last_fold``, ``first_fold`` and ``test_fold``.

    Folds expand, so a row that trains fold ``first_fold`` trains all later ones up to ``last_fold``.  It tests
    at most one fold.  Both are NULL where there is none.
    """
    k = n_splits if isinstance(n_splits, Column) else F.lit(int(n_splits))
    t = F.lit(int(test_size)) if test_size is not None else F.floor(F.col("n") / (k + 1)).cast("int")
    left = F.col("n") - F.col("row_index")  # rows after this one
    later = F.ceil((left + 1 - gap) / F.col("_t")) - 1  # folds whose test rows all lie beyond the gap
    rows = design.withColumn("_t", t).where(F.col("_t") > 0).withColumns({
        "last_fold": k, "_tested": k - F.floor(left / F.col("_t")), "_later": later})
    return rows.withColumns({
        "test_fold": F.when(F.col("_tested") >= 1, F.col("_tested")).cast("int"),
        "first_fold": F.when(F.col("_later") >= 1, F.greatest(F.lit(1), k + 1 - F.col("_later"))).cast("int"),
    }).drop("_t", "_tested", "_later")


def fold_moments(marked: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET,
                 keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Moments of each fold's training rows, ``keys, fold`` and those of ``fit_moments``.

    Every row is read once: rows that join the training at the same fold are summed up together, and only these
    sums are merged into all later folds.
    """
    steps = partial_moments(marked.where("first_fold IS NOT NULL"), features, target, [*keys, "first_fold", "last_fold"])
    folds = steps.withColumn("fold", F.explode(F.sequence("first_fold", "last_fold"))).drop("first_fold", "last_fold")
    return merged_moments(folds, len(features), [*keys, "fold"])


def fold_metrics(marked: DataFrame, alphas: Sequence[float] = (1.0,), features: Sequence[str] = FEATURES,
                 target: str = TARGET, keys: Sequence[str] = (SERIES,),
                 configs: Sequence[tuple[str, float, float]] | None = None) -> DataFrame:
    """Refit per (unit, fold, grid point) on the fold's training rows and score its test rows.

    ``marked`` is the design with its folds marked by ``mark_folds``.  The grid is
    ``configs`` as ``(model_type, alpha, l1_ratio)`` triples, or ridge at each of
    ``alphas``.  Moments are computed once per (unit, fold) and shared by every
    grid point; ``ordinal`` is the grid position.
    """
    fk = [*keys, "fold"]
    moments = fold_moments(marked, features, target, keys)
    points = list(configs) if configs is not None else [("ridge", float(a), 0.0) for a in alphas]
    grid = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(m).alias("model_type"), F.lit(float(a)).alias("alpha"),
                              F.lit(float(r)).alias("l1_ratio")) for i, (m, a, r) in enumerate(points)])
    cfg = moments.withColumn("_g", F.explode(grid)).select(
        *moments.columns, "_g.ordinal", "_g.model_type", "_g.alpha", "_g.l1_ratio")
    return score_folds(solve_models(cfg), marked, [*fk, "ordinal", "model_type", "alpha", "l1_ratio"], fk, features, target)


def score_folds(models: DataFrame, marked: DataFrame, grid_keys: Sequence[str], fold_keys: Sequence[str],
                features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Score each model on its fold's test rows: ``grid_keys, train_size, test_size`` and the metrics.

    What identifies a model goes along with its test rows, so each model is solved once.
    """
    test = marked.where("test_fold IS NOT NULL").withColumn("fold", F.col("test_fold")).select(
        *fold_keys, *features, F.col(target).alias("actual"))
    scored = test.join(
        models.select(*grid_keys, F.col("n_train").alias("train_size"), "intercept", "coefs", "means", "scales"), list(fold_keys)
    ).withColumn("predicted", prediction(features))
    return evaluate(scored, (*grid_keys, "train_size")).withColumnRenamed("n_test", "test_size")


def best_candidates(metrics: DataFrame, tolerance: float = 1e-6, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Per unit the grid point with the highest mean R² over folds, as ``model_type, alpha, l1_ratio, cv_score``.

    Scores within ``tolerance * max(1, |highest|)`` of the highest tie; the earliest of them wins.
    """
    point = ["ordinal", "model_type", "alpha", "l1_ratio"]
    scores = metrics.groupBy(*keys, *point).agg(F.avg("r2").alias("cv_score")).where(F.col("cv_score").isNotNull())
    highest = F.max("cv_score").over(Window.partitionBy(*keys))
    tied = scores.withColumn("_top", highest).where(
        F.col("cv_score") >= F.col("_top") - tolerance * F.greatest(F.lit(1.0), F.abs("_top")))
    return tied.groupBy(*keys).agg(F.min(F.struct(*point, "cv_score")).alias("_b")).select(
        *keys, "_b.model_type", "_b.alpha", "_b.l1_ratio", "_b.cv_score")


def param_grid(model_type: str) -> list[tuple[str, float, float]]:
    """Default search grid of a model type as ``(model_type, alpha, l1_ratio)``; last parameter varies fastest."""
    from mixcast.spec import ELASTICNET_ALPHA_GRID, ELASTICNET_L1_GRID, LASSO_ALPHA_GRID

    if model_type == "ridge":
        return [("ridge", a, 0.0) for a in RIDGE_ALPHA_GRID]
    if model_type == "lasso":
        return [("lasso", a, 1.0) for a in LASSO_ALPHA_GRID]
    if model_type == "elasticnet":
        return [("elasticnet", a, r) for a in ELASTICNET_ALPHA_GRID for r in ELASTICNET_L1_GRID]
    raise ValueError(f"no default grid for {model_type!r}")


def cv_summary(metrics: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Fold count and mean / sample std of each metric over folds."""
    aggs = [F.count(F.lit(1)).cast("int").alias("n_folds")]
    for m in ("r2", "rmse", "mae", "mape"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    return metrics.groupBy(*keys).agg(*aggs)


def search_scores(metrics: DataFrame, metric: str = "r2", keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Mean and sample std of the fold metric per (unit, grid point)."""
    return metrics.groupBy(*keys, "ordinal", "alpha").agg(
        F.avg(metric).alias("mean_score"), F.stddev_samp(metric).alias("std_score"))


def leaderboard(scores: DataFrame, metric: str = "r2", keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Rank grid points per unit: best score first (highest R², lowest error), ties by ordinal."""
    order = F.col("mean_score").desc_nulls_last() if metric == "r2" else F.col("mean_score").asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order, F.col("ordinal"))
    return scores.withColumn("rank", F.row_number().over(w))


def grid_search(metrics: DataFrame, n_combinations: int, metric: str = "r2",
                keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """The best grid point per unit (error metrics are minimised)."""
    ranked = leaderboard(search_scores(metrics, metric, keys), metric, keys)
    return ranked.where(F.col("rank") == 1).select(
        *keys, F.col("alpha").alias("best_alpha"), F.col("mean_score").alias("best_score"),
        F.lit(int(n_combinations)).alias("n_combinations"))


DEFAULT_GRID = RIDGE_ALPHA_GRID
