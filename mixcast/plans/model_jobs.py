"""Model jobs: split, standardise, fit, score, compare, cross-validate and the training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.functions.labels import trim_lower
from mixcast.operators import attribution as A
from mixcast.operators import tuning as TU
from mixcast.operators.design import standardize_stats, time_split
from mixcast.operators.features import calendar_features
from mixcast.operators.fit import fit, fit_moments, model_terms, prediction, solve_models
from mixcast.operators.score import adjusted_r2, evaluate, predict, predict_requests
from mixcast.plans.common import default_panel, design_and_ridge, load_design
from mixcast.plans.feature_jobs import saturated_panel
from mixcast.session import job_dir, materialize
from mixcast.sources.tables import read_table
from mixcast.spec import (ACTIVE_TOL, CALENDAR_COLUMNS, CHANNELS, CONTROLS, DATE, DEFAULT_ALPHA,
                          DEFAULT_L1_RATIO, DEFAULT_TEST_SIZE, FEATURES, MODEL_TYPES, RIDGE_ALPHA_GRID, SERIES,
                          TARGET)

# The 30 features of the training job: raw, carried-over and saturated channels, controls, calendar.
TRAINING_FEATURES = (
    *CHANNELS, *[f"{c}_adstock" for c in CHANNELS], *[f"{c}_saturated" for c in CHANNELS],
    *CONTROLS, *CALENDAR_COLUMNS,
)


def run_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_design(spark, data_dir).select(SERIES, DATE, "row_index", "n", "is_train")


def run_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_stats(load_design(spark, data_dir))


def _fit_job(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    design = load_design(spark, data_dir)
    return model_terms(fit(design.where("is_train"), model_type))


def run_fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_job(spark, data_dir, "ols")


def run_fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_job(spark, data_dir, "ridge")


def run_fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_job(spark, data_dir, "lasso")


def run_fit_elasticnet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_job(spark, data_dir, "elasticnet")


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    return predict(design, models).select(SERIES, DATE, "is_train", F.col(TARGET).alias("actual"), "predicted")


def run_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge_predictions(spark, data_dir)


def ridge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(ridge_predictions(spark, data_dir).where(~F.col("is_train")))


def run_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge_metrics(spark, data_dir)


def run_adjusted_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ridge_metrics(spark, data_dir)
    return m.select(SERIES, "r2", adjusted_r2(F.col("r2"), F.col("n_test"), len(FEATURES)).alias("adj_r2"))


def run_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    return A.ranked_coefficients(model_terms(models))


def model_summary(models: DataFrame, metrics: DataFrame, model_type: str, alpha: float,
                  n_features: int) -> DataFrame:
    """One row per model: type, penalty, feature counts, intercept and hold-out metrics."""
    n_active = F.size(F.filter("coefs", lambda w: F.abs(w) > ACTIVE_TOL))
    m = metrics.select(SERIES, "r2", adjusted_r2(F.col("r2"), F.col("n_test"), n_features).alias("adj_r2"),
                       "rmse", "mae", "mape")
    return models.select(
        SERIES, F.lit(model_type).alias("model_type"), F.lit(float(alpha)).alias("alpha"),
        F.lit(int(n_features)).alias("n_features"), n_active.cast("int").alias("n_active"), "intercept",
    ).join(m, SERIES, "left")


def run_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    scored = predict(design.where(~F.col("is_train")), models).withColumn("actual", F.col(TARGET))
    return model_summary(models, evaluate(scored), "ridge", DEFAULT_ALPHA["ridge"], len(FEATURES))


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, lasso and elastic net at default penalties on one split per unit."""
    design = load_design(spark, data_dir)
    moments = fit_moments(design.where("is_train"))
    configs = F.array(*[F.struct(F.lit(m).alias("model_type"), F.lit(DEFAULT_ALPHA[m]).alias("alpha"),
                                 F.lit(DEFAULT_L1_RATIO).alias("l1_ratio")) for m in ("ridge", "lasso", "elasticnet")])
    models = solve_models(moments.withColumn("_cfg", F.explode(configs)).select(
        *moments.columns, "_cfg.model_type", "_cfg.alpha", "_cfg.l1_ratio"))
    n_active = F.size(F.filter("coefs", lambda w: F.abs(w) > ACTIVE_TOL)).cast("int").alias("n_active")
    test = design.where(~F.col("is_train")).withColumn("actual", F.col(TARGET))
    scored = test.join(models.select(SERIES, "model_type", n_active, "intercept", "coefs", "means", "scales"), SERIES).withColumn(
        "predicted", prediction())
    return evaluate(scored, (SERIES, "model_type", "n_active")).select(
        SERIES, F.col("model_type").alias("model"), "r2",
        adjusted_r2(F.col("r2"), F.col("n_test"), len(FEATURES)).alias("adj_r2"), "rmse", "mae", "mape", "n_active")


def training_design(panel: DataFrame) -> DataFrame:
    """Training-job design: carry-over, saturation and calendar features, complete rows, time split."""
    feats = calendar_features(saturated_panel(panel))
    return time_split(feats, TRAINING_FEATURES)


def train(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the training job's ridge model per unit; returns ``(models, metrics)``.

    The design and the models are written once to the shared work folder, so
    writing models and metrics does not recompute the feature pipeline.
    """
    spark = panel.sparkSession
    design = materialize(training_design(panel), spark, "training_design")
    models = materialize(fit(design.where("is_train"), "ridge", features=TRAINING_FEATURES), spark, "training_models")
    test = design.where(~F.col("is_train")).withColumn("actual", F.col(TARGET))
    scored = predict(test, models, TRAINING_FEATURES)
    ev = evaluate(scored)
    p = len(TRAINING_FEATURES)
    metrics = models.select(SERIES, "n_train").join(ev, SERIES, "left").select(
        SERIES, "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), F.lit(p).alias("n_features"),
        "r2", adjusted_r2(F.col("r2"), F.col("n_test"), p).alias("adj_r2"), "rmse", "mae", "mape")
    return models, metrics


def write_training_outputs(spark: SparkSession, panel: DataFrame, out: str) -> DataFrame:
    """Write the model table, the metrics table and the units too short to fit; return the metrics."""
    models, metrics = train(panel)
    model_terms(models, TRAINING_FEATURES).write.mode("overwrite").parquet(f"{out}/model")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    units = panel.select(SERIES).distinct()
    m = spark.read.parquet(f"{out}/metrics")
    units.join(m, SERIES, "left_anti").withColumn("reason", F.lit("no_training_rows")).write.mode(
        "overwrite").parquet(f"{out}/skipped")
    return m


def run_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job over the clean panel (without podcast); writes model and metrics tables."""
    return write_training_outputs(spark, default_panel(spark, data_dir), job_dir(spark, "train_models"))


def run_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest standardised coefficients of each unit's training-job model."""
    models, _ = train(default_panel(spark, data_dir))
    return A.top_features(model_terms(models, TRAINING_FEATURES), 10)


def run_predict_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score point requests against each unit's ridge model; rejected requests are written with a reason."""
    design, models = design_and_ridge(spark, data_dir)
    scored = predict_requests(read_table(spark, data_dir, "score_requests"), models)
    out = job_dir(spark, "predict_sparse")
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    s = spark.read.parquet(f"{out}/scored")
    s.where(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out}/rejected")
    return s.select("request_id", SERIES, "status", "predicted")


def run_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.cv_folds(load_design(spark, data_dir)).select(SERIES, F.col("fold").cast("int"), DATE, "role")


def _fold_metrics(spark: SparkSession, data_dir: str, alphas=(1.0,)) -> DataFrame:
    return TU.fold_metrics(TU.mark_folds(load_design(spark, data_dir)), alphas)


def run_cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _fold_metrics(spark, data_dir)
    return m.select(SERIES, F.col("fold").cast("int"), "train_size", "test_size", "r2", "rmse", "mae", "mape")


def run_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.cv_summary(_fold_metrics(spark, data_dir))


def run_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _fold_metrics(spark, data_dir, RIDGE_ALPHA_GRID)
    return TU.grid_search(m, len(RIDGE_ALPHA_GRID))


def run_search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _fold_metrics(spark, data_dir, RIDGE_ALPHA_GRID)
    board = TU.leaderboard(TU.search_scores(m))
    return board.select(SERIES, "alpha", "mean_score", "std_score", F.col("rank").cast("int"))


def normalize_specs(specs: DataFrame) -> DataFrame:
    """Model configurations with defaults filled and a ``reason`` for invalid ones (NULL when valid)."""
    t = trim_lower(F.col("model_type"))
    default_alpha = F.create_map(*[x for m in MODEL_TYPES for x in (F.lit(m), F.lit(DEFAULT_ALPHA[m]))])
    alpha = F.coalesce(F.col("alpha"), default_alpha[t])
    l1 = F.coalesce(F.col("l1_ratio"), F.lit(DEFAULT_L1_RATIO))
    ts = F.coalesce(F.col("test_size"), F.lit(DEFAULT_TEST_SIZE))
    reason = (F.when(~t.isin(list(MODEL_TYPES)), F.lit("unknown_model_type"))
              .when(alpha < 0, F.lit("negative_alpha"))
              .when((l1 < 0) | (l1 > 1), F.lit("l1_ratio_out_of_range"))
              .when((ts <= 0) | (ts >= 1), F.lit("test_size_out_of_range")))
    return specs.select("spec_id", t.alias("model_type"), alpha.alias("alpha"), l1.alias("l1_ratio"),
                        ts.alias("test_size"), reason.alias("reason"))


def run_spec_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every valid configuration of the configuration table to every unit; rejected specs are written."""
    specs = normalize_specs(read_table(spark, data_dir, "model_specs"))
    out = job_dir(spark, "spec_fits")
    specs.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejected")
    valid = specs.where(F.col("reason").isNull()).drop("reason")
    # The training rows, and so their moments, depend on a configuration's test size alone.
    keys, split = (SERIES, "spec_id"), (SERIES, "test_size")
    design = load_design(spark, data_dir).drop("is_train").crossJoin(valid.select("test_size").distinct()).withColumn(
        "is_train", F.col("row_index") <= F.col("n") - F.ceil(F.col("test_size") * F.col("n")))
    moments = fit_moments(design.where("is_train"), keys=split)
    models = materialize(solve_models(moments.join(valid, "test_size")), spark, "spec_models")
    test = design.where(~F.col("is_train")).withColumn("actual", F.col(TARGET))
    scored = test.join(models.select(*split, "spec_id", "intercept", "coefs", "means", "scales"), list(split)).withColumn(
        "predicted", prediction())
    ev = evaluate(scored, keys)
    return models.select(*keys, "model_type").join(ev, list(keys), "left").select(
        SERIES, "spec_id", "model_type", F.coalesce("n_test", F.lit(0)).alias("n_test"), "r2", "rmse", "mae", "mape")


def run_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's model type and penalty by cross-validation on its training rows, refitted and tested.

    Writes the chosen models, and the units too short to search.
    """
    out = job_dir(spark, "model_selection")
    design = materialize(load_design(spark, data_dir), spark, "design")
    train_rows = design.where("is_train")
    searched = train_rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(SERIES)).cast("int"))
    grid = [point for kind in ("ridge", "lasso", "elasticnet") for point in TU.param_grid(kind)]
    best = materialize(TU.best_candidates(TU.fold_metrics(TU.mark_folds(searched), configs=grid)), spark, "best_candidates")
    models = materialize(solve_models(fit_moments(train_rows).join(best, SERIES)), spark, "selected_models")
    models.write.parquet(f"{out}/models")
    design.select(SERIES).distinct().join(best, SERIES, "left_anti").withColumn("reason", F.lit("too short to search")).write.parquet(
        f"{out}/skipped")
    metrics = evaluate(predict(design.where("NOT is_train"), models).withColumn("actual", F.col(TARGET)))
    ratio = F.when(F.col("model_type") == "elasticnet", F.col("l1_ratio")).alias("l1_ratio")
    return best.join(metrics, SERIES, "left").select(
        SERIES, "model_type", "alpha", ratio, "cv_score", "r2", "rmse", "mae", "mape")


def run_spec_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every model configuration on every unit with its own number of folds, and rank them.

    Writes rejected configurations with their reason. Moments are worked out once per unit, fold count and fold.
    """
    raw = read_table(spark, data_dir, "model_specs")
    splits = F.coalesce("n_splits", F.lit(5))
    specs = normalize_specs(raw.withColumn("test_size", F.lit(DEFAULT_TEST_SIZE))).join(raw.select("spec_id", splits.alias("n_splits")), "spec_id")
    specs = specs.withColumn("reason", F.coalesce("reason", F.when(F.col("n_splits") < 2, "too_few_folds"))).drop("test_size")
    specs = materialize(specs, spark, "cross_validation_specs")
    specs.where("reason IS NOT NULL").write.parquet(f"{job_dir(spark, 'spec_cross_validation')}/rejected")
    valid = specs.where("reason IS NULL").drop("reason")
    fold_keys = [SERIES, "n_splits", "fold"]
    marked = TU.mark_folds(load_design(spark, data_dir).crossJoin(valid.select("n_splits").distinct()), F.col("n_splits"))
    marked = materialize(marked.select(SERIES, "n_splits", "first_fold", "last_fold", "test_fold", *FEATURES, TARGET), spark, "folds")
    models = solve_models(TU.fold_moments(marked, keys=(SERIES, "n_splits")).join(valid, "n_splits"))
    metrics = TU.score_folds(models, marked, [*fold_keys, "spec_id", "model_type"], fold_keys)
    summary = metrics.groupBy(SERIES, "spec_id", "model_type").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("r2").alias("r2_mean"), F.stddev_samp("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"), F.avg("mape").alias("mape_mean"))
    mine = F.col("r2_mean")
    scores = F.collect_list("r2_mean").over(Window.partitionBy(SERIES))
    ahead = F.size(F.filter("_scores", lambda x: x > mine + 1e-6 * F.greatest(F.lit(1.0), F.abs(mine))))
    return summary.withColumn("_scores", scores).withColumn("rank", F.when(mine.isNotNull(), 1 + ahead)).drop("_scores")
