"""Attribution, allocation and what-if jobs on the default ridge model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import allocation as AL
from mixcast.operators import attribution as A
from mixcast.operators import scenarios as SC
from mixcast.operators.design import time_split
from mixcast.operators.fit import fit
from mixcast.operators.score import predict
from mixcast.plans.common import design_and_ridge, load_panel, planning
from mixcast.plans.feature_jobs import saturated_panel
from mixcast.session import job_dir
from mixcast.sources.tables import read_table
from mixcast.spec import CHANNELS, DATE, SERIES, TARGET, label


def ridge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    return A.contributions(design, models)


def run_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridge_contributions(spark, data_dir)


def run_revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_decomposition(ridge_contributions(spark, data_dir))


def channel_roi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    roi = A.channel_roi(A.contributions(design, models), design)
    return roi.select(SERIES, "channel", "spend", "contribution", "roas", "roi_pct", "cpa", F.col("rank").cast("int"))


def run_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_roi_table(spark, data_dir)


def run_coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from mixcast.operators.fit import model_terms

    design, models = design_and_ridge(spark, data_dir)
    return A.coefficient_importance(model_terms(models))


def run_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    return A.permutation_importance(design.where(~F.col("is_train")), models)


def run_contribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.contribution_waterfall(ridge_contributions(spark, data_dir))


def run_contribution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.contribution_trend(ridge_contributions(spark, data_dir))


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    design, models = design_and_ridge(spark, data_dir)
    pred = predict(design, models).select(SERIES, DATE, "is_train", F.col(TARGET).alias("actual"), "predicted")
    return A.residuals(pred)


def run_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_table(spark, data_dir)


def run_operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    design, _ = design_and_ridge(spark, data_dir)
    return AL.operating_point(design)


def run_score_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's latest week's channel mix scored with other features at their means."""
    return AL.latest_mix(planning(spark, data_dir), load_panel(spark, data_dir, CHANNELS))


def allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.optimize_plans(read_table(spark, data_dir, "budget_plans"), planning(spark, data_dir))


def run_optimize_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate every budget plan; infeasible plans are written with their reason."""
    out = job_dir(spark, "optimize_budget")
    allocations(spark, data_dir).write.mode("overwrite").parquet(f"{out}/allocations")
    a = spark.read.parquet(f"{out}/allocations")
    a.where(~F.col("feasible")).select("plan_id", SERIES, "reason", "requested_at").distinct().write.mode(
        "overwrite").parquet(f"{out}/infeasible")
    return a.select("plan_id", SERIES, "channel", "spend", "feasible", "predicted_revenue", "baseline_revenue",
                    "improvement_pct")


def run_budget_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.budget_frontier(planning(spark, data_dir))


def run_marginal_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.marginal_roas(planning(spark, data_dir))


def run_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.allocation_summary(allocations(spark, data_dir)).select(
        "plan_id", "channel", "spend", "share_pct", F.col("rank").cast("int"))


def run_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.sensitivity(planning(spark, data_dir))


def run_channel_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel returns from a ridge model on the six carried-over, saturated channels."""
    from mixcast.session import materialize

    sat = [f"{c}_saturated" for c in CHANNELS]
    # The design feeds both the fit and the summed returns: write it once.
    design = materialize(time_split(saturated_panel(load_panel(spark, data_dir, (*CHANNELS, TARGET))), sat),
                         spark, "saturated_design")
    models = fit(design.where("is_train"), "ridge", features=sat)
    slopes = F.array(*[F.col("coefs")[j] / F.col("scales")[j] for j in range(len(sat))])
    j = design.join(models.select(SERIES, slopes.alias("_sl")), SERIES)
    parts = F.array(*[F.struct(F.lit(label(c)).alias("channel"), F.col(c).alias("_x"),
                               (F.col("_sl")[i] * F.col(f"{c}_saturated")).alias("_c"))
                      for i, c in enumerate(CHANNELS)])
    long = j.select(SERIES, F.inline(parts))
    agg = long.groupBy(SERIES, "channel").agg(F.sum("_x").alias("spend"), F.sum("_c").alias("contribution"))
    return agg.withColumn("roas", F.when(F.col("spend") > 0, F.col("contribution") / F.col("spend"))
                          .otherwise(F.lit(0.0)))


def checked_plans(spark: SparkSession, data_dir: str, out: str, kinds=None) -> DataFrame:
    """The scenario plans (of some ``kinds``) in canonical form; those that cannot be scored are written to
    ``<out>/rejected`` with their reason."""
    from mixcast.session import materialize

    norm = SC.normalize_plans(read_table(spark, data_dir, "scenario_plans"))
    norm = materialize(norm if kinds is None else norm.where(F.col("kind_norm").isin(list(kinds))), spark, "scenario_plans")
    norm.where(F.col("reason").isNotNull()).select("scenario_id", "name", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    return norm


def _scenarios(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    plans = checked_plans(spark, data_dir, job_dir(spark, f"scenario_{kind}"), (kind,))
    return SC.score_scenarios(planning(spark, data_dir), plans, (kind,), normalized=True)


def run_scenario_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenarios(spark, data_dir, "custom")


def run_scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.baseline_scenario(planning(spark, data_dir))


def run_scenario_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenarios(spark, data_dir, "proportional")


def run_scenario_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenarios(spark, data_dir, "focus")


def run_scenario_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenarios(spark, data_dir, "reallocation")


def scenario_comparison_table(spark: SparkSession, data_dir: str, normalized: DataFrame | None = None) -> DataFrame:
    """Every valid plan scored for every unit and compared with the unit's first scenario."""
    plan = planning(spark, data_dir)
    plans = read_table(spark, data_dir, "scenario_plans")
    norm = SC.normalize_plans(plans) if normalized is None else normalized
    scored = SC.baseline_scenario(plan).unionByName(
        SC.score_scenarios(plan, norm, ("proportional", "focus", "reallocation", "custom"), normalized=True))
    return SC.compare_scenarios(scored, plans)


def run_scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if job: writes rejected plans and the comparison table, returns the comparison."""
    out = job_dir(spark, "scenario_comparison")
    norm = checked_plans(spark, data_dir, out)
    if norm.where(F.col("reason").isNull()).limit(1).count() == 0:
        raise ValueError("no valid scenario plan")
    scenario_comparison_table(spark, data_dir, norm).write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def run_saturation_aware_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate every budget plan on each unit's carried-over, saturated response curves."""
    from mixcast.operators import response as RS

    from mixcast.session import materialize

    sat = [f"{c}_saturated" for c in CHANNELS]
    panel = materialize(saturated_panel(load_panel(spark, data_dir, (*CHANNELS, TARGET))), spark, "saturated_panel")
    design = time_split(panel, sat)
    models = materialize(fit(design.where("is_train"), "ridge", features=sat), spark, "saturated_models")
    curves = RS.curve_parameters(panel, models)
    requests = AL.plan_requests(read_table(spark, data_dir, "budget_plans"), planning(spark, data_dir))
    return RS.saturation_aware_allocation(requests, curves, RS.zero_spend_base(models))


def run_red_flag_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning signs of each unit's ridge model, one row per raised flag."""
    from mixcast.operators.diagnostics import red_flags
    from mixcast.operators.fit import model_terms
    from mixcast.operators.score import evaluate

    design, models = design_and_ridge(spark, data_dir)
    scored = predict(design, models).withColumn("actual", F.col(TARGET))
    train_m = evaluate(scored.where("is_train"))
    test_m = evaluate(scored.where(~F.col("is_train")))
    return red_flags(model_terms(models), train_m, test_m)


def run_coefficient_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS significance of each channel's coefficient per unit, from training moments."""
    from mixcast.operators.diagnostics import coefficient_significance
    from mixcast.operators.fit import fit_moments

    design, _ = design_and_ridge(spark, data_dir)
    return coefficient_significance(fit_moments(design.where("is_train")))
