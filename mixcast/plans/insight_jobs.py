"""Planning insights: monthly performance, cross-channel halo effects and budget-cut plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.operators import allocation as AL
from mixcast.operators.design import time_split
from mixcast.operators.fit import fit, model_terms, solve_models
from mixcast.plans.common import load_panel, planning
from mixcast.spec import CHANNELS, DATE, FEATURES, SERIES, label

# Interaction pairs of offline and digital media whose joint effect is measured.
HALO_PAIRS = (("tv_spend", "digital_spend"), ("tv_spend", "search_spend"))


def monthly_performance(panel: DataFrame) -> DataFrame:
    """Per unit and calendar month: revenue, media spend, return on spend and each channel's spend share.

    Sums skip NULLs; ``roas`` and shares are NULL when the month's spend is not positive.
    """
    month = F.trunc(F.col(DATE), "month").alias("month")
    spend = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHANNELS[1:]), F.coalesce(F.col(CHANNELS[0]), F.lit(0.0)))
    agg = panel.groupBy(SERIES, month).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("revenue").alias("revenue"),
        F.sum(spend).alias("spend"),
        *[F.sum(c).alias(f"_{label(c)}") for c in CHANNELS],
    )
    pos = F.col("spend") > 0
    return agg.select(
        SERIES, "month", "n_weeks", "revenue", "spend",
        F.when(pos, F.col("revenue") / F.col("spend")).alias("roas"),
        *[F.when(pos, F.coalesce(F.col(f"_{label(c)}"), F.lit(0.0)) / F.col("spend")).alias(f"share_{label(c)}")
          for c in CHANNELS])


def run_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly executive summary rows per unit from the clean panel."""
    return monthly_performance(load_panel(spark, data_dir, (*CHANNELS, "revenue")))


def run_halo_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-channel effects: a ridge model per unit with TV x digital and TV x search interactions.

    Positive interaction coefficients mean amplification (TV awareness lifts
    digital response), negative ones substitution.
    """
    names = [f"interact_{label(a)}_{label(b)}" for a, b in HALO_PAIRS]
    feats = (*FEATURES, *names)
    panel = load_panel(spark, data_dir, (*FEATURES, "revenue")).withColumns(
        {n: F.col(a) * F.col(b) for n, (a, b) in zip(names, HALO_PAIRS)})
    design = time_split(panel, feats)
    terms = model_terms(fit(design.where("is_train"), "ridge", features=feats), feats)
    return terms.where(F.col("feature").isin(names)).select(
        SERIES, "feature", "coef", "slope",
        F.when(F.col("coef") > 0, F.lit("amplification")).when(F.col("coef") < 0, F.lit("substitution"))
        .otherwise(F.lit("none")).alias("effect"))


CUT_FRACTION = 0.3


def run_budget_cut_plans(spark: SparkSession, data_dir: str, cut: float = CUT_FRACTION) -> DataFrame:
    """Baseline, proportional cut and optimised cut of each unit's average weekly media spend.

    The optimised plan spends ``(1 - cut)`` of the base total with each channel
    between 0 and its base spend, cutting the channels with the lowest return
    per unit of spend first.  One row per (unit, plan) with the change against
    the baseline.
    """
    plan = planning(spark, data_dir)
    k = 1.0 - float(cut)
    base_total = sum((F.col(f"base_{label(c)}") for c in CHANNELS[1:]), F.col(f"base_{label(CHANNELS[0])}"))
    long = plan.select(SERIES, "yhat_base", (F.lit(k) * base_total).alias("B"),
                       F.inline(AL.channel_entries(plan))).withColumns({"lo": F.lit(0.0), "hi": F.col("base")})
    filled = AL.greedy_fill(long, [SERIES])
    opt = filled.groupBy(SERIES).agg(
        F.sum("spend").alias("total_spend"),
        F.first("yhat_base").alias("_yb"),
        F.sum(F.col("slope") * (F.col("spend") - F.col("base"))).alias("_gain"),
        F.sum(F.col("slope") * F.col("base")).alias("_sb"),
        F.sum("base").alias("_bt"))
    rows = opt.select(
        SERIES,
        F.array(
            F.struct(F.lit("baseline").alias("plan"), F.col("_bt").alias("total_spend"), F.col("_yb").alias("rev")),
            F.struct(F.lit("proportional_cut").alias("plan"), (F.lit(k) * F.col("_bt")).alias("total_spend"),
                     (F.col("_yb") + F.lit(k - 1.0) * F.col("_sb")).alias("rev")),
            F.struct(F.lit("optimized_cut").alias("plan"), F.col("total_spend").alias("total_spend"),
                     (F.col("_yb") + F.col("_gain")).alias("rev"))).alias("_p"))
    out = rows.select(SERIES, F.inline("_p")).withColumnRenamed("rev", "predicted_revenue")
    first = F.first(F.when(F.col("plan") == "baseline", F.col("predicted_revenue")), ignorenulls=True).over(
        Window.partitionBy(SERIES))
    return out.withColumn("vs_baseline_pct", F.when(first == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("predicted_revenue") - first) / F.abs(first)))


# Thresholds for continuing a new channel: return per unit of spend, share of
# cross-validation folds with a positive coefficient, and saturation level.
NEW_CHANNEL_MIN_ROAS = 1.5
NEW_CHANNEL_MIN_STABILITY = 0.8
NEW_CHANNEL_MAX_SATURATION = 0.8


def evaluate_new_channel(panel: DataFrame, channel: str = "podcast_spend") -> DataFrame:
    """Judge a newly adopted channel per unit.

    Uses the weeks where the channel and the ten default features are all
    present: a ridge model with the channel as an eleventh feature gives its
    return per unit of spend (``slope``); ridge refits on expanding-window
    folds give the share of folds where its coefficient is positive; the mean
    exponential saturation of its carried-over spend says how much room is
    left.  ``verdict`` is 'continue' when all three pass their thresholds.
    """
    from mixcast.operators import tuning as TU
    from mixcast.operators.carryover import adstock_geometric
    from mixcast.operators.saturation import saturate

    feats = (*FEATURES, channel)
    j = len(FEATURES)
    design = time_split(panel, feats)
    models = fit(design.where("is_train"), "ridge", features=feats)
    slope = models.select(SERIES, (F.col("coefs")[j] / F.col("scales")[j]).alias("slope"),
                          F.col("n_train"))
    fm = TU.fold_moments(TU.mark_folds(design), feats)
    fold_models = solve_models(fm.withColumns({"model_type": F.lit("ridge"), "alpha": F.lit(1.0),
                                               "l1_ratio": F.lit(0.0)}))
    stability = fold_models.groupBy(SERIES).agg(
        F.avg((F.col("coefs")[j] > 0).cast("double")).alias("positive_fold_share"),
        F.count(F.lit(1)).alias("n_folds"))
    sat_col = f"{channel}_saturated"
    adopted = panel.where(F.col(channel).isNotNull())
    sat = saturate(adstock_geometric(adopted, columns=(channel,)), "exponential", columns=(channel,)).groupBy(
        SERIES).agg(F.avg(sat_col).alias("saturation_level"), F.count(F.lit(1)).alias("n_weeks"))
    out = slope.join(stability, SERIES, "left").join(sat, SERIES, "left")
    ok = ((F.col("slope") > NEW_CHANNEL_MIN_ROAS)
          & (F.coalesce("positive_fold_share", F.lit(0.0)) >= NEW_CHANNEL_MIN_STABILITY)
          & (F.coalesce("saturation_level", F.lit(1.0)) < NEW_CHANNEL_MAX_SATURATION))
    return out.select(SERIES, "n_weeks", "n_train", "slope", "positive_fold_share", "n_folds", "saturation_level",
                      F.when(ok, F.lit("continue")).otherwise(F.lit("review")).alias("verdict"))


def run_new_channel_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the podcast channel for every unit that has adopted it."""
    panel = load_panel(spark, data_dir, (*FEATURES, "podcast_spend", "revenue"))
    return evaluate_new_channel(panel, "podcast_spend")
