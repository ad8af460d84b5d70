"""Jobs on the response model: curves, monthly attribution, budget splits and training with a unit's own settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.functions.labels import canonical_label
from mixcast.operators import response_model as R
from mixcast.operators.carryover import adstock_geometric, adstock_with_settings, channel_settings
from mixcast.operators.fit import fit, model_terms
from mixcast.operators.lines import campaign_shares, current_lines, monthly_campaign_spend
from mixcast.operators.score import evaluate, predict
from mixcast.plans.common import load_design
from mixcast.session import job_dir, materialize
from mixcast.shipping import ensure_shipped
from mixcast.sources.tables import read_table
from mixcast.spec import CHANNEL_LABELS, CHANNELS, CONTROLS, DATE, SERIES, TARGET, decay_for, label, saturation_for

#: Raised budgets of a peak plan, as multiples of what was spent in peak weeks.
PEAK_BUDGETS = (1.0, 1.25, 1.5, 2.0)


def fitted(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows with responses and their ridge models, each written once as several branches read them."""
    spark = rows.sparkSession
    rows = materialize(rows, spark, f"{name}_rows")
    return rows, materialize(fit(rows.where("is_train"), "ridge", features=R.RESPONSE_FEATURES), spark, f"{name}_models")


def default_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return fitted(R.response_rows(adstock_geometric(load_design(spark, data_dir))), "response")


def run_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's diminishing-returns curve per channel, written as a table."""
    out = f"{job_dir(spark, 'response_curves')}/curves"
    R.response_curves(*default_model(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def run_monthly_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue each channel brought against zero spend, the base that remains, and channel returns."""
    rows, models = default_model(spark, data_dir)
    scored = predict(rows, models, R.RESPONSE_FEATURES).join(
        models.select(SERIES, *[R.slope(i).alias(f"{c}_effect") for i, c in enumerate(CHANNELS)]), SERIES)
    brought = {c: F.col(f"{c}_effect") * F.col(f"{c}_response") for c in CHANNELS}
    monthly = scored.groupBy(SERIES, F.trunc(DATE, "month").alias("month")).agg(
        F.sum("predicted").alias("total"), F.sum(F.col("predicted") - sum(brought.values())).alias("base"),
        *[F.sum(brought[c]).alias(label(c)) for c in CHANNELS], *[F.sum(c).alias(c) for c in CHANNELS])
    nothing = F.lit(None).cast("double")
    parts = F.array(*[F.struct(F.lit(n).alias("component"), F.col(n).alias("attributed_revenue"), spend.alias("spend"))
                      for n, spend in [*((label(c), F.col(c)) for c in CHANNELS), ("base", nothing)]])
    long = monthly.select(SERIES, "month", "total", F.inline(parts))
    got, spend = F.col("attributed_revenue"), F.col("spend")
    returns = long.withColumn("roas", F.when(spend > 0, got / spend).when(spend.isNotNull(), 0.0))
    order = Window.partitionBy(SERIES, "month").orderBy(F.desc_nulls_last("roas"), "component")
    out = f"{job_dir(spark, 'monthly_revenue_attribution')}/report"
    returns.select(
        SERIES, "month", "component", "attributed_revenue", F.when(F.col("total") != 0, 100 * got / F.col("total")).alias("share_pct"),
        "spend", "roas", F.when(spend > 0, 100 * (got - spend) / spend).when(spend.isNotNull(), 0.0).alias("roi_pct"),
        F.when(spend.isNotNull(), F.row_number().over(order)).alias("rank"),
    ).write.parquet(out)
    return spark.read.parquet(out)


def run_campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue each campaign brought: a channel's monthly attributed revenue shared by campaign spend."""
    brought = run_monthly_revenue_attribution(spark, data_dir).where("component <> 'base'").select(
        SERIES, "month", F.col("component").alias("channel"), "attributed_revenue")
    lines = current_lines(read_table(spark, data_dir, "spend_lines"))
    return campaign_shares(brought, materialize(monthly_campaign_spend(lines), spark, "campaign_spend"))


def run_roas_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's channel returns against the median and ranks of its product category."""
    rows, models = default_model(spark, data_dir)
    curves = R.response_curves(rows, models).select(SERIES, "channel", "effect", "saturation")
    sums = rows.groupBy(SERIES).agg(*[F.sum(c).alias(c) for c in (*CHANNELS, *R.RESPONSES)])
    entries = F.array(*[F.struct(F.lit(label(c)).alias("channel"), F.col(c).alias("spend"), F.col(r).alias("response"))
                        for c, r in zip(CHANNELS, R.RESPONSES, strict=True)])
    name = F.lower(F.regexp_replace("category", r"(?U)\A\s+|\s+\z", ""))
    units = read_table(spark, data_dir, "plan_units").select(SERIES, F.when(name != "", name).alias("category"))
    returns = sums.select(SERIES, F.inline(entries)).where("spend > 0").join(curves, [SERIES, "channel"]).select(
        SERIES, "channel", (F.col("effect") * F.col("response") / F.col("spend")).alias("roas"), "saturation")
    lines = materialize(returns.join(units, SERIES, "left"), spark, "channel_roas")
    ranked = R.peer_ranks(lines.where("category IS NOT NULL"), ["category", "channel"], "roas")
    return ranked.unionByName(lines.where("category IS NULL"), allowMissingColumns=True).select(
        SERIES, "channel", "category", "roas", "saturation", "n_peers", F.col("median").alias("median_roas"),
        (F.col("roas") - F.col("median")).alias("vs_median"), "rank")


def run_market_budget_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share each market's present media budget among its active units and channels where it earns most."""
    units = read_table(spark, data_dir, "plan_units").where("is_active").select(SERIES, "market_id", "currency")
    keys = ["market_id", "currency"]
    lines = run_response_curves(spark, data_dir).drop("marginal_return").join(units, SERIES).withColumn(
        "current_spend", F.greatest("weekly_spend", F.lit(0.0)))
    lines = materialize(lines, spark, "market_lines")
    budgets = lines.groupBy(*keys).agg(F.sum("current_spend").alias("budget"))
    ordered = materialize(R.funding_order(lines, keys).join(budgets, keys), spark, "market_order")
    plan = materialize(R.split_budget(ordered, keys, "budget", F.col("current_spend")), spark, "market_plan")
    gain, k = F.col("gain"), F.col("k")
    better = plan.groupBy(*keys).agg(F.greatest(
        F.sum(R.earned(gain, k, F.col("planned_spend")) - R.earned(gain, k, F.col("current_spend"))), F.lit(0.0)).alias("group_gain"))
    return plan.join(better, keys).select(
        SERIES, "channel", *keys, "current_spend", "planned_spend", "marginal_return", "group_gain")


def run_peak_season_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel mix for October to December: season effect and the best split of present and raised budgets."""
    rows, models = default_model(spark, data_dir)
    curves = R.response_curves(rows, models).drop("marginal_return")
    in_peak = F.month(DATE) >= 10
    season = rows.groupBy(SERIES).agg(
        F.max(in_peak).alias("has_peak"), *[F.avg(F.when(in_peak, F.col(c))).alias(label(c)) for c in CHANNELS],
        *[(F.avg(F.when(in_peak, F.col(c))) - F.avg(c)).alias(c) for c in CONTROLS]).where("has_peak")
    effect = sum(R.slope(len(CHANNELS) + i) * F.col(c) for i, c in enumerate(CONTROLS))
    spends = F.array(*[F.struct(F.lit(n).alias("channel"), F.col(n).alias("current_spend")) for n in CHANNEL_LABELS])
    total = sum(F.greatest(n, F.lit(0.0)) for n in CHANNEL_LABELS)
    peaks = season.join(models, SERIES).select(SERIES, effect.alias("season_effect"), total.alias("weekly"), F.inline(spends))
    ordered = R.funding_order(curves.join(peaks, [SERIES, "channel"]), [SERIES])
    ordered = ordered.withColumn("budget_multiplier", F.explode(F.array(*map(F.lit, PEAK_BUDGETS)))).withColumn(
        "budget", F.col("budget_multiplier") * F.col("weekly"))
    keys = [SERIES, "budget_multiplier"]
    as_now = F.col("budget_multiplier") * F.greatest("current_spend", F.lit(0.0))
    plan = R.split_budget(materialize(ordered, spark, "peak_order"), keys, "budget", as_now)
    best = F.sum(R.earned(F.col("gain"), F.col("k"), F.col("planned_spend"))).over(Window.partitionBy(*keys))
    return plan.select(
        *keys, "channel", "current_spend", "planned_spend", "marginal_return", "season_effect",
        (F.col("base_revenue") + F.col("season_effect") + best).alias("predicted_revenue"))


def unusable_overrides(overrides: DataFrame) -> DataFrame:
    """Labelled override rows of which a value is ignored, with the ``reason``."""
    reason = F.concat_ws(
        ", ", F.when(F.col("label").isNull() | ~F.col("label").isin(list(CHANNEL_LABELS)), "not a modelled channel"),
        F.when(~F.col("decay").between(0.0, 1.0), "decay outside 0 to 1"), F.when(F.col("saturation") <= 0, "saturation not above 0"))
    return overrides.withColumn("reason", reason).where("reason <> ''")


def run_unit_settings_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of each unit's response model with its own carry-over and saturation, and with defaults.

    Writes the models with the settings used, and the overrides that could not be used.
    """
    ensure_shipped(spark)
    out = job_dir(spark, "unit_settings_training")
    overrides = materialize(read_table(spark, data_dir, "channel_overrides").withColumn("label", canonical_label(F.col("channel"))),
                            spark, "labelled_overrides")
    unusable_overrides(overrides).write.parquet(f"{out}/unusable_overrides")
    settings = materialize(channel_settings(overrides), spark, "channel_settings")
    defaults = {c: F.lit(saturation_for(c)) for c in CHANNELS}
    usual = F.coalesce(*[F.when(F.col("channel_column") == c, (F.col("decay") == decay_for(c)) & (F.col("saturation") == saturation_for(c)))
                         for c in CHANNELS]) & (F.col("method") == "geometric")
    wide = settings.groupBy(SERIES).agg(
        F.count_if(~usual).cast("int").alias("n_own"),
        *[F.max(F.when(F.col("channel_column") == c, F.col("saturation"))).alias(f"{c}_saturation") for c in CHANNELS])

    design = materialize(load_design(spark, data_dir), spark, "design")
    # Weibull carry-over without decay is the spend itself, as geometric carry-over without decay is.
    usable = settings.withColumn("method", F.when(F.col("decay") == 0, "geometric").otherwise(F.col("method")))
    own_rows = adstock_with_settings(design, usable).join(wide, SERIES, "left")
    rates = {c: 10_000 * F.coalesce(f"{c}_saturation", defaults[c]) for c in CHANNELS}
    own, own_models = fitted(R.response_rows(own_rows, rates), "own_response")
    base, base_models = fitted(R.response_rows(adstock_geometric(design)), "response")
    model_terms(own_models, R.RESPONSE_FEATURES).join(
        settings.withColumn("feature", F.concat("channel_column", F.lit("_response"))).drop("channel_column"), [SERIES, "feature"], "left"
    ).write.parquet(f"{out}/model")

    def accuracy(rows: DataFrame, models: DataFrame) -> DataFrame:
        return evaluate(predict(rows.where("NOT is_train"), models, R.RESPONSE_FEATURES).withColumn("actual", F.col(TARGET)))

    plain = accuracy(base, base_models).select(SERIES, *[F.col(m).alias(f"default_{m}") for m in ("r2", "rmse", "mape")])
    return accuracy(own, own_models).join(plain, SERIES).join(own_models.select(SERIES, "n_train"), SERIES).join(
        wide.select(SERIES, "n_own"), SERIES, "left").select(
        SERIES, F.coalesce("n_own", F.lit(0)).alias("n_own"), "n_train", "n_test", "r2", "rmse", "mape",
        "default_r2", "default_rmse", "default_mape")
