"""Jobs on stored models: train up to a date, score the weeks that arrive later, and read channel returns off the model.

The stored model holds each unit's coefficients and the bounds its channels were scaled with. Later weeks are
scaled with the same bounds, so neither they nor anything that arrives after them change a prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.functions.curves import CURVES_FROM_S
from mixcast.operators.carryover import adstock_geometric
from mixcast.operators.features import calendar_features
from mixcast.operators.fit import fit
from mixcast.operators.saturation import saturate, scaled, scaling_bounds
from mixcast.operators.score import predict
from mixcast.plans.common import default_panel
from mixcast.plans.model_jobs import TRAINING_FEATURES
from mixcast.session import job_dir, materialize
from mixcast.spec import CHANNELS, DATE, FEATURES, SERIES, TARGET, label, saturation_for

CUTOFF = "2024-07-01"
CARRIED = tuple(f"{c}_adstock" for c in CHANNELS)


def feature_rows(panel: DataFrame) -> DataFrame:
    """Rows with all channels and controls, carry-over and calendar features; revenue may be missing."""
    return calendar_features(adstock_geometric(panel.dropna(subset=list(FEATURES))))


def with_saturation(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Saturated carry-over by the bounds stored in ``models``; units without a model are left out."""
    bounds = models.select(SERIES, *[f"{a}_{end}" for a in CARRIED for end in ("low", "high")])
    return saturate(rows.join(models.select(SERIES), SERIES, "left_semi"), bounds=bounds)


def train_model(train: DataFrame) -> DataFrame:
    """One row per unit: the ridge model on all 30 training features with each channel's scaling bounds."""
    bounds = materialize(scaling_bounds(train, CARRIED), train.sparkSession, "scaling_bounds")
    return fit(saturate(train, bounds=bounds), "ridge", features=TRAINING_FEATURES).join(bounds, SERIES)


def trained_until(spark: SparkSession, data_dir: str, cutoff: str, job: str) -> tuple[DataFrame, DataFrame]:
    """All feature rows, and the model of the weeks before ``cutoff``, written as the job's model table."""
    rows = materialize(feature_rows(default_panel(spark, data_dir)), spark, "feature_rows")
    out = f"{job_dir(spark, job)}/model"
    train_model(training_weeks(rows, cutoff)).write.parquet(out)
    return rows, spark.read.parquet(out)


def training_weeks(rows: DataFrame, cutoff: str) -> DataFrame:
    return rows.where((F.col(DATE) < F.lit(cutoff).cast("date")) & F.col(TARGET).isNotNull())


def score_weeks(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Predicted and delivered revenue of feature rows; ``out_of_range`` marks carry-over that training never saw."""
    outside = [(F.col(a) < F.col(f"{a}_low")) | (F.col(a) > F.col(f"{a}_high")) for a in CARRIED]
    scored = predict(with_saturation(rows, models), models, TRAINING_FEATURES, out="predicted_revenue")
    return scored.select(
        SERIES, DATE, "predicted_revenue", F.col(TARGET).alias("actual_revenue"),
        (F.col(TARGET) - F.col("predicted_revenue")).alias("residual"), F.greatest(*outside).alias("out_of_range"))


def run_score_new_weeks(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train each unit on the weeks before ``cutoff``, store the model, and score the weeks from then on with it."""
    rows, models = trained_until(spark, data_dir, cutoff, "score_new_weeks")
    return score_weeks(rows.where(F.col(DATE) >= F.lit(cutoff).cast("date")), models)


def channel_returns(rows: DataFrame, models: DataFrame, increase: float = 0.1) -> DataFrame:
    """What each channel brought through its spend, carry-over and saturation, and what ``increase`` more would have.

    Present and raised spend are scaled with the same stored bounds, so an increase of 0 gains exactly 0.
    """
    curve = CURVES_FROM_S["exponential"]
    columns = []
    for c, a in zip(CHANNELS, CARRIED, strict=True):
        more = curve(scaled(F.col(a) * (1 + increase), F.col(f"{a}_low"), F.col(f"{a}_high")), saturation_for(c))
        gain = more - F.col(f"{c}_saturated")
        columns += [F.sum(x).alias(x) for x in (c, a, f"{c}_saturated")]
        columns += [F.sum(gain).alias(f"{c}_gain"), F.avg(gain).alias(f"{c}_mean_gain")]
    sums = with_saturation(rows, models).groupBy(SERIES).agg(*columns)

    def slope(feature: str) -> Column:
        i = TRAINING_FEATURES.index(feature)
        return F.col("coefs")[i] / F.col("scales")[i]

    entries = []
    for c, a in zip(CHANNELS, CARRIED, strict=True):
        direct = slope(c) * F.col(c) + slope(a) * F.col(a)
        entries.append(F.struct(
            F.lit(label(c)).alias("channel"), F.col(c).alias("spend"),
            (direct + slope(f"{c}_saturated") * F.col(f"{c}_saturated")).alias("contribution"),
            F.col(f"{c}_mean_gain").alias("saturation_gain"),
            (direct * increase + slope(f"{c}_saturated") * F.col(f"{c}_gain")).alias("extra_revenue")))
    returns = sums.join(models.select(SERIES, "coefs", "scales"), SERIES).select(SERIES, F.inline(F.array(*entries)))

    def per_spend(revenue: Column, spend: Column) -> Column:
        return F.when(spend > 0, revenue / spend).otherwise(0.0)

    return returns.select(
        SERIES, "channel", "spend", "contribution", per_spend(F.col("contribution"), F.col("spend")).alias("roas"),
        "saturation_gain", "extra_revenue", per_spend(F.col("extra_revenue"), F.col("spend") * increase).alias("marginal_roas"))


def run_full_channel_returns(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Returns of each channel over all its features in the stored training model, and those of a tenth more spend."""
    rows, models = trained_until(spark, data_dir, cutoff, "full_channel_returns")
    return channel_returns(training_weeks(rows, cutoff), models)
