"""Feature jobs on the clean panel: calendar, lags, rolling, shares, carry-over and saturation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import carryover as C
from mixcast.operators import features as FE
from mixcast.operators import saturation as S
from mixcast.plans.common import default_panel, load_panel
from mixcast.sources.tables import read_table
from mixcast.spec import CALENDAR_COLUMNS, CHANNELS, DATE, SERIES, label

KEY = (SERIES, DATE)


def _with(df: DataFrame, cols) -> DataFrame:
    return df.select(*KEY, *cols)


def run_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(FE.calendar_features(load_panel(spark, data_dir, ())), CALENDAR_COLUMNS)


def run_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [f"interact_{label(a)}_{label(b)}" for a, b in FE.default_pairs()]
    return _with(FE.interaction_features(load_panel(spark, data_dir, CHANNELS)), names)


def run_share_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(FE.share_features(load_panel(spark, data_dir, CHANNELS)), [f"share_{label(c)}" for c in CHANNELS])


def run_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(FE.log_features(load_panel(spark, data_dir, CHANNELS)), [f"{c}_log" for c in CHANNELS])


def run_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.complete_rows(default_panel(spark, data_dir))


def run_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"{c}_lag{k}" for c in CHANNELS for k in (1, 2, 4)]
    return _with(FE.lag_features(load_panel(spark, data_dir, CHANNELS)), cols)


def run_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"{c}_{s}{w}" for c in CHANNELS for w in (4, 8, 13) for s in ("ma", "std")]
    return _with(FE.rolling_features(load_panel(spark, data_dir, CHANNELS)), cols)


def run_feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default feature set: calendar, lags, rolling stats and shares, complete rows only."""
    return FE.feature_pipeline(default_panel(spark, data_dir))


def run_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column groups of the default feature set (calendar, lags, rolling, shares) plus interactions."""
    feats = FE.interaction_features(FE.feature_pipeline(load_panel(spark, data_dir)))
    rows = FE.feature_groups(feats.schema)
    return spark.createDataFrame(rows, "column string, group string, is_model_input boolean")


ADSTOCK_COLUMNS = [f"{c}_adstock" for c in CHANNELS]
SATURATED_COLUMNS = [f"{c}_saturated" for c in CHANNELS]


def run_adstock_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(C.adstock_geometric(load_panel(spark, data_dir, CHANNELS)), ADSTOCK_COLUMNS)


def run_adstock_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(C.adstock_weibull(load_panel(spark, data_dir, CHANNELS)), ADSTOCK_COLUMNS)


def run_adstock_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry-over with each unit's current override settings, defaults elsewhere."""
    from mixcast.functions.labels import canonical_label
    from mixcast.session import materialize
    from mixcast.shipping import ensure_shipped

    # Settings hold a few rows per unit: label them row by row (Arrow-batched)
    # and write the current settings once for the pivot and the Weibull check.
    ensure_shipped(spark)
    overrides = read_table(spark, data_dir, "channel_overrides").withColumn(
        "label", canonical_label(F.col("channel")))
    settings = materialize(C.channel_settings(overrides), spark, "channel_settings")
    return _with(C.adstock_with_settings(load_panel(spark, data_dir, CHANNELS), settings), ADSTOCK_COLUMNS)


def run_decay_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.decay_search(load_panel(spark, data_dir, (*CHANNELS, "revenue")))


def run_decay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    from mixcast.session import materialize

    panel = load_panel(spark, data_dir, (*CHANNELS, "revenue"))
    # Carry-over reads the decays twice; written once, the search does not run again.
    decays = materialize(C.decay_search(panel), spark, "decays")
    return _with(C.adstock_with_decays(panel, decays), ADSTOCK_COLUMNS)


def run_minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(S.minmax_normalize(load_panel(spark, data_dir, CHANNELS)), [f"{c}_norm" for c in CHANNELS])


def _saturate_raw(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return _with(S.saturate(load_panel(spark, data_dir, CHANNELS), method, use_adstock=False), SATURATED_COLUMNS)


def run_saturation_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saturate_raw(spark, data_dir, "exponential")


def run_saturation_hill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saturate_raw(spark, data_dir, "hill")


def run_saturation_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saturate_raw(spark, data_dir, "logistic")


def run_saturation_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saturate_raw(spark, data_dir, "power")


def saturated_panel(panel: DataFrame) -> DataFrame:
    """Geometric carry-over with default decays, then exponential saturation of it."""
    return S.saturate(C.adstock_geometric(panel), "exponential")


def run_saturation_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(saturated_panel(load_panel(spark, data_dir, CHANNELS)), SATURATED_COLUMNS)


def run_marginal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.marginal_returns(load_panel(spark, data_dir, CHANNELS))


def run_saturation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.saturation_levels(saturated_panel(load_panel(spark, data_dir, CHANNELS)))


