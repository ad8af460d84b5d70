"""Column roles and model defaults shared by every operator."""

from __future__ import annotations

SERIES = "series_id"
DATE = "week_start"
TARGET = "revenue"

# Channel labels in their canonical order; wide panel columns add ``_spend``.
CHANNEL_LABELS = ("tv", "radio", "digital", "social", "search", "print")
ALL_CHANNEL_LABELS = CHANNEL_LABELS + ("podcast",)
CHANNELS = tuple(f"{c}_spend" for c in CHANNEL_LABELS)
ALL_CHANNELS = tuple(f"{c}_spend" for c in ALL_CHANNEL_LABELS)

# Control variables of the default model.
CONTROLS = ("seasonality", "price_index", "competitor_spend", "holiday_flag")

# The ten default model features: six channels, then four controls.
FEATURES = CHANNELS + CONTROLS

# Default geometric carry-over decay per channel (any other channel: 0.5).
DEFAULT_DECAY = {
    "tv_spend": 0.7,
    "radio_spend": 0.5,
    "digital_spend": 0.3,
    "social_spend": 0.4,
    "search_spend": 0.2,
    "print_spend": 0.6,
}
FALLBACK_DECAY = 0.5

# Default saturation parameter ``s`` per channel (any other channel: 0.0003).
DEFAULT_SATURATION = {
    "tv_spend": 0.0001,
    "radio_spend": 0.0003,
    "digital_spend": 0.0002,
    "social_spend": 0.0004,
    "search_spend": 0.0005,
    "print_spend": 0.0002,
}
FALLBACK_SATURATION = 0.0003

# Default penalties per model type.
DEFAULT_ALPHA = {"ridge": 1.0, "lasso": 0.1, "elasticnet": 0.1, "ols": 0.0}
DEFAULT_L1_RATIO = 0.5
DEFAULT_TEST_SIZE = 0.2
DEFAULT_FOLDS = 5
MODEL_TYPES = ("ols", "ridge", "lasso", "elasticnet")

# Calendar feature columns, in output order.
CALENDAR_COLUMNS = (
    "week_of_year", "month", "quarter", "year",
    "sin_week", "cos_week", "sin_month", "cos_month",
)

# Default ridge penalty grid for time-series cross-validation.
RIDGE_ALPHA_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
LASSO_ALPHA_GRID = (0.0001, 0.001, 0.01, 0.1, 1.0)
ELASTICNET_ALPHA_GRID = (0.001, 0.01, 0.1, 1.0)
ELASTICNET_L1_GRID = (0.1, 0.3, 0.5, 0.7, 0.9)

# Coefficients below this magnitude count as inactive.
ACTIVE_TOL = 1e-10


def label(channel_column: str) -> str:
    """``tv_spend`` -> ``tv``."""
    return channel_column[: -len("_spend")] if channel_column.endswith("_spend") else channel_column


def decay_for(channel_column: str) -> float:
    return DEFAULT_DECAY.get(channel_column, FALLBACK_DECAY)


def saturation_for(channel_column: str) -> float:
    return DEFAULT_SATURATION.get(channel_column, FALLBACK_SATURATION)
