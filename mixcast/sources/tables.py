"""Declared schemas of the planning tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEDIA_WEEKS = _struct(
    ("series_id", _L), ("week_start", T.DateType()),
    ("tv_spend", _D), ("radio_spend", _D), ("digital_spend", _D), ("social_spend", _D),
    ("search_spend", _D), ("print_spend", _D), ("podcast_spend", _D),
    ("price_index", _D), ("competitor_spend", _D), ("holiday_flag", T.IntegerType()),
    ("seasonality", _D), ("revenue", _D), ("delivered_at", _TS), ("source_file", _S),
)

SPEND_LINES = _struct(
    ("line_id", _L), ("series_id", _L), ("market_id", _L), ("channel", _S),
    ("spend_date", T.DateType()), ("amount", _D), ("impressions", _L), ("campaign", _S),
    ("booked_at", _TS), ("source", _S),
)

PLAN_UNITS = _struct(
    ("series_id", _L), ("market_id", _L), ("brand", _S), ("category", _S), ("currency", _S),
    ("first_week", T.DateType()), ("is_active", T.BooleanType()), ("created_at", _TS),
)

MARKETS = _struct(
    ("market_id", _L), ("market_code", _S), ("market_name", _S), ("country_code", _S),
    ("currency", _S), ("time_zone", _S), ("population", _L), ("launched_on", T.DateType()),
)

CHANNEL_OVERRIDES = _struct(
    ("series_id", _L), ("channel", _S), ("decay", _D), ("saturation", _D), ("method", _S),
    ("updated_at", _TS),
)

BUDGET_PLANS = _struct(
    ("plan_id", _L), ("series_id", _L), ("total_budget", _D),
    ("bounds", T.ArrayType(_struct(("channel", _S), ("lo", _D), ("hi", _D)))),
    ("requested_at", _TS),
)

SCORE_REQUESTS = _struct(
    ("request_id", _L), ("series_id", _L), ("features", T.MapType(_S, _D)), ("received_at", _TS),
)

SCENARIO_PLANS = _struct(
    ("scenario_id", _L), ("name", _S), ("description", _S), ("kind", _S), ("multiplier", _D),
    ("focus_channel", _S), ("focus_multiplier", _D), ("other_multiplier", _D),
    ("from_channel", _S), ("to_channel", _S), ("transfer_pct", _D),
    ("allocation", T.ArrayType(_struct(("channel", _S), ("spend", _D)))),
)

MODEL_SPECS = _struct(
    ("spec_id", _L), ("model_type", _S), ("alpha", _D), ("l1_ratio", _D), ("test_size", _D),
    ("n_splits", T.IntegerType()),
)

SCHEMAS = {
    "media_weeks": MEDIA_WEEKS,
    "spend_lines": SPEND_LINES,
    "plan_units": PLAN_UNITS,
    "markets": MARKETS,
    "channel_overrides": CHANNEL_OVERRIDES,
    "budget_plans": BUDGET_PLANS,
    "score_requests": SCORE_REQUESTS,
    "scenario_plans": SCENARIO_PLANS,
    "model_specs": MODEL_SPECS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one planning table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
