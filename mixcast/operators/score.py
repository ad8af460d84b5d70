"""Scoring with the model table: predictions, hold-out metrics and point requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.operators.fit import prediction
from mixcast.spec import FEATURES, SERIES

MODEL_COLUMNS = ("intercept", "coefs", "means", "scales")


def predict(
    rows: DataFrame,
    models: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = (SERIES,),
    out: str = "predicted",
) -> DataFrame:
    """Join each row to its model on ``keys`` and add the prediction (inner join)."""
    m = models.select(*keys, *MODEL_COLUMNS)
    return rows.join(m, list(keys), "inner").withColumn(out, prediction(features)).drop(*MODEL_COLUMNS)


def finite(c: Column) -> Column:
    """NULL for NaN and infinities."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def r2_from(sse: Column, sst: Column, n: Column) -> Column:
    """R² from sums of squares; 1 if both are 0, 0 if only ``sst`` is, NULL below 2 rows."""
    return F.when(n < 2, F.lit(None).cast("double")).when((sse == 0) & (sst == 0), F.lit(1.0)).when(
        sst == 0, F.lit(0.0)).otherwise(F.lit(1.0) - sse / sst)


def evaluate(
    scored: DataFrame,
    keys: Sequence[str] = (SERIES,),
    actual: str = "actual",
    predicted: str = "predicted",
    mape_floor: float | None = 1.0,
) -> DataFrame:
    """``n_test, r2, rmse, mae, mape`` per group; MAPE divides by ``max(actual, floor)``.

    ``mape_floor=None`` divides by the actual value itself.
    """
    e = F.col(actual) - F.col(predicted)
    den = F.col(actual) if mape_floor is None else F.greatest(F.col(actual), F.lit(float(mape_floor)))
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_test"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.try_divide(F.abs(e), den)).alias("_ape"),
    )
    return error_metrics(agg, keys)


def error_metrics(sums: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """``n_test, r2, rmse, mae, mape`` from each group's sums and means of errors; not finite ones are NULL."""
    return sums.select(
        *keys, "n_test",
        finite(r2_from(F.col("_sse"), F.col("_sst"), F.col("n_test"))).alias("r2"),
        finite(F.sqrt("_mse")).alias("rmse"),
        finite(F.col("mae")).alias("mae"),
        finite(F.lit(100.0) * F.col("_ape")).alias("mape"),
    )


def adjusted_r2(r2: Column, n: Column, p: int) -> Column:
    """``1 - (1 - r2)(n - 1)/(n - p - 1)`` when ``n > p + 1``, else ``r2``."""
    return F.when(n > p + 1, F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - p - 1)).otherwise(r2)


def predict_requests(
    requests: DataFrame,
    models: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = (SERIES,),
    fill: str = "zero",
) -> DataFrame:
    """Score feature-map requests; unknown keys are ignored.

    Absent features are raw 0 (``fill="zero"``) or the training mean
    (``fill="mean"``).  Requests with a NULL or empty map, or for a unit
    without a model, are ``rejected`` with a ``reason`` and a NULL prediction.
    """
    if fill not in ("zero", "mean"):
        raise ValueError(f"fill must be 'zero' or 'mean', got {fill!r}")
    m = models.select(*keys, *MODEL_COLUMNS, F.lit(True).alias("_has_model"))
    joined = requests.join(m, list(keys), "left")
    vals = {f: F.coalesce(F.try_element_at(F.col("features"), F.lit(f)),
                          F.lit(0.0) if fill == "zero" else F.col("means")[j])
            for j, f in enumerate(features)}
    pred = F.col("intercept")
    for j, f in enumerate(features):
        pred = pred + F.col("coefs")[j] * ((vals[f] - F.col("means")[j]) / F.col("scales")[j])
    reason = (F.when(F.col("features").isNull(), F.lit("no_features"))
              .when(F.size("features") == 0, F.lit("empty_features"))
              .when(F.col("_has_model").isNull(), F.lit("no_model")))
    return joined.select(
        "request_id", *keys,
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(reason.isNull(), pred).alias("predicted"),
        reason.alias("reason"),
    )
