"""Refits of every unit on its panel as it stood after each earlier batch of deliveries.

Successive panels of a unit share nearly all their rows, so they are never written out: each unit's versions go
to one task, as they are, and the panels of its batches are built there a few at a time. A unit has at most
one version per week and batch; the result is one row per refit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.operators.features import calendar_features
from mixcast.operators.fit import MODEL_FIELDS, solve_system
from mixcast.operators.score import error_metrics
from mixcast.spec import (CALENDAR_COLUMNS, CHANNELS, CONTROLS, DATE, DEFAULT_ALPHA, DEFAULT_TEST_SIZE, SERIES, TARGET, decay_for,
                          saturation_for)

#: Rows of panels that a task builds at a time.
PANEL_ROWS = 20_000
ERROR_SUMS = ("_sse", "_sst", "_mse", "mae", "_ape")


def panels_as_of(week: np.ndarray, batch: np.ndarray, due: np.ndarray) -> np.ndarray:
    """For each batch of ``due`` and each week, the place of the version in force then (-1: none yet).

    Versions come from oldest to newest; ``week`` numbers the weeks from 0.
    """
    panels = np.full((len(due), week.max() + 1), -1)
    for i, (w, b) in enumerate(zip(week, batch, strict=True)):
        panels[due >= b, w] = i
    return panels


def _carried(spend: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Geometric carry-over along the weeks of several panels at once; weeks a panel lacks are passed over."""
    decay = np.array([decay_for(c) for c in CHANNELS])
    out, held = np.empty_like(spend), np.zeros((len(spend), len(CHANNELS)))
    for t in range(spend.shape[1]):
        held = np.where(present[:, t, None], spend[:, t] + decay * held, held)
        out[:, t] = held
    return np.where(present[..., None], out, np.nan)


def _saturated(x: np.ndarray) -> np.ndarray:
    """The exponential curve on values scaled by each panel's own range."""
    low = np.fmin.reduce(x, axis=1, keepdims=True)
    width = np.fmax.reduce(x, axis=1, keepdims=True) - low
    position = np.where(width == 0, x - low, (x - low) / np.where(width == 0, 1.0, width))
    return 1.0 - np.exp(-np.array([saturation_for(c) * 10_000 for c in CHANNELS]) * np.maximum(position, 0.0))


def _refit(x: np.ndarray, y: np.ndarray) -> dict | None:
    """Ridge model on a panel's complete rows but the last fifth, and the sums of its errors on those."""
    n = len(y) - int(np.ceil(DEFAULT_TEST_SIZE * len(y)))
    if n < 1:
        return None
    means, y_mean = x[:n].mean(axis=0), float(y[:n].mean())
    centred = x[:n] - means
    cov = centred.T @ centred / n
    coefs, scales, ok = solve_system("ridge", DEFAULT_ALPHA["ridge"], None, n, np.diag(cov), cov[np.triu_indices(len(cov), 1)],
                                     centred.T @ (y[:n] - y_mean) / n, means=means)
    actual = y[n:]
    error = actual - (y_mean + ((x[n:] - means) / scales) @ coefs)
    sums = (error @ error, len(actual) * actual.var(), np.mean(error**2), np.mean(np.abs(error)), np.mean(np.abs(error) / np.maximum(actual, 1.0)))
    return dict(zip(ERROR_SUMS, map(float, sums), strict=True)) | {
        "n_test": len(actual), "intercept": y_mean, "coefs": coefs, "means": means, "scales": scales, "converged": ok, "n_train": n}


def _refits(rows: pd.DataFrame) -> Iterator[dict]:
    """Refits of one unit after each of its batches but the last."""
    rows = rows.sort_values("_age", ascending=False)
    week = np.unique(rows[DATE].to_numpy(), return_inverse=True)[1]
    batch = rows["batch"].to_numpy()
    spend, fixed = (rows[list(c)].to_numpy(float) for c in (CHANNELS, (*CONTROLS, *CALENDAR_COLUMNS)))
    target = rows[TARGET].to_numpy(float)
    due = np.unique(batch[batch >= 0])[:-1]
    step = max(1, PANEL_ROWS // (week.max() + 1))
    for some in (due[i : i + step] for i in range(0, len(due), step)):
        panels = panels_as_of(week, batch, some)
        carried = _carried(spend[panels], panels >= 0)
        design = np.concatenate([spend[panels], carried, _saturated(carried), fixed[panels]], axis=2)
        complete = (panels >= 0) & ~np.isnan(design).any(axis=2) & ~np.isnan(target[panels])
        for b, x, y, use in zip(some, design, target[panels], complete, strict=True):
            found = _refit(x[use], y[use])
            if found:
                yield {SERIES: rows[SERIES].iloc[0], "batch": b} | found


def earlier_refits(versions: DataFrame) -> DataFrame:
    """The training job's model and hold-out metrics of each unit after each of its batches but the last.

    ``versions``: the latest version of every unit-week within each ``batch``; a negative batch is the panel before
    all others. Models are on the training job's features, in their order.
    """
    from mixcast.shipping import ensure_shipped

    ensure_shipped(versions.sparkSession)
    values = [F.col(c).cast("double").alias(c) for c in (*CHANNELS, *CONTROLS, *CALENDAR_COLUMNS, TARGET)]
    age = F.row_number().over(Window.partitionBy(SERIES).orderBy(F.desc("delivered_at")))
    rows = calendar_features(versions).select(SERIES, F.unix_date(DATE).alias(DATE), "batch", age.alias("_age"), *values)
    schema = T.StructType([versions.schema[SERIES], T.StructField("batch", T.LongType()), T.StructField("n_test", T.IntegerType()),
                           *[T.StructField(c, T.DoubleType()) for c in ERROR_SUMS], *MODEL_FIELDS])
    found = rows.groupBy(SERIES).applyInPandas(lambda unit: pd.DataFrame(list(_refits(unit)), columns=schema.names), schema)
    return error_metrics(found, (SERIES, "batch", *[f.name for f in MODEL_FIELDS]))
