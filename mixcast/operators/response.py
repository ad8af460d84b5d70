"""Budget allocation on carried-over, saturated response curves.

A unit's model on its six saturated channels predicts
``b + sum_c slope_c * sat_c``.  Held at a steady weekly spend ``a``, geometric
carry-over settles at ``a / (1 - d)``; scaled by the unit's carry-over range
and passed through the exponential curve, each channel's response is
``g_c(a) = slope_c * (1 - exp(-lam_c * max(u_c(a), 0)))``, concave above its
threshold.  Each plan's range ``[lo, hi]`` per channel is cut into equal
segments; the upper concave envelope of each channel's response makes the
segment gains non-increasing, and the segments of all channels are filled in
order of gain until the budget is spent.  Every plan is one small group of
(channel x segment) rows, solved on an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.spec import CHANNELS, SERIES, decay_for, label, saturation_for

SEGMENTS = 200


def curve_parameters(adstocked: DataFrame, models: DataFrame, channels: Sequence[str] = CHANNELS,
                     keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Per unit and channel: ``slope, decay, lam, mn, mx`` of the steady-state response curve.

    ``adstocked`` holds ``{c}_adstock`` for the unit's rows; ``models`` is the
    wide model table of a fit on the six ``{c}_saturated`` features.
    """
    bounds = adstocked.groupBy(*keys).agg(*[x for c in channels for x in (
        F.min(f"{c}_adstock").alias(f"mn_{label(c)}"), F.max(f"{c}_adstock").alias(f"mx_{label(c)}"))])
    j = bounds.join(models.select(*keys, "coefs", "scales"), list(keys))
    entries = F.array(*[F.struct(
        F.lit(label(c)).alias("channel"), (F.col("coefs")[i] / F.col("scales")[i]).alias("slope"),
        F.lit(decay_for(c)).alias("decay"), F.lit(saturation_for(c) * 10_000).alias("lam"),
        F.col(f"mn_{label(c)}").alias("mn"), F.col(f"mx_{label(c)}").alias("mx")) for i, c in enumerate(channels)])
    return j.select(*keys, F.inline(entries))


def response(a: np.ndarray, slope: float, decay: float, lam: float, mn: float, mx: float) -> np.ndarray:
    """Steady-state response of weekly spend ``a`` (NaN-free; a constant range gives a flat curve)."""
    if mn is None or mx is None or not np.isfinite(mx - mn) or mx == mn or decay >= 1.0:
        return np.zeros_like(a, dtype=float)
    u = (a / (1.0 - decay) - mn) / (mx - mn)
    return slope * (1.0 - np.exp(-lam * np.maximum(u, 0.0)))


def upper_hull(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Indices of the upper concave hull of points sorted by ``x``."""
    x, y = x.tolist(), y.tolist()  # single numbers of a list are read several times faster than those of an array
    hull: list[int] = []
    for i in range(len(x)):
        while len(hull) >= 2:
            i0, i1 = hull[-2], hull[-1]
            if (y[i1] - y[i0]) * (x[i] - x[i0]) <= (y[i] - y[i0]) * (x[i1] - x[i0]):
                hull.pop()
            else:
                break
        hull.append(i)
    return hull


def allocate_plan(pdf: pd.DataFrame, segments: int = SEGMENTS) -> pd.DataFrame:
    """Greedy fill of envelope segments for one plan's channel rows."""
    B = float(pdf["B"].iloc[0])
    rows = pdf[["channel", "lo", "hi", "slope", "decay", "lam", "mn", "mx"]].to_dict("records")
    curves = {r["channel"]: [r[c] for c in ("slope", "decay", "lam", "mn", "mx")] for r in rows}
    spend = {r["channel"]: float(r["lo"]) for r in rows}
    room = B - sum(spend.values())
    pieces = []
    for r in rows:
        lo, hi = float(r["lo"]), float(r["hi"])
        if hi <= lo:
            continue
        xs = np.linspace(lo, hi, segments + 1)
        ys = response(xs, *curves[r["channel"]])
        idx = upper_hull(xs, ys)
        width = np.diff(xs[idx])
        pieces += zip((-np.diff(ys[idx]) / width).tolist(), [r["channel"]] * len(width), xs[idx[:-1]].tolist(), width.tolist())
    # Envelope pieces of one channel have non-increasing gains, so filling in
    # order of gain (ties by channel, then position) fills each channel left to right.
    for _, ch, _, width in sorted(pieces):
        if room <= 0:
            break
        take = min(width, room)
        spend[ch] += take
        room -= take
    spent, even = [spend[r["channel"]] for r in rows], B / len(rows)
    at = [response(np.array([spend[c], even]), *curve).tolist() for c, curve in curves.items()]
    at = dict(zip(curves, at))
    return pd.DataFrame({"plan_id": pdf["plan_id"].to_numpy(), "channel": list(pdf["channel"]), "spend": spent,
                         "response": [at[r["channel"]][0] for r in rows], "even_response": [at[r["channel"]][1] for r in rows]})


def zero_spend_base(models: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Per unit ``const``: the prediction with every saturated feature at 0."""
    n = F.size("coefs")
    shift = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0),
                        lambda acc, i: acc + F.col("coefs")[i] / F.col("scales")[i] * F.col("means")[i])
    return models.select(*keys, (F.col("intercept") - shift).alias("const"))


def saturation_aware_allocation(requests: DataFrame, curves: DataFrame, intercepts: DataFrame,
                                keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Allocate feasible plans on response curves; infeasible plans keep NULL results and their reason.

    ``requests``: ``plan_requests`` rows; ``curves``: ``curve_parameters``;
    ``intercepts``: per unit ``const`` = prediction at zero saturated spend.
    """
    from mixcast.shipping import ensure_shipped

    ensure_shipped(requests.sparkSession)
    feasible = requests.where(F.col("_reason").isNull()).select("plan_id", *keys, "B", "channel", "lo", "hi")
    j = feasible.join(curves, [*keys, "channel"])
    schema = T.StructType([T.StructField("plan_id", T.LongType()), T.StructField("channel", T.StringType()),
                           T.StructField("spend", T.DoubleType()), T.StructField("response", T.DoubleType()),
                           T.StructField("even_response", T.DoubleType())])
    alloc = j.groupBy("plan_id").applyInPandas(lambda pdf: allocate_plan(pdf), schema)
    req = Window.partitionBy("plan_id")
    scored = alloc.join(requests.select("plan_id", *keys, "channel", "requested_at", "_reason"), ["plan_id", "channel"],
                        "right").join(intercepts, list(keys), "left")
    pred = F.col("const") + F.sum("response").over(req)
    base = F.col("const") + F.sum("even_response").over(req)
    out = scored.withColumns({"predicted_revenue": pred, "baseline_revenue": base})
    impr = F.when(F.col("baseline_revenue") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("predicted_revenue") - F.col("baseline_revenue")) / F.abs(F.col("baseline_revenue")))
    ok = F.col("_reason").isNull()
    return out.select("plan_id", *keys, "channel", F.when(ok, F.col("spend")).alias("spend"), ok.alias("feasible"),
                      F.when(ok, F.col("predicted_revenue")).alias("predicted_revenue"),
                      F.when(ok, F.col("baseline_revenue")).alias("baseline_revenue"),
                      F.when(ok, impr).alias("improvement_pct"), F.col("_reason").alias("reason"))
