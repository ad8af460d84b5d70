"""Saturation of channel spend per unit: min-max scaling, curves, marginal returns, levels.

Bounds are taken over each unit's non-NULL values with an unordered window,
so one pass over the unit's rows gives both the bounds and the scaled value.
Weeks that arrive after a model was trained are scaled with the bounds stored
then (``scaling_bounds``), so a week keeps its value whatever arrives later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.curves import CURVES_FROM_S, exponential
from mixcast.spec import CHANNELS, SERIES, label, saturation_for


def scaled(x: Column, low: Column, high: Column) -> Column:
    """``(x - low) / (high - low)``; 0 where the bounds are equal; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(high == low, F.lit(0.0)).otherwise((x - low) / (high - low))


def minmax(x: str, keys: Sequence[str] = (SERIES,)) -> Column:
    """``x`` scaled by the smallest and largest of the unit's non-NULL values."""
    w = Window.partitionBy(*keys)
    return scaled(F.col(x), F.min(x).over(w), F.max(x).over(w))


def scaling_bounds(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Table to store with a model: ``{c}_low, {c}_high`` of each column per unit."""
    return rows.groupBy(*keys).agg(*[f(c).alias(f"{c}_{end}") for c in columns for f, end in ((F.min, "low"), (F.max, "high"))])


def within_bounds(x: str) -> Column:
    """``x`` scaled by the stored bounds joined to its row."""
    return scaled(F.col(x), F.col(f"{x}_low"), F.col(f"{x}_high"))


def minmax_normalize(df: DataFrame, columns: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,),
                     suffix: str = "_norm", bounds: DataFrame | None = None) -> DataFrame:
    """Add ``{c}{suffix}`` = per-unit min-max scaled value of each column.

    With ``bounds`` (from ``scaling_bounds``) those are used and added to the
    rows; units without bounds get NULL.
    """
    if bounds is None:
        return df.withColumns({f"{c}{suffix}": minmax(c, keys) for c in columns})
    return df.join(bounds, list(keys), "left").withColumns({f"{c}{suffix}": within_bounds(c) for c in columns})


def saturate(
    df: DataFrame,
    method: str = "exponential",
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (SERIES,),
    use_adstock: bool = True,
    params: dict[str, float] | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``{c}_saturated``: a curve applied to the min-max scaled input.

    The input is ``{c}_adstock`` when present (and ``use_adstock``), else ``c``.
    The curve's parameters come from the channel's ``s`` (defaults, or
    ``params``): exponential ``lam = 1e4 s``; Hill ``alpha = 2, gamma = 1e4 s``;
    logistic ``m = 0.5, k = 5e4 s``; power ``e = min(5000 s, 0.99)``.
    ``bounds`` of the inputs are used as in ``minmax_normalize``.
    """
    if method not in CURVES_FROM_S:
        raise ValueError(f"unknown saturation method {method!r}")
    curve = CURVES_FROM_S[method]
    params = params or {}
    out = {}
    for c in columns:
        src = f"{c}_adstock" if use_adstock and f"{c}_adstock" in df.columns else c
        if src not in df.columns:
            continue
        position = minmax(src, keys) if bounds is None else within_bounds(src)
        out[f"{c}_saturated"] = curve(position, params.get(c, saturation_for(c)))
    return (df if bounds is None else df.join(bounds, list(keys), "left")).withColumns(out)


def marginal_returns(
    df: DataFrame,
    pct_increase: float = 0.1,
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (SERIES,),
) -> DataFrame:
    """Mean exponential-curve gain from ``pct_increase`` more spend, per unit and channel.

    ``f(x (1 + p) / D) - f(u)`` averaged over non-NULL values, with ``D`` the
    maximum (1 for a constant channel) and ``u`` the min-max scaled value (0
    for a constant channel).  A channel with credits and no positive value has
    ``D = 0`` and a first term of 0.  ``efficiency`` is the gain over ``p`` (0 if
    ``p <= 0``).  The two terms are scaled differently by design.
    """
    from mixcast.operators.carryover import long_channels

    long = long_channels(df.select(*keys, *columns), columns, keys).where(F.col("x").isNotNull())
    lam = F.create_map(*[v for c in columns for v in (F.lit(label(c)), F.lit(saturation_for(c) * 10_000))])
    part = (*keys, "channel")
    w = Window.partitionBy(*part)
    mn, mx = F.min("x").over(w), F.max("x").over(w)
    p = float(pct_increase)
    with_b = long.withColumns({"_mn": mn, "_mx": mx, "_lam": lam[F.col("channel")]})
    const = F.col("_mx") == F.col("_mn")
    denom = F.when(const, F.lit(1.0)).otherwise(F.col("_mx"))
    u = F.when(const, F.lit(0.0)).otherwise((F.col("x") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    more = exponential(F.col("x") * F.lit(1.0 + p) / F.nullif(denom, F.lit(0.0)), F.col("_lam"))
    gain = F.when(denom == 0, F.lit(0.0)).otherwise(more) - exponential(u, F.col("_lam"))
    out = with_b.groupBy(*part).agg(F.avg(gain).alias("marginal_return"))
    return out.withColumn(
        "efficiency", F.col("marginal_return") / F.lit(p) if p > 0 else F.lit(0.0))


def saturation_levels(df: DataFrame, columns: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Mean of each ``{c}_saturated`` per unit, long form ``keys, channel, saturation_level``."""
    sat = [f"{c}_saturated" for c in columns]
    agg = df.groupBy(*keys).agg(*[F.avg(s).alias(label(c)) for c, s in zip(columns, sat)])
    return agg.unpivot(list(keys), [label(c) for c in columns], "channel", "saturation_level")
