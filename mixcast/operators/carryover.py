"""Carry-over (adstock) of channel spend per unit.

Geometric carry-over ``a_t = x_t + d * a_(t-1)`` is a recurrence that no window
aggregate expresses directly.  Every row is a step ``a -> d * a + x``, and steps
in a row combine into one: each unit's history is cut into blocks of time, a
block's rows are folded from zero, and what earlier blocks carry into a block
is added, weakened by the rows since.  Work grows in proportion to the rows, and
the blocks of a long unit go to different tasks.  The closed form
``d^t * cumsum(x * d^-t)`` is avoided because it overflows for small decays.

Weibull carry-over is a fixed 13-tap weighted window over ``lag`` columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.spec import CHANNELS, DATE, SERIES, TARGET, decay_for, label, saturation_for

DECAY_GRID = tuple(i / 100 for i in range(10, 100, 5))  # 0.10, 0.15, ..., 0.95
WEIBULL_SHAPE = 2.0
WEIBULL_MAX_LAG = 12
#: Days in a block of history: 32 weekly rows.
BLOCK_DAYS = 224


def _history(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)


def geometric_fold(history: Column, decay) -> Column:
    """Fold an ordered value list with ``acc * d + x`` starting at 0."""
    d = decay if isinstance(decay, Column) else F.lit(float(decay))
    return F.aggregate(history, F.lit(0.0), lambda acc, v: acc * d + v)


def geometric_adstock(x: str, decay, keys: Sequence[str] = (SERIES,), date: str = DATE) -> Column:
    """Geometric carry-over of column ``x``; a NULL makes that row and all later rows NULL.

    ``decay`` is a float or a Column (for per-unit settings).  Decays outside
    [0, 1] are rejected when given as floats.
    """
    if not isinstance(decay, Column) and not 0.0 <= float(decay) <= 1.0:
        raise ValueError(f"decay must lie in [0, 1], got {decay}")
    w = _history(keys, date)
    seen_null = F.max(F.col(x).isNull()).over(w)
    # collect_list drops NULLs, which is safe: any NULL seen so far makes the row NULL.
    return F.when(seen_null, F.lit(None).cast("double")).otherwise(
        geometric_fold(F.collect_list(x).over(w), decay)
    )


def truncated_geometric_adstock(x: str, decay: float, max_lag: int, keys: Sequence[str] = (SERIES,),
                                date: str = DATE) -> Column:
    """Geometric carry-over cut off after ``max_lag`` rows: ``sum_{l <= max_lag} d^l x_(t-l)``.

    Rows before the unit's start count as 0; a NULL in the window gives NULL.
    """
    if not 0.0 <= float(decay) <= 1.0:
        raise ValueError(f"decay must lie in [0, 1], got {decay}")
    return weibull_adstock(x, [float(decay) ** l for l in range(max_lag + 1)], keys, date)


def carry_over(
    df: DataFrame,
    decays: Mapping[str, float | Column],
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Add ``{c}_adstock`` for every column ``c`` of ``decays``, the same values as ``geometric_adstock``.

    A decay is a number in [0, 1] or a Column that is constant within a unit.
    Blocks span ``block_days`` days; ``(keys, date)`` must be unique.
    """
    for c, d in decays.items():
        if not isinstance(d, Column) and not 0.0 <= float(d) <= 1.0:
            raise ValueError(f"decay must lie in [0, 1], got {d} for {c}")
    block = F.floor(F.unix_date(F.col(date).cast("date")) / F.lit(int(block_days)))
    part = [*keys, "_block"]
    within = _history(part, date)
    rate = {c: d if isinstance(d, Column) else F.lit(float(d)) for c, d in decays.items()}
    blocks = df.withColumns({"_block": block, **{f"_rate_{c}": d for c, d in rate.items()}})
    local = blocks.withColumns({"_row": F.count(F.lit(1)).over(within), **{
        f"{c}_adstock": geometric_adstock(c, F.col(f"_rate_{c}"), part, date) for c in decays}})
    ends = local.groupBy(*part).agg(F.max("_row").alias("_rows"), F.max_by(
        F.struct(*[F.struct(F.col(f"{c}_adstock").alias("a"), F.col(f"_rate_{c}").alias("d")).alias(c) for c in decays]), "_row").alias("_end"))
    before = F.collect_list(F.struct("_rows", "_end")).over(
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))

    def carried(c: str) -> Column:
        return F.aggregate("_before", F.lit(0.0), lambda acc, x: acc * F.pow(x["_end"][c]["d"], x["_rows"]) + x["_end"][c]["a"])

    carries = ends.withColumn("_before", before).select(*part, *[carried(c).alias(f"_carry_{c}") for c in decays])
    return local.join(carries, part).withColumns({
        f"{c}_adstock": F.col(f"{c}_adstock") + F.pow(f"_rate_{c}", "_row") * F.col(f"_carry_{c}") for c in decays
    }).drop("_block", "_row", *[f"_{kind}_{c}" for c in decays for kind in ("rate", "carry")])


def adstock_geometric(
    df: DataFrame,
    decays: Mapping[str, float] | None = None,
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Add ``{c}_adstock`` for each channel column present, geometric carry-over."""
    decays = decays or {}
    return carry_over(df, {c: decays.get(c, decay_for(c)) for c in columns if c in df.columns}, keys, date)


def weibull_weights(shape: float, scale: float, max_lag: int = WEIBULL_MAX_LAG) -> list[float]:
    """Normalised Weibull density weights for lags ``0..max_lag``.

    Shapes below 1 give an infinite weight at lag 0 and are rejected, as is a
    non-positive scale or a zero total weight.
    """
    if shape < 1.0 or scale <= 0.0:
        raise ValueError(f"Weibull carry-over needs shape >= 1 and scale > 0, got {shape}, {scale}")
    raw = [(shape / scale) * (l / scale) ** (shape - 1) * math.exp(-((l / scale) ** shape))
           for l in range(max_lag + 1)]
    total = sum(raw)
    if total <= 0.0:
        raise ValueError("Weibull weights sum to zero; increase max_lag")
    return [r / total for r in raw]


def weibull_weight_array(shape: float, scale: Column, max_lag: int = WEIBULL_MAX_LAG) -> Column:
    """Normalised Weibull weights for lags ``0..max_lag`` as an array Column of a per-row scale.

    NULL when the scale is not positive or the weights sum to zero.
    """
    ok_scale = F.when(scale > 0, scale)
    raw = F.transform(
        F.sequence(F.lit(0), F.lit(max_lag)),
        lambda l: F.lit(shape) / ok_scale * F.pow(l / ok_scale, F.lit(shape - 1.0))
        * F.exp(-F.pow(l / ok_scale, F.lit(shape))))
    total = F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total > 0, F.transform(raw, lambda x: x / total))


def weibull_adstock(x: str, weights, keys: Sequence[str] = (SERIES,), date: str = DATE) -> Column:
    """``a_t = sum_l w_l * x_(t-l)``; rows before the unit's start count as 0, NULLs propagate."""
    w = Window.partitionBy(*keys).orderBy(date)
    terms = []
    for lag_, wl in enumerate(weights):
        wc = wl if isinstance(wl, Column) else F.lit(float(wl))
        xl = F.col(x) if lag_ == 0 else F.lag(x, lag_, 0.0).over(w)
        terms.append(wc * xl)
    return sum(terms[1:], terms[0])


def adstock_weibull(
    df: DataFrame,
    decays: Mapping[str, float] | None = None,
    columns: Sequence[str] = CHANNELS,
    max_lag: int = WEIBULL_MAX_LAG,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Add ``{c}_adstock`` by Weibull carry-over, shape 2 and scale ``10 * decay``."""
    decays = decays or {}
    present = [c for c in columns if c in df.columns]
    return df.withColumns({
        f"{c}_adstock": weibull_adstock(
            c, weibull_weights(WEIBULL_SHAPE, 10.0 * decays.get(c, decay_for(c)), max_lag), keys, date)
        for c in present
    })


def channel_settings(overrides: DataFrame, columns: Sequence[str] = CHANNELS) -> DataFrame:
    """Current per-unit settings: ``series_id, channel_column, decay, method, saturation``.

    ``overrides`` must carry a canonical ``label`` column.  The latest
    ``updated_at`` per (unit, label) wins; its decay applies when in [0, 1],
    otherwise the channel default, and its saturation when above 0; method
    'weibull' selects Weibull, anything else geometric.  Labels that are not channels are ignored.
    """
    from mixcast.operators.ingest import latest_versions
    from mixcast.functions.labels import trim_lower

    labels = [label(c) for c in columns]
    current = latest_versions(
        overrides.select(SERIES, "label", "decay", "method", "saturation", "updated_at"), (SERIES, "label"), "updated_at"
    ).where(F.col("label").isin(labels))
    default = F.create_map(*[x for c in columns for x in (F.lit(label(c)), F.lit(decay_for(c)))])
    default_saturation = F.create_map(*[x for c in columns for x in (F.lit(label(c)), F.lit(saturation_for(c)))])
    return current.select(
        SERIES,
        F.concat(F.col("label"), F.lit("_spend")).alias("channel_column"),
        F.when(F.col("decay").between(0.0, 1.0), F.col("decay"))
        .otherwise(default[F.col("label")]).alias("decay"),
        F.when(trim_lower(F.col("method")) == "weibull", F.lit("weibull"))
        .otherwise(F.lit("geometric")).alias("method"),
        F.when(F.col("saturation") > 0, F.col("saturation"))
        .otherwise(default_saturation[F.col("label")]).alias("saturation"),
    )


def adstock_with_settings(
    df: DataFrame,
    settings: DataFrame,
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Add ``{c}_adstock`` using per-unit decay and method where set, defaults elsewhere.

    ``settings`` has one row per (unit, channel_column) at most.  It is pivoted
    to one row per unit, and the Weibull weights are computed there, once per
    unit, then joined to the panel rows as arrays.
    """
    present = [c for c in columns if c in df.columns]
    # Channels no unit sets to Weibull skip the 13-tap window entirely (the
    # check reads the small settings table, at most one row per channel).
    weibull_channels = {r["channel_column"] for r in
                        settings.where(F.col("method") == "weibull").select("channel_column").distinct().collect()}
    wide = settings.groupBy(*keys).pivot("channel_column", present).agg(
        F.first(F.struct("decay", "method")))
    for c in present:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("struct<decay:double,method:string>"))
    per_unit = []
    for c in present:
        d = F.coalesce(F.col(f"{c}.decay"), F.lit(decay_for(c)))
        per_unit += [
            d.alias(f"_d_{c}"),
            F.coalesce(F.col(f"{c}.method") == "weibull", F.lit(False)).alias(f"_wb_{c}"),
            weibull_weight_array(WEIBULL_SHAPE, F.lit(10.0) * d).alias(f"_w_{c}"),
        ]
    wide = wide.select(*keys, *per_unit)
    rates = {c: F.coalesce(F.col(f"_d_{c}"), F.lit(decay_for(c))) for c in present}
    joined = carry_over(df.join(wide, list(keys), "left"), rates, keys, date)
    out = {}
    for c in weibull_channels & set(present):
        default_w = weibull_weights(WEIBULL_SHAPE, 10.0 * decay_for(c))
        # Units without a setting row use the default weights; a setting whose
        # weights are undefined (decay 0 gives scale 0) yields NULL.
        weights = [F.when(F.col(f"_d_{c}").isNull(), F.lit(default_w[l])).otherwise(F.col(f"_w_{c}")[l])
                   for l in range(WEIBULL_MAX_LAG + 1)]
        is_weibull = F.coalesce(F.col(f"_wb_{c}"), F.lit(False))
        out[f"{c}_adstock"] = F.when(is_weibull, weibull_adstock(c, weights, keys, date)).otherwise(F.col(f"{c}_adstock"))
    drop = [f"_{p}_{c}" for c in present for p in ("d", "wb", "w")]
    return joined.withColumns(out).drop(*drop)


def long_channels(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot channel columns to ``keep..., channel, x`` (channel as label)."""
    return df.unpivot(list(keep), list(columns), "_col", "x").withColumn(
        "channel", F.regexp_replace("_col", "_spend$", "")).drop("_col")


def _grid_correlations(x: np.ndarray, y: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Pearson correlation with ``y`` of geometric carry-over of ``x`` for every decay of ``grid``.

    One pass over time updates the carry-over of all decays together; a NaN in
    ``x`` makes that and every later carry-over NaN.  Pairs with a NaN are
    skipped; NaN marks decays without a finite correlation.
    """
    T = len(x)
    ad = np.empty((T, len(grid)))
    acc = np.zeros(len(grid))
    for t in range(T):
        acc = x[t] + grid * acc
        ad[t] = acc
    out = np.full(len(grid), np.nan)
    for k in range(len(grid)):
        ok = ~np.isnan(ad[:, k]) & ~np.isnan(y)
        if ok.sum() < 2:
            continue
        a, b = ad[ok, k], y[ok]
        da, db = a - a.mean(), b - b.mean()
        saa, sbb = float(da @ da), float(db @ db)
        if a.min() < a.max() and b.min() < b.max():
            out[k] = float(da @ db) / np.sqrt(saa * sbb)
    return out


#: Correlations this close are equal; the rest is rounding.
TIE = 1e-12


def _decay_batches(batches, keys: list[str], grid: tuple[float, ...]):
    """Best decay of each history; histories stay in Arrow's flat arrays, so a batch takes little more than its own size."""
    g = np.asarray(grid, dtype=float)
    for batch in batches:
        lists = batch["_rows"]
        _, x, y = lists.flatten().flatten()
        x, y = (v.cast(pa.float64()).to_numpy(zero_copy_only=False) for v in (x, y))
        ends = np.cumsum(lists.value_lengths().to_numpy())
        best = np.tile([0.5, 0.0], (len(ends), 1))
        for i, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
            corr = _grid_correlations(x[start:end], y[start:end], g)
            finite = ~np.isnan(corr)
            if finite.any():
                size = np.where(finite, np.abs(corr), -1.0)
                k = int(np.argmax(size >= size.max() - TIE))
                best[i] = g[k], corr[k]
        yield pa.record_batch([*[batch[c] for c in (*keys, "channel")], pa.array(best[:, 0]), pa.array(best[:, 1])],
                              [*keys, "channel", "optimal_decay", "correlation"])


def decay_search(
    df: DataFrame,
    columns: Sequence[str] = CHANNELS,
    grid: Sequence[float] = DECAY_GRID,
    target: str = TARGET,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Per unit and channel, the grid decay whose geometric carry-over best correlates with the target.

    Each (unit, channel) history is gathered once in date order by a grouped
    aggregate, then scanned once on an executor for all grid decays together
    (linear in the unit's length).  Largest absolute Pearson correlation wins,
    ties to the smaller decay; with no finite correlation the result is decay
    0.5 and correlation 0.
    """
    from mixcast.shipping import map_arrow

    long = long_channels(df.select(*keys, date, target, *columns), columns, (*keys, date, target))
    part = (*keys, "channel")
    hist = long.groupBy(*part).agg(
        F.array_sort(F.collect_list(F.struct(F.col(date).alias("d"), F.col("x").alias("x"),
                                             F.col(target).cast("double").alias("y")))).alias("_rows"))
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("channel", T.StringType()),
                                        T.StructField("optimal_decay", T.DoubleType()),
                                        T.StructField("correlation", T.DoubleType())])
    grid = tuple(float(v) for v in grid)
    return map_arrow(hist, lambda it: _decay_batches(it, list(keys), grid), schema)


def adstock_with_decays(
    df: DataFrame,
    decays: DataFrame,
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Geometric ``{c}_adstock`` with a per-(unit, channel label) decay table ``keys, channel, optimal_decay``."""
    present = [c for c in columns if c in df.columns]
    wide = decays.groupBy(*keys).pivot("channel", [label(c) for c in present]).agg(
        F.first("optimal_decay"))
    for c in present:
        if label(c) not in wide.columns:
            wide = wide.withColumn(label(c), F.lit(None).cast("double"))
    wide = wide.select(*keys, *[F.col(label(c)).alias(f"_d_{c}") for c in present])
    rates = {c: F.coalesce(F.col(f"_d_{c}"), F.lit(decay_for(c))) for c in present}
    return carry_over(df.join(wide, list(keys), "left"), rates, keys, date).drop(*[f"_d_{c}" for c in present])
