"""Response model: revenue per unit on carried-over, saturated channel spend, and budgets split on its curves.

Over a unit's rows, channel spend is carried over (``a``), scaled by its peak ``M`` and saturated:
``r = 1 - exp(-lam * max(a, 0) / M)``. A ridge model on the six ``r`` and the controls gives each channel an
``effect``. A steady weekly spend ``x`` then returns ``effect * (1 - exp(-x / k))`` a week.

Such curves are concave, so a budget is split best where all funded lines return the same per further unit.
Lines get funds in order of their first unit's return ``effect / k``; a running sum tells from which budget
on each line is funded, and the common return follows in closed form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.spec import CHANNELS, CONTROLS, SERIES, decay_for, label, saturation_for

RESPONSES = tuple(f"{c}_response" for c in CHANNELS)
RESPONSE_FEATURES = (*RESPONSES, *CONTROLS)
#: Blocks per unit of log return, in which running sums over large groups are taken.
BLOCKS = 1000


def response_rows(adstocked: DataFrame, rates: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``{c}_peak`` and ``{c}_response`` to rows with ``{c}_adstock``; ``rates`` gives other ``lam`` than the defaults."""
    peaks = adstocked.withColumns({f"{c}_peak": F.max(f"{c}_adstock").over(Window.partitionBy(SERIES)) for c in CHANNELS})
    rates = rates or {c: F.lit(saturation_for(c) * 10_000) for c in CHANNELS}
    return peaks.withColumns({
        f"{c}_response": F.when(
            F.col(f"{c}_peak") > 0, 1 - F.exp(-rates[c] * F.greatest(F.col(f"{c}_adstock"), F.lit(0.0)) / F.col(f"{c}_peak"))
        ).otherwise(0.0)
        for c in CHANNELS
    })


def slope(i: int) -> Column:
    return F.col("coefs")[i] / F.col("scales")[i]


def earned(effect: Column, k: Column, spend: Column) -> Column:
    """Weekly revenue of a steady weekly spend."""
    return F.when(k > 0, effect * (1 - F.exp(-spend / k))).otherwise(0.0)


def marginal(effect: Column, k: Column, spend: Column) -> Column:
    """Revenue per further unit of weekly spend."""
    return F.when(k > 0, effect / k * F.exp(-spend / k)).otherwise(0.0)


def response_curves(rows: DataFrame, models: DataFrame) -> DataFrame:
    """One row per unit and channel: ``effect, k, weekly_spend, saturation, marginal_return, base_revenue``.

    ``rows`` come from ``response_rows`` with default settings, ``models`` from a fit on ``RESPONSE_FEATURES``.
    ``base_revenue`` is the prediction without any spend, with controls at their means.
    """
    means = rows.groupBy(SERIES).agg(
        *[F.avg(c).alias(c) for c in (*CHANNELS, *CONTROLS)], *[F.first(f"{c}_peak").alias(f"{c}_peak") for c in CHANNELS]
    )
    base = F.col("intercept")
    for i, name in enumerate(RESPONSE_FEATURES):
        base = base + slope(i) * ((F.col(name) if name in CONTROLS else F.lit(0.0)) - F.col("means")[i])
    entries = F.array(*[
        F.struct(
            F.lit(label(c)).alias("channel"), slope(i).alias("effect"),
            (F.greatest(F.col(f"{c}_peak"), F.lit(0.0)) * ((1 - decay_for(c)) / (saturation_for(c) * 10_000))).alias("k"),
            F.col(c).alias("weekly_spend"),
        )
        for i, c in enumerate(CHANNELS)
    ])
    curves = means.join(models, SERIES).select(SERIES, base.alias("base_revenue"), F.inline(entries))
    effect, k, spend = F.col("effect"), F.col("k"), F.greatest("weekly_spend", F.lit(0.0))
    return curves.select(
        SERIES, "channel", "effect", "k", "weekly_spend", earned(F.lit(1.0), k, spend).alias("saturation"),
        marginal(effect, k, spend).alias("marginal_return"), "base_revenue",
    )


def funding_order(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gain`` (``effect``, 0 if negative), ``first`` (log return of the first unit) and ``from_budget``.

    A line gets funds once its group's budget exceeds ``from_budget``; without an effect it never does. A
    group may hold any number of lines: running sums are taken within blocks of similar returns and added up
    over the blocks' totals.
    """
    gain = F.greatest("effect", F.lit(0.0))
    rated = lines.withColumn("gain", gain).withColumn("first", F.when((F.col("k") > 0) & (F.col("gain") > 0), F.ln(F.col("gain") / F.col("k"))))
    rated = rated.withColumn("_block", F.floor(F.col("first") * BLOCKS))
    sums = F.sum("k").alias("_k"), F.sum(F.col("k") * F.col("first")).alias("_kf")
    above = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rated.where("first IS NOT NULL").groupBy(*keys, "_block").agg(*sums).select(
        *keys, "_block", *[F.coalesce(F.sum(c).over(above), F.lit(0.0)).alias(c) for c in ("_k", "_kf")])
    within = Window.partitionBy(*keys, "_block").orderBy(F.desc("first"))
    k = F.col("_k") + F.sum("k").over(within)
    kf = F.col("_kf") + F.sum(F.col("k") * F.col("first")).over(within)
    return rated.join(blocks, [*keys, "_block"], "left").withColumn("from_budget", kf - F.col("first") * k).drop("_block", "_k", "_kf")


def split_budget(ordered: DataFrame, keys: Sequence[str], budget: str, fallback: Column) -> DataFrame:
    """Add ``planned_spend`` and ``marginal_return`` of the best split of each group's ``budget``.

    ``ordered`` comes from ``funding_order``; in a group where nothing earns, ``fallback`` is the plan.
    """
    funded = F.col("from_budget") < F.col(budget)
    level = ordered.where(funded).groupBy(*keys).agg(
        ((F.sum(F.col("k") * F.col("first")) - F.first(budget)) / F.sum("k")).alias("_level"))
    joined = ordered.join(level, list(keys), "left")
    share = F.coalesce(F.greatest(F.col("k") * (F.col("first") - F.col("_level")), F.lit(0.0)), F.lit(0.0))
    back = F.coalesce(F.exp(F.least("first", F.when(funded, F.col("_level")))), F.lit(0.0))
    return joined.withColumns({
        "planned_spend": F.when(F.col("_level").isNull(), fallback).otherwise(F.when(funded, share).otherwise(0.0)),
        "marginal_return": back,
    }).drop("_level")


def peer_ranks(lines: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``n_peers``, ``median`` and ``rank`` (1 for the highest) of ``value`` within each group of ``keys``.

    Exact for groups of any size: values are ranked within blocks of similar size, and the counts of the
    blocks above are added, so no task sorts a whole group.
    """
    v = F.col(value)
    blocks = lines.withColumn("_block", F.floor(F.signum(v) * F.log1p(F.abs(v)) * BLOCKS))
    above = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    counts = blocks.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_block", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("n_peers"))
    within = Window.partitionBy(*keys, "_block").orderBy(F.desc(value))
    ranked = blocks.join(counts, [*keys, "_block"]).withColumns({
        "rank": (F.col("_above") + F.rank().over(within)).cast("int"), "_place": F.col("_above") + F.row_number().over(within)})
    n = F.col("n_peers")
    middle = F.col("_place").between(F.floor((n + 1) / 2), F.floor(n / 2) + 1)
    medians = ranked.groupBy(*keys).agg(F.avg(F.when(middle, v)).alias("median"))
    return ranked.join(medians, list(keys)).drop("_block", "_above", "_place")
