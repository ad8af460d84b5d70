"""Budget allocation and what-if scoring against each unit's linear model.

The model is linear in raw spend, so every plan is scored as
``yhat(a) = yhat(base) + sum_c slope_c * (a_c - base_c)`` from one planning row
per unit: the operating point (feature means), ``yhat(base)`` and the channel
slopes.  Allocation under a budget equality and box bounds is then a
continuous knapsack, solved exactly by a running-sum window over channels in
slope order; no iterative solver and no per-unit loop on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.labels import with_canonical_label
from mixcast.operators.score import MODEL_COLUMNS
from mixcast.spec import CHANNELS, FEATURES, SERIES, label

BUDGET_SWEEP = tuple(float(b) for b in range(200_000, 1_000_001, 100_000))
INCREMENTS = tuple(float(i) for i in range(1_000, 50_001, 1_000))
SENSITIVITY_MULTIPLIERS = tuple(i / 10 for i in range(5, 21))  # 0.5, 0.6, ..., 2.0


def operating_point(design: DataFrame, features: Sequence[str] = FEATURES,
                    keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Mean of every model feature over all design rows, long ``keys, feature, base_value``."""
    agg = design.groupBy(*keys).agg(*[F.avg(f).alias(f) for f in features])
    return agg.unpivot(list(keys), list(features), "feature", "base_value")


def planning_rows(design: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES,
                  channels: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """One row per modelled unit: ``yhat_base``, ``base_<label>`` and ``slope_<label>`` per channel."""
    bases = design.groupBy(*keys).agg(*[F.avg(f).alias(f"base__{f}") for f in features])
    j = bases.join(models.select(*keys, *MODEL_COLUMNS), list(keys))
    yhat = F.col("intercept")
    for i, f in enumerate(features):
        yhat = yhat + F.col("coefs")[i] * ((F.col(f"base__{f}") - F.col("means")[i]) / F.col("scales")[i])
    idx = {f: i for i, f in enumerate(features)}
    cols = {"yhat_base": yhat}
    for c in channels:
        cols[f"base_{label(c)}"] = F.col(f"base__{c}")
        cols[f"slope_{label(c)}"] = F.col("coefs")[idx[c]] / F.col("scales")[idx[c]]
    return j.select(*keys, *[v.alias(k) for k, v in cols.items()])


def channel_entries(plan: DataFrame, channels: Sequence[str] = CHANNELS) -> Column:
    """Array of ``(channel, slope, base)`` structs from a planning row."""
    return F.array(*[F.struct(F.lit(label(c)).alias("channel"), F.col(f"slope_{label(c)}").alias("slope"),
                              F.col(f"base_{label(c)}").alias("base")) for c in channels])


def score_mix(yhat_base: Column, pairs: Sequence[tuple[Column, Column, Column]]) -> Column:
    """``yhat_base + sum(slope * (a - base))`` over (a, slope, base) triples."""
    total = yhat_base
    for a, s, b in pairs:
        total = total + s * (a - b)
    return total


def latest_mix(plan: DataFrame, panel: DataFrame, channels: Sequence[str] = CHANNELS,
               keys: Sequence[str] = (SERIES,), date: str = "week_start") -> DataFrame:
    """Score each unit's latest panel week's channel mix (NULL cells take the base value)."""
    latest = panel.groupBy(*keys).agg(F.max_by(F.struct(*channels), F.col(date)).alias("_last"))
    j = plan.join(latest, list(keys), "left")
    a = {label(c): F.coalesce(F.col(f"_last.{c}"), F.col(f"base_{label(c)}")) for c in channels}
    pairs = [(a[label(c)], F.col(f"slope_{label(c)}"), F.col(f"base_{label(c)}")) for c in channels]
    total = sum((a[label(c)] for c in channels[1:]), a[label(channels[0])])
    return j.select(*keys, total.alias("total_spend"), F.col("yhat_base").alias("base_revenue"),
                    score_mix(F.col("yhat_base"), pairs).alias("predicted_revenue"))


def greedy_fill(long: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Exact allocation for a linear objective under ``sum spend = B`` and ``lo <= spend <= hi``.

    ``long`` has one row per (request, channel) with ``B, channel, slope, lo,
    hi``.  Channels are filled in order of slope (descending), ties by name:
    ``spend = lo + min(hi - lo, max(0, B - sum(lo) - sum(hi - lo of earlier channels)))``.
    """
    req = Window.partitionBy(*request_keys)
    order = req.orderBy(F.col("slope").desc(), F.col("channel"))
    before = F.coalesce(F.sum(F.col("hi") - F.col("lo")).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    out = long.withColumns({"_sum_lo": F.sum("lo").over(req), "_sum_hi": F.sum("hi").over(req),
                            "_before": before})
    room = F.col("B") - F.col("_sum_lo") - F.col("_before")
    return out.withColumn("spend", F.col("lo") + F.least(F.col("hi") - F.col("lo"),
                                                         F.when(room > 0, room).otherwise(F.lit(0.0))))


def plan_requests(plans: DataFrame, plan: DataFrame, channels: Sequence[str] = CHANNELS,
                  keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Budget plans of modelled units as one row per (plan_id, channel) with ``B, lo, hi`` and a ``_reason``.

    Bounds labels are canonicalised; missing ``lo`` is 0, missing ``hi`` is the
    budget, unlisted channels get ``[0, B]``.  ``_reason`` names the first
    failed feasibility rule (NULL budget, negative budget, unknown label,
    ``lo > hi``, budget outside ``[sum lo, sum hi]``) and is NULL when feasible.
    """
    labels = [label(c) for c in channels]
    p = plans.join(plan, list(keys))
    bounds = plans.select("plan_id", F.posexplode("bounds").alias("_pos", "_b")).select(
        "plan_id", "_pos", F.col("_b.channel").alias("_raw"), F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"))
    bounds = with_canonical_label(bounds, "_raw", "channel")
    unknown = bounds.groupBy("plan_id").agg(
        F.count_if(F.col("channel").isNull() | ~F.col("channel").isin(labels)).alias("_n_unknown"))
    first_bound = Window.partitionBy("plan_id", "channel").orderBy("_pos")
    bounds = bounds.where(F.col("channel").isin(labels)).withColumn("_rk", F.row_number().over(first_bound)).where(
        "_rk = 1").select("plan_id", "channel", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    long = p.select("plan_id", *keys, "requested_at", F.col("total_budget").alias("B"), "yhat_base",
                    F.inline(channel_entries(p, channels)))
    long = long.join(bounds, ["plan_id", "channel"], "left").join(unknown, "plan_id", "left").withColumns({
        "lo": F.coalesce("_lo", F.lit(0.0)), "hi": F.coalesce("_hi", F.col("B"))})
    req = Window.partitionBy("plan_id")
    bad_box = F.max((F.col("lo") > F.col("hi")).cast("int")).over(req) > 0
    long = long.withColumns({"_sum_lo": F.sum("lo").over(req), "_sum_hi": F.sum("hi").over(req)})
    reason = (F.when(F.col("B").isNull(), F.lit("null_budget"))
              .when(F.col("B") < 0, F.lit("negative_budget"))
              .when(F.coalesce(F.col("_n_unknown"), F.lit(0)) > 0, F.lit("unknown_channel"))
              .when(bad_box, F.lit("lo_above_hi"))
              .when(F.col("_sum_lo") > F.col("B"), F.lit("budget_below_lower_bounds"))
              .when(F.col("_sum_hi") < F.col("B"), F.lit("budget_above_upper_bounds")))
    return long.withColumn("_reason", reason).drop("_lo", "_hi", "_n_unknown", "_sum_lo", "_sum_hi")


def optimize_plans(plans: DataFrame, plan: DataFrame, channels: Sequence[str] = CHANNELS,
                   keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Allocate each budget plan of a modelled unit; one row per (plan_id, channel).

    Infeasible plans (see ``plan_requests``) keep their rows with
    ``feasible = false``, NULL results and a ``reason``.
    """
    labels = [label(c) for c in channels]
    filled = greedy_fill(plan_requests(plans, plan, channels, keys), ["plan_id"])
    req = Window.partitionBy("plan_id")
    gain = F.sum(F.col("slope") * (F.col("spend") - F.col("base"))).over(req)
    even = F.sum(F.col("slope") * (F.col("B") / F.lit(float(len(labels))) - F.col("base"))).over(req)
    scored = filled.withColumns({
        "_pred": F.col("yhat_base") + gain,
        "_base_rev": F.col("yhat_base") + even,
    })
    ok = F.col("_reason").isNull()
    impr = F.when(F.col("_base_rev") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("_pred") - F.col("_base_rev")) / F.abs(F.col("_base_rev")))
    return scored.select(
        "plan_id", *keys, "channel",
        F.when(ok, F.col("spend")).alias("spend"),
        ok.alias("feasible"),
        F.when(ok, F.col("_pred")).alias("predicted_revenue"),
        F.when(ok, F.col("_base_rev")).alias("baseline_revenue"),
        F.when(ok, impr).alias("improvement_pct"),
        F.col("_reason").alias("reason"),
        "requested_at",
    )


def budget_frontier(plan: DataFrame, budgets: Sequence[float] = BUDGET_SWEEP,
                    channels: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Optimal allocation per unit for each budget of a sweep, bounds ``[0, B]``; wide ``alloc_<label>``."""
    labels = [label(c) for c in channels]
    long = plan.select(*keys, "yhat_base", F.explode(F.array(*[F.lit(b) for b in budgets])).alias("B"),
                       F.inline(channel_entries(plan, channels)))
    long = long.withColumns({"lo": F.lit(0.0), "hi": F.col("B")})
    filled = greedy_fill(long, [*keys, "B"])
    req = Window.partitionBy(*keys, "B")
    scored = filled.withColumns({
        "_pred": F.col("yhat_base") + F.sum(F.col("slope") * (F.col("spend") - F.col("base"))).over(req),
        "_even": F.col("yhat_base") + F.sum(
            F.col("slope") * (F.col("B") / F.lit(float(len(labels))) - F.col("base"))).over(req),
    })
    wide = scored.groupBy(*keys, F.col("B").alias("budget")).pivot("channel", labels).agg(
        F.first("spend"))
    summ = scored.groupBy(*keys, F.col("B").alias("budget")).agg(
        F.first("_pred").alias("predicted_revenue"), F.first("_even").alias("_even"))
    impr = F.when(F.col("_even") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("predicted_revenue") - F.col("_even")) / F.abs(F.col("_even")))
    return summ.join(wide, [*keys, "budget"]).select(
        *keys, "budget", "predicted_revenue", impr.alias("improvement_pct"),
        *[F.col(l).alias(f"alloc_{l}") for l in labels])


def marginal_roas(plan: DataFrame, increments: Sequence[float] = INCREMENTS,
                  channels: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Extra predicted revenue per extra unit of spend, per channel and increment."""
    long = plan.select(*keys, "yhat_base", F.inline(channel_entries(plan, channels))).withColumn(
        "increment", F.explode(F.array(*[F.lit(i) for i in increments])))
    new = F.col("yhat_base") + F.col("slope") * ((F.col("base") + F.col("increment")) - F.col("base"))
    return long.select(
        *keys, "channel", "increment", F.col("yhat_base").alias("base_revenue"), new.alias("new_revenue"),
    ).withColumn("marginal_revenue", F.col("new_revenue") - F.col("base_revenue")).withColumn(
        "marginal_roas", F.when(F.col("increment") > 0, F.col("marginal_revenue") / F.col("increment"))
        .otherwise(F.lit(0.0)))


def allocation_summary(alloc: DataFrame) -> DataFrame:
    """Feasible plans only: each channel's spend, share of the plan's total and rank."""
    ok = alloc.where("feasible")
    req = Window.partitionBy("plan_id")
    total = F.sum("spend").over(req)
    rk = Window.partitionBy("plan_id").orderBy(F.col("spend").desc(), F.col("channel"))
    return ok.select(
        "plan_id", "channel", "spend",
        F.when(total > 0, F.lit(100.0) * F.col("spend") / total).otherwise(F.lit(0.0)).alias("share_pct"),
        F.row_number().over(rk).alias("rank"))


def sensitivity(plan: DataFrame, multipliers: Sequence[float] = SENSITIVITY_MULTIPLIERS,
                channels: Sequence[str] = CHANNELS, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Predicted revenue as one channel's base spend is scaled, the others kept at base."""
    long = plan.select(*keys, "yhat_base", F.inline(channel_entries(plan, channels))).withColumn(
        "multiplier", F.explode(F.array(*[F.lit(float(m)) for m in multipliers])))
    spend = F.col("multiplier") * F.col("base")
    return long.select(*keys, "channel", "multiplier", spend.alias("spend"),
                       (F.col("yhat_base") + F.col("slope") * (spend - F.col("base"))).alias("predicted_revenue"))
