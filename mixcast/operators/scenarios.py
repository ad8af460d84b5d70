"""What-if scenarios scored against every unit's model.

A scenario table (fixed size, broadcast after a size check) is joined to the
planning row of every unit; each scenario kind sets the channel mix ``a`` as
a column expression of the unit's base mix, and the mix is scored with the
unit's slopes.  The output is one row per (unit, scenario): that product is
the result itself, so nothing beyond it is materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.labels import canonical_label, trim_lower
from mixcast.operators.allocation import score_mix
from mixcast.spec import CHANNEL_LABELS, SERIES

KINDS = ("baseline", "proportional", "focus", "reallocation", "custom")
BASELINE_SCENARIO_ID = 1


def normalize_plans(plans: DataFrame, labels: Sequence[str] = CHANNEL_LABELS) -> DataFrame:
    """Scenario plans with canonical kind and channels, custom entries summed per channel,
    and a ``reason`` for plans that cannot be scored (NULL when valid)."""
    from mixcast.shipping import ensure_shipped

    ensure_shipped(plans.sparkSession)
    lab = list(labels)
    entries = plans.select("scenario_id", F.explode("allocation").alias("_e")).select(
        "scenario_id", canonical_label(F.col("_e.channel")).alias("_ch"), F.col("_e.spend").alias("_sp"))
    per_channel = entries.where(F.col("_ch").isin(lab)).groupBy("scenario_id").pivot("_ch", lab).agg(
        F.sum("_sp"))
    totals = entries.groupBy("scenario_id").agg(F.sum("_sp").alias("custom_total"))
    per_channel = per_channel.select("scenario_id", *[F.col(l).alias(f"set_{l}") for l in lab])
    p = plans.withColumns({
        "kind_norm": trim_lower(F.col("kind")),
        "focus_norm": canonical_label(F.col("focus_channel")),
        "from_norm": canonical_label(F.col("from_channel")),
        "to_norm": canonical_label(F.col("to_channel")),
    }).join(per_channel, "scenario_id", "left").join(totals, "scenario_id", "left")
    k = F.col("kind_norm")

    def known(c: str) -> Column:
        return F.coalesce(F.col(c).isin(lab), F.lit(False))

    reason = (F.when(~k.isin(list(KINDS)), F.lit("unknown_kind"))
              .when((k == "proportional") & F.col("multiplier").isNull(), F.lit("missing_multiplier"))
              .when((k == "focus") & ~known("focus_norm"), F.lit("unknown_focus_channel"))
              .when((k == "focus") & F.col("focus_multiplier").isNull(), F.lit("missing_focus_multiplier"))
              .when((k == "reallocation") & ~(known("from_norm") & known("to_norm")), F.lit("unknown_channel"))
              .when((k == "reallocation") & F.col("transfer_pct").isNull(), F.lit("missing_transfer_pct")))
    return p.withColumn("reason", reason)


def scenario_mix(labels: Sequence[str] = CHANNEL_LABELS) -> dict[str, Column]:
    """Channel mix ``a_<label>`` of a (plan, planning row) pair, by plan kind."""
    k = F.col("kind_norm")
    base = {l: F.col(f"base_{l}") for l in labels}
    base_map = F.create_map(*[x for l in labels for x in (F.lit(l), base[l])])
    moved = F.col("transfer_pct") * base_map[F.col("from_norm")]
    other = F.coalesce(F.col("other_multiplier"), F.lit(1.0))
    mix = {}
    for l in labels:
        realloc = (base[l] - F.when(F.col("from_norm") == l, moved).otherwise(F.lit(0.0))
                   + F.when(F.col("to_norm") == l, moved).otherwise(F.lit(0.0)))
        mix[l] = (F.when(k == "proportional", F.col("multiplier") * base[l])
                  .when(k == "focus", F.when(F.col("focus_norm") == l, F.col("focus_multiplier")).otherwise(other)
                        * base[l])
                  .when(k == "reallocation", realloc)
                  .when(k == "custom", F.coalesce(F.col(f"set_{l}"), base[l]))
                  .otherwise(base[l]))
    return mix


def score_scenarios(plan: DataFrame, plans: DataFrame, kinds: Sequence[str] = KINDS,
                    labels: Sequence[str] = CHANNEL_LABELS, keys: Sequence[str] = (SERIES,),
                    normalized: bool = False) -> DataFrame:
    """``keys, scenario_id, total_spend, predicted_revenue, roas`` for valid plans of the given kinds.

    Custom plans spend the sum of their entries (unknown channels included,
    channels they omit stay at base); other kinds spend the sum of the mix.
    ``normalized`` says ``plans`` already is ``normalize_plans``' output.
    """
    norm = plans if normalized else normalize_plans(plans, labels)
    valid = norm.where(F.col("reason").isNull() & F.col("kind_norm").isin(list(kinds)))
    pairs = plan.crossJoin(valid)
    mix = scenario_mix(labels)
    total = sum((mix[l] for l in labels[1:]), mix[labels[0]])
    total = F.when(F.col("kind_norm") == "custom", F.coalesce(F.col("custom_total"), F.lit(0.0))).otherwise(total)
    pred = score_mix(F.col("yhat_base"), [(mix[l], F.col(f"slope_{l}"), F.col(f"base_{l}")) for l in labels])
    out = pairs.select(*keys, "scenario_id", total.alias("total_spend"), pred.alias("predicted_revenue"))
    return out.withColumn("roas", F.when(F.col("total_spend") > 0, F.col("predicted_revenue") / F.col("total_spend"))
                          .otherwise(F.lit(0.0)))


def baseline_scenario(plan: DataFrame, labels: Sequence[str] = CHANNEL_LABELS,
                      keys: Sequence[str] = (SERIES,), scenario_id: int = BASELINE_SCENARIO_ID) -> DataFrame:
    """Each unit's operating point scored as the baseline scenario."""
    total = sum((F.col(f"base_{l}") for l in labels[1:]), F.col(f"base_{labels[0]}"))
    out = plan.select(*keys, F.lit(scenario_id).cast("long").alias("scenario_id"), total.alias("total_spend"),
                      F.col("yhat_base").alias("predicted_revenue"))
    return out.withColumn("roas", F.when(F.col("total_spend") > 0, F.col("predicted_revenue") / F.col("total_spend"))
                          .otherwise(F.lit(0.0)))


def compare_scenarios(scored: DataFrame, plans: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Adds plan name and description and the change against each unit's first scenario."""
    w = Window.partitionBy(*keys).orderBy("scenario_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("predicted_revenue").over(w)
    names = plans.select("scenario_id", "name", "description")
    out = scored.join(names, "scenario_id", "left").withColumn("_first", first)
    return out.select(
        *keys, "scenario_id", "total_spend", "predicted_revenue", "roas", "name", "description",
        F.when(F.col("_first") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * (F.col("predicted_revenue") - F.col("_first")) / F.abs(F.col("_first"))).alias("vs_first_pct"))
