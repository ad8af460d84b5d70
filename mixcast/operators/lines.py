"""Raw media delivery lines: current versions, weekly roll-ups and reconciliation.

Lines are the largest table.  Every step here is a grouped aggregate with
map-side combining or an equi-join on the roll-up keys, so a hot market (one
holds about a tenth of all lines) is split across tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.functions.dates import monday_on_or_before, month_start
from mixcast.functions.labels import with_canonical_label
from mixcast.operators.ingest import latest_versions
from mixcast.spec import ALL_CHANNEL_LABELS, CHANNEL_LABELS, DATE, SERIES

LINE_COLUMNS = ("line_id", "series_id", "market_id", "channel", "spend_date", "amount", "impressions",
                "campaign", "booked_at", "source")
#: Campaign of lines that name none, and of revenue that no campaign's spend explains.
NO_CAMPAIGN = "(none)"


def classified_lines(spend_lines: DataFrame) -> DataFrame:
    """Latest version of each line with its canonical label and a quarantine ``reason`` (NULL if kept)."""
    latest = latest_versions(spend_lines, ("line_id",), "booked_at")
    labelled = with_canonical_label(latest, "channel", "_label", source=spend_lines)
    reason = (F.when(F.col("channel").isNull(), F.lit("null_channel"))
              .when(~F.col("_label").isin(list(ALL_CHANNEL_LABELS)), F.lit("unknown_channel"))
              .when(F.col("amount").isNull(), F.lit("null_amount")))
    return labelled.withColumn("reason", reason)


def current_lines(spend_lines: DataFrame) -> DataFrame:
    """Kept lines, one per ``line_id``, with ``channel`` replaced by its canonical label."""
    c = classified_lines(spend_lines)
    return c.where(F.col("reason").isNull()).withColumn("channel", F.col("_label")).select(*LINE_COLUMNS)


def quarantined_lines(spend_lines: DataFrame) -> DataFrame:
    """Latest versions that were set aside, with the raw label and a reason."""
    c = classified_lines(spend_lines)
    return c.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def weekly_channel_spend(lines: DataFrame) -> DataFrame:
    """Current lines rolled up per (series_id, Monday week, channel).

    Spend is summed exactly as decimals and rounded to cents, so the result
    does not depend on how the lines are partitioned.
    """
    return (
        lines.withColumn(DATE, monday_on_or_before(F.col("spend_date")))
        .groupBy(SERIES, DATE, "channel")
        .agg(
            F.round(F.sum(F.col("amount").cast("decimal(38,6)")), 2).cast("double").alias("spend"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("impressions").alias("impressions"),
        )
    )


def monthly_campaign_spend(lines: DataFrame) -> DataFrame:
    """``spend`` of current lines per unit, month of the line's Monday, channel and campaign.

    Lines without a campaign, or with a blank one, form ``(none)``; other names count as written.
    """
    blank = F.col("campaign").isNull() | F.col("campaign").rlike(r"(?U)\A\s*\z")
    return lines.groupBy(
        SERIES, month_start(monday_on_or_before(F.col("spend_date"))).alias("month"), "channel",
        F.when(blank, NO_CAMPAIGN).otherwise(F.col("campaign")).alias("campaign"),
    ).agg(F.round(F.sum(F.col("amount").cast("decimal(38,6)")), 2).alias("spend"))


def campaign_shares(brought: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Share a channel's monthly ``attributed_revenue`` among its campaigns by their spend above 0.

    ``brought``: unit, month, channel and revenue; ``campaigns``: from ``monthly_campaign_spend``. Revenue of
    months in which no campaign spent anything, as carry-over brings, goes to ``(none)``.
    """
    keys = [SERIES, "month", "channel"]
    paid = F.when(F.col("spend") > 0, F.col("spend").cast("double"))
    funded = campaigns.groupBy(*keys).agg(F.sum(paid).alias("_paid"))
    months = brought.join(funded, keys, "left")
    shared = months.join(campaigns, keys).select(
        SERIES, "channel", "campaign", "spend", F.coalesce(F.col("attributed_revenue") * paid / F.col("_paid"), F.lit(0.0)).alias("attributed_revenue"))
    unshared = months.where("_paid IS NULL").select(
        SERIES, "channel", F.lit(NO_CAMPAIGN).alias("campaign"), F.lit(0).cast(campaigns.schema["spend"].dataType).alias("spend"), "attributed_revenue")
    total = shared.unionByName(unshared).groupBy(SERIES, "channel", "campaign").agg(
        F.sum("spend").cast("double").alias("spend"), F.sum("attributed_revenue").alias("attributed_revenue"))
    return total.withColumn("roas", F.when(F.col("spend") > 0, F.col("attributed_revenue") / F.col("spend")).otherwise(0.0))


def weekly_spend_by_source(lines: DataFrame) -> DataFrame:
    """Current lines rolled up per (series_id, Monday week, channel, source), exact decimal sums.

    Splits each weekly channel figure by where the lines came from, so a
    reconciliation gap can be traced to a delivery source.
    """
    return (
        lines.withColumn(DATE, monday_on_or_before(F.col("spend_date")))
        .groupBy(SERIES, DATE, "channel", "source")
        .agg(
            F.round(F.sum(F.col("amount").cast("decimal(38,6)")), 2).cast("double").alias("spend"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def panel_long(panel: DataFrame, labels=ALL_CHANNEL_LABELS) -> DataFrame:
    """Non-NULL channel cells of a wide panel as ``series_id, week_start, channel, panel_spend``."""
    cols = [f"{c}_spend" for c in labels]
    long = panel.select(SERIES, DATE, *cols).unpivot([SERIES, DATE], cols, "_col", "panel_spend")
    return long.where(F.col("panel_spend").isNotNull()).select(
        SERIES, DATE, F.regexp_replace("_col", "_spend$", "").alias("channel"), "panel_spend")


def spend_reconciliation(weekly: DataFrame, panel: DataFrame) -> DataFrame:
    """Line roll-ups against the panel's delivered spend, per unit, week and channel."""
    key = [SERIES, DATE, "channel"]
    lines = weekly.select(*key, F.col("spend").alias("line_spend"))
    both = lines.join(panel_long(panel), key, "full_outer")
    diff = F.round(F.coalesce("panel_spend", F.lit(0.0)) - F.coalesce("line_spend", F.lit(0.0)), 2)
    status = (F.when(F.abs(F.col("difference")) <= 0.01, F.lit("match"))
              .when(F.col("line_spend").isNull(), F.lit("missing_lines"))
              .when(F.col("panel_spend").isNull(), F.lit("missing_panel"))
              .otherwise(F.lit("mismatch")))
    return both.withColumn("difference", diff).withColumn("status", status).select(
        *key, "line_spend", "panel_spend", "difference", "status")


def rebuild_panel(panel: DataFrame, weekly: DataFrame, labels=ALL_CHANNEL_LABELS) -> DataFrame:
    """The panel with channel spend taken from line roll-ups (0 where a week has no line)."""
    wide = weekly.groupBy(SERIES, DATE).pivot("channel", list(labels)).agg(F.first("spend"))
    wide = wide.select(SERIES, DATE, *[F.col(c).alias(f"_l_{c}") for c in labels])
    joined = panel.join(wide, [SERIES, DATE], "left")
    return joined.withColumns({
        f"{c}_spend": F.coalesce(F.col(f"_l_{c}"), F.lit(0.0)) for c in labels
    }).select(*panel.columns)


def market_week_spend(panel: DataFrame, units: DataFrame, markets: DataFrame,
                      labels=CHANNEL_LABELS) -> DataFrame:
    """Spend and delivered revenue per market, week and channel.

    Panel rows are unique per (unit, week), so each contributes once per
    channel: ``n_series`` is the count of non-NULL cells and ``revenue`` the
    week's summed revenue, the same for every channel of the week.
    """
    cols = [f"{c}_spend" for c in labels]
    joined = (panel.select(SERIES, DATE, "revenue", *cols)
              .join(units.select(SERIES, "market_id"), SERIES)
              .join(markets.select("market_id", "market_code"), "market_id"))
    long = joined.unpivot(["market_id", "market_code", SERIES, DATE, "revenue"], cols, "_col", "x")
    return long.groupBy("market_id", DATE, F.regexp_replace("_col", "_spend$", "").alias("channel")).agg(
        F.first("market_code").alias("market_code"),
        F.count("x").alias("n_series"),
        F.sum("x").alias("spend"),
        F.sum("revenue").alias("revenue"),
    ).select("market_id", "market_code", DATE, "channel", "n_series", "spend", "revenue")


def spend_quantiles(weekly: DataFrame, units: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of weekly spend per market and channel (exact count)."""
    joined = weekly.join(units.select(SERIES, "market_id"), SERIES)
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("market_id", "channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "market_id", "channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def campaigns_per_market(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per market and month: exact line count, approximate distinct campaigns and units."""
    return lines.groupBy("market_id", month_start(F.col("spend_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("campaign", rsd).alias("n_campaigns"),
        F.approx_count_distinct(SERIES, rsd).alias("n_series"),
    )
