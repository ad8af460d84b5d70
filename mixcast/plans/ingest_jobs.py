"""Ingest jobs: the clean panel, delivery lines and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import lines as L
from mixcast.operators.ingest import clean_panel, quarantine_counts, quarantine_detail
from mixcast.plans.common import load_panel
from mixcast.session import job_dir
from mixcast.sources.tables import read_table, table_path
from mixcast.spec import ALL_CHANNELS, CHANNELS


def run_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel and the set-aside rows; return the clean panel as written.

    A rerun overwrites both tables.
    """
    raw = read_table(spark, data_dir, "media_weeks")
    out = job_dir(spark, "clean_panel")
    quarantine_detail(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_panel(raw).write.mode("overwrite").parquet(f"{out}/panel")
    return spark.read.parquet(f"{out}/panel")


def run_panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of set-aside panel rows per unit and reason (and write the rows themselves)."""
    raw = read_table(spark, data_dir, "media_weeks")
    quarantine_detail(raw).write.mode("overwrite").parquet(f"{job_dir(spark, 'panel_quarantine')}/rows")
    return quarantine_counts(raw)


def run_spend_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current lines and quarantined lines (with reason); return the current lines."""
    raw = read_table(spark, data_dir, "spend_lines")
    out = job_dir(spark, "spend_lines_current")
    classified = L.classified_lines(raw)
    classified.write.mode("overwrite").parquet(f"{out}/classified")
    c = spark.read.parquet(f"{out}/classified")
    c.where(F.col("reason").isNotNull()).select(*L.LINE_COLUMNS, "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine")
    c.where(F.col("reason").isNull()).withColumn("channel", F.col("_label")).select(*L.LINE_COLUMNS).write.mode(
        "overwrite").parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_lines(read_table(spark, data_dir, "spend_lines"))


def run_weekly_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend per unit and channel from current lines, written as a table."""
    out = f"{job_dir(spark, 'weekly_channel_spend')}/weekly"
    L.weekly_channel_spend(_current(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_weekly_spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend per unit, channel and delivery source from current lines."""
    return L.weekly_spend_by_source(_current(spark, data_dir))


def run_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line roll-ups against the delivered panel per unit, week and channel."""
    weekly = L.weekly_channel_spend(_current(spark, data_dir))
    return L.spend_reconciliation(weekly, load_panel(spark, data_dir, ALL_CHANNELS))


def run_spend_panel_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with channel spend from the line roll-ups, written as a table."""
    weekly = L.weekly_channel_spend(_current(spark, data_dir))
    out = f"{job_dir(spark, 'spend_panel_rebuild')}/panel"
    L.rebuild_panel(load_panel(spark, data_dir), weekly).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_market_week_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend and revenue per market and channel."""
    return L.market_week_spend(load_panel(spark, data_dir, (*CHANNELS, "revenue")),
                               read_table(spark, data_dir, "plan_units"),
                               read_table(spark, data_dir, "markets"))


def run_spend_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly spend quantiles per market and channel."""
    weekly = L.weekly_channel_spend(_current(spark, data_dir))
    return L.spend_quantiles(weekly, read_table(spark, data_dir, "plan_units"))


def run_campaigns_per_market_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct campaigns and units per market and month."""
    return L.campaigns_per_market(_current(spark, data_dir))


def run_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries that the stored clean panel lacks; returns the final table.

    The first run loads deliveries up to the 70th percentile of ``delivered_at``, then three later batches.
    """
    from mixcast.plans.incremental import PanelStore, delivery_batches, delivery_cutoffs, state_root, unmerged

    raw = read_table(spark, data_dir, "media_weeks")
    store = PanelStore(spark, state_root(spark, "panel_upsert", data_dir))
    last = store.last_batch()
    batches = delivery_batches(raw, delivery_cutoffs(raw, [0.7, 0.8, 0.9]) if last is None else [])
    for i, rows in enumerate(batches, 0 if last is None else last + 1):
        fresh = unmerged(rows, store.table())
        if i == 0 or not fresh.isEmpty():
            store.apply(i, fresh)
    return store.table()


def run_stream_panel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the clean panel from ``media_weeks`` read as a stream (checkpointed)."""
    from mixcast.plans.incremental import state_root
    from mixcast.streaming.panel import panel_stream, run_panel_stream

    rows = panel_stream(spark, table_path(data_dir, "media_weeks"))
    return run_panel_stream(spark, rows, state_root(spark, "stream_panel_latest", data_dir))


def run_stream_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly spend per unit and channel from ``spend_lines`` read as a stream (checkpointed)."""
    from mixcast.plans.incremental import state_root
    from mixcast.streaming.lines import lines_stream, run_rollup_stream

    rows = lines_stream(spark, table_path(data_dir, "spend_lines"))
    return run_rollup_stream(spark, rows, state_root(spark, "stream_spend_rollup", data_dir))
