"""Scheduled retraining: upsert each week's deliveries, refit only the units that changed.

However many weeks are due, they are refitted together: the training job fits each changed unit on its present
panel, and ``operators.refit`` on the panels as they stood at the end of each earlier week due.

State under one folder: the versioned panel store (see ``incremental``), the current model and metrics tables
(``models/b=<k>``, ``metrics/b=<k>``), and what every batch refitted (``history/b=<k>``, a row per refit) for
drift checks.  Batches are committed by their log lines, written last, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.operators.fit import model_terms
from mixcast.operators.ingest import KEY, latest_versions, nan_to_null
from mixcast.operators.refit import earlier_refits
from mixcast.operators.score import adjusted_r2
from mixcast.plans.incremental import PanelStore, state_root, unmerged
from mixcast.plans.model_jobs import TRAINING_FEATURES, train
from mixcast.session import materialize, read_log
from mixcast.sources.tables import read_table
from mixcast.spec import CHANNELS, SERIES


class RetrainStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.panel = PanelStore(spark, f"{root}/panel")

    def metrics(self, b: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/metrics/b={b}")

    def models(self, b: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/models/b={b}")

    def committed(self) -> list[int]:
        log = read_log(self.spark, f"{self.root}/log", "batch long")
        return [] if log is None else sorted({r["batch"] for r in log.collect()})

    def apply(self, batch: int, rows: DataFrame) -> bool:
        """Upsert ``rows``, refit changed units, publish models and metrics for ``batch``; False if that was done."""
        if batch in self.committed():
            return False
        self.apply_all(rows.withColumn("batch", F.lit(batch).cast("long")), batch)
        return True

    def apply_all(self, rows: DataFrame, last: int) -> None:
        """Upsert the raw ``rows`` of one or more batches, numbered by their column ``batch`` up to ``last``.

        The panel is merged first, so that training reads the stored table; the retrain log is written last.
        The merge repeated after a stop is a no-op once the panel store has committed the batch.
        """
        prev = max((b for b in self.committed() if b < last), default=None)
        current = self.panel.table(prev) if prev is not None else None
        fresh = nan_to_null(latest_versions(unmerged(rows, current).drop("source_file"), (*KEY, "batch"), "delivered_at"))
        versions = materialize(fresh, self.spark, "retrain_versions")
        units = versions.groupBy(SERIES).agg(F.max("batch").alias("batch"))
        known = versions
        if current is not None:
            known = versions.unionByName(current.join(units, SERIES, "left_semi").withColumn("batch", F.lit(-1).cast("long")))
        self.panel.apply(last, rows.drop("batch"))
        panel = self.panel.table(last).drop("podcast_spend")
        if current is not None:
            changed = units.select(F.col(SERIES).alias("_unit"))
            panel = panel.join(changed, F.col(SERIES).eqNullSafe(F.col("_unit")), "left_semi")
        models, metrics = train(panel)
        metrics = materialize(metrics, self.spark, "retrain_metrics")
        for name, found in (("metrics", metrics), ("models", model_terms(models, TRAINING_FEATURES))):
            if prev is not None:
                found = getattr(self, name)(prev).join(units, SERIES, "left_anti").unionByName(found)
            found.write.mode("overwrite").parquet(f"{self.root}/{name}/b={last}")
        p = len(TRAINING_FEATURES)
        earlier = earlier_refits(known).withColumns({"n_features": F.lit(p), "adj_r2": adjusted_r2(F.col("r2"), F.col("n_test"), p)})
        newest = models.drop("n_train", "model_type", "alpha", "l1_ratio").join(metrics, SERIES).join(units, SERIES)
        newest.unionByName(earlier).write.mode("overwrite").parquet(f"{self.root}/history/b={last}")
        done = rows.select("batch").distinct().unionByName(self.spark.createDataFrame([(last,)], "batch long")).distinct()
        done.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def resume(self, batches: list[DataFrame]) -> DataFrame:
        """Apply every batch not yet committed, in order; return the latest metrics."""
        for i, rows in enumerate(batches):
            self.apply(i, rows)
        return self.metrics(self.committed()[-1])

    def catch_up(self, media_weeks: DataFrame) -> DataFrame:
        """Replay all deliveries not yet merged, a batch for each week of delivery; return the latest metrics."""
        done = self.committed()
        rows = unmerged(media_weeks, self.panel.table(done[-1]) if done else None)
        rows = rows.withColumn("_week", F.floor((F.unix_date(F.col("delivered_at").cast("date")) + 3) / 7))
        weeks = [r[0] for r in rows.select("_week").distinct().orderBy("_week").collect()]
        if not weeks and done:
            return self.metrics(done[-1])
        start = max([-1, *done, *(b for b, _ in self.panel.committed())]) + 1
        numbers = self.spark.createDataFrame([(w, start + i) for i, w in enumerate(weeks)], "_week long, batch long")
        last = start + max(len(weeks) - 1, 0)
        self.apply_all(rows.join(numbers, "_week").drop("_week"), last)
        return self.metrics(last)

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Metrics and models of every refit, with their ``batch``."""
        refits = self.spark.read.parquet(f"{self.root}/history").where(F.col("b").isin(self.committed()))
        metrics = refits.select(*self.metrics(self.committed()[-1]).columns, "batch")
        return metrics, model_terms(refits, TRAINING_FEATURES, (SERIES, "batch"))


def retrain_store(spark: SparkSession, data_dir: str) -> RetrainStore:
    """The retrain state that belongs to ``data_dir``."""
    return RetrainStore(spark, state_root(spark, "weekly_retrain", data_dir))


def run_weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each new week's deliveries, refit changed units and return the final metrics table."""
    return retrain_store(spark, data_dir).catch_up(read_table(spark, data_dir, "media_weeks"))


def drift_alerts(metrics_hist: DataFrame, models_hist: DataFrame, r2_drop: float = 0.1,
                 mape_rise: float = 5.0, slope_change: float = 0.5) -> DataFrame:
    """Compare each refit with the unit's previous refit and flag significant moves.

    Flags: hold-out R² falling by more than ``r2_drop``; MAPE rising by more
    than ``mape_rise`` points; a channel slope changing sign, or its size by
    more than ``slope_change`` relative.  One row per (unit, batch, item) flagged.
    """
    w = Window.partitionBy(SERIES).orderBy("batch")
    m = metrics_hist.select(SERIES, "batch", "r2", "mape").withColumns({
        "prev_r2": F.lag("r2").over(w), "prev_mape": F.lag("mape").over(w), "prev_batch": F.lag("batch").over(w)})
    r2 = m.where(F.col("prev_r2") - F.col("r2") > r2_drop).select(
        SERIES, "batch", "prev_batch", F.lit("r2").alias("item"), F.col("prev_r2").alias("previous"),
        F.col("r2").alias("current"), F.lit("r2_drop").alias("alert"))
    mape = m.where(F.col("mape") - F.col("prev_mape") > mape_rise).select(
        SERIES, "batch", "prev_batch", F.lit("mape").alias("item"), F.col("prev_mape").alias("previous"),
        F.col("mape").alias("current"), F.lit("mape_rise").alias("alert"))
    wf = Window.partitionBy(SERIES, "feature").orderBy("batch")
    t = models_hist.where(F.col("feature").isin(list(CHANNELS))).select(SERIES, "batch", "feature", "slope").withColumns({
        "prev": F.lag("slope").over(wf), "prev_batch": F.lag("batch").over(wf)}).where(F.col("prev").isNotNull())
    flip = F.signum("slope") != F.signum("prev")
    big = F.abs(F.col("slope") - F.col("prev")) > slope_change * F.abs(F.col("prev"))
    coef = t.where(flip | big).select(
        SERIES, "batch", "prev_batch", F.col("feature").alias("item"), F.col("prev").alias("previous"),
        F.col("slope").alias("current"),
        F.when(flip, F.lit("sign_flip")).otherwise(F.lit("slope_change")).alias("alert"))
    return r2.unionByName(mape).unionByName(coef)


def run_retrain_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the weekly retrain and flag units whose refits moved significantly."""
    store = retrain_store(spark, data_dir)
    store.catch_up(read_table(spark, data_dir, "media_weeks"))
    mh, th = store.history()
    return drift_alerts(mh, th)
