import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcast.operators.ingest import clean_panel
from mixcast.operators.lines import current_lines, weekly_channel_spend
from mixcast.plans.incremental import PanelStore, delivery_batches, delivery_cutoffs, upsert_all
from mixcast.sources.tables import MEDIA_WEEKS, read_table
from mixcast.streaming.lines import lines_stream, run_rollup_stream
from mixcast.streaming.panel import panel_stream, run_panel_stream

from helpers import assert_same_rows, to_pandas

KEY = ["series_id", "week_start"]


@pytest.mark.parametrize("fractions", [[0.5], [0.2, 0.6, 0.9], [0.95]])
def test_upsert_equals_clean_panel_for_any_split(spark, odd, tmp_path, fractions):
    raw = read_table(spark, odd, "media_weeks")
    cuts = delivery_cutoffs(raw, fractions)
    final = upsert_all(spark, str(tmp_path / "store"), delivery_batches(raw, cuts))
    assert_same_rows(to_pandas(final), to_pandas(clean_panel(raw)), KEY)


def test_rerun_of_a_batch_is_a_noop(spark, odd, tmp_path):
    raw = read_table(spark, odd, "media_weeks")
    batches = delivery_batches(raw, delivery_cutoffs(raw, [0.5]))
    store = PanelStore(spark, str(tmp_path / "s"))
    assert store.apply(0, batches[0]) and store.apply(1, batches[1])
    assert not store.apply(1, batches[1])
    # A restarted job resumes after the last committed batch.
    again = PanelStore(spark, str(tmp_path / "s"))
    assert again.last_batch() == 1
    assert_same_rows(to_pandas(again.table()), to_pandas(clean_panel(raw)), KEY)


def split_into_files(df, folder, n):
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(n))).repartition(n, "_p").drop("_p").write.mode(
        "overwrite").parquet(folder)


def test_stream_panel_equals_batch_and_survives_restart(spark, odd, tmp_path):
    raw = read_table(spark, odd, "media_weeks")
    src = str(tmp_path / "src")
    split_into_files(raw, src, 4)
    root = str(tmp_path / "state")
    out = run_panel_stream(spark, panel_stream(spark, src, max_files_per_trigger=1), root)
    expected = to_pandas(clean_panel(raw))
    assert_same_rows(to_pandas(out), expected, KEY)
    aside = spark.read.parquet(f"{root}/quarantine").where("week_start IS NULL").count()
    assert aside == raw.where("week_start IS NULL").count() > 0
    again = run_panel_stream(spark, panel_stream(spark, src, max_files_per_trigger=1), root)
    assert_same_rows(to_pandas(again), expected, KEY)


def test_stream_rollup_equals_batch(spark, odd, tmp_path):
    raw = read_table(spark, odd, "spend_lines")
    src = str(tmp_path / "lines")
    split_into_files(raw, src, 3)
    out = run_rollup_stream(spark, lines_stream(spark, src, max_files_per_trigger=1), str(tmp_path / "state"))
    expected = to_pandas(weekly_channel_spend(current_lines(raw)))
    assert_same_rows(to_pandas(out), expected, ["series_id", "week_start", "channel"])
    assert os.path.isdir(tmp_path / "state" / "checkpoint")


def test_weekly_retrain_ends_equal_to_full_training(spark, odd, tmp_path):
    from mixcast.plans.model_jobs import train
    from mixcast.plans.retrain import RetrainStore, drift_alerts
    from mixcast.plans.incremental import weekly_cutoffs

    raw = read_table(spark, odd, "media_weeks")
    batches = delivery_batches(raw, weekly_cutoffs(raw, 2))
    store = RetrainStore(spark, str(tmp_path / "retrain"))
    # Stop after the first batch, then resume with a fresh store object.
    store.apply(0, batches[0])
    final = RetrainStore(spark, str(tmp_path / "retrain")).resume(batches)
    _, expected = train(clean_panel(raw).drop("podcast_spend"))
    assert_same_rows(to_pandas(final), to_pandas(expected), ["series_id"], rtol=1e-7, atol=1e-6)
    mh, th = store.history()
    assert set(drift_alerts(mh, th).columns) == {"series_id", "batch", "prev_batch", "item", "previous", "current",
                                                 "alert"}


def test_jobs_take_up_deliveries_of_the_same_and_the_next_week(spark, odd, tmp_path):
    """Registered jobs on a folder table that grows between their runs."""
    from mixcast.plans.ingest_jobs import run_panel_upsert, run_stream_panel_latest
    from mixcast.plans.model_jobs import train
    from mixcast.plans.retrain import retrain_store, run_weekly_retrain

    raw = read_table(spark, odd, "media_weeks")
    units = [r.series_id for r in raw.groupBy("series_id").count().orderBy(F.desc("count")).limit(4).collect()]
    raw = raw.where(F.col("series_id").isin(units))
    folder = f"{tmp_path}/media_weeks.parquet"
    raw.write.parquet(folder)
    last = raw.agg(F.max("delivered_at")).first()[0]
    for step, later in enumerate(("1 second", "8 days")):
        if step:
            run_weekly_retrain(spark, str(tmp_path))
        newer = F.lit(str(last)).cast("timestamp_ntz") + F.expr(f"interval {later}")
        changed = raw.where(F.col("series_id") == units[step]).withColumn("revenue", F.col("revenue") * 2 + step)
        run_panel_upsert(spark, str(tmp_path))
        run_stream_panel_latest(spark, str(tmp_path))
        changed.withColumn("delivered_at", newer).dropDuplicates(["week_start"]).write.mode("append").parquet(folder)
    everything = read_table(spark, str(tmp_path), "media_weeks")
    expected = to_pandas(clean_panel(everything))
    assert_same_rows(to_pandas(run_panel_upsert(spark, str(tmp_path))), expected, KEY)
    assert_same_rows(to_pandas(run_stream_panel_latest(spark, str(tmp_path))), expected, KEY)
    final = run_weekly_retrain(spark, str(tmp_path))
    _, trained = train(clean_panel(everything).drop("podcast_spend"))
    assert_same_rows(to_pandas(final), to_pandas(trained), ["series_id"], rtol=1e-7, atol=1e-6)
    store = retrain_store(spark, str(tmp_path))
    refitted = store.history()[0].where(F.col("batch") == store.committed()[-1])
    assert {r.series_id for r in refitted.select("series_id").collect()} <= {units[1]}


def test_every_week_is_refitted_as_the_panel_stood_then(spark, tmp_path):
    """A unit whose revenue stops following its spend half-way raises alerts; a late row of an early week still counts."""
    import datetime as dt

    from mixcast.plans.model_jobs import train
    from mixcast.plans.retrain import RetrainStore, drift_alerts
    from mixcast.spec import CHANNELS, CONTROLS

    rng = np.random.default_rng(3)
    rows = []
    for unit in (1, 2):
        for week in range(60):
            spend = rng.uniform(10, 100, len(CHANNELS))
            slope = -4 if unit == 2 and week >= 30 else 4
            day = dt.datetime(2022, 1, 3) + dt.timedelta(weeks=week)
            values = dict(zip(CHANNELS, spend.tolist())) | dict.fromkeys(CONTROLS, 1.0) | {"holiday_flag": 0, "podcast_spend": None}
            rows.append(values | {"series_id": unit, "week_start": day.date(), "revenue": float(1000 + slope * spend[0] + rng.normal()),
                                  "delivered_at": day + dt.timedelta(days=8), "source_file": "x"})
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in MEDIA_WEEKS) for r in rows], MEDIA_WEEKS)
    late = F.col("series_id").eqNullSafe(1) & (F.col("week_start") == "2022-03-07")
    store = RetrainStore(spark, str(tmp_path))
    store.catch_up(raw.where(~late))
    metrics, models = store.history()
    assert metrics.select("batch").distinct().count() > 45 and store.committed() == list(range(60))
    seen = metrics.where("series_id = 2 AND batch = 40").drop("batch")
    _, alone = train(clean_panel(raw.where("series_id = 2 AND delivered_at < '2022-10-24'")).drop("podcast_spend"))
    assert_same_rows(to_pandas(seen), to_pandas(alone), ["series_id"], rtol=1e-7, atol=1e-6)
    alerts = to_pandas(drift_alerts(metrics, models).where("batch BETWEEN 30 AND 40 AND alert = 'r2_drop'"))
    assert set(alerts.series_id) == {2}
    final = store.catch_up(raw)  # the late row is older than all that was merged
    assert store.committed()[-1] == 60
    _, expected = train(clean_panel(raw).drop("podcast_spend"))
    assert_same_rows(to_pandas(final), to_pandas(expected), ["series_id"], rtol=1e-7, atol=1e-6)
    assert store.catch_up(raw).count() == 2 and store.committed()[-1] == 60


def test_refits_of_many_weeks_write_one_row_each(spark, odd, tmp_path):
    """Weeks merged together leave the history of weeks merged one by one, and no copy of the panel per week."""
    from mixcast.plans.incremental import weekly_cutoffs
    from mixcast.plans.retrain import RetrainStore

    raw = read_table(spark, odd, "media_weeks")
    batches = delivery_batches(raw, weekly_cutoffs(raw, 1))
    single, together = (RetrainStore(spark, str(tmp_path / name)) for name in ("single", "together"))
    single.resume(batches)
    numbered = [rows.withColumn("batch", F.lit(i).cast("long")) for i, rows in enumerate(batches)]
    work = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(f"{work}/training_design"))
    together.apply_all(numbered[0].unionByName(numbered[1]), 1)
    (design,) = set(os.listdir(f"{work}/training_design")) - before
    assert spark.read.parquet(f"{work}/training_design/{design}").count() <= clean_panel(raw).count()
    for one, all_, key in zip(single.history(), together.history(), (["series_id", "batch"], ["series_id", "batch", "feature"]), strict=True):
        assert one.select("batch").distinct().count() > 1
        assert_same_rows(to_pandas(all_), to_pandas(one), key, rtol=1e-6, atol=1e-6)


def test_retraining_reads_the_merged_panel_as_stored(spark, odd, tmp_path, monkeypatch):
    from mixcast.plans import retrain
    from mixcast.plans.incremental import weekly_cutoffs

    read, train = [], retrain.train

    def seen(panel):
        read.append({os.path.dirname(f).rpartition("/retrain/")[2] for f in panel.inputFiles()})
        return train(panel)

    monkeypatch.setattr(retrain, "train", seen)
    raw = read_table(spark, odd, "media_weeks")
    retrain.RetrainStore(spark, str(tmp_path / "retrain")).apply(0, delivery_batches(raw, weekly_cutoffs(raw, 1))[0])
    assert read == [{"panel/versions/b=0"}]
