import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcast.functions import curves
from mixcast.operators import carryover as C
from mixcast.operators import saturation as S


def series(spark, values, sid=1):
    rows = [(sid, dt.date(2024, 1, 1) + dt.timedelta(weeks=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, week_start date, x double")


def collect(df, col):
    return [r[col] for r in df.orderBy("series_id", "week_start").collect()]


def test_geometric_steps_keep_their_exact_fractions(spark):
    """Halves and quarters have exact doubles, so every step can be compared exactly; credits count as they are."""
    out = series(spark, [8, -4, 0, 16]).withColumn("a", C.geometric_adstock("x", 0.25))
    assert collect(out, "a") == [8.0, -2.0, -0.5, 15.875]


@pytest.mark.parametrize("decay", [-0.1, float("nan")])
def test_decays_that_are_no_share_are_rejected(spark, decay):
    with pytest.raises(ValueError, match="decay"):
        C.carry_over(series(spark, [1]), {"x": decay})


def test_geometric_null_poisons_later_rows(spark):
    out = series(spark, [1, 2, None, 4, 5]).withColumn("a", C.geometric_adstock("x", 0.5))
    assert collect(out, "a") == [1.0, 2.5, None, None, None]


def test_geometric_is_not_truncated_and_ignores_row_order(spark):
    vals = list(np.random.default_rng(1).uniform(0, 100, 40))
    df = series(spark, vals).orderBy(F.rand(3))
    got = collect(df.withColumn("a", C.geometric_adstock("x", 0.9)), "a")
    acc, want = 0.0, []
    for v in vals:
        acc = v + 0.9 * acc
        want.append(acc)
    assert np.allclose(got, want, rtol=1e-12)


def test_geometric_decay_zero_and_one(spark):
    vals = [3.0, 1.0, 2.0]
    assert collect(series(spark, vals).withColumn("a", C.geometric_adstock("x", 0.0)), "a") == vals
    assert collect(series(spark, vals).withColumn("a", C.geometric_adstock("x", 1.0)), "a") == [3.0, 4.0, 6.0]


def test_weibull_impulse_window(spark):
    w = C.weibull_weights(3.0, 5.0, 12)
    assert w[0] == 0.0 and abs(sum(w) - 1.0) < 1e-12
    out = series(spark, [1000] + [0] * 19).withColumn("a", C.weibull_adstock("x", w))
    got = collect(out, "a")
    assert got[0] == 0.0 and all(v == 0.0 for v in got[13:])
    assert abs(sum(got) - 1000.0) < 1e-9


def test_weibull_rejects_shape_below_one():
    with pytest.raises(ValueError):
        C.weibull_weights(0.5, 5.0)


def test_weibull_weight_array_matches_literal_weights(spark):
    df = spark.range(1).select(C.weibull_weight_array(2.0, F.lit(7.0)).alias("w"))
    assert np.allclose(df.first()["w"], C.weibull_weights(2.0, 7.0), rtol=1e-12)


def test_decay_search_recovers_planted_decay(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 100, 120)
    acc, ad = 0.0, []
    for v in x:
        acc = v + 0.6 * acc
        ad.append(acc)
    rows = [(7, dt.date(2020, 1, 6) + dt.timedelta(weeks=i), float(v), float(3 * a + 10))
            for i, (v, a) in enumerate(zip(x, ad))]
    df = spark.createDataFrame(rows, "series_id long, week_start date, tv_spend double, revenue double")
    best = C.decay_search(df, columns=("tv_spend",)).first()
    assert best["optimal_decay"] == 0.6 and best["correlation"] > 0.999999


def test_decay_search_single_row_falls_back(spark):
    one = spark.createDataFrame([(8, dt.date(2020, 1, 6), 5.0, 1.0)],
                                "series_id long, week_start date, tv_spend double, revenue double")
    f = C.decay_search(one, columns=("tv_spend",)).first()
    assert (f["optimal_decay"], f["correlation"]) == (0.5, 0.0)


def test_curves_at_points_with_known_values(spark):
    """Half of the way at a curve's own half point, nothing at zero."""
    row = spark.range(1).select(
        curves.hill(F.lit(0.3), 2.0, 0.3).alias("hill"), curves.exponential(F.lit(float(np.log(2))), 1.0).alias("exponential"),
        curves.power(F.lit(0.25), 0.5).alias("power"), curves.hill(F.lit(0.0), 3.0, 0.7).alias("nothing")).first()
    assert [row.hill, row.exponential, row.power, row.nothing] == pytest.approx([0.5, 0.5, 0.5, 0.0], abs=1e-15)


def test_curves_keep_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = df.select(curves.exponential(F.col("x"), 1.0).alias("e"), curves.hill(F.col("x"), 2.0, 1.0).alias("h"),
                    curves.power(F.col("x"), 0.5).alias("p")).first()
    assert row["e"] is None and row["h"] is None and row["p"] is None


def test_minmax_constant_series_is_zero(spark):
    out = series(spark, [4, 4, 4, None]).withColumn("u", S.minmax("x"))
    assert collect(out, "u") == [0.0, 0.0, 0.0, None]


def brute_decay_search(pdf, channel):
    out = {}
    for sid, g in pdf.sort_values("week_start").groupby("series_id"):
        best = None
        for d in C.DECAY_GRID:
            acc, dead, ad = 0.0, False, []
            for v in g[channel]:
                dead = dead or v is None or np.isnan(v)
                acc = np.nan if dead else v + d * acc
                ad.append(acc)
            a = np.array(ad, dtype=float)
            y = g["revenue"].to_numpy(dtype=float)
            ok = ~np.isnan(a) & ~np.isnan(y)
            if ok.sum() >= 2 and a[ok].std() > 0 and y[ok].std() > 0:
                r = np.corrcoef(a[ok], y[ok])[0, 1]
                if best is None or abs(r) > abs(best[1]) + 1e-12:
                    best = (d, r)
        out[sid] = best or (0.5, 0.0)
    return out


def test_decay_search_matches_brute_force_on_dirty_panel(spark, odd):
    from mixcast.plans.common import load_panel

    panel = load_panel(spark, odd)
    pdf = panel.select("series_id", "week_start", "tv_spend", "revenue").toPandas()
    want = brute_decay_search(pdf, "tv_spend")
    got = {r["series_id"]: (r["optimal_decay"], r["correlation"])
           for r in C.decay_search(panel, columns=("tv_spend",)).collect()}
    assert set(got) == set(want)
    for sid, (d, r) in want.items():
        assert got[sid][0] == d and abs(got[sid][1] - r) < 1e-9


@pytest.mark.parametrize("block_days", [7, 100, 224])
def test_carry_over_by_blocks_equals_a_fold_of_the_whole_history(spark, odd, block_days):
    from mixcast.plans.common import load_panel

    panel = load_panel(spark, odd)
    decays = {"tv_spend": 0.7, "radio_spend": 0.0, "print_spend": 1.0, "social_spend": F.when(F.col("series_id") % 2 == 0, 0.9).otherwise(0.2)}
    rows = C.carry_over(panel, decays, block_days=block_days).withColumns(
        {f"{c}_whole": C.geometric_adstock(c, d) for c, d in decays.items()}).toPandas()
    assert len(rows) == panel.count() and not [c for c in rows if c.startswith("_")]
    for c in decays:
        assert np.allclose(rows[f"{c}_adstock"].to_numpy(float), rows[f"{c}_whole"].to_numpy(float), rtol=1e-12, atol=1e-9, equal_nan=True)


def test_carry_over_of_a_unit_with_100_000_days(spark):
    """The days of one unit are dealt to several tasks, and a gap of years changes nothing."""
    n = 100_000
    day = F.col("id") + F.when(F.col("id") > 70_000, 900).otherwise(0)
    rows = spark.range(n).select(F.lit(1).cast("long").alias("series_id"), F.date_from_unix_date((day - 90_000).cast("int")).alias("week_start"),
                                 (F.col("id") * 7919 % 1000 / 10).alias("x"))
    got = C.carry_over(rows, {"x": 0.97}).orderBy("week_start").select("x_adstock").toPandas()["x_adstock"].to_numpy()
    acc, want = 0.0, np.empty(n)
    for i in range(n):
        acc = want[i] = i * 7919 % 1000 / 10 + 0.97 * acc
    assert np.allclose(got, want, rtol=1e-12)


def test_decay_search_takes_long_histories_in_small_batches(spark, monkeypatch):
    """What a task holds at a time does not grow with the number of units or the length of their histories."""
    import pyarrow as pa

    from mixcast.operators import carryover
    from mixcast.spec import CHANNELS

    def sizes(batches, keys, grid):
        for batch in batches:
            size = pa.array([float(batch.nbytes)] * len(batch))
            yield pa.record_batch([batch["series_id"], batch["channel"], size, size], ["series_id", "channel", "optimal_decay", "correlation"])

    monkeypatch.setattr(carryover, "_decay_batches", sizes)
    panel = spark.range(300_000).selectExpr("id % 60 AS series_id", "date_add(DATE '2000-01-01', int(id / 60)) AS week_start",
                                            "double(id) AS revenue", *[f"double(id % 7) AS {c}" for c in CHANNELS])
    found = carryover.decay_search(panel)
    assert found.count() == 60 * len(CHANNELS)
    assert found.agg(F.max("correlation")).first()[0] < 6e6


def test_decay_tuning_searches_once(spark, odd):
    from mixcast.plans.feature_jobs import run_decay_tuning

    assert "MapInArrow" not in run_decay_tuning(spark, odd)._jdf.queryExecution().executedPlan().toString()
