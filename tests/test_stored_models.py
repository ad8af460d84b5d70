"""Models stored with their scaling bounds: scores of later weeks and channel returns, against numpy."""

import brute
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcast.operators.saturation import minmax_normalize, saturate, scaling_bounds
from mixcast.plans import scoring_jobs as S
from mixcast.plans.common import default_panel

RATE = dict(zip(brute.CHANNELS, (1, 3, 2, 4, 5, 2), strict=True))
CUTOFF = pd.Timestamp(S.CUTOFF)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def direct_models(folder):
    """Per unit: feature matrix, training mask, slopes, raw intercept, bounds and rows."""
    panel = brute.clean_panel(folder).dropna(subset=brute.FEATURES)
    for unit, g in panel.groupby("series_id"):
        day = pd.to_datetime(g.week_start)
        train = ((day < CUTOFF) & g.revenue.notna()).to_numpy()
        if not train.any():
            continue
        carried = {}
        for c in brute.CHANNELS:
            a, out = 0.0, []
            for v in g[c]:
                a = v + brute.DECAY[c] * a
                out.append(a)
            carried[c] = np.array(out)
        bounds = {c: (a[train].min(), a[train].max()) for c, a in carried.items()}

        def saturated(c, a, bounds=bounds):
            low, high = bounds[c]
            return 1 - np.exp(-RATE[c] * np.maximum((a - low) / (high - low), 0)) if high > low else np.zeros(len(a))

        week, month = day.dt.isocalendar().week.to_numpy(float), day.dt.month.to_numpy(float)
        turn = 2 * np.pi
        x = np.column_stack([
            *[g[c] for c in brute.CHANNELS], *carried.values(), *[saturated(c, a) for c, a in carried.items()],
            *[g[c] for c in brute.FEATURES[6:]], week, month, day.dt.quarter, day.dt.year,
            np.sin(turn * week / 52), np.cos(turn * week / 52), np.sin(turn * month / 12), np.cos(turn * month / 12)]).astype(float)
        y = g.revenue.to_numpy(float)
        mean, scale = x[train].mean(0), x[train].std(0)
        scale[scale <= 1e-12 * np.maximum(1, abs(mean))] = 1
        z = (x[train] - mean) / scale
        slopes = np.linalg.solve(z.T @ z + np.eye(30), z.T @ (y[train] - y[train].mean())) / scale
        yield unit, g, x, train, slopes, y[train].mean() - slopes @ mean, carried, bounds, saturated


def test_later_weeks_are_scored_with_the_stored_model(spark, folder):
    got = S.run_score_new_weeks(spark, folder).toPandas()
    assert not got.duplicated(["series_id", "week_start"]).any()
    n = 0
    for unit, g, x, _, slopes, base, carried, bounds, _ in direct_models(folder):
        new = (pd.to_datetime(g.week_start) >= CUTOFF).to_numpy()
        own = got[got.series_id == unit].sort_values("week_start")
        assert len(own) == new.sum()
        n += len(own)
        size = max(1.0, g.revenue.abs().max())
        assert np.allclose(own.predicted_revenue, base + x[new] @ slopes, rtol=1e-6, atol=1e-6 * size)
        assert np.allclose(own.actual_revenue.astype(float), g.revenue[new].astype(float), equal_nan=True)
        outside = np.any([(a < bounds[c][0]) | (a > bounds[c][1]) for c, a in carried.items()], axis=0)
        assert (own.out_of_range.to_numpy() == outside[new]).all()
    assert n == len(got) > 0


def test_channel_returns_over_all_features(spark, folder):
    got = S.run_full_channel_returns(spark, folder).toPandas().set_index(["series_id", "channel"])
    units = 0
    for unit, g, x, train, slopes, _, carried, _, saturated in direct_models(folder):
        units += 1
        size = max(1.0, g.revenue.abs().sum())
        for i, c in enumerate(brute.CHANNELS):
            row, spend, a = got.loc[(unit, brute.CH[i])], g[c][train].sum(), carried[c][train]
            brought = sum(slopes[j] * x[train, j].sum() for j in (i, i + 6, i + 12))
            gain = saturated(c, a * 1.1) - saturated(c, a)
            extra = 0.1 * (slopes[i] * spend + slopes[i + 6] * a.sum()) + slopes[i + 12] * gain.sum()
            assert np.allclose([row.spend, row.contribution, row.extra_revenue], [spend, brought, extra], rtol=1e-6, atol=1e-7 * size)
            assert row.saturation_gain == pytest.approx(gain.mean(), abs=1e-9)
            expected = (row.contribution / spend, row.extra_revenue / (spend / 10)) if spend > 0 else (0, 0)
            assert (row.roas, row.marginal_roas) == pytest.approx(expected)
    assert len(got) == 6 * units > 0


def test_no_increase_gains_nothing(spark, folder):
    rows, models = S.trained_until(spark, folder, S.CUTOFF, "unchanged_spend")
    got = S.channel_returns(S.training_weeks(rows, S.CUTOFF), models, increase=0.0)
    assert got.where("saturation_gain <> 0 OR extra_revenue <> 0 OR marginal_roas <> 0").isEmpty()


def test_later_weeks_and_revenue_change_no_score(spark, odd):
    rows = S.feature_rows(default_panel(spark, odd))
    models = S.train_model(S.training_weeks(rows, S.CUTOFF)).toPandas()
    cut = default_panel(spark, odd).where("week_start < '2024-08-01'").withColumn(
        "revenue", F.when(F.col("week_start") < S.CUTOFF, F.col("revenue")))
    again = S.train_model(S.training_weeks(S.feature_rows(cut), S.CUTOFF))
    both = [S.score_weeks(x.where("week_start >= '2024-07-01' AND week_start < '2024-08-01'"), m).toPandas().sort_values(["series_id", "week_start"])
            for x, m in ((rows, spark.createDataFrame(models, again.schema)), (S.feature_rows(cut), again))]
    assert len(both[0]) == len(both[1]) > 0
    assert np.allclose(both[0].predicted_revenue, both[1].predicted_revenue)


def test_bounds_of_training_scale_later_weeks(spark):
    rows = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, None), (2, 5.0)], "series_id long, tv_spend double")
    later = spark.createDataFrame([(1, 15.0), (1, 40.0), (1, 0.0), (2, 9.0), (3, 1.0)], "series_id long, tv_spend double")
    bounds = scaling_bounds(rows, ["tv_spend"])
    got = minmax_normalize(later, ["tv_spend"], bounds=bounds).toPandas().set_index(["series_id", "tv_spend"]).tv_spend_norm
    assert got[[(1, 15.0), (1, 40.0), (1, 0.0), (2, 9.0)]].tolist() == [0.5, 3.0, -1.0, 0.0] and np.isnan(got[(3, 1.0)])
    same = saturate(rows, columns=["tv_spend"], bounds=bounds).select("tv_spend", "tv_spend_saturated")
    assert sorted(map(str, same.collect())) == sorted(map(str, saturate(rows, columns=["tv_spend"]).select("tv_spend", "tv_spend_saturated").collect()))
