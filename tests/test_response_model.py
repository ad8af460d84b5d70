"""The response model's curves, budgets split on them, and searches over model types."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcast.operators import response_model as R
from mixcast.plans import model_jobs, response_jobs
from mixcast.plans.common import load_design
from mixcast.spec import CHANNELS, CONTROLS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def best_split(effect, k, budget):
    """Bisection on the common marginal return."""
    gain = np.maximum(effect, 0)
    top = np.where((k > 0) & (gain > 0), gain / np.where(k > 0, k, 1), 0)
    use = top > 0
    lo, hi = -2000.0, np.log(top[use].max())
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if (k[use] * np.maximum(np.log(top[use]) - mid, 0)).sum() > budget else (lo, mid)
    out = np.zeros(len(k))
    out[use] = k[use] * np.maximum(np.log(top[use]) - hi, 0)
    return out


def test_curves_match_a_direct_fit(spark, folder):
    got = response_jobs.run_response_curves(spark, folder).toPandas().set_index(["series_id", "channel"])
    rows = load_design(spark, folder).toPandas()
    decay = dict(zip(CHANNELS, (0.7, 0.5, 0.3, 0.4, 0.2, 0.6), strict=True))
    rate = dict(zip(CHANNELS, (1, 3, 2, 4, 5, 2), strict=True))
    for unit, g in list(rows.sort_values("week_start").groupby("series_id"))[:15]:
        train = g["is_train"].to_numpy()
        if not train.any():
            assert unit not in got.index.get_level_values(0)
            continue
        x, ks = [], []
        for c in CHANNELS:
            a, carried = 0.0, []
            for v in g[c]:
                a = v + decay[c] * a
                carried.append(a)
            top = max(carried)
            x.append(1 - np.exp(-rate[c] * np.maximum(carried, 0) / top) if top > 0 else np.zeros(len(g)))
            ks.append((1 - decay[c]) * max(top, 0) / rate[c])
        x = np.column_stack([*x, g[list(CONTROLS)].to_numpy(float)])
        mean, scale = x[train].mean(0), x[train].std(0)
        scale[scale < 1e-12 * np.maximum(1, abs(mean))] = 1
        z = (x[train] - mean) / scale
        y = g["revenue"].to_numpy()
        slopes = np.linalg.solve(z.T @ z + np.eye(10), z.T @ (y[train] - y[train].mean())) / scale
        base = y[train].mean() + (slopes * (np.r_[np.zeros(6), x[:, 6:].mean(0)] - mean)).sum()
        for i, c in enumerate(CHANNELS):
            r = got.loc[(unit, c.removesuffix("_spend"))]
            assert np.allclose([r.effect, r.k, r.base_revenue], [slopes[i], ks[i], base], rtol=1e-6, atol=1e-6 * abs(y).max())


def test_split_of_many_lines_equals_bisection(spark):
    rng = np.random.default_rng(3)
    lines = pd.DataFrame({
        "market": np.repeat([1, 2, 3, 4], [400, 5, 3, 2]), "effect": rng.normal(50, 60, 410), "k": rng.gamma(2, 30, 410) * (rng.random(410) > 0.1)})
    lines.loc[lines.market == 3, "effect"] = [90.0, 90.0, -5.0]
    lines.loc[lines.market == 3, "k"] = 30.0
    lines.loc[lines.market == 4, "effect"] = -1.0
    budget = {1: 9000.0, 2: 40.0, 3: 12.0, 4: 7.0}
    df = spark.createDataFrame(lines.assign(budget=lines.market.map(budget), now=lines.market.map(budget) / lines.groupby("market").market.transform("size")))
    got = R.split_budget(R.funding_order(df, ["market"]), ["market"], "budget", F.col("now")).toPandas()
    assert len(got) == len(lines)
    for market, g in got.groupby("market"):
        assert g.planned_spend.sum() == pytest.approx(budget[market])
        if market < 4:
            assert np.allclose(g.planned_spend, best_split(g.effect.to_numpy(), g.k.to_numpy(), budget[market]), atol=1e-6)
            paid = g[g.planned_spend > 1e-9].marginal_return
            assert paid.max() - paid.min() < 1e-9 and g.marginal_return.max() <= paid.max() + 1e-9


def test_market_and_peak_plans_keep_their_budgets(spark, folder):
    market = response_jobs.run_market_budget_split(spark, folder).toPandas()
    totals = market.groupby(["market_id", "currency"])[["current_spend", "planned_spend"]].sum()
    assert len(market) and np.allclose(totals.current_spend, totals.planned_spend) and (market.group_gain >= 0).all()
    peak = response_jobs.run_peak_season_plan(spark, folder).toPandas()
    plans = peak.assign(current_spend=peak.current_spend.clip(lower=0)).groupby(["series_id", "budget_multiplier"])
    sums = plans[["current_spend", "planned_spend"]].sum()
    assert len(peak) and (plans.size() == 6).all()
    assert np.allclose(sums.current_spend * sums.index.get_level_values(1), sums.planned_spend)
    tops = plans.marginal_return.max().unstack()
    assert (tops.diff(axis=1).iloc[:, 1:] <= 1e-9).all().all()


def test_monthly_parts_sum_to_the_prediction(spark, folder):
    got = response_jobs.run_monthly_revenue_attribution(spark, folder).toPandas()
    months = got.groupby(["series_id", "month"])
    assert len(got) and (months.size() == 7).all()
    shares = months.share_pct.sum(min_count=1).dropna()
    assert np.allclose(shares, 100)
    assert got[got.component == "base"][["spend", "roas", "roi_pct", "rank"]].isna().all().all()
    assert (months["rank"].max() == 6).all()


def test_units_without_own_settings_score_as_by_default(spark, folder):
    got = response_jobs.run_unit_settings_training(spark, folder).toPandas()
    same = got[got.n_own == 0]
    assert len(got) > 0
    assert np.allclose(same.rmse, same.default_rmse, rtol=1e-6)
    if len(got) > len(same):
        assert (got[got.n_own > 0].rmse != got[got.n_own > 0].default_rmse).any()


def test_selected_model_has_the_best_fold_score(spark, folder):
    got = model_jobs.run_model_selection(spark, folder).toPandas()
    assert len(got) and got.series_id.is_unique and (got.l1_ratio.notna() == (got.model_type == "elasticnet")).all()
    design = load_design(spark, folder).where("is_train").toPandas()
    features = [*CHANNELS, *CONTROLS]
    for r in got.head(8).itertuples():
        g = design[design.series_id == r.series_id].sort_values("week_start")
        n, t = len(g), len(g) // 6
        x, y = g[features].to_numpy(float), g.revenue.to_numpy()
        for alpha in (0.001, 0.01, 0.1, 1, 10, 100):
            scores = []
            for s in (n - i * t for i in range(5, 0, -1)):
                mean, scale = x[:s].mean(0), x[:s].std(0)
                scale[scale < 1e-12 * np.maximum(1, abs(mean))] = 1
                z = (x[:s] - mean) / scale
                w = np.linalg.solve(z.T @ z + alpha * np.eye(10), z.T @ (y[:s] - y[:s].mean()))
                test = slice(s, s + t)
                miss = ((y[test] - y[:s].mean() - (x[test] - mean) / scale @ w) ** 2).sum()
                spread = ((y[test] - y[test].mean()) ** 2).sum()
                if t > 1 and spread > 0:
                    scores.append(1 - miss / spread)
            if len(scores) == 5:
                assert np.mean(scores) <= r.cv_score + 2e-6 * max(1, abs(r.cv_score))


def test_configurations_are_ranked_within_each_unit(spark, folder):
    got = model_jobs.run_spec_cross_validation(spark, folder).toPandas()
    assert len(got) and not got.duplicated(["series_id", "spec_id"]).any()
    specs = spark.read.parquet(f"{folder}/model_specs.parquet").toPandas().set_index("spec_id")
    folds = specs.n_splits.fillna(5).astype(int)
    assert (got.n_folds == got.spec_id.map(folds)).all()
    for _, g in got.dropna(subset=["r2_mean"]).groupby("series_id"):
        v = g.r2_mean.to_numpy()
        ahead = (v[None, :] > v[:, None] + 1e-6 * np.maximum(1, abs(v))[:, None]).sum(1)
        assert (g["rank"].to_numpy() == 1 + ahead).all()
