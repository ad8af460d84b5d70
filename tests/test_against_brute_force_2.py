"""More Spark jobs against plain pandas / numpy versions of their definitions (sf0.01)."""


import math

import numpy as np
import pandas as pd
import pytest

import brute as B
from helpers import to_pandas
from mixcast.plans import feature_jobs as fj
from mixcast.plans import ingest_jobs as ij
from mixcast.plans import model_jobs as mj
from mixcast.plans import planning_jobs as pj

SAT = dict(zip(B.CHANNELS, [0.0001, 0.0003, 0.0002, 0.0004, 0.0005, 0.0002]))


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ref(data_dir):
    panel = B.clean_panel(data_dir)
    d = B.design(panel)
    models = B.ridge(d)
    return {"panel": panel, "design": d, "models": models, "plan": B.planning(d, models)}


def minmax(x):
    ok = ~np.isnan(x)
    if not ok.any():
        return x
    mn, mx = x[ok].min(), x[ok].max()
    return np.where(ok, 0.0 if mx == mn else (x - mn) / ((mx - mn) if mx != mn else 1.0), np.nan)


CURVES = {
    "hill": lambda u, s: np.maximum(u, 0) ** 2 / (np.maximum(u, 0) ** 2 + (1e4 * s) ** 2),
    "logistic": lambda u, s: 1 / (1 + np.exp(-5e4 * s * (u - 0.5))),
    "power": lambda u, s: np.maximum(u, 0) ** min(5000 * s, 0.99),
}


@pytest.mark.parametrize("method", sorted(CURVES))
def test_saturation_curves(spark, data_dir, ref, method):
    job = {"hill": fj.run_saturation_hill, "logistic": fj.run_saturation_logistic, "power": fj.run_saturation_power}
    got = to_pandas(job[method](spark, data_dir)).set_index(["series_id", "week_start"])
    for sid, g in ref["panel"].groupby("series_id"):
        idx = [(sid, w) for w in g.week_start]
        for c in B.CHANNELS:
            want = CURVES[method](minmax(g[c].to_numpy(float)), SAT[c])
            assert np.allclose(got.loc[idx, f"{c}_saturated"].to_numpy(float), want, rtol=1e-12, atol=1e-12,
                               equal_nan=True)


def adstocked(x, d):
    acc, out = 0.0, []
    for v in x:
        acc = np.nan if np.isnan(acc) or np.isnan(v) else v + d * acc
        out.append(acc)
    return np.array(out)


def test_marginal_returns_and_levels(spark, data_dir, ref):
    mr = to_pandas(fj.run_marginal_returns(spark, data_dir)).set_index(["series_id", "channel"])
    lv = to_pandas(fj.run_saturation_levels(spark, data_dir)).set_index(["series_id", "channel"])
    for sid, g in ref["panel"].groupby("series_id"):
        g = g.sort_values("week_start")
        for c, lab in zip(B.CHANNELS, B.CH):
            x = g[c].to_numpy(float)
            ok = x[~np.isnan(x)]
            if len(ok):
                mn, mx = ok.min(), ok.max()
                D = 1.0 if mx == mn else mx
                u = np.zeros_like(ok) if mx == mn else (ok - mn) / (mx - mn)
                lam = 1e4 * SAT[c]
                want = float(np.mean((1 - np.exp(-lam * np.maximum(ok * 1.1 / D, 0)))
                                     - (1 - np.exp(-lam * np.maximum(u, 0)))))
                assert abs(mr.loc[(sid, lab)].marginal_return - want) < 1e-12
                assert abs(mr.loc[(sid, lab)].efficiency - want / 0.1) < 1e-11
            sat = 1 - np.exp(-1e4 * SAT[c] * np.maximum(minmax(adstocked(x, B.DECAY[c])), 0))
            level = lv.loc[(sid, lab)].saturation_level
            if np.isnan(sat).all():
                assert level is None or np.isnan(level)
            else:
                assert abs(level - np.nanmean(sat)) < 1e-12


def test_score_allocation_and_frontier(spark, data_dir, ref):
    sa = to_pandas(pj.run_score_allocation(spark, data_dir)).set_index("series_id")
    fr = to_pandas(pj.run_budget_frontier(spark, data_dir)).set_index(["series_id", "budget"])
    panel = ref["panel"]
    for sid, p in ref["plan"].items():
        last = panel[panel.series_id == sid].sort_values("week_start").iloc[-1]
        a = {c: (p["base"][c] if pd.isna(last[f"{c}_spend"]) else last[f"{c}_spend"]) for c in B.CH}
        r = sa.loc[sid]
        assert abs(r.predicted_revenue - B.score(p, a)) <= 1e-7 * abs(B.score(p, a))
        assert abs(r.total_spend - sum(a.values())) < 1e-6 and abs(r.base_revenue - p["yb"]) <= 1e-7 * abs(p["yb"])
        top = sorted(B.CH, key=lambda c: (-p["slope"][c], c))[0]
        for budget in range(200_000, 1_000_001, 100_000):
            row = fr.loc[(sid, float(budget))]
            assert row[f"alloc_{top}"] == budget and sum(row[f"alloc_{c}"] for c in B.CH) == budget
            pred = B.score(p, {c: (budget if c == top else 0.0) for c in B.CH})
            assert abs(row.predicted_revenue - pred) <= 1e-7 * abs(pred)


def rank_of(values, v):
    s = np.sort(values)
    lo = int(np.searchsorted(s, v, "left")) + 1
    hi = int(np.searchsorted(s, v, "right"))
    return lo, hi


def test_approximate_aggregates_within_bounds(spark, data_dir):
    weekly = to_pandas(ij.run_weekly_channel_spend(spark, data_dir))
    units = B.read(data_dir, "plan_units")[["series_id", "market_id"]]
    j = weekly.merge(units, on="series_id")
    q = to_pandas(ij.run_spend_quantiles_approx(spark, data_dir)).set_index(["market_id", "channel"])
    for (m, c), g in j.groupby(["market_id", "channel"]):
        vals = g.spend.to_numpy(float)
        n = len(vals)
        row = q.loc[(m, c)]
        assert row.n == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = rank_of(vals, row[col])
            target = math.ceil(qq * n)
            assert hi >= lo, "value must occur in the group"
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1e-9
    lines = to_pandas(ij.run_spend_lines_current(spark, data_dir))
    lines["month"] = lines.spend_date.map(lambda d: d.replace(day=1))
    got = to_pandas(ij.run_campaigns_per_market_approx(spark, data_dir)).set_index(["market_id", "month"])
    rel = []
    for (m, mo), g in lines.groupby(["market_id", "month"]):
        row = got.loc[(m, mo)]
        assert row.n_lines == len(g)
        for exact, approx in ((g.campaign.dropna().nunique(), row.n_campaigns), (g.series_id.nunique(), row.n_series)):
            rel.append(abs(approx - exact) / max(exact, 1))
    rel = np.array(rel)
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95


def test_reconciliation_and_rebuild(spark, data_dir, ref):
    weekly = to_pandas(ij.run_weekly_channel_spend(spark, data_dir))
    lines = {(r.series_id, r.week_start, r.channel): r.spend for r in weekly.itertuples(index=False)}
    panel = ref["panel"]
    cells = {}
    for r in panel.itertuples(index=False):
        for lab in B.CH + ["podcast"]:
            v = getattr(r, f"{lab}_spend")
            if not pd.isna(v):
                cells[(r.series_id, r.week_start, lab)] = v
    rec = to_pandas(ij.run_spend_reconciliation(spark, data_dir))
    assert len(rec) == len(set(lines) | set(cells))
    for r in rec.itertuples(index=False):
        k = (r.series_id, r.week_start, r.channel)
        ls, ps = lines.get(k), cells.get(k)
        diff = round((ps or 0.0) - (ls or 0.0), 2)
        assert abs(r.difference - diff) < 1e-9
        status = ("match" if abs(diff) <= 0.01 else "missing_lines" if ls is None
                  else "missing_panel" if ps is None else "mismatch")
        assert r.status == status
    reb = to_pandas(ij.run_spend_panel_rebuild(spark, data_dir))
    assert len(reb) == len(panel)
    for r in reb.itertuples(index=False):
        for lab in B.CH + ["podcast"]:
            assert getattr(r, f"{lab}_spend") == lines.get((r.series_id, r.week_start, lab), 0.0)


def test_training_job_matches_numpy(spark, data_dir, ref):
    panel = ref["panel"].drop(columns=["podcast_spend"]).sort_values(["series_id", "week_start"])
    got = to_pandas(mj.run_train_models(spark, data_dir)).set_index("series_id")
    for sid, g in panel.groupby("series_id"):
        g = g.copy()
        feats = list(B.CHANNELS)
        for c in B.CHANNELS:
            ad = adstocked(g[c].to_numpy(float), B.DECAY[c])
            g[f"{c}_adstock"] = ad
            g[f"{c}_saturated"] = 1 - np.exp(-1e4 * SAT[c] * np.maximum(minmax(ad), 0))
        wk = pd.to_datetime(g.week_start)
        g["week_of_year"] = wk.dt.isocalendar().week.astype(int).to_numpy()
        g["month"], g["quarter"], g["year"] = wk.dt.month.to_numpy(), wk.dt.quarter.to_numpy(), wk.dt.year.to_numpy()
        for name, base, per in (("week", "week_of_year", 52), ("month", "month", 12)):
            g[f"sin_{name}"] = np.sin(2 * np.pi * g[base] / per)
            g[f"cos_{name}"] = np.cos(2 * np.pi * g[base] / per)
        feats = (list(B.CHANNELS) + [f"{c}_adstock" for c in B.CHANNELS] + [f"{c}_saturated" for c in B.CHANNELS]
                 + ["seasonality", "price_index", "competitor_spend", "holiday_flag", "week_of_year", "month",
                    "quarter", "year", "sin_week", "cos_week", "sin_month", "cos_month"])
        k = g.dropna(subset=feats + ["revenue"]).reset_index(drop=True)
        n = len(k)
        if n - math.ceil(0.2 * n) < 1:
            assert sid not in got.index
            continue
        k["is_train"] = np.arange(1, n + 1) <= n - math.ceil(0.2 * n)
        k["series_id"] = sid
        m = B.ridge(k, 1.0, feats)[sid]
        te = k[~k.is_train]
        e = te.revenue.to_numpy(float) - B.predict_rows(te, m, feats)
        row = got.loc[sid]
        assert row.n_train == int(k.is_train.sum()) and row.n_test == len(te) and row.n_features == 30
        assert abs(row.rmse - np.sqrt((e ** 2).mean())) <= 1e-6 * max(1.0, row.rmse)


def test_coefficient_significance_matches_numpy(spark, data_dir, ref):
    got = to_pandas(pj.run_coefficient_significance(spark, data_dir)).set_index(["series_id", "feature"])
    for sid, g in list(ref["design"].groupby("series_id"))[:6]:
        tr = g[g.is_train]
        X = tr[B.FEATURES].to_numpy(float)
        y = tr.revenue.to_numpy(float)
        Xc = np.column_stack([np.ones(len(y)), X])
        if np.linalg.matrix_rank(Xc) < Xc.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(Xc, y, rcond=None)
        resid = y - Xc @ beta
        dof = len(y) - Xc.shape[1]
        cov = resid @ resid / dof * np.linalg.inv(Xc.T @ Xc)
        for j, c in enumerate(B.CHANNELS):
            row = got.loc[(sid, c)]
            assert row.dof == dof
            assert abs(row.slope - beta[j + 1]) <= 1e-6 * abs(beta[j + 1]) + 1e-9
            assert abs(row.slope_std_error - np.sqrt(cov[j + 1, j + 1])) <= 1e-5 * np.sqrt(cov[j + 1, j + 1])
            assert 0.0 <= row.p_value <= 1.0




def test_spec_fits_ols_and_ridge_specs(spark, data_dir, ref):
    specs = B.read(data_dir, "model_specs")
    got = to_pandas(mj.run_spec_fits(spark, data_dir)).set_index(["series_id", "spec_id"])
    valid = set(got.index.get_level_values("spec_id"))
    for r in specs.itertuples(index=False):
        t = r.model_type.strip().lower()
        alpha = r.alpha if r.alpha is not None and not np.isnan(r.alpha) else {"ridge": 1.0, "lasso": 0.1,
                                                                            "elasticnet": 0.1, "ols": 0.0}.get(t)
        l1 = r.l1_ratio if r.l1_ratio is not None and not np.isnan(r.l1_ratio) else 0.5
        ts = r.test_size if r.test_size is not None and not np.isnan(r.test_size) else 0.2
        ok = t in ("ols", "ridge", "lasso", "elasticnet") and alpha >= 0 and 0 <= l1 <= 1 and 0 < ts < 1
        assert (r.spec_id in valid) == ok
        if not ok or t not in ("ols", "ridge"):
            continue
        for sid, g in ref["design"].groupby("series_id"):
            g = g.sort_values("week_start").copy()
            n = len(g)
            g["is_train"] = np.arange(1, n + 1) <= n - math.ceil(ts * n)
            if not g.is_train.any():
                continue
            tr = g[g.is_train]
            X = tr[B.FEATURES].to_numpy(float)
            y = tr.revenue.to_numpy(float)
            mu, sd = X.mean(0), X.std(0)
            sd = np.where(sd == 0, 1.0, sd)
            Z = (X - mu) / sd
            if t == "ols":
                w = np.linalg.lstsq(Z, y - y.mean(), rcond=None)[0]
            else:
                w = np.linalg.solve(Z.T @ Z + alpha * np.eye(10), Z.T @ (y - y.mean()))
            te = g[~g.is_train]
            pred = y.mean() + ((te[B.FEATURES].to_numpy(float) - mu) / sd) @ w
            e = te.revenue.to_numpy(float) - pred
            row = got.loc[(sid, r.spec_id)]
            assert row.n_test == len(te) and row.model_type == t
            assert abs(row.rmse - np.sqrt((e ** 2).mean())) <= 1e-6 * max(1.0, row.rmse)


def test_halo_effects_and_budget_cuts(spark, data_dir, ref):
    from mixcast.plans import insight_jobs as xj

    halo = to_pandas(xj.run_halo_effects(spark, data_dir)).set_index(["series_id", "feature"])
    panel = ref["panel"].copy()
    panel["interact_tv_digital"] = panel.tv_spend * panel.digital_spend
    panel["interact_tv_search"] = panel.tv_spend * panel.search_spend
    feats = B.FEATURES + ["interact_tv_digital", "interact_tv_search"]
    d = panel.dropna(subset=feats + ["revenue"]).sort_values(["series_id", "week_start"])
    parts = []
    for sid, g in d.groupby("series_id"):
        n = len(g)
        g = g.copy()
        g["is_train"] = np.arange(1, n + 1) <= n - math.ceil(0.2 * n)
        parts.append(g)
    models = B.ridge(pd.concat(parts), 1.0, feats)
    for sid, m in models.items():
        for j, f in enumerate(feats[-2:], start=len(feats) - 2):
            row = halo.loc[(sid, f)]
            assert abs(row.coef - m["coef"][j]) <= 1e-6 * max(1.0, abs(m["coef"][j]))
            want = "amplification" if m["coef"][j] > 0 else "substitution" if m["coef"][j] < 0 else "none"
            assert row.effect == want
    cuts = to_pandas(xj.run_budget_cut_plans(spark, data_dir)).set_index(["series_id", "plan"])
    for sid, p in ref["plan"].items():
        total = sum(p["base"].values())
        budget = 0.7 * total
        spend, left = {}, budget
        for c in sorted(B.CH, key=lambda c: (-p["slope"][c], c)):
            spend[c] = min(p["base"][c], max(0.0, left))
            left -= spend[c]
        opt = B.score(p, spend)
        prop = B.score(p, {c: 0.7 * v for c, v in p["base"].items()})
        assert abs(cuts.loc[(sid, "optimized_cut")].predicted_revenue - opt) <= 1e-7 * abs(opt)
        assert abs(cuts.loc[(sid, "proportional_cut")].predicted_revenue - prop) <= 1e-7 * abs(prop)
        assert cuts.loc[(sid, "optimized_cut")].predicted_revenue >= prop - 1e-6 * abs(prop)


def test_attribution_tables(spark, data_dir, ref):
    d, models = ref["design"], ref["models"]
    dec = to_pandas(pj.run_revenue_decomposition(spark, data_dir)).set_index(["series_id", "week_start", "component"])
    trend = to_pandas(pj.run_contribution_trend(spark, data_dir)).set_index(["series_id", "week_start", "label"])
    imp = to_pandas(pj.run_coefficient_importance(spark, data_dir)).set_index(["series_id", "feature"])
    for sid, m in list(models.items())[:6]:
        g = d[d.series_id == sid].sort_values("week_start")
        Z = (g[B.FEATURES].to_numpy(float) - m["mean"]) / m["scale"]
        parts = Z * m["coef"]
        pred = parts.sum(1) + m["b"]
        cum = {}
        for i, wk in enumerate(g.week_start):
            for j, f in enumerate(B.FEATURES):
                row = dec.loc[(sid, wk, f)]
                assert abs(row.contribution - parts[i, j]) <= 1e-6 * max(1.0, abs(parts[i, j]))
                assert abs(row.pct - 100 * parts[i, j] / pred[i]) <= 1e-6 * max(1.0, abs(row.pct))
                lab = f[:-6] if f.endswith("_spend") else f
                cum[lab] = cum.get(lab, 0.0) + parts[i, j]
                assert abs(trend.loc[(sid, wk, lab)].cumulative - cum[lab]) <= 1e-6 * max(1.0, abs(cum[lab]))
        total = np.abs(m["coef"]).sum()
        for j, f in enumerate(B.FEATURES):
            row = imp.loc[(sid, f)]
            assert abs(row.relative_pct - 100 * abs(m["coef"][j]) / (total if total else 1.0)) < 1e-6
            assert row.direction == ("positive" if m["coef"][j] > 0 else "negative")


def test_top_features_and_allocation_summary(spark, data_dir):
    top = to_pandas(mj.run_top_features(spark, data_dir))
    assert top.groupby("series_id").size().max() <= 10
    for sid, g in top.groupby("series_id"):
        g = g.sort_values("rank")
        mags = np.abs(g.coefficient.to_numpy())
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and (np.diff(mags) <= 1e-12).all()
    summ = to_pandas(pj.run_allocation_summary(spark, data_dir))
    alloc = to_pandas(pj.run_optimize_budget(spark, data_dir))
    feas = alloc[alloc.feasible]
    assert set(summ.plan_id) == set(feas.plan_id)
    for pid, g in summ.groupby("plan_id"):
        tot = g.spend.sum()
        assert abs(g.share_pct.sum() - (100.0 if tot > 0 else 0.0)) < 1e-9
        order = g.sort_values(["spend", "channel"], ascending=[False, True])
        assert list(order["rank"]) == list(range(1, len(g) + 1))


def test_new_channel_evaluation(spark, data_dir, ref):
    from mixcast.plans import insight_jobs as xj

    got = to_pandas(xj.run_new_channel_evaluation(spark, data_dir)).set_index("series_id")
    feats = B.FEATURES + ["podcast_spend"]
    d = ref["panel"].dropna(subset=feats + ["revenue"]).sort_values(["series_id", "week_start"])
    parts = []
    for sid, g in d.groupby("series_id"):
        n = len(g)
        g = g.copy()
        g["is_train"] = np.arange(1, n + 1) <= n - math.ceil(0.2 * n)
        parts.append(g)
    models = B.ridge(pd.concat(parts), 1.0, feats) if parts else {}
    assert set(got.index) == set(models)
    for sid, m in models.items():
        slope = m["coef"][-1] / m["scale"][-1]
        assert abs(got.loc[sid].slope - slope) <= 1e-6 * max(1.0, abs(slope))
        g = d[d.series_id == sid].reset_index(drop=True)
        n, t = len(g), len(g) // 6
        if t > 0:
            pos = []
            for f in range(1, 6):
                s = n - (5 - f + 1) * t
                tr = g.iloc[:s].copy()
                tr["is_train"] = True
                pos.append(B.ridge(tr, 1.0, feats)[sid]["coef"][-1] > 0)
            assert abs(got.loc[sid].positive_fold_share - np.mean(pos)) < 1e-12
        assert got.loc[sid].verdict in ("continue", "review")


def test_channel_returns(spark, data_dir, ref):
    got = to_pandas(pj.run_channel_returns(spark, data_dir)).set_index(["series_id", "channel"])
    sat_cols = [f"{c}_saturated" for c in B.CHANNELS]
    parts = []
    for sid, g in ref["panel"].sort_values(["series_id", "week_start"]).groupby("series_id"):
        g = g.copy()
        for c in B.CHANNELS:
            g[f"{c}_saturated"] = 1 - np.exp(-1e4 * SAT[c] * np.maximum(minmax(adstocked(g[c].to_numpy(float),
                                                                                          B.DECAY[c])), 0))
        k = g.dropna(subset=sat_cols + ["revenue"]).copy()
        n = len(k)
        k["is_train"] = np.arange(1, n + 1) <= n - math.ceil(0.2 * n)
        parts.append(k)
    d = pd.concat(parts)
    models = B.ridge(d, 1.0, sat_cols)
    for sid, m in models.items():
        g = d[d.series_id == sid]
        for j, (c, lab) in enumerate(zip(B.CHANNELS, B.CH)):
            slope = m["coef"][j] / m["scale"][j]
            spend = g[c].sum()
            contrib = (slope * g[f"{c}_saturated"]).sum()
            row = got.loc[(sid, lab)]
            assert abs(row.spend - spend) <= 1e-9 * max(1.0, abs(spend))
            assert abs(row.contribution - contrib) <= 1e-6 * max(1.0, abs(contrib))
            assert abs(row.roas - (contrib / spend if spend > 0 else 0.0)) <= 1e-9 + 1e-6 * abs(row.roas)
