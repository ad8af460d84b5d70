"""Spark jobs against plain pandas versions of their definitions, on the sf0.01 tables."""

import datetime
import math

import numpy as np
import pytest

import brute as B
from helpers import to_pandas
from mixcast.plans import feature_jobs as fj
from mixcast.plans import ingest_jobs as ij
from mixcast.plans import model_jobs as mj
from mixcast.plans import planning_jobs as pj
from mixcast.plans import quality_jobs as qj


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ref(data_dir):
    panel = B.clean_panel(data_dir)
    d = B.design(panel)
    models = B.ridge(d)
    return {"panel": panel, "design": d, "models": models, "plan": B.planning(d, models)}


def close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= abs_ + rel * abs(b)


def test_current_lines_and_weekly_spend(spark, data_dir):
    raw = B.read(data_dir, "spend_lines").sort_values("booked_at", ascending=False).drop_duplicates("line_id")
    raw["label"] = raw["channel"].map(B.canon)
    keep = raw[raw.label.isin(B.CH + ["podcast"]) & raw.amount.notna()].copy()
    got = to_pandas(ij.run_spend_lines_current(spark, data_dir))
    assert set(got.line_id) == set(keep.line_id)
    lab = dict(zip(keep.line_id, keep.label))
    assert all(lab[i] == c for i, c in zip(got.line_id, got.channel))
    keep["week_start"] = [d - datetime.timedelta(days=d.weekday()) for d in keep.spend_date]
    want = keep.groupby(["series_id", "week_start", "label"]).agg(
        spend=("amount", "sum"), n_lines=("amount", "size"), impressions=("impressions", lambda s: s.sum(min_count=1)))
    weekly = to_pandas(ij.run_weekly_channel_spend(spark, data_dir))
    assert len(weekly) == len(want)
    for r in weekly.itertuples(index=False):
        w = want.loc[(r.series_id, r.week_start, r.channel)]
        assert abs(r.spend - round(w.spend, 2)) <= 0.0051 and r.n_lines == w.n_lines
        assert (r.impressions is None or np.isnan(r.impressions)) == np.isnan(w.impressions) or r.impressions == w.impressions


def test_weibull_and_overrides(spark, data_dir, ref):
    from mixcast.operators.carryover import weibull_weights

    panel = ref["panel"]
    ov = B.read(data_dir, "channel_overrides")
    ov["label"] = ov.channel.map(B.canon)
    ov = ov.sort_values("updated_at", ascending=False).drop_duplicates(["series_id", "label"])
    settings = {(r.series_id, r.label): r for r in ov.itertuples(index=False) if r.label in B.CH}
    got_w = to_pandas(fj.run_adstock_weibull(spark, data_dir)).set_index(["series_id", "week_start"])
    got_c = to_pandas(fj.run_adstock_channels(spark, data_dir)).set_index(["series_id", "week_start"])
    def expected(x, d, method):
        if method == "weibull":
            w = weibull_weights(2.0, 10 * d)
            return [sum(w[l] * (x[t - l] if t - l >= 0 else 0.0) for l in range(13)) for t in range(len(x))]
        acc, out = 0.0, []
        for v in x:
            acc = np.nan if np.isnan(acc) or np.isnan(v) else v + d * acc
            out.append(acc)
        return out

    for sid, g in panel.groupby("series_id"):
        g = g.sort_values("week_start")
        idx = [(sid, wk) for wk in g.week_start]
        for c, lab in zip(B.CHANNELS, B.CH):
            x = g[c].to_numpy(float)
            vals = got_w.loc[idx, f"{c}_adstock"].to_numpy(float)
            assert np.allclose(vals, expected(x, B.DECAY[c], "weibull"), rtol=1e-9, atol=1e-6, equal_nan=True)
            s = settings.get((sid, lab))
            d = B.DECAY[c]
            method = "geometric"
            if s is not None:
                if s.decay is not None and not np.isnan(s.decay) and 0 <= s.decay <= 1:
                    d = s.decay
                if s.method is not None and s.method.strip().lower() == "weibull":
                    method = "weibull"
            vals = got_c.loc[idx, f"{c}_adstock"].to_numpy(float)
            assert np.allclose(vals, expected(x, d, method), rtol=1e-9, atol=1e-6, equal_nan=True), (sid, c, method)


def test_optimize_budget(spark, data_dir, ref):
    want = B.optimize(B.read(data_dir, "budget_plans"), ref["plan"])
    got = to_pandas(pj.run_optimize_budget(spark, data_dir))
    assert set(got.plan_id) == set(want)
    for r in got.itertuples(index=False):
        w = want[r.plan_id]
        assert bool(r.feasible) == (w is not None)
        if w is not None:
            assert close(r.spend, w["spend"][r.channel], 1e-9, 1e-6)
            assert close(r.predicted_revenue, w["pred"]) and close(r.improvement_pct, w["impr"], 1e-6, 1e-6)


def test_scenario_comparison(spark, data_dir, ref):
    plans = B.read(data_dir, "scenario_plans")
    got = to_pandas(pj.run_scenario_comparison(spark, data_dir)).set_index(["series_id", "scenario_id"])
    for sid, p in ref["plan"].items():
        rows = {1: (sum(p["base"].values()), p["yb"])}
        for r in plans.itertuples(index=False):
            kind = r.kind.strip().lower()
            a = dict(p["base"])
            if kind == "proportional":
                if r.multiplier is None or np.isnan(r.multiplier):
                    continue
                a = {c: r.multiplier * v for c, v in a.items()}
            elif kind == "focus":
                f = B.canon(r.focus_channel)
                if f not in B.CH:
                    continue
                om = 1.0 if r.other_multiplier is None or np.isnan(r.other_multiplier) else r.other_multiplier
                a = {c: (r.focus_multiplier if c == f else om) * v for c, v in a.items()}
            elif kind == "reallocation":
                fr, to = B.canon(r.from_channel), B.canon(r.to_channel)
                if fr not in B.CH or to not in B.CH:
                    continue
                moved = r.transfer_pct * a[fr]
                a[fr] -= moved
                a[to] += moved
            elif kind == "custom":
                entries = list(r.allocation) if r.allocation is not None else []
                for e in entries:
                    if B.canon(e["channel"]) in B.CH:
                        a[B.canon(e["channel"])] = 0.0
                for e in entries:
                    if B.canon(e["channel"]) in B.CH:
                        a[B.canon(e["channel"])] += e["spend"]
                rows[r.scenario_id] = (sum(e["spend"] for e in entries), B.score(p, a))
                continue
            else:
                continue
            rows[r.scenario_id] = (sum(a.values()), B.score(p, a))
        first = rows[min(rows)][1]
        for k, (spend, pred) in rows.items():
            g = got.loc[(sid, k)]
            assert close(g.total_spend, spend) and close(g.predicted_revenue, pred)
            assert close(g.roas, pred / spend if spend > 0 else 0.0)
            assert close(g.vs_first_pct, 0.0 if first == 0 else 100 * (pred - first) / abs(first), 1e-6, 1e-6)
        assert len(got.loc[sid]) == len(rows)


def test_channel_roi_and_waterfall(spark, data_dir, ref):
    d, models = ref["design"], ref["models"]
    roi = to_pandas(pj.run_channel_roi(spark, data_dir)).set_index(["series_id", "channel"])
    wf = to_pandas(pj.run_contribution_waterfall(spark, data_dir)).set_index(["series_id", "component"])
    for sid, m in models.items():
        g = d[d.series_id == sid]
        Z = (g[B.FEATURES].to_numpy(float) - m["mean"]) / m["scale"]
        contrib = Z * m["coef"]
        totals = dict(zip(B.FEATURES, contrib.sum(0)))
        totals["intercept"] = m["b"] * len(g)
        for j, c in enumerate(B.CHANNELS):
            S, Cc = g[c].sum(), contrib[:, j].sum()
            r = roi.loc[(sid, B.CH[j])]
            assert close(r.spend, S) and close(r.contribution, Cc, 1e-6, 1e-4)
            assert close(r.cpa, S / max(Cc, 1.0), 1e-6, 1e-6)
        order = sorted(totals, key=lambda k: (-abs(totals[k]), k))
        cum = 0.0
        for pos, k in enumerate(order, start=1):
            cum += totals[k]
            assert wf.loc[(sid, k)].position == pos
            assert close(wf.loc[(sid, k)].cumulative, cum, 1e-6, 1e-3)
        assert wf.loc[(sid, "total")].position == len(order) + 1


def test_permutation_importance(spark, data_dir, ref):
    d, models = ref["design"], ref["models"]
    got = to_pandas(pj.run_permutation_importance(spark, data_dir)).set_index(["series_id", "feature"])
    for sid, m in list(models.items())[:5]:
        t = d[(d.series_id == sid) & ~d.is_train].sort_values("week_start").reset_index(drop=True)
        if len(t) < 2:
            continue
        y = t.revenue.to_numpy(float)

        def r2(pred):
            sse, sst = ((y - pred) ** 2).sum(), ((y - y.mean()) ** 2).sum()
            return 1 - sse / sst

        base = r2(B.predict_rows(t, m))
        for j, f in enumerate(B.FEATURES):
            drops = []
            for rep in range(1, 11):
                keys = [B.md5_hex(f"42|{rep}|{f}|{w.isoformat()}") for w in t.week_start]
                hash_order = sorted(range(len(t)), key=lambda i: (keys[i], t.week_start[i]))
                perm = t.copy()
                vals = t[f].to_numpy(float)
                newv = np.empty(len(t))
                for pos, i in enumerate(hash_order):
                    newv[i] = vals[pos]
                perm[f] = newv
                drops.append(base - r2(B.predict_rows(perm, m)))
            g = got.loc[(sid, f)]
            assert close(g.importance_mean, float(np.mean(drops)), 1e-6, 1e-9)
            assert close(g.importance_std, float(np.std(drops)), 1e-5, 1e-9)


def test_check_missing(spark, data_dir, ref):
    panel = ref["panel"]
    got = to_pandas(qj.run_check_missing(spark, data_dir)).set_index(["series_id", "column"])
    n = 0
    for sid, g in panel.groupby("series_id"):
        for c in panel.columns:
            if c == "series_id":
                continue
            k = int(g[c].isna().sum())
            if k:
                n += 1
                assert got.loc[(sid, c)].n_missing == k
                assert close(got.loc[(sid, c)].missing_pct, 100 * k / len(g))
    assert n == len(got)


def test_cv_fold_metrics(spark, data_dir, ref):
    d = ref["design"]
    got = to_pandas(mj.run_cv_fold_metrics(spark, data_dir)).set_index(["series_id", "fold"])
    for sid, g in list(d.groupby("series_id"))[:5]:
        g = g.sort_values("week_start").reset_index(drop=True)
        n = len(g)
        t = n // 6
        for f in range(1, 6):
            s = n - (5 - f + 1) * t
            tr, te = g.iloc[:s].copy(), g.iloc[s:s + t]
            tr["is_train"] = True
            m = B.ridge(tr)[sid]
            pred = B.predict_rows(te, m)
            y = te.revenue.to_numpy(float)
            e = y - pred
            row = got.loc[(sid, f)]
            assert row.train_size == s and row.test_size == t
            assert close(row.rmse, float(np.sqrt((e ** 2).mean())), 1e-6)
            assert close(row.mape, float(100 * np.mean(np.abs(e) / np.maximum(y, 1))), 1e-6)


def test_weekly_spend_by_source_adds_up(spark, data_dir):
    by_source = to_pandas(ij.run_weekly_spend_by_source(spark, data_dir))
    weekly = to_pandas(ij.run_weekly_channel_spend(spark, data_dir)).set_index(["series_id", "week_start", "channel"])
    sums = by_source.groupby(["series_id", "week_start", "channel"]).agg(spend=("spend", "sum"), n=("n_lines", "sum"))
    assert len(sums) == len(weekly)
    for k, r in sums.iterrows():
        assert r.n == weekly.loc[k].n_lines
        assert abs(r.spend - weekly.loc[k].spend) <= 0.005 * max(1, by_source.source.nunique()) + 1e-9
