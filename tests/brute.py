"""Plain pandas / numpy versions of the jobs, written directly from their definitions."""

from __future__ import annotations

import hashlib
import math
import unicodedata

import numpy as np
import pandas as pd

CH = ["tv", "radio", "digital", "social", "search", "print"]
CHANNELS = [f"{c}_spend" for c in CH]
FEATURES = CHANNELS + ["seasonality", "price_index", "competitor_spend", "holiday_flag"]
DECAY = dict(zip(CHANNELS, [0.7, 0.5, 0.3, 0.4, 0.2, 0.6]))


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def canon(s):
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip(" \t ").lower()


def clean_panel(data_dir):
    mw = read(data_dir, "media_weeks")
    mw = mw[mw.week_start.notna()].sort_values("delivered_at", ascending=False)
    mw = mw.drop_duplicates(["series_id", "week_start"], keep="first").drop(columns=["source_file"])
    return mw.sort_values(["series_id", "week_start"]).reset_index(drop=True)


def design(panel):
    rows = panel.dropna(subset=FEATURES + ["revenue"]).sort_values(["series_id", "week_start"]).copy()
    parts = []
    for sid, g in rows.groupby("series_id"):
        n = len(g)
        g = g.copy()
        g["row_index"] = np.arange(1, n + 1)
        g["n"] = n
        g["is_train"] = g["row_index"] <= n - math.ceil(0.2 * n)
        parts.append(g)
    return pd.concat(parts, ignore_index=True)


def ridge(d, alpha=1.0, features=FEATURES):
    models = {}
    for sid, g in d.groupby("series_id"):
        tr = g[g.is_train]
        if tr.empty:
            continue
        X = tr[features].to_numpy(float)
        y = tr["revenue"].to_numpy(float)
        mu, sd = X.mean(0), X.std(0)
        # Constant columns: a standard deviation within rounding of the mean's size.
        const = sd ** 2 <= (len(y) * np.finfo(float).eps * np.abs(mu)) ** 2
        sd = np.where(const | (sd == 0), 1.0, sd)
        Z = np.where(const, 0.0, (X - mu) / sd)
        w = np.linalg.solve(Z.T @ Z + alpha * np.eye(len(features)), Z.T @ (y - y.mean()))
        models[sid] = {"b": y.mean(), "coef": w, "mean": mu, "scale": sd}
    return models


def predict_rows(g, m, features=FEATURES):
    return m["b"] + ((g[features].to_numpy(float) - m["mean"]) / m["scale"]) @ m["coef"]


def planning(d, models):
    out = {}
    for sid, m in models.items():
        g = d[d.series_id == sid]
        base = g[FEATURES].to_numpy(float).mean(0)
        yb = m["b"] + ((base - m["mean"]) / m["scale"]) @ m["coef"]
        slope = m["coef"] / m["scale"]
        out[sid] = {"yb": yb, "base": dict(zip(CH, base[:6])), "slope": dict(zip(CH, slope[:6]))}
    return out


def score(p, a):
    return p["yb"] + sum(p["slope"][c] * (a[c] - p["base"][c]) for c in CH)


def optimize(plans, plan_rows):
    out = {}
    for r in plans.itertuples(index=False):
        if r.series_id not in plan_rows:
            continue
        p = plan_rows[r.series_id]
        B = r.total_budget
        bounds, ok = {}, True
        for b in (r.bounds if r.bounds is not None else []):
            lab = canon(b["channel"])
            if lab not in CH:
                ok = False
                continue
            bounds.setdefault(lab, (b["lo"], b["hi"]))
        if B is None or (isinstance(B, float) and np.isnan(B)) or B < 0:
            ok = False
        if not ok:
            out[r.plan_id] = None
            continue
        lo = {c: (bounds.get(c, (None, None))[0] if bounds.get(c, (None, None))[0] is not None else 0.0) for c in CH}
        hi = {c: (bounds.get(c, (None, None))[1] if bounds.get(c, (None, None))[1] is not None else B) for c in CH}
        lo = {c: 0.0 if (v is None or (isinstance(v, float) and np.isnan(v))) else v for c, v in lo.items()}
        hi = {c: B if (v is None or (isinstance(v, float) and np.isnan(v))) else v for c, v in hi.items()}
        if any(lo[c] > hi[c] for c in CH) or sum(lo.values()) > B or sum(hi.values()) < B:
            out[r.plan_id] = None
            continue
        order = sorted(CH, key=lambda c: (-p["slope"][c], c))
        spend, before = {}, 0.0
        for c in order:
            spend[c] = lo[c] + min(hi[c] - lo[c], max(0.0, B - sum(lo.values()) - before))
            before += hi[c] - lo[c]
        pred = score(p, spend)
        base = score(p, {c: B / 6 for c in CH})
        out[r.plan_id] = {"spend": spend, "pred": pred, "base": base,
                          "impr": 0.0 if base == 0 else 100 * (pred - base) / abs(base)}
    return out


def md5_hex(text):
    return hashlib.md5(text.encode()).hexdigest()
