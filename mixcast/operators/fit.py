"""Per-unit linear revenue models fitted from moments computed on Spark.

Every model here (OLS, ridge, lasso, elastic net on standardised features with
an unpenalised intercept) depends on the training rows only through ``n``, the
feature means and population variances, the feature covariances and the
feature-target covariances.  Spark computes those with ``avg`` / ``var_pop`` /
``covar_pop`` (numerically stable, merged across partitions), so a unit of any
length is reduced map-side to one small row.  Each row is then solved on an
executor in an Arrow-batched ``mapInPandas`` stage:

* OLS: minimum-norm least squares via the pseudo-inverse of the correlation matrix.
* ridge: ``(R + alpha/n I) w = c``, i.e. ``||r||^2 + alpha ||w||^2`` with no 1/n.
* lasso / elastic net: cyclic coordinate descent on ``1/2 w'Rw - c'w + l1|w| + l2/2 |w|^2``
  polished by an exact active-set solve and checked against the KKT conditions.

With ``Z`` the standardised design, ``R = Z'Z/n`` and ``c = Z'(y - mean y)/n``;
the intercept is the training mean of the target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.spec import DEFAULT_ALPHA, DEFAULT_L1_RATIO, FEATURES, SERIES, TARGET

MOMENT_COLUMNS = ("n", "y_mean", "y_var", "means", "vars", "covs", "cys")
MODEL_FIELDS = [
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefs", T.ArrayType(T.DoubleType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("scales", T.ArrayType(T.DoubleType())),
    T.StructField("converged", T.BooleanType()),
    T.StructField("n_train", T.IntegerType()),
]


def _partial_moments(batches: Iterator[pd.DataFrame], keys: list[str], features: list[str],
                     target: str) -> Iterator[pd.DataFrame]:
    """Centred moments of each key's rows within one Arrow batch."""
    for pdf in batches:
        if pdf.empty:
            continue
        out = {k: [] for k in keys}
        for f in ("n", "mx", "my", "mxx", "mxy", "myy"):
            out[f] = []
        for key, g in pdf.groupby(keys, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            X = g[features].to_numpy(dtype=float)
            y = g[target].to_numpy(dtype=float)
            mx = X.mean(axis=0)
            my = float(y.mean())
            Xc = X - mx
            yc = y - my
            for k, v in zip(keys, key):
                out[k].append(v)
            out["n"].append(len(y))
            out["mx"].append(mx.tolist())
            out["my"].append(my)
            out["mxx"].append((Xc.T @ Xc)[np.triu_indices(len(features))].tolist())
            out["mxy"].append((Xc.T @ yc).tolist())
            out["myy"].append(float(yc @ yc))
        yield pd.DataFrame(out)


def _merge_moments(batches: Iterator[pd.DataFrame], keys: list[str], p: int) -> Iterator[pd.DataFrame]:
    """Combine partial moments per key (Chan, Golub and LeVeque) into population moments."""
    iu = np.triu_indices(p)
    diag = np.diag_indices(p)
    off = np.triu_indices(p, 1)
    for pdf in batches:
        out = {k: [] for k in keys}
        for f in ("n", "y_mean", "y_var", "means", "vars", "covs", "cys"):
            out[f] = []
        for r in pdf.to_dict("records"):
            n, mx, my = 0, np.zeros(p), 0.0
            mxx, mxy, myy = np.zeros((p, p)), np.zeros(p), 0.0
            for part in r["parts"]:
                nb = part["n"]
                bx, by = np.asarray(part["mx"], dtype=float), float(part["my"])
                bxx = np.zeros((p, p))
                bxx[iu] = part["mxx"]
                bxx = bxx + np.triu(bxx, 1).T
                if n == 0:
                    n, mx, my, mxx, mxy, myy = nb, bx, by, bxx, np.asarray(part["mxy"], dtype=float), part["myy"]
                    continue
                tot = n + nb
                dx, dy = bx - mx, by - my
                w = n * nb / tot
                mxx = mxx + bxx + np.outer(dx, dx) * w
                mxy = mxy + np.asarray(part["mxy"], dtype=float) + dx * dy * w
                myy = myy + part["myy"] + dy * dy * w
                mx = mx + dx * nb / tot
                my = my + dy * nb / tot
                n = tot
            for k in keys:
                out[k].append(r[k])
            out["n"].append(int(n))
            out["y_mean"].append(float(my))
            out["y_var"].append(float(myy / n))
            out["means"].append(mx.tolist())
            out["vars"].append((mxx[diag] / n).tolist())
            out["covs"].append((mxx[off] / n).tolist())
            out["cys"].append((mxy / n).tolist())
        yield pd.DataFrame(out)


def partial_moments(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    keys: Sequence[str] = (SERIES,),
) -> DataFrame:
    """Centred moments ``keys, n, mx, my, mxx, mxy, myy`` of each group's rows within each Arrow batch."""
    from mixcast.shipping import ensure_shipped

    ensure_shipped(train.sparkSession)
    keys, features = list(keys), list(features)
    arr = T.ArrayType(T.DoubleType())
    schema = T.StructType([f for f in train.schema.fields if f.name in keys] + [
        T.StructField("n", T.LongType()), T.StructField("mx", arr), T.StructField("my", T.DoubleType()),
        T.StructField("mxx", arr), T.StructField("mxy", arr), T.StructField("myy", T.DoubleType())])
    cols = [*keys, *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias(target)]
    return train.select(*cols).mapInPandas(lambda it: _partial_moments(it, keys, features, target), schema)


def merged_moments(partials: DataFrame, p: int, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Population moments ``keys, n, y_mean, y_var, means, vars, covs, cys`` of ``p`` features from partial ones."""
    keys, arr = list(keys), T.ArrayType(T.DoubleType())
    grouped = partials.groupBy(*keys).agg(F.collect_list(F.struct("n", "mx", "my", "mxx", "mxy", "myy")).alias("parts"))
    schema = T.StructType([f for f in partials.schema.fields if f.name in keys] + [
        T.StructField("n", T.LongType()), T.StructField("y_mean", T.DoubleType()),
        T.StructField("y_var", T.DoubleType()), T.StructField("means", arr), T.StructField("vars", arr),
        T.StructField("covs", arr), T.StructField("cys", arr)])
    return grouped.mapInPandas(lambda it: _merge_moments(it, keys, p), schema)


def fit_moments(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    keys: Sequence[str] = (SERIES,),
) -> DataFrame:
    """Sufficient statistics of the training rows per group of ``keys``.

    Each Arrow batch is reduced to centred partial moments per key on the
    executors; partials of one key (from different batches or partitions) are
    gathered by a shuffle of those small rows and merged pairwise.
    """
    return merged_moments(partial_moments(train, features, target, keys), len(features), keys)


# --------------------------------------------------------------------------------------
# Solvers (run inside tasks)


EPS = np.finfo(float).eps


def constant_features(vars_, means, n) -> np.ndarray:
    """Features whose variance is within rounding error of zero for their magnitude.

    Identical values can leave a variance of order ``(eps * |mean|)^2`` instead
    of 0, depending on how the sums were split; such features are constant.
    """
    vars_ = np.asarray(vars_, dtype=float)
    if means is None:
        return vars_ <= 0.0
    bound = (max(int(n or 1), 1) * EPS * np.abs(np.asarray(means, dtype=float))) ** 2
    return vars_ <= bound


def correlation_system(vars_, covs, cys, means=None, n=None):
    """Scales and the standardised system ``R, c`` from raw moments.

    Constant features (see ``constant_features``) get scale 1 and zero
    correlations, so their coefficient is 0 however the moments were summed.
    """
    vars_ = np.asarray(vars_, dtype=float)
    p = len(vars_)
    const = constant_features(vars_, means, n)
    sd = np.sqrt(np.maximum(vars_, 0.0))
    scale = np.where(const | (sd == 0.0), 1.0, sd)
    cov = np.zeros((p, p))
    iu = np.triu_indices(p, 1)
    if p > 1:
        cov[iu] = np.asarray(covs, dtype=float)
        cov = cov + cov.T
    cov[np.diag_indices(p)] = vars_
    cov[const, :] = 0.0
    cov[:, const] = 0.0
    R = cov / np.outer(scale, scale)
    c = np.where(const, 0.0, np.asarray(cys, dtype=float) / scale)
    return scale, R, c


def _pinv_solve(R, c, rcond=1e-12):
    vals, vecs = np.linalg.eigh(R)
    top = max(float(np.max(np.abs(vals))) if len(vals) else 0.0, 0.0)
    keep = np.abs(vals) > rcond * top if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ c))


def _kkt_ok(R, c, w, l1, l2, rtol=1e-9):
    g = c - R @ w - l2 * w
    scale = max(float(np.max(np.abs(c))) if len(c) else 0.0, 1e-300)
    tol = rtol * max(l1, scale)
    active = w != 0
    ok_active = np.all(np.abs(g[active] - l1 * np.sign(w[active])) <= tol)
    ok_inactive = np.all(np.abs(g[~active]) <= l1 + tol)
    return bool(ok_active and ok_inactive)


def _polish(R, c, w, l1, l2):
    """Exact solution on the current active set and signs, if it is optimal."""
    active = np.flatnonzero(w)
    cand = np.zeros_like(w)
    if len(active):
        s = np.sign(w[active])
        M = R[np.ix_(active, active)] + l2 * np.eye(len(active))
        rhs = c[active] - l1 * s
        sol = np.linalg.lstsq(M, rhs, rcond=None)[0]
        if np.any(np.sign(sol) != s):
            return None
        cand[active] = sol
    return cand if _kkt_ok(R, c, cand, l1, l2) else None


def duality_gap(R, c, y_var, w, l1, l2):
    """Primal objective and duality gap of ``1/(2n)|y - Zw|^2 + l1|w|_1 + l2/2 |w|^2`` from moments.

    Elastic net is treated as a lasso on data augmented with ``sqrt(n l2) I``,
    whose moments are ``R + l2 I`` and ``c``; the dual point is the scaled
    residual.  A gap of ``g`` proves the objective is within ``g`` of its minimum.
    """
    Rt = R + l2 * np.eye(len(c))
    Rw = Rt @ w
    a = max(y_var - 2.0 * float(c @ w) + float(w @ Rw), 0.0)  # |r|^2 / n
    b = y_var - float(c @ w)  # r'y / n
    grad = np.max(np.abs(c - Rw)) if len(c) else 0.0
    s = 1.0 if grad <= l1 else l1 / grad
    primal = 0.5 * a + l1 * float(np.sum(np.abs(w)))
    gap = 0.5 * a * (1.0 + s * s) + l1 * float(np.sum(np.abs(w))) - s * b
    return primal, gap


def coordinate_descent(R, c, l1, l2, y_var=None, max_sweeps=200_000, tol=1e-14, gap_tol=1e-11):
    """Minimise ``1/2 w'Rw - c'w + l1 |w|_1 + l2/2 |w|^2``; returns ``(w, converged)``.

    Stops when an exact active-set solution passes the KKT check, when the
    duality gap is below ``gap_tol`` relative to the objective, or when a sweep
    moves no coefficient by more than ``tol`` relative.
    """
    p = len(c)
    w = np.zeros(p)
    Rw = np.zeros(p)
    diag = np.diag(R) + l2
    for sweep in range(1, max_sweeps + 1):
        max_dw = 0.0
        max_w = 0.0
        for j in range(p):
            if diag[j] <= 0.0:
                continue
            rho = c[j] - Rw[j] + R[j, j] * w[j]
            mag = abs(rho) - l1
            new = (np.sign(rho) * mag / diag[j]) if mag > 0.0 else 0.0
            d = new - w[j]
            if d != 0.0:
                Rw += R[:, j] * d
                w[j] = new
                max_dw = max(max_dw, abs(d))
            max_w = max(max_w, abs(new))
        small_step = max_dw <= tol * max(max_w, 1e-300)
        if sweep % 10 == 0 or small_step:
            polished = _polish(R, c, w, l1, l2)
            if polished is not None:
                return polished, True
            if y_var is not None:
                primal, gap = duality_gap(R, c, y_var, w, l1, l2)
                if gap <= gap_tol * max(abs(primal), 1e-300):
                    return w, True
        if small_step:
            return w, True
    return w, False


def lars_lasso(R, c, l1, l2, max_steps=None):
    """Exact minimiser of ``1/2 w'(R + l2 I)w - c'w + l1 |w|_1`` by the LARS-lasso homotopy.

    Follows the piecewise-linear solution path from ``w = 0`` at
    ``lambda = max|c|`` down to ``lambda = l1``: each step moves the active
    coefficients along the equiangular direction until a variable joins, an
    active coefficient reaches zero, or the target penalty is reached
    (Efron, Hastie, Johnstone and Tibshirani, 2004).  Returns ``None`` when the
    active system becomes singular, so the caller can fall back.
    """
    p = len(c)
    Rt = R + l2 * np.eye(p)
    w = np.zeros(p)
    corr = c.copy()
    lam = float(np.max(np.abs(corr))) if p else 0.0
    if lam <= l1:
        return w
    usable = np.diag(Rt) > 0
    active = [int(np.argmax(np.where(usable, np.abs(corr), -1.0)))]
    steps = max_steps or 8 * p + 8
    for _ in range(steps):
        A = np.array(active)
        signs = np.sign(corr[A])
        M = Rt[np.ix_(A, A)]
        try:
            d_A = np.linalg.solve(M, signs)
        except np.linalg.LinAlgError:
            return None
        if not np.all(np.isfinite(d_A)):
            return None
        d = np.zeros(p)
        d[A] = d_A
        a = Rt @ d
        gamma = lam - l1
        event, who = "end", -1
        inactive = [j for j in range(p) if j not in active and usable[j]]
        for j in inactive:
            for num, den in ((lam - corr[j], 1.0 - a[j]), (lam + corr[j], 1.0 + a[j])):
                if den > 1e-15:
                    g = num / den
                    if 1e-15 < g < gamma:
                        gamma, event, who = g, "join", j
        for k, j in enumerate(A):
            if d_A[k] != 0.0:
                g = -w[j] / d_A[k]
                if 1e-15 < g < gamma:
                    gamma, event, who = g, "drop", int(j)
        w = w + gamma * d
        corr = corr - gamma * a
        lam = lam - gamma
        if event == "end":
            return w
        if event == "join":
            active.append(who)
        else:
            w[who] = 0.0
            active.remove(who)
            if not active:
                return None
    return None


def solve_system(model_type, alpha, l1_ratio, n, vars_, covs, cys, y_var=None, means=None):
    """Standardised coefficients, scales and a convergence flag for one model."""
    scale, R, c = correlation_system(vars_, covs, cys, means, n)
    alpha = float(alpha or 0.0)
    if model_type == "ols" or (model_type == "ridge" and alpha == 0.0):
        return _pinv_solve(R, c), scale, True
    if model_type == "ridge":
        return np.linalg.solve(R + (alpha / n) * np.eye(len(c)), c), scale, True
    if model_type in ("lasso", "elasticnet"):
        rho = 1.0 if model_type == "lasso" else float(l1_ratio)
        if alpha == 0.0:
            return _pinv_solve(R, c), scale, True
        l1, l2 = alpha * rho, alpha * (1.0 - rho)
        w = lars_lasso(R, c, l1, l2)
        if w is not None:
            polished = _polish(R, c, w, l1, l2)
            if polished is not None:
                return polished, scale, True
            if _kkt_ok(R, c, w, l1, l2, rtol=1e-7):
                return w, scale, True
        w, ok = coordinate_descent(R, c, l1, l2, y_var)
        return w, scale, ok
    raise ValueError(f"unknown model type {model_type!r}")


def _solve_batches(batches: Iterator[pd.DataFrame], passthrough: list[str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {c: [] for c in passthrough}
        for f in ("intercept", "coefs", "means", "scales", "converged", "n_train"):
            out[f] = []
        for row in pdf.itertuples(index=False):
            r = row._asdict()
            for c in passthrough:
                out[c].append(r[c])
            w, scale, ok = solve_system(
                r["model_type"], r["alpha"], r["l1_ratio"], r["n"], r["vars"], r["covs"], r["cys"], r["y_var"],
                r["means"])
            out["intercept"].append(float(r["y_mean"]))
            out["coefs"].append([float(v) for v in w])
            out["means"].append([float(v) for v in r["means"]])
            out["scales"].append([float(v) for v in scale])
            out["converged"].append(bool(ok))
            out["n_train"].append(int(r["n"]))
        yield pd.DataFrame(out)


def solve_models(moments: DataFrame) -> DataFrame:
    """Solve one model per row of ``moments`` (with ``model_type, alpha, l1_ratio`` columns).

    Returns the pass-through columns plus ``intercept, coefs, means, scales,
    converged, n_train``; coefficients are on the standardised scale.
    """
    from mixcast.shipping import ensure_shipped

    ensure_shipped(moments.sparkSession)
    passthrough = [c for c in moments.columns if c not in MOMENT_COLUMNS]
    fields = [f for f in moments.schema.fields if f.name in passthrough]
    schema = T.StructType(fields + MODEL_FIELDS)
    return moments.mapInPandas(lambda it: _solve_batches(it, passthrough), schema)


def with_config(moments: DataFrame, model_type: str, alpha: float | None = None,
                l1_ratio: float | None = None) -> DataFrame:
    """Attach one literal model configuration to every moments row."""
    a = DEFAULT_ALPHA[model_type] if alpha is None else alpha
    r = DEFAULT_L1_RATIO if l1_ratio is None else l1_ratio
    return moments.withColumns({
        "model_type": F.lit(model_type), "alpha": F.lit(float(a)), "l1_ratio": F.lit(float(r)),
    })


def fit(
    train: DataFrame,
    model_type: str = "ridge",
    alpha: float | None = None,
    l1_ratio: float | None = None,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    keys: Sequence[str] = (SERIES,),
) -> DataFrame:
    """Fit one model per group of ``keys`` on the given training rows (wide model table)."""
    return solve_models(with_config(fit_moments(train, features, target, keys), model_type, alpha, l1_ratio))


def model_terms(models: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Long model table: per feature ``coef, mean, scale, slope`` plus an ``intercept`` row.

    ``slope = coef / scale`` is the effect of one raw unit; the intercept row's
    slope is the raw-scale intercept ``b - sum(slope * mean)``.  Built with one
    ``inline`` so the model rows are read once.
    """
    names = F.array(*[F.lit(f) for f in features])
    zipped = F.arrays_zip(names.alias("feature"), F.col("coefs").alias("coef"), F.col("means").alias("mean"),
                          F.col("scales").alias("scale"))
    terms = F.transform(zipped, lambda t: F.struct(
        t["feature"].alias("feature"), t["coef"].alias("coef"), t["mean"].alias("mean"), t["scale"].alias("scale"),
        (t["coef"] / t["scale"]).alias("slope")))
    raw_b = F.col("intercept") - F.aggregate(
        zipped, F.lit(0.0), lambda acc, t: acc + t["coef"] / t["scale"] * t["mean"])
    icpt = F.struct(F.lit("intercept").alias("feature"), F.col("intercept").alias("coef"),
                    F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("scale"),
                    raw_b.alias("slope"))
    return models.select(*keys, F.inline(F.concat(terms, F.array(icpt))))


def prediction(features: Sequence[str] = FEATURES):
    """Column: ``intercept + sum_j coefs[j] * (x_j - means[j]) / scales[j]`` on a row joined to its model."""
    total = F.col("intercept")
    for j, f in enumerate(features):
        total = total + F.col("coefs")[j] * ((F.col(f) - F.col("means")[j]) / F.col("scales")[j])
    return total
