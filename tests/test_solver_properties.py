"""The lasso / elastic-net solver reaches the optimum on random, rank-deficient and wide systems."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mixcast.operators import fit as FT


def moments(Z, y):
    p = Z.shape[1]
    vars_ = Z.var(0)
    covs = [np.cov(Z[:, i], Z[:, j], bias=True)[0, 1] for i in range(p) for j in range(i + 1, p)]
    cys = [np.cov(Z[:, i], y, bias=True)[0, 1] for i in range(p)]
    return vars_, covs, cys


@settings(max_examples=60, deadline=None)
@given(n=st.integers(3, 40), p=st.integers(1, 12), seed=st.integers(0, 10_000),
       alpha=st.sampled_from([0.01, 0.1, 1.0, 10.0]), ratio=st.sampled_from([1.0, 0.5, 0.1]),
       collinear=st.booleans())
def test_solution_meets_kkt_and_gap(n, p, seed, alpha, ratio, collinear):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p)) * rng.uniform(0.1, 100, p)
    if collinear and p > 1:
        X[:, -1] = 2.0 * X[:, 0]
    y = X @ rng.normal(size=p) + rng.normal(size=n) + 50.0
    vars_, covs, cys = moments(X, y)
    model = "lasso" if ratio == 1.0 else "elasticnet"
    w, scale, ok = FT.solve_system(model, alpha, ratio, n, vars_, covs, cys, float(y.var()), X.mean(0))
    assert ok
    scale_, R, c = FT.correlation_system(vars_, covs, cys, X.mean(0), n)
    l1, l2 = alpha * ratio, alpha * (1 - ratio)
    w = np.asarray(w)
    primal, gap = FT.duality_gap(R, c, float(y.var()), w, l1, l2)
    assert gap <= 1e-9 * max(abs(primal), 1e-12) + 1e-9
    g = c - R @ w - l2 * w
    assert np.all(np.abs(g) <= l1 * (1 + 1e-6) + 1e-8)
