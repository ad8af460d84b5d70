import numpy as np
import pytest
from pyspark.sql import functions as F
from mixcast.operators import fit as FT
from mixcast.operators import tuning as TU
from mixcast.operators.design import standardize_stats, time_split
from mixcast.operators.score import evaluate, predict_requests
from mixcast.session import materialize
from mixcast.spec import FEATURES

from panels import panel


def numpy_design(pdf, features=FEATURES):
    pdf = pdf.sort_values("week_start")
    tr = pdf[pdf.is_train]
    X = tr[list(features)].to_numpy(float)
    y = tr["revenue"].to_numpy(float)
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1.0
    return (X - mu) / sd, y, mu, sd


@pytest.fixture(scope="module")
def design(spark):
    return time_split(panel(spark)).cache()


def models_by_series(models):
    return {r["series_id"]: r for r in models.collect()}


def test_time_split_sizes(design):
    counts = {r["series_id"]: (r["tr"], r["te"]) for r in design.groupBy("series_id").agg(
        F.sum(F.col("is_train").cast("int")).alias("tr"), F.sum((~F.col("is_train")).cast("int")).alias("te")).collect()}
    assert counts[1000] == (41, 11) and counts[1001] == (83, 21)


def test_every_training_row_precedes_test_rows(design):
    w = design.groupBy("series_id").agg(
        F.max(F.when(F.col("is_train"), F.col("week_start"))).alias("last_train"),
        F.min(F.when(~F.col("is_train"), F.col("week_start"))).alias("first_test"))
    assert all(r["last_train"] < r["first_test"] for r in w.collect())


def test_standardize_population_std(design):
    pdf = design.toPandas()
    st = {(r["series_id"], r["feature"]): r for r in standardize_stats(design).collect()}
    for sid, g in pdf.groupby("series_id"):
        _, _, mu, sd = numpy_design(g)
        for j, f in enumerate(FEATURES):
            assert np.isclose(st[(sid, f)]["mean"], mu[j], rtol=1e-12)
            assert np.isclose(st[(sid, f)]["scale"], sd[j], rtol=1e-10)


@pytest.mark.parametrize("alpha", [0.0, 1.0, 10.0])
def test_ridge_and_ols_match_numpy(design, alpha):
    model_type = "ols" if alpha == 0.0 else "ridge"
    models = models_by_series(FT.fit(design.where("is_train"), model_type, alpha=alpha))
    for sid, g in design.toPandas().groupby("series_id"):
        Z, y, mu, sd = numpy_design(g)
        if alpha == 0.0:
            w = np.linalg.lstsq(Z, y - y.mean(), rcond=None)[0]
        else:
            w = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ (y - y.mean()))
        assert np.allclose(models[sid]["coefs"], w, rtol=1e-7, atol=1e-6 * np.abs(w).max())
        assert np.isclose(models[sid]["intercept"], y.mean(), rtol=1e-12)


def objective(Z, y, w, l1, l2):
    r = y - y.mean() - Z @ w
    return r @ r / (2 * len(y)) + l1 * np.abs(w).sum() + 0.5 * l2 * w @ w


def reference_cd(Z, y, l1, l2, sweeps=20000):
    n, p = Z.shape
    w = np.zeros(p)
    yc = y - y.mean()
    for _ in range(sweeps):
        for j in range(p):
            r = yc - Z @ w + Z[:, j] * w[j]
            rho = Z[:, j] @ r / n
            d = Z[:, j] @ Z[:, j] / n + l2
            w[j] = 0.0 if d == 0 else np.sign(rho) * max(abs(rho) - l1, 0) / d
    return w


@pytest.mark.parametrize("model_type,alpha,ratio", [("lasso", 0.1, 1.0), ("lasso", 50.0, 1.0),
                                                     ("elasticnet", 0.1, 0.5), ("elasticnet", 5.0, 0.3)])
def test_l1_models_reach_the_minimum(design, model_type, alpha, ratio):
    models = models_by_series(FT.fit(design.where("is_train"), model_type, alpha=alpha, l1_ratio=ratio))
    l1, l2 = alpha * ratio, alpha * (1 - ratio)
    for sid, g in design.toPandas().groupby("series_id"):
        Z, y, _, _ = numpy_design(g)
        w = np.array(models[sid]["coefs"])
        ref = reference_cd(Z, y, l1, l2, sweeps=3000)
        assert objective(Z, y, w, l1, l2) <= objective(Z, y, ref, l1, l2) * (1 + 1e-9)
        # KKT: gradient of the smooth part balances the L1 subgradient.
        g_ = Z.T @ (y - y.mean() - Z @ w) / len(y) - l2 * w
        active = w != 0
        assert np.allclose(g_[active], l1 * np.sign(w[active]), atol=1e-6 * max(1.0, l1))
        assert np.all(np.abs(g_[~active]) <= l1 * (1 + 1e-7) + 1e-8)


def test_more_features_than_rows_lasso_is_optimal(spark):
    rng = np.random.default_rng(3)
    Z = rng.normal(size=(5, 10))
    y = Z @ rng.normal(size=10) + 100
    scale, R, c = FT.correlation_system(Z.var(0), [np.cov(Z[:, i], Z[:, j], bias=True)[0, 1]
                                                  for i in range(10) for j in range(i + 1, 10)],
                                        [np.cov(Z[:, i], y, bias=True)[0, 1] for i in range(10)])
    w, _, ok = FT.solve_system("lasso", 0.1, 1.0, 5, Z.var(0), [R[i, j] * scale[i] * scale[j] for i in range(10)
                                                                for j in range(i + 1, 10)], c * scale, float(y.var()))
    assert ok
    Zs = (Z - Z.mean(0)) / scale
    ref = reference_cd(Zs, y, 0.1, 0.0, sweeps=20000)
    assert objective(Zs, y, np.array(w), 0.1, 0.0) <= objective(Zs, y, ref, 0.1, 0.0) * (1 + 1e-9)


def test_rank_deficient_ols_is_minimum_norm(spark):
    R = np.array([[1.0, 1.0], [1.0, 1.0]])
    c = np.array([2.0, 2.0])
    w = FT._pinv_solve(R, c)
    assert np.allclose(w, [1.0, 1.0])


def test_constant_feature_gets_zero_coefficient(spark, design):
    d = design.withColumn("price_index", F.lit(1.0))
    m = FT.fit(d.where("is_train"), "ridge").collect()
    j = FEATURES.index("price_index")
    assert all(r["coefs"][j] == 0.0 and r["scales"][j] == 1.0 for r in m)


def test_evaluate_edge_cases(spark):
    rows = [(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 3.0, 3.0), (2, 3.0, 4.0), (3, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "series_id long, actual double, predicted double")
    m = {r["series_id"]: r for r in evaluate(df).collect()}
    assert m[1]["r2"] == 1.0 and m[2]["r2"] == 0.0 and m[3]["r2"] is None
    assert m[2]["mape"] == pytest.approx(100 * 0.5 / 3.0)


def test_cv_fold_sizes(spark):
    small = time_split(panel(spark, sizes=(52, 104)))
    folds = TU.cv_folds(small, n_splits=3).where("series_id = 1000")
    sizes = {r["fold"]: (r["tr"], r["te"]) for r in folds.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("tr"), F.count_if(F.col("role") == "test").alias("te")).collect()}
    assert sizes == {1: (13, 13), 2: (26, 13), 3: (39, 13)}
    folds5 = TU.cv_folds(small).where("series_id = 1001")
    sizes5 = {r["fold"]: (r["tr"], r["te"]) for r in folds5.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("tr"), F.count_if(F.col("role") == "test").alias("te")).collect()}
    assert sizes5 == {1: (19, 17), 2: (36, 17), 3: (53, 17), 4: (70, 17), 5: (87, 17)}


@pytest.mark.parametrize(("n_splits", "gap", "test_size"), [(5, 0, None), (3, 4, None), (4, 0, 30), (2, 60, 7), (1, 0, None)])
def test_marked_folds_are_those_of_the_copies(spark, n_splits, gap, test_size):
    rows = spark.createDataFrame([(n, i, n, float(i)) for n in (1, 5, 6, 23, 104) for i in range(1, n + 1)], "series_id long, row_index int, n int, x double")
    rows = rows.withColumns({"week_start": F.col("row_index"), "y": F.col("x") ** 2})
    copies = {(r.series_id, r.row_index, r.fold, r.role) for r in TU.cv_folds(rows, n_splits, gap, test_size).collect()}
    marked = TU.mark_folds(rows, n_splits, gap, test_size)
    found = set()
    for r in marked.collect():
        found |= {(r.series_id, r.row_index, f, "train") for f in range(r.first_fold, r.last_fold + 1)} if r.first_fold else set()
        found |= {(r.series_id, r.row_index, r.test_fold, "test")} if r.test_fold else set()
    assert found == copies
    train = TU.cv_folds(rows, n_splits, gap, test_size).where("role = 'train'")
    want = {(r.series_id, r.fold): r for r in FT.fit_moments(train, ["x"], "y", ["series_id", "fold"]).collect()}
    got = {(r.series_id, r.fold): r for r in TU.fold_moments(marked, ["x"], "y").collect()}
    assert got.keys() == want.keys()
    for key, r in want.items():
        assert got[key].n == r.n and [*got[key].means, *got[key].vars, *got[key].cys] == pytest.approx([*r.means, *r.vars, *r.cys])


def test_grid_search_minimises_error_metrics(spark, design):
    folds = TU.mark_folds(design)
    # Written once, so that every ranking below reads the same fold metrics to the last bit.
    m = materialize(TU.fold_metrics(folds, (0.001, 1.0, 1000.0)), spark, "fold_metrics")
    best_r2 = {r["series_id"]: r["best_alpha"] for r in TU.grid_search(m, 3, "r2").collect()}
    best_rmse = {r["series_id"]: r for r in TU.grid_search(m, 3, "rmse").collect()}
    scores = {(r["series_id"], r["alpha"]): r["mean_score"] for r in TU.search_scores(m, "rmse").collect()}
    for sid, r in best_rmse.items():
        assert r["best_score"] == min(v for (s, _), v in scores.items() if s == sid)
    assert set(best_r2) == set(best_rmse)


def test_predict_requests(spark, design):
    models = FT.fit(design.where("is_train"), "ridge")
    reqs = spark.createDataFrame(
        [(1, 1000, {"tv_spend": 10.0, "unknown": 5.0}), (2, 1000, {}), (3, 999, {"tv_spend": 1.0}), (4, 1000, None)],
        "request_id long, series_id long, features map<string,double>")
    out = {r["request_id"]: r for r in predict_requests(reqs, models).collect()}
    assert [out[i]["status"] for i in (1, 2, 3, 4)] == ["ok", "rejected", "rejected", "rejected"]
    m = models.where("series_id = 1000").first()
    x = np.zeros(len(FEATURES))
    x[0] = 10.0
    want = m["intercept"] + sum(c * (v - mu) / s for c, v, mu, s in zip(m["coefs"], x, m["means"], m["scales"]))
    assert out[1]["predicted"] == pytest.approx(want, rel=1e-12)


def test_elasticnet_grid_search_runs_every_point(spark, design):
    folds = TU.mark_folds(design, n_splits=3)
    grid = TU.param_grid("elasticnet")
    assert len(grid) == 20 and grid[:2] == [("elasticnet", 0.001, 0.1), ("elasticnet", 0.001, 0.3)]
    m = TU.fold_metrics(folds, configs=grid)
    assert m.select("ordinal").distinct().count() == 20
    best = TU.grid_search(m, len(grid)).collect()
    assert len(best) == 3 and all(r["n_combinations"] == 20 for r in best)
