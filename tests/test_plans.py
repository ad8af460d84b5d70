"""Physical-plan checks: keyed jobs never funnel into one partition or run row-at-a-time Python."""

import pytest

from mixcast.plans import feature_jobs as fj
from mixcast.plans import ingest_jobs as ij
from mixcast.plans import insight_jobs as xj
from mixcast.plans import model_jobs as mj
from mixcast.plans import planning_jobs as pj
from mixcast.plans import quality_jobs as qj

JOBS = [
    ij.run_spend_reconciliation, ij.run_market_week_spend, ij.run_spend_quantiles_approx,
    ij.run_campaigns_per_market_approx, fj.run_adstock_geometric, fj.run_adstock_channels, fj.run_decay_search,
    fj.run_rolling_features, fj.run_marginal_returns, mj.run_fit_lasso, mj.run_compare_models,
    mj.run_cv_fold_metrics, mj.run_grid_search, mj.run_predict_sparse, pj.run_channel_roi,
    pj.run_permutation_importance, pj.run_budget_frontier, pj.run_scenario_focus, pj.run_channel_returns,
    pj.run_coefficient_significance, qj.run_check_outliers, qj.run_profile, xj.run_halo_effects,
    xj.run_budget_cut_plans,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_distributed(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = qj.run_check_negative(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "podcast_spend" not in scan and "price_index" not in scan and "source_file" not in scan
