"""Jobs against their reference SQL, on the regular tables and on the dirty copy."""

import pytest

from mixcast.plans import feature_jobs as fj
from mixcast.plans import ingest_jobs as ij
from mixcast.plans import insight_jobs as xj
from mixcast.plans import model_jobs as mj
from mixcast.plans import planning_jobs as pj
from mixcast.plans import quality_jobs as qj
from mixcast.plans.reference_sql import REFERENCE_SQL

from helpers import assert_same_rows, duck, to_pandas

JOBS = {
    "clean_panel": (ij.run_clean_panel, ["series_id", "week_start"]),
    "panel_quarantine": (ij.run_panel_quarantine, ["series_id", "reason"]),
    "calendar_features": (fj.run_calendar_features, ["series_id", "week_start"]),
    "interaction_features": (fj.run_interaction_features, ["series_id", "week_start"]),
    "share_features": (fj.run_share_features, ["series_id", "week_start"]),
    "log_features": (fj.run_log_features, ["series_id", "week_start"]),
    "complete_rows": (fj.run_complete_rows, ["series_id", "week_start"]),
    "lag_features": (fj.run_lag_features, ["series_id", "week_start"]),
    "rolling_features": (fj.run_rolling_features, ["series_id", "week_start"]),
    "adstock_geometric": (fj.run_adstock_geometric, ["series_id", "week_start"]),
    "minmax_normalize": (fj.run_minmax_normalize, ["series_id", "week_start"]),
    "saturation_exponential": (fj.run_saturation_exponential, ["series_id", "week_start"]),
    "check_negative": (qj.run_check_negative, ["series_id", "column"]),
    "check_date_gaps": (qj.run_check_date_gaps, ["series_id"]),
    "check_outliers": (qj.run_check_outliers, ["series_id", "column"]),
    "profile": (qj.run_profile, ["series_id", "column"]),
    "time_split": (mj.run_time_split, ["series_id", "week_start"]),
    "standardize": (mj.run_standardize, ["series_id", "feature"]),
    "operating_point": (pj.run_operating_point, ["series_id", "feature"]),
    "cv_folds": (mj.run_cv_folds, ["series_id", "fold", "week_start"]),
    "market_week_spend": (ij.run_market_week_spend, ["market_id", "week_start", "channel"]),
    "monthly_performance": (xj.run_monthly_performance, ["series_id", "month"]),
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, keys = JOBS[name]
    actual = to_pandas(job(spark, data_dir))
    expected = duck(REFERENCE_SQL[name], data_dir)
    assert_same_rows(actual, expected, keys, rtol=1e-9, atol=1e-6)
