"""Revenue by campaign and returns within a category, against pandas."""

import brute
import numpy as np
import pandas as pd
import pytest

from mixcast.operators import lines as L
from mixcast.operators.response_model import peer_ranks
from mixcast.plans import response_jobs
from mixcast.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_campaigns_share_what_their_channel_brought(spark, folder):
    got = response_jobs.run_campaign_attribution(spark, folder).toPandas().set_index(["series_id", "channel", "campaign"])
    monthly = response_jobs.run_monthly_revenue_attribution(spark, folder).where("component <> 'base'").toPandas()
    lines = L.current_lines(read_table(spark, folder, "spend_lines")).toPandas()
    day = pd.to_datetime(lines.spend_date)
    lines["month"] = (day - pd.to_timedelta(day.dt.weekday, "D")).dt.to_period("M")
    lines["campaign"] = [c if c and c.strip() else "(none)" for c in lines.campaign]
    spent = lines.assign(amount=lines.amount.astype(float)).groupby(["series_id", "month", "channel", "campaign"]).amount.sum().round(2)
    by_month = {k: g.droplevel([0, 1, 2]) for k, g in spent.groupby(level=[0, 1, 2])}
    revenue, spend = {}, {}
    for r in monthly.itertuples():
        own = by_month.get((r.series_id, pd.Period(r.month, "M"), r.component), pd.Series(dtype=float))
        paid = own[own > 0]
        for campaign, x in own.items():
            key = (r.series_id, r.component, campaign)
            spend[key] = spend.get(key, 0) + x
            revenue[key] = revenue.get(key, 0) + (r.attributed_revenue * x / paid.sum() if x > 0 else 0)
        if paid.empty:
            key = (r.series_id, r.component, "(none)")
            spend[key] = spend.get(key, 0)
            revenue[key] = revenue.get(key, 0) + r.attributed_revenue
    assert len(got) and set(got.index) == set(revenue)
    assert np.allclose(got.attributed_revenue, [revenue[k] for k in got.index], rtol=1e-6, atol=1e-3)
    assert np.allclose(got.spend, [spend[k] for k in got.index])
    assert (got.roas[got.spend <= 0] == 0).all()


def test_returns_within_a_category(spark, folder):
    got = response_jobs.run_roas_benchmarks(spark, folder).toPandas()
    units = brute.read(folder, "plan_units").set_index("series_id").category
    monthly = response_jobs.run_monthly_revenue_attribution(spark, folder).where("component <> 'base'").toPandas()
    sums = monthly.groupby(["series_id", "component"])[["attributed_revenue", "spend"]].sum()
    sums = sums[sums.spend > 0]
    got = got.set_index(["series_id", "channel"]).sort_index()
    assert len(got) and set(got.index) == set(sums.index)
    assert np.allclose(got.roas, (sums.attributed_revenue / sums.spend).loc[got.index], rtol=1e-6, atol=1e-9)
    names = [str(units.get(i) or "").strip().lower() for i, _ in got.index]
    assert [c or "" for c in got.category.where(got.category.notna(), "")] == names
    known = got[got.category.notna()]
    for _, g in known.groupby(["category", "channel"]):
        assert (g.n_peers == len(g)).all() and np.allclose(g.median_roas, g.roas.median())
        assert (g["rank"] == g.roas.rank(method="min", ascending=False)).all()
    assert got[got.category.isna()][["n_peers", "median_roas", "vs_median", "rank"]].isna().all().all()


def test_ranks_with_ties_and_single_values(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"kind": rng.choice(["a", "a", "a", "b"], 3000), "x": rng.normal(0, 3, 3000).round(2)})
    rows.loc[len(rows)] = ["alone", 0.0]
    got = peer_ranks(spark.createDataFrame(rows), ["kind"], "x").toPandas()
    assert len(got) == len(rows)
    for _, g in got.groupby("kind"):
        assert (g["rank"] == g.x.rank(method="min", ascending=False)).all()
        assert np.allclose(g["median"], g.x.median()) and (g.n_peers == len(g)).all()
