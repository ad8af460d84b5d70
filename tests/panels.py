"""Small panels invented for the tests: units with gaps, credits, a silent channel and different lengths."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from mixcast.spec import CHANNELS

#: Revenue per unit of spend in the invented panels, largest first so that tests can tell channels apart.
RETURNS = dict(zip(CHANNELS, np.linspace(2.4, 0.4, len(CHANNELS)), strict=True))

SCHEMA = ("series_id long, week_start date, tv_spend double, radio_spend double, digital_spend double, "
          "social_spend double, search_spend double, print_spend double, podcast_spend double, price_index double, "
          "competitor_spend double, holiday_flag int, seasonality double, revenue double, delivered_at timestamp_ntz")


def unit(n_weeks: int, seed: int, series_id: int) -> pd.DataFrame:
    """One unit's weeks: log-normal spend, controls without trend and a revenue that is linear in all of them."""
    rng = np.random.default_rng([seed, series_id])
    week = np.arange(n_weeks)
    frame = pd.DataFrame({c: 1000 * rng.lognormal(2.5, 0.6, n_weeks) for c in CHANNELS})
    frame["price_index"] = 1 + 0.04 * rng.standard_normal(n_weeks)
    frame["competitor_spend"] = 1000 * rng.gamma(9.0, 8.0, n_weeks)
    frame["holiday_flag"] = (week % 13 == seed % 13).astype("int32")
    frame["seasonality"] = 1 + 0.2 * np.cos(week * np.pi / 26)
    frame["revenue"] = (
        sum(RETURNS[c] * frame[c] for c in CHANNELS) + 90_000 * frame["seasonality"] - 60_000 * frame["price_index"]
        + 12_000 * frame["holiday_flag"] - 0.1 * frame["competitor_spend"] + 4000 * rng.standard_normal(n_weeks) + 200_000
    )
    return frame.assign(
        series_id=series_id, podcast_spend=None, delivered_at=dt.datetime(2025, 1, 1),
        week_start=[dt.date(2022, 1, 3) + dt.timedelta(weeks=int(w)) for w in week],
    )


def panel(spark, sizes=(52, 104, 30), seed=42):
    columns = [part.split()[0] for part in SCHEMA.split(", ")]
    rows = pd.concat([unit(n, seed, 1000 + i) for i, n in enumerate(sizes)], ignore_index=True)
    return spark.createDataFrame(rows.sample(frac=1.0, random_state=seed)[columns], SCHEMA)
