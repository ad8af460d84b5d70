"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over views named after the input tables (``media_weeks``,
``plan_units``, ``markets``) and is used by the test-suite to check the Spark
jobs on real and deliberately dirty tables.
"""

CHANNEL_COLUMNS = ("tv_spend", "radio_spend", "digital_spend", "social_spend", "search_spend", "print_spend")
_DOUBLES = (*CHANNEL_COLUMNS, "podcast_spend", "price_index", "competitor_spend", "seasonality", "revenue")


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# The clean panel: latest delivery per unit-week, NULL weeks dropped, NaN as NULL.
CLEAN_PANEL_SQL = f"""
SELECT series_id, week_start, {', '.join(_nan_null(c) for c in _DOUBLES[:7])},
       {_nan_null('price_index')}, {_nan_null('competitor_spend')}, holiday_flag,
       {_nan_null('seasonality')}, {_nan_null('revenue')}, delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, week_start ORDER BY delivered_at DESC) AS rn
      FROM media_weeks WHERE week_start IS NOT NULL)
WHERE rn = 1
"""

_PANEL = f"WITH panel AS ({CLEAN_PANEL_SQL})"

# Set-aside rows per unit and reason.
PANEL_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT series_id, week_start, delivered_at,
         row_number() OVER (PARTITION BY series_id, week_start, delivered_at, tv_spend, radio_spend,
             digital_spend, social_spend, search_spend, print_spend, podcast_spend, price_index,
             competitor_spend, holiday_flag, seasonality, revenue, source_file) AS copy_no,
         max(delivered_at) OVER (PARTITION BY series_id, week_start) AS latest
  FROM media_weeks)
SELECT series_id, reason, count(*) AS n_rows FROM (
  SELECT series_id, CASE WHEN copy_no > 1 THEN 'duplicate'
                         WHEN week_start IS NULL THEN 'null_week'
                         WHEN delivered_at < latest THEN 'superseded' END AS reason
  FROM ranked) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

CALENDAR_FEATURES_SQL = _PANEL + """
SELECT series_id, week_start, weekofyear(week_start) AS week_of_year, month(week_start) AS month,
       quarter(week_start) AS quarter, year(week_start) AS year,
       sin(2 * pi() * weekofyear(week_start) / 52) AS sin_week, cos(2 * pi() * weekofyear(week_start) / 52) AS cos_week,
       sin(2 * pi() * month(week_start) / 12) AS sin_month, cos(2 * pi() * month(week_start) / 12) AS cos_month
FROM panel
"""

_PAIRS = [(CHANNEL_COLUMNS[i], CHANNEL_COLUMNS[j]) for i in range(6) for j in range(i + 1, min(i + 3, 6))]

INTERACTION_FEATURES_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"{a} * {b} AS interact_{a[:-6]}_{b[:-6]}" for a, b in _PAIRS)}
FROM panel
"""

SHARE_FEATURES_SQL = _PANEL + f"""
, t AS (SELECT *, {' + '.join(f'coalesce({c}, 0)' for c in CHANNEL_COLUMNS)} AS total FROM panel)
SELECT series_id, week_start,
       {', '.join(f"CASE WHEN total = 0 THEN NULL ELSE {c} / total END AS share_{c[:-6]}" for c in CHANNEL_COLUMNS)}
FROM t
"""

LOG_FEATURES_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c} END) AS {c}_log" for c in CHANNEL_COLUMNS)}
FROM panel
"""

COMPLETE_ROWS_SQL = _PANEL + f"""
SELECT series_id, week_start, {', '.join(CHANNEL_COLUMNS)}, price_index, competitor_spend, holiday_flag,
       seasonality, revenue, delivered_at
FROM panel
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in (*CHANNEL_COLUMNS, 'price_index', 'competitor_spend',
                                                    'holiday_flag', 'seasonality', 'revenue', 'delivered_at'))}
"""

LAG_FEATURES_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"lag({c}, {k}) OVER w AS {c}_lag{k}" for c in CHANNEL_COLUMNS for k in (1, 2, 4))}
FROM panel WINDOW w AS (PARTITION BY series_id ORDER BY week_start)
"""

ROLLING_FEATURES_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"avg({c}) OVER (PARTITION BY series_id ORDER BY week_start ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) AS {c}_ma{w}, "
                  f"stddev_samp({c}) OVER (PARTITION BY series_id ORDER BY week_start ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) AS {c}_std{w}"
                  for c in CHANNEL_COLUMNS for w in (4, 8, 13))}
FROM panel
"""

_DECAYS = {"tv_spend": 0.7, "radio_spend": 0.5, "digital_spend": 0.3, "social_spend": 0.4, "search_spend": 0.2,
           "print_spend": 0.6}

# Geometric carry-over as a fold over each row's ordered history.
ADSTOCK_GEOMETRIC_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"CASE WHEN bool_or({c} IS NULL) OVER h THEN NULL ELSE "
                  f"list_reduce(list_prepend(0.0::DOUBLE, list({c}) OVER h), lambda acc, v: acc * {d} + v) END AS {c}_adstock"
                  for c, d in _DECAYS.items())}
FROM panel
WINDOW h AS (PARTITION BY series_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MINMAX_NORMALIZE_SQL = _PANEL + f"""
SELECT series_id, week_start,
       {', '.join(f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER p = min({c}) OVER p THEN 0.0 "
                  f"ELSE ({c} - min({c}) OVER p) / (max({c}) OVER p - min({c}) OVER p) END AS {c}_norm"
                  for c in CHANNEL_COLUMNS)}
FROM panel WINDOW p AS (PARTITION BY series_id)
"""

_SAT = {"tv_spend": 0.0001, "radio_spend": 0.0003, "digital_spend": 0.0002, "social_spend": 0.0004,
        "search_spend": 0.0005, "print_spend": 0.0002}

SATURATION_EXPONENTIAL_SQL = f"WITH norm AS ({MINMAX_NORMALIZE_SQL})" + f"""
SELECT series_id, week_start,
       {', '.join(f"1 - exp(-{s * 10_000!r} * CASE WHEN {c}_norm < 0 THEN 0 ELSE {c}_norm END) AS {c}_saturated"
                  for c, s in _SAT.items())}
FROM norm
"""

CHECK_NEGATIVE_SQL = _PANEL + """
SELECT series_id, "column", n_negative FROM (
  UNPIVOT (SELECT series_id, """ + ", ".join(
    f"count_if({c} < 0) AS {c}" for c in (*CHANNEL_COLUMNS, "revenue")) + """ FROM panel GROUP BY series_id)
  ON """ + ", ".join((*CHANNEL_COLUMNS, "revenue")) + """ INTO NAME "column" VALUE n_negative)
WHERE n_negative > 0
"""

CHECK_DATE_GAPS_SQL = _PANEL + """
, d AS (SELECT series_id, date_diff('day', lag(week_start) OVER (PARTITION BY series_id ORDER BY week_start), week_start) AS diff
        FROM panel),
m AS (SELECT series_id, median(diff::DOUBLE) AS med FROM d WHERE diff IS NOT NULL GROUP BY 1)
SELECT d.series_id, count_if(diff > 1.5 * med) AS n_gaps, floor(any_value(med))::BIGINT AS median_days
FROM d JOIN m USING (series_id) WHERE diff IS NOT NULL GROUP BY 1 HAVING count_if(diff > 1.5 * med) > 0
"""

_NUMERIC = (*CHANNEL_COLUMNS, "podcast_spend", "seasonality", "price_index", "competitor_spend", "holiday_flag", "revenue")

_LONG = _PANEL + """
, long AS (UNPIVOT (SELECT series_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _NUMERIC) + """ FROM panel)
           ON """ + ", ".join(_NUMERIC) + """ INTO NAME "column" VALUE value)
"""

CHECK_OUTLIERS_SQL = _LONG + """
, q AS (SELECT series_id, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY 1, 2)
SELECT series_id, "column", any_value(q1) AS q1, any_value(q3) AS q3,
       count_if(value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)) AS n_outliers
FROM long JOIN q USING (series_id, "column") GROUP BY 1, 2
HAVING count_if(value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)) > 0
"""

_FEATURES = (*CHANNEL_COLUMNS, "seasonality", "price_index", "competitor_spend", "holiday_flag")

TIME_SPLIT_SQL = _PANEL + f"""
, k AS (SELECT * FROM panel WHERE {' AND '.join(f'{c} IS NOT NULL' for c in (*_FEATURES, 'revenue'))}),
r AS (SELECT series_id, week_start, (row_number() OVER (PARTITION BY series_id ORDER BY week_start))::INT AS row_index,
             (count(*) OVER (PARTITION BY series_id))::INT AS n FROM k)
SELECT *, row_index <= n - ceil(0.2 * n) AS is_train FROM r
"""

_DESIGN = _PANEL + f"""
, k AS (SELECT * FROM panel WHERE {' AND '.join(f'{c} IS NOT NULL' for c in (*_FEATURES, 'revenue'))}),
design AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY week_start) <=
                     count(*) OVER (PARTITION BY series_id) - ceil(0.2 * count(*) OVER (PARTITION BY series_id)) AS is_train
           FROM k)
"""

STANDARDIZE_SQL = _DESIGN + """
, long AS (UNPIVOT (SELECT series_id, is_train, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES) + """ FROM design)
           ON """ + ", ".join(_FEATURES) + """ INTO NAME feature VALUE x)
SELECT series_id, feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale, count(*)::INT AS n_train
FROM long WHERE is_train GROUP BY 1, 2
"""

OPERATING_POINT_SQL = _DESIGN + """
, long AS (UNPIVOT (SELECT series_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES) + """ FROM design)
           ON """ + ", ".join(_FEATURES) + """ INTO NAME feature VALUE x)
SELECT series_id, feature, avg(x) AS base_value FROM long GROUP BY 1, 2
"""

CV_FOLDS_SQL = _DESIGN + """
, p AS (SELECT series_id, week_start, row_number() OVER (PARTITION BY series_id ORDER BY week_start) - 1 AS i,
               count(*) OVER (PARTITION BY series_id) AS n FROM design),
f AS (SELECT *, n // 6 AS t, unnest(range(1, 6)) AS fold FROM p)
SELECT series_id, fold::INT AS fold, week_start,
       CASE WHEN i >= n - (5 - fold + 1) * t AND i < n - (5 - fold + 1) * t + t THEN 'test' ELSE 'train' END AS role
FROM f WHERE t > 0 AND i < n - (5 - fold + 1) * t + t
"""

MARKET_WEEK_SPEND_SQL = _PANEL + """
, src AS (SELECT p.series_id, p.week_start, p.revenue, u.market_id, m.market_code, """
MARKET_WEEK_SPEND_SQL += ", ".join(f"p.{c}" for c in CHANNEL_COLUMNS) + """
           FROM panel p JOIN plan_units u USING (series_id) JOIN markets m ON m.market_id = u.market_id),
long AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (x FOR col IN (""" + ", ".join(CHANNEL_COLUMNS) + """)))
SELECT market_id, any_value(market_code) AS market_code, week_start, replace(col, '_spend', '') AS channel,
       count(x) AS n_series, sum(x) AS spend, sum(revenue) AS revenue
FROM long GROUP BY market_id, week_start, col
"""

PROFILE_SQL = _PANEL + """
, src AS (SELECT series_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _NUMERIC) + """ FROM panel),
long AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR "column" IN (""" + ", ".join(_NUMERIC) + """)))
, d AS (SELECT series_id, count(*) AS n_rows, min(week_start) AS first_week, max(week_start) AS last_week,
               count(DISTINCT week_start) AS n_weeks FROM panel GROUP BY 1)
SELECT series_id, "column", n_rows, count_if(value IS NULL) AS n_missing, count_if(value IS NULL) / n_rows AS missing_fraction,
       count(value) AS n, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max, first_week, last_week, n_weeks
FROM long JOIN d USING (series_id) GROUP BY series_id, "column", n_rows, first_week, last_week, n_weeks
"""

_SPEND = " + ".join(f"coalesce({c}, 0)" for c in CHANNEL_COLUMNS)

# Monthly executive summary per unit.
MONTHLY_PERFORMANCE_SQL = _PANEL + f"""
, m AS (SELECT series_id, date_trunc('month', week_start)::DATE AS month, count(*) AS n_weeks,
               sum(revenue) AS revenue, sum({_SPEND}) AS spend,
               {', '.join(f"sum({c}) AS s_{c[:-6]}" for c in CHANNEL_COLUMNS)}
        FROM panel GROUP BY 1, 2)
SELECT series_id, month, n_weeks, revenue, spend, CASE WHEN spend > 0 THEN revenue / spend END AS roas,
       {', '.join(f"CASE WHEN spend > 0 THEN coalesce(s_{c[:-6]}, 0) / spend END AS share_{c[:-6]}"
                  for c in CHANNEL_COLUMNS)}
FROM m
"""

# Job name -> statement.
REFERENCE_SQL = {
    "clean_panel": CLEAN_PANEL_SQL,
    "panel_quarantine": PANEL_QUARANTINE_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "interaction_features": INTERACTION_FEATURES_SQL,
    "share_features": SHARE_FEATURES_SQL,
    "log_features": LOG_FEATURES_SQL,
    "complete_rows": COMPLETE_ROWS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "adstock_geometric": ADSTOCK_GEOMETRIC_SQL,
    "minmax_normalize": MINMAX_NORMALIZE_SQL,
    "saturation_exponential": SATURATION_EXPONENTIAL_SQL,
    "check_negative": CHECK_NEGATIVE_SQL,
    "check_date_gaps": CHECK_DATE_GAPS_SQL,
    "check_outliers": CHECK_OUTLIERS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "standardize": STANDARDIZE_SQL,
    "operating_point": OPERATING_POINT_SQL,
    "cv_folds": CV_FOLDS_SQL,
    "market_week_spend": MARKET_WEEK_SPEND_SQL,
    "profile": PROFILE_SQL,
    "monthly_performance": MONTHLY_PERFORMANCE_SQL,
}
