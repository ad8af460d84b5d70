"""Data-quality checks on a panel, one issue row per finding.

Each check is one grouped aggregate per unit (and column, after an unpivot);
quantiles are exact ``percentile`` aggregates, which interpolate linearly at
position ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.spec import CHANNELS, CONTROLS, DATE, SERIES, TARGET

REQUIRED_COLUMNS = (DATE, TARGET, *CHANNELS)
NUMERIC_COLUMNS = (*CHANNELS, "podcast_spend", *CONTROLS, TARGET)


def check_required(spark: SparkSession, df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One ``required`` issue per required column absent from ``df``'s schema (exact names)."""
    missing = [(c,) for c in required if c not in df.columns]
    return spark.createDataFrame(missing, "column string").select(
        F.lit("required").alias("check"), "column")


def _long(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keys), list(columns), "column", "value")


def check_missing(df: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """NULL count and percentage of rows per unit and column, for columns with any."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = agg.unpivot([*keys, "_rows"], cols, "column", "n_missing")
    return long.where(F.col("n_missing") > 0).select(
        *keys, "column", F.col("n_missing").cast("long"),
        (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("missing_pct"))


def check_negative(df: DataFrame, columns: Sequence[str] = (*CHANNELS, TARGET),
                   keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Count of values below 0 per unit and column, for columns with any."""
    agg = df.groupBy(*keys).agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    long = agg.unpivot(list(keys), list(columns), "column", "n_negative")
    return long.where(F.col("n_negative") > 0).withColumn("n_negative", F.col("n_negative").cast("long"))


def check_date_gaps(df: DataFrame, keys: Sequence[str] = (SERIES,), date: str = DATE) -> DataFrame:
    """Units whose consecutive date differences exceed 1.5 times their exact median difference."""
    w = Window.partitionBy(*keys).orderBy(date)
    diffs = df.where(F.col(date).isNotNull()).select(
        *keys, F.datediff(F.col(date), F.lag(date).over(w)).alias("_d")).where(F.col("_d").isNotNull())
    med = diffs.groupBy(*keys).agg(F.percentile(F.col("_d").cast("double"), 0.5).alias("_med"))
    joined = diffs.join(med, list(keys))
    out = joined.groupBy(*keys).agg(
        F.count_if(F.col("_d") > F.lit(1.5) * F.col("_med")).cast("long").alias("n_gaps"),
        F.floor(F.first("_med")).cast("long").alias("median_days"))
    return out.where(F.col("n_gaps") > 0)


def check_outliers(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                   keys: Sequence[str] = (SERIES,), k: float = 3.0) -> DataFrame:
    """Values strictly outside ``[q1 - k*iqr, q3 + k*iqr]`` per unit and column."""
    present = [c for c in columns if c in df.columns]
    long = _long(df, present, keys).where(F.col("value").isNotNull())
    part = Window.partitionBy(*keys, "column")
    q = long.withColumn("_q", F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(part))
    q = q.withColumns({"q1": F.col("_q")[0], "q3": F.col("_q")[1]})
    iqr = F.col("q3") - F.col("q1")
    out = q.groupBy(*keys, "column").agg(
        F.first("q1").alias("q1"), F.first("q3").alias("q3"),
        F.count_if((F.col("value") < F.col("q1") - k * iqr) | (F.col("value") > F.col("q3") + k * iqr))
        .cast("long").alias("n_outliers"))
    return out.where(F.col("n_outliers") > 0)


def issues(df: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """All findings as ``keys, check, column, count``."""
    miss = check_missing(df, keys).select(*keys, F.lit("missing").alias("check"), "column",
                                          F.col("n_missing").alias("count"))
    neg = check_negative(df, keys=keys).select(*keys, F.lit("negative").alias("check"), "column",
                                               F.col("n_negative").alias("count"))
    gaps = check_date_gaps(df, keys).select(*keys, F.lit("date_gaps").alias("check"),
                                            F.lit(DATE).alias("column"), F.col("n_gaps").alias("count"))
    outl = check_outliers(df, keys=keys).select(*keys, F.lit("outliers").alias("check"), "column",
                                                F.col("n_outliers").alias("count"))
    return miss.unionByName(neg).unionByName(gaps).unionByName(outl)


def validity(df: DataFrame, found: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Every unit with its issue count; valid when it has none."""
    counts = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_issues"))
    units = df.select(*keys).distinct()
    return units.join(counts, list(keys), "left").select(
        *keys, F.coalesce("n_issues", F.lit(0)).cast("long").alias("n_issues")).withColumn(
        "is_valid", F.col("n_issues") == 0)


def profile(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, keys: Sequence[str] = (SERIES,),
            date: str = DATE) -> DataFrame:
    """Counts, missing share, moments, exact quartiles and the date range per unit and column."""
    present = [c for c in columns if c in df.columns]
    dates = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(date).alias("first_week"),
        F.max(date).alias("last_week"), F.count_distinct(date).alias("n_weeks"))
    long = _long(df, present, keys)
    stats = long.groupBy(*keys, "column").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("value").alias("max"),
    )
    return stats.join(dates, list(keys)).select(
        *keys, "column", F.col("n_rows").cast("long"), "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_fraction"),
        F.col("n").cast("long"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
        "first_week", "last_week", F.col("n_weeks").cast("long"))
