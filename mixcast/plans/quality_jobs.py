"""Data-quality jobs on the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixcast.operators import quality as Q
from mixcast.plans.common import load_panel
from mixcast.session import job_dir
from mixcast.spec import CHANNELS, TARGET


def run_check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_missing(load_panel(spark, data_dir))


def run_check_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_negative(load_panel(spark, data_dir, (*CHANNELS, TARGET)))


def run_check_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_date_gaps(load_panel(spark, data_dir, ()))


def run_check_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_outliers(load_panel(spark, data_dir, Q.NUMERIC_COLUMNS))


def run_validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the issues table and per-unit validity; return the validity table."""
    panel = load_panel(spark, data_dir)
    out = job_dir(spark, "validate_panel")
    Q.issues(panel).write.mode("overwrite").parquet(f"{out}/issues")
    found = spark.read.parquet(f"{out}/issues")
    Q.validity(panel, found).write.mode("overwrite").parquet(f"{out}/validity")
    return spark.read.parquet(f"{out}/validity")


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile(load_panel(spark, data_dir, Q.NUMERIC_COLUMNS))
