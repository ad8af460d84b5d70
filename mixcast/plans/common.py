"""Shared stages of the jobs: clean panel, base design, ridge model and planning rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixcast.operators.allocation import planning_rows
from mixcast.operators.design import time_split
from mixcast.operators.fit import fit
from mixcast.operators.ingest import clean_panel
from mixcast.session import materialize
from mixcast.sources.tables import read_table
from mixcast.spec import FEATURES, TARGET


def load_panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The clean panel of ``<data_dir>/media_weeks.parquet`` (optionally only some value columns)."""
    return clean_panel(read_table(spark, data_dir, "media_weeks"), columns)


def default_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel without ``podcast_spend``, the channel outside the default model."""
    return load_panel(spark, data_dir, (*FEATURES, TARGET))


def load_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base design: complete rows of the ten default features and revenue, split in time."""
    return time_split(load_panel(spark, data_dir, (*FEATURES, TARGET)))


def ridge_models(design: DataFrame) -> DataFrame:
    """The default ridge model (alpha 1) per unit, wide form."""
    return fit(design.where("is_train"), "ridge")


def design_and_ridge(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The base design and its ridge models, each written once to the shared work folder.

    Jobs use both in several branches (fit, score, plan); reading the written
    tables back avoids recomputing the scan, deduplication and windows per
    branch and cuts the lineage, so a lost executor recomputes only one stage.
    """
    design = materialize(load_design(spark, data_dir), spark, "design")
    return design, materialize(ridge_models(design), spark, "ridge_models")


def planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planning row per modelled unit (operating point, ``yhat_base``, channel slopes)."""
    design, models = design_and_ridge(spark, data_dir)
    return planning_rows(design, models)
