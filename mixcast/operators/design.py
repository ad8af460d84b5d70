"""The base design: complete rows per unit, time-ordered split and standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.operators.features import complete_rows
from mixcast.spec import DATE, DEFAULT_TEST_SIZE, FEATURES, SERIES, TARGET


def time_split(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    test_size=DEFAULT_TEST_SIZE,
    keys: Sequence[str] = (SERIES,),
    date: str = DATE,
) -> DataFrame:
    """Keep complete rows and mark the last ``ceil(test_size * n)`` of each unit as hold-out.

    Adds ``row_index`` (1-based, in date order), ``n`` and ``is_train``.
    ``test_size`` may be a float or a Column (per-configuration sizes).
    """
    rows = complete_rows(df, [*features, target])
    w_all = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy(date)
    ts = test_size if not isinstance(test_size, (int, float)) else F.lit(float(test_size))
    return rows.withColumns({
        "row_index": F.row_number().over(w_ord),
        "n": F.count(F.lit(1)).over(w_all).cast("int"),
    }).withColumn(
        "is_train", F.col("row_index") <= F.col("n") - F.ceil(ts * F.col("n"))
    )


def standardize_stats(
    design: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = (SERIES,),
) -> DataFrame:
    """Training-row mean and population std (1 when 0) of each feature, long form."""
    train = design.where("is_train")
    agg = train.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_train"),
        *[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")).alias(f) for f in features],
    )
    long = agg.unpivot([*keys, "n_train"], list(features), "feature", "_s")
    return long.select(
        *keys, "feature", F.col("_s.mean").alias("mean"),
        F.when(F.col("_s.sd") == 0, F.lit(1.0)).otherwise(F.col("_s.sd")).alias("scale"),
        "n_train",
    )
