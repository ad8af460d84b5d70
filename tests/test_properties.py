"""Results do not depend on input row order or partitioning, and a panel equals its units run alone."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, to_pandas
from mixcast.operators.carryover import adstock_geometric
from mixcast.operators.design import time_split
from mixcast.operators.fit import fit, model_terms
from mixcast.operators.ingest import clean_panel
from mixcast.sources.tables import read_table


def shuffled(df, n, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(n).sortWithinPartitions("_r").drop("_r")


def test_clean_panel_and_fits_ignore_order_and_partitioning(spark, odd):
    raw = read_table(spark, odd, "media_weeks")
    base = clean_panel(raw)
    other = clean_panel(shuffled(raw, 7, 11))
    assert_same_rows(to_pandas(other), to_pandas(base), ["series_id", "week_start"], rtol=0, atol=0)
    t1 = model_terms(fit(time_split(base).where("is_train"), "ridge"))
    t2 = model_terms(fit(time_split(shuffled(other, 3, 5)).where("is_train"), "ridge"))
    assert_same_rows(to_pandas(t2), to_pandas(t1), ["series_id", "feature"], rtol=1e-9, atol=1e-9)


def test_panel_equals_units_run_alone(spark, odd):
    panel = clean_panel(read_table(spark, odd, "media_weeks"))
    together = to_pandas(adstock_geometric(panel).select("series_id", "week_start", "tv_spend_adstock"))
    sid = together.series_id.iloc[0]
    alone = to_pandas(adstock_geometric(panel.where(F.col("series_id") == int(sid))).select(
        "series_id", "week_start", "tv_spend_adstock"))
    assert_same_rows(alone, together[together.series_id == sid], ["week_start"], rtol=0, atol=0)
