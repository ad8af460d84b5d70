"""Ingest of the delivered weekly panel.

The delivered panel holds several versions of a unit-week: exact copies and
restatements with a later ``delivered_at``.  The clean panel keeps, per
(series_id, week_start), the latest version, with NaN turned into NULL.  Rows
that ingest sets aside are kept with a reason.

Deduplication is a grouped ``max_by`` rather than a ranking window: the
aggregate combines map-side, so a hot unit or many copies of one key never
pile up in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.spec import DATE, SERIES

KEY = (SERIES, DATE)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    return df.withColumns({
        f.name: F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.DoubleType)
    })


def latest_versions(df: DataFrame, key: tuple[str, ...], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (copies count once)."""
    value_cols = [c for c in df.columns if c not in key]
    # Versions of one key never share a version stamp unless they are exact
    # copies, so the arg-max is unique up to copies.
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*value_cols), F.col(version)).alias("_v"))
        .select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def clean_panel(media_weeks: DataFrame, columns=None) -> DataFrame:
    """The clean current panel: one row per (series_id, week_start).

    Drops rows without a week, keeps the latest delivery of each unit-week and
    turns NaN into NULL.  Dates stay as delivered.  ``source_file`` is dropped.
    ``columns`` limits the value columns kept (``delivered_at`` always stays),
    so the scan reads only what a job uses; the kept version does not depend on it.
    """
    rows = media_weeks.where(F.col(DATE).isNotNull()).drop("source_file")
    if columns is not None:
        wanted = set(columns)
        keep = [c for c in rows.columns if c in wanted and c not in (*KEY, "delivered_at")]
        rows = rows.select(*KEY, *keep, "delivered_at")
    # The arg-max aggregates map-side first, so many copies of one unit-week
    # collapse before the shuffle; later per-unit windows then move only
    # deduplicated rows, at most one per unit and week.
    return nan_to_null(latest_versions(rows, KEY, "delivered_at"))


# Quarantine reason codes.
NULL_WEEK = "null_week"
DUPLICATE = "duplicate"
SUPERSEDED = "superseded"


def quarantined_rows(media_weeks: DataFrame) -> DataFrame:
    """Every delivered row that the clean panel does not keep, with its reason.

    Of n identical rows of one (series_id, week_start, delivered_at), n - 1 are
    duplicates.  Otherwise a NULL week is ``null_week`` and an older delivery is
    ``superseded``.  Counting is done per distinct row, so no row list is built.
    """
    cols = media_weeks.columns
    # Grouping treats NaN as equal to NaN and NULL as equal to NULL, which is
    # what "exact copy" means here.
    distinct_rows = media_weeks.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    latest = (
        media_weeks.where(F.col(DATE).isNotNull())
        .groupBy(*KEY).agg(F.max("delivered_at").alias("_latest"))
    )
    tagged = (
        distinct_rows.join(latest, list(KEY), "left")
        .withColumn(
            "_first_reason",
            F.when(F.col(DATE).isNull(), F.lit(NULL_WEEK))
            .when(F.col("delivered_at") < F.col("_latest"), F.lit(SUPERSEDED)),
        )
    )
    first = tagged.where(F.col("_first_reason").isNotNull()).select(
        *cols, F.col("_first_reason").alias("reason"), F.lit(1).alias("_n")
    )
    dups = tagged.where(F.col("_copies") > 1).select(
        *cols, F.lit(DUPLICATE).alias("reason"), (F.col("_copies") - 1).alias("_n")
    )
    return first.unionByName(dups)


def quarantine_counts(media_weeks: DataFrame) -> DataFrame:
    """Rows set aside by ingest per (series_id, reason)."""
    return (
        quarantined_rows(media_weeks)
        .groupBy(SERIES, "reason").agg(F.sum("_n").cast("long").alias("n_rows"))
    )


def quarantine_detail(media_weeks: DataFrame) -> DataFrame:
    """The set-aside rows themselves, each repeated as often as it was set aside."""
    q = quarantined_rows(media_weeks)
    return (
        q.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .drop("_i", "_n")
    )
