"""Channel label normalisation.

Raw labels vary in case, surrounding white space and Unicode width.  The
canonical form is Unicode NFKC, trimmed of spaces, tabs and no-break spaces,
then lower-cased.  Spark has no NFKC function, so the Unicode step runs in an
Arrow-batched pandas UDF; for large tables it is applied to the distinct raw
labels only and joined back.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.session import materialize


@F.pandas_udf(T.StringType())
def nfkc(labels: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; NULL stays NULL."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def _trim_lower(c: Column) -> Column:
    # NFKC already maps the no-break space to a plain space; tabs and spaces remain.
    return F.lower(F.regexp_replace(c, "^[ \\t\\u00a0]+|[ \\t\\u00a0]+$", ""))


def canonical_label(c: Column) -> Column:
    """Canonical channel label of a raw label column (row by row)."""
    return _trim_lower(nfkc(c))


def trim_lower(c: Column) -> Column:
    """Trim spaces, tabs and no-break spaces, then lower-case (no Unicode folding)."""
    return _trim_lower(c)


def with_canonical_label(df: DataFrame, raw: str, out: str, source: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = canonical form of column ``raw``.

    The distinct raw labels (of ``source``'s ``raw`` column when given, e.g. the
    raw table before deduplication, else of ``df``) are normalised once and
    joined back; the join is a broadcast when that label set is small (the
    usual case), otherwise a shuffle join.
    """
    from mixcast.shipping import ensure_shipped

    ensure_shipped(df.sparkSession)
    labels = df if source is None else source
    mapping = (
        labels.select(F.col(raw).alias("_raw_label")).where(F.col("_raw_label").isNotNull()).distinct()
        .withColumn("_canon_label", canonical_label(F.col("_raw_label")))
    )
    # Written once, so that Spark knows the size and can broadcast the small result.
    mapping = materialize(mapping, df.sparkSession, "label_map")
    return (
        df.join(mapping, df[raw].eqNullSafe(mapping["_raw_label"]), "left")
        .withColumn(out, F.col("_canon_label"))
        .drop("_raw_label", "_canon_label")
    )
