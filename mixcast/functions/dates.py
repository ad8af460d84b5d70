"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday_on_or_before(d: Column) -> Column:
    """The Monday on or before date ``d`` (``dayofweek``: Sunday = 1 ... Saturday = 7)."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
