"""Incremental maintenance of the clean panel: batch upserts with a progress log.

State lives in a folder on shared storage:

* ``versions/b=<batch>``: the full clean panel after each merged batch (Parquet);
* ``log/``: one JSON line per committed batch (``batch``, ``max_delivered_at``, ``rows``).

A batch is committed by writing its table version first and its log line
second, so a stop between the two re-applies the batch on restart; merging is
idempotent (latest ``delivered_at`` wins per key), so re-applying it changes
nothing.  A batch already in the log is skipped.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.operators.ingest import KEY, clean_panel, latest_versions
from mixcast.session import read_log, work_dir
from mixcast.sources.tables import MEDIA_WEEKS

LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("max_delivered_at", T.TimestampNTZType()),
                           T.StructField("rows", T.LongType())])
PANEL_SCHEMA = T.StructType([f for f in MEDIA_WEEKS.fields if f.name != "source_file"])


def merge_batch(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """The clean panel of ``current`` plus raw delivered ``batch_rows``; a key changes only for a newer version."""
    cleaned = clean_panel(batch_rows)
    if current is None:
        return cleaned
    return latest_versions(current.unionByName(cleaned), KEY, "delivered_at")


class PanelStore:
    """A versioned clean-panel table with a batch log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_log(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def committed(self) -> list[tuple[int, object]]:
        """``(batch, max_delivered_at)`` of committed batches, oldest first (one row per batch)."""
        log = self._log()
        if log is None:
            return []
        return [(r["batch"], r["max_delivered_at"]) for r in log.orderBy("batch").collect()]

    def last_batch(self) -> int | None:
        done = self.committed()
        return done[-1][0] if done else None

    def table(self, batch: int | None = None) -> DataFrame | None:
        b = self.last_batch() if batch is None else batch
        if b is None:
            return None
        return self.spark.read.schema(PANEL_SCHEMA).parquet(f"{self.root}/versions/b={b}")

    def apply(self, batch: int, rows: DataFrame) -> bool:
        """Merge raw ``rows`` as ``batch`` unless it is already committed; returns whether it ran."""
        done = {b for b, _ in self.committed()}
        if batch in done:
            return False
        prev = [b for b in done if b < batch]
        current = self.table(max(prev)) if prev else None
        merged = merge_batch(current, rows)
        merged.write.mode("overwrite").parquet(f"{self.root}/versions/b={batch}")
        stats = rows.agg(F.max("delivered_at").alias("max_delivered_at"), F.count(F.lit(1)).alias("rows"))
        stats.select(F.lit(batch).cast("long").alias("batch"), "max_delivered_at", "rows").write.mode(
            "append").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{self.root}/log")
        return True


def state_root(spark: SparkSession, name: str, *parts: object) -> str:
    """A state folder per job and input, so different inputs never share state."""
    digest = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{name}/{digest}"


def ntz(value) -> F.Column:
    """A timestamp-without-time-zone literal of a naive ``datetime`` (wall-clock exact)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def delivery_batches(media_weeks: DataFrame, boundaries: Sequence) -> list[DataFrame]:
    """Split raw rows by ``delivered_at`` at the given increasing cut-offs.

    Batch 0 holds rows at or before the first cut-off, batch ``i`` rows in
    ``(cut_{i-1}, cut_i]``, and the last batch everything after the last cut-off.
    """
    out = []
    prev = None
    for b in boundaries:
        cond = F.col("delivered_at") <= ntz(b)
        if prev is not None:
            cond = cond & (F.col("delivered_at") > ntz(prev))
        out.append(media_weeks.where(cond))
        prev = b
    out.append(media_weeks.where(F.col("delivered_at") > ntz(prev)) if prev is not None else media_weeks)
    return out


def delivery_cutoffs(media_weeks: DataFrame, fractions: Sequence[float]) -> list:
    """``delivered_at`` values at the given row fractions (approximate quantiles, one small aggregate)."""
    row = media_weeks.agg(F.percentile_approx("delivered_at", list(fractions), 10_000).alias("q")).first()
    return list(row["q"])


def unmerged(media_weeks: DataFrame, current: DataFrame | None) -> DataFrame:
    """Raw rows that would change the ``current`` clean panel: new unit-weeks and newer versions.

    Rows are compared with the panel itself, so one that arrives late counts whatever its ``delivered_at``.
    """
    rows = media_weeks.where(F.col(KEY[1]).isNotNull())
    if current is None:
        return rows
    known = current.select(*KEY, F.col("delivered_at").alias("_known"))
    return rows.join(known, list(KEY), "left").where("_known IS NULL OR delivered_at > _known").drop("_known")


def _monday(at: _dt.datetime) -> _dt.datetime:
    return _dt.datetime(at.year, at.month, at.day) - _dt.timedelta(days=at.weekday())


def weekly_cutoffs(media_weeks: DataFrame, n_weeks: int) -> list:
    """Cut-offs at the last ``n_weeks`` week boundaries of ``delivered_at`` (Mondays, 00:00)."""
    last = media_weeks.agg(F.max("delivered_at").alias("m")).first()["m"]
    return [] if last is None else [_monday(last) - _dt.timedelta(weeks=k) for k in range(n_weeks, 0, -1)]


def upsert_all(spark: SparkSession, root: str, batches: Sequence[DataFrame]) -> DataFrame:
    """Apply the batches in order (skipping committed ones) and return the final table."""
    store = PanelStore(spark, root)
    for i, rows in enumerate(batches):
        store.apply(i, rows)
    return store.table()
