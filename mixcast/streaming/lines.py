"""Maintain weekly spend per unit and channel from delivery lines arriving as a stream.

Each micro-batch is merged into a versioned table of current lines (latest
``booked_at`` per ``line_id`` wins, classified and keyed by week), and only the
(unit, week, channel) roll-ups touched by the batch, through a line's old or
new version, are recomputed.  A restated line therefore replaces its earlier
amount, and a line booked months late still updates its week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.functions.dates import monday_on_or_before
from mixcast.operators.ingest import latest_versions
from mixcast.operators.lines import LINE_COLUMNS, classified_lines, weekly_channel_spend
from mixcast.session import read_log
from mixcast.sources.tables import SPEND_LINES

ROLLUP_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("week_start", T.DateType()),
    T.StructField("channel", T.StringType()), T.StructField("spend", T.DoubleType()),
    T.StructField("n_lines", T.LongType()), T.StructField("impressions", T.LongType())])
LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("rows", T.LongType())])
ROLLUP_KEY = ["series_id", "week_start", "channel"]


def lines_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming read of a Parquet table, one file or a folder of them, with the declared schema.

    The source takes a single file only as a match of a pattern, so the path's last letter becomes one.
    """
    path = table.rstrip("/")
    return (spark.readStream.schema(SPEND_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def _classify(rows: DataFrame) -> DataFrame:
    """Latest version per line of ``rows`` with canonical label, reason and week."""
    c = classified_lines(rows)
    return c.withColumn("week_start", monday_on_or_before(F.col("spend_date")))


class RollupStore:
    """Versioned current lines and weekly roll-ups with a batch log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        log = read_log(self.spark, f"{self.root}/log", LOG_SCHEMA)
        return [] if log is None else sorted({r["batch"] for r in log.select("batch").collect()})

    def _lines(self, b: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/lines/b={b}")

    def rollup(self, b: int | None = None) -> DataFrame | None:
        done = self.committed()
        b = (done[-1] if done else None) if b is None else b
        if b is None:
            return None
        return self.spark.read.schema(ROLLUP_SCHEMA).parquet(f"{self.root}/rollup/b={b}")

    def apply(self, batch: int, rows: DataFrame) -> bool:
        done = self.committed()
        if batch in done:
            return False
        prev = [b for b in done if b < batch]
        incoming = _classify(rows)
        if prev:
            old_lines = self._lines(max(prev))
            lines = latest_versions(old_lines.unionByName(incoming), ("line_id",), "booked_at")
        else:
            old_lines = None
            lines = incoming
        lines.write.mode("overwrite").parquet(f"{self.root}/lines/b={batch}")
        lines = self._lines(batch)
        touched_ids = incoming.select("line_id").distinct()
        keys_new = lines.join(touched_ids, "line_id", "left_semi").select(
            "series_id", "week_start", F.col("_label").alias("channel"))
        if old_lines is not None:
            keys_old = old_lines.join(touched_ids, "line_id", "left_semi").select(
                "series_id", "week_start", F.col("_label").alias("channel"))
            keys = keys_new.unionByName(keys_old).distinct()
        else:
            keys = keys_new.distinct()
        valid = lines.where(F.col("reason").isNull()).withColumn("channel", F.col("_label"))
        affected = valid.join(keys, ROLLUP_KEY, "left_semi").select(*LINE_COLUMNS)
        recomputed = weekly_channel_spend(affected)
        if prev:
            kept = self.rollup(max(prev)).join(keys, ROLLUP_KEY, "left_anti")
            new_rollup = kept.unionByName(recomputed)
        else:
            new_rollup = recomputed
        new_rollup.write.mode("overwrite").parquet(f"{self.root}/rollup/b={batch}")
        rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(batch).cast("long").alias("batch"), "rows").write.mode(
            "append").json(f"{self.root}/log")
        return True


def run_rollup_stream(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Process everything available from the streaming ``rows`` into the store at ``root``; return the roll-up."""
    store = RollupStore(spark, f"{root}/state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(int(batch_id), batch)

    query = (rows.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    out = store.rollup()
    return out if out is not None else spark.createDataFrame([], ROLLUP_SCHEMA)
