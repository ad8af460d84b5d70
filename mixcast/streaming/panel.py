"""Keep the clean panel current from panel deliveries arriving as a stream.

Each micro-batch is merged into a versioned panel table (latest
``delivered_at`` per unit-week wins), so the final table does not depend on
arrival order, micro-batch split or lateness: no watermark drops anything.
Spark's checkpoint records source progress; the table's batch log makes a
replayed micro-batch a no-op, so a restart gives the same final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixcast.operators.ingest import quarantine_detail
from mixcast.plans.incremental import PANEL_SCHEMA, PanelStore
from mixcast.sources.tables import MEDIA_WEEKS


def panel_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming read of a Parquet table, one file or a folder of them, with the declared schema.

    The source takes a single file only as a match of a pattern, so the path's last letter becomes one.
    """
    path = table.rstrip("/")
    return (spark.readStream.schema(MEDIA_WEEKS).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def run_panel_stream(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Process everything available from the streaming DataFrame ``rows`` into the store at ``root``.

    Returns the maintained clean panel.  Rows that never enter the table, such
    as those with a NULL week, are written to ``quarantine/b=<batch>`` with
    their reason.
    """
    store = PanelStore(spark, f"{root}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        quarantine_detail(batch).write.mode("overwrite").parquet(f"{root}/quarantine/b={batch_id}")
        store.apply(int(batch_id), batch)

    query = (rows.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table = store.table()
    if table is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return table
