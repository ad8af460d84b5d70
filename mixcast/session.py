"""Session-level helpers: settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings the jobs are designed for, to pass to ``SparkSession.builder.config``.

    Size ``shuffle_partitions`` so one shuffle partition holds about 128-256 MB;
    adaptive execution then coalesces small partitions and splits skewed join
    partitions at run time.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(192 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.session.timeZone": "UTC",
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local session without one gets a
    fresh temporary folder, which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return str(path).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="mixcast-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Folder for one job's outputs: ``<work>/<name>/<run_id>``, by default one not used before.

    A result therefore stays readable when the job runs again, on the same or on other data.
    """
    return f"{work_dir(spark)}/{name}/{run_id or uuid.uuid4().hex}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder name not used before, for scratch tables of one run."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def read_log(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A JSON-lines log, or None where it was never written; any other fault is an error."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts lineage for multi-step jobs so a lost executor never recomputes the
    whole chain; unlike a local checkpoint, the copy survives executor loss.
    """
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
