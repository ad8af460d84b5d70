"""Ship Python packages to the workers so Arrow-batched stages can import them."""

from __future__ import annotations

import os
import sys
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Batches = Iterator[pa.RecordBatch]
#: Bytes of rows handed to a Python worker at a time, as rows may hold long texts.
BATCH_BYTES = 4 << 20

_lock = threading.Lock()
_shipped: set[tuple[str, str]] = set()


def ensure_shipped(spark: SparkSession, package: str = "mixcast") -> None:
    """Add a zip of the imported package ``package`` to the context's Python path, once per context."""
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    with _lock:
        if key in _shipped:
            return
        pkg = os.path.dirname(os.path.abspath(sys.modules[package].__file__))
        root = os.path.dirname(pkg)
        fd, path = tempfile.mkstemp(prefix=f"{package.strip('_')}-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, dirnames, filenames in os.walk(pkg):
                dirnames[:] = [d for d in dirnames if d != "__pycache__"]
                for fn in filenames:
                    if fn.endswith(".py") or fn.endswith(".sql"):
                        full = os.path.join(dirpath, fn)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(path)
        _shipped.add(key)


def map_arrow(df: DataFrame, fn: Callable[[Batches], Batches], schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with this package sent to the executors and batches of at most ``BATCH_BYTES``.

    The limit is a setting of the session; batches of short rows never reach it.
    """
    ensure_shipped(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(fn, schema)
