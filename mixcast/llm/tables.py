"""Texts as the operators read them: unique ids, no nulls, and a compact form for shuffles."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.session import materialize
from mixcast.shipping import Batches, map_arrow


def keyed_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` with one row per id.

    A null text is empty. Rows without an id are left out: no result could refer to them. Rows that
    share an id count as one document, for which the smallest text stands. Other columns are ignored.
    """
    texts = df.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).filter(F.col("doc_id").isNotNull())
    repeated = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return texts
    repeated = materialize(repeated, df.sparkSession, "repeated-ids")
    merged = texts.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    return texts.join(repeated, "doc_id", "left_anti").unionByName(merged)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text)``: each row of ``docs`` as a struct, under an id that no other text has.

    Of rows that share an id, the least text by its hash keeps it; others, and rows without an id, get one made
    from their id and text. Rows with both the same id and the same text are copies, of which one stays.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    repeated = rows.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id")
    if repeated.isEmpty():
        return rows
    own = F.xxhash64("doc_id", "text")
    repeated = materialize(rows.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(own).alias("least")), docs.sparkSession, "repeated-ids")
    marked = rows.join(repeated, "doc_id", "left")
    kept = F.col("doc_id").isNotNull() & (F.col("least").isNull() | (own == F.col("least")))
    return marked.withColumn("doc_id", F.when(kept, F.col("doc_id")).otherwise(own)).drop("least").dropDuplicates(["doc_id"])


def packed(texts: DataFrame) -> DataFrame:
    """``(doc_id, packed)``: compressed texts, a third of the size in a shuffle."""

    def compress(batches: Batches) -> Batches:
        for batch in batches:
            small = [pack(x.as_buffer()) for x in batch["text"].cast(pa.binary())]
            yield pa.record_batch([batch["doc_id"], pa.array(small, pa.binary())], ["doc_id", "packed"])

    return map_arrow(texts.select("doc_id", "text"), compress, "doc_id long, packed binary")


def pack(data: bytes | pa.Buffer) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(data, asbytes=True) if len(data) else b""


def unpack(data: bytes | None) -> bytes:
    """What ``pack`` was given; nothing for a row that is missing."""
    if not data:
        return b""
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)

