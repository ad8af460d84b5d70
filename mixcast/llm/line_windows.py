"""Remove runs of lines that repeat: three-line windows found again anywhere in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.repeats import remove_spans
from mixcast.llm.tables import keyed_texts


def line_windows(texts: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, start, end, key)`` for every window of ``size`` consecutive lines that are not blank.

    Lines are compared without surrounding spaces; ``key`` is a 128-bit hash of the window.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    lines = texts.select("doc_id", F.filter(numbered, lambda x: x.line != "").alias("lines"))
    window = [F.col("lines")[F.col("i") + k] for k in range(size)]
    words = [w.line for w in window]
    return (
        lines.filter(F.size("lines") >= size)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("lines") - size)))
        .select(
            "doc_id", window[0].at.cast("long").alias("start"), (window[-1].at + 1).cast("long").alias("end"),
            F.struct(F.xxhash64(*words).alias("a"), F.xxhash64(F.lit(size), *reversed(words)).alias("b")).alias("key"),
        )
    )


def cut_lines(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    lines = data.split(b"\n")
    edges = [0, *(x for run in runs for x in run), len(lines)]
    kept = [line for a, b in zip(edges[::2], edges[1::2], strict=True) for line in lines[a:b]]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def remove_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """Cut every later occurrence of a ``size``-line window out of the texts.

    The first occurrence is the one with the smallest document id and line; all later ones, in the same
    document too, mark their lines, and marked lines go, with blank lines between them. Texts with fewer
    than ``size`` lines that are not blank stay whole. Result: ``doc_id, n_tokens`` (lines)``, n_removed,
    n_spans, kept_sha256, kept``. Null texts, missing and repeated ids: see ``tables.keyed_texts``; other
    columns are ignored.
    """
    texts = keyed_texts(docs)
    windows = line_windows(texts, size)
    first = windows.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    later = windows.join(first.filter("n > 1"), "key").filter(F.struct("doc_id", "start") > F.col("first"))
    return remove_spans(texts, later.select("doc_id", "start", "end"), cut_lines, with_text=True)
