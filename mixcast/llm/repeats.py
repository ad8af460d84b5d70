"""Which segments of a corpus hold repeated windows, and cutting spans out of texts.

Shared by the byte-level and the word-level operator. Segments (see ``segments``) are grouped by
anchor. A segment whose whole content occurs again settles all of its windows at once; only anchors
met by segments of *different* content need their tokens compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.segments import BYTE_CODES, RollingHash, blocks, cut
from mixcast.llm.tables import Batches, map_arrow, packed, unpack
from mixcast.llm.words import words_of
from mixcast.session import materialize

#: Different segments that one task compares under one anchor; larger anchors go by window hash.
CLASS_LIMIT = 100_000
PIECES = "anchor long, kinds long, copies long, doc_id long, start long, offset long, tokens binary"


class Tokens(NamedTuple):
    """How a text becomes tokens: bytes as they are, or one 64-bit code per word."""

    dtype: type
    of: Callable[[list[bytes]], Iterator[np.ndarray]]

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        return BYTE_CODES[tokens] if self.dtype is np.uint8 else tokens


BYTES = Tokens(np.uint8, lambda texts: (np.frombuffer(x, np.uint8) for x in texts))
WORDS = Tokens(np.uint64, lambda texts: (x.code for x in words_of(texts)))


def _column(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def find_segments(texts: DataFrame, kind: Tokens, length: int, seed: int) -> DataFrame:
    """Segments of all texts: where they are, their anchor and a hash of their content."""
    names = ["doc_id", "start", "windows", "offset", "anchor", "content"]

    def segments(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            tokens = list(kind.of(batch["text"].cast(pa.binary()).to_pylist()))
            for parts in blocks(map(len, tokens), length):
                x = cut(parts, kind.codes(np.concatenate([tokens[i][a:b] for i, a, b in parts])), length, seed)
                columns = [ids[x.text], x.start, x.windows, x.offset, x.anchor, x.content]
                yield pa.record_batch([_column(c) for c in columns], names)

    return map_arrow(texts, segments, ", ".join(f"{n} long" for n in names))


class Repeats(NamedTuple):
    """``whole``: spans of segments that repeat as a whole; ``pieces``: segments to compare by anchor."""

    whole: DataFrame
    pieces: DataFrame


def find_repeats(texts: DataFrame, kind: Tokens, length: int, seed: int, earlier_only: bool) -> Repeats:
    """Compare segments by anchor and content.

    ``earlier_only``: a window counts where a document with a smaller id has it, so the first document
    of each content still has to be compared; otherwise any second occurrence counts, also in the same
    document.
    """
    spark = texts.sparkSession
    segments = find_segments(texts, kind, length, seed)
    anchors = segments.groupBy("anchor")
    if earlier_only:
        shared = anchors.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor")
    else:
        shared = anchors.count().filter("count > 1").select("anchor")
    rows = materialize(segments.join(shared, "anchor", "left_semi"), spark, "segments")
    place = F.struct("doc_id", "start", "windows", "offset")
    contents = materialize(
        rows.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")),
        spark, "contents",
    )
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    span = [F.col("start"), (F.col("start") + F.col("windows") + (length - 1)).alias("end")]
    if earlier_only:
        known = rows.join(contents.select("anchor", "content", F.col("first.doc_id").alias("owner")), ["anchor", "content"])
        whole = known.filter("doc_id > owner").select("doc_id", *span)
        compared = known.filter("doc_id = owner").withColumn("copies", F.lit(1).cast("long"))
    else:
        again = contents.filter("copies > 1").select("anchor", "content")
        whole = rows.join(again, ["anchor", "content"], "left_semi").select("doc_id", *span)
        compared = contents.select("anchor", "copies", "first.*")
    compared = compared.join(mixed, "anchor").select("doc_id", F.struct("anchor", "kinds", "copies", *span, "offset").alias("s"))
    wanted = compared.groupBy("doc_id").agg(F.collect_list("s").alias("wanted"))

    def fetch(batches: Batches) -> Batches:
        for batch in batches:
            ids, wanted = batch["doc_id"].to_pylist(), batch["wanted"].to_pylist()
            tokens = kind.of([unpack(x) for x in batch["packed"].to_pylist()])
            rows = [
                (s["anchor"], s["kinds"], s["copies"], i, s["start"], s["offset"], t[s["start"] : s["end"]].tobytes())
                for i, own, t in zip(ids, wanted, tokens, strict=True) for s in own
            ]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], [x.split()[0] for x in PIECES.split(", ")])

    pieces = map_arrow(wanted.join(packed(texts), "doc_id"), fetch, PIECES)
    return Repeats(whole, materialize(pieces, spark, "pieces"))


def by_anchor(pieces: DataFrame, kind: Tokens, compare: Callable[[list[dict]], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """Run ``compare`` on the pieces of each anchor; it returns spans ``(doc_id, start, end)``.

    Pieces stream through a task sorted by anchor, so it holds one anchor's pieces at a time.
    """

    def spans(batches: Batches) -> Batches:
        held: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if held and row["anchor"] != held[0]["anchor"]:
                    found += compare(held)
                    held = []
                held.append(row)
            yield _spans(found)
        if held:
            yield _spans(list(compare(held)))

    together = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return map_arrow(together, spans, "doc_id long, start long, end long")


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "end"])


def by_window(pieces: DataFrame, kind: Tokens, length: int, earlier_only: bool) -> DataFrame:
    """The same answer as ``by_anchor`` for anchors with any number of different segments: a row per
    window, combined before and after the shuffle."""

    def windows(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                grams = RollingHash(kind.codes(np.frombuffer(row["tokens"], kind.dtype))).grams(length)
                n = len(grams)
                columns = [np.full(n, row[k]) for k in ("anchor", "copies", "doc_id")] + [row["start"] + np.arange(n), grams]
                yield pa.record_batch([_column(c) for c in columns], ["anchor", "copies", "doc_id", "start", "window"])

    rows = map_arrow(pieces, windows, "anchor long, copies long, doc_id long, start long, window long")
    key = ["anchor", "window"]
    known = rows.groupBy(key).agg(F.sum("copies").alias("n"), F.min("doc_id").alias("owner"))
    found = rows.join(known, key).filter("doc_id > owner" if earlier_only else "n > 1")
    return found.select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(
    texts: DataFrame, kind: Tokens, length: int, seed: int, earlier_only: bool,
    compare: Callable[[list[dict]], Iterator[tuple[int, int, int]]], class_limit: int = CLASS_LIMIT,
) -> DataFrame:
    """``(doc_id, start, end)``: token spans made of repeated windows; spans may overlap."""
    whole, pieces = find_repeats(texts, kind, length, seed, earlier_only)
    found = whole.unionByName(by_anchor(pieces.filter(F.col("kinds") <= class_limit), kind, compare))
    large = pieces.filter(F.col("kinds") > class_limit)
    return found if large.isEmpty() else found.unionByName(by_window(large, kind, length, earlier_only))


def merge(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Disjoint spans in order; touching and overlapping ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_spans(
    texts: DataFrame, spans: DataFrame, cut_text: Callable[[bytes, list[tuple[int, int]]], tuple[bytes, int, int]],
    with_text: bool = False,
) -> DataFrame:
    """Apply ``cut_text`` to every document with its merged spans.

    ``cut_text`` returns the kept bytes, how many tokens the text had and how many were removed. The
    result has ``doc_id, n_tokens, n_removed, n_spans, kept_sha256`` and, if asked for, ``kept``: the
    kept text, where bytes that no longer form a character become U+FFFD.
    """
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    names = ["doc_id", "n_tokens", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for i, data, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "spans")), strict=True):
                runs = merge(found)
                kept, n, removed = cut_text(unpack(data), runs)
                row = (i, n, removed, len(runs), hashlib.sha256(kept).hexdigest())
                rows.append((*row, kept.decode(errors="replace")) if with_text else row)
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], names)

    schema = "doc_id long, n_tokens long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return map_arrow(packed(texts).join(own, "doc_id", "left"), apply, schema)
