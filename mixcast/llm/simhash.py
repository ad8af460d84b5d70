"""Near duplicates by SimHash: all texts whose fingerprints differ in a few bits, without comparing all.

Generalised pigeonhole: the 64 bits are dealt to parts. If fingerprints differ in at most ``distance``
bits, then for any thresholds with ``sum(threshold + 1) > distance`` some part differs by no more than
its threshold. Bits that go together share a part, so that the other parts tell texts apart better, and
thresholds are chosen by dynamic programming on the candidates each would bring. A part with threshold
0 is looked up by its value; one with threshold 2 by its value and every value one bit away, where any
two values up to two bits apart meet. Candidates are verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.components import connected_components
from mixcast.llm.tables import Batches, keyed_texts, map_arrow
from mixcast.session import materialize

BITS = 64
#: Fingerprints compared with each other at a time; fuller buckets are dealt to pairs of blocks.
BLOCK = 4096
#: Cost of a looked-up row in comparisons.
ROW_COST = 400
_SHINGLES = 1 << 16


def simhash(text: bytes, size: int, seed: int = 42) -> int:
    """Fingerprint of a text's ``size``-word shingles: the bits set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(size, len(words)) - 1 :].tolist()
    total = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _SHINGLES):
        places = zip(starts[at : at + _SHINGLES], ends[at : at + _SHINGLES], strict=False)
        hashes = np.array([digest(joined[a:b], seed) for a, b in places], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, size: int) -> DataFrame:
    """``(doc_id, fp)``; ``fp`` holds the 64 bits as a signed long."""

    def compute(batches: Batches) -> Batches:
        for batch in batches:
            found = np.array([simhash(x.as_py(), size) for x in batch["text"].cast(pa.binary())], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_arrow(texts.select("doc_id", "text"), compute, "doc_id long, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def co_occurrence(fps: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for all pairs of bits (a 64 x 64 table)."""

    def count(batches: Batches) -> Batches:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = _bits(batch["fp"].to_numpy().astype(np.int64)).astype(np.float32)
            total += x.T @ x
        yield pa.record_batch([pa.array(range(BITS)), *map(pa.array, total)], ["bit", *(f"c{j}" for j in range(BITS))])

    columns = [f"c{j}" for j in range(BITS)]
    counts = map_arrow(fps, count, "bit long, " + ", ".join(f"{c} double" for c in columns))
    rows = counts.groupBy("bit").agg(*(F.sum(c) for c in columns)).collect()
    return np.array([r[1:] for r in sorted(rows)], dtype=float).reshape(-1, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits to ``parts`` groups of equal size, each time adding the bit most correlated with the group."""
    share = both.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for p in range(parts):
        size = len(left) // (parts - p)
        free = sorted(left)
        group = [free[int(related[np.ix_(free, free)].sum(axis=1).argmax())]]
        while len(group) < size:
            rest = sorted(left - set(group))
            group.append(rest[int(related[np.ix_(rest, group)].sum(axis=1).argmax())])
        groups.append(sorted(group))
        left -= set(group)
    return groups


def _values(fps: np.ndarray, group: list[int]) -> np.ndarray:
    """The group's bits as a number."""
    return _bits(fps)[:, group].astype(np.int64) @ (1 << np.arange(len(group), dtype=np.int64))


def allocate(costs: list[dict[int, float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one per part, with ``sum(threshold + 1) > distance``; -1 leaves a part out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for have, (spent, chosen) in best.items():
            for threshold, more in cost.items():
                now = min(have + threshold + 1, distance + 1)
                if now not in after or spent + more < after[now][0]:
                    after[now] = (spent + more, [*chosen, threshold])
        best = after
    return best.get(distance + 1, (float("inf"), []))


def plan(fps: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The groups of bits to look up, with thresholds, that bring the fewest candidates."""
    n = fps.count()
    both = co_occurrence(fps)
    layouts = [group_bits(both, n, parts) for parts in range(2, min(distance + 1, 8) + 1)]
    groups = [g for layout in layouts for g in layout]

    def values(batches: Batches) -> Batches:
        for batch in batches:
            fp = batch["fp"].to_numpy().astype(np.int64)
            for k, g in enumerate(groups):
                yield pa.record_batch([pa.array(np.full(len(fp), k)), pa.array(_values(fp, g))], ["part", "value"])

    sizes = map_arrow(fps, values, "part long, value long").groupBy("part", "value").count()
    squares = sizes.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    same = {r.part: r.pairs for r in squares.collect()}
    share = both.diagonal() / n
    odds = 2 * share * (1 - share) / (1 - 2 * share * (1 - share))
    found, at = [], 0
    for layout in layouts:
        costs = []
        for group in layout:
            one = odds[group].sum()
            two = (one**2 - (odds[group] ** 2).sum()) / 2
            near = len(group) + 1 + 2 * one + 2 * two
            costs.append({-1: 0.0, 0: n * ROW_COST + same[at], 2: n * ROW_COST * (len(group) + 1) + same[at] * near})
            at += 1
        spent, thresholds = allocate(costs, distance)
        found.append((spent, [(g, t) for g, t in zip(layout, thresholds, strict=False) if t >= 0]))
    return min(found, key=lambda x: x[0])[1]


def spanning_links(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of fingerprints within ``distance`` bits connect: one per
    fingerprint at most, however many are alike."""
    links, rest, near = [], fps, []
    while len(rest) or near:
        if not near:
            near, rest = [rest[0]], rest[1:]
        x = near.pop()
        alike = np.bitwise_count((rest ^ x).view(np.uint64)) <= distance
        if alike.any():
            found = rest[alike]
            links += [(int(x), int(y)) for y in found]
            near.extend(found)
            rest = rest[~alike]
    return links


def find_links(fps: DataFrame, distance: int) -> DataFrame:
    """``(a, b)`` links between different fingerprints that connect all those within ``distance`` bits."""
    looked_up = plan(fps, distance)

    def keys(batches: Batches) -> Batches:
        for batch in batches:
            fp = batch["fp"].to_numpy().astype(np.int64)
            for k, (group, threshold) in enumerate(looked_up):
                value = _values(fp, group)
                for flip in [0, *(1 << j for j in range(len(group)))] if threshold else [0]:
                    yield pa.record_batch([pa.array(np.full(len(fp), k)), pa.array(value ^ flip), pa.array(fp)], ["part", "value", "fp"])

    def links(batches: Batches) -> Batches:
        held, key = [], None
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("part", "value", "low", "high")]
            fp = batch["fp"].to_numpy().astype(np.int64)
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            found = []
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(fp)], strict=True):
                now = tuple(int(c[a]) for c in columns) if b > a else key
                if held and now != key:
                    found += spanning_links(np.concatenate(held), distance)
                    held = []
                key = now
                held.append(fp[a:b])
            yield _links(found)
        if held:
            yield _links(spanning_links(np.concatenate(held), distance))

    rows = map_arrow(fps, keys, "part long, value long, fp long")
    full = rows.groupBy("part", "value").count().filter("count > 1")
    own, other = F.expr("pmod(xxhash64(fp), blocks)"), F.col("other")
    dealt = (
        rows.join(full, ["part", "value"])
        .withColumn("blocks", F.ceil(F.col("count") / BLOCK))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("part", "value", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "fp")
    )
    cell = ["part", "value", "low", "high"]
    return map_arrow(dealt.repartition(*cell).sortWithinPartitions(*cell), links, "a long, b long").distinct()


def _links(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [])
    return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["a", "b"])


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Fingerprints are taken over ``size``-word shingles of the lower-cased (A-Z) text; a shorter text is one
    shingle, and one without words has fingerprint zero, linked like any other. Result: ``doc_id,
    fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest document id of the group.
    Null texts, missing and repeated ids: see ``tables.keyed_texts``; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    spark = docs.sparkSession
    marked = materialize(fingerprints(keyed_texts(docs), size), spark, "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), spark, "distinct-fingerprints")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    if distinct.isEmpty():
        return marked.select("doc_id", hexed, F.col("doc_id").alias("component_id"))
    parts = connected_components(find_links(distinct.select("fp"), distance))
    named = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = named.join(least, "component").select("fp", "component_id")
    return marked.join(owners, "fp", "left").select("doc_id", hexed, "component_id")
