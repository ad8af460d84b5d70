"""Find benchmark passages in training texts with suffix arrays over shards of the training words.

Each shard's suffixes are sorted by their words. Every suffix of every benchmark item is looked up by
binary search, which gives all places where it occurs; places that continue each other are joined to the
longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.repeats import merge
from mixcast.llm.tables import Batches, keyed_texts, map_arrow
from mixcast.llm.words import words_of

#: Lower-case letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of benchmark text sent to the tasks at a time; a larger benchmark is searched in parts.
PART_BYTES = 16 << 20
MATCHES = "array<struct<item_id: long, item_start: long, start: long, words: long>>"


class Suffixes(NamedTuple):
    """Benchmark suffixes of ``window`` words (or a whole shorter item): sorted words, owner and place."""

    keys: np.ndarray
    words: np.ndarray
    item: np.ndarray
    place: np.ndarray
    vocabulary: np.ndarray


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort like the rows."""
    return np.ascontiguousarray(words.astype(">u8")).view(f"S{8 * words.shape[1]}").ravel()


def benchmark_suffixes(items: list[tuple[int, str]], window: int) -> Suffixes:
    rows, sizes, owner, place = [], [], [], []
    texts = [text.encode().lower() for _, text in items]
    for (item, _), found in zip(items, words_of(texts, ALPHANUMERIC), strict=True):
        n = min(window, len(found.code))
        for at in range(len(found.code) - n + 1 if n else 0):
            rows.append(np.pad(found.code[at : at + n], (0, window - n)))
            sizes.append(n)
            owner.append(item)
            place.append(at)
    words = np.array(rows, dtype=np.uint64).reshape(-1, window)
    known = np.unique(words[np.arange(window) < np.array(sizes, dtype=int).reshape(-1, 1)])
    return Suffixes(words, np.array(sizes, dtype=int), np.array(owner, dtype=int), np.array(place, dtype=int), known)


def search(codes: np.ndarray, text: np.ndarray, tests: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place in codes, test suffix)`` for every occurrence of every test suffix in one shard.

    Only stretches made of benchmark words can hold a match, so only their suffixes enter the array.
    """
    n = len(codes)
    if not n or not len(tests.words):
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    at = np.minimum(np.searchsorted(tests.vocabulary, codes), len(tests.vocabulary) - 1)
    known = tests.vocabulary[at] == codes
    stop = ~known
    stop[1:] |= known[1:] & (text[1:] != text[:-1])  # a stretch also ends where the next text starts
    places = np.append(np.where(stop, np.arange(n), n), n)
    ends = np.minimum.accumulate(places[::-1])[::-1][1:]
    suffixes = np.flatnonzero(known)
    reach = ends[suffixes] - suffixes
    suffixes, reach = suffixes[reach >= tests.words.min()], reach[reach >= tests.words.min()]
    steps = np.arange(window)
    words = np.where(steps < reach[:, None], codes[np.minimum(suffixes[:, None] + steps, n - 1)], np.uint64(0))
    keys = _keys(words)
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    short = steps >= tests.words[:, None]
    first = np.searchsorted(array, _keys(tests.keys), side="left")
    last = np.searchsorted(array, _keys(np.where(short, np.uint64(2**64 - 1), tests.keys)), side="right")
    counts = last - first
    which = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = order[first[which] + offset]
    whole = reach[found] >= tests.words[which]
    return suffixes[found[whole]], which[whole]


def longest(places: np.ndarray, which: np.ndarray, tests: Suffixes) -> Iterator[tuple[int, int, int, int]]:
    """Join suffix matches that continue each other: ``(place, item, place in the item, words)``."""
    item, start = tests.item[which], tests.place[which]
    order = np.lexsort((places, places - start, item))
    now: list[int] = []
    for p, i, s, w in zip(*(x[order].tolist() for x in (places, item, start, tests.words[which])), strict=True):
        if now and now[1] == i and now[0] - now[2] == p - s and p <= now[0] + now[3]:
            now[3] = p + w - now[0]
        else:
            if now:
                yield tuple(now)
            now = [p, i, s, w]
    if now:
        yield tuple(now)


def find_matches(texts: DataFrame, items: list[tuple[int, str]], window: int) -> DataFrame:
    """``doc_id, n_words`` and the longest ``matches`` with the given items, for every document."""
    tests = benchmark_suffixes([(row, text) for row, (_, text) in enumerate(items)], window)
    names = [item for item, _ in items]
    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("item_id", "item_start", "start", "words")]))

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            words = [x.code for x in words_of([t.lower() for t in batch["text"].cast(pa.binary()).to_pylist()], ALPHANUMERIC)]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            base = np.cumsum(sizes) - sizes
            codes, text = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
            found: list[list[tuple[int, int, int, int]]] = [[] for _ in words]
            for place, item, start, n in longest(*search(codes, text, tests, window), tests):
                own = int(text[place])
                found[own].append({"item_id": names[item], "item_start": start, "start": place - int(base[own]), "words": n})
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return map_arrow(texts, scan, f"doc_id long, n_words long, matches {MATCHES}")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How far each document repeats the benchmark word for word.

    Words are runs of letters, digits and non-ASCII characters after lower-casing A-Z. A match has
    ``window`` words at least, or is a whole shorter item; items without words match nothing. Result:
    ``doc_id, n_words, n_hit`` (words inside matches)``, items`` (ids as sorted strings)``, matches``. An
    item may have several rows, such as a question and its answer: each is searched, and ``item_start`` counts
    within its row. Rows without an item id are left out. Null texts, missing and repeated ids of documents: see
    ``tables.keyed_texts``; other columns are ignored.
    An empty benchmark leaves every document clean.
    """
    texts = keyed_texts(docs)
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter("item_id IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    found = None
    for part in range(parts):
        own = items.filter(F.expr(f"pmod(xxhash64(item_id, text), {parts})") == part)
        matches = find_matches(texts, [tuple(r) for r in own.collect()], window)
        found = matches if found is None else found.unionByName(matches)
    if parts > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch["matches"].to_pylist()
            hit = [sum(b - a for a, b in merge({"start": m["start"], "end": m["start"] + m["words"]} for m in own)) for own in rows]
            names = [sorted({str(m["item_id"]) for m in own}) for own in rows]
            columns = [batch["doc_id"], batch["n_words"], pa.array(hit, pa.int64()), pa.array(names, pa.list_(pa.string())), batch["matches"]]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_hit", "items", "matches"])

    return map_arrow(found, summarise, f"doc_id long, n_words long, n_hit long, items array<string>, matches {MATCHES}")
