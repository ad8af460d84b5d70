"""Mine phrases whose words occur together more often than apart, per language.

Texts are parsed into overlapping chunks that begin where the words themselves say so, so that repeated
passages give the same chunks wherever they occur. All counting then reads the dictionary of different
chunks, each weighted by how often it occurs. Neighbouring chunks share as many words as the longest phrase
has less one, and every phrase is counted in the chunk in which it begins, so once.

Phrases are counted by 64-bit codes first. A table of bits remembers the frequent ones, and a longer phrase
is looked at only if the shorter ones inside it are frequent. The remaining few are counted again by their
words, so equal codes or bits never change a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.segments import RollingHash, mix
from mixcast.llm.tables import Batches, map_arrow, pack, unpack
from mixcast.llm.words import find_words
from mixcast.session import materialize

#: Bytes that end a piece of text, which no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[*BREAKS, 0x20, 0x09]] = False
#: A chunk has this many words on average, and at most this many.
MEAN, MOST = 32, 1024
#: Bytes of text parsed at a time, and the most bits used to remember frequent phrases (128 MB).
PART, BITS = 1 << 22, 1 << 30
#: Words whose phrases' codes are added up together, in a part of their own.
PART_WORDS = 2_000_000
#: Parts in which the best phrases of a language are ranked first.
PARTS = 64


def _parts(texts: list[bytes]) -> Iterator[bytes]:
    """The texts, joined or cut at ends of pieces to about ``PART`` bytes."""
    held, size = [], 0
    for text in texts:
        at = 0
        while at < len(text):
            found = BREAK.search(text, at + PART)
            end = found.end() if found else len(text)
            held.append(text[at:end])
            size, at = size + end - at, end
            if size >= PART:
                yield b"\n".join(held)
                held, size = [], 0
    if held:
        yield b"\n".join(held)


def chunks(text: bytes, overlap: int) -> tuple[list[bytes], np.ndarray]:
    """The chunks of a text, their words joined by one space, and how many words of each begin a phrase."""
    text = re.sub(rb" {2,}", b" ", text.lower().replace(b"\t", b" "))
    words = find_words(text, IN_WORD)
    n = len(words.start)
    if not n:
        return [], np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(~IN_WORD[np.frombuffer(text, np.uint8)] & (np.frombuffer(text, np.uint8) != 0x20))
    piece = np.searchsorted(ends, words.start)
    first = np.concatenate(([True], piece[1:] != piece[:-1]))
    begins = first.copy()
    if n >= overlap:
        marked = RollingHash(words.code).grams(overlap) % np.uint64(MEAN) == 0
        begins[: len(marked)] |= marked & (piece[: len(marked)] == piece[overlap - 1 :])
    start = np.flatnonzero(begins)
    size = np.diff(np.append(start, n))
    cuts = -(-size // MOST)  # words that never mark a beginning are cut at even steps
    step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(start, cuts) + step * MOST
    own = np.diff(np.append(start, n))
    last = np.append(np.flatnonzero(first)[1:], n)[np.cumsum(first)[start] - 1]
    end = np.minimum(start + own + overlap, last) - 1
    return [text[a:b] for a, b in zip(words.start[start].tolist(), words.end[end].tolist(), strict=True)], own


def parse(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary ``(lang, chunk, own, times)`` of all texts."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for part in _parts(texts):
                    found, own = chunks(part, longest - 1)
                    yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()), pa.array(own)], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text")).filter("text <> ''")
    return map_arrow(texts, cut, "lang string, chunk binary, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def gathered(batches: Batches) -> Batches:
    """The rows in batches of about ``PART`` bytes, so that more equal phrases meet in each."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PART:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


class Grams:
    """The phrases that begin in a batch of the dictionary, by number of words."""

    def __init__(self, batch: pa.RecordBatch):
        chunk, own = batch["chunk"].to_pylist(), batch["own"].to_numpy()
        self.text = b"\n".join(chunk)
        self.words = find_words(self.text, IN_WORD)
        self.rolling = RollingHash(self.words.code)
        starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in chunk])))
        bounds = np.searchsorted(self.words.start, starts)
        self.chunk = np.repeat(np.arange(len(chunk)), np.diff(bounds))
        place = np.arange(len(self.chunk))
        self.begins = place - bounds[self.chunk] < own[self.chunk]
        self.room = bounds[self.chunk + 1] - place
        langs = batch["lang"].dictionary_encode()
        self.lang = langs.indices.to_numpy()[self.chunk].astype(np.int64)
        seeds = np.array([int.from_bytes(x.encode()[:8].ljust(8), "little") for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        self.seed = mix(seeds)[self.lang]

    def codes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words lie (also those that begin in the next chunk), and their codes."""
        at = np.flatnonzero(self.room >= size)
        return at, mix(self.rolling.slices(at, at + size) ^ self.seed[at])

    def numbers(self) -> np.ndarray:
        """A number for each word, the same for equal words only."""
        ends = np.append(self.words.start, len(self.text) + 1).astype(np.int32)  # one byte lies between two words
        data = pa.py_buffer(self.text.replace(b"\n", b" ") + b" ")
        words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)


Sieve = dict[int, np.ndarray]


def sifted(grams: Grams, size: int, sieve: Sieve) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin that may be frequent, and their codes.

    The ``sieve`` has a table of bits for each number of words counted so far; the longest of these decide.
    """
    at, codes = grams.codes(size)
    keep = grams.begins[at]
    if sieve:
        inner = max(k for k in sieve if k <= size)
        bits = sieve[inner]
        place, known = grams.codes(inner)
        slot = known & np.uint64(bits.size * 64 - 1)
        good = np.zeros(len(grams.room), dtype=bool)
        good[place] = bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
        for k in range(size - inner + 1):
            keep &= good[at + k]
    return at[keep], codes[keep]


def added(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the sum of ``times`` of each."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(times[order], first)


def remember(dictionary: DataFrame, sizes: list[int], least: int, sieve: Sieve) -> Sieve:
    """The ``sieve`` with the phrases of further ``sizes`` that occur ``least`` times."""

    parts = int(dictionary.agg(F.sum("own")).first()[0] or 0) * len(sizes) // PART_WORDS + 1

    def count(batches: Batches) -> Batches:
        for batch in gathered(batches):
            grams, times = Grams(batch), batch["times"].to_numpy()
            found = [sifted(grams, size, sieve) for size in sizes]
            codes, total = added(np.concatenate([x for _, x in found]), np.concatenate([times[grams.chunk[at]] for at, _ in found]))
            part = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            some, edge = np.unique(part, return_index=True)
            cells = [pack(codes[a:b].tobytes() + total[a:b].tobytes()) for a, b in zip(edge, np.append(edge[1:], len(part)), strict=True)]
            yield pa.record_batch([pa.array(some), pa.array(cells, pa.binary())], ["part", "packed"])

    def add_up(group: pa.Table) -> pa.Table:
        cells = [np.frombuffer(unpack(x.as_py()), np.int64).reshape(2, -1) for x in group["packed"]]
        codes, times = np.concatenate(cells, axis=1)
        codes, total = added(codes, times)
        return pa.table([pa.array(codes[total >= least])], ["code"])

    codes = map_arrow(dictionary, count, "part long, packed binary").groupBy("part").applyInArrow(add_up, "code long")
    common = materialize(codes, dictionary.sparkSession, "codes")
    size = min(BITS, 1 << max(16, (16 * common.count()).bit_length()))
    slots = common.select(F.col("code").bitwiseAND(F.lit(size - 1)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
    found = slots.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()  # at most BITS / 64 rows
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sieve | dict.fromkeys(sizes, bits)


def count_phrases(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, size, times)``: all phrases of up to ``longest`` words that occur ``least`` times."""
    sieve = remember(dictionary, [1, 2], least, {})
    if longest > 2:
        sieve = remember(dictionary, list(range(3, longest + 1)), least, sieve)

    def count(batches: Batches) -> Batches:
        for batch in gathered(batches):
            grams, times = Grams(batch), batch["times"].to_numpy()
            start, end, word = grams.words.start, grams.words.end, grams.numbers()
            shorter = grams.lang  # numbers of the phrases of one word less; a phrase is rare if that is
            for size in range(1, longest + 1):
                at, _ = sifted(grams, size, sieve)
                at = at[shorter[at] >= 0]
                number = shorter[at] * len(word) + word[at + size - 1]
                order = np.argsort(number)
                at, number = at[order], number[order]
                new = np.append(True, number[1:] != number[:-1])[: len(at)]
                shorter = np.full(len(word), -1)
                shorter[at] = np.cumsum(new) - 1
                first = np.flatnonzero(new)
                total, one = np.add.reduceat(times[grams.chunk[at]], first), at[first]
                words = [grams.text[a:b] for a, b in zip(start[one].tolist(), end[one + size - 1].tolist(), strict=True)]
                columns = [batch["lang"].take(pa.array(grams.chunk[one])), pa.array(words, pa.binary()), pa.array([size] * len(one), pa.int32()), pa.array(total)]
                yield pa.record_batch(columns, ["lang", "phrase", "size", "times"])

    counted = map_arrow(dictionary, count, "lang string, phrase binary, size int, times long")
    return (
        counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).filter(F.col("times") >= least)
        .withColumn("phrase", F.col("phrase").cast("string"))
    )


def first_words(phrase: Column, n: Column) -> Column:
    """The first ``n`` words of a phrase; those after them with a negative ``n``."""
    return F.array_join(F.slice(F.split(phrase, " "), F.when(n > 0, 1).otherwise(1 - n), F.when(n > 0, n).otherwise(1 << 20)), " ")


def scored(counts: DataFrame) -> DataFrame:
    """Each phrase of several words with its weakest cut: ``(lang, phrase, size, a, l, r, score)``."""
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("times"))
    cuts = counts.filter("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left = parts.select("lang", F.col("part").alias("head"), F.col("times").alias("l"))
    right = parts.select("lang", F.col("part").alias("tail"), F.col("times").alias("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    joined = (
        cuts.withColumns({"head": first_words(F.col("phrase"), F.col("k")), "tail": first_words(F.col("phrase"), -F.col("k"))})
        .join(left, ["lang", "head"]).join(right, ["lang", "tail"])
    )
    weakest = joined.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def absorbed(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, times)``: the most that any longer phrase around a phrase of several words occurs."""
    places = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' '))))")
    inner = counts.filter("size > 2").select("lang", F.explode(places).alias("phrase"), F.col("times").alias("longer"))
    return inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of characters between spaces and tabs, with A-Z in lower case; phrases do not cross a line
    end or one of ``.,;:!?``. A phrase that occurs ``a`` times, at least ``least``, is cut where its parts, which
    occur ``l`` and ``r`` times, are bound least: the score, 2,000,000 a / (l + r) rounded down, is lowest, and
    of equal cuts the first counts. Phrases inside a longer one that occurs ``share`` percent as often are left
    out. Ties in score go to the more frequent phrase, then to the first by its bytes. ``n`` is the number of
    words in the language.

    Every row counts, whatever its id; a null text is empty and a null language is ``und``. Languages without
    such phrases, and empty tables, give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    dictionary = materialize(parse(docs, longest), spark, "chunks")
    counts = materialize(count_phrases(dictionary, longest, least), spark, "phrases")
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    free = F.expr(f"longer is null or 100 * cast(longer as decimal(19,0)) < {int(share)} * cast(a as decimal(19,0))")
    found = scored(counts).join(absorbed(counts), ["lang", "phrase"], "left").filter(free).drop("longer")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):  # a frequent language is ranked in parts before the best of these meet
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= best)
    return found.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
