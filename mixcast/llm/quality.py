"""Decide which documents are fit for training, from heuristic labellers that overlap and err.

Two things are judged: junk (shouting, symbol noise, stuttering, tables) and abuse. For each, simple
labellers vote on every document. Expectation-maximisation over the counts of vote patterns estimates how
often each labeller is right, without any truth, and gives every document a probability. These posterior
labels train a sparse linear scorer on hashed words, word beginnings and graded signs, which also learns
words that no labeller looks for; it makes the decision.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.decontamination import ALPHANUMERIC
from mixcast.llm.tables import Batches, keyed_texts, map_arrow, pack, unpack
from mixcast.llm.words import find_words, words_of
from mixcast.session import materialize

#: Rows, in order of a hash of their id, that word lists and the scorer are fitted on.
SAMPLE_ROWS = 20_000
WIDTH = 1 << 20
#: English words of abuse.
ABUSE = np.sort(find_words(b"idiot moron stupid loser scum trash worthless pathetic disgusting clown").code)
#: Flags of the bytes of symbols that prose seldom has.
NOISE = np.zeros(256, dtype=bool)
NOISE[list(rb"#*%&$|<>{}\^~=!?_[]")] = True
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False
#: First bytes of a word that count on their own.
HEAD = 5
#: A text counts as shouting, full of symbols, of marked words, stuttering or short of words above these.
JUNK_LIMITS = (0.5, 0.3, 0.08, 0.15, 0.7)


class Lists(NamedTuple):
    """Learned word lists behind two of the labellers for abuse: sorted codes of words and word beginnings."""

    a: np.ndarray
    b: np.ndarray


NO_LISTS = Lists(*(np.empty(0, np.uint64) for _ in range(2)))


class Read(NamedTuple):
    """A text's votes on junk and on abuse, and the numbers of its features."""

    junk: tuple[int, ...]
    abuse: tuple[int, ...]
    features: np.ndarray


def distinct(x: np.ndarray) -> np.ndarray:
    """Different values in order; for these short arrays a sort is faster than ``np.unique``'s hash table."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def stems(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text, sorted codes of its lower-cased words and of their first bytes."""
    for found in words_of([t.lower().encode() for t in texts], LETTERS, HEAD):
        yield distinct(np.concatenate([found.code, found.head]))


def on_list(own: np.ndarray, listed: np.ndarray) -> int:
    """Whether two sorted arrays of codes share one."""
    at = np.searchsorted(own, listed)
    return int((own[np.minimum(at, len(own) - 1)] == listed).any()) if len(own) else 0


def read(texts: list[str], lists: Lists) -> Iterator[Read]:
    for text, own in zip(texts, stems(texts), strict=True):
        signs = junk_signs(text)
        graded = [WIDTH - 1 - 11 * i - int(10 * x) for i, x in enumerate(signs)]
        yield Read(
            tuple(int(x > limit) for x, limit in zip(signs, JUNK_LIMITS, strict=True)), tuple(on_list(own, x) for x in (ABUSE, *lists)),
            distinct(np.append((own % np.uint64(WIDTH - 64)).astype(np.int32), np.array(graded, np.int32))),
        )


def pack_numbers(x: np.ndarray) -> bytes:
    """Rising 32-bit numbers by their differences, compressed."""
    return pack(np.diff(x, prepend=np.int32(0)).tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(unpack(data), np.int32), dtype=np.int32)


def junk_signs(text: str) -> list[float]:
    """In the worst part of 40 words, the share of words in capitals, of words with symbols, of symbols among
    characters and of repeats of the word before; then how few different words there are."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(JUNK_LIMITS)
    table = np.zeros((4, n))
    table[0] = np.fromiter(map(str.isupper, words), bool, n)
    table[3, 1:] = np.fromiter(map(eq, words, words[1:]), bool, n - 1)
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    symbols = np.flatnonzero(NOISE[raw])
    if len(symbols):
        owner = np.searchsorted(np.flatnonzero(raw == 0x20), symbols)
        table[2] = np.bincount(owner, minlength=n) / np.fromiter(map(len, words), float, n)
        table[1] = table[2] > 0
    starts = np.arange(0, n, 40)
    sizes = np.diff(np.append(starts, n))
    shares = (np.add.reduceat(table, starts, axis=1) / sizes)[:, sizes >= min(20, n)]
    return [*shares.max(axis=1).tolist(), 1 - len(set(words)) / n**0.9 if n > 20 else 0.0]


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of the label for each pattern of votes, by expectation-maximisation.

    The start takes any vote as a hint. Labellers are assumed to err independently, given the label.
    """
    votes = np.array(list(patterns), dtype=float)
    counts = np.array(list(patterns.values()), dtype=float)
    chance = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        yes, no = counts * chance, counts * (1 - chance)
        share = (yes.sum() + 1) / (counts.sum() + 20)
        hit, slip = ((w @ votes + a) / (w.sum() + b) for w, a, b in ((yes, 1, 2), (no, 0.1, 100)))
        odds = np.log(share / (1 - share)) + votes @ np.log(hit / slip) + (1 - votes) @ np.log((1 - hit) / (1 - slip))
        chance = 1 / (1 + np.exp(-odds))
    return dict(zip(patterns, chance.tolist(), strict=True))


class Scorer(NamedTuple):
    weights: np.ndarray
    bias: float

    def __call__(self, own: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[own].sum() + self.bias, -30, 30))))


def train(rows: list[np.ndarray], labels: np.ndarray, passes: int = 4, step: float = 0.3, sparse: float = 2.0) -> Scorer:
    """Logistic regression on soft labels, one row at a time, with per-weight steps and an L1 penalty that
    keeps weights without steady evidence at zero."""
    z, n, bias = np.zeros(WIDTH), np.zeros(WIDTH), 0.0
    order = np.random.default_rng(7)

    def weight(pull: np.ndarray, root: np.ndarray) -> np.ndarray:
        return np.copysign(np.maximum(np.abs(pull) - sparse, 0), -pull) * step / (1 + root)

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            own = rows[i]
            pull, seen = z[own], n[own]
            root = np.sqrt(seen)
            w = weight(pull, root)
            error = 1 / (1 + math.exp(-min(max(w.sum() + bias, -30), 30))) - labels[i]
            seen += error**2
            z[own] = pull + error - (np.sqrt(seen) - root) / step * w
            n[own] = seen
            bias -= 0.02 * error
    return Scorer(weight(z, np.sqrt(n)), bias)


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows at most, the same ones each time, by a hash of their id."""
    n = max(1, rows.count())
    return rows.filter(F.expr("pmod(xxhash64(doc_id, 'sample'), 1000000)") < 1_000_000 * size // n)


def learn_lists(texts: DataFrame, labels: DataFrame, size: int) -> Lists:
    """Words and beginnings common in documents that people marked as toxic and all but absent from others.

    Two lists come from separate halves of at most about ``size`` marked documents.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = sampled(marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), size)

    def words(batches: Batches) -> Batches:
        for batch in batches:
            own = pa.array([x.view(np.int64) for x in stems(batch["text"].to_pylist())], pa.list_(pa.int64()))
            yield pa.record_batch([batch["half"], batch["toxic"], own], ["half", "toxic", "words"])

    rows = texts.join(chosen, "doc_id").select(F.expr("pmod(xxhash64(doc_id), 2)").alias("half"), "toxic", "text")
    marked = map_arrow(rows, words, "half long, toxic int, words array<long>")
    inside, outside = F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside")
    rare = F.lit(False)
    for n in rows.groupBy("half").agg(inside, outside).collect():
        rare |= (F.col("half") == n.half) & (F.col("outside") * n.inside < 0.02 * F.col("inside") * max(1, n.outside))
    counts = marked.select("half", "toxic", F.explode("words").alias("word")).groupBy("half", "word").agg(inside, outside)
    found = counts.filter((F.col("inside") >= 8) & rare).collect()
    return Lists(*(np.sort(np.array([r.word for r in found if r.half == half], dtype=np.int64).view(np.uint64)) for half in (0, 1)))


def classify(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every document: ``doc_id, junk, abuse`` (probabilities) and ``keep``, true if both are below a half.

    Each text is read once; its votes and the numbers of its features go to the shared folder, which the later
    steps read. Vote patterns are counted over all documents. The scorer is fitted on at most about ``sample_rows`` of
    them, the word lists on as many rows of ``labels(doc_id, toxic)``; without labels, only a short English
    list speaks for abuse. Texts without words are kept. Null texts, missing and repeated ids: see
    ``tables.keyed_texts``; other columns are ignored.
    """
    texts = keyed_texts(docs)
    lists = learn_lists(texts, labels, sample_rows) if labels is not None else NO_LISTS

    votes = pa.list_(pa.int64())

    def signs(batches: Batches) -> Batches:
        for batch in batches:
            found = list(read(batch["text"].to_pylist(), lists))
            columns = [([x.junk for x in found], votes), ([x.abuse for x in found], votes), ([pack_numbers(x.features) for x in found], pa.binary())]
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in columns)], ["doc_id", "junk", "abuse", "features"])

    marked = materialize(
        map_arrow(texts, signs, "doc_id long, junk array<long>, abuse array<long>, features binary"), docs.sparkSession, "document-signs"
    )
    counted = marked.groupBy("junk", "abuse").count().collect()
    sample = sampled(marked, sample_rows).toArrow().sort_by("doc_id")  # the order of training rows does not depend on files
    rows = [unpack_numbers(x.as_py()) for x in sample["features"]]
    scorers = []
    for name in ("junk", "abuse"):
        total: Counter = Counter()
        for r in counted:
            total[tuple(r[name])] += r["count"]
        chances = estimate(total) if total else {}
        scorers.append(train(rows, np.array([chances[tuple(x)] for x in sample[name].to_pylist()])))

    def judge(batches: Batches) -> Batches:
        for batch in batches:
            own = [unpack_numbers(x) for x in batch["features"].to_pylist()]
            scores = [pa.array([s(x) for x in own], pa.float64()) for s in scorers]
            yield pa.record_batch([batch["doc_id"], *scores], ["doc_id", "junk", "abuse"])

    judged = map_arrow(marked.select("doc_id", "features"), judge, "doc_id long, junk double, abuse double")
    return judged.withColumn("keep", F.greatest("junk", "abuse") < 0.5)
