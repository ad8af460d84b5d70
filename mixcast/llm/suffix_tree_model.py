"""Score texts with a probabilistic suffix tree over words.

The tree's root is the add-one word distribution. Deeper states are contexts of one or more preceding
words, kept only if the next word is distributed differently after them than after the shorter context: the
gain in likelihood from a context's own next-word probabilities must outweigh their number. A state stores the
next words that differ; all others share the remaining probability in proportion to the shorter context, so every
distribution sums to one. A text is scored by the longest kept suffix of the words before each token.

Phrases of every length are counted over the whole corpus, and all that occur a fixed least number of times are
tested, so the tree grows with the corpus. What a state changes is kept as a weight of its phrase: a text's
score is the sum of the weights of all phrases in it. Weights of the most frequent phrases go to every task; texts
look the others up by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.tables import Batches, keyed_texts, map_arrow, pack, unpack
from mixcast.llm.words import words_of
from mixcast.session import materialize

#: Code of the token that ends each text; also the context of its first word.
END = np.uint64(1)
#: Least share of all tokens for a phrase whose weight is sent to every task: at most 2 million of each length.
HELD_SHARE = 5e-7
#: Weight, in tokens, of the shorter context's distribution in a state's own.
PRIOR = 10.0
#: Gain in log-likelihood that each stored probability and each context has to bring.
LEAST_GAIN = 6.0
LEAST_COUNT = 3
#: Tokens that a task counts together before it passes on their sums.
HELD_TOKENS = 4_000_000
#: First bits of the order in which phrases are summed: those of each value in turn, as sorting takes several times their memory.
SLICE_BITS = 3
#: Tokens whose phrases are added up together, in a part of their own; phrases after a common one are spread over all parts.
PART_TOKENS = 1_000_000
#: Bits of a key that choose its flag in the filters by which tasks skip phrases that no table holds.
FILTER_BITS = 26


class Held:
    """Finds places in an array of different keys, by the first bits of each."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        bits = max(1, int(4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        size = np.bincount((self.keys >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first, self.size = (np.cumsum(size) - size).astype(np.int32), size.astype(np.int32)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Places of ``x``; -1 where missing."""
        out = np.full(len(x), -1)
        group = (x >> self.shift).astype(np.int64)
        left, step = np.flatnonzero(self.size[group]), 0
        while len(left):
            at = self.first[group[left]] + step
            same = self.keys[at] == x[left]
            out[left[same]] = self.order[at[same]]
            step += 1
            left = left[~same & (self.size[group[left]] > step)]
        return out


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a batch end to end, each text after an extra ``END``, and the place of each of those."""
    found = [x.code for x in words_of([t.lower() for t in batch["text"].cast(pa.binary()).to_pylist()])]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 2
    start = np.cumsum(sizes) - sizes
    tokens = np.full(int(sizes.sum()), END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[start] = inside[start + sizes - 1] = False
    tokens[inside] = np.concatenate(found)
    return tokens, start


def phrase_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One code for a phrase, from those of the phrases without its last and without its first word."""
    mixed = (left * np.uint64(0xC2B2AE3D27D4EB4F) + right) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def _longer(code: np.ndarray) -> np.ndarray:
    """Codes of the phrases that end at each place, from those of one word less."""
    return np.append(code[:1], phrase_key(code[:-1], code[1:]))


def _places(tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many tokens of the same text come before each."""
    return np.arange(len(tokens)) - np.repeat(start, np.diff(np.append(start, len(tokens))))


def _combined(batches: Batches, count, summed) -> Batches:
    """What ``summed`` makes of the arrays that ``count`` finds in several batches, up to ``HELD_TOKENS`` rows, at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(count(batch))
        size += len(held[-1])
        if size > HELD_TOKENS:
            yield from summed(held)
            held, size = [], 0
    if held:
        yield from summed(held)


def count_words(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word, by its 64-bit code, and the end of a text occur."""

    def words(batch: pa.RecordBatch) -> np.ndarray:
        tokens, start = _sequences(batch)
        return np.delete(tokens, start)

    def summed(held: list[np.ndarray]) -> Batches:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    found = map_arrow(texts.select("text"), lambda batches: _combined(batches, words, summed), "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def key_filter(found: DataFrame) -> np.ndarray:
    """A bit for each group of keys, set if the table has any of them; its size is fixed."""
    flags = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    group = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = found.select(F.shiftrightunsigned(group, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    table = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    flags[table["at"].to_numpy()] = table["bits"].to_numpy()
    return flags.view(np.uint64)


def may_hold(flags: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the filter's table may have each key."""
    group = key >> np.uint64(64 - FILTER_BITS)
    return (flags[(group >> np.uint64(6)).astype(np.int64)] >> (group & np.uint64(63)) & np.uint64(1)).astype(bool)


def packed_counts(held: list[np.ndarray], parts: int) -> Batches:
    """How often each phrase occurs in arrays of ``left, right, order``, packed by part.

    Phrases are summed a slice of the order at a time, so this takes less memory than the arrays themselves.
    """
    for i in range(1 << SLICE_BITS):
        left, right, order = np.concatenate([x[x[:, 2] >> np.uint64(64 - SLICE_BITS) == i] for x in held]).T
        at = np.argsort(order)
        left, right, order = left[at], right[at], order[at]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(at)])
        columns = [x.astype(np.int64) for x in (left[first], right[first], np.diff(np.append(first, len(at))))]
        part = ((order[first] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        some, edge = np.unique(part, return_index=True)
        cells = [pack(np.concatenate([x[a:b] for x in columns]).tobytes()) for a, b in zip(edge, np.append(edge[1:], len(part)), strict=True)]
        yield pa.record_batch([pa.array(some), pa.array(cells, pa.binary())], ["part", "packed"])


def count_phrases(texts: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """``(left, right, n)``: phrases of ``length`` words that occur ``LEAST_COUNT`` times, by their parts of one word less.

    A phrase does not occur more often than its parts (``shorter``: ``key, n``), so tasks pass over most with a rarer part.
    """
    repeated = key_filter(shorter.filter(F.col("n") >= LEAST_COUNT))
    parts = int((shorter.agg(F.sum("n")).first()[0] or 0) // PART_TOKENS) + 1
    common = np.sort(shorter.filter(F.col("n") >= PART_TOKENS // 10).select("key").toArrow()["key"].to_numpy().view(np.uint64))

    def phrases(batch: pa.RecordBatch) -> np.ndarray:
        code, start = _sequences(batch)
        place = _places(code, start)
        for _ in range(length - 2):
            code = _longer(code)
        often = may_hold(repeated, code)
        at = np.flatnonzero((place[1:] >= length - 1) & often[1:] & often[:-1])
        left, right = code[at], code[at + 1]
        key = phrase_key(left, right)
        together = phrase_key(left, left) >> np.uint64(40) << np.uint64(40) | key >> np.uint64(24)
        return np.column_stack([left, right, np.where(np.isin(left, common), key, together)])

    def add_up(group: pa.Table) -> pa.Table:
        cells = [np.frombuffer(unpack(x.as_py()), np.int64).reshape(3, -1) for x in group["packed"]]
        left, right, n = np.concatenate(cells, axis=1)
        key = phrase_key(left.view(np.uint64), right.view(np.uint64))
        order = np.argsort(key)
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        n = np.add.reduceat(n[order], first)
        at = order[first[n >= LEAST_COUNT]]
        return pa.table([pa.array(left[at]), pa.array(right[at]), pa.array(n[n >= LEAST_COUNT])], ["left", "right", "n"])

    found = map_arrow(texts.select("text"), lambda batches: _combined(batches, phrases, lambda held: packed_counts(held, parts)), "part long, packed binary")
    return found.groupBy("part").applyInArrow(add_up, "left long, right long, n long")


def grow(texts: DataFrame, shorter: DataFrame, length: int, last: bool = False) -> tuple[DataFrame, DataFrame]:
    """States whose contexts are one word shorter than ``length``, from the phrases of that many words.

    ``shorter`` has the phrases of one word less: ``key``, ``n`` and ``chance``, the probability of the last word after
    the others. Result: the same for the longer phrases, with the ``weight`` of each; and ``(key, n, weight)`` of the contexts kept.
    The ``last`` phrases are no contexts, so only those that differ from the shorter context are returned.
    """
    spark = texts.sparkSession
    n, total, chance = F.col("n"), F.col("total"), F.col("shorter")
    known = count_phrases(texts, shorter, length).join(shorter.select(F.col("key").alias("right"), F.col("chance").alias("shorter")), "right").join(
        shorter.select(F.col("key").alias("left"), F.col("n").alias("total")), "left")
    differs = (n > total * chance) & (n * F.log(n / (total * chance)) - (n - total * chance) > LEAST_GAIN)
    known = known.where(differs) if last else known
    known = materialize(known.withColumn("own", F.when(differs, (n + PRIOR * chance) / (total + PRIOR))), spark, "phrases")
    rest = F.greatest(1 - F.sum("own"), F.lit(1e-9)) / F.greatest(1 - F.sum("shorter"), F.lit(1e-9))
    gain = F.sum(n * F.log(F.col("own") / chance)) + (F.first("total") - F.sum("n")) * F.log(rest)
    states = known.where("own is not null").groupBy("left").agg(rest.alias("rest"), gain.alias("gain"), F.count("*").alias("size"), F.first("total").alias("n"))
    states = materialize(states.where(F.col("gain") > LEAST_GAIN * (1 + F.col("size"))).drop("gain", "size"), spark, "states")

    def keyed(batches: Batches) -> Batches:
        for batch in batches:
            left, right = (batch[c].to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.record_batch([pa.array(phrase_key(left, right).view(np.int64)), *(batch[c] for c in names[1:])], names)

    names = ["key", "n", "chance", "weight"]
    scaled = chance * F.coalesce("rest", F.lit(1.0))
    after = F.when(F.col("rest").isNotNull() & F.col("own").isNotNull(), F.col("own")).otherwise(scaled)
    longer = known.join(states.drop("n"), "left", "left").select("left", "right", "n", after.alias("chance"), F.log10(after / scaled).alias("weight"))
    longer = materialize(map_arrow(longer, keyed, "key long, n long, chance double, weight double"), spark, "longer-phrases")
    return longer, states.select(F.col("left").alias("key"), "n", F.log10("rest").alias("weight"))


def fit(texts: DataFrame, words: DataFrame, total: int, depth: int) -> DataFrame:
    """``(key, n, weight, base)``: what each phrase adds to a text's score; ``base``, for words, is their own log10 probability.

    Contexts have at most ``depth`` words. ``words`` is ``count_words(texts)``, ``total`` the divisor of add-one probabilities.
    """
    phrases = words.withColumn("chance", (F.col("n") + 1) / F.lit(float(total)))
    none = F.lit(None).cast("double")
    weights = phrases.select("key", "n", F.lit(0.0).alias("weight"), F.log10("chance").alias("base"))
    for length in range(2, depth + 2):
        phrases, states = grow(texts, phrases, length, last=length > depth)
        changed = phrases.where("weight != 0").select("key", "n", "weight")
        weights = weights.unionByName(changed.unionByName(states).withColumn("base", none))
    return weights.groupBy("key").agg(F.max("n").alias("n"), F.sum("weight").alias("weight"), F.max("base").alias("base"))


def score_texts(docs: DataFrame, held_out, depth: int = 2) -> DataFrame:
    """Learn from the rows where ``held_out`` (a condition on ``doc_id``) is false and score all rows.

    Texts are lower-cased (A-Z) and split at ASCII white space; each ends with one more token. Result:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score`` (add-one word probabilities, log10)``,
    score`` (the tree's). Words that were never seen share one add-one probability. With nothing to learn from,
    every score is 0. Null texts, missing and repeated ids: see ``tables.keyed_texts``; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs).withColumn("held_out", held_out)
    training = texts.filter(~F.col("held_out"))
    words = materialize(count_words(training), spark, "word-counts")
    tokens, kinds = words.agg(F.sum("n"), F.count("*")).first()
    tokens = int(tokens or 0)
    total = tokens + kinds + 1
    weights = materialize(fit(training, words, total, depth if tokens else 0), spark, "weights")
    often = F.col("n") >= HELD_SHARE * tokens
    table = weights.where(often).select("key", "weight", F.coalesce("base", F.lit(0.0)).alias("base")).toArrow()
    key, weight, base = (c.to_numpy() for c in table.columns)
    held, others = Held(key.view(np.uint64)), weights.where(~often).select("key", "weight", "base")
    stored = key_filter(others)
    names = ["doc_id", "held_out", "n_tokens", "known", "base", "change", "keys"]

    def score(batches: Batches) -> Batches:
        for batch in batches:
            code, start = _sequences(batch)
            place = _places(code, start)
            change, own, known = np.zeros(len(code)), np.zeros(len(code)), np.zeros(len(code), dtype=np.int64)
            codes, later = np.empty((len(code), depth + 1), np.uint64), np.zeros((len(code), depth + 1), dtype=bool)
            for more in range(depth + 1):
                code = _longer(code) if more else code
                at = held.find(code)
                inside = place >= max(more, 1)
                here = np.flatnonzero(inside & (at >= 0))
                change[here] += weight[at[here]]
                if not more:
                    own[here], known[here] = base[at[here]], 1
                codes[:, more], later[:, more] = code, inside & (at < 0) & may_hold(stored, code)
            ends = np.append(0, np.cumsum(np.add.reduceat(later.sum(axis=1), start))).astype(np.int32)
            sums = [pa.array(np.add.reduceat(x, start)) for x in (known, own, change)]
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[later].view(np.int64)))
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(np.diff(np.append(start, len(code))) - 1), *sums, keys], names)

    schema = "doc_id long, held_out boolean, n_tokens long, known long, base double, change double, keys array<long>"
    # Read twice, for the sums and for the keys: written first, the keys would take disk a second time beside their shuffle.
    scored = map_arrow(texts, score, schema)
    looked_up = scored.select("doc_id", F.explode("keys").alias("key")).join(others, "key").groupBy("doc_id").agg(
        F.count("base").alias("more"), F.sum("base").alias("rest"), F.sum("weight").alias("changes"))
    n_known = F.col("known") + F.coalesce("more", F.lit(0))
    unseen = (F.col("n_tokens") - n_known) * F.log10(F.lit(1.0 / total))
    base_score = F.col("base") + F.coalesce("rest", F.lit(0.0)) + unseen
    return scored.join(looked_up, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"), (base_score + F.col("change") + F.coalesce("changes", F.lit(0.0))).alias("score"),
    )
