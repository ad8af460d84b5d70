"""The suffix tree model: exact base scores, proper distributions and held-out gain, on made-up texts."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcast.llm import suffix_tree_model as M
from mixcast.llm.suffix_tree_model import END, count_words, grow, score_texts
from mixcast.llm.tables import keyed_texts, unpack
from mixcast.llm.words import words_of


def hash_of(word):
    return int(next(words_of([word.encode()])).code[0])


def made_up_texts(n=400):
    """Texts in two invented vocabularies; in each, some words tell which word comes next."""
    rng = random.Random(4)
    texts = [None, "", " \t", "Unseen-Word", "x" * 5000]
    for _ in range(n):
        side = rng.choice("ab")
        words = [f"{side}{int(rng.paretovariate(0.8)) % 90}" for _ in range(rng.randint(1, 40))]
        texts.append(" ".join(f"{w} {w}x" for w in words))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in made_up_texts()], "doc_id long, text string, n long").repartition(5)


def test_scores(docs):
    rows = [(i, (t or "").lower().split() + [None]) for i, t in made_up_texts()]
    counts = Counter(w for i, words in rows if i % 3 for w in words)
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    for i, words in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known) == (i % 3 == 0, len(words), sum(counts[w] > 0 for w in words))
        assert row.train_tokens == total and row.base_score == pytest.approx(base)
    held = [r for r in got.values() if r.held_out]
    assert len(got) == len(rows)
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def first_phrases(texts):
    """Words with their add-one probabilities, and the divisor of those."""
    words = count_words(texts)
    tokens, kinds = words.agg(F.sum("n"), F.count("*")).first()
    return words.withColumn("chance", (F.col("n") + 1) / (tokens + kinds + 1)), tokens + kinds + 1


def unsigned(column):
    return column.to_numpy().view(np.uint64).tolist()


def test_distributions_sum_to_one(docs):
    texts = keyed_texts(docs)
    words, total = first_phrases(texts)
    root = dict(zip(unsigned((w := words.toPandas()).key), w.chance, strict=True))
    assert sum(root.values()) + 1 / total == pytest.approx(1) and int(END) in root
    longer, states = grow(texts, words, 2)
    pairs, first = (x.toPandas() for x in (longer, states))
    triples, second = (x.toPandas() for x in grow(texts, longer, 3))
    weight, rest, third, own = (dict(zip(unsigned(x.key), x.weight, strict=True)) for x in (pairs, first, triples, second))
    rows = [[int(END), *(hash_of(w) for w in (t or "").lower().split()), int(END)] for _, t in made_up_texts()]
    contexts = {(key(a, b), a, b) for r in rows for a, b in zip(r, r[1:]) if key(a, b) in own}
    assert len(rest) > 20 and len(contexts) == len(own) > 5
    for a in rest:
        chances = [x * 10 ** (rest[a] + weight.get(key(a, w), 0.0)) for w, x in root.items()]
        assert sum(chances) + 10 ** rest[a] / total == pytest.approx(1) and min(chances) > 0
    for ab, _, b in sorted(contexts)[:20]:
        more = own[ab] + rest.get(b, 0.0)
        chances = [x * 10 ** (more + weight.get(key(b, w), 0.0) + third.get(key(ab, key(b, w)), 0.0)) for w, x in root.items()]
        assert sum(chances) + 10**more / total == pytest.approx(1) and min(chances) > 0


def key(left, right):
    return int(M.phrase_key(np.array([left], np.uint64), np.array([right], np.uint64))[0])


def direct_tree(rows, depth):
    """Log10 of what each phrase's last word and each context change, by phrase, from a plain count."""
    seen = Counter(w for r in rows for w in r[1:])
    size = sum(seen.values()) + len(seen) + 1
    chance, number = {(w,): (n + 1) / size for w, n in seen.items()}, {(w,): n for w, n in seen.items()}
    words, rests = {}, {}
    for length in range(2, depth + 2):
        found = Counter(tuple(r[i : i + length]) for r in rows for i in range(len(r) - length + 1))
        after = {}
        for phrase, n in found.items():
            if n >= 3:
                after.setdefault(phrase[:-1], {})[phrase] = n
        for context, nexts in after.items():
            total, kept = number[context], {}
            for phrase, n in nexts.items():
                short = chance[phrase[1:]]
                if n > total * short and n * math.log(n / total / short) - n + total * short > 6:
                    kept[phrase] = (n + 10 * short) / (total + 10)
            rest = max(1 - sum(kept.values()), 1e-9) / max(1 - sum(chance[p[1:]] for p in kept), 1e-9)
            gain = sum(nexts[p] * math.log(x / chance[p[1:]]) for p, x in kept.items()) + (total - sum(nexts[p] for p in kept)) * math.log(rest)
            if not kept or gain <= 6 * (1 + len(kept)):
                kept, rest = {}, 1.0
            else:
                rests[context] = math.log10(rest)
            for phrase, n in nexts.items():
                chance[phrase], number[phrase] = kept.get(phrase, chance[phrase[1:]] * rest), n
            words |= {p: math.log10(x / chance[p[1:]] / rest) for p, x in kept.items()}
    return words, rests


@pytest.mark.parametrize("depth", [1, 2])
def test_states_after_all_other_words_equal_a_direct_count(docs, depth):
    """Every context and next word of a plain count is in the tree, and texts are scored by the longest context."""
    texts = keyed_texts(docs)
    rows = [[int(END), *(hash_of(w) for w in (t or "").lower().split()), int(END)] for _, t in made_up_texts()]
    words, rests = direct_tree(rows, depth)
    phrases, _ = first_phrases(texts)
    for length in range(2, depth + 2):
        phrases, states = grow(texts, phrases, length)
        for table, expected, size in ((phrases.where("weight != 0"), words, length), (states, rests, length - 1)):
            table = table.toPandas()
            expected = {code_of(p): x for p, x in expected.items() if len(p) == size}
            assert len(expected) > (20 if length == 2 else 5)
            assert dict(zip(unsigned(table.key), table.weight, strict=True)) == pytest.approx(expected)

    got = {r.doc_id: r.score - r.base_score for r in score_texts(docs, F.lit(False), depth=depth).collect()}
    plain = Counter()
    for (i, _), r in zip(made_up_texts(), rows, strict=True):
        for at in range(1, len(r)):
            for length in range(1, min(depth, at) + 1):
                plain[i] += rests.get(tuple(r[at - length : at]), 0.0) + words.get(tuple(r[at - length : at + 1]), 0.0)
    assert got == pytest.approx({i: plain[i] for i in got}, abs=1e-6)


def code_of(phrase):
    return phrase[0] if len(phrase) == 1 else key(code_of(phrase[:-1]), code_of(phrase[1:]))


def test_only_rare_states_are_joined(docs, monkeypatch):
    """Scores do not depend on which states every task holds; texts list only the other ones for the join."""
    listed, scores, map_arrow = [], [], M.map_arrow

    def seen(df, fn, schema):
        out = map_arrow(df, fn, schema)
        if "keys" in schema:
            listed.append(out.agg(F.sum(F.size("keys"))).first()[0])
        return out

    monkeypatch.setattr(M, "map_arrow", seen)
    for share in (M.HELD_SHARE, 1e-3, 1.0):
        monkeypatch.setattr(M, "HELD_SHARE", share)
        scores.append({r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 3 == 0).collect()})
    assert listed[0] == 0 < listed[1] < listed[2]
    assert scores[1] == pytest.approx(scores[0])
    assert scores[2] == pytest.approx(scores[0])


def test_states_grow_with_the_corpus(spark):
    def kept(n):
        rng = random.Random(1)
        rows = [(i, " ".join(f"w{k} w{k}x" for k in (rng.randrange(n // 4) for _ in range(20)))) for i in range(n)]
        texts = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
        return grow(texts, first_phrases(texts)[0], 2)[1].count()

    assert kept(24_000) > 2.5 * kept(8_000) > 4000


def test_rare_contexts_of_two_words_tell_the_next(spark):
    """Only both words together tell the next one; each pair of them has less than a ten-thousandth of the tokens."""
    rng = random.Random(2)
    rows = []
    for i in range(6000):
        pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(10)]
        rows.append((i, " ".join(f"a{a} b{b} c{(a * 7 + b * 3) % 80}" for a, b in pairs)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two = (score_texts(docs, F.col("doc_id") % 7 == 2, depth).where("held_out").agg(F.sum("score")).first()[0] for depth in (1, 2))
    assert two > 0.9 * one


def test_phrases_are_summed_in_little_memory():
    """A task sums millions of phrases; what it takes beside them stays below their own size."""
    rng = np.random.default_rng(3)
    left, right = (rng.zipf(1.3, 1_000_000).astype(np.uint64) for _ in range(2))
    order = M.phrase_key(left, right)
    held = np.array_split(np.column_stack([left, right, order]), 7)
    batches = list(M.packed_counts(held, 28))
    tracemalloc.start()
    for _ in M.packed_counts(held, 28):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(x.nbytes for x in held)
    cells = [np.frombuffer(unpack(x.as_py()), np.int64).reshape(3, -1) for b in batches for x in b["packed"]]
    got = Counter()
    for a, b, n in np.concatenate(cells, axis=1).T.tolist():
        got[a, b] += n
    assert got == Counter(zip(left.view(np.int64).tolist(), right.view(np.int64).tolist(), strict=True))


def test_nothing_to_learn_from(docs, spark):
    assert {r.score for r in score_texts(docs.limit(9), F.lit(True)).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
