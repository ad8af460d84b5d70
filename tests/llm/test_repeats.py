"""Repeated substrings and copied passages against brute force, on texts made up for the test."""

import hashlib
import random

import pytest

from mixcast.llm.copied_passages import remove_copied_passages
from mixcast.llm.repeated_substrings import remove_repeated_substrings


def made_up_texts(seed, n=70, alphabet="ab é\n"):
    """Random texts that share passages, with empty, null, short, repetitive and long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(9)]
    texts = [None, "", "a", "x" * 300, "ab " * 200, "ab " * 190 + "c", " \n\t ", passages[0], passages[0]]
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        texts.append(" ".join(parts))
    texts.append(" ".join(rng.choices(words, k=3000)))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark, rows):
    schema = "doc_id long, text string, start string, anchor string"
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], schema).repartition(5)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def runs(flags):
    return sum(f and not (i and flags[i - 1]) for i, f in enumerate(flags))


def brute_bytes(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for i, t in texts.items():
        for a in range(len(t) - length + 1):
            seen.setdefault(t[a : a + length], []).append((i, a))
    gone = {i: [False] * len(t) for i, t in texts.items()}
    for places in seen.values():
        if len(places) > 1:
            for i, a in places:
                gone[i][a : a + length] = [True] * length
    return {
        i: (len(t), sum(gone[i]), runs(gone[i]), digest(bytes(c for c, g in zip(t, gone[i], strict=True) if not g)))
        for i, t in texts.items()
    }


def brute_words(rows, length):
    texts = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(tuple(texts[i][a : a + length]), i)
    out = {}
    for i, words in texts.items():
        gone = [False] * len(words)
        for a in range(len(words) - length + 1):
            if first[tuple(words[a : a + length])] < i:
                gone[a : a + length] = [True] * length
        out[i] = (len(words), sum(gone), runs(gone), digest(b" ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return out


def result(df):
    return {r.doc_id: (r.n_tokens, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


@pytest.mark.parametrize(("seed", "length", "limit"), [(1, 40, 100_000), (2, 25, 100_000), (3, 40, 1)])
def test_repeated_substrings(spark, seed, length, limit):
    rows = made_up_texts(seed)
    got = remove_repeated_substrings(frame(spark, rows), length, class_limit=limit)
    assert result(got) == brute_bytes(rows, length)


@pytest.mark.parametrize(("seed", "length", "limit"), [(4, 13, 100_000), (5, 6, 100_000), (6, 8, 1)])
def test_copied_passages(spark, seed, length, limit):
    rows = made_up_texts(seed)
    got = remove_copied_passages(frame(spark, rows), length, class_limit=limit)
    assert result(got) == brute_words(rows, length)


@pytest.mark.parametrize("remove", [remove_repeated_substrings, remove_copied_passages])
def test_empty_table(spark, remove):
    assert remove(frame(spark, []).limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)]
    got = remove_copied_passages(frame(spark, rows), 3)
    assert sorted((r.doc_id, r.kept) for r in got.collect()) == [(1, "a"), (2, "")]
