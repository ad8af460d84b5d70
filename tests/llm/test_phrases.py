"""Phrase mining against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from mixcast.llm import phrases as P
from mixcast.llm.phrases import MOST, chunks, collocations


def slow_collocations(rows, longest, least, share, best):
    counts, n = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        common = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        ranked = []
        for p, a in common.items():
            around = [c for q, c in common.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * c >= share * a for c in around):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize("longest,best", [(4, 40), (2, 2000), (5, 2000)])
def test_collocations(spark, longest, best):
    rng = random.Random(6)
    words = ["a", "B", "c", "dé", "É", "x-y", "the", "\x1c", "中文"]
    shared = " ".join(rng.choices(words, k=300))
    rows = [(None, "en"), ("", None), (" \t\n", "de"), ("a " * 4000, "fr"), ("a b", "fr")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + shared if rng.random() < 0.2 else text, rng.choice(["en", "en", "de", None, "und"])))
    docs = spark.createDataFrame([(1, *r, "x") for r in rows], "doc_id long, text string, lang string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, longest=longest, least=9, best=best).collect())
    assert got == slow_collocations(rows, longest, 9, 80, best)


def test_equal_phrases_of_a_task_are_passed_on_once(spark, monkeypatch):
    """However few rows come at a time, a task adds up its phrases before they are shuffled."""
    passed, map_arrow = [], P.map_arrow

    def seen(df, fn, schema):
        out = map_arrow(df, fn, schema)
        if "phrase" in schema:
            passed.append((out.count(), df.rdd.getNumPartitions()))
        return out

    monkeypatch.setattr(P, "map_arrow", seen)
    rng = random.Random(8)
    docs = spark.createDataFrame([(" ".join(rng.choices("abcd", k=30)), "en") for _ in range(2000)], "text string, lang string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert collocations(docs, least=9).count() > 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    (rows, tasks), = passed
    assert 0 < rows <= tasks * (4 + 4**2 + 4**3 + 4**4)


def test_chunks_of_one_endless_piece():
    found, own = chunks(b"a " * (3 * MOST + 5), 3)
    assert own.tolist() in ([MOST] * 3 + [5], [1] * (3 * MOST + 5)) and len(found) == len(own)
    assert chunks(b" . ", 3)[0] == []


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
