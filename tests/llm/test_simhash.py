"""SimHash fingerprints, links and components against brute force, on texts made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from mixcast.llm.components import connected_components
from mixcast.llm.simhash import allocate, find_links, near_duplicates, simhash


def slow_simhash(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(nodes, linked):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in nodes}


def made_up_texts(n=150):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=4)) for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "two words"]
    for _ in range(n):
        base = rng.choices(words, k=rng.randint(5, 400)) if rng.random() < 0.4 or len(texts) < 9 else rng.choice(texts[8:]).split()
        base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base))
    return texts


@pytest.mark.parametrize("distance", [4, 9])
def test_near_duplicates(spark, distance):
    texts = made_up_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, fp string")
    marks = {i: slow_simhash(t, 4) for i, t in zip(ids, texts, strict=True)}
    groups = slow_groups(sorted(ids), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= distance)
    assert len(set(groups.values())) < len(ids)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, 4, distance).collect()}
    assert got == {i: (f"{marks[i]:016x}", groups[i]) for i in ids}


def test_crowded_fingerprints(spark, monkeypatch):
    """A dense cluster, dealt to several blocks, keeps its links while their number stays linear."""
    monkeypatch.setattr("mixcast.llm.simhash.BLOCK", 50)
    rng = np.random.default_rng(5)
    flips = [int(x) for x in (1 << rng.integers(0, 62, 700)) ^ (1 << rng.integers(0, 62, 700)) ^ (1 << rng.integers(0, 62, 700))]
    fps = sorted({0x2F0F_1234_0F0F_7777 ^ f for f in flips} | {int(x) for x in rng.integers(0, 1 << 62, 200)})
    links = find_links(spark.createDataFrame([(x,) for x in fps], "fp long").repartition(4), 4)
    assert links.count() < 40 * len(fps)
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = slow_groups(fps, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {x: got.get(x, x) for x in fps} == expected


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(500, 400), (7, 7)], "a long, b long").repartition(3)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 400: 400, 500: 400}


def test_thresholds_take_the_cheapest_sufficient_parts():
    assert allocate([{-1: 0, 0: 5, 2: 9}, {-1: 0, 0: 1, 2: 50}, {-1: 0, 0: 2, 2: 60}], 4) == (12, [2, 0, 0])


def test_long_text_in_parts(monkeypatch):
    text = made_up_texts()[-1].encode()
    whole = simhash(text, 4)
    monkeypatch.setattr("mixcast.llm.simhash._SHINGLES", 7)
    assert simhash(text, 4) == whole


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
