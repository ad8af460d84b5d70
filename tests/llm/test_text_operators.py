"""Line windows, paragraph fingerprints and benchmark matches, on texts made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from mixcast.llm import decontamination
from mixcast.llm.decontamination import contamination
from mixcast.llm.fingerprints import LANES, combine, fingerprint_edits, likeness, paragraph_vectors
from mixcast.llm.line_windows import remove_repeated_lines


def made_up(seed, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéZ9", k=rng.randint(1, 5))) for _ in range(150)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(60)]
    texts = [None, "", "\n\n", "x", "a\n\na\na\na\na", lines[0]]
    for _ in range(n):
        at = rng.randrange(50)
        texts.append("\n".join(rng.choices(lines, k=rng.randint(1, 4)) + lines[at : at + rng.randint(0, 6)]))
    return list(zip(rng.sample(range(9999), len(texts)), texts, strict=True)), lines


def frame(spark, rows, names="doc_id long, text string, start string, items string"):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], names).repartition(4)


def test_repeated_lines(spark):
    rows, _ = made_up(1)
    seen, expected = set(), {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:], strict=False):
            key = tuple(lines[k].strip(" ") for k in (a, b, c))
            gone |= set(range(a, c + 1)) if key in seen else set()
            seen.add(key)
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.kept for r in remove_repeated_lines(frame(spark, rows)).collect()} == expected


@pytest.mark.parametrize("one_range", [True, False])
def test_fingerprint_edits(spark, one_range):
    """Ids of 62 bits, some next to each other."""
    rng = random.Random(2)
    rows = sorted(((rng.getrandbits(62) if i % 3 else (1 << 61) + i, t) for i, t in made_up(2)[0]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(one_range).lower())
    try:
        got = {r.doc_id: r for r in fingerprint_edits(frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    marks = {}
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for t, mark in ((text, row.fingerprint), (edited, row.edited_fingerprint)):
            assert marks.setdefault(mark, sorted(t.split("\n"))) == sorted(t.split("\n"))
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    assert len(got) == len(rows) and len(marks) > len(rows)
    long = [r for r in got.values() if r.n_chars > 200]
    assert sum(r.near_edited for r in long) > 1.5 * sum(r.near_next for r in long)


def test_fingerprints_add_up(spark):
    def lanes(text):
        return paragraph_vectors(spark.createDataFrame([(1, text)], "id long, text string"), "id")

    whole, part, rest = lanes("one two\nthree\n\nthree"), lanes("three\n"), lanes("three\none two")
    assert combine(rest, part, "id").select(LANES).first() == whole.select(LANES).first()
    assert combine(whole, part, "id", -1).select(LANES).first() == rest.select(LANES).first()


@pytest.mark.parametrize("gap", [" ", ""])
def test_likeness_survives_a_lost_word(spark, gap):
    """One word less at the start; without gaps, one character less of a script that has none."""
    rng = random.Random(4)
    letters = [chr(c) for c in range(0x4E00, 0x4F00)]
    own, other = (["".join(rng.choices(letters if not gap else "abcdefgh", k=5 if gap else 1)) for _ in range(80)] for _ in "ab")
    texts = [(0, gap.join(own)), (1, gap.join(own[1:])), (2, gap.join(other))]
    sums = paragraph_vectors(spark.createDataFrame(texts, "id long, text string"), "id").select("id", F.array(*LANES).alias("lanes"))
    whole = sums.filter("id = 0").select(F.col("lanes").alias("whole"))
    near = {r.id: r.near for r in sums.crossJoin(whole).select("id", likeness(F.col("lanes"), F.col("whole")).alias("near")).collect()}
    assert near[0] == 1 and near[1] > 0.9 and near[2] < 0.6


def slow_contamination(texts, items, size):
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    out = {}
    for i, text in texts:
        own, hit, names = words(text), set(), set()
        for item, other in items:
            test = words(other)
            n = min(size, len(test))
            windows = {tuple(test[k : k + n]) for k in range(len(test) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(str(item))
        out[i] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 24, 300])
def test_contamination(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rows, lines = made_up(3)
    rng = random.Random(3)
    items = [(k, " - ".join(lines[k : k + rng.randint(1, 2)]).upper()) for k in range(0, 24)] + [(90, None), (91, "!?"), (92, lines[0].split()[0])]
    benchmark = frame(spark, items, "item_id long, text string, doc_id string, n_words string")
    for chosen in (items, []):
        got = contamination(frame(spark, rows), benchmark.filter(F.lit(bool(chosen))), 6)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == slow_contamination(rows, chosen, 6)


def test_longest_match_and_place(spark):
    item = "a b c d e f g h i j k l"
    docs = frame(spark, [(5, "x y a b c d e f g h i j k z")])
    match = contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first().matches
    assert [tuple(m) for m in match] == [(7, 0, 2, 11)]


def test_every_row_of_an_item_is_searched(spark):
    docs = frame(spark, [(1, "x a b c d"), (2, "e f g h y"), (3, "a b c e f"), (4, "a b c d f g h")])
    rows = [(7, "a b c d"), (7, "z e f g h"), (7, "a b c d"), (None, "b c e")]
    got = contamination(docs, spark.createDataFrame(rows, "item_id long, text string"), 3).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got} == {1: (4, ["7"]), 2: (4, ["7"]), 3: (3, ["7"]), 4: (7, ["7"])}


@pytest.mark.parametrize("operator", [remove_repeated_lines, fingerprint_edits])
def test_empty_table(spark, operator):
    assert operator(frame(spark, []).limit(0)).count() == 0
