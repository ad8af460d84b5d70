"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with clean documents and, by id, some that each stage should remove."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(3000)]

    def lines(n):
        return ["Um " + " ".join(rng.choices(words, k=12)) for _ in range(n)]

    leak, shared = " ".join(rng.choices(words, k=30)), "\n".join(lines(4))
    texts = {i: "\n".join(lines(rng.randint(4, 9))) for i in range(1200)}
    toxic = [i for i in texts if i % 10 == 7]
    for i in toxic:
        texts[i] += " you grumplo zonkers"
    texts |= {2000: texts[20] + " end", 2001: texts[21] + "\n" + shared, 2002: texts[22] + " " + leak, 2003: texts[23][::-1] + "\n" + shared}
    rows = [(i, t, rng.choice(["en", "de"]), f"s{i % 3}", len(t), "x", None) for i, t in texts.items()]
    rows += [(5, texts[6][::-1], None, None, None, "second", "r"), (5, texts[5], "en", "s2", 1, "x", None), (None, texts[8][::-1], "en", "s0", 1, "none", None)]
    rows += [(3000, None, None, None, None, None, None), (3001, "", "en", "s1", 0, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    marks = [(i, 1, int(i in toxic)) for i in range(0, 1200) if i % 4]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, toxic


def stage(spark, corpus, name, docs=None):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet") if docs is None else docs
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus[0])
    assert out.columns[: len(docs.columns)] == docs.columns
    return out.collect()


def test_quality_stage(spark, corpus):
    kept = stage(spark, corpus, "quality")
    ids = {r.doc_id for r in kept}
    assert len(ids & set(corpus[1])) < 0.05 * len(corpus[1]) and len([i for i in range(1200) if i % 10 != 7 and i in ids]) > 1060
    assert sorted(r.kept for r in kept if r.doc_id == 5) == ["second", "x"] and {None, 3000, 3001} <= ids


def test_repeated_lines_stage(spark, corpus):
    rows = stage(spark, corpus, "repeated lines")
    got = {(r.doc_id, r.kept): r for r in rows}
    source = {(r.doc_id, r.kept): r.text for r in spark.read.parquet(f"{corpus[0]}/documents.parquet").collect()}
    cut = {k for k, r in got.items() if r.text != (source[k] or "")}
    assert len(rows) == len(got) == len(source) and cut == {(i, "x") for i in range(2000, 2004)}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_near_duplicates_stage(spark, corpus):
    rows = stage(spark, corpus, "near duplicates")
    ids = [r.doc_id for r in rows]
    assert 20 in ids and 2000 not in ids and ids.count(5) == 2 and ids.count(None) == 1 and (3000 in ids) != (3001 in ids)


def test_benchmark_leaks_stage(spark, corpus):
    rows = stage(spark, corpus, "benchmark leaks")
    assert len(rows) == 1207 and 2002 not in {r.doc_id for r in rows}


def test_mixing_stage(spark, corpus):
    rows = stage(spark, corpus, "mixing")
    assert 500 < len(rows) < 720 and all(0 < r.chance <= 1 and r.text for r in rows)


def test_whole_pipeline(spark, corpus, tmp_path):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, corpus[0]).collect()}
    assert 300 < len(ids) < 640 and not ids & {2000, 2002, 3000, 3001} and len(ids & set(corpus[1])) < 5


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, corpus, name):
    assert stage(spark, corpus, name, spark.createDataFrame([], SCHEMA)) == []
