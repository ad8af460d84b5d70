"""Turn raw documents into a training corpus, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of
``docs``; the last adds the chance with which a document was drawn. ``run`` writes every stage's result to
the shared work folder and reads it again. Null texts count as empty. Documents that share an id but not a
text are judged apart, as are those without an id; of exact copies under one id the first stage keeps one.
Further columns pass through unchanged, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm.decontamination import contamination
from mixcast.llm.line_windows import remove_repeated_lines
from mixcast.llm.mixing import sample_to_targets
from mixcast.llm.quality import classify
from mixcast.llm.simhash import near_duplicates
from mixcast.llm.tables import keyed_rows
from mixcast.session import materialize


def kept_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose id is in ``found``."""
    return rows.join(found.select("doc_id"), "doc_id", "left_semi").select("row.*")


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Junk and abusive documents go. Documents without words stay."""
    rows = keyed_rows(docs)
    judged = classify(rows.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return kept_rows(rows, judged.filter("keep"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later occurrences of three-line windows are cut; a document of which nothing remains goes.

    Among equal lines, those of the smallest id stay.
    """
    rows = keyed_rows(docs)
    kept = remove_repeated_lines(rows.select("doc_id", "text"), size=3).filter("n_removed = 0 OR trim(kept) <> ''").select("doc_id", "kept")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return rows.drop("text").join(kept, "doc_id").select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays. Empty texts are such a group."""
    rows = keyed_rows(docs)
    return kept_rows(rows, near_duplicates(rows.select("doc_id", "text"), size=4, distance=4).filter("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat ten words of a benchmark item go."""
    rows = keyed_rows(docs)
    found = contamination(rows.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    return kept_rows(rows, found.filter("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to softened shares of sources, languages and kinds of text. Documents without words go."""
    return sample_to_targets(docs)


STAGES = [
    ("quality", reject_poor_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
