"""Jobs of the training-data operators: each reads whole tables of a data folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm.copied_passages import remove_copied_passages
from mixcast.llm.decontamination import contamination
from mixcast.llm.fingerprints import fingerprint_edits
from mixcast.llm.line_windows import remove_repeated_lines
from mixcast.llm.mixing import sample_to_targets
from mixcast.llm.packing import pack_documents
from mixcast.llm.phrases import collocations
from mixcast.llm.quality import classify
from mixcast.llm.repeated_substrings import remove_repeated_substrings
from mixcast.llm.simhash import near_duplicates
from mixcast.llm.suffix_tree_model import score_texts
from mixcast.llm.whitening import whiten
from mixcast.llm.wrappers import extract_texts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without three-line windows that occurred before."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"), size=3).withColumnRenamed("n_tokens", "n_lines")


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_texts(_table(spark, data_dir, "pages"))


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a suffix tree model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(_table(spark, data_dir, "documents"), held_out)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are junk or abusive."""
    return classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word fingerprints are linked at four or fewer differing bits."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=4, distance=4)


def run_target_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample whose tokens follow softened shares of sources, languages and kinds of text."""
    return sample_to_targets(_table(spark, data_dir, "documents"))


def run_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without bytes in 200-byte strings that occur more than once."""
    out = remove_repeated_substrings(_table(spark, data_dir, "documents"), length=200, with_text=False)
    return out.withColumnRenamed("n_tokens", "n_bytes")


def run_fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 13-word passages that earlier documents hold."""
    out = remove_copied_passages(_table(spark, data_dir, "documents"), length=13, with_text=False)
    return out.withColumnRenamed("n_tokens", "n_words").drop("n_spans")


def run_whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(_table(spark, data_dir, "embeddings"), scale=256, components=4)


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations(_table(spark, data_dir, "documents"), least=30, best=2000)


def run_packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), path, length=4096, end=2, words_apart=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
