"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs'
vectors, each lane modulo 2^32. The order of paragraphs therefore does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector, without reading the rest of the text.

The first lanes hash whole paragraphs and decide equality. The others count, for each of 64 bits, in
how many hashes of the paragraph's word pairs it is set; two texts that share a part of their word pairs
have counts that point the same way, which gives their likeness. All of it is plain SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.tables import keyed_texts
from mixcast.session import materialize

LOW = (1 << 32) - 1
#: One counter in each half of a long.
PAIR = (1 << 32) | 1
EXACT, COUNTERS = 4, 32
LANES = [*(f"p{i}" for i in range(EXACT)), "pieces", *(f"c{i}" for i in range(COUNTERS))]
#: A word; in scripts written without spaces (Thai to Khmer, Chinese, Japanese), a character.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
WORD = rf"(?:[^\s{UNSPACED}]++|[{UNSPACED}])"
#: Each word with the one after it, the last alone: the pieces of a paragraph. They overlap, so that an
#: inserted or deleted word changes only those it is part of.
PIECE = rf"(?=({WORD}\s*{WORD}?)){WORD}"


def paragraph_vectors(texts: DataFrame, *keys: str) -> DataFrame:
    """Sum the paragraph vectors of each group of rows with equal ``keys``: the lanes of its ``text``."""
    paragraphs = texts.select(*keys, F.explode(F.split("text", "\n")).alias("paragraph"))
    pieces = paragraphs.select(*keys, "paragraph", F.posexplode_outer(F.regexp_extract_all("paragraph", F.lit(PIECE), F.lit(1))))
    whole = [F.xxhash64("paragraph"), F.xxhash64(F.lit(1), "paragraph")]
    halves = [x for h in whole for x in (h.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(h, 32))]
    once = F.coalesce(F.col("pos"), F.lit(0)) == 0
    hashed = pieces.select(
        *keys, *(F.when(once, x).otherwise(F.lit(0)).alias(f"p{i}") for i, x in enumerate(halves)),
        F.when(F.col("col").isNotNull(), F.xxhash64("col")).alias("hash"),
    )
    counts = [F.coalesce(F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(PAIR))), F.lit(0)) for i in range(COUNTERS)]
    sums = [*(F.sum(f"p{i}").bitwiseAND(F.lit(LOW)) for i in range(EXACT)), F.count("hash"), *counts]
    return hashed.groupBy(*keys).agg(*(x.alias(name) for x, name in zip(sums, LANES, strict=True)))


def combine(left: DataFrame, right: DataFrame, key: str, sign: int = 1) -> DataFrame:
    """Fingerprint lanes after inserting (``sign`` 1) or deleting (-1) the paragraphs that ``right`` sums up."""
    other = right.select(key, *(F.col(x).alias(f"_{x}") for x in LANES))
    exact = {f"p{i}" for i in range(EXACT)}
    lanes = [F.col(x) + sign * F.coalesce(f"_{x}", F.lit(0)) for x in LANES]
    return left.join(other, key, "left").select(
        key, *((x.bitwiseAND(F.lit(LOW)) if name in exact else x).alias(name) for x, name in zip(lanes, LANES, strict=True))
    )


def as_text(lanes: Column) -> Column:
    """The lanes as one hexadecimal string."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.hex(x)), "."))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine between two fingerprints' counters, 1 for equal fingerprints."""

    def signs(lanes: Column) -> Column:
        counters = F.slice(lanes, EXACT + 2, COUNTERS)
        halves = F.concat(
            F.transform(counters, lambda x: x.bitwiseAND(F.lit(LOW))), F.transform(counters, lambda x: F.shiftright(x, 32))
        )
        return F.transform(halves, lambda x: (2 * x - lanes[EXACT]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda u, v: u * v), F.lit(0.0), lambda s, u: s + u)

    x, y = signs(a), signs(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(x, y) / size)))


def next_ids(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id)``: the least greater id of each; the greatest is followed by the least.

    Ids are dealt to ranges and ordered within them; the last of a range is followed by the first of the next.
    """
    dealt = ids.select("doc_id").repartitionByRange("doc_id").withColumn("range", F.spark_partition_id())
    ranges = materialize(dealt, ids.sparkSession, "id-ranges")
    starts = sorted(tuple(r) for r in ranges.groupBy("range").agg(F.min("doc_id")).collect())  # one row per range
    after = {place: start for (place, _), (_, start) in zip(starts, starts[1:] + starts[:1], strict=True)}
    follows = ids.sparkSession.createDataFrame(list(after.items()), "range int, after long")
    order = Window.partitionBy("range").orderBy("doc_id")
    return ranges.withColumn("next_id", F.lead("doc_id").over(order)).join(follows, "range").select(
        "doc_id", F.coalesce("next_id", "after").alias("next_id")
    )


def with_next(texts: DataFrame) -> DataFrame:
    """Add each document's successor by id as ``next_id``, and as ``start`` as much of the beginning of its text
    as half of the document's own."""
    sizes = texts.select("doc_id", (F.length("text") / 2).cast("int").alias("half"))
    wanted = materialize(next_ids(texts).join(sizes, "doc_id"), texts.sparkSession, "next-ids")
    before = wanted.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "half")
    starts = texts.join(before, "doc_id").select(  # both joins read one shuffle of the texts
        F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substr("text", F.lit(1), F.col("half")).alias("start")
    )
    return texts.join(starts, "doc_id")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, with their likeness.

    The edit replaces the last half of the text's characters by as many from the start of the next
    document. Result: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Null texts, missing and repeated ids: see ``tables.keyed_texts``; columns other than
    ``doc_id`` and ``text`` are ignored. A text without words is like another only if they are equal.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    if texts.isEmpty():
        return texts.selectExpr(
            "doc_id", "0L n_chars", "'' edited_sha256", "'' fingerprint", "'' edited_fingerprint", "0D near_edited", "0D near_next"
        )
    half = F.expr("n_chars div 2").cast("int")
    edited = with_next(texts).withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half), "start")
    )
    both = edited.select(
        "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("sha"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    sums = paragraph_vectors(both, "doc_id", "version", "next_id", "n_chars", "sha")
    marks = materialize(sums.select("doc_id", "version", "next_id", "n_chars", "sha", F.array(*LANES).alias("lanes")), spark, "fingerprints")
    own = marks.filter("version = 0")
    later = marks.filter("version = 1").select("doc_id", F.col("lanes").alias("edited"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("lanes").alias("next"))
    return own.join(later, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"), as_text(F.col("lanes")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("lanes"), F.col("edited")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next")).alias("near_next"),
    )
