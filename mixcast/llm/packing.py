"""Pack tokenised documents into training sequences of one length: concatenate and cut.

All documents form one long line of tokens. Tasks tokenise their documents and note how many tokens come
before each within the task. One total per task then gives every task its place in the line, and each
document is cut where a sequence ends, without any sorting or shuffling of texts. Only the last sequence
is short.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixcast.llm.tables import Batches, map_arrow
from mixcast.session import materialize

Encoder = Callable[[str], bytes]
#: Words that a worker process remembers with their tokens, and the longest of them.
REMEMBERED, LONGEST = 1 << 20, 50
#: Characters of a text whose words are looked up together.
PART = 1 << 20
#: How the result writes token ids.
ID = np.dtype("<u4")


def text_encoder(model: str, kind: str) -> Encoder:
    """Token ids of a text, as an array of ``kind``."""
    encode = Tokenizer.from_str(model).encode
    return lambda text: array(kind, encode(text, add_special_tokens=False).ids).tobytes()


class WordTokens(dict):
    """The tokens of words, looked up or else found."""

    def __init__(self, encode: Encoder):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = ids
        return ids


@cache
def word_encoder(model: str, kind: str) -> Encoder:
    """The same tokens from a tokenizer that drops white space: words are tokenised apart and remembered.

    What is remembered serves all later tasks of a worker process.
    """
    tokens_of = WordTokens(text_encoder(model, kind)).__getitem__

    def encode(text: str) -> bytes:
        text, at, found = text.replace("\n", " "), 0, []
        while at < len(text):
            end = text.find(" ", at + PART)
            end = len(text) if end < 0 else end
            found.append(b"".join(map(tokens_of, text[at:end].split(" "))))
            at = end
        return b"".join(found)

    return encode


def tokenise(docs: DataFrame, tokenizer_file: str, end: int, words_apart: bool) -> DataFrame:
    """``(task, before, n, doc_id, ids)``: each row's tokens, and how many its task has seen before them.

    The file is read here and sent to the tasks. Ids take two bytes where the vocabulary allows it.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = tokenizer.to_str()
    kind = "H" if max(end, tokenizer.get_vocab_size() - 1) < 1 << 16 else "I"

    def encode(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = (word_encoder if words_apart else text_encoder)(model, kind)
        task, before, last = TaskContext.get().partitionId(), 0, array(kind, [end]).tobytes()
        for batch in batches:
            ids = [ids_of(x.as_py()) + last for x in batch["text"]]
            sizes = [len(x) // len(last) for x in ids]
            places = list(accumulate(sizes, initial=before))
            before = places.pop()
            yield pa.record_batch(
                [pa.array([task] * len(ids), pa.int32()), pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), batch["doc_id"], pa.array(ids, pa.binary())],
                ["task", "before", "n", "doc_id", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, encode, "task int, before long, n long, doc_id long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end: int = 2, words_apart: bool = False) -> DataFrame:
    """Cut the tokens of all ``docs``, each followed by the id ``end``, into sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``. A piece
    begins ``start`` tokens into its document and ``offset`` tokens into its sequence; ``ids`` are its tokens
    as little-endian 32-bit numbers. Set ``words_apart`` for tokenizers that drop white space, which is faster.

    Every row is packed, also those that share an id or have none. A null text is empty and gives the end
    token alone. An empty table gives no rows. Other columns are ignored.
    """
    tokens = materialize(tokenise(docs, tokenizer_file, end, words_apart), docs.sparkSession, "tokens")
    totals = sorted(tuple(r) for r in tokens.groupBy("task").agg(F.sum("n")).collect())  # one row per task
    first = dict(zip((t for t, _ in totals), accumulate((n for _, n in totals), initial=0), strict=False))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            rows, ids = [], []
            for task, before, n, doc_id, data in zip(*(batch[c] for c in ("task", "before", "n", "doc_id", "ids")), strict=True):
                n, place = n.as_py(), first[task.as_py()] + before.as_py()
                own = np.frombuffer(data.as_buffer(), f"<u{len(data.as_buffer()) // n}").astype(ID)
                cuts = [0, *range(length - place % length, n, length), n]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    rows.append((doc_id.as_py(), a, b - a, n, (place + a) // length, (place + a) % length))
                    ids.append(own[a:b].tobytes())
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 6
            yield pa.record_batch([*columns, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return map_arrow(tokens, cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def padded_sequences(pieces: DataFrame, length: int = 4096, pad: int = 0) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: whole sequences, ready for training.

    A short sequence is filled with the id ``pad`` up to ``length``, except where it holds a power of two.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most ``length`` pieces
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ordered.alias("pieces")).withColumn(
        "ids", F.expr("aggregate(pieces.ids, X'', (all, x) -> concat(all, x))")
    )
    filler = F.lit(np.array([pad], ID).tobytes())
    whole = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    return joined.select(
        "sequence_id", "n_tokens", F.when(whole, F.col("ids")).otherwise(F.rpad("ids", F.lit(length * ID.itemsize), filler)).alias("ids")
    )
