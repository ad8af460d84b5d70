"""Remove passages that documents copy from earlier documents, by relative Lempel-Ziv parsing.

The corpus is its own reference. It is split into blocks by anchor, each indexed by the windows of
its segments and the smallest document id that has them. A document's segments are factored greedily
against the blocks they can match: from the first window found in the index, the factor follows the
referenced text as far as the words agree. Factors of at least one window become duplicate spans.
Windows that straddle the end of a factor are looked up as well, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from mixcast.llm.repeats import CLASS_LIMIT, WORDS, remove_spans, repeated_spans
from mixcast.llm.tables import keyed_texts

LENGTH = 13
SEED = 4
_CODE = 8


def factors(rows: list[dict], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Spans of each row's words that rows of smaller documents hold too. ``rows`` share an anchor and are
    sorted by document."""
    size = length * _CODE
    index: dict[bytes, tuple[int, int]] = {}
    for r, row in enumerate(rows):
        words, doc = row["tokens"], row["doc_id"]
        last = len(words) - size
        at = 0
        while at <= last:
            source, place = index.get(words[at : at + size], (r, 0))
            if rows[source]["doc_id"] < doc:
                reference, end = rows[source]["tokens"], at + size
                place += size
                while end < len(words) and words[end : end + _CODE] == reference[place : place + _CODE]:
                    end, place = end + _CODE, place + _CODE
                yield doc, row["start"] + at // _CODE, row["start"] + end // _CODE
                at = end - size  # the next window crosses the factor's end
            at += _CODE
        for at in range(0, last + 1, _CODE):
            index.setdefault(words[at : at + size], (r, at))


def cut_words(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    words = data.split()
    keep = np.ones(len(words), dtype=bool)
    for a, b in runs:
        keep[a:b] = False
    return b" ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), int(len(words) - keep.sum())


def remove_copied_passages(
    docs: DataFrame, length: int = LENGTH, with_text: bool = True, class_limit: int = CLASS_LIMIT
) -> DataFrame:
    """Cut out of each document every word in a ``length``-word window that an earlier document holds.

    Earlier means a smaller ``doc_id``; repeats within one document stay. Words are runs between ASCII
    white space, unchanged; windows are judged on the input. Result: ``doc_id, n_tokens`` (words)``,
    n_removed, n_spans, kept_sha256`` and the kept words joined by single spaces. Null texts, missing and
    repeated ids: see ``tables.keyed_texts``; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = keyed_texts(docs)
    spans = repeated_spans(
        texts, WORDS, length, min(SEED, length), True, lambda rows: factors(rows, length), class_limit
    )
    return remove_spans(texts, spans, cut_words, with_text)
