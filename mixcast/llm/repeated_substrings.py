"""Remove every byte that lies in a long string occurring more than once in the corpus.

Each anchor's segments form an enhanced suffix array: the strings to the right of the anchor, sorted,
with the length of the prefix that neighbours share. A stack scan turns it into the tree of
common-prefix intervals. Within an interval the strings to the left are scanned the same way; where
they part, the group can be extended to neither side. Such maximal repeat groups are returned with all
of their occurrences, not only with neighbours in the array.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from mixcast.llm.repeats import BYTES, CLASS_LIMIT, merge, remove_spans, repeated_spans
from mixcast.llm.tables import keyed_texts

LENGTH = 200
#: Bytes of the anchors: long enough to be rare by chance, short enough to leave few per text.
SEED = 32


class Group(NamedTuple):
    """A maximal repeat: ``left`` bytes before and ``right`` bytes after the anchor in all ``members``."""

    left: int
    right: int
    members: list[int]


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low


def intervals(lcp: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` of each common-prefix interval at least ``least`` deep.

    ``lcp[i]`` is what entries ``i`` and ``i + 1`` of a sorted array share.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*lcp, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            if top >= least:
                yield top, first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], length: int) -> Iterator[Group]:
    """Maximal repeats of at least ``length`` bytes around an anchor.

    ``lefts`` are the bytes before the anchor, last byte first; ``rights`` start at the anchor.
    """
    longest = max(map(len, lefts))
    array = sorted(range(len(rights)), key=rights.__getitem__)
    lcp = [common_prefix(rights[a], rights[b]) for a, b in zip(array, array[1:], strict=False)]
    ends: dict[int, list[int]] = {}
    for i, depth in enumerate(lcp):
        ends.setdefault(depth, []).append(i)
    place = {x: i for i, x in enumerate(array)}
    for right, first, last in intervals(lcp, length - longest):
        members = sorted(array[first : last + 1], key=lefts.__getitem__)
        shared = [common_prefix(lefts[a], lefts[b]) for a, b in zip(members, members[1:], strict=False)]
        for left, a, b in intervals(shared, length - right):
            group = members[a : b + 1]
            at = [place[x] for x in group] if len(group) < last - first + 1 else [first, last]
            low, high = min(at), max(at)
            parts = ends[right]
            if (k := bisect_right(parts, low - 1)) < len(parts) and parts[k] < high:  # not longer on the right
                yield Group(left, right, group)


def compare(rows: list[dict], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Spans that pieces of one anchor share with others; pieces with copies are covered already."""
    lefts = [x["tokens"][: x["offset"]][::-1] for x in rows]
    rights = [x["tokens"][x["offset"] :] for x in rows]
    covered: dict[int, set[tuple[int, int]]] = {}
    for left, right, members in maximal_repeats(lefts, rights, length):
        for i in members:
            if rows[i]["copies"] == 1:
                covered.setdefault(i, set()).add((left, right))
    for i, found in covered.items():
        at = rows[i]["start"] + rows[i]["offset"]
        for start, end in merge({"start": at - left, "end": at + right} for left, right in found):
            yield rows[i]["doc_id"], start, end


def cut_bytes(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    edges = [0, *np.ravel(runs).tolist(), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(data), len(data) - len(kept)


def remove_repeated_substrings(
    docs: DataFrame, length: int = LENGTH, with_text: bool = True, class_limit: int = CLASS_LIMIT
) -> DataFrame:
    """Cut out of each document every byte covered by a ``length``-byte string that starts anywhere else.

    Occurrences may overlap and may lie in the same document; none is spared. Strings are judged on the
    input and never cross documents. Result: ``doc_id, n_tokens`` (bytes)``, n_removed, n_spans,
    kept_sha256`` and the kept text. Texts shorter than ``length`` stay whole. Null texts, missing and
    repeated ids: see ``tables.keyed_texts``; columns other than ``doc_id`` and ``text`` are ignored.
    """
    seed = min(SEED, max(1, length // 2))
    texts = keyed_texts(docs)
    spans = repeated_spans(
        texts, BYTES, length, seed, False, lambda rows: compare(rows, length), class_limit
    )
    return remove_spans(texts, spans, cut_bytes, with_text)
