"""Cut token sequences into segments that bring equal windows together.

A window is ``length`` consecutive tokens. Every window is assigned to the smallest hashed
``seed``-gram inside it (its anchor); consecutive windows with the same anchor position form one
segment. The choice depends on the window's content alone, so equal windows always share an anchor
value, wherever they occur, while only about ``2 / (length - seed)`` segments per token are made.
Grouping segments by anchor therefore meets all occurrences of a repeated window without sending a
row per window.

The functions work on numpy arrays inside a task; Spark partitions and shuffles the segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Windows handled at a time: bounds a task's memory whatever the length of a text.
BLOCK = 1 << 19
_POSITION = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW = _powers(_BASE, 2 * BLOCK)
_INV = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK)
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any slices of one code sequence, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        longer = n >= len(_POW)  # only for a single word of over a million bytes
        power = _powers(_BASE, n + 1) if longer else _POW
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), n + 1) if longer else _INV
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * power[:n], out=self.sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


class Segments(NamedTuple):
    """Parallel arrays; ``start`` counts tokens from the start of the text."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def blocks(lengths: Iterable[int], length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Lists of (text, first token, last token) holding about ``BLOCK`` tokens; a long text is cut into
    parts that overlap by ``length - 1`` tokens, so that each window lies in exactly one part."""
    block, held = [], 0
    for i, n in enumerate(lengths):
        for at in range(0, n - length + 1, BLOCK):
            end = min(n, at + BLOCK + length - 1)
            if held and held + end - at > BLOCK + length:
                yield block
                block, held = [], 0
            block.append((i, at, end))
            held += end - at
    if block:
        yield block


def cut(parts: list[tuple[int, int, int]], codes: np.ndarray, length: int, seed: int) -> Segments:
    """Segments of one block, whose parts lie end to end in ``codes`` (a 64-bit code per token)."""
    text, first, last = (np.array(x, dtype=np.int64) for x in zip(*parts, strict=True))
    sizes = last - first
    base = np.concatenate(([0], np.cumsum(sizes)))
    rolling = RollingHash(codes)
    grams = rolling.grams(seed)
    packed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    least = (_sliding_min(packed, length - seed + 1) & _POSITION).astype(np.int64)
    inside = np.ones(len(least), dtype=bool)
    for end in base[1:-1]:  # windows that would run over into the next part
        inside[end - length + 1 : end] = False
    starts = np.flatnonzero(inside)
    at = least[starts]
    new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    run, anchor_at = starts[new], at[new]
    windows = np.diff(np.append(new, len(starts)))
    part = np.searchsorted(base, run, side="right") - 1
    return Segments(
        text[part], run - base[part] + first[part], windows, anchor_at - run, grams[anchor_at],
        rolling.slices(run, run + windows + length - 1),
    )
