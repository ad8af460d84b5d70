"""Words of UTF-8 texts as 64-bit codes, computed for whole blocks of text at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from mixcast.llm.segments import BYTE_CODES, RollingHash

#: ``[^\x20\x09-\x0D]+``: anything between ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes hashed at a time; a longer text is split between words.
PART = 1 << 19


class Words(NamedTuple):
    """Byte offsets of a text's words, and 64-bit codes of the words and of their first bytes (if asked for)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    head: np.ndarray


def _find(raw: np.ndarray, in_word: np.ndarray, head: int) -> Words:
    flags = np.zeros(len(raw) + 2, dtype=np.int8)
    flags[1:-1] = in_word[raw]
    change = np.diff(flags)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    rolling = RollingHash(BYTE_CODES[raw])
    code = rolling.slices(start, end)
    return Words(start, end, code, rolling.slices(start, np.minimum(end, start + head)) if head else code)


def find_words(data: bytes, in_word: np.ndarray = SPACED, head: int = 0) -> Words:
    """Words of ``data``: longest runs of bytes allowed by ``in_word`` (256 flags)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) <= 2 * PART:
        return _find(raw, in_word, head)
    found, at = [], 0
    while at < len(raw):
        end = min(at + PART, len(raw))
        while end < len(raw) and in_word[raw[end]]:
            gap = np.flatnonzero(~in_word[raw[end : end + PART]])
            end = end + int(gap[0]) if len(gap) else min(end + PART, len(raw))
        part = _find(raw[at:end], in_word, head)
        found.append(Words(part.start + at, part.end + at, part.code, part.head))
        at = end
    return Words(*(np.concatenate(x) for x in zip(*found, strict=True)))


def words_of(texts: list[bytes], in_word: np.ndarray = SPACED, head: int = 0) -> Iterator[Words]:
    """The words of each text in turn; short texts are hashed together."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) < PART:
            size += len(texts[end]) + 1
            end += 1
        together = find_words(b"\n".join(texts[at:end]), in_word, head)
        base = np.concatenate(([0], np.cumsum([len(x) + 1 for x in texts[at:end]])))
        cuts = np.searchsorted(together.start, base)
        for i in range(end - at):
            own = slice(cuts[i], cuts[i + 1])
            yield Words(together.start[own] - base[i], together.end[own] - base[i], together.code[own], together.head[own])
        at = end
