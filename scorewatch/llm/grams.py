"""Hashes of words, word shingles and byte n-grams for whole Arrow columns of texts.

The work runs on the raw UTF-8 bytes with numpy, so a text costs a few passes
over its bytes instead of an object per word. White space is the ASCII blank
and 0x09 to 0x0D; none of these bytes occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # texts are hashed in runs of about this size; a task needs some 60 times as much memory

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C17)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += _U(32)  # A-Z count as a-z
    values = mix((folded + _U(1)) * _STEP)
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
_SPACE = _VALUES == 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text starts (one more entry for the end); null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``SLICE_BYTES`` bytes, each with its first index; one longer text is a run of its own."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def _word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z folded, and for each text the index of its first word (and the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    reach = np.diff(np.append(starts, len(data)))
    power = np.cumprod(np.full(int(reach.max()), _STEP, np.uint64))
    place = np.arange(len(data)) - np.repeat(np.insert(starts, 0, 0), np.insert(reach, 0, starts[0]))
    place[: starts[0]] = 0
    return mix(np.add.reduceat(_VALUES[data] * power[place], starts)), np.searchsorted(starts, at)


def shingles(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the hashes of its word ``size``-grams in order; a shorter text is one shingle, no word gives none."""
    for _, part in runs(texts):
        words, first = _word_hashes(*text_bytes(part))
        joined = words.copy()
        for k in range(1, size):
            joined[:-k] = joined[:-k] * _STEP + words[k:]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield joined[a : b - size + 1]
            elif b > a:
                short = _U(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short ^ w]))[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    return np.concatenate(
        [np.zeros(0, np.int64), *(np.diff(_word_starts(*text_bytes(part))) for _, part in runs(texts))]
    )


def _word_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] |= inside[heads]
    return np.searchsorted(np.flatnonzero(begins), at)
