"""Words of many texts at once, as numpy arrays of hashes and positions.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (SplitMix64's finish)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_IS_WORD = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
_CODES = mix(np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int, step: np.uint64 = _STEP) -> np.ndarray:
    """``step ** 0 .. step ** (n - 1)`` modulo 2 ** 64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n - 1, 0), step))])[:n]


def run_sums(values: np.ndarray, firsts: np.ndarray, step: np.uint64 = _STEP) -> np.ndarray:
    """A hash for each run of ``values``; runs start at ``firsts`` and fill the array."""
    lengths = np.diff(np.append(firsts, len(values)))
    place = np.arange(len(values)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(values * powers(int(lengths.max()), step)[place], firsts))


class Words(NamedTuple):
    """Words of some texts in order: text number, first and last character (end exclusive), hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of UTF-8 texts laid end to end; text k is ``data[offsets[k]:offsets[k + 1]]``."""
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))
    places = np.flatnonzero(inside)
    firsts = np.searchsorted(places, starts)
    hashes = run_sums(_CODES[data[places]], firsts)
    ends = starts + np.diff(np.append(firsts, len(places)))
    text = np.searchsorted(offsets, starts, "right") - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = characters[offsets[text]]
    return Words(text, characters[starts] - base, characters[ends] - base, hashes)


def sliced_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """``(first text, end, words)`` of slices of about a megabyte, so long columns need little memory."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield low, high, find_words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high
