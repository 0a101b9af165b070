"""Words of whole texts as 64-bit hashes, computed on Arrow text columns.

The functions work on the UTF-8 bytes of a whole column slice at once.  Word
separators are ASCII in both word definitions used here, so splitting bytes
and splitting characters give the same words.  A-Z count as a-z; no other
letter changes case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_SEPARATED = np.zeros(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = True
"""Separators for words that are any run of non-blank characters."""

ALPHANUMERIC = np.ones(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x41, 0x5A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = False
"""Separators for words of digits, letters and all non-ASCII characters."""

_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[0x41:0x5B] += np.uint64(0x20)
    return mix(lowered + np.uint64(1))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = _byte_values()


@dataclass
class Words:
    """The words of consecutive texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray



def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each.

    A longer single text forms a range of its own, so texts stay whole.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    first, held = 0, 0
    for row, length in enumerate(lengths):
        if held and held + length > max_bytes:
            yield first, row
            first, held = row, 0
        held += int(length)
    if first < len(lengths):
        yield first, len(lengths)


def find_words(column: pa.Array, separators: np.ndarray) -> Words:
    """Split every text of ``column`` and hash each word; a null has no words."""
    data, offsets, inside, first = _marks(column, separators)
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash(data, starts, ends))


def count_words(column: pa.Array, separators: np.ndarray) -> np.ndarray:
    """Number of words of each text of ``column``; 0 for a null."""
    _, offsets, _, first = _marks(column, separators)
    return np.diff(np.searchsorted(np.flatnonzero(first), offsets))


def _marks(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes and bounds of the texts, and which bytes are in, and begin, a word."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.append(~separators[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    return data, offsets, inside, first


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTES) -> np.ndarray:
    """Polynomial hash of each range, from running sums over segments.

    Both ends of the ranges must ascend.  ``table`` gives the value of a byte;
    without one, ``data`` holds the values.
    """
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _SEGMENT, _SEGMENT))
    powers = inverses = np.ones(0, np.uint64)
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low == high:
            continue
        begin, end = starts[low], ends[high - 1]
        if len(powers) < end - begin:
            powers, inverses = _powers(_BASE, end - begin), _powers(_INVERSE, end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        values = data[begin:end] if table is None else table[data[begin:end]]
        np.cumsum(values * powers[: end - begin], out=sums[1:])
        from_, to = starts[low:high] - begin, ends[low:high] - begin
        out[low:high] = mix((sums[to] - sums[from_]) * inverses[from_])
    return out


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for step in range(length):
        out = out * _STEP + hashes[step : step + count]
    return mix(out)


def word_counts(words: Words) -> np.ndarray:
    """Number of words of each text."""
    return np.diff(words.bounds)


def word_beginnings(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word; a shorter word counts whole."""
    return _hash(words.data, words.starts, np.minimum(words.ends, words.starts + size))


def range_hashes(words: Words, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of words; the ranges' first words and ends must ascend."""
    return _hash(words.hashes, firsts, ends, None)
