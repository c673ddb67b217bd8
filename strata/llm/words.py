"""Words, fingerprints and windows of whole Arrow text columns in numpy.

A column is handled as one byte array with the offsets of its texts, so the
cost per word is a few vector operations and never a Python call. A word is a
run of bytes other than space and the control characters 9 to 13; those are
single bytes in UTF-8, so words never split a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTOR = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64, kept for the next call."""
    if len(_powers[base]) < size:
        table = np.full(1 << max(0, size - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, most_bytes: int = 1 << 20):
    """Ranges of rows holding about most_bytes each; a longer text stands alone."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    before, after = inside[:-1].copy(), inside[1:].copy()
    cuts = offsets[1:-1]
    starts_at, ends_at = after & ~before, before & ~after
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = cuts[before[cuts] & after[cuts]]
    starts_at[touching] = True
    ends_at[touching] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(items: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the fingerprint of any range of items follows."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers(_BASE, len(items)), out=sums[1:])
    return sums


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes."""
    return prefix_sums(_BYTE_CODE[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each byte range, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of `size` consecutive words, also across texts."""
    total = max(0, len(words) - size + 1)
    out = np.zeros(total, np.uint64)
    for i in range(size):
        out += words[i:i + total] * _WORD_FACTOR[i]
    return mix(out)


def inside_texts(firsts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Marks the starts from which `size` items stay within one text."""
    ok = np.zeros(max(0, total), bool)
    diff = np.zeros(total + 1, np.int32)
    counts = np.diff(firsts)
    long = counts >= size
    np.add.at(diff, firsts[:-1][long], 1)
    np.add.at(diff, firsts[1:][long] - size + 1, -1)
    ok[:] = np.cumsum(diff[:-1]) > 0
    return ok
