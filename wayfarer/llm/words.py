"""Hashing the words of whole Arrow text columns with numpy.

A word is a maximal run of ASCII letters and digits and of any non-ASCII
characters; ASCII letters compare without case. Texts are read as their UTF-8
bytes, where every byte of a non-ASCII character is 0x80 or more, so word
borders need no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; one longer text is handled alone.
SLICE_BYTES = 2 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
    values[65:91] = values[97:123]
    word = np.zeros(256, bool)
    word[48:58] = word[65:91] = word[97:123] = word[128:] = True
    values[~word] = 0
    return values


BYTE_VALUES = _byte_values()
#: The inverse of ODD modulo 2**64.
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text"
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of bounded text size: (rows, bytes, offsets).

    Row i's text is bytes[offsets[i]:offsets[i + 1]]; a null text is empty.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(row, last - row), data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
            row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words, and the first word's index of every text.
    For every length in ``beginnings``, hashes of the words' first bytes follow."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[np.zeros(0, np.uint64)] * len(beginnings)
    values = BYTE_VALUES[data]
    inside = values != 0
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~new_text[:-1]
    after = np.concatenate((inside[1:], [False])) & ~new_text[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    powers = np.full(len(data) + 1, ODD, np.uint64)
    powers[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:-1])))
    powers[1:] = INVERSE
    shifts = np.cumprod(powers)[starts]
    hashes, *begun = [mixed((sums[stop] - sums[starts]) * shifts) for stop in (
        ends, *[np.minimum(starts + size, ends) for size in beginnings])]
    return hashes, np.searchsorted(starts, offsets), *begun


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words, by the first word's index. The
    caller leaves out those that reach into the next text."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * ODD + hashes[i:i + count]
    return mixed(out)
