"""CRC-32 of very many short byte spans at once, with numpy.

Apart from a constant for its length, the CRC of a span is the exclusive or of
what each of its bytes contributes, and that depends only on the byte and on its
distance from the span's end. So one table look-up per byte and one ``reduceat``
give the checksums of all words of a text.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
#: Bytes of a block. Longer spans are folded from several blocks.
BLOCK = 64
ALL_ONES = np.uint32(0xFFFFFFFF)


def _contributions() -> np.ndarray:
    """What a byte adds to the CRC, by its distance from the end."""
    after = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        after = after >> 1 ^ (after & 1) * np.uint32(POLYNOMIAL)
    rows = [after]
    for _ in range(BLOCK - 1):
        rows.append(rows[-1] >> 8 ^ after[rows[-1] & 0xFF])
    return np.stack(rows)


CONTRIBUTIONS = _contributions()


def _through(step: np.ndarray, values: np.ndarray) -> np.ndarray:
    return step[0][values & 0xFF] ^ step[1][values >> 8 & 0xFF] ^ step[2][values >> 16 & 0xFF] ^ step[3][values >> 24]


def _steps() -> list[np.ndarray]:
    """Tables that move a register past 1, 2, 4, ... zero bytes."""
    parts = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    steps = [parts >> 8 ^ CONTRIBUTIONS[0][parts & 0xFF]]
    for _ in range(31):
        steps.append(_through(steps[-1], steps[-1]))
    return steps


STEPS = _steps()


def moved(values: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """CRC registers after ``zeros`` further zero bytes."""
    values = values.copy()
    for bit in range(int(zeros.max(initial=0)).bit_length()):
        at = np.flatnonzero(zeros >> bit & 1)
        values[at] = _through(STEPS[bit], values[at])
    return values


LENGTH_CONSTANTS = moved(np.full(BLOCK + 1, ALL_ONES), np.arange(BLOCK + 1)) ^ ALL_ONES


def length_constants(lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of as many zero bytes."""
    constants = LENGTH_CONSTANTS[np.minimum(lengths, BLOCK)]
    long = np.flatnonzero(lengths > BLOCK)
    constants[long] = moved(np.full(len(long), ALL_ONES), lengths[long]) ^ ALL_ONES
    return constants


def span_registers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The part of each span's CRC-32 that its bytes give; no span is empty.
    With ``length_constants`` of its length it is the whole CRC-32."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-(ends - starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    left = np.repeat(first + blocks, blocks) - 1 - np.arange(blocks.sum())  # blocks after this one
    stop = np.repeat(ends, blocks) - left * BLOCK
    start = np.maximum(np.repeat(starts, blocks), stop - BLOCK)
    sizes = stop - start
    begun = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(start - begun, sizes)
    values = np.bitwise_xor.reduceat(CONTRIBUTIONS[np.repeat(stop, sizes) - 1 - at, data[at]], begun)
    return np.bitwise_xor.reduceat(moved(values, left * BLOCK), first)


def joined_registers(before: np.ndarray, word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Registers of spans followed by one space and a word of ``lengths`` bytes."""
    space = np.full(len(word), CONTRIBUTIONS[0][32])
    return moved(before, lengths + 1) ^ moved(space, lengths) ^ word
