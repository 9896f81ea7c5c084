"""CRC-32C checksums of many byte strings at once, in the masked form that record files use."""

from __future__ import annotations

from functools import cache

import numpy as np

_POLYNOMIAL = 0x82F63B78
_U = np.uint32


def _apply(tables: tuple[np.ndarray, np.ndarray], state: np.ndarray) -> np.ndarray:
    return tables[0][state & _U(0xFFFF)] ^ tables[1][state >> _U(16)]


@cache
def _after_zeros(level: int) -> tuple[np.ndarray, np.ndarray]:
    """What 2 ** level pairs of zero bytes make of a checksum, by its lower and its upper half."""
    halves = np.arange(1 << 16, dtype=_U)
    if level:
        before = _after_zeros(level - 1)
        return tuple(_apply(before, _apply(before, x)) for x in (halves, halves << _U(16)))
    out = []
    for state in (halves, halves << _U(16)):
        for _ in range(16):
            state = (state >> _U(1)) ^ np.where(state & _U(1), _U(_POLYNOMIAL), _U(0))
        out.append(state)
    return tuple(out)


def masked_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of the units ``starts`` to ``ends`` of ``data``, which has two bytes in each unit.

    No string may be empty. Strings of similar length are padded in front to a power of two, and
    checksums of neighbouring parts are joined until one is left: the register is linear, so zeros in front
    change nothing.
    """
    out = np.zeros(len(starts), dtype=_U)
    sizes = ends - starts
    levels = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for level in np.unique(levels):
        rows = np.flatnonzero(levels == level)
        width = 1 << int(level)
        for part in np.array_split(rows, max(1, len(rows) * width >> 22)):
            padding = width - sizes[part]
            at = starts[part, None] - padding[:, None] + np.arange(width)
            units = np.where(at >= starts[part, None], data[np.maximum(at, 0)], 0).astype(_U)
            if not level:  # the register starts with all bits set
                state = _apply(_after_zeros(0), units ^ _U(0xFFFFFFFF))
            else:
                for k in (0, 1):
                    units[np.arange(len(part)), padding + k] ^= _U(0xFFFF)
                state = _after_zeros(0)[0][units]
            for joined in range(int(level)):
                state = _apply(_after_zeros(joined), state[:, 0::2]) ^ state[:, 1::2]
            out[part] = state[:, 0] ^ _U(0xFFFFFFFF)
    return ((out >> _U(15)) | (out << _U(17))) + _U(0xA282EAD8)
