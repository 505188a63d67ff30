"""Word positions and 64-bit hashes of whole texts, computed for many documents at once.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  These separators are single bytes in
UTF-8, so words are found on the raw bytes of an Arrow column.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class Words(NamedTuple):
    """The words of consecutive rows; row r owns words first[r] up to first[r + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; the table of the usual size is kept."""
    if n in _POWERS:
        return _POWERS[n]

    def table(base: int) -> np.ndarray:
        t = np.full(n, base, dtype=_U)
        t[0] = 1
        return np.cumprod(t)

    made = table(_BASE), table(pow(_BASE, -1, 1 << 64))
    if n == PIECE_BYTES:
        _POWERS[n] = made
    return made


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole rows of about ``size`` bytes.

    Yields (index of the first row, bytes, row offsets into them).  Nulls
    count as empty; a longer row makes a piece of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, side="right")) - 1)
        yield low, data[at[low]:at[high]], at[low:high + 1] - at[low]
        low = high


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Finds and hashes the words of each row; ``lower`` folds A-Z first."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none, none.astype(_U))
    if lower:
        data = _LOWER[data]
    solid = ~_GAP[data]
    cut = np.ones(n + 1, dtype=bool)  # before byte i begins a row or follows a gap
    np.logical_not(solid[:-1], out=cut[1:n])
    cut[offsets] = True
    start = np.flatnonzero(solid & cut[:n])
    stop = np.ones(n + 1, dtype=bool)
    np.logical_not(solid, out=stop[:n])
    stop[offsets] = True
    end = np.flatnonzero(solid & stop[1:]) + 1
    up, down = _powers(max(PIECE_BYTES, 1 << (n - 1).bit_length()))
    total = np.zeros(n + 1, dtype=_U)
    np.cumsum((data.astype(_U) + _U(1)) * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(np.searchsorted(start, offsets), start, end, hashes)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every k consecutive values."""
    if k == 1:
        return hashes
    half = k // 2
    left = runs(hashes, half)
    right = left if k == 2 * half else runs(hashes, k - half)
    n = max(0, len(hashes) - k + 1)
    return mix(left[:n] * _U(0xD6E8FEB86659FD93) + right[half:half + n])


def whole(first: np.ndarray, k: int) -> np.ndarray:
    """Indices of the words at which a run of k words of one row starts."""
    n = np.maximum(np.diff(first) - k + 1, 0)
    return np.repeat(first[:-1], n) + ranges(n)


def ranges(n: np.ndarray) -> np.ndarray:
    """0 up to n[0], 0 up to n[1] and so on, joined."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
