"""Packs sorted or small numbers into bytes that compress well, and cuts arrays by bucket.

Shuffling one row per word would cost far more than the hashes themselves,
so tasks send the values for one bucket together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SCHEMA = "bucket int, chunk long, kind string, a binary, b binary, c binary"


def pack(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the upper bytes of small numbers form runs of zeros."""
    width = values.dtype.itemsize
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T).tobytes()


def unpack(data: bytes, dtype: type = np.uint32) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def pack_steps(values: np.ndarray) -> bytes:
    """As :func:`pack` on the differences of neighbours, for values that mostly rise slowly."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_steps(data: bytes, dtype: type = np.uint32) -> np.ndarray:
    return np.cumsum(unpack(data, dtype), dtype=dtype)


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, indices of its entries in their order)."""
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, at[1:]))
