"""Vectorised pair counting inside one stateful group (numpy), used by the trade streams.

A group is bounded by construction: one account and symbol within one time
bin, or one symbol within one 30-second slot.  Nothing here loops over
pairs; counts come from sorting and binary search.
"""

from __future__ import annotations

import numpy as np


def _group_ids(*keys: np.ndarray) -> np.ndarray:
    if not keys:
        return None
    if len(keys) == 1:
        return np.unique(keys[0], return_inverse=True)[1].astype(np.int64)
    stacked = np.stack([k.astype(np.int64) for k in keys], axis=1)
    return np.unique(stacked, axis=0, return_inverse=True)[1].reshape(-1).astype(np.int64)


def _after_in_band(t: np.ndarray, tie: np.ndarray, band: int, groups: np.ndarray | None) -> np.ndarray:
    """For each row, rows of its group that come after it in (t, tie) order with t <= t_row + band."""
    n = len(t)
    g = np.zeros(n, dtype=np.int64) if groups is None else groups
    order = np.lexsort((tie, t, g))
    # Ranks of the times and of the ends of their bands, so that group and time fit one number.
    ranks = np.unique(np.concatenate([t, t + band]), return_inverse=True)[1]
    start = g[order] * (2 * n)
    upper = np.searchsorted(start + ranks[:n][order], start + ranks[n:][order], side="right")
    out = np.empty(n, dtype=np.int64)
    out[order] = upper - np.arange(1, n + 1)
    return out


def band_pairs_from_anchors(t: np.ndarray, tie: np.ndarray, action: np.ndarray, pos: np.ndarray,
                            anchor: np.ndarray, band: int) -> int:
    """Pairs {x, y} with x an anchor, x before y in (t, tie) order, t_y - t_x <= band,
    different ``action`` and different ``pos``.
    """
    if len(t) < 2 or not anchor.any():
        return 0
    partners = (_after_in_band(t, tie, band, None)
                - _after_in_band(t, tie, band, _group_ids(action))
                - _after_in_band(t, tie, band, _group_ids(pos))
                + _after_in_band(t, tie, band, _group_ids(action, pos)))
    return int(partners[anchor].sum())


def opposite_counts(logins: np.ndarray, actions: np.ndarray, threshold: int, min_heavy: int) -> dict:
    """Matches per login pair within one slot, for pairs whose totals could beat ``threshold``.

    Returns {(login1, login2): matches} with login1 < login2 and matches =
    N1 * N2 - sum over actions of n1(a) * n2(a).  Only pairs with a heavy
    login (total >= ``min_heavy``) and N1 * N2 > threshold are evaluated.
    """
    if len(logins) == 0:
        return {}
    ul, li = np.unique(logins, return_inverse=True)
    ua, ai = np.unique(actions, return_inverse=True)
    m = np.zeros((len(ul), len(ua)), dtype=np.int64)
    np.add.at(m, (li, ai), 1)
    tot = m.sum(axis=1)
    out = {}
    for h in np.nonzero(tot >= min_heavy)[0]:
        cand = np.nonzero((tot * tot[h] > threshold) & (np.arange(len(ul)) != h))[0]
        cand = cand[(tot[cand] < min_heavy) | (cand > h)]
        if len(cand) == 0:
            continue
        counts = tot[h] * tot[cand] - m[cand] @ m[h]
        for c, k in zip(cand, counts):
            a, b = (ul[h], ul[c]) if ul[h] < ul[c] else (ul[c], ul[h])
            out[(int(a), int(b))] = int(k)
    return out


def band_pairs_per_cell(cell: np.ndarray, t: np.ndarray, tie: np.ndarray, action: np.ndarray, pos: np.ndarray,
                        anchor: np.ndarray, band: int) -> np.ndarray:
    """:func:`band_pairs_from_anchors` for many disjoint cells at once; returns one total per cell id.

    ``cell`` holds ids 0..C-1; pairs never cross cells.
    """
    n_cells = int(cell.max()) + 1 if len(cell) else 0
    if len(t) < 2 or not anchor.any():
        return np.zeros(n_cells, dtype=np.int64)
    partners = (_after_in_band(t, tie, band, _group_ids(cell))
                - _after_in_band(t, tie, band, _group_ids(cell, action))
                - _after_in_band(t, tie, band, _group_ids(cell, pos))
                + _after_in_band(t, tie, band, _group_ids(cell, action, pos)))
    return np.bincount(cell[anchor], weights=partners[anchor], minlength=n_cells).astype(np.int64)
