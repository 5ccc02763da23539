"""Anchors: one content-chosen place for every fixed-width window of a sequence.

A candidate anchor is a stretch ``[lo, hi)`` whose choice depends on nothing
outside it. Each window takes the best candidate that lies wholly inside, so
equal windows, wherever they occur, take equal anchors at equal offsets.
Neighbouring windows mostly share their anchor; a whole group of them then
travels as one row instead of one row per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class WindowGroups(NamedTuple):
    """Runs of consecutive window starts with one anchor each."""

    first: np.ndarray  # first window start
    last: np.ndarray  # last window start
    lo: np.ndarray  # the anchor's stretch
    hi: np.ndarray


def _better(rank: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The candidates of lower rank, the left ones where ranks are equal."""
    return np.where(rank[right] < rank[left], right, left)


def group_windows(bounds: np.ndarray, width: int, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> WindowGroups:
    """Group the windows of every document by their anchor.

    ``bounds`` are the documents' places in the sequence. ``lo`` and ``hi``
    never decrease; the lowest ``rank`` wins, then the leftmost. A window
    without a candidate inside is a group of its own, anchored on itself.
    """
    size = int(bounds[-1])
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    total = int(counts.sum())
    starts = np.arange(total) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    if not total:
        none = np.zeros(0, np.int64)
        return WindowGroups(none, none, none, none)
    # Candidates of the window at p: from the first with lo >= p to the last with hi <= p + width.
    begun = np.cumsum(np.bincount(np.maximum(lo, -1) + 1, minlength=size + 2))
    ended = np.cumsum(np.bincount(hi, minlength=size + 2))
    a, b = begun[starts], ended[starts + width]
    best = np.arange(len(rank))
    anchor = -1 - starts
    span, reach = b - a, 1
    while True:  # the best of 1, 2, 4, ... candidates; two of them cover any span
        picked = np.flatnonzero((span >= reach) & (span < 2 * reach))
        anchor[picked] = _better(rank, best[a[picked]], best[b[picked] - reach])
        if not (span >= 2 * reach).any():
            break
        best = _better(rank, best[:-reach], best[reach:])
        reach *= 2
    cut = np.ones(total, bool)
    cut[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(cut)
    first, last = starts[heads], starts[np.append(heads[1:], total) - 1]
    chosen = anchor[heads]
    own = chosen < 0
    chosen = np.where(own, 0, chosen)
    return WindowGroups(
        first,
        last,
        np.where(own, first, lo[chosen] if len(lo) else 0),
        np.where(own, first + width, hi[chosen] if len(hi) else 0),
    )
