"""Anchors: places in byte strings that equal surroundings always choose alike.

Of every window of ``length`` bytes, the short string with the smallest hash is an anchor.
Two equal windows therefore share an anchor at the same place, and joining anchors finds every
repeat of ``length`` bytes while only a few places of each text take part.
"""

from __future__ import annotations

import numpy as np

from tidepool.llm.text_arrays import rolling_sums, span_hashes

SEED = 32  # bytes of an anchor


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of each window, in a few passes over the whole array."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - width + span], values[width - span:]) if span < width else values


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, sums: np.ndarray | None = None):
    """Places and hashes of the anchors of all texts. ``data`` holds the texts in a row; windows
    do not reach from one text into the next."""
    width = length - SEED + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = rolling_sums(data) if sums is None else sums
    starts = np.arange(len(data) - SEED + 1)
    hashes = span_hashes(sums, starts, starts + SEED)
    lowest = _sliding(np.minimum, hashes, width)
    inside = np.ones(len(lowest), bool)
    for end in offsets[1:-1].tolist():  # windows that cross into the next text choose nothing
        inside[max(end - length + 1, 0):end] = False
    lowest[~inside] = 0
    nothing = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate((nothing, lowest, nothing)), width) >= hashes
    places = np.flatnonzero(chosen)
    return places, hashes[places]
