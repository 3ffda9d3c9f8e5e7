"""Runs of fixed-length byte windows that share one content-defined anchor.

Every window of ``depth`` bytes holds an anchor: the short byte string inside
it with the smallest hash, the leftmost of equals.  Equal windows have equal
anchors at equal places, wherever they stand, and neighbouring windows mostly
share theirs, so a document becomes a short list of runs instead of one row
for each byte.
"""

from __future__ import annotations

import numpy as np

from postpulse.llm.shingles import _BYTE_BITS, mix, powers

_PLACE = np.uint64((1 << 28) - 1)


class HashedText:
    """Prefix sums of a piece of text, for the hash of any of its substrings."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_BITS[data] * powers(1, len(data)), out=self.sums[1:])
        self.back = powers(-1, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values (len(values) - width + 1 of them)."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchor_runs(data: np.ndarray, offsets: np.ndarray, depth: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: row, first and last window start, hash of the anchor and of the whole span.

    Starts count from the row's first byte.  The span hash also covers the
    anchor's place, so two runs with one span hash hold the same windows.
    """
    width = depth - anchor + 1
    if len(data) < depth:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "last")} | {
            k: np.zeros(0, np.uint64) for k in ("anchor", "span")}
    text = HashedText(data)
    at = np.arange(len(data) - anchor + 1)
    grams = text.of(at, at + anchor)
    place = sliding_minimum((grams & ~_PLACE) | at.astype(np.uint64), width) & _PLACE
    sizes = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= depth
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - depth + 1, -1)
    inside = np.cumsum(inside)[:len(place)] > 0
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    first = np.flatnonzero(new)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new[1:]
    last = np.flatnonzero(ends)
    spot = place[first].astype(np.int64)
    row = np.searchsorted(offsets, first, "right") - 1
    span = mix(text.of(first, last + depth) + (spot - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + (last - first).astype(np.uint64))
    return {"row": row, "first": first - offsets[row], "last": last - offsets[row], "anchor": grams[spot], "span": span}
