"""Vectorised word and shingle hashing of whole Arrow batches of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z are lower-cased first.  Hashes are
64 bits wide and the same on every machine, so they can be compared across
tasks.  Work goes through each batch in pieces of a few megabytes; a document
is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time (a longer document is hashed alone).
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
#: A random odd number for each byte value; in words, capitals count as small letters.
_BYTE_BITS = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BITS = _BYTE_BITS.copy()
_LOWER_BITS[65:91] = _BYTE_BITS[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every byte of ASCII that is no letter; bytes of other scripts count as letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_PLACE_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``sign`` 1) or of its inverse (-1), modulo 2^64."""
    if len(_powers[sign]) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), pow(_BASE, sign, 1 << 64), np.uint64)
        factors[0] = 1
        _powers[sign] = np.cumprod(factors, dtype=np.uint64)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row count, bytes, row offsets) of successive pieces; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, last - first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a piece, and the words' offsets by row; ``gaps`` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~gaps[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = word[inner]
    closes = np.zeros(len(data), bool)
    closes[:-1] = word[:-1] & (~word[1:] | opens[1:])
    closes[-1] = word[-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER_BITS[data] * powers(1, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(-1, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and the shingles' offsets by row.

    A row with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, counts > 0)
    out_offsets = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k:k + len(words)] * _PLACE_FACTORS[k]
    keep = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n)
    shingles = total[keep]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[row]:offsets[row + 1]]
        shingles[out_offsets[row]] = np.sum(own * _PLACE_FACTORS[:len(own)]) + np.uint64(len(own))
    return mix(shingles), out_offsets


def shingle_pieces(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row count, shingle hashes, offsets by row) of successive pieces."""
    for first, rows, data, offsets in text_pieces(texts):
        yield first, rows, *shingle_hashes(*word_hashes(data, offsets), size)


def signatures(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature (``coordinates`` 64-bit minima) of each row that has shingles."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, coordinates, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), coordinates), np.uint64)
    for k in range(coordinates if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(shingles * factors[k], starts)
    return out
