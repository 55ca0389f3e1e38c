"""Word shingles of a text as sets of 64-bit numbers, and fast similarity sketches of such sets."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal numbers stay equal, different ones differ."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct shingles of a whole text, A-Z lower-cased, words cut at ASCII white space.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_each, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = scramble(mixed * _ODD[0] + hashes[i:len(words) - size + 1 + i])
    return np.unique(mixed)


def similarity_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch: one value per bin; two sets agree in a bin as often as they are similar.

    In every round each item falls into one bin by a fresh hash, and a bin keeps the smallest
    value of the first round that reached it.  After ``bins`` rounds, round ``bins + i`` puts all
    items into bin ``i``, so that every bin of a non-empty set is filled.
    """
    sketch = np.full(bins, np.iinfo(np.uint64).max)
    empty, start = np.iinfo(np.uint64).max, 0
    while start < bins and (sketch == empty).any():
        rounds = np.arange(start, min(bins, start + max(1, 4 * bins // len(items))), dtype=np.uint64)
        hashes = scramble(items[None, :] + (rounds[:, None] + np.uint64(1)) * _ODD[0])
        values = rounds[:, None] << np.uint64(48) | hashes >> np.uint64(16)
        np.minimum.at(sketch, (hashes % np.uint64(bins)).astype(np.int64).ravel(), values.ravel())
        start = int(rounds[-1]) + 1
    left = np.flatnonzero(sketch == empty)
    if len(left):
        turns = (left + bins + 1).astype(np.uint64)
        sketch[left] = scramble(items[None, :] + turns[:, None] * _ODD[0]).min(axis=1) | np.uint64(1 << 63)
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One number per band of the sketch, equal only for equal bands at the same place."""
    rows = sketch.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _ODD[1]
    for i in range(rows.shape[1]):
        keys = scramble(keys * _ODD[2] + rows[:, i])
    return keys
