"""64-bit hashes of the words of UTF-8 texts, computed for whole batches with numpy.

Words are split at single-byte separators, so working on bytes is exact. A word's hash is a polynomial
of its bytes modulo 2**64, taken as the difference of two running sums, then mixed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WINDOW = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts: byte positions, hashes, and the number of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_values(separators: bytes) -> np.ndarray:
    """One 64-bit value for each byte: 0 for separators, the same for both cases of A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over the whole word (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSES = _powers(MULTIPLIER, WINDOW), _powers(INVERSE, WINDOW)


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; memory beyond the result is bounded by WINDOW.

    Only a single word longer than WINDOW needs more.
    """
    parts, at, bounds = [], 0, np.unique(offsets)
    while at < len(data):
        stop = min(at + WINDOW, len(data))
        if stop < len(data):
            text_end = bounds[np.searchsorted(bounds, stop, "right") - 1]
            if text_end > at:
                stop = int(text_end)
            else:  # inside a long text: cut after its last separator
                gaps = np.flatnonzero(values[data[at:stop]] == 0)
                if len(gaps):
                    stop = at + int(gaps[-1]) + 1
                else:
                    end = int(bounds[np.searchsorted(bounds, at, "right")])
                    gaps = np.flatnonzero(values[data[at:end]] == 0)
                    stop = at + int(gaps[0]) + 1 if len(gaps) else end
        inside = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, stop, "left")] - at
        parts.append([at, *_window(data[at:stop], inside, values)])
        at = stop
    if not parts:
        none = np.empty(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    starts = np.concatenate([p[1] + p[0] for p in parts])
    ends = np.concatenate([p[2] + p[0] for p in parts])
    return Words(starts, ends, np.concatenate([p[3] for p in parts]), np.searchsorted(starts, offsets, "left"))


def _window(data: np.ndarray, inside: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    v = values[data]
    word = v != 0
    edge = np.empty(len(v) + 1, bool)
    edge[1:-1] = word[1:] & ~word[:-1]
    edge[0], edge[-1] = word[0], False
    edge[inside] = word[inside]
    starts = np.flatnonzero(edge)
    edge[1:-1] = word[:-1] & ~word[1:]
    edge[0], edge[-1] = False, word[-1]
    edge[inside] = word[inside - 1]
    ends = np.flatnonzero(edge)
    powers, inverses = (_POWERS, _INVERSES) if len(v) <= WINDOW else (_powers(MULTIPLIER, len(v)), _powers(INVERSE, len(v)))
    sums = np.zeros(len(v) + 1, np.uint64)
    np.cumsum(v * powers[: len(v)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * inverses[starts])


def hash_runs(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` words beginning at the word numbers `starts`."""
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total = total * MULTIPLIER + hashes[starts + k]
    return mix(total)


def run_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of `length` words within one text, and the number of runs of each text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts), counts
