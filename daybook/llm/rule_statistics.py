"""Statistics that quality rules judge texts by, computed for whole batches with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from daybook.llm.arrow_text import utf8
from daybook.llm.word_hashes import MULTIPLIER, hash_runs, hash_words, mix, run_starts

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"
#: Words in a row that count as repeated when they occur again in the same text.
REPEATED_RUN = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_echoes")


def _exact_values(separators: bytes) -> np.ndarray:
    """One 64-bit value for each byte, 0 for separators; both cases of a letter differ."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[list(separators)] = 0
    return values


WORD_BYTES, LINE_BYTES = _exact_values(SPACES), _exact_values(b"\n")


def _within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each stretch between offsets."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[offsets])


def _seen(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs again anywhere in its text, and whether it occurred before."""
    own = mix(keys + text.astype(np.uint64) * MULTIPLIER)
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    before = np.zeros(len(keys), bool)
    before[order[1:]] = same
    again = before.copy()
    again[order[:-1]] |= same
    return again, before


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text; NULL counts as empty.

    n_words: words between white space. word_chars: code points in them. n_symbols, n_capitals, n_marks: characters of
    SYMBOLS, of A-Z and of MARKS. n_lines: lines with a word, of which n_dup_lines equal an earlier line.
    n_repeat_words: words in runs of REPEATED_RUN words that occur twice or more in the text. n_echoes: words that
    follow themselves.
    """
    data, offsets = utf8(texts)
    found = hash_words(data, offsets, WORD_BYTES)
    counts = np.diff(found.first)

    starts, runs = run_starts(found.first, REPEATED_RUN)
    again, _ = _seen(hash_runs(found.hashes, starts, REPEATED_RUN), np.repeat(np.arange(len(runs)), runs))
    repeated = np.zeros(len(found.hashes) + REPEATED_RUN, bool)
    for k in range(REPEATED_RUN):
        repeated[starts[again] + k] = True

    lines = hash_words(data, offsets, LINE_BYTES)
    spoken = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    line_text = np.repeat(np.arange(len(texts)), np.diff(lines.first))[spoken]
    _, before = _seen(lines.hashes[spoken], line_text)

    echo = np.zeros(len(found.hashes), bool)
    echo[1:] = found.hashes[1:] == found.hashes[:-1]
    echo[found.first[:-1][counts > 0]] = False
    return {
        "n_words": counts,
        "word_chars": _within((WORD_BYTES[data] != 0) & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _within(np.isin(data, list(SYMBOLS)), offsets),
        "n_dup_lines": np.bincount(line_text[before], minlength=len(texts)),
        "n_repeat_words": _within(repeated, found.first),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_capitals": _within((data >= 65) & (data <= 90), offsets),
        "n_marks": _within(np.isin(data, list(MARKS)), offsets),
        "n_echoes": _within(echo, found.first),
    }
