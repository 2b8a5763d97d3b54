"""Find benchmark passages in documents with Wu-Manber search over words.

Every window of 13 consecutive words of a benchmark item is a pattern; an item with fewer words is one
pattern. The search looks at the last two words of a candidate window. A shift table says how far
the window can move before any pattern could end there, so clean text is read in long steps. Where the
shift is zero, the hash of the whole window selects the patterns of its bucket, and comparing the words
themselves confirms the occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from daybook.llm.arrow_text import free_name, utf8, with_results
from daybook.llm.word_hashes import MULTIPLIER, Words, byte_values, hash_runs, hash_words, mix, run_starts

WINDOW_WORDS = 13
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Benchmark text that one table may hold. A larger benchmark is searched in several tables. A table takes
#: about six times its text in memory, and twice that while it is built.
TABLE_BYTES = 16 << 20
STRIDE = 256
SHIFT_BITS = 20

RESULT = StructType([
    StructField("n_words", LongType()),
    StructField("hit_starts", ArrayType(LongType())),
    StructField("hit_ends", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
])


class Patterns(NamedTuple):
    """The distinct windows of one length in words, sorted by hash."""

    length: int
    shift: np.ndarray
    hashes: np.ndarray
    #: First word of one occurrence of each window in the items.
    starts: np.ndarray
    #: Window k stands in the items numbered holders[bounds[k] : bounds[k + 1]].
    bounds: np.ndarray
    holders: np.ndarray


class Table(NamedTuple):
    """Benchmark items: their ids, all their text with the bounds of its words, and the windows to find."""

    ids: list[str | None]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    patterns: list[Patterns]


def _fold(data: np.ndarray) -> bytes:
    return data.tobytes().lower()  # of bytes: A-Z only


def _spell(source: Table | Words, data: np.ndarray, start: int, length: int) -> list[bytes]:
    """The folded words of a window."""
    own = slice(start, start + length)
    return [_fold(data[a:b]) for a, b in zip(source.starts[own].tolist(), source.ends[own].tolist(), strict=True)]


def _block(hashes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Entry of the shift table for the `size` words that end with word number `last`."""
    key = hashes[last] if size == 1 else hashes[last - 1] * MULTIPLIER + hashes[last]
    return (mix(key) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def build_table(ids: list[str | None], texts: pa.Array, window: int = WINDOW_WORDS) -> Table:
    """The windows of all items, grouped by length in words."""
    data, offsets = utf8(texts)
    words = hash_words(data, offsets, byte_values(SEPARATORS))
    sizes = np.minimum(np.diff(words.first), window)
    patterns = [_patterns(words, np.where(sizes == length, np.diff(words.first), 0), int(length)) for length in np.unique(sizes[sizes > 0])]
    return Table(ids, data, words.starts.astype(np.int32), words.ends.astype(np.int32), patterns)


def _patterns(words: Words, sizes: np.ndarray, length: int) -> Patterns:
    """All windows of `length` words in the texts whose number of words is given, and not 0."""
    counts = np.maximum(sizes - length + 1, 0)
    owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    starts = (np.arange(len(owners)) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)).astype(np.int32)
    hashes = hash_runs(words.hashes, starts, length)
    order = np.lexsort((owners, hashes))
    hashes, owners, starts = hashes[order], owners[order], starts[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    held = new | np.concatenate([[True], owners[1:] != owners[:-1]])  # an item that repeats a window holds it once
    new, hashes, owners, starts = new[held], hashes[held], owners[held], starts[held]
    at = np.flatnonzero(new)
    block = min(2, length)
    shift = np.full(1 << SHIFT_BITS, length - block + 1, np.int8 if length < 128 else np.int64)
    for last in range(block - 1, length):  # later blocks allow smaller shifts, and overwrite
        shift[_block(words.hashes, starts[at] + last, block)] = length - 1 - last
    return Patterns(length, shift, hashes[at], starts[at], np.append(at, len(new)).astype(np.int32), owners)


def candidates(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows whose final block and whole hash fit a pattern, and the patterns' numbers.

    All texts are searched in step: each stretch of up to STRIDE window ends has its own cursor.
    """
    _, counts = run_starts(words.first, patterns.length)
    stretches = -(-counts // STRIDE)
    text = np.repeat(np.arange(len(counts)), stretches)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    cursor = words.first[text] + patterns.length - 1 + nth * STRIDE
    limit = np.minimum(cursor + STRIDE, words.first[text + 1])
    found = []
    while len(cursor):
        shift = patterns.shift[_block(words.hashes, cursor, min(2, patterns.length))]
        found.append(cursor[shift == 0])
        cursor = cursor + np.maximum(shift, 1)
        going = cursor < limit
        cursor, limit = cursor[going], limit[going]
    starts = np.sort(np.concatenate(found)) - patterns.length + 1 if found else np.empty(0, np.int64)
    hashes = hash_runs(words.hashes, starts, patterns.length)
    at = np.minimum(np.searchsorted(patterns.hashes, hashes), len(patterns.hashes) - 1)
    fits = patterns.hashes[at] == hashes
    return starts[fits], at[fits]


def search(texts: pa.Array, table: Table, values: np.ndarray) -> list[pa.Array]:
    """Fields of RESULT for each text."""
    data, offsets = utf8(texts)
    words = hash_words(data, offsets, values)
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set[int]] = defaultdict(set)
    for patterns in table.patterns:
        starts, numbers = candidates(words, patterns)
        owners = np.searchsorted(words.first, starts, "right") - 1
        for start, number, owner in zip(starts.tolist(), numbers.tolist(), owners.tolist(), strict=True):
            if _spell(words, data, start, patterns.length) == _spell(table, table.data, patterns.starts[number], patterns.length):
                items[owner].update(patterns.holders[patterns.bounds[number] : patterns.bounds[number + 1]].tolist())
                start -= int(words.first[owner])
                spans[owner].append((start, start + patterns.length))
    named = [sorted({table.ids[k] for k in items.get(i, ())} - {None}) for i in range(len(texts))]
    merged = [_merge(spans.get(i, ())) for i in range(len(texts))]
    return [
        pa.array(np.diff(words.first)),
        pa.array([[a for a, _ in m] for m in merged], pa.list_(pa.int64())),
        pa.array([[b for _, b in m] for m in merged], pa.list_(pa.int64())),
        pa.array(named, pa.list_(pa.string())),
    ]


def _merge(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", name: str = "contamination", window: int = WINDOW_WORDS,
                        table_bytes: int = TABLE_BYTES) -> DataFrame:
    """docs plus a struct column `name`: n_words, n_hit, items, contaminated.

    n_hit counts the words inside any occurrence of a benchmark window, items holds the ids of the items
    with an occurring window, sorted as strings, and contaminated is true if at least one word in
    twenty is hit. The whole text counts, whatever its length. A NULL or empty text has no words and is
    clean, and so is every text if the benchmark is empty. Items without words match nothing; an item
    without an id marks words but is not listed. Repeated rows get equal results. `name` must be free in
    docs; all other columns pass through.

    The benchmark's size is measured first. Tables of up to `table_bytes` of item text are broadcast; a
    larger benchmark takes several tables, which search the documents one after the other.
    """
    if name.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"docs already has a column {name}")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // table_bytes) + 1
    values, out, parts = byte_values(SEPARATORS), docs, []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        texts = pa.concat_arrays([pa.array([], own["text"].type), *own["text"].chunks])
        table = docs.sparkSession.sparkContext.broadcast(build_table(own["id"].to_pylist(), texts, window))
        parts.append(free_name(out, f"search_{block}"))
        out = with_results(out, text, RESULT, parts[-1], lambda texts, table=table: search(texts, table.value, values))
    hit = F.size(F.array_distinct(F.flatten(F.array(*(_hit_words(p) for p in parts))))) if blocks > 1 else _span_length(parts[0])
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in parts)))))
    words, hit = F.col(parts[0])["n_words"], hit.cast("long")
    return out.withColumn(name, F.struct(words.alias("n_words"), hit.alias("n_hit"), items.alias("items"),
                                         ((hit > 0) & (20 * hit >= words)).alias("contaminated"))).drop(*parts)


def _span_length(part: str):
    lengths = F.zip_with(F.col(part)["hit_starts"], F.col(part)["hit_ends"], lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def _hit_words(part: str):
    return F.flatten(F.zip_with(F.col(part)["hit_starts"], F.col(part)["hit_ends"], lambda a, b: F.sequence(a, b - 1)))
