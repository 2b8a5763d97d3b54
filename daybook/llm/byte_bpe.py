"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split by a pattern, and each piece is encoded on its own. The pieces that are new to a task are
encoded together: pieces of similar length are the rows of a padded matrix of token ids. In each round
every row finds its leftmost pair of lowest rank through a hash table of pairs, merges it, and closes the
gap; rows without a pair left are done. Known pieces come from a cache of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from daybook.llm.arrow_text import with_results

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
#: Longer pieces, such as a long run of one sign, are merged one by one with a heap. A matrix row would need
#: as many rounds as the piece has bytes.
LONGEST_ROW = 256
MATRIX_CELLS = 1 << 19
NONE = np.int32(1 << 30)
HASH = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Bytes of each id, ids of single bytes, and an open-addressing hash table from pairs to ranks."""

    tokens: list[bytes]
    single: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    bits: int
    probes: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: on each line a token in Base64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    pairs = {}
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            left, right = ranks.get(token[:k]), ranks.get(token[k:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
    values = np.fromiter(pairs.values(), np.int32, len(pairs))
    bits = max(4, int(len(pairs) * 4).bit_length())
    table, held = np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, NONE, np.int32)
    slots, probes = (keys * HASH >> np.uint64(64 - bits)).astype(np.int64), 0
    left = np.arange(len(keys))
    while len(left):  # place what finds its slot free, and move the others one slot on
        probes += 1
        free = left[table[slots[left]] == ~np.uint64(0)]
        _, once = np.unique(slots[free], return_index=True)
        table[slots[free[once]]], held[slots[free[once]]] = keys[free[once]], values[free[once]]
        left = left[table[slots[left]] != keys[left]]
        slots[left] = (slots[left] + 1) & ((1 << bits) - 1)
    return Vocabulary(tokens, single, table, held, bits, probes)


def pair_ranks(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Rank of each pair of ids; NONE if it is not a token, or if an id is padding (below 0)."""
    keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
    slots = (keys * HASH >> np.uint64(64 - vocabulary.bits)).astype(np.int64)
    ranks = np.full(len(keys), NONE, np.int32)
    open_ = np.flatnonzero((left >= 0) & (right >= 0))
    for _ in range(vocabulary.probes):
        at = slots[open_]
        held = vocabulary.keys[at]
        same = held == keys[open_]
        ranks[open_[same]] = vocabulary.ranks[at[same]]
        open_ = open_[~same & (held != ~np.uint64(0))]
        if not len(open_):
            break
        slots[open_] = (slots[open_] + 1) & ((1 << vocabulary.bits) - 1)
    return ranks


def _merge_rows(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each piece as little-endian 32-bit integers; no piece is longer than LONGEST_ROW."""
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max()) + 1
    ids = np.full((len(pieces), width), -1, np.int32)
    ids[np.arange(width) < lengths[:, None]] = vocabulary.single[np.frombuffer(b"".join(pieces), np.uint8)]
    ranks = np.full((len(pieces), width), NONE, np.int32)
    ranks[:, :-1] = pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel(), vocabulary).reshape(len(pieces), -1)
    rows, out = np.arange(len(pieces)), [b""] * len(pieces)
    columns = np.arange(width)
    while len(rows):
        at = ranks.argmin(axis=1)
        here = np.arange(len(rows))
        best = ranks[here, at]
        done = best == NONE
        if done.any():
            for k in np.flatnonzero(done).tolist():
                out[rows[k]] = ids[k, : lengths[k]].tobytes()
            going = ~done
            rows, ids, ranks, lengths, at, best = rows[going], ids[going], ranks[going], lengths[going], at[going], best[going]
            if not len(rows):
                break
            width = int(lengths.max()) + 1
            ids, ranks, columns, here = ids[:, :width], ranks[:, :width], columns[:width], np.arange(len(rows))
        # Close the gap: what stands right of the merged pair moves one place to the left.
        ids[here, at] = best
        moved = columns[:-1] > at[:, None]
        ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
        ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
        ids[:, -1], ranks[:, -1] = -1, NONE
        lengths = lengths - 1
        before = np.maximum(at - 1, 0)
        fresh = pair_ranks(np.concatenate([ids[here, at], ids[here, before]]), np.concatenate([ids[here, at + 1], ids[here, before + 1]]), vocabulary)
        ranks[here, before] = fresh[len(rows) :]
        ranks[here, at] = fresh[: len(rows)]
    return out


def _merge_long(piece: bytes, vocabulary: Vocabulary) -> bytes:
    """The same merges for one long piece, with a heap of its pairs."""
    ids = vocabulary.single[np.frombuffer(piece, np.uint8)]
    following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    first = pair_ranks(ids[:-1], ids[1:], vocabulary)
    heap = [(int(first[k]), k) for k in np.flatnonzero(first != NONE).tolist()]
    heapq.heapify(heap)
    ids, now = ids.tolist(), first.tolist() + [int(NONE)]
    known: dict[tuple[int, int], int] = {}

    def rank(left: int, right: int) -> int:
        if (left, right) not in known:
            known[left, right] = int(pair_ranks(np.array([left]), np.array([right]), vocabulary)[0])
        return known[left, right]

    while heap:
        best, k = heapq.heappop(heap)
        if now[k] != best:
            continue
        gone = following[k]
        ids[k], ids[gone], now[gone] = best, -1, -1
        following[k] = following[gone]
        if following[k] < len(ids):
            before[following[k]] = k
        for at in (k, before[k]):
            if at >= 0:
                now[at] = rank(ids[at], ids[following[at]]) if following[at] < len(ids) else int(NONE)
                if now[at] != NONE:
                    heapq.heappush(heap, (now[at], at))
    return np.array([i for i in ids if i >= 0], np.int32).tobytes()


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each non-empty piece as little-endian 32-bit integers."""
    out = [b""] * len(pieces)
    order = sorted(range(len(pieces)), key=lambda k: len(pieces[k]))
    at = 0
    while at < len(order):
        longest = len(pieces[order[at]])
        if longest > LONGEST_ROW:
            out[order[at]] = _merge_long(pieces[order[at]], vocabulary)
            at += 1
            continue
        stop = at + 1
        most = min(LONGEST_ROW, longest + 2 + longest // 4)  # a bucket of similar lengths
        while stop < len(order) and len(pieces[order[stop]]) <= most and (stop - at) * most < MATRIX_CELLS:
            stop += 1
        for k, ids in zip(order[at:stop], _merge_rows([pieces[k] for k in order[at:stop]], vocabulary), strict=True):
            out[k] = ids
        at = stop
    return out


def _latin_split() -> re.Pattern:
    """PATTERN for texts of code points below 256, with its classes spelled out for the faster engine.

    Words come first, which changes nothing, because no other branch begins like them.
    """
    letters, digits = ("".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i))[0] == kind) for kind in "LN")
    space = "\\t-\\r \x85\xa0"
    return re.compile(f" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{digits}]+| ?[^{space}{letters}{digits}]+|[{space}]+(?![^{space}])|[{space}]+")


class Encoder:
    """Encodes texts, and keeps the ids of up to CACHED_PIECES pieces for the next ones."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary, self.cache = vocabulary, {}
        self.any_split = regex.compile(pattern).findall
        self.latin_split = _latin_split().findall if pattern == PATTERN else self.any_split

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_split(text)
        return self.latin_split(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for NULL."""
        split = [self.split(t) if t else [] for t in texts]
        new = list({p for pieces in split for p in pieces if p not in self.cache})
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache = {}
            new = list({p for pieces in split for p in pieces})
        self.cache.update(zip(new, encode_pieces([p.encode() for p in new], self.vocabulary), strict=True))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<i4").tolist()))


_ENCODERS: dict[object, Encoder] = {}


def _encoder(vocabulary, pattern: str) -> Encoder:
    """This process's encoder; tasks that share a worker share its cache."""
    key = (vocabulary._jbroadcast.id() if getattr(vocabulary, "_jbroadcast", None) else id(vocabulary), pattern)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary.value, pattern)
    return _ENCODERS[key]


ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _broadcast(spark: SparkSession, path: str):
    return spark.sparkContext.broadcast(read_vocabulary(path))


def encode_texts(docs: DataFrame, path: str, text: str = "text", name: str = "encoded", pattern: str = PATTERN) -> DataFrame:
    """docs plus a struct column `name`: n_tokens, and ids as little-endian 32-bit integers.

    Whole texts are encoded, of any length, without special tokens. A NULL or empty text has no tokens.
    Repeated rows get equal ids. `name` must be free in docs; all other columns pass through. The file at
    `path` is read by the driver.
    """
    vocabulary = _broadcast(docs.sparkSession, path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = _encoder(vocabulary, pattern).encode(texts.to_pylist())
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

    return with_results(docs, text, ENCODED, name, compute)


def round_trip_digests(docs: DataFrame, path: str, text: str = "text", name: str = "digests", pattern: str = PATTERN) -> DataFrame:
    """docs plus a struct column `name`: n_tokens and SHA-256 digests of the ids and of the bytes decoded
    from them. Other rules are those of encode_texts; the ids themselves stay in the task."""
    vocabulary = _broadcast(docs.sparkSession, path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(vocabulary, pattern)
        ids = encoder.encode(texts.to_pylist())
        return [
            pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
            pa.array([hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids]),
        ]

    return with_results(docs, text, DIGESTS, name, compute)
