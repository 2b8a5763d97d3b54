"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers cut the same bytes. An as-of merge gives for the start of each token the token of the other
side that covers it; both directions together are all overlaps. Where overlapping tokens end together, a group
ends: the smallest stretch that both sides cut into whole tokens. Two tokens are linked if they share a group.
Links are then counted over the whole corpus, so that each token's usual counterpart is known.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from daybook.llm import byte_bpe
from daybook.llm.arrow_text import free_name, slices, with_results
from daybook.llm.staging import staged

#: Links held by more than one document in so many (of all links) are broadcast, so there are fewer than that.
FREQUENT_LINKS = 1 << 18
#: A group with more links than this is linked by distinct ids first.
LARGE_GROUP = 4096
#: Text that is aligned at once; a longer text stands alone. Tokens take many times the memory of their text.
ALIGNED_BYTES = 1 << 19
#: Ids of the first side are below this.
SPAN = 1 << 20

LINK = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("times", LongType())])
ALIGNED = StructType([
    StructField("n_a", LongType()),
    StructField("n_b", LongType()),
    StructField("n_groups", LongType()),
    StructField("n_links", LongType()),
    StructField("groups", StringType()),
    StructField("links", ArrayType(LINK)),
])


class Side(NamedTuple):
    """A tokenizer and the bytes of each of its tokens."""

    encode: object
    tokens: pa.Array
    sizes: np.ndarray


class Tokens(NamedTuple):
    """Tokens of consecutive texts: ids, byte positions in all texts together, and each text's first token."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def tokenizer_paths(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> tuple[str, str]:
    """Paths of the files of both tokenizers in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, a), os.path.join(folder, b)


def _side(encode, tokens: list[bytes]) -> Side:
    return Side(encode, pa.array(tokens, pa.large_binary()), np.array([len(t) for t in tokens], np.int64))


@lru_cache(maxsize=1)
def byte_level_side(definition: bytes) -> Side:
    """A byte-level tokenizer whose entries spell each byte as one printable character.

    Its merges must be in the order of the ids they give, so that ids serve as merge ranks.
    """
    model = json.loads(definition)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable}
    spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of a byte-level tokenizer must be in the order of their ids")
    ranks = {bytes(map(spelled.__getitem__, entry)): number for entry, number in model["vocab"].items() if set(entry) <= spelled.keys()}
    special = {ranks.pop(t["content"].encode(), None) for t in json.loads(definition)["added_tokens"]}
    tokenizer = tiktoken.Encoding("byte-level", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(*ranks.values(), *(k for k in special if k is not None)) + 1)
    for token, number in ranks.items():
        tokens[number] = token

    def encode(text: str) -> np.ndarray | list[int]:
        try:
            return tokenizer.encode_to_numpy(" " + text, disallowed_special=())
        except ValueError:  # a run of about a million spaces is too long for its pattern
            slower = tokenizers.Tokenizer.from_buffer(definition)
            slower.encode_special_tokens = True
            return slower.encode(" " + text, add_special_tokens=False).ids

    return _side(encode, tokens)


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """A tokenizer of pieces that writes a space as U+2581, puts one before the text, and has single bytes as <0xHH>."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    spelled = [bytes([int(p[3:5], 16)]) if processor.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    return _side(processor.encode, spelled)


def _joined(side: Side, ids: np.ndarray) -> np.ndarray:
    data = side.tokens.take(pa.array(ids)).buffers()[2] if len(ids) else None
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def tokenize(texts: list[str | None], sides: tuple[Side, Side]) -> tuple[Tokens, Tokens]:
    """Tokens of both sides. A text has none on either side unless both spell out exactly a space and the text."""
    ids = [[np.array(side.encode(t), np.int32) if t else np.empty(0, np.int32) for t in texts] for side in sides]
    for k, text in enumerate(texts):
        if text:
            wanted = np.frombuffer(b" " + text.encode(), np.uint8)
            if not all(np.array_equal(_joined(side, own[k]), wanted) for side, own in zip(sides, ids, strict=True)):
                ids[0][k] = ids[1][k] = np.empty(0, np.int32)
    out = []
    for side, own in zip(sides, ids, strict=True):
        every = np.concatenate([*own, np.empty(0, np.int32)])
        sizes = side.sizes[every]
        ends = np.cumsum(sizes)
        out.append(Tokens(every, ends - sizes, ends, np.cumsum([0, *map(len, own)])))
    return out[0], out[1]


def overlaps(a: Tokens, b: Tokens) -> pd.DataFrame:
    """Positions (a, b) of tokens that share bytes. A pair that starts together occurs twice, once for each direction."""
    frames = [pd.DataFrame({"doc": np.repeat(np.arange(len(t.first) - 1), np.diff(t.first)), "start": t.starts, name: np.arange(len(t.ids))})
              for name, t in (("a", a), ("b", b))]
    covered = [pd.merge_asof(own, other, on="start", by="doc")[["a", "b"]] for own, other in (frames, frames[::-1])]
    return pd.concat(covered, ignore_index=True)


def group_ends(a: Tokens, b: Tokens) -> np.ndarray:
    """Byte positions at which overlapping tokens of both sides end together."""
    pairs = overlaps(a, b)
    token = pairs["a"].to_numpy()
    together = np.zeros(len(a.ids), bool)
    together[token[a.ends[token] == b.ends[pairs["b"].to_numpy()]]] = True
    return a.ends[together]


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids as a * base + b, the group of each link, and how often it occurs; in_a and in_b are tokens per group."""
    large = in_a * in_b > LARGE_GROUP
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    token_group = np.repeat(np.arange(len(in_a)), in_a)
    mine = np.flatnonzero(~large[token_group])
    counts = in_b[token_group[mine]]
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    pairs = [np.repeat(a[mine].astype(np.int64) * base, counts) + b[np.repeat(first_b[token_group[mine]], counts) + nth]]
    groups, times = [np.repeat(token_group[mine], counts)], [np.ones(len(pairs[0]), np.int64)]
    for g in np.flatnonzero(large).tolist():
        ids_a, n_a = np.unique(a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
        pairs.append((ids_a.astype(np.int64)[:, None] * base + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        groups.append(np.full(len(pairs[-1]), g))
    return np.concatenate(pairs), np.concatenate(groups), np.concatenate(times)


@lru_cache(maxsize=4)
def _spelled_ids(size: int) -> pa.Array:
    """The first ids in decimal, each followed by a comma, by a bar and by a semicolon."""
    return pa.array([f"{k // 3}{',|;'[k % 3]}" for k in range(size)], pa.large_string())


def _spelled_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> pa.Array:
    """Each text's groups in order: a1,a2|b1;a3|b2,b3."""
    place_a = np.arange(len(a.ids)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(in_a)[group_b]
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    for place, tokens, group, last in ((place_a, a, group_a, 1), (place_b, b, group_b, 2)):
        closes = np.append(group[1:] != group[:-1], True)[: len(group)]
        order[place] = tokens.ids.astype(np.int64) * 3 + np.where(closes, last, 0)
    spelled = _spelled_ids(1 << int(order.max(initial=0)).bit_length()).take(pa.array(order))
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[(a.first + b.first)] if len(order) else np.zeros(len(a.first), np.int64)
    data = spelled.buffers()[2].to_pybytes() if len(order) else b""
    return pa.array([data[s : max(s, e - 1)].decode() for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])


def align(a: Tokens, b: Tokens, base: int) -> list[pa.Array]:
    """Fields of ALIGNED for each text; ids of the second side are below `base`."""
    cuts = group_ends(a, b)
    group_a, group_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
    in_a, in_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
    first_group = np.searchsorted(cuts, np.concatenate([[0], a.ends])[a.first], "right")
    links, group, times = _links(a.ids, b.ids, in_a, in_b, base)
    text = np.searchsorted(first_group, group, "right") - 1
    own = text * (SPAN * base) + links
    order = np.argsort(own)
    own = own[order]
    fresh = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
    sums = np.add.reduceat(times[order], fresh) if len(fresh) else times
    links = own[fresh] % (SPAN * base)
    struct = pa.StructArray.from_arrays([pa.array((links // base).astype(np.int32)), pa.array((links % base).astype(np.int32)), pa.array(sums)], LINK.fieldNames())
    per_text = np.searchsorted(own[fresh], np.arange(len(a.first)) * (SPAN * base))
    all_links = np.concatenate([[0], np.cumsum(in_a * in_b)])
    return [
        pa.array(np.diff(a.first)),
        pa.array(np.diff(b.first)),
        pa.array(np.diff(first_group)),
        pa.array(np.diff(all_links[first_group])),
        _spelled_groups(a, b, group_a, group_b, in_a, in_b),
        pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), struct),
    ]


def align_texts(docs: DataFrame, a_path: str, b_path: str, text: str = "text", name: str = "aligned") -> DataFrame:
    """docs plus a struct column `name`: n_a, n_b, n_groups, n_links, groups, links.

    a_path names the definition of a byte-level tokenizer, which gets a space and the text; b_path names a model
    of pieces, which adds that space itself. Neither reads special tokens from a text. groups lists the ids of both
    sides group by group as text, such as `5,7|2;9|4,4`. links holds each linked pair of ids once, with the number
    of its occurrences.

    Whole texts are aligned, of any length. A NULL or empty text, or one that either tokenizer cannot give back byte
    for byte (such as one with U+2581), has no tokens: its counts are 0, groups is '' and links is empty. Repeated rows get equal
    results. `name` must be free in docs; all other columns pass through, and rows keep their partition.
    """
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def compute(texts: pa.Array) -> list[pa.Array]:
        a_file, b_file = shared.value
        sides = byte_level_side(a_file), piece_side(b_file)
        parts = [align(*tokenize(piece.column(0).to_pylist(), sides), len(sides[1].sizes))
                 for piece in slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0, ALIGNED_BYTES)]
        return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

    return with_results(docs, text, ALIGNED, name, compute)


def rate_links(aligned: DataFrame, links: str = "links", n_best: str = "n_best", count_sum: str = "count_sum") -> DataFrame:
    """aligned, with column `links` replaced by two counts over its links.

    A link's count is the number of rows that hold it. count_sum adds up the counts of all occurrences;
    n_best is how many occurrences have the highest count of their first token, ties included. Rows with a NULL or
    empty list get 0 in both. Repeated rows count each; an empty table stays empty.

    Links that many rows share are looked up in a broadcast table with fewer than FREQUENT_LINKS rows. The others
    are joined by their ids, none of which holds more than one in FREQUENT_LINKS of all rows joined.
    """
    row = free_name(aligned, "row")
    rows = staged(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-texts")
    single = rows.select(F.col(row).alias("row"), F.explode(links).alias("link")).select("row", "link.*")
    counts = single.groupBy("a", "b").agg(F.count("*").alias("held"))
    counts = staged(counts, "link-counts")
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    counts = staged(counts.join(highest, "a").select("a", "b", "held", (F.col("held") == F.col("highest")).alias("best")), "rated-links")
    total = counts.agg(F.sum("held")).first()[0] or 0
    # Fewer than FREQUENT_LINKS links can each have more than this share of the total.
    frequent = counts.where(F.col("held") * FREQUENT_LINKS > total)
    looked_up = single.join(F.broadcast(frequent), ["a", "b"], "left")
    found = looked_up.where("held IS NOT NULL")
    rare = looked_up.where("held IS NULL").select("a", "b", "row", "times").join(counts, ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)), F.sum(F.col("times") * F.col("held"))]

    def summed(part: DataFrame) -> DataFrame:
        return part.groupBy("row").agg(sums[0].alias("best_links"), sums[1].alias("held_links"))

    both = summed(found).union(summed(rare)).groupBy("row").agg(F.sum("best_links").alias("best_links"), F.sum("held_links").alias("held_links"))
    return rows.join(both, rows[row] == both["row"], "left").select(
        *(rows[c] for c in aligned.columns if c != links),
        F.coalesce("best_links", F.lit(0)).alias(n_best), F.coalesce("held_links", F.lit(0)).alias(count_sum))
