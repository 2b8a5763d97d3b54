"""Rank documents for short texts by the words they share, scoring equal bags of words once.

Of a document only the words that any search text uses matter, together with the document's length. Documents are
reduced to this bag of words. Equal bags form a class: its hash brings them together and comparing the bags
themselves confirms it. A class is scored once, and its documents share the score, in the order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from daybook.llm.arrow_text import utf8, with_results
from daybook.llm.decontamination import SEPARATORS
from daybook.llm.staging import staged
from daybook.llm.word_hashes import byte_values, hash_words

TOP = 10
#: Words of search texts that one pass over the documents may look for. More take several passes.
BLOCK_TERMS = 1 << 20
#: Products of word and search text that a task holds at once.
CELLS = 1 << 22

WORDS = StructType([StructField("words", ArrayType(LongType()))])
BAG = StructType([
    StructField("n", LongType()),
    StructField("bag", ArrayType(StructType([StructField("term", IntegerType()), StructField("tf", LongType())]))),
])
FOUND = "item long, score long, members array<long>"


class Block(NamedTuple):
    """Search texts of one pass: their numbers, the weight of each term, and the texts that use it."""

    items: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    users: np.ndarray


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, the text of each word, and each text's number of words."""
    found = hash_words(*utf8(texts), byte_values(SEPARATORS))
    counts = np.diff(found.first)
    return found.hashes.view(np.int64), np.repeat(np.arange(len(texts)), counts), counts


def distinct_words(texts: pa.Array) -> list[pa.Array]:
    """Hashes of each text's words, once each."""
    hashes, text, _ = _words_of(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    offsets = np.searchsorted(text[fresh], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[fresh]))]


def bags(vocabulary: np.ndarray) -> Callable[[pa.Array], list[pa.Array]]:
    """A function that gives each text's number of words, and how often it uses each word of the sorted vocabulary."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        hashes, text, counts = _words_of(texts)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = vocabulary[at] == hashes
        used, times = np.unique(text[hit] * len(vocabulary) + at[hit], return_counts=True)
        entries = pa.StructArray.from_arrays([pa.array((used % len(vocabulary)).astype(np.int32)), pa.array(times)], ["term", "tf"])
        offsets = np.searchsorted(used // len(vocabulary), np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), entries)]

    return compute


def _first_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each item: highest score first, then the smallest document."""
    order = np.lexsort((doc, -score, item))
    ordered = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _search(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score classes (m, bag, members) for all search texts and keep the k best classes of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Block = shared.value
        users, size = np.diff(block.first), len(block.items)
        least = np.ones(size)  # a class must reach this score
        best = pa.table({"item": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "members": pa.array([], pa.list_(pa.int64()))})
        for batch in batches:
            m, bag, members = batch.column("m").to_numpy(), batch.column("bag"), batch.column("members").cast(pa.list_(pa.int64()))
            term, tf = (c.to_numpy() for c in bag.flatten().flatten())
            offsets = np.concatenate([[0], np.cumsum(bag.value_lengths().to_numpy())])
            cost = np.concatenate([[0], np.cumsum(users[term])])[offsets] + size * np.arange(len(offsets))
            start = 0
            while start < len(m):
                stop = max(start + 1, int(np.searchsorted(cost, cost[start] + CELLS, "right")) - 1)
                own = slice(offsets[start], offsets[stop])
                row = np.repeat(np.arange(stop - start), np.diff(offsets[start : stop + 1]))
                value = block.weights[term[own]] * (1_000_000_000 * tf[own] // (1000 * tf[own] + 8 * m[start:stop][row]))
                n = users[term[own]]
                at = np.repeat(block.first[term[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                # Sums of whole numbers below 2**53 are exact.
                scores = np.bincount(np.repeat(row * size, n) + block.users[at], np.repeat(value, n), size * (stop - start)).reshape(-1, size)
                row, item = np.nonzero(scores >= least)
                score = scores[row, item].astype(np.int64)
                if len(row):
                    firsts = np.array([d[0] for d in members.slice(start, stop - start).to_pylist()])
                    kept = _first_of_each(item, score, firsts[row], k)
                    new = pa.table({"item": item[kept], "score": score[kept], "members": members.take(pa.array(start + row[kept]))})
                    best = pa.concat_tables([best, new]).combine_chunks()
                    firsts = np.array([d[0] for d in best["members"].to_pylist()])
                    best = best.take(pa.array(_first_of_each(best["item"].to_numpy(), best["score"].to_numpy(), firsts, k)))
                    ordered = best["item"].to_numpy()
                    full = np.flatnonzero(np.bincount(ordered, minlength=size) == k)
                    least[full] = best["score"].to_numpy()[np.searchsorted(ordered, full, "right") - 1]
                start = stop
        if len(best):
            best = best.set_column(0, "item", pa.array(block.items[best["item"].to_numpy()]))
            yield from best.combine_chunks().to_batches()

    return run


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame | None:
    """Rows (item, score, members) with the best classes of documents for queries (item, words)."""
    pairs = queries.select("item", F.explode("words").alias("word")).toArrow()
    if not len(pairs):
        return None
    vocabulary, term = np.unique(pairs["word"].to_numpy(), return_inverse=True)
    items, item = np.unique(pairs["item"].to_numpy(), return_inverse=True)
    counted = staged(with_results(docs, "text", BAG, "found", bags(vocabulary)).select("doc_id", "found.*"), "word-bags")
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("bag.term").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held["docs"].to_pylist()]
    by_term = np.argsort(term, kind="stable")
    block = Block(items, weights, np.searchsorted(term[by_term], np.arange(len(vocabulary) + 1)), item[by_term])

    length = F.expr(f"10 + (90 * CAST(n AS DECIMAL(20)) * {n_docs}) div {max(n_words, 1)}").alias("m")
    used = counted.where("doc_id IS NOT NULL AND size(bag) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), length, "bag")
    same = ["hash", "m", "bag"]
    # No document beyond the k smallest ids of its class can be among the k best of a search.
    order = Window.partitionBy(*same).orderBy("doc_id")
    kept = used.withColumn("hash", F.xxhash64("m", "bag")).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)
    classes = kept.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).select("m", "bag", "members")
    return classes.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(block), k), FOUND)


def top_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", k: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k best-scoring documents for each item, ranks from 1.

    Words are runs of anything but ASCII signs, spaces and control characters; only A-Z are lower-cased. A word's
    weight falls with the number of documents that hold it. Its share of the score grows with its number of
    occurrences, the less the more there are and the longer the document is. Whole texts count on both sides.

    Only scores above 0 are returned, fewer than k if there are fewer; equal scores go by ascending doc_id. A NULL or empty text
    has no words: such items get no rows. Documents with a NULL id count in all statistics but are not
    returned. Rows that repeat a document or an item count each. Empty tables give no rows; further columns do not matter.
    Words are told apart by 64-bit hashes.

    Items with more than `block_terms` words in all are searched in several passes over the documents, each with a
    broadcast table of about that many words.
    """
    queries = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    queries = staged(with_results(queries, "text", WORDS, "found", distinct_words).select("item", "item_id", "found.words"), "search-items")
    blocks = int((queries.agg(F.sum(F.size("words"))).first()[0] or 0) // block_terms) + 1
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = [_search_block(own, queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k) for b in range(blocks)]
    parts = [p for p in parts if p is not None] or [docs.sparkSession.createDataFrame([], FOUND)]
    members = reduce(DataFrame.union, parts).select("item", "score", F.explode("members").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
