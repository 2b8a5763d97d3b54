"""Score documents by masked pseudo-likelihood under a network trained on the same corpus.

Every word is predicted from the words on both sides of it, in two steps: first its class, then the word
within the class. The corpus's most frequent words are classes of their own. The others are classed by
length and by a part of their hash, so that words of one length are told apart by their neighbours.

- The network predicts the class from both neighbours, of which it sees the word itself if it is frequent,
  and else the length. The whole corpus is counted into the table of all (left, right, word) triples. A
  hidden layer over the two neighbours' embeddings is trained in numpy on those counts, so each epoch covers
  every word of the corpus.
- The word's share of its class comes from the vocabulary, a Spark table of all words of the corpus. It
  grows with the corpus, and is joined with the words of the texts.

A document's score is the sum of the conditional log-probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from daybook.llm.arrow_text import free_name, slices, utf8, with_results
from daybook.llm.staging import staged
from daybook.llm.word_hashes import Words, byte_values, hash_words

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Neighbour 0 is the edge of a text; then come the frequent words, and last the other words by length.
NEIGHBOURS, LENGTHS = 128, 16
FREQUENT = NEIGHBOURS - LENGTHS - 1
#: A predicted word has the same classes, but each length is split into PARTS by the words' hashes.
PARTS = 16
CLASSES = FREQUENT + 1 + LENGTHS * PARTS
HIDDEN, EPOCHS, BATCHES, RATE, SEED = 48, 60, 8, 0.02, 11
#: Shares of a class are kept as multiples of 1 / STEPS in log space: sums of them are exact in any order.
STEPS = 1 << 20

CLASS_SCORE = StructType([StructField("n_words", LongType()), StructField("n_classed", LongType()), StructField("log_likelihood", DoubleType())])


def _lengths(words: Words) -> np.ndarray:
    return np.minimum(words.ends - words.starts, LENGTHS) - 1


def _rare_classes(words: Words) -> np.ndarray:
    return FREQUENT + 1 + _lengths(words) * PARTS + (words.hashes % np.uint64(PARTS)).astype(np.int64)


def _is_frequent(hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is one of the frequent ones, and its place among them."""
    if not len(frequent):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return frequent[at] == hashes, at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, 0):
        words = hash_words(*utf8(piece.column(0)), byte_values(SEPARATORS))
        found, first, counts = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(_rare_classes(words)[first]), pa.array(counts)], ["word", "class", "n"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (word, class, n) for each distinct word of the corpus: its hash, class among rare words, and count."""
    counts = docs.select(text).mapInArrow(_count_words, "word long, class long, n long")
    return staged(counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Sorted hashes of the corpus's most frequent words."""
    return np.sort(np.array([r.word for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()], np.int64))


def vocabulary(counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """One row (word, log_share) for each word that is not frequent: the log of its share of its class."""
    classed = counts.where(~F.col("word").isin(frequent.tolist()))
    totals = classed.groupBy("class").agg(F.sum("n").alias("total"))  # LENGTHS * PARTS rows at most
    share = F.log(F.col("n") / F.col("total"))
    return classed.join(F.broadcast(totals), "class").select("word", (F.round(share * STEPS) / STEPS).alias("log_share"))


def word_shares(docs: DataFrame, frequent: np.ndarray, words: DataFrame, text: str = "text") -> DataFrame:
    """One row (text_a, text_b, mean_share) for each distinct text with words that are not frequent.

    text_a and text_b are hashes of the text, and mean_share is the mean log_share of those words. Copies of
    a text do not change its mean.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, 2):
            found = hash_words(*utf8(piece.column(2)), byte_values(SEPARATORS))
            hashes = found.hashes.view(np.int64)
            rest = np.flatnonzero(~_is_frequent(hashes, frequent)[0])
            own = np.searchsorted(found.first, rest, "right") - 1
            order = np.lexsort((hashes[rest], own))
            own, hashes = own[order], hashes[rest][order]
            new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])])[: len(own)])
            counts = np.diff(np.append(new, len(own)))
            keys = [piece.column(k).take(pa.array(own[new])) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(hashes[new]), pa.array(counts.astype(np.int32))], ["text_a", "text_b", "word", "n"])

    source = docs.select(*_text_keys(text), F.col(text).alias("text"))
    used = source.mapInArrow(run, "text_a long, text_b long, word long, n int")
    mean = F.sum(F.col("n") * F.col("log_share")) / F.sum("n")
    return used.join(words, "word").groupBy("text_a", "text_b").agg(mean.alias("mean_share"))


def _text_keys(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def triples(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the (left, right, word) triple of each word, and each text's number of words."""
    words = hash_words(*utf8(texts), byte_values(SEPARATORS))
    often, at = _is_frequent(words.hashes.view(np.int64), frequent)
    seen_as = np.where(often, at + 1, FREQUENT + 1 + _lengths(words))
    left, right = np.zeros_like(seen_as), np.zeros_like(seen_as)
    left[1:], right[:-1] = seen_as[:-1], seen_as[1:]
    sizes = np.diff(words.first)
    filled = sizes > 0
    left[words.first[:-1][filled]] = 0
    right[words.first[1:][filled] - 1] = 0
    return (left * NEIGHBOURS + right) * CLASSES + np.where(often, at + 1, _rare_classes(words)), sizes


def count_triples(docs: DataFrame, frequent: np.ndarray, text: str = "text") -> np.ndarray:
    """How often each class of words stands between each two neighbours, over all texts: [left and right, word]."""
    size = NEIGHBOURS**2 * CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for piece in slices(batches, 0):
            found, counts = np.unique(triples(piece.column(0), frequent)[0], return_counts=True)
            total[found] += counts
        found = np.flatnonzero(total)
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["triple", "n"])

    counted = docs.select(text).mapInArrow(run, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.float32)
    total[counted["triple"].to_numpy()] = counted["n"].to_numpy()  # at most `size` rows
    return total.reshape(NEIGHBOURS**2, CLASSES)


def train(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each class of words between each two neighbours: [left and right, word]."""
    rng = np.random.default_rng(SEED)
    mass = counts.sum(axis=1, dtype=np.float64)
    contexts = np.flatnonzero(mass)
    frequency = np.log(counts.sum(axis=0, dtype=np.float64) / max(mass.sum(), 1) + 1e-7)
    shapes = (NEIGHBOURS, HIDDEN), (NEIGHBOURS, HIDDEN), (HIDDEN, CLASSES)
    left, right, out = (rng.normal(0, spread, shape) for shape, spread in zip(shapes, (0.3, 0.3, 0.1), strict=True))
    weights = [w.astype(np.float32) for w in (left, right, np.zeros(HIDDEN), out, frequency)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def predict(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][a] + weights[1][b] + weights[2])
        scores = hidden @ weights[3] + weights[4]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return hidden, scores

    step = 0
    for epoch in range(EPOCHS if len(contexts) else 0):
        rate = RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(contexts), min(BATCHES, len(contexts))):
            step += 1
            hidden, log_p = predict(batch // NEIGHBOURS, batch % NEIGHBOURS)
            weight = (1 / mass[batch].sum()).astype(np.float32)
            error = np.exp(log_p) * (mass[batch, None] * weight).astype(np.float32) - counts[batch] * weight
            back = error @ weights[3].T * (1 - hidden**2)
            sides = [np.eye(NEIGHBOURS, dtype=np.float32)[side] for side in (batch // NEIGHBOURS, batch % NEIGHBOURS)]
            slopes = [sides[0].T @ back, sides[1].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for w, slope, m, v in zip(weights, slopes, first, second, strict=True):  # Adam
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    each = np.arange(NEIGHBOURS**2)
    return predict(each // NEIGHBOURS, each % NEIGHBOURS)[1]


def score_documents(docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
    """docs plus a struct column `name`: n_words and log_likelihood, the sum over the text's words.

    The network and the vocabulary are made from all texts of docs, and whole texts are scored. A NULL, empty
    or blank text has no words and a sum of 0. Repeated rows count in training and get equal scores. An
    empty table stays empty. `name` must be free in docs; all other columns pass through.
    """
    counts = count_words(docs, text)
    frequent = frequent_words(counts)
    table = train(count_triples(docs, frequent, text)).ravel()
    told = docs.sparkSession.sparkContext.broadcast((frequent, table))  # of fixed size

    def compute(texts: pa.Array) -> list[pa.Array]:
        frequent, table = told.value
        numbers, sizes = triples(texts, frequent)
        ends = np.cumsum(sizes)
        sums = np.concatenate([[0], np.cumsum(table[numbers], dtype=np.float64)])
        classed = np.concatenate([[0], np.cumsum(numbers % CLASSES > FREQUENT)])
        return [pa.array(sizes), pa.array(classed[ends] - classed[ends - sizes]), pa.array(sums[ends] - sums[ends - sizes])]

    scored = with_results(docs, text, CLASS_SCORE, name, compute)
    keys = []
    for key in _text_keys(text):
        keys.append(free_name(scored, "text_key"))
        scored = scored.withColumn(keys[-1], key)
    mean = free_name(scored, "mean_share")
    shares = word_shares(docs, frequent, vocabulary(counts, frequent), text).toDF(*keys, mean)
    within = F.coalesce(F.col(mean) * F.col(name)["n_classed"], F.lit(0.0))
    score = F.struct(F.col(name)["n_words"].alias("n_words"), (F.col(name)["log_likelihood"] + within).alias("log_likelihood"))
    return scored.join(shares, keys, "left").select(*docs.columns, score.alias(name))
