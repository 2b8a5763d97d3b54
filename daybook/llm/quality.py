"""Reject low-quality and toxic documents with two classifiers that teach each other.

One classifier sees only the text: telling words and the make-up of its characters. The other sees only the
record around it: language, source and stated length. Both start from labelled documents. In each round,
each judges all unlabelled documents and gives its surest verdicts to the other as new examples. At the end, both are
calibrated on scores of labelled documents that they were not fitted on, and combined into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from daybook.llm.arrow_text import slices, utf8, with_results
from daybook.llm.decontamination import SEPARATORS
from daybook.llm.staging import staged
from daybook.llm.word_hashes import byte_values, hash_words

#: About so many labelled documents are used for fitting, if there are more.
FIT_ROWS = 20_000
#: The least log-likelihood ratio that makes a word telling. The most telling words have a weight each, the others count together.
LEAST_RATIO, SINGLE_WORDS = 25.0, 128
#: Rounds of teaching, the surest verdicts that each view takes over in a round, and how sure they must be.
ROUNDS, TAUGHT_ROWS, SURE = 3, 1_000, 0.9
BUCKETS = 32
FAULTS = ("poor", "toxic")
FOLDS = 4
REJECT_FROM = 0.5

RESULT = StructType([StructField("text_score", DoubleType()), StructField("record_score", DoubleType()), StructField("reject_score", DoubleType()), StructField("keep", BooleanType())])


class Words(NamedTuple):
    """Sorted hashes of the telling words, with the feature that each adds to and by how much."""

    hashes: np.ndarray
    feature: np.ndarray
    amount: np.ndarray


class Model(NamedTuple):
    """Telling words, the weights of both views, and the weights that combine them."""

    words: Words
    text: np.ndarray
    record: np.ndarray
    both: np.ndarray


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 5, np.uint8)  # other signs
    kinds[128:] = 0
    for first, last, kind in ((48, 57, 1), (65, 90, 2), (97, 122, 0), (9, 13, 3), (32, 32, 3), (124, 124, 4)):
        kinds[first : last + 1] = kind
    for sign in b".,;:!?'\"-()":
        kinds[sign] = 6
    return kinds


KINDS = 7
STYLE = KINDS + 3
TEXT_FEATURES, RECORD_FEATURES = STYLE + SINGLE_WORDS + len(FAULTS), 2 * BUCKETS + 3


def text_view(texts: pa.Array, words: Words) -> np.ndarray:
    """Features of the text: shares of digits, capitals, spaces, bars and signs, length of text and words, how
    often a word follows itself, and telling words."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    kinds = _byte_kinds()[data]
    out = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    for kind in range(1, KINDS):
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        out[:, kind] = 10 * (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1)
    found = hash_words(data, offsets, byte_values(SEPARATORS))
    counts = np.diff(found.first)
    out[:, 0] = 1
    out[:, KINDS] = np.log1p(counts) / 5
    out[:, KINDS + 1] = sizes / np.maximum(counts, 1) / 10
    again = np.flatnonzero(found.hashes[1:] == found.hashes[:-1]) + 1
    repeats = np.bincount(np.searchsorted(found.first, again, "right") - 1, minlength=len(texts))
    out[:, KINDS + 2] = 5 * repeats / np.maximum(counts, 1)
    if len(words.hashes):
        hashes = found.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(words.hashes, hashes), len(words.hashes) - 1)
        hit = np.flatnonzero(words.hashes[at] == hashes)
        once = np.unique((np.searchsorted(found.first, hit, "right") - 1) * len(words.hashes) + at[hit])
        row, word = once // len(words.hashes), once % len(words.hashes)
        np.add.at(out, (row, STYLE + words.feature[word]), words.amount[word])
    return out


def record_view(record: pa.Array) -> np.ndarray:
    """Features of the record: one column per bucket of language and source, and the stated length."""
    lang, source, size = (c.to_numpy(zero_copy_only=False) for c in record.flatten())
    out = np.zeros((len(lang), RECORD_FEATURES), np.float32)
    out[np.arange(len(lang)), lang] = 1
    out[np.arange(len(lang)), BUCKETS + source] = 1
    size = np.log1p(np.maximum(size, 0)) / 10
    out[:, -3:] = np.stack([np.ones(len(lang)), size, size**2], axis=1)
    return out


def _record(lang: str, source: str, size: str) -> Column:
    def bucket(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(BUCKETS))

    return F.struct(bucket(lang).alias("lang"), bucket(source).alias("source"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; y may hold shares between 0 and 1."""
    weights = np.zeros(x.shape[1])
    x = x.astype(np.float64)
    for _ in range(8):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width)


def surest_verdicts(pool: DataFrame, weights: list[np.ndarray], bad_rows: int, good_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, features and labels of the documents that the other view is surest about.

    pool has the features of both views, `a` and `b`. All of it is judged; documents with equal features count once.
    """
    limits, widths = {1: bad_rows, 0: good_rows}, (TEXT_FEATURES, RECORD_FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], list[tuple[float, bytes]]] = {(k, bad): [] for k in (0, 1) for bad in limits}
        for batch in batches:
            views = [_matrix(batch.column(k), widths[k]) for k in (0, 1)]
            for (k, bad), held in best.items():
                p = probability(views[k], weights[k])
                sure = p if bad else 1 - p
                least = -held[-1][0] if len(held) == limits[bad] and held else SURE
                near = np.flatnonzero(sure >= max(least, SURE))
                taught = batch.column(1 - k)
                new = {(-float(sure[i]), taught[i].as_py()) for i in near.tolist()}
                best[k, bad] = sorted(new.union(held))[: limits[bad]]
        rows = [(1 - k, bad, score, features) for (k, bad), held in best.items() for score, features in held]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.float64(), pa.binary()), strict=True)],
                                             ["view", "bad", "score", "features"])

    found = pool.select("a", "b").mapInArrow(run, "view int, bad int, score double, features binary").distinct()
    nth = F.row_number().over(Window.partitionBy("view", "bad").orderBy("score", "features"))
    table = found.withColumn("nth", nth).where(F.col("nth") <= F.when(F.col("bad") == 1, bad_rows).otherwise(good_rows)).toArrow().sort_by([(c, "ascending") for c in ("view", "bad", "nth")])
    own = [table.filter(pc.equal(table["view"], k)) for k in (0, 1)]
    return [(_matrix(t["features"], w), t["bad"].to_numpy().astype(float)) for t, w in zip(own, widths, strict=True)]


def _refit(views: list[np.ndarray], y: np.ndarray, taught: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    return [fit_logistic(np.concatenate([v, t[0]]), np.concatenate([y, t[1]])) for v, t in zip(views, taught, strict=True)]


def _telling_words(fit: DataFrame) -> Words:
    """All words that occur in documents with one of the FAULTS most beyond chance.

    fit has text and a column for each fault (0 or 1). Faults are weighed apart, as the words of one would look
    common among documents with the other. A word counts once per document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, 0):
            data, offsets = utf8(piece.column(0))
            found = hash_words(data, offsets, byte_values(SEPARATORS))
            each = [np.unique(h) for h in np.split(found.hashes.view(np.int64), found.first[1:-1])]
            words, own = np.unique(np.concatenate(each), return_inverse=True)
            sums = [np.bincount(own, np.repeat(piece.column(k).to_numpy(), [len(e) for e in each]), len(words)).astype(np.int64) for k in range(1, 1 + len(FAULTS))]
            yield pa.RecordBatch.from_arrays([pa.array(words), *map(pa.array, sums), pa.array(np.bincount(own, minlength=len(words)))], ["word", *FAULTS, "n"])

    total = fit.agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in FAULTS]).first()

    def ratio(fault: str) -> Column:
        if not total[fault] or total[fault] == total.n:
            return F.lit(0.0)
        share, bad = total[fault] / total.n, F.col(fault)
        good = F.col("n") - bad
        found = 2 * (bad * F.log(bad / (F.col("n") * share)) + F.when(good > 0, good * F.log(F.greatest(good, F.lit(1)) / (F.col("n") * (1 - share)))).otherwise(0.0))
        return F.when(bad > F.col("n") * share, found).otherwise(0.0)

    kinds = ", ".join(f"{f} long" for f in FAULTS)
    counts = fit.select("text", *FAULTS).mapInArrow(run, f"word long, {kinds}, n long").groupBy("word").agg(*[F.sum(c).alias(c) for c in (*FAULTS, "n")])
    odds = [F.log((F.col(f) + 0.5) / (F.col("n") - F.col(f) + 0.5)) - F.lit(np.log((total[f] + 0.5) / (total.n - total[f] + 0.5)) if total.n else 0.0) for f in FAULTS]
    ratios = [ratio(f).alias(f"ratio_{f}") for f in FAULTS]
    # Their number is bounded by the words of the labelled documents in fit.
    table = counts.select("word", *ratios, *(o.alias(f"odds_{f}") for o, f in zip(odds, FAULTS, strict=True))).where(F.greatest(*(f"ratio_{f}" for f in FAULTS)) >= LEAST_RATIO).toArrow()
    each, hashes = np.stack([table[f"ratio_{f}"].to_numpy() for f in FAULTS]), table["word"].to_numpy()
    order = np.lexsort((hashes, -each.max(axis=0)))
    fault = each.argmax(axis=0)
    feature, amount = SINGLE_WORDS + fault, np.choose(fault, [table[f"odds_{f}"].to_numpy() for f in FAULTS]) / 5
    feature[order[:SINGLE_WORDS]], amount[order[:SINGLE_WORDS]] = np.arange(min(len(order), SINGLE_WORDS)), 1
    by_hash = np.argsort(hashes)
    return Words(hashes[by_hash], feature[by_hash], amount[by_hash].astype(np.float32))


def fit_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, taught_rows: int = TAUGHT_ROWS) -> Model:
    """Fit on about `fit_rows` labelled documents, chosen by a hash of their id, and on the surest verdicts on all others.

    docs has doc_id, text and record; labels has doc_id, quality and toxic, each 0 or 1.
    """
    known = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").groupBy("doc_id").agg(
        *[F.max(F.when(fault, 1).otherwise(0)).cast("long").alias(name) for name, fault in zip(FAULTS, (F.col("quality") == 0, F.col("toxic") == 1), strict=True)])
    known = known.withColumn("bad", F.greatest(*FAULTS))
    drawn = fit_rows / max(known.count(), fit_rows) * 1_000_000
    fit = docs.join(F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < drawn)), "doc_id")  # about fit_rows small rows
    words = _telling_words(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, 0):
            views = text_view(piece.column(0), words), record_view(piece.column(1))
            yield pa.RecordBatch.from_arrays([*(pa.array([r.tobytes() for r in v], pa.binary()) for v in views), piece.column(2), piece.column(3)], ["a", "b", "doc_id", "bad"])

    def features(rows: DataFrame, bad: Column) -> DataFrame:
        return rows.select("text", "record", F.col("doc_id").cast("long"), bad.cast("long")).mapInArrow(run, "a binary, b binary, doc_id long, bad long")

    table = features(fit, F.col("bad")).withColumn("draw", F.xxhash64("doc_id", F.lit(3))).toArrow().sort_by([("draw", "ascending"), ("a", "ascending"), ("b", "ascending")])
    views, y = [_matrix(table["a"], TEXT_FEATURES), _matrix(table["b"], RECORD_FEATURES)], table["bad"].to_numpy().astype(float)
    weights, taught = [fit_logistic(v, y) for v in views], [(v[:0], y[:0]) for v in views]
    if 0 < y.sum() < len(y):
        others = staged(features(docs, F.lit(0)).join(known.select("doc_id"), "doc_id", "left_anti").select("a", "b"), "unlabelled-features")
        bad_rows = int(taught_rows * y.mean())
        for _ in range(ROUNDS):
            taught = surest_verdicts(others, weights, bad_rows, taught_rows - bad_rows)
            weights = _refit(views, y, taught)
    # Each labelled row is scored by views that were fitted without it; these scores calibrate the combination.
    both, fold = np.ones((len(y), 3)), np.arange(len(y)) % FOLDS
    for held in (fold == k for k in range(FOLDS)):
        trained = _refit([v[~held] for v in views], y[~held], taught)
        both[held, 1:] = np.stack([v[held] @ w for v, w in zip(views, trained, strict=True)], axis=1)
    return Model(words, *weights, fit_logistic(np.clip(both, -10, 10), y, 0.1))


def judge_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
                    size: str = "n_chars", name: str = "quality", fit_rows: int = FIT_ROWS, taught_rows: int = TAUGHT_ROWS) -> DataFrame:
    """docs plus a struct column `name`: text_score, record_score, reject_score, keep.

    Scores are probabilities that a document is of low quality or toxic; keep is false from REJECT_FROM on.
    Every document is scored by its whole text. NULL in any column counts as a value of its own, a NULL text as
    empty. Labels that repeat an id reject it if any does. Repeated rows get equal scores. Without labels,
    or with labels of one kind only, nothing is rejected or the rarer kind is unknown, and everything is
    kept. An empty table stays empty. `name` must be free in docs; all other columns pass through.
    """
    record = _record(lang, source, size)
    model = fit_model(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), record.alias("record")), labels, fit_rows, taught_rows)

    def compute(texts: pa.Array, record: pa.Array) -> list[pa.Array]:
        a, b = text_view(texts, model.words) @ model.text, record_view(record) @ model.record
        both = probability(np.clip(np.stack([np.ones(len(a)), a, b], axis=1), -10, 10), model.both)
        views = [1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in (a, b)]
        return [*map(pa.array, views), pa.array(both), pa.array((both < REJECT_FROM) | (not len(model.words.hashes) and not model.text.any()))]

    return with_results(docs, text, RESULT, name, compute, record)
