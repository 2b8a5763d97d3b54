"""Judge texts by quality rules: fixed limits first, then isolation forests over the rules' statistics.

A forest cuts the values of all labelled documents at random places. Unusual values stand nearly alone
after few cuts, so a short mean path marks an anomaly; documents left together count as the cuts that would still part them. There is one forest for each statistic and one for all
together. Unusual is not yet bad: labelled documents decide for each forest from which path length down nearly all
documents are poor. A forest that finds no such length rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from daybook.llm.arrow_text import with_results
from daybook.llm.rule_statistics import COUNTS, measure
from daybook.llm.staging import staged

#: Texts with fewer words fail, and those with a greater share of repeated words, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Trees of each forest and cuts on the longest path, number of statistics, and steps in which path lengths are compared.
TREES, DEPTH, STATISTICS, STEPS = 50, 8, 7, 1000
#: Share of poor documents among those that a forest rejects, and how many poor ones must support it.
PRECISION, SUPPORT = 0.95, 5

JUDGED = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("base_failed", BooleanType()),
                     StructField("path_length", DoubleType()), StructField("kept", BooleanType())])


class Forest(NamedTuple):
    """Trees in arrays with a row each. The children of node k are 2 k + 1, up to the cut, and 2 k + 2; a node without a cut (NaN) is a leaf.

    A mean path no longer than `limit`, in steps of 1 / STEPS, rejects.
    """

    statistic: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    limit: int | None = None


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics of each text, free of its length: word length, then shares of symbols, repeated lines,
    repeated words, capitals, marks and echoes. Logarithms keep one extreme text from drawing all cuts to itself."""
    words, chars, lines = (np.maximum(counts[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.log1p(np.stack([chars / words, counts["n_symbols"] / words, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
                     counts["n_capitals"] / chars, counts["n_marks"] / words, counts["n_echoes"] / words], axis=1))


def fails_limits(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def _expected_length(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random tree of n values."""
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1.0)


def reach(forest: Forest, values: np.ndarray, tree: int) -> np.ndarray:
    """The node of a tree in which each row ends."""
    rows, node = np.arange(len(values)), np.zeros(len(values), int)
    while True:
        cut = forest.cut[tree, node]
        if np.isnan(cut).all():
            return node
        node = np.where(np.isnan(cut), node, 2 * node + 1 + (values[rows, forest.statistic[tree, node]] > cut))


def path_lengths(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Mean path length of each row, in steps of 1 / STEPS."""
    total = np.zeros(len(values))
    for tree in range(len(forest.cut)):
        total += forest.length[tree, reach(forest, values, tree)]
    return np.rint(total / len(forest.cut) * STEPS).astype(int)


def _ranges(known: DataFrame, trees: Forest, columns: list[list[int]], first: int) -> pa.Table:
    """For each tree, node from `first` on and statistic of that tree: how many documents end there, with their least and greatest value."""
    width = first + 1  # nodes of the level

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(columns), width), int)
        low = np.full((len(columns), STATISTICS, width), np.inf)
        high = -low
        for batch in batches:
            values = _matrix(batch)
            for tree, own in enumerate(columns):
                node = reach(trees, values, tree) - first
                here = node >= 0
                node, inside = node[here], values[here]
                count[tree] += np.bincount(node, minlength=width)
                for c in own:
                    np.minimum.at(low[tree, c], node, inside[:, c])
                    np.maximum.at(high[tree, c], node, inside[:, c])
        tree, statistic, node = np.nonzero(low <= high)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            tree, statistic, node, count[tree, node], low[tree, statistic, node], high[tree, statistic, node])], ["tree", "statistic", "node", "n", "low", "high"])

    found = known.mapInArrow(run, "tree long, statistic long, node long, n long, low double, high double")
    return found.groupBy("tree", "statistic", "node").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toArrow()


def grow_trees(known: DataFrame, columns: list[list[int]]) -> Forest:
    """One tree over all rows of `known` for each list of statistics, grown level by level.

    The driver sees only the ranges of a level's nodes, whose number does not depend on that of the documents.
    """
    rng, nodes = np.random.default_rng(0), 2 ** (DEPTH + 1) - 1
    trees = Forest(np.zeros((len(columns), nodes), int), np.full((len(columns), nodes), np.nan), np.zeros((len(columns), nodes)))
    for depth in range(DEPTH + 1):
        first = 2**depth - 1
        ranges = _ranges(known, trees, columns, first)
        found = {c: ranges[c].to_numpy() for c in ranges.column_names}
        at = found["tree"], found["node"], found["statistic"]
        low, high = np.zeros((2, len(columns), first + 1, STATISTICS))
        low[at], high[at] = found["low"], found["high"]
        trees.length[found["tree"], first + found["node"]] = depth + _expected_length(found["n"])
        which, where = rng.random((2, len(columns), first + 1))
        varied = high > low
        choice = np.argmax(np.cumsum(varied, axis=2) > (which * varied.sum(axis=2))[:, :, None], axis=2)
        low, high = (np.take_along_axis(v, choice[:, :, None], 2)[:, :, 0] for v in (low, high))
        if depth < DEPTH:
            level = slice(first, 2 * first + 1)
            trees.statistic[:, level] = choice
            # Below the greatest value, so that both sides have documents.
            trees.cut[:, level] = np.where(varied.any(axis=2), np.minimum(low + where * (high - low), np.nextafter(high, -np.inf)), np.nan)
    return trees


def calibrate(lengths: np.ndarray, documents: np.ndarray, poor: np.ndarray, precision: float = PRECISION) -> int | None:
    """The greatest path length up to which at least `precision` of the labelled documents are poor; None if there is none.

    Takes different lengths with the numbers of documents and of poor ones that have them.
    """
    order = np.argsort(lengths)
    caught = np.cumsum(poor[order])
    fit = np.flatnonzero((caught >= precision * np.cumsum(documents[order])) & (caught >= SUPPORT))
    return int(lengths[order][fit[-1]]) if len(fit) else None


def fit_forests(known: DataFrame, precision: float = PRECISION) -> list[Forest]:
    """Forests grown and calibrated on all rows of `known`, without those that reject nothing."""
    kinds = [*([k] for k in range(STATISTICS)), list(range(STATISTICS))]
    trees = grow_trees(known, [columns for columns in kinds for _ in range(TREES)])
    forests = [Forest(*(v[k * TREES : (k + 1) * TREES] for v in trees[:3])) for k in range(len(kinds))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch)
            for k, forest in enumerate(forests):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), k)), pa.array(path_lengths(forest, values)), batch.column("poor")], ["forest", "length", "poor"])

    counts = known.mapInArrow(run, "forest long, length long, poor boolean").groupBy("forest", "length").agg(F.count("*").alias("n"), F.count_if("poor").alias("poor")).toArrow()
    of, lengths, documents, poor = (counts[c].to_numpy() for c in ("forest", "length", "n", "poor"))
    limits = [calibrate(lengths[of == k], documents[of == k], poor[of == k], precision) for k in range(len(forests))]
    return [f._replace(limit=limit) for f, limit in zip(forests, limits, strict=True) if limit is not None]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return shares({c: batch.column(c).to_numpy() for c in COUNTS})


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every labelled document within the limits, and whether it is poor."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    schema = StructType(JUDGED.fields[: len(COUNTS)])
    # Measured before the join, so that it moves counts instead of texts.
    measured = with_results(docs, "text", schema, "found", lambda texts: [pa.array(v) for v in measure(texts).values()]).select("doc_id", "found.*")
    within = (F.col("n_words") >= LEAST_WORDS) & (100 * F.col("n_repeat_words") <= MOST_REPEATED * F.col("n_words"))
    return staged(measured.where(within).join(known, "doc_id").select("poor", *COUNTS), "labelled_statistics")


def judge_by_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", name: str = "rules",
                   precision: float = PRECISION) -> DataFrame:
    """docs plus a struct column `name`: the counts of rule_statistics, base_failed, path_length, kept.

    base_failed: fewer than LEAST_WORDS words, or more than MOST_REPEATED percent of them repeated. kept is false for
    these and for texts that a forest rejects. path_length is the shortest mean path in any forest that can reject,
    and NULL if there is none.

    labels has doc_id and quality (0 is poor). Forests are fitted on all documents that have one. Where
    labels repeat an id, one 0 makes it poor. Without labels of poor documents only the limits count. Every document is judged by its whole
    text; a NULL or empty one has no words and fails. Repeated rows get equal results, and an empty table
    stays empty. `name` must be free in docs; all other columns pass through.
    """
    forests = fit_forests(_labelled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), labels), precision)

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = measure(texts)
        values, failed = shares(counts), fails_limits(counts)
        lengths = [path_lengths(f, values) for f in forests]
        odd = np.any([found <= f.limit for found, f in zip(lengths, forests, strict=True)], axis=0) if forests else np.zeros(len(texts), bool)
        shortest = pa.array(np.min(lengths, axis=0) / STEPS) if forests else pa.nulls(len(texts), pa.float64())
        return [*(pa.array(counts[c]) for c in COUNTS), pa.array(failed), shortest, pa.array(~failed & ~odd)]

    return with_results(docs, text, JUDGED, name, compute)
