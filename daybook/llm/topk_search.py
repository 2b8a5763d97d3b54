"""Exact top-k search by inner product with the threshold algorithm.

Vectors are rounded down to integers, so scores are exact. Candidates and queries are dealt into blocks,
and every block of queries meets every block of candidates in a task of bounded size. A block of
candidates keeps one sorted list per dimension. For a query, all lists are read from their better end,
a stretch at a time, and each candidate met for the first time gets its full score. No unseen candidate
can score more than the sum of the query's products with the values at the present depth; once this is
below the kth best score, the search stops. The best of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
TOP = 5
#: Vectors in a block of candidates and queries in a block of queries, on average.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
FIRST_DEPTH = 32


class SortedLists:
    """Candidates with one list per dimension, sorted by that dimension's value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def top(self, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than `own`; ties go to the smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        rising = query[used] < 0  # where small values score best, the list is read from its start
        seen = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            stop = min(depth + step, n) if len(used) else n
            met = np.zeros(n, bool)
            if len(used):
                met[self.lists[depth:stop, used[rising]]] = True
                met[self.lists[n - stop : n - depth, used[~rising]]] = True
            else:  # a zero query scores 0 everywhere
                met[:] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            fresh_scores = (self.vectors[fresh] @ query).astype(np.int64)
            allowed = self.ids[fresh] != own if own is not None else np.ones(len(fresh), bool)
            best, scores = np.concatenate([best, fresh[allowed]]), np.concatenate([scores, fresh_scores[allowed]])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            depth, step = stop, 2 * step
            if depth < n and len(best) == k:
                edge = np.where(rising, self.values[depth, used], self.values[n - 1 - depth, used])
                if (edge @ query[used]) < scores[-1]:  # a tie could still go to a smaller id
                    break
        return self.ids[best], scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (pair, is_query, id, vector) come sorted by pair, and a pair's candidates before its queries."""
        now, ids, vectors, lists, out = None, [], [], None, []

        def flush() -> Iterator[pa.RecordBatch]:
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])
                out.clear()

        for batch in batches:
            pairs, roles, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            flat = batch.column(3).flatten().to_numpy().astype(np.float64).reshape(len(pairs), -1) if len(pairs) else None
            at = 0
            while at < len(pairs):
                same = (pairs[at:] == pairs[at]) & (roles[at:] == roles[at])
                stop = at + (len(same) if same.all() else int(same.argmin()))
                if pairs[at] != now:
                    now, ids, vectors, lists = pairs[at], [], [], None
                if not roles[at]:
                    ids.append(numbers[at:stop])
                    vectors.append(flat[at:stop])
                elif ids:
                    lists = lists or SortedLists(np.concatenate(ids), np.concatenate(vectors))
                    for number, query in zip(numbers[at:stop].tolist(), flat[at:stop], strict=True):
                        found, scores = lists.top(query, number, k)
                        out.append((np.full(len(found), number), found, scores))
                at = stop
            yield from flush()
    return run


def top_by_inner_product(vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", k: int = TOP,
                         scale: int = SCALE, candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k best-scoring other rows for each row where is_query holds.

    Components x count as floor(scale * x). A query never finds rows of its own id. Ties go to the smaller
    id; with fewer than k candidates, all are returned. Rows with a NULL id, a NULL or empty vector or a
    NULL or non-finite component take no part. Rows that repeat an id and vector count once. Vectors of
    different lengths are compared only with their own kind. An empty table gives no rows.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & ~bad)
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), F.when(is_query, 1).otherwise(0).alias("asks"), whole.alias("vector"),
                         F.size(vector).alias("width")).distinct()
    counts = rows.agg(F.count("*"), F.sum("asks")).first()
    blocks, query_blocks = -(-counts[0] // candidate_block) or 1, -(-(counts[1] or 0) // query_block) or 1
    own = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    candidates = rows.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(query_blocks - 1)), lambda q: own * query_blocks + q)).alias("pair"), F.lit(0).alias("role"), "id", "vector", "width")
    queries = rows.where("asks = 1").select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * query_blocks + asked)).alias("pair"), F.lit(1).alias("role"), "id", "vector", "width")
    met = candidates.union(queries).select(F.struct("width", "pair").alias("key"), "role", "id", "vector")
    met = met.select(F.xxhash64("key").alias("pair"), "role", "id", "vector").repartition("pair").sortWithinPartitions("pair", "role")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
