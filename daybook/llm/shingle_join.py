"""Link documents whose sets of word 5-grams are similar, and group them into components.

1. Every text becomes the set of hashes of its distinct 5-word shingles. A document keeps its set's size, a
   128-bit digest and the smallest hashes (a bottom-k sketch). Equal sets are one class from here on.
2. Classes are keyed by the first hashes of their sketch. The smallest hashes of a union of two sets are
   in both sets with the probability of their similarity, so two linked classes have no key in common
   with a chance below 1e-9 at worst and 1e-19 typically; sets of up to SKETCH shingles are keyed
   exactly. Shingles found in many classes, such as licence lines, are keys only for classes that
   consist mostly of them. Otherwise everything that quotes one passage would meet in one place.
3. Classes with a common key go to the same group, with their whole sets. There a prefix tree finds exactly
   the links, and a spanning star of each local component is kept.
4. The stars are joined into components over all groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrow_text import slices, utf8
from daybook.llm.components import connected_components
from daybook.llm.prefix_tree import link_sets
from daybook.llm.staging import staged
from daybook.llm.word_hashes import MULTIPLIER, Words, byte_values, hash_runs, hash_words, mix, run_starts

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH, KEYS = 64, 32
#: A shingle that is a key of so many classes counts as common. At most COMMON_MOST are told to the tasks,
#: the most frequent first; which shingles count as common changes the work, not the result.
COMMON_FROM, COMMON_MOST = 24, 500_000
#: Groups with more shingles are split into blocks, and every two blocks meet in one task.
GROUP_SHINGLES = 4_000_000
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; the whole sequence is one shingle if it is shorter."""
    starts, counts = run_starts(words.first, length)
    hashes = hash_runs(words.hashes, starts, length).view(np.int64)
    sets = [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])]
    sizes = np.diff(words.first)
    for i in np.flatnonzero((sizes > 0) & (sizes < length)).tolist():
        sets[i] = hash_runs(words.hashes, words.first[i : i + 1], int(sizes[i])).view(np.int64)
    return sets


def _texts_to_sets(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    return shingle_sets(hash_words(data, offsets, byte_values(SEPARATORS)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, 3):
        sets = _texts_to_sets(piece.column(3))
        one = [int(mix(s.view(np.uint64)).sum(dtype=np.uint64)) for s in sets]
        two = [int(mix(s.view(np.uint64) * MULTIPLIER + np.uint64(7)).sum(dtype=np.uint64)) for s in sets]
        yield pa.RecordBatch.from_arrays([
            *piece.columns[:3], pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
            pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "text_a", "text_b", "n_shingles", "set_a", "set_b", "sketch"])


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go on in the next batch."""
        group, nodes, sets, out = None, [], [], []

        def close() -> None:
            _, once = np.unique(nodes, return_index=True)
            if len(once) > 1:
                first = link_sets([sets[i] for i in once], percent)
                own = np.array(nodes)[once]
                out.append(np.stack([own, own[first]])[:, first != np.arange(len(once))])

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(3)]
            held = batch.column(3)
            for k, (leader, block, node) in enumerate(zip(*columns, strict=True)):
                if (leader, block) != group:
                    close()
                    group, nodes, sets = (leader, block), [], []
                nodes.append(node)
                sets.append(np.frombuffer(held[k].as_py(), np.int64))
        close()
        found = np.concatenate(out, axis=1) if out else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])
    return run


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, 2):
        sets = [s.tobytes() for s in _texts_to_sets(piece.column(2))]
        yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.array(sets, pa.binary())], ["node", "groups", "shingles"])


def _keys(classes: DataFrame) -> DataFrame:
    """Rows (key, node): the keys under which a class looks for similar ones."""
    common = (classes.select(F.explode(F.slice("sketch", 1, KEYS)).alias("key")).groupBy("key").count()
              .where(F.col("count") >= COMMON_FROM).orderBy(F.desc("count"), "key").limit(COMMON_MOST))
    known = classes.sparkSession.sparkContext.broadcast(np.sort(np.array([r.key for r in common.select("key").collect()], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for node, sketch in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sketch = sketch.values.to_numpy()
                often = np.isin(sketch, known.value, assume_unique=True)
                keys.append(sketch if 2 * often.sum() > len(sketch) else sketch[~often][:KEYS])
                nodes.append(np.full(len(keys[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], ["key", "node"])

    return classes.select("node", "sketch").mapInArrow(run, "key long, node long")


def _groups(classes: DataFrame) -> DataFrame:
    """Rows (node, groups): where each class that shares a key with another meets those others.

    A group is (leader, block): the least class of a key, and the number of a pair of blocks.
    """
    keys = staged(_keys(classes), "shingle-keys")
    shared = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").select("key", "leader")
    routes = staged(keys.join(shared, "key").select("leader", "node").distinct(), "shingle-routes")
    sizes = routes.join(classes.select("node", "n_shingles"), "node").groupBy("leader").agg(F.sum("n_shingles").alias("total"))
    large = sizes.where(F.col("total") > GROUP_SHINGLES).select("leader", F.ceil(2 * F.col("total") / GROUP_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(own, x) * F.col("blocks") + F.greatest(own, x))
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)
    return (routes.join(large, "leader", "left").select("node", "leader", F.explode(blocks).alias("block"))
            .groupBy("node").agg(F.collect_list(F.struct("leader", "block")).alias("groups")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) for each row of docs.

    Words are split at ASCII white space, and A-Z is lower-cased. n_shingles is the number of distinct
    5-word shingles; a text of one to four words is one shingle. component_id is the smallest id reachable
    over links of at least `percent` (75 or more) similarity. A NULL, empty or blank text has no shingles,
    and is linked with nothing. Rows without an id take part and get the component's smallest id, NULL if
    no row has one. Repeated rows are kept. An empty table gives no rows. Other columns are not read.
    """
    if not PERCENT <= percent <= 100:
        raise ValueError(f"percent must be between {PERCENT} and 100")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    rows = staged(source.mapInArrow(_digests, f"doc_id {id_type}, text_a long, text_b long, n_shingles long, set_a long, set_b long, sketch array<long>"), "shingle-sketches")

    one_text = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_a", "text_b"))  # the class's first row that has an id
    classes = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(one_text.alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = staged(classes.select("set_a", "set_b", "n_shingles", "sketch", F.col("of.doc_id").alias("doc_id"), F.col("of.text_a").alias("text_a"), F.col("of.text_b").alias("text_b"))
                     .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")

    wanted = _groups(classes).join(classes.select("node", "doc_id", "text_a", "text_b"), "node").select("node", "groups", F.col("doc_id").alias("id"), F.col("text_a").alias("a"), F.col("text_b").alias("b"))
    texts = source.join(wanted, source.doc_id.eqNullSafe(wanted.id) & (F.col("text_a") == F.col("a")) & (F.col("text_b") == F.col("b")))
    group = "groups array<struct<leader:long,block:int>>"
    sets = texts.select("node", "groups", "text").mapInArrow(_with_sets, f"node long, {group}, shingles binary")
    met = (sets.select("node", "shingles", F.explode("groups").alias("group")).select("group.leader", "group.block", "node", "shingles")
           .repartition("leader", "block").sortWithinPartitions("leader", "block"))
    links = met.mapInArrow(_links(percent), "a long, b long")

    found = connected_components(links).join(classes.select("node", "doc_id"), "node")
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    moved = found.join(smallest, "root").select("node", "component_id")
    ids = classes.join(moved, "node", "left").select("set_a", "set_b", F.coalesce("component_id", "doc_id").alias("component_id"))
    grouped = rows.where("n_shingles > 0").join(ids, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
