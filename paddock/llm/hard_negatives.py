"""Hard-negative mining: for each anchor and positive, the most similar rows of other labels that stay clearly below the positive.

Rows are packed into blocks, and every block of anchors meets every block of
rows once.  A pair of blocks passes on only what can still matter: the best rows
of an anchor's own label first, then, with the anchor's positives known, the best
rows of other labels in each positive's window.  The surviving scores are packed
into (anchor, descending score, kind, id) keys, dealt out by anchor and sorted on
the way (a secondary sort).  One pass over each sorted partition opens a window at
every positive and emits the negatives that fall into it, so no anchor's rows are
ever held together.

Scores are exact inner products of whole-number components, floor(256 * x).
Rows without id, label or vector, with a null or non-finite component, or too long
for a 64-bit score take no part.  Of rows with one id the one with the smallest
label, then vector, counts.  A shorter vector counts as filled up with zeros.
Ties go to the smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import scratch_folder

BLOCK_ROWS = 4096
SLICE = 256  # anchors scored at a time, to bound the memory of a task
SCALE = 256
NO_ROW = np.iinfo(np.int64).min + 1  # a score below all others; its negative still fits 64 bits
PACKED = "block bigint, ids binary, labels binary, vectors binary, positives binary"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

# (anchor id, negated score, whether the row is a negative, row id): sorts each anchor's rows best first,
# and a positive before the negatives of the same score.
Key = tuple[int, int, bool, int]


class Block(NamedTuple):
    """Rows in ascending order of id; positives holds each anchor's positive scores, filled up with NO_ROW."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray


def comparable_rows(rows: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that take part, one for each id, with whole-number components."""
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    vector = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    taken = rows.where(known).where(finite).select("vec_id", F.col("label").cast("bigint").alias("label"), vector.alias("vector"))
    one = taken.where(length < 2.0**62).groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("id", "row.label", "row.vector")


def _matrix(lists: pa.Array, fill: int) -> np.ndarray:
    """Lists of whole numbers as one matrix, short ones filled up."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.full((len(lists), max(lengths, default=0)), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _pack(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id").combine_chunks()
    columns = [rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks(), 0), _matrix(rows["positives"].combine_chunks(), NO_ROW)]
    packed = [pa.array([np.ascontiguousarray(column).tobytes()], pa.binary()) for column in columns]
    return pa.table([rows["block"].slice(0, 1), *packed], ["block", "ids", "labels", "vectors", "positives"])


def packed_blocks(rows: DataFrame, count: int) -> DataFrame:
    """Rows (id, label, vector, positives) packed into blocks of about BLOCK_ROWS, dealt by a hash of the id."""
    blocks = max(1, math.ceil(count / BLOCK_ROWS))
    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(_pack, PACKED)


def _block(ids: bytes, labels: bytes, vectors: bytes, positives: bytes) -> Block:
    columns = [np.frombuffer(content, np.int64) for content in (ids, labels, vectors, positives)]
    return Block(*columns[:2], *[column.reshape(len(columns[0]), -1) for column in columns[2:]])


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point only where every sum fits its 53 bits."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    if width * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) < 2.0**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def best_positives(anchors: Block, rows: Block, count: int) -> Iterator[Key]:
    """Each anchor's best rows of its own label within one block."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        mine, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        ids, vectors = rows.ids[theirs], rows.vectors[theirs]
        for start in range(0, len(mine), SLICE):
            some = mine[start : start + SLICE]
            scores = _scores(anchors.vectors[some], vectors)
            scores[anchors.ids[some][:, None] == ids] = NO_ROW  # an anchor is no positive of its own
            for anchor, line, best in zip(anchors.ids[some].tolist(), scores, np.argsort(-scores, 1, "stable")[:, :count], strict=True):
                yield from ((anchor, -int(line[i]), False, int(ids[i])) for i in best if line[i] != NO_ROW)


def window(positive: int, low: int, high: int) -> tuple[int, int]:
    """The least and the greatest score that lie between low and high percent of a positive's score."""
    return -(-low * positive // 100), high * positive // 100


def best_negatives(anchors: Block, rows: Block, count: int, low: int, high: int) -> Iterator[Key]:
    """Within one block, the best rows of other labels in the window of each of an anchor's positives."""
    for start in range(0, len(anchors.ids), SLICE):
        part = slice(start, start + SLICE)
        scores = _scores(anchors.vectors[part], rows.vectors)
        scores[anchors.labels[part][:, None] == rows.labels] = NO_ROW
        order = np.argsort(-scores, 1, "stable")
        negated = -np.take_along_axis(scores, order, 1)
        for anchor, positives, line, places in zip(anchors.ids[part].tolist(), anchors.positives[part].tolist(), negated, order, strict=True):
            found = set()
            for least, greatest in (window(score, low, high) for score in set(positives) - {NO_ROW}):
                first = np.searchsorted(line, -greatest)
                found.update(i for i in range(first, min(first + count, len(line))) if -line[i] >= least and line[i] != -NO_ROW)
            yield from ((anchor, int(line[i]), True, int(rows.ids[places[i]])) for i in found)


def sorted_by_anchor(keys: RDD[Key], partitions: int) -> RDD[Key]:
    """Keys dealt out by anchor and sorted within each partition by the shuffle itself."""
    pairs = keys.map(lambda key: (key, None))
    return pairs.repartitionAndSortWithinPartitions(partitions, lambda key: hash(key[0])).keys()


def mined_negatives(keys: Iterable[Key], count: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Stream over sorted keys: each positive opens a window, each negative is emitted for the windows it falls into."""
    for anchor, own in groupby(keys, lambda key: key[0]):
        windows: list[list[int]] = []
        for _, negated, is_negative, row in own:
            if not is_negative:
                windows.append([row, -negated, 0])
                continue
            for opened in windows:
                positive, score, found = opened
                if found < count and low * score <= -100 * negated <= high * score:
                    opened[2] += 1
                    yield anchor, positive, found + 1, row, score, -negated


def _compared(anchors: DataFrame, rows: DataFrame, blocks: int, compare: Callable[[Block, Block], Iterator[Key]]) -> RDD[Key]:
    """Keys from every block of anchors with every block of rows; a task holds two blocks at a time."""
    names = ["ids", "labels", "vectors", "positives"]
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    everywhere = anchors.select(F.explode(numbers).alias("block"), *[F.col(name).alias(f"anchor_{name}") for name in names])
    met = rows.select("block", *names).join(everywhere.hint("merge"), "block").drop("block")
    return met.rdd.flatMap(lambda row: compare(_block(*row[4:]), _block(*row[:4])))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives of the anchors among (vec_id, embedding, label) rows.

    An anchor's positives are its best other rows of the same label.  For each of
    them come the best rows of other labels whose score lies between low and high
    percent of the positive's.  is_anchor is a condition on the column id.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "hard-negatives")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    comparable_rows(rows).write.parquet(f"{folder}/rows")
    taken = spark.read.parquet(f"{folder}/rows")
    none = F.array().cast("array<bigint>").alias("positives")
    count, anchor_count = taken.count(), taken.where(is_anchor).count()
    blocks = max(1, math.ceil(count / BLOCK_ROWS))
    packed_blocks(taken.select("*", none), count).write.parquet(f"{folder}/blocks")
    told = spark.read.parquet(f"{folder}/blocks")

    own_label = _compared(packed_blocks(taken.where(is_anchor).select("*", none), anchor_count), told, blocks, lambda a, b: best_positives(a, b, positives))
    first = lambda keys: (key for _, own in groupby(keys, lambda key: key[0]) for key in islice(own, positives))
    best = sorted_by_anchor(own_label, partitions).mapPartitions(first)
    spark.createDataFrame(best, "anchor bigint, negated bigint, is_negative boolean, id bigint", verifySchema=False).write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")

    scores = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set(-F.col("negated")).alias("positives"))
    anchors = packed_blocks(taken.join(scores, "id").select("id", "label", "vector", "positives"), anchor_count)
    other_labels = _compared(anchors, told, blocks, lambda a, b: best_negatives(a, b, negatives, low, high))
    keys = sorted_by_anchor(chosen.rdd.map(tuple).union(other_labels), partitions)
    return spark.createDataFrame(keys.mapPartitions(lambda part: mined_negatives(part, negatives, low, high)), MINED, verifySchema=False)
