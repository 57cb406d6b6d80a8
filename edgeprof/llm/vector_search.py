"""Exact search for the vectors with the highest inner products.

Vectors are kept in blocks, ranges of ids with a forward index: the matrix of all
values, and for every component (a term) its highest and lowest value. For a query,
the sum over terms of the best possible product bounds all scores in a block. A task
visits its blocks in the order of their bounds and stops when no bound reaches the
k-th score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored
from edgeprof.session import ship_package

BLOCK = 512             # vectors in a block
BLOCKS_IN_GROUP = 32    # blocks that one task searches
QUERIES_AT_ONCE = 2048  # queries that visit a group together
BATCHES_IN_TASK = 32    # such sets of queries that one task takes to a group


def in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector`` rows as blocks: ``ids`` and ``matrix`` (64-bit integers).

    Ranges of ids are spread over the tasks; a block never spans two of them.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids = np.asarray(part.column(0), np.int64)
                values = part.column(1).to_pylist()
                matrix = np.zeros((len(ids), max(map(len, values))), np.int64)
                for row, value in zip(matrix, values):
                    row[:len(value)] = value
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0])]), pa.array([ids.tobytes()]), pa.array([matrix.tobytes()])],
                    names=["first", "ids", "matrix"])

    ranges = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return map_batches(ranges, gather, "first long, ids binary, matrix binary")


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where that is exact too."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    if width * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) < 2.0 ** 53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


class Block:
    """One block: ids, forward index and the extremes of every component."""

    def __init__(self, ids: bytes, matrix: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.rows = np.frombuffer(matrix, np.int64).reshape(len(self.ids), -1)
        self.high, self.low = self.rows.max(axis=0), self.rows.min(axis=0)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query, a score that no vector of the block exceeds."""
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
        return products(positive, self.high[None])[:, 0] + products(negative, self.low[None])[:, 0]


def search(ids: np.ndarray, queries: np.ndarray, blocks: list[Block], k: int) -> list[tuple]:
    """The best ``k`` rows of the blocks for every query, as (query, vector, score)."""
    none = np.iinfo(np.int64).min + 1  # one more, so that it can be negated
    bounds = np.stack([block.bounds(queries) for block in blocks], axis=1)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(ids), k), none)
    owner = np.full((len(ids), k), np.iinfo(np.int64).max)
    for step in range(len(blocks)):
        ahead = order[:, step]
        # An equal bound may still hold a tie with a smaller id.
        due = bounds[np.arange(len(ids)), ahead] >= best[:, -1]
        if not due.any():
            break
        for b in np.unique(ahead[due]):
            who = np.flatnonzero(due & (ahead == b))
            score = products(queries[who], blocks[b].rows)
            other = np.broadcast_to(blocks[b].ids, score.shape)
            score = np.where(other == ids[who, None], none, score)
            score, other = np.hstack([best[who], score]), np.hstack([owner[who], other])
            top = np.lexsort((other, -score), axis=1)[:, :k]
            best[who] = np.take_along_axis(score, top, 1)
            owner[who] = np.take_along_axis(other, top, 1)
    row, place = np.nonzero(best > none)
    return list(zip(ids[row].tolist(), owner[row, place].tolist(), best[row, place].tolist()))


def shared_out(blocks: DataFrame, name: str, shares: int) -> DataFrame:
    """``blocks`` with the number of one of ``shares`` about equal shares as ``name``."""
    return blocks.withColumn(name, F.pmod(F.xxhash64("first"), F.lit(shares)).cast("int"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best rows.

    Both tables have ``vec_id`` and ``vector``, an array of integers. A query is not
    compared with rows of its own id; equal scores go to the smaller id. Shorter vectors
    count as filled up with zeros. Rows with a null anywhere take no part. An id that is
    asked for several times is searched once.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.where("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 "
                        "AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector")

    blocks = stored(in_blocks(usable(vectors), BLOCK), "vector-blocks")
    groups = blocks.count() // BLOCKS_IN_GROUP + 1
    ship_package(vectors.sparkSession)

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        own = [Block(*row) for row in zip(held["ids"], held["matrix"])]
        found = []
        for block in (Block(*row) for row in zip(asked["ids"], asked["matrix"])) if own else ():
            found += search(block.ids, block.rows, own, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    # Every share of the queries meets every group of blocks, each pair in a task of its own.
    batches = stored(in_blocks(usable(queries).dropDuplicates(["vec_id"]), QUERIES_AT_ONCE), "query-blocks")
    shares = batches.count() // BATCHES_IN_TASK + 1
    asked = (shared_out(batches, "share", shares)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    held = (shared_out(blocks, "part", groups)
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    found = asked.groupBy("part", "share").cogroup(held.groupBy("part", "share")).applyInPandas(
        find, "query_id long, vec_id long, score long")
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id",
                    (-F.col("hit.below")).alias("score")))
