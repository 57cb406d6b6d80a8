"""Boosted regression trees of several models that learn from the same rows.

Models that differ only in the rows they leave out, as in a cross-validation, grow side by side:
one pass over the rows serves a level of the current tree of every model. Rows stay where they are,
as blocks of binned features with each model's residuals. For each model, only sums per node,
feature and bin are shuffled, and only the chosen splits reach the driver.
"""

from __future__ import annotations

import pickle
import sys
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.session import ship_package

# Groups of alike rows in a block; a task works on one block at a time.
BLOCK_ROWS = 200_000
# After so many trees the blocks are checkpointed, which keeps their lineage short.
CHECKPOINT_TREES = 30
# Features of at most so many bins are kept as one code for all their bins in a row.
FEW_BINS = 64


def blocks_of(alike: DataFrame, features: list[str], sizes: list[int], counts: list[str], sums: list[str]) -> RDD:
    """``alike`` as blocks: the views of its features, and counts and sums of labels (model, row).

    A view is a code per row and a table (feature, code) of bins, -1 for features that it doesn't
    show. Features of many bins have views of their own. The others, which mostly describe the
    model that ran and so come in few combinations, share one."""
    def pack(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            bins, *weights = (np.stack([table[c].to_numpy() for c in names]) for names in (features, counts, sums))
            few = np.array(sizes) <= FEW_BINS
            shown, codes = np.unique(bins[few], axis=1, return_inverse=True)
            views = [(codes.reshape(-1).astype(np.int32), np.full((len(sizes), shown.shape[1]), -1))]
            views[0][1][few] = shown
            for j in np.flatnonzero(~few):
                views.append((bins[j].astype(np.int16), np.full((len(sizes), sizes[j] + 1), -1)))
                views[-1][1][j] = np.arange(sizes[j] + 1)
            block = (views, *[w.astype(np.float32) for w in weights])
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block, protocol=5)]})

    cores = alike.sparkSession.sparkContext.defaultParallelism
    dealt = alike.repartition(max(cores, alike.count() // BLOCK_ROWS + 1))
    return dealt.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block))


def _known(views, sizes, missing):
    """The views as one model sees them: ``missing`` has each feature's bin for unknown values."""
    return [(codes, np.where(table == sizes[:, None], missing[:, None], table)) for codes, table in views]


def _descend(views, feature, last_left, levels):
    """The node of its level that each row reaches after ``levels`` splits; node i has the children 2i and 2i + 1."""
    node = np.zeros(len(views[0][0]), np.intp)
    for level in range(levels):
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        right = np.zeros(len(node), bool)
        for codes, table in views:
            goes_right = table[feature[here]] > last_left[here, None]
            if goes_right.any():
                right |= goes_right.reshape(-1).take(node * table.shape[1] + codes)
        node = 2 * node + right
    return node


def _sums(trees, level, sizes, missing, block):
    """Per model: counts and residuals by node of the level and by bin, features side by side."""
    views, counts, residuals = block
    nodes = np.arange(2 ** level)[:, None]
    for k, (feature, last_left, _) in enumerate(trees):
        found = [None] * len(sizes)
        own = _known(views, sizes, missing[k])
        node = _descend(own, feature, last_left, level)
        for codes, table in own:
            at = node * table.shape[1] + codes
            by_code = [np.bincount(at, w[k], nodes.size * table.shape[1]) for w in (counts, residuals)]
            for j in np.flatnonzero(table[:, 0] >= 0):
                bins = (nodes * sizes[j] + table[j]).reshape(-1)
                found[j] = [np.bincount(bins, w, nodes.size * sizes[j]).reshape(-1, sizes[j]) for w in by_code]
        yield k, np.concatenate(found, axis=2)


def best_splits(sizes, sums):
    """Per node: the feature and the last bin of its left side that lower the squared error most, and
    the means on both sides. A node that no split improves sends all rows left."""
    total = sums[:, :, :sizes[0]].sum(axis=2)
    mean = np.divide(total[1], total[0], out=np.zeros_like(total[1]), where=total[0] > 0)
    nodes = np.arange(total.shape[1])
    gain, feature, last_left = np.zeros(len(nodes)), np.zeros(len(nodes), np.intp), np.full(len(nodes), sys.maxsize)
    means = np.stack([mean, mean])
    start = 0
    for j, size in enumerate(sizes):
        left = sums[:, :, start:start + size].cumsum(axis=2)
        right = total[:, :, None] - left
        start += size
        both = (left[0] > 0.5) & (right[0] > 0.5)
        sides = [np.divide(s[1], s[0], out=np.zeros_like(s[1]), where=both) for s in (left, right)]
        gains = np.where(both, sides[0] * left[1] + sides[1] * right[1] - (mean * total[1])[:, None], 0)
        at = gains.argmax(axis=1)
        better = gains[nodes, at] > gain + 1e-12 * np.abs(mean * total[1])
        gain, feature, last_left = (np.where(better, new, old) for new, old in
                                    ((gains[nodes, at], gain), (j, feature), (at, last_left)))
        means = np.where(better, [side[nodes, at] for side in sides], means)
    return feature, last_left, means


def _boosted(trees, depth, sizes, missing, block):
    """The block with what each model's new tree explains taken off its residuals."""
    views, counts, residuals = block
    explained = [leaves[_descend(_known(views, sizes, missing[k]), feature, last_left, depth)]
                 for k, (feature, last_left, leaves) in enumerate(trees)]
    return views, counts, (residuals - counts * np.stack(explained)).astype(np.float32)


def boost(blocks: RDD, sizes: list[int], missing: np.ndarray, iterations: int, depth: int, step: float) -> list[list[tuple]]:
    """Per model its trees: the feature and last left bin of every inner node, and the leaves' values.

    As in MLlib, the first tree counts in full, and later ones are fitted to the gradient of the
    squared error, twice the residual, and count by ``step``."""
    sizes, models = np.array(sizes), len(missing)
    before, blocks = None, blocks.persist(StorageLevel.MEMORY_AND_DISK)
    grown = [[] for _ in range(models)]
    for i in range(iterations):
        rate = 2 * step if i else 1.0
        trees = [(np.zeros(2 ** depth - 1, np.intp), np.zeros(2 ** depth - 1, np.intp), np.zeros(2 ** depth)) for _ in range(models)]
        for level in range(depth):
            found = (blocks.flatMap(partial(_sums, trees, level, sizes, missing))
                     .reduceByKey(np.add, min(models, blocks.context.defaultParallelism)).mapValues(partial(best_splits, sizes)).collect())
            if level == 0 and before:
                before.unpersist()
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            for k, (feature, last_left, means) in found:
                trees[k][0][here], trees[k][1][here] = feature, last_left
                if level == depth - 1:
                    trees[k][2][:] = rate * means.T.reshape(-1)
        for k, tree in enumerate(trees):
            grown[k].append(tree)
        before, blocks = blocks, blocks.map(partial(_boosted, trees, depth, sizes, missing)).persist(StorageLevel.MEMORY_AND_DISK)
        if i % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
            blocks.checkpoint()
    before.unpersist()
    return grown


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, the sum of all trees' leaves for the vector ``features``. A row goes right
    in a node if its feature is at least the node's threshold."""
    depth = Param(Params._dummy(), "depth", "levels of splits", typeConverter=TypeConverters.toInt)
    splitFeatures = Param(Params._dummy(), "splitFeatures", "feature of every inner node", typeConverter=TypeConverters.toListInt)
    thresholds = Param(Params._dummy(), "thresholds", "threshold of every inner node", typeConverter=TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "value of every leaf", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, depth=None, splitFeatures=None, thresholds=None, leaves=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        depth = self.getOrDefault("depth")
        feature, threshold, leaves = (np.array(self.getOrDefault(name)).reshape(-1, width) for name, width in (
            ("splitFeatures", 2 ** depth - 1), ("thresholds", 2 ** depth - 1), ("leaves", 2 ** depth)))

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            values, rows, total = np.stack(features), np.arange(len(features)), np.zeros(len(features))
            for f, t, leaf in zip(feature, threshold, leaves):
                node = np.zeros(len(rows), np.intp)
                for _ in range(depth):
                    node = 2 * node + 1 + (values[rows, f[node]] >= t[node])
                total += leaf[node - (2 ** depth - 1)]
            return pd.Series(total)

        return dataset.withColumn("prediction", predict(vector_to_array("features")))
