"""Gradient-boosted trees grown from histograms that Spark tasks add up.

The method is that of MLlib's ``GBTClassifier``: logistic loss, variance
impurity, every row and feature in every round. The training rows are kept as
blocks of bin numbers, one byte a value, and each level of a tree takes one
pass in which a task adds up whole blocks with numpy, several features at a
time. Below the root only the smaller side of each split is added up; the other
is what remains of the node above. Only these sums, whose size doesn't depend on
the number of rows, reach the driver. A table of no more than one block of rows is fitted in one task, as
starting a pass takes longer than adding it up. The outcome is an ordinary
``GBTClassificationModel``.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split thresholds come from this many rows, or all if there are fewer, as in MLlib.
THRESHOLD_ROWS = 10_000
#: After so many rounds the margins are computed from the first tree on, which keeps their lineage short.
LINEAGE_ROUNDS = 25
#: A task joins its rows to blocks of up to about this many.
BLOCK_ROWS = 100_000
#: Features are added up together while their bins have at most this many combinations.
JOINT_BINS = 2048
#: Blocks are kept as they are: packing and unpacking them in every pass takes longer than adding them up.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
#: Impurities below this count as zero.
EPSILON = 2.0 ** -52


@dataclass
class Tree:
    """A binary tree in arrays: node 1 is the root, nodes 2i and 2i + 1 are the children of node i.

    Rows at a leaf above the lowest level go on to its left, where ``value`` is the same.
    """

    feature: np.ndarray
    last_left: np.ndarray
    is_split: np.ndarray
    gain: np.ndarray
    stats: np.ndarray
    value: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = 2 << depth
        return cls(np.zeros(n, np.intp), np.full(n, 255, np.uint8), np.zeros(n, bool), np.zeros(n),
                   np.zeros((n, 3)), np.zeros(n))

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """The node that each row reaches on ``level``."""
        node = np.ones(bins.shape[1], np.min_scalar_type(len(self.feature)))
        for above in range(level):
            right = np.zeros(len(node), bool)
            for i in range(1 << above, 2 << above):
                if self.is_split[i]:
                    right |= (node == i) & (bins[self.feature[i]] > self.last_left[i])
            node += node
            node += right
        return node

    def smaller_is_right(self, level: int) -> np.ndarray:
        """For each node of ``level``, whether fewer training rows go to its right than to its left."""
        left, right = self.stats[2 << level:4 << level, 0].reshape(-1, 2).T
        return right < left


@dataclass
class Block:
    """Some training rows: bin numbers by feature, labels of -1 or 1, and the margins so far."""

    bins: np.ndarray
    sign: np.ndarray
    margin: np.ndarray | None = None

    def plus(self, trees: list[tuple[float, Tree]], depth: int) -> Block:
        margin = np.zeros(len(self.sign)) if self.margin is None else self.margin
        for weight, tree in trees:
            margin = margin + weight * tree.value.take(tree.nodes(self.bins, depth))
        return Block(self.bins, self.sign, margin)

    def target(self) -> np.ndarray:
        """What the next tree is fitted to: the labels at first, then the loss's falling slope."""
        if self.margin is None:
            return self.sign.astype(float)
        return 4.0 * self.sign / (1.0 + np.exp(2.0 * self.sign * self.margin))

    def sums(self, tree: Tree, level: int, groups: list[dict[int, int]], smaller: bool = False) -> list[np.ndarray]:
        """Count, sum and sum of squares of the targets by node of ``level`` and bins, for each group of features.

        With ``smaller``, by node of the level above, of the rows on the smaller side of its split.
        """
        nodes, node, bins, target = 1 << level, tree.nodes(self.bins, level), self.bins, self.target()
        node -= nodes
        if smaller:
            nodes >>= 1
            is_counted = np.zeros((nodes, 2), bool)
            is_counted[np.arange(nodes), tree.smaller_is_right(level - 1).astype(np.intp)] = tree.is_split[nodes:2 * nodes]
            rows = np.flatnonzero(is_counted.reshape(-1).take(node))
            node, bins, target = node.take(rows) >> 1, bins.take(rows, axis=1), target.take(rows)
        weights, found = (None, target, target * target), []
        for group in groups:
            joint = np.zeros(len(node), np.uint16)
            for feature, n_bins in group.items():
                joint *= n_bins
                joint += bins[feature]
            shape = (nodes, *group.values())
            cell = node.astype(np.intp)
            cell *= math.prod(group.values())
            cell += joint
            found.append(np.array([np.bincount(cell, w, math.prod(shape)) for w in weights], float).reshape(3, *shape))
        return found


def joint_groups(n_bins: list[int], most: int = JOINT_BINS) -> list[dict[int, int]]:
    """Features (with their numbers of bins) in few groups of at most ``most`` combinations of bins.

    Adding up a group at once takes as long as one feature; a feature's own sums follow from the group's.
    """
    groups: list[dict[int, int]] = []
    for feature in sorted(range(len(n_bins)), key=lambda f: -n_bins[f]):
        fitting = (g for g in groups if math.prod(g.values()) * n_bins[feature] <= most)
        group = next(fitting, None)
        if group is None:
            groups.append(group := {})
        group[feature] = n_bins[feature]
    return groups


def histograms(blocks: Iterable[Block], tree: Tree, level: int, n_bins: list[int],
               joint: int = JOINT_BINS, smaller: bool = False) -> Iterator[np.ndarray]:
    """Count, sum and sum of squares of a task's targets by feature, node and bin, as in :meth:`Block.sums`."""
    groups, total = joint_groups(n_bins, joint), None
    for block in blocks:
        sums = block.sums(tree, level, groups, smaller)
        total = sums if total is None else [a + b for a, b in zip(total, sums)]
    if total is not None:
        result = np.zeros((3, len(n_bins), total[0].shape[1], max(n_bins)))
        for group, sums in zip(groups, total):
            for axis, feature in enumerate(group, 2):
                others = tuple(a for a in range(2, sums.ndim) if a != axis)
                result[:, feature, :, :n_bins[feature]] = sums.sum(axis=others)
        yield result


def both_sides(above: np.ndarray, smaller: np.ndarray, is_right: np.ndarray) -> np.ndarray:
    """The histograms of a level, from those of the level above and of the smaller side of each split."""
    larger, is_right = above - smaller, is_right[:, None]
    sides = np.where(is_right, larger, smaller), np.where(is_right, smaller, larger)
    return np.stack(sides, axis=3).reshape(*above.shape[:2], -1, above.shape[3])


def joined(blocks: Iterable[Block]) -> Iterator[Block]:
    """The same rows in blocks of :data:`BLOCK_ROWS` or a little more, and one with the rest."""
    some, n = [], 0
    for block in blocks:
        some.append(block)
        n += len(block.sign)
        if n >= BLOCK_ROWS:
            yield _one(some)
            some, n = [], 0
    if some:
        yield _one(some)


def _one(blocks: list[Block]) -> Block:
    return Block(np.concatenate([b.bins for b in blocks], axis=1), np.concatenate([b.sign for b in blocks]))


def thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """At most ``max_bins - 1`` thresholds that cut ``values`` into parts of a like size."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2.0
    if len(middles) < max_bins:
        return middles
    stride = len(values) / max_bins
    found, wanted, seen = [], stride, np.cumsum(counts)
    for middle, before, after in zip(middles, seen, seen[1:]):
        if abs(before - wanted) < abs(after - wanted):
            found.append(middle)
            wanted += stride
    return np.array(found)


def impurity(stats: np.ndarray) -> np.ndarray:
    """Variance of the targets, from their count, sum and sum of squares."""
    n = np.maximum(stats[0], 1.0)
    return (stats[2] - stats[1] * stats[1] / n) / n


def grow(add_up: Callable[[Tree, int], np.ndarray], depth: int) -> Tree:
    """One regression tree from the histograms that ``add_up`` gives for each level of it."""
    tree = Tree.of_depth(depth)
    is_open = np.zeros(2 << depth, bool)
    is_open[1] = True
    for level in range(depth):
        here = np.arange(1 << level, 2 << level)
        if not is_open[here].any():
            break
        sums = add_up(tree, level)
        if level == 0:
            tree.stats[1] = sums[:, 0, 0].sum(axis=-1)
        left = sums.cumsum(axis=-1)
        total = left[..., -1:]
        left = left[..., :-1]
        right = total - left
        size = np.maximum(total[0], 1.0)
        gain = (impurity(tree.stats[here].T)[:, None] - left[0] / size * impurity(left)
                - right[0] / size * impurity(right))
        gain[(left[0] < 1) | (right[0] < 1)] = -1.0
        for i, node in enumerate(here):
            feature, cut = np.unravel_index(gain[:, i].argmax(), gain[:, i].shape)
            if is_open[node] and gain[feature, i, cut] > 0:
                tree.feature[node], tree.last_left[node], tree.is_split[node] = feature, cut, True
                tree.gain[node] = gain[feature, i, cut]
                for child, side in ((2 * node, left), (2 * node + 1, right)):
                    tree.stats[child] = side[:, feature, i, cut]
                    is_open[child] = impurity(tree.stats[child]) >= EPSILON
    tree.value[:] = tree.stats[:, 1] / np.maximum(tree.stats[:, 0], 1.0)
    for node in range(1, 1 << depth):
        if not tree.is_split[node]:
            tree.value[2 * node:2 * node + 2] = tree.value[node]
    return tree


def summed(rows: RDD, n_bins: list[int]) -> Callable[[Tree, int], np.ndarray]:
    """Adds up the levels of one tree, from the root down, with a pass over all blocks for each."""
    above = None

    def add_up(tree: Tree, level: int) -> np.ndarray:
        nonlocal above
        found = rows.mapPartitions(lambda some: histograms(some, tree, level, n_bins, smaller=level > 0)).reduce(operator.add)
        above = both_sides(above, found, tree.smaller_is_right(level - 1)) if level else found
        return above

    return add_up


def boosted(rows: RDD, rounds: int, step: float, depth: int, n_bins: list[int]) -> list[tuple[float, Tree]]:
    """The trees and their weights, with a pass over all blocks for each level."""
    blocks, trees = rows, []
    for done in range(rounds):
        before = rows
        if done:
            start, new = (blocks, trees[:]) if done % LINEAGE_ROUNDS == 0 else (rows, trees[-1:])
            rows = start.map(lambda block, new=new: block.plus(new, depth)).persist(KEPT)
        trees.append((step if done else 1.0, grow(summed(rows, n_bins), depth)))
        if before is not blocks:
            before.unpersist()
    if rows is not blocks:
        rows.unpersist()
    return trees


def boosted_in_task(blocks: list[Block], rounds: int, step: float, depth: int, n_bins: list[int]) -> list[tuple[float, Tree]]:
    """As :func:`boosted`, for few rows that are all in one task.

    Each feature is added up on its own: joint bins would outnumber the rows.
    """
    trees: list[tuple[float, Tree]] = []
    for done in range(rounds):
        if done:
            blocks = [block.plus(trees[-1:], depth) for block in blocks]
        trees.append((step if done else 1.0, grow(
            lambda tree, level: next(histograms(blocks, tree, level, n_bins, joint=1)), depth)))
    return trees


def binned(dataset: DataFrame, features: str, label: str, max_bins: int, seed: int) -> tuple[RDD, list[np.ndarray]]:
    """The rows of ``dataset`` as :class:`Block` elements, dealt out evenly, and the features' thresholds."""
    if max_bins > 256:
        raise ValueError("a bin number has to fit one byte: at most 256 bins")
    data = dataset.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    n = data.count()
    if n == 0:
        raise ValueError("boosted trees need at least one training row")
    wanted = max(max_bins * max_bins, THRESHOLD_ROWS)
    some = data.sample(wanted / n, seed) if n > wanted else data
    cuts = [thresholds(column, max_bins) for column in np.array([row.x for row in some.select("x").collect()]).T]

    def to_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column("y").to_numpy(zero_copy_only=False)
            if not np.isin(y, (0.0, 1.0)).all():
                raise ValueError("labels must be 0 or 1")
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(y), len(cuts))
            bins = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)]).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "sign": [(2 * y - 1).astype(np.int8).tobytes()]})

    def to_block(row) -> Block:
        sign = np.frombuffer(row.sign, np.int8)
        return Block(np.frombuffer(row.bins, np.uint8).reshape(-1, len(sign)), sign)

    # More than one block of rows is dealt out in shares of at least a tenth of a block.
    tasks = 1 if n <= BLOCK_ROWS else min(dataset.sparkSession.sparkContext.defaultParallelism, -(-10 * n // BLOCK_ROWS))
    blocks = data.mapInArrow(to_bins, "bins binary, sign binary").repartition(tasks)
    blocks = blocks.rdd.map(to_block)
    return blocks if tasks == 1 else blocks.mapPartitions(joined), cuts


class BoostedTrees(GBTClassifier):
    """MLlib's classifier with a faster fit, for logistic loss, all rows and all features.

    It follows the rounds, depth, step, bins, seed and columns it is given.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        depth, max_bins = self.getMaxDepth(), self.getMaxBins()
        blocks, cuts = binned(dataset, self.getFeaturesCol(), self.getLabelCol(), max_bins, self.getSeed())
        how = self.getMaxIter(), self.getStepSize(), depth, [len(cut) + 1 for cut in cuts]
        if blocks.getNumPartitions() == 1:
            trees = blocks.mapPartitions(lambda some: boosted_in_task(list(some), *how)).collect()
        else:
            blocks.persist(KEPT)
            if blocks.context.getCheckpointDir():
                # Otherwise every task of every round carries the plan that made the features.
                blocks.checkpoint()
            trees = boosted(blocks, *how)
            blocks.unpersist()
        return self._copyValues(_as_model(self.uid, trees, cuts))


def _as_model(uid: str, trees: list[tuple[float, Tree]], cuts: list[np.ndarray]) -> GBTClassificationModel:
    """The trees as MLlib's model, which scores, saves and loads them."""
    sc, array = SparkContext.getOrCreate(), JavaWrapper._new_java_array
    ml, copy = sc._jvm.org.apache.spark.ml, sc._jvm.java.util.Arrays.copyOfRange
    leaf, inner, threshold = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    calculator = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    regression = ml.regression.DecisionTreeRegressionModel

    def built(tree: Tree):
        # All sums go over at once, as a vector.
        sums = _py2java(sc, Vectors.dense(tree.stats.reshape(-1))).toArray()
        impurities = impurity(tree.stats.T)

        def node(i: int):
            numbers = float(tree.value[i]), float(impurities[i])
            stats = calculator(copy(sums, 3 * i, 3 * i + 3), int(tree.stats[i, 0]))
            if not tree.is_split[i]:
                return leaf(*numbers, stats)
            feature = int(tree.feature[i])
            cut = threshold(feature, float(cuts[feature][tree.last_left[i]]))
            return inner(*numbers, float(tree.gain[i]), node(2 * i), node(2 * i + 1), cut, stats)

        return regression(node(1), len(cuts))

    models = array([built(tree) for _, tree in trees], regression)
    weights = array([weight for weight, _ in trees], sc._jvm.double)
    return GBTClassificationModel(ml.classification.GBTClassificationModel(uid, models, weights, len(cuts), 2))
