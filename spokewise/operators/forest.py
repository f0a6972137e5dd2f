"""Random forests of regression and two-class trees, grown level by level on all rows.

Values are replaced by bins once. For each level of all trees, every task sums
up the labels of its rows per tree, node and bin, one group per tree adds the
tasks' sums and picks each node's best split, and the driver keeps the trees
alone. Most inputs are indicators that are 0 on nearly every row, so a row is
counted only in bins other than its inputs' usual ones; the usual bin is what
is left of the node. Work per row thus follows the values that say something,
not the number of inputs.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors need no copy of this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows whose bins are kept together as one row of the training table, at most.
BLOCK_ROWS = 16_384

#: A bin no value falls into: every row of a node that is not split goes left.
ALL_LEFT = 255

BLOCKS = "block bigint, bins binary, label binary, weight binary"
SUMS = "tree int, sums binary"
SPLITS = "tree int, feature array<int>, bin array<int>, gain array<double>, weight array<double>, label array<double>"


@dataclass(frozen=True)
class ForestParams:
    """Forest settings. The trees are binned (``max_bins``, 255 at most) and
    depth-limited; 100 trees and seed 42 by default. A task keeps the sums of
    as many trees at a time as fit into ``max_memory_mb``."""
    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    min_instances_per_node: int = 1
    seed: int = 42
    subsample: float = 1.0
    max_memory_mb: int = 1024


@dataclass(frozen=True)
class Forest:
    """Fitted trees, one row each; the children of node i are 2i + 1 and 2i + 2."""
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    importances: np.ndarray

    def predict(self, features: str) -> Column:
        """Mean over the trees of the label mean in the leaf a row falls into."""
        feature, threshold, value, depth = self.feature, self.threshold, self.value, self.depth

        def mean_of_leaves(rows: pa.Array) -> pa.Array:
            x = rows.flatten().to_numpy(zero_copy_only=False)
            start = np.arange(len(rows)) * (len(x) // max(len(rows), 1))
            total = np.zeros(len(rows))
            for f, t, v in zip(feature, threshold, value):
                node = np.zeros(len(rows), np.intp)
                for _ in range(depth):
                    node = 2 * node + 1 + ~(x[start + f[node]] <= t[node])
                total += v[node]
            return pa.array(total / len(value))

        return F.arrow_udf(mean_of_leaves, "double")(features)


@dataclass(frozen=True)
class Bins:
    """Cut points of each input, its usual bin, and where its other bins begin among those of all inputs."""
    cuts: list
    usual: np.ndarray
    start: np.ndarray

    @property
    def all(self) -> int:
        return int(self.start[-1])

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(self.all)


def find_bins(x: np.ndarray, max_bins: int) -> Bins:
    """Bins from sampled rows: one per value, or of about equal counts if there are more values than bins.

    An input with one value in the sample gets a second bin for larger ones.
    """
    cuts, usual = [], []
    for column in x.T:
        values = np.unique(column)
        if len(values) > max_bins:
            ends = np.unique(np.searchsorted(values, np.sort(column)[np.arange(1, max_bins) * len(column) // max_bins]))
            ends = ends[ends < len(values) - 1]
        else:
            ends = np.arange(len(values) - 1)
        at = (values[ends] + values[ends + 1]) / 2 if len(ends) else values[:1]
        cuts.append(at)
        usual.append(np.bincount(np.searchsorted(at, column)).argmax())
    return Bins(cuts, np.array(usual), np.concatenate([[0], np.cumsum([len(c) for c in cuts])]))


def _binned(bins: Bins, block_rows: int):
    """Rows to blocks: for each row the bins of its unusual values, filled up with the number of all bins."""
    def block(number, batches):
        rows = pa.Table.from_batches(batches).combine_chunks()
        label, weight = (rows[c].to_numpy().astype(float) for c in ("label", "weight"))
        x = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)
        found = np.stack([np.searchsorted(c, v) for c, v in zip(bins.cuts, x.T)])
        unusual = found != bins.usual[:, None]
        place = np.cumsum(unusual, axis=0) - 1
        codes = np.full((int(unusual.sum(axis=0).max()), len(label)), bins.all, bins.code_type)
        feature, row = np.nonzero(unusual)
        found = found[feature, row]
        codes[place[feature, row], row] = bins.start[feature] + found - (found > bins.usual[feature])
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "bins": [codes.tobytes()],
            "label": [label.tobytes()], "weight": [weight.tobytes()]})

    def blocks(batches):
        number, waiting = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= block_rows:
                yield block(number, waiting)
                number, waiting = number + 1, []
        if any(b.num_rows for b in waiting):
            yield block(number, waiting)
    return blocks


def _level_sums(bins: Bins, params: ForestParams, trees: range, level: int, feature, cut, weighted: bool):
    """Per tree, sums over the task's rows of one level: draws, weights and labels by node and bin.

    The last column of bins holds the whole node. Below the last split only that is needed.
    """
    splits = level < params.max_depth
    width = bins.all + 1 if splits else 1
    nodes, first = 2 ** level, 2 ** level - 1
    # How often a row is drawn for a tree: Poisson, by a table of its quantiles.
    chance = np.exp(-params.subsample) * np.cumprod([1.0] + [params.subsample / k for k in range(1, 20)])
    times_drawn = np.searchsorted(np.cumsum(chance), (np.arange(65_536) + 0.5) / 65_536).astype(float)
    feature_of = np.repeat(np.arange(len(bins.usual)), np.diff(bins.start))
    bin_of = np.arange(bins.all) - bins.start[feature_of]
    bin_of = (bin_of + (bin_of >= bins.usual[feature_of])).astype(np.uint8)

    def sums(batches):
        total = np.zeros((len(trees), 3 if weighted else 2, nodes, width))
        for batch in batches:
            for number, codes, label, weight in zip(*(batch.column(i).to_pylist() for i in range(4))):
                label, weight = np.frombuffer(label), np.frombuffer(weight)
                n = len(label)
                codes = np.frombuffer(codes, bins.code_type).reshape(-1, n).astype(np.intp)
                dense = np.repeat(bins.usual.astype(np.uint8), n)
                slot, row = np.nonzero(codes < bins.all)
                code = codes[slot, row]
                dense[feature_of[code] * n + row] = bin_of[code]
                for i, tree in enumerate(trees):
                    random = np.random.Generator(np.random.SFC64([params.seed, tree, number]))
                    drawn = times_drawn[random.integers(0, 65_536, n, np.uint16)]
                    rows = np.flatnonzero(drawn)
                    node = np.zeros(len(rows), np.intp)
                    begin = feature[tree] * n
                    for _ in range(level):
                        node = 2 * node + 1 + (dense[begin[node] + rows] > cut[tree][node])
                    node -= first
                    drawn = drawn[rows]
                    by_weight = drawn * weight[rows] if weighted else drawn
                    summed = [drawn, by_weight, by_weight * label[rows]][0 if weighted else 1:]
                    keys = (np.take(codes, rows, axis=1) + node * width).ravel() if splits else None
                    for s, values in enumerate(summed):
                        whole = np.bincount(node, values, nodes)
                        if splits:
                            here = np.bincount(keys, np.tile(values, len(codes)), nodes * width).reshape(nodes, width)
                            here[:, -1] = whole
                            total[i, s] += here
                        else:
                            total[i, s, :, -1] += whole
        for i, tree in enumerate(trees):
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "sums": [total[i].tobytes()]})
    return sums


def _best_splits(bins: Bins, params: ForestParams, level: int, inputs_per_node: int, weighted: bool):
    """Adds up the tasks' sums of one tree and finds the split of each node that explains most of its labels."""
    nodes = 2 ** level

    def best(key, partial):
        tree = key[0].as_py()
        parts = (np.frombuffer(p.as_py()) for p in partial["sums"])
        sums = next(parts).copy()
        for p in parts:
            sums += p
        sums = sums.reshape(3 if weighted else 2, nodes, -1)
        node = sums[:, :, -1]
        feature, cut = np.zeros(nodes, np.int32), np.full(nodes, ALL_LEFT, np.int32)
        with np.errstate(divide="ignore", invalid="ignore"):
            explained = np.nan_to_num(node[-1] ** 2 / node[-2])
            # What rounding can make of a split that explains nothing.
            gain = explained * 1e-10
            if level < params.max_depth:
                random = np.random.default_rng([params.seed, tree, level])
                order = random.random((nodes, len(bins.usual))).argsort(axis=1).argsort(axis=1)
                for f, usual in enumerate(bins.usual):
                    here = sums[:, :, bins.start[f]:bins.start[f + 1]]
                    here = np.insert(here, usual, node - here.sum(axis=2), axis=2)
                    left = here.cumsum(axis=2)[:, :, :-1]
                    right = node[:, :, None] - left
                    more = left[-1] ** 2 / left[-2] + right[-1] ** 2 / right[-2] - explained[:, None]
                    enough = np.minimum(left[0], right[0]) >= max(params.min_instances_per_node, 1)
                    more = np.where(enough & (order[:, f] < inputs_per_node)[:, None], more, -np.inf)
                    at = more.argmax(axis=1)
                    more = more[np.arange(nodes), at]
                    better = more > gain
                    feature[better], cut[better], gain[better] = f, at[better], more[better]
        gain[cut == ALL_LEFT] = 0
        columns = {"feature": feature, "bin": cut, "gain": gain, "weight": node[-2], "label": node[-1]}
        return pa.table({"tree": pa.array([tree], pa.int32()), **{c: pa.array([v]) for c, v in columns.items()}})
    return best


def grow_forest(rows: DataFrame, params: ForestParams, inputs_per_node: int | None = None,
                weighted: bool = False) -> Forest:
    """Fit a forest to ``rows`` with features (array<double>), label and weight.

    Each tree is grown on its own draws with replacement. ``inputs_per_node`` of the inputs,
    all by default, may split a node. Bins come from a sample of at least 10,000 rows; everything else from all.
    """
    wanted = max(params.max_bins ** 2, 10_000)
    count = rows.count()
    share = wanted / max(count, 1)
    sample = rows.select("features")
    sample = (sample if share >= 1 else sample.sample(share, params.seed)).toArrow()["features"].combine_chunks()
    if not len(sample):
        raise ValueError("a forest needs training rows")
    bins = find_bins(sample.flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1), params.max_bins)
    inputs = len(bins.usual)
    inputs_per_node = inputs_per_node or inputs

    size = 2 ** (params.max_depth + 1) - 1
    feature = np.zeros((params.num_trees, size), np.intp)
    cut = np.full((params.num_trees, size), ALL_LEFT)
    gain, value = np.zeros((params.num_trees, size)), np.zeros((params.num_trees, size))
    opened = np.zeros((params.num_trees, size), bool)
    opened[:, 0] = True

    tasks = rows.sparkSession.sparkContext.defaultParallelism
    # Small tables are cut into smaller blocks, so that every task has some.
    block_rows = min(BLOCK_ROWS, max(1_000, count // (4 * tasks)))
    blocks = (rows.select("features", "label", "weight").mapInArrow(_binned(bins, block_rows), BLOCKS)
              .repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for level in range(params.max_depth + 1):
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            tree_mb = 24 * 2 ** level * (bins.all + 1) / 2 ** 20
            at_once = max(1, int(params.max_memory_mb / tree_mb))
            for start in range(0, params.num_trees, at_once):
                trees = range(start, min(start + at_once, params.num_trees))
                sums = blocks.mapInArrow(_level_sums(bins, params, trees, level, feature, cut, weighted), SUMS)
                found = sums.groupBy("tree").applyInArrow(
                    _best_splits(bins, params, level, inputs_per_node, weighted), SPLITS)
                for r in found.toArrow().to_pylist():
                    t, weight = r["tree"], np.array(r["weight"])
                    above = np.repeat(value[t, 2 ** (level - 1) - 1:here.start], 2) if level else np.zeros(1)
                    value[t, here] = np.where(weight > 0, np.array(r["label"]) / np.where(weight > 0, weight, 1), above)
                    split = opened[t, here] & (np.array(r["bin"]) != ALL_LEFT)
                    feature[t, here] = np.where(split, r["feature"], 0)
                    cut[t, here] = np.where(split, r["bin"], ALL_LEFT)
                    gain[t, here] = np.where(split, r["gain"], 0)
                    if level < params.max_depth:
                        opened[t, here.stop:2 * here.stop + 1] = np.repeat(split, 2)
            if not (cut[:, here] != ALL_LEFT).any():
                break
    finally:
        blocks.unpersist()

    by_feature = np.stack([np.bincount(f, g, inputs) for f, g in zip(feature, gain)])
    by_feature /= np.maximum(by_feature.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    importances = by_feature.sum(axis=0) / max(by_feature.sum(), np.finfo(float).tiny)
    ends = np.full((inputs, ALL_LEFT + 1), np.inf)
    for f, c in enumerate(bins.cuts):
        ends[f, :len(c)] = c
    return Forest(feature, ends[feature, cut], value, level, importances)
