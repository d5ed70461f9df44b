"""Cross-validate gradient-boosted trees, sharing Spark passes across all parameter sets and folds.

Each pass aggregates the histograms needed to add a level to every model's current tree. Rows are binned once
for all models. Tasks recompute margins from the trees, so no model needs its own copy of the data.

Here, "moments" are the row count, sum of residuals and sum of squared residuals of a set of rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from atalaya.functions.vectors import as_matrix
from atalaya.learning.boosting_draws import compute_bin_edges, sample_feature_subsets
from atalaya.learning.sums import sum_over_arrow
from atalaya.learning.trees import MAX_DEPTH, TASK_VALUES, pack, unpacked_rows
from atalaya.session import materialise, parallelism, run_concurrently

BLOCK_ROWS = 1 << 16
MIN_TASK_ROWS = 1 << 15
# Features are aggregated together as long as their joint histogram has at most this many cells.
MAX_JOINT_CELLS = 1 << 10
# Variance below this fraction of the mean squared residual is treated as rounding error.
MIN_VARIANCE = 1e-9


def cross_validate_log_likelihoods(
    df: DataFrame, keys: Sequence[str], settings: Sequence[GBTClassifier], n_folds: int
) -> list[list[float]]:
    """Return the mean held-out log-likelihood after each boosting round, ordered by parameter set, then fold.

    `df` must have `fold_no`, a 0/1 `label` and a `features` array, and should be a scan or a checkpoint.
    """
    spark = df.sparkSession
    n_features = len(df.first().features)
    fold_sizes = dict(df.groupBy("fold_no").count().collect())
    n_rows = sum(fold_sizes.values())
    fits = list(product(map(_validate_params, settings), range(n_folds)))

    def compute_train_edges(fold: int, max_bins: int, seed: int) -> list[list[float]]:
        return compute_bin_edges(
            df.where(f"fold_no != {fold}"),
            n_rows - fold_sizes[fold],
            n_features,
            max_bins,
            seed,
        )

    bin_specs = [(fold, params.getMaxBins(), params.getSeed()) for params, fold in fits]
    unique_specs = sorted(set(bin_specs))
    edges = dict(
        zip(
            unique_specs,
            run_concurrently(
                spark, *(partial(compute_train_edges, *spec) for spec in unique_specs)
            ),
            strict=True,
        )
    )
    all_edges = [
        np.unique(np.concatenate(feature_edges))
        for feature_edges in zip(*edges.values(), strict=True)
    ]
    models = [
        _Model.of(
            params,
            fold,
            n_rows - fold_sizes[fold],
            list(map(np.searchsorted, all_edges, edges[spec])),
        )
        for (params, fold), spec in zip(fits, bin_specs, strict=True)
    ]
    blocks = _materialize_blocks(df, keys, n_rows, all_edges)
    n_bins = [len(feature_edges) + 1 for feature_edges in all_edges]
    n_rounds = max(model.n_rounds for model in models)
    for round_no in range(n_rounds):
        _grow_trees(
            blocks,
            n_bins,
            [model for model in models if round_no < model.n_rounds],
            round_no,
        )

    def sum_log_likelihoods(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((len(models), n_rounds))
        for block in _Block.read(batches):
            for model, total in zip(models, totals, strict=True):
                if model.fold == block.fold:
                    margins = np.zeros(len(block.signs))
                    for round_no, tree in enumerate(model.trees):
                        margins += block.predictions(tree)
                        total[round_no] -= np.logaddexp(
                            0, -2 * block.signs * margins
                        ).sum()
        return totals

    model_totals = zip(
        models,
        sum_over_arrow(blocks, sum_log_likelihoods, (len(models), n_rounds)),
        strict=True,
    )
    return [
        (total[: model.n_rounds] / fold_sizes[model.fold]).tolist()
        for model, total in model_totals
    ]


def _validate_params(settings: GBTClassifier) -> GBTClassifier:
    if (
        settings.getFeatureSubsetStrategy() != "sqrt"
        or settings.getSubsamplingRate() != 1
    ):
        raise ValueError(
            "trees must use all rows, and try the square root of the number of features"
        )
    if (
        settings.getMaxIter() < 1
        or settings.getMaxBins() < 2
        or not 0 <= settings.getMaxDepth() <= MAX_DEPTH
    ):
        raise ValueError(
            f"boosting needs a round, two bins and a depth from 0 to {MAX_DEPTH}"
        )
    if not 0 < settings.getStepSize() <= 1:
        raise ValueError(
            f"the learning rate must be above 0 and at most 1, not {settings.getStepSize()}"
        )
    return settings


class _Tree(NamedTuple):
    """A regression tree. Rows start in leaf 0; each (leaf, feature, bin) split moves rows above the bin to a new leaf."""

    splits: list[tuple[int, int, int]]
    values: list[float]


class _Block:
    """A block of rows from one fold, with bin indices of shape (n_features, n_rows) and labels encoded as -1 or 1."""

    def __init__(self, fold: np.ndarray, labels: np.ndarray, bins: np.ndarray) -> None:
        self.fold = int(fold)
        self.signs = 2.0 * labels - 1
        self.bins = bins
        self._above = {}

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        return (cls(*row) for row in unpacked_rows(batches))

    def leaves(self, tree: _Tree) -> np.ndarray:
        """Return each row's leaf index. Row sets are bitmasks, and split masks are cached across trees."""
        leaf_masks = np.empty(
            (len(tree.values), math.ceil(len(self.signs) / 8)), np.uint8
        )
        leaf_masks[0] = 255
        for right_mask, (leaf, feature, threshold) in zip(
            leaf_masks[1:], tree.splits, strict=True
        ):
            if (split_mask := self._above.get((feature, threshold))) is None:
                split_mask = self._above[feature, threshold] = np.packbits(
                    self.bins[feature] > threshold
                )
            left_mask = leaf_masks[leaf]
            left_mask ^= np.bitwise_and(left_mask, split_mask, out=right_mask)
        leaves = np.zeros(len(self.signs), np.min_scalar_type(len(leaf_masks)))
        for bit in reversed(range(len(tree.splits).bit_length())):
            leaf_masks, high_bit_masks = leaf_masks[: 1 << bit], leaf_masks[1 << bit :]
            leaf_masks[: len(high_bit_masks)] |= high_bit_masks
            leaves += leaves
            leaves += np.unpackbits(
                np.bitwise_or.reduce(high_bit_masks), count=len(leaves)
            )
        return leaves

    def predictions(self, tree: _Tree) -> np.ndarray:
        return np.array(tree.values).take(self.leaves(tree))

    def residuals(self, trees: Sequence[_Tree]) -> np.ndarray:
        """Return the next tree's targets: the labels for the first tree, then the negative gradient of the loss."""
        if not trees:
            return self.signs
        margins = self.predictions(trees[0])
        for tree in trees[1:]:
            margins += self.predictions(tree)
        return 4 * self.signs / (1 + np.exp(2 * self.signs * margins))


class _Histogram:
    """Per-bin moments of a leaf's rows for a subset of features."""

    def __init__(self, features: Sequence[int], n_bins: Sequence[int]) -> None:
        self.groups = []
        for feature in features:
            if (
                not self.groups
                or math.prod(self.groups[-1].values()) * n_bins[feature]
                > MAX_JOINT_CELLS
            ):
                self.groups.append({})
            self.groups[-1][feature] = n_bins[feature]
        self.totals = [
            np.zeros((3, math.prod(group.values()))) for group in self.groups
        ]

    def add(
        self, bins: np.ndarray, row_indices: np.ndarray, residuals: np.ndarray
    ) -> None:
        moment_weights = None, residuals, np.square(residuals)
        for group, totals in zip(self.groups, self.totals, strict=True):
            cells = np.zeros(len(row_indices), np.min_scalar_type(totals.shape[1]))
            for feature, n_bins in group.items():
                cells *= n_bins
                cells += bins[feature].take(row_indices)
            cells = cells.astype(np.intp)
            for total, weights in zip(totals, moment_weights, strict=True):
                total += np.bincount(cells, weights, len(total))

    def by_feature(self) -> Iterator[np.ndarray]:
        for group, totals in zip(self.groups, self.totals, strict=True):
            for n_bins in group.values():
                totals = totals.reshape(3, n_bins, -1)
                yield totals.sum(axis=2)
                totals = totals.sum(axis=1)


@dataclass
class _Model:
    """A model trained with `fold` held out. `cuts` holds each feature's candidate thresholds as shared bin indices.

    `open_leaves` maps the leaves that the next pass tries to split to their moments (None for the root: not yet known).
    """

    fold: int
    n_rounds: int
    max_depth: int
    learning_rate: float
    min_leaf: float
    seed: int
    cuts: list[list[int]]
    trees: list[_Tree] = field(default_factory=list)
    open_leaves: dict[int, np.ndarray | None] = field(default_factory=dict)

    @classmethod
    def of(
        cls, settings: GBTClassifier, fold: int, n_rows: int, cuts: Sequence[np.ndarray]
    ) -> "_Model":
        min_leaf = max(
            settings.getMinInstancesPerNode(),
            settings.getMinWeightFractionPerNode() * n_rows,
        )
        hyperparams = (
            settings.getMaxIter(),
            settings.getMaxDepth(),
            settings.getStepSize(),
            min_leaf,
        )
        return cls(
            fold,
            *hyperparams,
            settings.getSeed(),
            [feature_cuts.tolist() for feature_cuts in cuts],
        )

    def count(self, block: _Block, histograms: dict[int, _Histogram]) -> None:
        """Accumulate a block's rows into the current tree's leaf histograms."""
        *fitted_trees, current_tree = self.trees
        residuals = block.residuals(fitted_trees)
        leaves = block.leaves(current_tree)
        order = leaves.argsort(kind="stable")
        offsets = leaves.searchsorted(
            np.arange(len(current_tree.values) + 1, dtype=leaves.dtype), sorter=order
        )
        for leaf, histogram in histograms.items():
            row_indices = order[offsets[leaf] : offsets[leaf + 1]]
            histogram.add(block.bins, row_indices, residuals.take(row_indices))

    def split(
        self, leaf: int, moments: np.ndarray | None, histograms: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Apply the split with the largest variance reduction, if any. Return the moments of the impure children."""
        tree = self.trees[-1]
        rate = self.learning_rate if len(self.trees) > 1 else 1
        cumsums = [
            (histogram.cumsum(axis=1), self.cuts[feature])
            for feature, histogram in histograms.items()
        ]
        if moments is None:
            moments = cumsums[0][0][:, -1]
            tree.values[leaf] = rate * float(moments[1] / moments[0])
        left = np.hstack([cumsum[:, cuts] for cumsum, cuts in cumsums])
        right = np.hstack(
            [cumsum[:, -1:] - cumsum[:, cuts] for cumsum, cuts in cumsums]
        )
        gains = (
            _variance(moments)
            - left[0] / moments[0] * _variance(left)
            - right[0] / moments[0] * _variance(right)
        )
        gains[np.minimum(left[0], right[0]) < self.min_leaf] = 0
        if not self.max_depth or not (gains > 0).any():
            return {}
        best = gains.argmax()
        candidates = [
            (feature, cut) for feature in histograms for cut in self.cuts[feature]
        ]
        children = {leaf: left[:, best], len(tree.values): right[:, best]}
        tree.splits.append((leaf, *candidates[best]))
        tree.values.append(0.0)
        for child, child_moments in children.items():
            tree.values[child] = rate * float(child_moments[1] / child_moments[0])
        return {
            child: child_moments
            for child, child_moments in children.items()
            if _has_variance(child_moments)
        }


def _variance(moments: np.ndarray) -> np.ndarray:
    n_rows = np.maximum(moments[0], 1)
    return (moments[2] - moments[1] * moments[1] / n_rows) / n_rows


def _has_variance(moments: np.ndarray) -> bool:
    return _variance(moments) >= max(
        math.ulp(1), MIN_VARIANCE * moments[2] / moments[0]
    )


def _grow_trees(
    blocks: DataFrame, n_bins: Sequence[int], models: Sequence[_Model], round_no: int
) -> None:
    """Grow one more tree for each model, level by level."""
    samplers = {
        seed: tee(
            sample_feature_subsets(blocks.sparkSession, seed + round_no, len(n_bins)),
            len(models),
        )
        for seed in {model.seed for model in models}
    }
    for model in models:
        model.trees.append(_Tree([], [0.0]))
        model.open_leaves = {0: None}
    for depth in range(MAX_DEPTH):
        active = [
            (model, samplers[model.seed][i])
            for i, model in enumerate(models)
            if model.open_leaves
        ]
        if not active:
            break
        candidates = [
            (model, {leaf: next(sampler) for leaf in model.open_leaves})
            for model, sampler in active
        ]
        histograms = _aggregate_histograms(blocks, n_bins, candidates)
        for model, subsets in candidates:
            children = {}
            for leaf, features in subsets.items():
                children |= model.split(
                    leaf,
                    model.open_leaves[leaf],
                    {feature: next(histograms) for feature in features},
                )
            # Reverse the order so that features are sampled for the newest leaf first.
            model.open_leaves = (
                dict(reversed(children.items())) if depth + 1 < model.max_depth else {}
            )


def _aggregate_histograms(
    blocks: DataFrame,
    n_bins: Sequence[int],
    candidates: Sequence[tuple[_Model, dict[int, list[int]]]],
) -> Iterator[np.ndarray]:
    """Aggregate per-bin moments over each model's training rows, ordered by model, leaf and candidate feature."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = [
            {leaf: _Histogram(features, n_bins) for leaf, features in subsets.items()}
            for _, subsets in candidates
        ]
        for block in _Block.read(batches):
            for (model, _), histograms in zip(candidates, totals, strict=True):
                if model.fold != block.fold:
                    model.count(block, histograms)
        return np.hstack(
            [
                moments
                for by_leaf in totals
                for histogram in by_leaf.values()
                for moments in histogram.by_feature()
            ]
        )

    ends = np.cumsum(
        [
            n_bins[feature]
            for _, subsets in candidates
            for features in subsets.values()
            for feature in features
        ]
    )
    return iter(
        np.split(
            sum_over_arrow(blocks, build_histograms, (3, ends[-1])), ends[:-1], axis=1
        )
    )


def _materialize_blocks(
    df: DataFrame, keys: Sequence[str], n_rows: int, edges: Sequence[np.ndarray]
) -> DataFrame:
    """Bin all rows and materialise them as packed blocks, repartitioned to balance the load across cores."""
    names = ["fold", "labels", "bins"]
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def pack_block(
        fold: int, chunks: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        arrays = np.array(fold), *map(np.hstack, zip(*chunks, strict=True))
        return pa.record_batch([[pack(array)] for array in arrays], names=names)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in filter(len, batches):
            folds = batch["fold_no"].to_numpy()
            labels = batch["label"].to_numpy().astype(np.uint8)
            bins = np.array(
                list(map(np.searchsorted, edges, as_matrix(batch["features"]).T)),
                bin_dtype,
            )
            for fold in np.unique(folds):
                buffers[fold].append(
                    (labels[folds == fold], bins.compress(folds == fold, axis=1))
                )
                if sum(len(chunk[0]) for chunk in buffers[fold]) >= BLOCK_ROWS:
                    yield pack_block(fold, buffers.pop(fold))
        yield from (pack_block(fold, chunks) for fold, chunks in buffers.items())

    n_cores = min(parallelism(df.sparkSession), math.ceil(n_rows / MIN_TASK_ROWS))
    repartitioned_df = df.repartition(
        n_cores * math.ceil(n_rows * len(edges) / TASK_VALUES / n_cores), *keys
    )
    schema = ", ".join(f"{name} binary" for name in names)
    return materialise(
        repartitioned_df.select("fold_no", "label", "features").mapInArrow(
            build_blocks, schema
        )
    )
