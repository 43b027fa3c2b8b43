"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import asdict, dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2
    # Fraction of features sampled per tree, so that no single feature dominates the ensemble.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble of complete binary trees of equal depth, one per row of each array.

    Node ``i`` has left child ``2i + 1`` and right child ``2i + 2``. Values above the threshold go
    right. A node that does not split has an infinite threshold.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorized over all rows and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_splits].sum(axis=1)
        )

    def to_json(self) -> dict:
        return {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }

    @classmethod
    def from_json(cls, data: dict) -> "Forest":
        arrays = (np.array(data[name]) for name in ("features", "thresholds", "leaves"))
        return cls(data["base_margin"], *arrays)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Minimize log loss with Newton boosting. With no training rows, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, settings.n_bins) for column in rows.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    rng = np.random.default_rng(settings.seed)
    trees = []
    for _ in range(settings.n_trees):
        sampled = rng.permutation(len(bins))[
            : max(1, round(settings.feature_share * len(bins)))
        ]
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        features, split_bins, leaf_ids = _grow_tree(
            bins[sampled], gradients, hessians, settings
        )
        gradient_sums, hessian_sums = (
            np.bincount(leaf_ids, weights, 2**settings.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = (
            -settings.learning_rate * gradient_sums / (hessian_sums + settings.l2)
        )
        margins += leaf_values[leaf_ids]
        trees.append(
            (sampled[features], edges[sampled[features], split_bins], leaf_values)
        )
    return Forest(base_margin, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between values and infinite for the last and unused bins.

    Most edges are at quantiles. The rest are in the widest gaps, which often separate classes.
    """
    distinct, counts = np.unique(values, return_counts=True)
    edge_idx = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
        ranks = np.linspace(0, len(values), n_bins - len(gap_idx) + 1)[1:-1]
        edge_idx = np.union1d(
            gap_idx, np.searchsorted(counts.cumsum(), ranks).clip(max=edge_idx[-1])
        )
    edges = np.full(n_bins, np.inf)
    edges[: len(edge_idx)] = (distinct[edge_idx] + distinct[edge_idx + 1]) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and last bin that goes left, and each row's leaf index."""
    n_bins = settings.n_bins
    row_idx = np.arange(len(gradients))
    node_ids = np.zeros(len(row_idx), np.intp)
    features, split_bins = [], []

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    for level in range(settings.depth):
        n_nodes = 2**level
        hist_idx = node_ids * n_bins + bins
        histograms = np.array(
            [
                [
                    np.bincount(indices, weights, n_nodes * n_bins)
                    for indices in hist_idx
                ]
                for weights in (gradients, hessians, None)
            ]
        )
        left = (
            histograms.reshape(3, len(bins), n_nodes, n_bins)
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        parent = left[..., -1:]
        right = parent - left
        is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
        gains = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(parent), 0
        )
        gains = gains.reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
        split_bin[gains.max(axis=1) <= 1e-9] = n_bins - 1
        node_ids = 2 * node_ids + (
            bins[feature[node_ids], row_idx] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_ids


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
