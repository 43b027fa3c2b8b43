"""Histogram-based gradient boosting for large datasets.

Spark ML caches several objects per row and allocates new ones for every tree. This module caches
packed blocks with one byte per row and feature. For each tree level, tasks aggregate their blocks
by node, feature and bin, and splits are chosen from the merged histograms. There is no sampling,
and the loss, step sizes and split selection match ``GBTClassifier``, so the trees are the same.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREES_PER_CACHE = 5
_TOTALS_PER_MERGE = 64
_ROUNDING_TOLERANCE = 1e-11

# (bin indices by feature and row, labels as default probabilities, current log-odds per row).
Block = tuple[np.ndarray, np.ndarray, np.ndarray | float]
# (node, feature, last bin of the left child). Split n has child nodes 2n + 1 and 2n + 2.
Split = tuple[int, int, int]
# (splits, each node's contribution to the log-odds if it is a leaf).
Tree = tuple[list[Split], np.ndarray]


def pack_blocks(
    df: DataFrame,
    label_col: Column,
    edges: Mapping[str, Sequence[float]],
    null_value: float,
) -> RDD:
    """Bin the rows with a non-null ``label_col`` and pack them into blocks.

    ``edges`` maps each feature to the lower bound of every bin after the first. Null features are
    filled with ``null_value``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *values = (
                column.fill_null(null_value).to_numpy() for column in batch.columns
            )
            bins = [
                np.searchsorted(*pair, "right") for pair in zip(edges.values(), values)
            ]
            yield pa.record_batch(
                {
                    "bins": [np.array(bins, np.uint8).tobytes()],
                    "chances": [labels.tobytes()],
                }
            )

    def deserialize_block(packed: tuple[bytes, bytes]) -> Block:
        bins, labels = packed
        return (
            np.frombuffer(bins, np.uint8).reshape(len(edges), -1),
            np.frombuffer(labels),
            0.0,
        )

    labelled_df = df.filter(label_col.isNotNull()).select(label_col, *edges)
    return labelled_df.mapInArrow(pack_batches, "bins binary, chances binary").rdd.map(
        deserialize_block
    )


def boost(
    blocks: RDD,
    edges: Mapping[str, Sequence[float]],
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_share: float,
) -> list[Tree]:
    """Fit each tree to the residuals of the previous trees, in one pass per level.

    Margins are recomputed and cached every few trees. They always derive directly from ``blocks``,
    which keeps the lineage short without checkpointing.
    """
    n_bins = 1 + max(map(len, edges.values()))
    trees = []
    for start in range(0, n_trees, _TREES_PER_CACHE):
        cached_rdd = blocks.map(partial(_update_margins, trees[:start]))
        cached_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for _ in range(min(_TREES_PER_CACHE, n_trees - start)):
                updated_rdd = cached_rdd.map(partial(_update_margins, trees[start:]))
                splits, means = _grow_tree(
                    updated_rdd, n_bins, max_depth, min_leaf_share
                )
                # Spark ML models half the log-odds. Its first tree fits 2x the residuals with
                # weight 1, and later trees fit 4x the residuals, weighted by the learning rate.
                trees.append((splits, means * (8 * learning_rate if trees else 4)))
        finally:
            cached_rdd.unpersist()
    return trees


def _grow_tree(blocks: RDD, n_bins: int, max_depth: int, min_leaf_share: float) -> Tree:
    """Fit a least-squares regression tree to the residuals and return its splits and node means."""
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _TOTALS_PER_MERGE))
    )

    def aggregate_histograms(splits: list[Split], first_node: int) -> np.ndarray:
        histograms = blocks.map(partial(_histogram, splits, first_node, n_bins))
        return histograms.treeReduce(np.add, reduce_depth)

    splits, first_node = [], 0
    level_histograms = aggregate_histograms(splits, first_node)
    n_rows, residual_sum = level_histograms[0, 0].sum(axis=0)
    means = [residual_sum / n_rows]
    min_rows = max(1, min_leaf_share * n_rows)
    for depth in range(1, max_depth + 1):
        first_child = len(means)
        for node, histogram in enumerate(level_histograms, first_node):
            if best_split := _best_split(histogram, min_rows):
                feature, last_bin, *child_means = best_split
                splits.append((node, feature, last_bin))
                means += child_means
        if depth == max_depth or len(means) == first_child:
            break
        first_node, level_histograms = first_child, aggregate_histograms(
            splits, first_child
        )
    return splits, np.array(means)


def _best_split(
    histogram: np.ndarray, min_rows: float
) -> tuple[int, int, float, float] | None:
    """Return the split with the largest variance reduction, or None if no split qualifies.

    The result is ``(feature, last left bin, left mean, right mean)``. Ties within the rounding
    tolerance are broken by lowest feature index, then lowest bin.
    """
    left_totals = histogram.cumsum(axis=1)
    counts, sums = np.moveaxis(
        np.array([left_totals, left_totals[:, -1:] - left_totals]), -1, 0
    )
    means = sums / np.maximum(counts, 1)
    mean_diff = np.abs(means[0] - means[1])
    is_valid = (counts.min(axis=0) >= min_rows) & (mean_diff > _ROUNDING_TOLERANCE)
    if not is_valid.any():
        return None
    gains = is_valid * counts.prod(axis=0) * mean_diff**2
    feature, last_bin = np.argwhere(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE))[
        0
    ].tolist()
    return feature, last_bin, *means[:, feature, last_bin]


def _histogram(
    splits: list[Split], first_node: int, n_bins: int, block: Block
) -> np.ndarray:
    """Compute row counts and residual sums by node, feature and bin, from ``first_node`` on."""
    bins, labels, margins = block
    residuals = labels - 1 / (1 + np.exp(-margins))
    n_nodes = 2 * len(splits) + 1
    offsets = _assign_nodes(splits, bins).astype(np.intp) * n_bins
    totals = np.empty((n_nodes, len(bins), n_bins, 2))
    for feature, bin_indices in enumerate(bins):
        flat_indices = offsets + bin_indices
        for stat_index, weights in enumerate((None, residuals)):
            bin_totals = np.bincount(flat_indices, weights, n_nodes * n_bins)
            totals[:, feature, :, stat_index] = bin_totals.reshape(n_nodes, n_bins)
    return totals[first_node:]


def _update_margins(trees: list[Tree], block: Block) -> Block:
    bins, labels, margins = block
    for splits, leaf_values in trees:
        margins = margins + leaf_values.take(_assign_nodes(splits, bins))
    return bins, labels, margins


def _assign_nodes(splits: list[Split], bins: np.ndarray) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, last_bin) in enumerate(splits):
        left_child_offset = nodes.dtype.type(2 * split_index + 1 - node)
        nodes += (nodes == node) * (left_child_offset + (bins[feature] > last_bin))
    return nodes
