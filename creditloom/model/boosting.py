"""Train a release with gradient-boosted trees.

Spark ML samples each partition to find candidate splits, which would make the model depend on the
partition count. To avoid this, it is trained on bin indices instead of values. The bins come from
exact quantiles, and are few and large enough that every sample includes all of them.

Spark ML's per-row time and memory overhead is too high for large datasets, so those use
``histograms``, which produces the same trees.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, posexplode

from creditloom.model.features import FEATURES
from creditloom.model.fitting import count_features, fit_preparation, prepared_counts
from creditloom.model.histograms import Tree, boost, pack_blocks
from creditloom.model.preparation import Preparation
from creditloom.model.release import Release
from creditloom.model.trees import BoostedTrees
from creditloom.operators.quantiles import bin_edges
from creditloom.sources.scratch import (
    enable_checkpoints,
    materialize,
    create_scratch_folder,
)

_BINS = 32
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000
_TASKS_FOR_SMALL_SETS = 16
_MIN_ROWS_TO_PACK = 100_000
_MIN_PACKED_ROWS_PER_TASK = 500_000
_LARGEST_VALUE = 1e300


class OneClassError(ValueError):
    """The training data does not contain both classes."""


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters.

    Training scans the data once per tree level, so the defaults use few trees and a high
    learning rate.
    """

    n_trees: int = 30
    max_depth: int = 2
    learning_rate: float = 0.3
    min_leaf_share: float = 0.02
    seed: int = 7


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed, binned and cached training data, reusable across hyperparameter settings.

    ``examples`` holds Spark ML vectors, or the output of ``pack_blocks`` for a large dataset.
    """

    preparation: Preparation
    edges: dict[str, list[float]]
    default_rate: float
    examples: DataFrame | RDD

    def train(self, settings: TreeSettings) -> Release:
        fit = self._fit_blocks if isinstance(self.examples, RDD) else self._fit_vectors
        return Release(self.preparation, fit(settings))

    def _fit_blocks(self, settings: TreeSettings) -> BoostedTrees:
        trees = boost(
            self.examples,
            self.edges,
            settings.n_trees,
            settings.max_depth,
            settings.learning_rate,
            settings.min_leaf_share,
        )
        return BoostedTrees(
            0.0, [_export_nodes(tree, self.edges, self.default_rate) for tree in trees]
        )

    def _fit_vectors(self, settings: TreeSettings) -> BoostedTrees:
        fitted = GBTClassifier(
            weightCol="weight",
            maxBins=_BINS,
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minWeightFractionPerNode=settings.min_leaf_share,
            seed=settings.seed,
        ).fit(self.examples)
        return export_trees(
            self.examples.sparkSession, fitted, self.edges, self.default_rate
        )


def count_outcomes(rows: DataFrame, label: str) -> tuple[int, float]:
    """Return the row count and default rate, or raise ``OneClassError`` if a class is missing."""
    total, default_rate = rows.agg(count("*"), avg(label)).first()
    if not total or not 0 < default_rate < 1:
        raise OneClassError(
            f"training needs both classes of {label}; its {total} rows lack one"
        )
    return total, default_rate


@contextmanager
def training_set(
    rows: DataFrame,
    row_id: str,
    label: str = "is_fpd",
    features: Sequence[str] = FEATURES,
) -> Iterator[TrainingSet]:
    """Fit preprocessing and bins on ``rows`` only, and yield a training set cached until exit.

    ``label`` is 0, 1 or a soft label in between, which is weighted across both classes.
    Partitioning and sort order depend on the row count and the unique ``row_id``, not the cluster.
    """
    enable_checkpoints(rows.sparkSession)
    total, default_rate = count_outcomes(rows, label)
    counts = count_features(rows, col(label), features)
    preparation = fit_preparation(rows, col(label), total, features, counts)
    counts_df = prepared_counts(counts, preparation).groupBy(
        "feature", _clamp_to_finite("value", default_rate)
    )
    counts_df = materialize(counts_df.agg(F.sum("n").alias("n")))
    edges = bin_edges(counts_df, "feature", "value", total, _BINS)
    edges = {name: edges[name] for name in features}

    label_col = col(label).cast("double")
    if total >= _MIN_ROWS_TO_PACK:
        prepared_df = preparation.apply(
            _repartition_and_sort(rows, row_id, total, _MIN_PACKED_ROWS_PER_TASK)
        )
        examples = pack_blocks(prepared_df, label_col, edges, default_rate)
        examples.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        clamped_cols = [_clamp_to_finite(name, default_rate) for name in features]
        prepared_df = preparation.apply(rows).select(row_id, label, *clamped_cols)
        prepared_df = _repartition_and_sort(
            prepared_df, row_id, total, _MIN_ROWS_PER_TASK
        )
        examples = _weighted_vectors(prepared_df, label_col, edges).persist()
    try:
        yield TrainingSet(preparation, edges, default_rate, examples)
    finally:
        examples.unpersist()


def train_release(
    rows: DataFrame,
    row_id: str,
    label: str = "is_fpd",
    settings: TreeSettings = TreeSettings(),
    features: Sequence[str] = FEATURES,
) -> Release:
    """Fit preprocessing and train a single model; see ``training_set``."""
    with training_set(rows, row_id, label, features) as dataset:
        return dataset.train(settings)


def _clamp_to_finite(name: str, null_value: float) -> Column:
    clamp_sql = f"greatest(least(nvl({name}, {null_value}D), {_LARGEST_VALUE}), -{_LARGEST_VALUE})"
    return expr(clamp_sql).alias(name)


def _repartition_and_sort(
    rows: DataFrame, row_id: str, total: int, min_rows_per_task: int
) -> DataFrame:
    n_partitions = max(
        min(_TASKS_FOR_SMALL_SETS, total // min_rows_per_task),
        math.ceil(total / _MAX_ROWS_PER_TASK),
    )
    return rows.repartition(n_partitions, row_id).sortWithinPartitions(row_id)


def _weighted_vectors(
    rows: DataFrame, label_col: Column, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    return rows.select(
        array_to_vector(array(*map(_bin_number, edges, edges.values()))).alias(
            "features"
        ),
        posexplode(array(1 - label_col, label_col)).alias("label", "weight"),
    ).filter(col("weight") > 0)


def _bin_number(feature: str, edges: Sequence[float]) -> Column:
    edges_sql = ", ".join(f"{edge}D" for edge in edges)
    return expr(f"double(size(filter(array({edges_sql}), edge -> edge <= {feature})))")


def _split_node(
    node: int, feature: str, threshold: float, yes: int, no: int, null_value: float
) -> dict:
    return {
        "node": node,
        "feature": feature,
        "threshold": threshold,
        "yes": yes,
        "no": no,
        "missing": yes if null_value < threshold else no,
    }


def _export_nodes(
    tree: Tree, edges: Mapping[str, Sequence[float]], null_value: float
) -> list[dict]:
    """Convert a tree from ``boost`` to the registry format; see ``export_trees``."""
    (splits, leaf_values), features = tree, list(edges)
    nodes = [
        {"node": node, "leaf": value} for node, value in enumerate(leaf_values.tolist())
    ]
    for split_index, (node, feature_index, last_bin) in enumerate(splits):
        feature = features[feature_index]
        yes = 2 * split_index + 1
        nodes[node] = _split_node(
            node, feature, edges[feature][last_bin], yes, yes + 1, null_value
        )
    return nodes


def export_trees(
    spark: SparkSession,
    fitted: GBTClassificationModel,
    edges: Mapping[str, Sequence[float]],
    null_value: float,
) -> BoostedTrees:
    """Convert a Spark ML model trained on bin indices to the registry's common scoring format.

    ``edges`` maps each feature, in model order, to the lower bound of every bin after the first.
    Nulls follow the same branch as ``null_value``. Passing the overall default rate treats a
    category with no target encoding as average.
    """
    features = list(edges)
    weights = fitted.treeWeights

    def convert_node(node: Row, weight: float) -> dict:
        if node.leftChild < 0:
            # Spark ML's tree outputs sum to half the log-odds.
            return {"node": node.id, "leaf": 2 * weight * node.prediction}
        feature = features[node.split.featureIndex]
        threshold = edges[feature][math.floor(node.split.leftCategoriesOrThreshold[0])]
        return _split_node(
            node.id, feature, threshold, node.leftChild, node.rightChild, null_value
        )

    model_path = f"{create_scratch_folder(spark)}/model"
    fitted.save(model_path)
    trees = defaultdict(list)
    for tree_id, node in sorted(spark.read.parquet(f"{model_path}/data").collect()):
        trees[tree_id].append(convert_node(node, weights[tree_id]))
    return BoostedTrees(0.0, list(trees.values()))
