"""Connected components by iterative graph contraction."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from creditloom.operators.skew import lookup_join
from creditloom.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for each node in the bigint edge list ``(a, b)``.

    The component ID is one of its nodes. Nodes with no edge to another node are omitted.

    Each iteration partitions evenly by edge, so high-degree nodes do not cause skew. Tasks find
    the components within their partition, each node takes its lowest-ranked root across
    partitions, and the graph is contracted to the edges between roots. Ranks are rehashed in every
    iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    contractions = []
    for iteration in count():
        edges = materialize(
            edges.filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        roots_df = materialize(
            _local_component_roots(edges.repartition(n_partitions, "a", "b"), iteration)
        )
        if n_partitions == 1:
            break
        contractions.append(roots_df)
        contracted_df = lookup_join(edges, roots_df.toDF("a", "leader_a"), ["a"])
        contracted_df = lookup_join(
            contracted_df, roots_df.toDF("b", "leader_b"), ["b"], measure=edges
        )
        edges = contracted_df.select("leader_a", "leader_b").toDF("a", "b")

    labels_df = roots_df
    for roots_df in reversed(contractions):
        joined_df = lookup_join(
            roots_df, labels_df.toDF("leader", "component"), ["leader"]
        )
        labels_df = materialize(
            joined_df.select("node", coalesce("component", "leader").alias("of"))
        )
    return labels_df.toDF("node", "component")


def _local_component_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-ranked node reachable in any one partition."""

    def find_partition_roots(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[rank_a, rank_b][first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            [nodes, nodes[root], ranks[root]], ["node", "leader", "rank"]
        )

    rank_cols = [
        xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
        for endpoint in ("a", "b")
    ]
    candidates_df = edges.select("a", "b", *rank_cols).mapInArrow(
        find_partition_roots, "node bigint, leader bigint, rank bigint"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
