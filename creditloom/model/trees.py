"""Storage format and inference for boosted trees."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit


class Span(NamedTuple):
    """The values of one feature that lead to a leaf: a closed interval and, optionally, null."""

    low: float = -math.inf
    high: float = math.inf
    takes_null: bool = True


class Leaf(NamedTuple):
    """A leaf whose value is added to the margin of every row that matches all of its spans."""

    value: float
    spans: dict[str, Span]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive model of the log-odds of default.

    A tree is a list of nodes, rooted at node 0. A node is a leaf ``{node, leaf}`` or a split
    ``{node, feature, threshold, yes, no, missing}``, which routes values below the threshold to
    node ``yes``, nulls to node ``missing`` and all others to node ``no``.
    """

    base_margin: float
    trees: list[list[dict]]

    @cached_property
    def leaves(self) -> list[Leaf]:
        node_maps = ({node["node"]: node for node in tree} for tree in self.trees)
        return [leaf for nodes in node_maps for leaf in _leaves_below(nodes, (0,), {})]

    @cached_property
    def features(self) -> list[str]:
        """The features used by at least one split."""
        return sorted({feature for leaf in self.leaves for feature in leaf.spans})

    def first(self, n_trees: int) -> "BoostedTrees":
        """Return the model truncated to its first ``n_trees`` trees."""
        return BoostedTrees(self.base_margin, self.trees[:n_trees])

    def margin(
        self, overrides: Mapping[str, Column | float | None] | None = None
    ) -> Column:
        """Compute the log-odds of default from preprocessed features and any ``overrides``."""
        if not self.features:
            return lit(self.base_margin + math.fsum(leaf.value for leaf in self.leaves))
        inputs = {
            name: lit(value).cast("double") for name, value in (overrides or {}).items()
        }
        return self._margin_function(
            *(inputs.get(name, name) for name in self.features)
        )

    @cached_property
    def _margin_function(self):
        """Build a UDF that evaluates all trees at once over Arrow batches.

        A single SQL expression with hundreds of splits exceeds the JVM's compilation size limit
        and takes seconds to plan. Instead, each feature value maps to a bitmask of reachable
        leaves. ANDing the masks gives the leaves reached, which are summed a byte at a time.
        """
        lookups = [_allowed_leaves(self.leaves, feature) for feature in self.features]
        leaf_values = np.array([leaf.value for leaf in self.leaves])
        leaf_values = np.pad(leaf_values, (0, -len(leaf_values) % 8)).reshape(-1, 1, 8)
        base_margin = self.base_margin

        @arrow_udf("double")
        def tree_margin(*columns: pa.Array) -> pa.Array:
            reached_mask = np.full((len(columns[0]), len(leaf_values)), 0xFF, np.uint8)
            for column, (starts, leaf_masks) in zip(columns, lookups):
                positions = np.searchsorted(
                    starts, column.to_numpy(zero_copy_only=False), "right"
                )
                reached_mask &= leaf_masks.take(positions - 1, axis=0)
            bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
            margins = np.full(len(reached_mask), base_margin, np.float64)
            for sums, byte in zip((leaf_values * bits).sum(axis=2), reached_mask.T):
                margins += sums.take(byte)
            return pa.array(margins)

        return tree_margin


def _leaves_below(
    nodes: dict, path: tuple[int, ...], spans: dict[str, Span]
) -> Iterator[Leaf]:
    if path[-1] not in nodes or path[-1] in path[:-1]:
        raise ValueError(f"the path {path} does not end in a leaf")
    node = nodes[path[-1]]
    if "leaf" in node:
        yield Leaf(float(node["leaf"]), spans)
        return
    span = spans.get(node["feature"], Span())
    yes_span = Span(
        span.low, min(span.high, math.nextafter(node["threshold"], -math.inf)), False
    )
    no_span = Span(max(span.low, node["threshold"]), span.high, False)
    child_spans = {node["yes"]: yes_span, node["no"]: no_span}
    if node["yes"] == node["no"]:
        child_spans = {node["yes"]: span._replace(takes_null=False)}
    empty_span = Span(math.inf, -math.inf)
    missing_span = child_spans.get(node["missing"], empty_span)
    child_spans[node["missing"]] = missing_span._replace(takes_null=span.takes_null)
    for child, child_span in child_spans.items():
        yield from _leaves_below(
            nodes, (*path, child), {**spans, node["feature"]: child_span}
        )


def _allowed_leaves(leaves: list[Leaf], feature: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each of a feature's intervals and its bitmask of reachable leaves.

    The last start is NaN, which represents null and which NumPy sorts after every number.
    """
    spans = [leaf.spans.get(feature, Span()) for leaf in leaves]
    low, high, takes_null = map(np.array, zip(*spans))
    starts = np.unique(np.r_[-np.inf, low])[:, None]
    reachable = np.vstack([(low <= starts) & (starts <= high), takes_null])
    return np.append(starts, np.nan), np.packbits(reachable, axis=1)
