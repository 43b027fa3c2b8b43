"""Exact Shapley values for boosted trees, relative to a single baseline row."""

from collections.abc import Mapping
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from creditloom.model.trees import BoostedTrees, Leaf


def shapley_values(model: BoostedTrees, baseline: Mapping[str, float | None]) -> Column:
    """Return an array of each preprocessed feature's margin contribution, in ``baseline`` order.

    Shapley values are additive over leaves, and each leaf has a closed form. A coalition reaches
    a leaf only if it includes all ``a`` features where the baseline fails the leaf's conditions,
    and none of the ``b`` features where the row fails them. Each of the former gains
    ``1 / (a * C(a + b, a))`` of the leaf's value and each of the latter loses
    ``1 / (b * C(a + b, a))``. This avoids enumerating feature subsets.
    """
    leaf_terms = [_leaf_term(leaf, baseline) for leaf in model.leaves]

    @arrow_udf("array<double>")
    def tree_shapley(*columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        is_null = np.isnan(values)
        n_features, n_rows = values.shape

        def matches_span(index, low, high, takes_null):
            in_range = (low <= values[index]) & (values[index] <= high)
            return in_range | is_null[index] if takes_null else in_range

        contributions = np.zeros_like(values)
        for required_spans, optional_spans, gains, losses in leaf_terms:
            reachable = np.ones(n_rows, bool)
            for span in required_spans:
                reachable &= matches_span(*span)
            mismatches = [reachable & ~matches_span(*span) for span in optional_spans]
            n_mismatches = sum(mismatches, np.zeros(n_rows, np.uint8))
            gain = gains.take(n_mismatches) * reachable
            loss = losses.take(n_mismatches)
            for index, *_ in required_spans:
                contributions[index] += gain
            for (index, *_), is_mismatch in zip(optional_spans, mismatches):
                contributions[index] -= loss * is_mismatch
        offsets = np.arange(n_rows + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(offsets, contributions.T.ravel())

    return tree_shapley(*baseline)


def _leaf_term(leaf: Leaf, baseline: Mapping[str, float | None]) -> tuple:
    """Return the spans the baseline fails, those it matches, and the gain and loss per ``b``."""
    required_spans, optional_spans = [], []
    for index, (feature, value) in enumerate(baseline.items()):
        if span := leaf.spans.get(feature):
            baseline_matches = (
                span.takes_null if value is None else span.low <= value <= span.high
            )
            (optional_spans if baseline_matches else required_spans).append(
                (index, *span)
            )
    a = len(required_spans)
    weighted_values = [
        leaf.value / comb(a + b, a) for b in range(len(optional_spans) + 1)
    ]
    gains = np.array([weighted / a if a else 0.0 for weighted in weighted_values])
    losses = np.array(
        [weighted / b if b else 0.0 for b, weighted in enumerate(weighted_values)]
    )
    return required_spans, optional_spans, gains, losses
