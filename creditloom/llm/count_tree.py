"""A packed R-tree over count vectors for Jaccard similarity search.

A set's *count vector* holds the number of its tokens in each hash bucket. The intersection size of
two sets is at most the sum of the element-wise minima, and the union size is at least the sum of
the maxima. Using a bounding box's upper and lower corners gives bounds for every point inside it.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from creditloom.llm.arrays import concat_ranges

_FANOUT = 8
_PAIRS_PER_STEP = 8192


class CountTree:
    """An R-tree that indexes multiple tiles, so small tiles can be searched in one batch.

    Each point's tile and set size are extra coordinates that determine the leaf packing order.
    """

    def __init__(self, counts: np.ndarray, tiles: np.ndarray):
        coords = _tile_size_coordinates(counts, tiles)
        self._points = np.lexsort(coords.T[::-1])
        counts = counts[self._points]
        coords = coords[self._points]
        # Bounding boxes per level, leaves first: (min counts, max counts, min coords, max coords).
        self._levels = [(counts, counts, coords, coords)]
        while (n_boxes := len(self._levels[-1][0])) > 1:
            children = np.arange(0, n_boxes, _FANOUT)[:, None] + np.arange(_FANOUT)
            children = children.clip(max=n_boxes - 1)
            corners = zip((np.min, np.max, np.min, np.max), self._levels[-1])
            self._levels.append(
                tuple(agg(bounds[children], axis=1) for agg, bounds in corners)
            )

    def search(
        self,
        counts: np.ndarray,
        tiles: np.ndarray,
        threshold: Fraction,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, point, bound)`` arrays for the candidate pairs.

        A pair is a candidate if both sides are in the same tile, it passes ``pair_filter``, and its
        Jaccard upper bound is at least ``threshold``.
        """
        tiles, sizes = _tile_size_coordinates(counts, tiles).T
        queries = np.arange(len(counts) if len(self._points) else 0)
        boxes = np.zeros_like(queries)

        def meets_threshold(
            numerator: np.ndarray, denominator: np.ndarray
        ) -> np.ndarray:
            return (
                numerator * threshold.denominator >= denominator * threshold.numerator
            )

        for height in reversed(range(len(self._levels))):
            min_counts, max_counts, min_coords, max_coords = self._levels[height]
            tile, size = tiles[queries], sizes[queries]
            is_candidate = (min_coords[boxes, 0] <= tile) & (
                tile <= max_coords[boxes, 0]
            )
            is_candidate &= meets_threshold(
                size, min_coords[boxes, 1]
            ) & meets_threshold(max_coords[boxes, 1], size)
            if height == 0:
                is_candidate &= pair_filter(queries, self._points[boxes])
            queries = queries[is_candidate]
            boxes = boxes[is_candidate]

            overlap = _sum_box_bounds(np.minimum, counts, queries, max_counts, boxes)
            union = _sum_box_bounds(np.maximum, counts, queries, min_counts, boxes)
            keep_mask = meets_threshold(overlap, union)
            queries = queries[keep_mask]
            boxes = boxes[keep_mask]
            if height > 0:
                starts = boxes * _FANOUT
                n_children = np.minimum(
                    _FANOUT, len(self._levels[height - 1][0]) - starts
                )
                queries = np.repeat(queries, n_children)
                boxes = concat_ranges(starts, n_children)
        return queries, self._points[boxes], overlap[keep_mask] / union[keep_mask]


def _tile_size_coordinates(counts: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    return np.column_stack([tiles, counts.sum(axis=1, dtype=np.int64)])


def _sum_box_bounds(
    op: np.ufunc,
    counts: np.ndarray,
    queries: np.ndarray,
    corners: np.ndarray,
    boxes: np.ndarray,
) -> np.ndarray:
    sums = np.empty(len(queries), np.int64)
    for start in range(0, len(queries), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        sums[batch] = op(counts[queries[batch]], corners[boxes[batch]]).sum(
            axis=1, dtype=np.uint32
        )
    return sums
