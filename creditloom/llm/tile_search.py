"""Per-task similarity search over the tiles of a Jaccard join.

Input rows are sorted by ``(cell, tile, visits, searches, node)`` and include their current
``group`` and ``counts``. A row's candidates always precede it, so only one tile's build-side rows
are held in memory while the probe-only rows (flagged by ``visits``) are streamed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
)
from creditloom.llm.count_tree import CountTree

_PAIRS_PER_STEP = 1 << 17
_LINK = pa.struct({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts in the smallest integer type that fits, prefixed by its byte width."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def search_tiles(
    batches: Iterator[pa.RecordBatch],
    threshold: Fraction,
    n_groups: int,
    all_edges: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b, similarity)`` edges: all if ``all_edges``, else only those merging two groups.

    The tree indexes count vectors folded to ``n_groups`` buckets. If the rows include shingle
    ``keys``, these are used to verify its candidate pairs. Otherwise the similarity is only an
    upper bound computed from the unfolded counts.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        tiles = _Tiles(rows, threshold, n_groups)
        edges = list(tiles.links(len(rows) - len(batch), all_edges))
        yield pa.RecordBatch.from_struct_array(pa.array(edges, _LINK))
        carryover = [tiles.last_residents()]


def _fold_counts(counts: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum a count vector into ``n_groups`` buckets. ``n_groups`` must divide its length."""
    if len(counts) == n_groups:
        return counts
    folded = counts.reshape(-1, n_groups).sum(axis=0)
    return folded.astype(np.min_scalar_type(folded.max()))


class _Tiles:
    def __init__(self, rows: pa.RecordBatch, threshold: Fraction, n_groups: int):
        cell, tile, probe_only, self._searches, self._nodes, self._groups = (
            np.array(rows[name])
            for name in ("cell", "tile", "visits", "searches", "node", "group")
        )
        self._rows = rows
        self._threshold = threshold
        self._residents = np.flatnonzero(~probe_only)
        self._tiles = np.r_[
            0, np.cumsum((cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1]))
        ]
        packed = rows["counts"].to_pylist()
        self._unfolded = [
            np.frombuffer(buffer, f"u{buffer[0]}", offset=1) for buffer in packed
        ]
        self._counts = np.array(
            [_fold_counts(counts, n_groups) for counts in self._unfolded]
        )
        self._tree = CountTree(
            self._counts[self._residents], self._tiles[self._residents]
        )
        self._keys = None
        if "keys" in rows.column_names:
            data, offsets = flatten_bytes(rows["keys"])
            self._keys = np.split(data.view(np.uint64), offsets[1:-1] // 8)

    def links(
        self, first_row: int, all_edges: bool
    ) -> Iterator[tuple[int, int, float]]:
        groups, threshold = self._groups, self._threshold
        for row, candidates in self._survivors(first_row):
            while len(candidates := candidates[groups[candidates] != groups[row]]):
                for n_checked, candidate in enumerate(candidates, start=1):
                    intersection, union = self._overlap(row, candidate)
                    if (
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    ):
                        yield self._nodes[row], self._nodes[
                            candidate
                        ], intersection / union
                        if not all_edges:
                            groups[groups == groups[row]] = groups[candidate]
                            break
                candidates = candidates[n_checked:]

    def last_residents(self) -> pa.RecordBatch:
        """Return the last tile's build rows with updated groups, since a tile may span batches."""
        index = self._rows.schema.get_field_index("group")
        rows = self._rows.set_column(
            index, self._rows.field(index), pa.array(self._groups)
        )
        return rows.take(
            self._residents[self._tiles[self._residents] == self._tiles[-1]]
        )

    def _survivors(self, first_row: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with its build-side candidates, highest similarity bound first."""
        probe_rows = first_row + np.flatnonzero(self._searches[first_row:])
        max_pairs = np.bincount(self._tiles)[self._tiles[probe_rows]]
        for start, stop in iter_slices(lengths_to_offsets(max_pairs), _PAIRS_PER_STEP):
            rows, candidates = self._search(probe_rows[start:stop])
            boundaries = run_offsets(rows)
            yield from zip(
                rows[boundaries[:-1]], np.split(candidates, boundaries[1:-1])
            )

    def _search(self, probe_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def should_compare(query: np.ndarray, point: np.ndarray) -> np.ndarray:
            row = probe_rows[query]
            candidate = self._residents[point]
            # If both are probe rows, only the one with the higher node id checks the pair.
            owns_pair = ~self._searches[candidate] | (
                self._nodes[row] > self._nodes[candidate]
            )
            return owns_pair & (self._groups[row] != self._groups[candidate])

        query, point, upper_bound = self._tree.search(
            self._counts[probe_rows],
            self._tiles[probe_rows],
            self._threshold,
            should_compare,
        )
        order = np.lexsort((-upper_bound, query))
        return probe_rows[query[order]], self._residents[point[order]]

    def _overlap(self, row: int, candidate: int) -> tuple[int, int]:
        """Return two rows' intersection and union sizes, or bounds on them if there are no keys."""
        if self._keys is None:
            pair = self._unfolded[row], self._unfolded[candidate]
            left, right = (_fold_counts(counts, min(map(len, pair))) for counts in pair)
            return int(np.minimum(left, right).sum()), int(
                np.maximum(left, right).sum()
            )
        left = self._keys[row]
        right = self._keys[candidate]
        intersection = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return intersection, len(left) + len(right) - intersection
