"""Depth-limited suffix sorting, partitioned across tasks by minimizer.

A *window* is a prefix of a suffix, with the minimum length of a repeat. Its *route* (partition key)
is its minimizer: the smallest hash of its k-mers. Equal windows have equal routes, as do most
adjacent windows, which can therefore be shuffled together as one *run* of overlapping windows.
"""

from collections.abc import Callable

import numpy as np

from creditloom.llm.arrays import concat_ranges, run_offsets

_ANCHOR_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def route_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, hot_routes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each text's windows into runs, and return their starts, window counts and routes.

    To reduce skew, windows whose route is in ``hot_routes`` use a hash of the full window instead.
    """
    if len(data) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words = words_at_every_byte(data)
    kmer_bytes = min(_ANCHOR_BYTES, window)
    n_kmers = len(data) - kmer_bytes + 1
    kmers_per_window = window - kmer_bytes + 1
    routes = _hashes(lambda depth: words[depth : depth + n_kmers], kmer_bytes)
    span = 1
    while span < kmers_per_window:
        step = min(span, kmers_per_window - span)
        routes = np.minimum(routes[:-step], routes[step:])
        span = span + step

    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([run_offsets(routes), offsets, stops]), kind="stable"
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    in_bounds = starts < stops[np.searchsorted(offsets, starts, "right") - 1]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]

    is_hot = np.isin(routes[starts], hot_routes)
    max_lengths = np.where(is_hot, 1, kmers_per_window)
    n_splits = -(-lengths // max_lengths)
    run = np.repeat(np.arange(len(starts)), n_splits)
    shifts = concat_ranges(np.zeros_like(starts), n_splits) * max_lengths[run]
    starts = starts[run] + shifts
    lengths = np.minimum(lengths[run] - shifts, max_lengths[run])
    routes = routes[starts]
    hot_starts = starts[is_hot[run]]
    routes[is_hot[run]] = _hashes(lambda depth: words[hot_starts + depth], window)
    return starts, lengths, routes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hash bits so that even minimum hashes are evenly distributed."""
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_later_repeats(
    words: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the indices into ``starts`` of windows that also occur in an earlier document.

    Input must be sorted by ``groups``, the most significant digit, and then by document. Each radix
    sort pass stably sorts by the next few bytes and drops groups confined to a single document.
    Once the depth reaches ``window``, the remaining groups are exactly the repeated windows.
    """
    suffixes = np.arange(len(starts))
    keys = groups
    depth = 0
    while True:
        boundaries = run_offsets(keys)
        sizes = np.diff(boundaries)
        first_doc_ids = doc_ids[suffixes[boundaries[:-1]]]
        if depth == window:
            return np.sort(
                suffixes[doc_ids[suffixes] != np.repeat(first_doc_ids, sizes)]
            )
        is_shared = first_doc_ids != doc_ids[suffixes[boundaries[1:] - 1]]
        suffixes = suffixes[np.repeat(is_shared, sizes)]
        sizes = sizes[is_shared]

        # The digit uses the bytes of the 64-bit key that the group index does not need.
        digit_bytes = min(window - depth, (63 - len(sizes).bit_length()) // 8)
        digits = words[starts[suffixes] + depth].byteswap() >> (64 - 8 * digit_bytes)
        keys = (
            np.repeat(np.arange(len(sizes), dtype=np.uint64) << 8 * digit_bytes, sizes)
            | digits
        )
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        depth = depth + digit_bytes


def _hashes(words_at: Callable[[int], np.ndarray], n_bytes: int) -> np.ndarray:
    hashes = _HASH_MULTIPLIER
    for depth in range(0, n_bytes, 8):
        hashes = mix_hashes(
            hashes ^ (words_at(depth) << 8 * max(0, depth + 8 - n_bytes))
        )
    return hashes
