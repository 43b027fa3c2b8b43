"""Conversions between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead, so that empty values also count toward the batch size.
_ROW_BYTES = 16


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch. Values are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                pending = [pa.concat_batches(pending)]
                remaining_bytes = target_bytes
                yield pending.pop()
    if pending:
        yield pa.concat_batches(pending)
    # The worker is reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def iter_slices(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` ranges of whole values, each about ``target_size`` elements long."""
    start, count = 0, len(offsets) - 1
    while start < count:
        stop = min(
            int(np.searchsorted(offsets, int(offsets[start]) + target_size)), count
        )
        yield start, stop
        start = stop


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in ascending order, with the sorted indices where it occurs."""
    order = np.argsort(values, kind="stable")
    offsets = run_offsets(values[order])
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield int(values[order[start]]), order[start:stop]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying the bytes. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_int_lists(packed: Sequence[bytes]) -> pa.ListArray:
    """Deserialize int32 lists from native-endian bytes, the format used by caches."""
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return list_array(
        np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
    )


def concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[offsets])
