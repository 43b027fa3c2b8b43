"""Encode integer arrays as compressed byte planes.

Plane ``k`` holds byte ``k`` of every value. The high bytes of token ids, lengths and positions vary
far less than the low ones, so separate planes compress better than the interleaved values.

Layout, little-endian: the number of planes (1 byte), the size of each (4 bytes), then one zstandard
frame per plane, least significant byte first. High planes that are all zero are omitted.
"""

import struct

import numpy as np
import zstandard

_COMPRESSION_LEVEL = 1


def pack_planes(values: np.ndarray) -> bytes:
    unsigned = np.ascontiguousarray(values).astype(f"<u{values.itemsize}", copy=False)
    n_planes = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    planes = unsigned.view(np.uint8).reshape(-1, values.itemsize).T[:n_planes]
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_checksum=True)
    frames = [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]
    return b"".join(
        [struct.pack(f"<B{n_planes}I", n_planes, *map(len, frames)), *frames]
    )


def unpack_planes(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode packed byte planes. Negative values require the dtype they were packed with."""
    dtype = np.dtype(dtype).newbyteorder("<")
    decompressor = zstandard.ZstdDecompressor()
    planes = []
    offset = 1 + 4 * packed[0]
    for size in struct.unpack_from(f"<{packed[0]}I", packed, 1):
        planes.append(decompressor.decompress(packed[offset : offset + size]))
        offset += size
    interleaved = np.zeros((len(planes[0]), dtype.itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        interleaved[:, byte_index] = np.frombuffer(plane, np.uint8)
    return interleaved.reshape(-1).view(dtype)
