"""Hash a text's word shingles (n-grams) to 64-bit keys.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width produces one shingle, and a text without words produces none.
"""

import numpy as np
import xxhash

from creditloom.llm.arrays import run_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 6
_LONGEST = 2**_LENGTH_BITS - 1


def shingle_keys(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle keys in ascending order.

    The high bits sort shingles of long words first. Long words tend to be rare, so this approximates
    a rarest-first order without counting frequencies.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    shingle_hashes, shingle_lengths = np.zeros((2, n_shingles), np.uint64)
    for i in range(width):
        shingle_hashes = (
            shingle_hashes ^ word_hashes[i : i + n_shingles]
        ) * _HASH_MULTIPLIER
        shingle_lengths += word_lengths[i : i + n_shingles]
    inverted_lengths = _LONGEST - np.minimum(shingle_lengths, _LONGEST)
    keys = np.sort(
        inverted_lengths << (64 - _LENGTH_BITS) | shingle_hashes >> _LENGTH_BITS
    )
    return keys[run_offsets(keys)[:-1]]
