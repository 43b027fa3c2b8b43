"""Language-agnostic text quality statistics, computed over UTF-8 bytes."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "sentence_mark_share": _SENTENCE_MARKS.encode(),
    "exclamation_share": b"!?",
    "symbol_share": string.punctuation.encode().translate(
        None, f"{_SENTENCE_MARKS}!?".encode()
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_WORD_STATISTICS = (
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
STATISTICS = (
    "n_bytes",
    "byte_entropy",
    "compressed_share",
    *_BYTE_CLASSES,
    *_WORD_STATISTICS,
)


def text_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are finite, even for empty texts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_counts = np.zeros((len(texts), 256))
    zstd_sizes = np.zeros(len(texts))
    word_stats = np.zeros((len(texts), len(_WORD_STATISTICS)))
    for row, value in enumerate(texts):
        text = value.as_py()
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        zstd_sizes[row] = len(compress(text))
        if words := text.split():
            word_stats[row] = _word_statistics(words, text)

    n_bytes = byte_counts.sum(axis=1)
    divisor = np.maximum(n_bytes, 1)
    byte_probs = byte_counts / divisor[:, None]
    entropy = -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
        axis=1
    )
    shares = [
        byte_counts[:, list(codes)].sum(axis=1) / divisor
        for codes in _BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [n_bytes, entropy, zstd_sizes / divisor, *shares, word_stats]
    )


def _word_statistics(words: list[bytes], text: bytes) -> tuple[float, ...]:
    n_words, counts = len(words), Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return (
        n_words,
        lengths.sum() / n_words,
        lengths.max(),
        np.count_nonzero(lengths <= 3) / n_words,
        len(counts) / n_words,
        max(counts.values()) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        n_words / len(lines),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    )
