"""Batch encoding with a pretrained tokenizer, using a cache to avoid re-encoding repeated words."""

import hashlib
import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from creditloom.llm.arrays import (
    binary_array,
    concat_lists,
    flatten_bytes,
    unpack_int_lists,
)

# Bytes of text per encoding batch, and limits for the per-task cache of short pieces.
BATCH_BYTES = 4 << 20
_CACHED_PIECES = 600_000
_LONGEST_CACHED = 64
_BYTES_PER_STEP = 1 << 18

# Texts are split before a space that follows non-whitespace, and before a period or comma that
# follows a letter. The lookup tables map each byte to a bitmask with one bit per rule.
_LAST_BYTES_OF_SPACES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_BEFORE_CUT = bytes(
    (byte not in _LAST_BYTES_OF_SPACES) + 2 * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_AFTER_CUT = bytes((chr(byte) == " ") + 2 * (chr(byte) in ".,") for byte in range(256))
_PROBE_TEXT = (
    "It's one of the  U.S. tests,\n isn't it... in New York, 1,024.5 times? \u0301a \n"
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts at word boundaries, which common pre-tokenizers never match across.

    Returns the pieces dictionary-encoded: the distinct pieces, the indices that reconstruct all
    texts, and each text's offset into those indices.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = _word_ends(data, offsets)
    pieces = binary_array(data, boundaries).dictionary_encode()
    distinct = (
        pieces.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return distinct, pieces.indices.to_numpy(), np.searchsorted(boundaries, offsets)


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _BYTES_PER_STEP):
        chunk = data[start : start + _BYTES_PER_STEP + 1].tobytes()
        before = np.frombuffer(chunk.translate(_BEFORE_CUT), np.uint8)
        after = np.frombuffer(chunk.translate(_AFTER_CUT), np.uint8)
        is_boundary[start + 1 : start + len(chunk)] = before[:-1] & after[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class TextEncoder:
    """A serializable ``tokenizers`` tokenizer definition that can be sent to executors."""

    version: str
    definition: str

    @classmethod
    def from_file(cls, path: str) -> "TextEncoder":
        """Load a tokenizer's JSON file. The version is the file stem plus a content hash."""
        content = Path(path).read_bytes()
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}",
            content.decode(),
        )

    def start(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a per-task function that encodes texts to token ids, adding no special tokens."""
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache: dict[str, bytes] = {}

        def encode_text(text: str) -> bytes:
            (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = array("i", encoding.ids).tobytes()
            if len(cache) < _CACHED_PIECES and len(text) <= _LONGEST_CACHED:
                cache[text] = ids
            return ids

        def encode_whole(texts: pa.Array) -> pa.ListArray:
            return unpack_int_lists([encode_text(text) for text in texts.to_pylist()])

        def encode_pieces(texts: pa.Array) -> pa.ListArray:
            pieces, indices, offsets = distinct_pieces(texts)
            ids = unpack_int_lists(
                [cache.get(piece) or encode_text(piece) for piece in pieces]
            )
            return concat_lists(ids, indices, offsets)

        # Splitting is unsafe if the tokenizer marks the start of a text or has multi-word tokens.
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        can_split = tokenizer.pre_tokenizer is not None and encode_pieces(
            probes
        ) == encode_whole(probes)
        return encode_pieces if can_split else encode_whole
