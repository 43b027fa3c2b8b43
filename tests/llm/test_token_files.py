import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from creditloom.llm.planes import pack_planes, unpack_planes
from creditloom.llm.token_files import TokenFiles, write_token_files
from creditloom.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

EDGE_CASE_TEXT = st.text(" \t\n.,'stlIΣé\u0301\u00a0\u2003\x1c1漢-", max_size=25)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_file("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_byte_planes_round_trip(values):
    assert unpack_planes(pack_planes(np.array(values, np.int64))).tolist() == values


def test_omits_unused_byte_planes_and_detects_corruption():
    packed = bytearray(pack_planes(np.arange(50_000, dtype=np.uint32)))
    assert packed[0] == 2
    # Flip a bit to simulate corruption.
    packed[-1] ^= 1
    with pytest.raises(zstandard.ZstdError):
        unpack_planes(packed)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "marks the start"]
)
def test_piecewise_encoding_matches_full_text_encoding(name):
    is_file = name.endswith(".json")
    tokenizer = Tokenizer.from_file(
        tokenizer_file(name if is_file else "byte_bpe_50k.json")
    )
    if not is_file:
        tokenizer.normalizer = normalizers.Prepend("_")
    encode = TextEncoder(name, tokenizer.to_str()).start()

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT | st.text(), max_size=4))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_tokenizer()


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path, encoder):
    rows = EDGE_CASE_ROWS + [(200 - n, generate_text(n, 50)) for n in range(60)]
    docs_df = documents(spark, rows)
    path = str(tmp_path)
    write_token_files(
        docs_df, encoder, path, end_id=70_000, block_ids=256, chunk_bytes=1000
    )
    stream = TokenFiles(spark, path)
    stored_rows = sorted(stream.documents().collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_str(encoder.definition)
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [
            (doc_id, [*tokenizer.encode(text or "").ids, 70_000])
            for doc_id, text in rows
        ],
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + non_null_ids
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    assert stream.manifest["n_tokens"] == end_offsets[-1]

    start = stored_rows[30].start + 1
    stop = stored_rows[50].start
    assert_same_rows(stream.documents_between(start, stop), stored_rows[30:50])
    assert stream.documents_between(end_offsets[-1], end_offsets[-1] + 9).isEmpty()


def test_empty_corpus_produces_empty_stream(spark, tmp_path, encoder):
    stream = write_token_files(documents(spark, []), encoder, str(tmp_path), end_id=1)
    assert stream.documents().isEmpty() and stream.manifest["n_tokens"] == 0
