import hashlib
import random
import unicodedata

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from creditloom.functions.literals import literal_rows
from creditloom.llm.bpe import (
    WORD_PATTERN,
    bpe_round_trip,
    decode,
    encode,
    merge_word,
    read_ranks,
)
from creditloom.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, sample_dir, read_sample_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pretokenization_and_merges_match_tiktoken(ranks, library_ids):
    chars = (chr(code_point) for code_point in range(0x3400))
    assigned_chars = [char for char in chars if unicodedata.category(char) != "Cn"]
    text = (
        "".join(f"a{char} {char}1  {char}{char}.'s" for char in assigned_chars)
        + "ab" * 999
    )
    words = regex.findall(WORD_PATTERN, text)
    assert [
        i for word in words for i in merge_word(word.encode(), ranks)
    ] == library_ids(text)


def test_encodes_and_decodes_edge_case_rows(
    spark, as_on_a_large_corpus, ranks, library_ids
):
    rng = random.Random(0)
    alphabet = "   \n\t.,'sllaé\u00a0\u2003\x1c1漢"
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(alphabet, k=n))) for n in range(150)
    ]
    encoded = encode(documents(spark, rows), ranks, block_bytes=3000)
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(encoded.withColumn("bytes", decode("ids", ranks)), expected)


def test_encode_handles_empty_input_and_invalid_utf8(spark, ranks, library_ids):
    assert encode(documents(spark, []), ranks).isEmpty()
    assert_same_rows(
        encode(documents(spark, [(1, None), (2, "")]), ranks), [(1, []), (2, [])]
    )
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text"
    )
    assert encode(invalid_utf8_df, ranks).first().ids == library_ids("a\ufffdb")


def test_unknown_ids_decode_to_null(spark, ranks):
    a_id = ranks[b"a"]
    id_lists = [[a_id, a_id], [], None, [a_id, 10**6], [-1], [None], [a_id]]
    ids_df = literal_rows(
        spark, [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row[0] for row in ids_df.select(decode(col("ids"), ranks)).collect()]
    assert decoded == [b"aa", b"", None, None, None, None, b"a"]


def test_sample_corpus_round_trips(spark, library_ids):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        texts = (",".join(map(str, ids)), row["text"])
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = [
        build_expected_row(row) for row in read_sample_rows("sf0.001", "documents")
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir("sf0.001")), expected)
