from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from creditloom.llm.token_ledger import TokenLedger
from creditloom.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import Stopped, assert_same_rows


@pytest.fixture(scope="module")
def encoders():
    names = ("byte_bpe_50k.json", "word_bpe_49k.json")
    return [TextEncoder.from_file(tokenizer_file(name)) for name in names]


def make_document_batch(spark, rows, source="web", lang="en"):
    return documents(spark, rows).withColumns(
        {"source": lit(source), "lang": lit(lang)}
    )


def compute_expected_totals(encoder, **texts_by_source) -> list[tuple]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    totals = defaultdict(int)
    for source, texts in texts_by_source.items():
        for text in texts:
            totals[source] += np.array(
                [1, len(tokenizer.encode(text).ids), len(text.encode())]
            )
    return [
        (source, "en", encoder.version, *sums.tolist())
        for source, sums in totals.items()
    ]


def test_totals_after_upserts_and_deletes_match_full_recount(spark, tmp_path, encoders):
    ledger, (old_encoder, new_encoder) = TokenLedger(spark, str(tmp_path)), encoders
    a, b, c, d = (generate_text(n, 10 * n) for n in range(1, 5))
    assert ledger.commit(
        "load", encoders, make_document_batch(spark, [(1, a), (2, b), (3, c)])
    )
    assert ledger.commit(
        "revise", [new_encoder], make_document_batch(spark, [(2, d)], source="books")
    )
    assert_same_rows(
        ledger.totals(),
        compute_expected_totals(old_encoder, web=[a, b, c])
        + compute_expected_totals(new_encoder, web=[a, c], books=[d]),
    )

    deletes_df = documents(
        spark, [(2, None), (2, None), (3, None), (99, None), (None, None)]
    )
    assert ledger.commit(
        "clean", [new_encoder], make_document_batch(spark, [(3, b)]), deletes_df
    )
    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("load", encoders, make_document_batch(spark, [(7, a)]))
    assert_same_rows(
        reopened.totals(),
        compute_expected_totals(old_encoder, web=[a])
        + compute_expected_totals(new_encoder, web=[a, b]),
    )
    assert sorted(row.doc_id for row in reopened.document_counts().collect()) == [
        1,
        1,
        3,
    ]


@pytest.mark.parametrize("table", ["journal", "totals"])
def test_retried_batch_is_counted_exactly_once(
    spark, tmp_path, encoders, stop_before_commit, table
):
    batch = (
        "load",
        encoders[:1],
        make_document_batch(spark, [(None, "no id"), (1, "an id")]),
    )
    stop_before_commit(table)
    with pytest.raises(Stopped):
        TokenLedger(spark, str(tmp_path)).commit(*batch)
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(*batch)
    assert_same_rows(
        ledger.totals(), compute_expected_totals(encoders[0], web=["no id", "an id"])
    )


def test_handles_empty_batches_and_edge_case_rows(spark, tmp_path, encoders):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("empty")
    assert ledger.totals().isEmpty()

    ledger.commit(
        "odd",
        encoders[:1],
        make_document_batch(spark, EDGE_CASE_ROWS + [(None, None)], None, None),
    )
    rows_by_length = sorted(
        EDGE_CASE_ROWS, key=lambda row: len((row[1] or "").encode())
    )
    texts = [
        *{
            doc_id: text or "" for doc_id, text in rows_by_length if doc_id is not None
        }.values(),
        "",
    ]
    texts += [text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is None]
    (expected,) = compute_expected_totals(encoders[0], web=texts)
    assert_same_rows(ledger.totals(), [(None, None, *expected[2:])])
