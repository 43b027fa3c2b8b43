import hashlib

import pytest

import corpus_pipeline
from creditloom.functions.literals import literal_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    collect_ids_and_texts,
    generate_text,
)
from tests.support import Stopped, open_stored_table


def write_corpus(spark, data_dir, rows, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": literal_rows(spark, labels, "doc_id bigint, quality int"),
        "benchmark": literal_rows(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stages_drop_expected_rows_and_resume_without_data_loss(
    spark, tmp_path, stop_before_commit
):
    clean_rows = [(100 + n, generate_text(100 + n, 80 + n)) for n in range(30)]
    benchmark_text = generate_text(99, 20)
    # Synthetic spam, exact and near duplicates, and a document containing a benchmark item.
    spam_rows = [(200 + n, "BUY!! NOW$$$ " * (3 + n)) for n in range(30)]
    injected_rows = [
        (50, clean_rows[0][1]),
        (300, replace_random_words(clean_rows[1][1], 0, 1)),
        (301, f"{generate_text(9, 70)} {benchmark_text}"),
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean_rows + EDGE_CASE_ROWS] + [
        (doc_id, 0) for doc_id, _ in spam_rows
    ]
    rows = clean_rows + spam_rows + injected_rows + EDGE_CASE_ROWS
    data_dir = write_corpus(spark, tmp_path / "in", rows, labels, [(0, benchmark_text)])

    stop_before_commit("exact_dedup")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    committed_folders = open_stored_table(spark, tmp_path, "quality").folders
    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    assert open_stored_table(spark, tmp_path, "quality").folders == committed_folders

    expected_rows = set(rows) - set(EDGE_CASE_ROWS)
    for (stage_name, _), dropped_rows in zip(
        corpus_pipeline.STAGES, [spam_rows, *([row] for row in injected_rows)]
    ):
        output_rows = collect_ids_and_texts(
            open_stored_table(spark, tmp_path, stage_name).read()
        )
        expected_rows -= set(dropped_rows)
        assert set(output_rows) - set(EDGE_CASE_ROWS) == expected_rows
    assert {
        (2, generate_text(2, 40)),
        (2, generate_text(3, 40)),
        (None, generate_text(4, 30)),
    } <= set(output_rows)
    assert output_rows.count((1, generate_text(1, 60))) == 1
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in output_rows
    ]
    assert len(encoded) == len(output_rows)
    assert {(row.doc_id, row.decoded_sha256) for row in encoded} == set(digests)


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [(1, 1)], [(0, generate_text(0, 9))])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
