import json
import zlib

import numpy as np
import pytest

from creditloom.functions.literals import literal_rows
from creditloom.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from creditloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
    quality_scores,
    training_labels,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
)
from tests.support import assert_same_rows, sample_dir, read_sample_rows

HIGH_QUALITY_ROWS = [(100 + n, generate_text(n, 20 + 3 * n)) for n in range(30)]
# Synthetic spam documents.
LOW_QUALITY_ROWS = [(200 + n, "BUY!! NOW$$$ " * (3 + 2 * n)) for n in range(30)]
LABELS = [
    (doc_id, int(doc_id < 200))
    for doc_id, _ in HIGH_QUALITY_ROWS[::2] + LOW_QUALITY_ROWS[::2]
]


def make_labels_df(spark, rows):
    return literal_rows(spark, rows, "doc_id bigint, quality int")


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(int)
    forest = fit_forest(
        rows[:2000], labels[:2000], BoostingSettings(n_trees=30, feature_share=1)
    )
    forest = Forest.from_json(json.loads(json.dumps(forest.to_json())))
    assert ((forest.chances(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    for row in rows[:20]:
        margin = forest.base_margin
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.chances(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_documents_are_classified_accurately(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("sf0.01", "labels")
    }
    scored = quality_scores(spark, sample_dir("sf0.01")).collect()
    assert len(scored) == len(read_sample_rows("sf0.01", "documents"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.5)
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [labels[doc_id] == prediction for doc_id, prediction in held_out.items()]
        )
        > 0.97
    )
    training_rows = training_labels(spark, sample_dir("sf0.01")).collect()
    assert not held_out.keys() & {row.doc_id for row in training_rows}


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    docs_df = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS)
    edge_case_labels = [(None, 1), (1, 1), (1, 1), (2, None), (6, 7), (999, 0)]
    model = fit_quality_model(docs_df, make_labels_df(spark, LABELS + edge_case_labels))
    scored = docs_df.select("doc_id", "text", quality_score(model)).collect()
    assert all(0 <= score <= 1 for *_, score in scored)
    assert len({score for _, text, score in scored if not text}) == 1

    retained_rows = collect_ids_and_texts(drop_low_quality(docs_df, model))
    assert_same_rows(retained_rows, [row[:2] for row in scored if row[2] >= 0.5])
    assert set(HIGH_QUALITY_ROWS) <= set(retained_rows) and not set(
        LOW_QUALITY_ROWS
    ) & set(retained_rows)


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs_df = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    labels_df = make_labels_df(spark, LABELS)
    single_partition_model, multi_partition_model = (
        fit_quality_model(
            docs_df.repartition(n), labels_df.repartition(n), max_training_rows=11
        )
        for n in (1, 4)
    )
    assert single_partition_model.to_json() == multi_partition_model.to_json()
    smoothed_positive_count = 13 / (1 + np.exp(-single_partition_model.base_margin))
    assert smoothed_positive_count == pytest.approx(round(smoothed_positive_count))


def test_model_trained_on_empty_input_drops_nothing(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert_same_rows(
        collect_ids_and_texts(
            drop_low_quality(documents(spark, LOW_QUALITY_ROWS), model)
        ),
        LOW_QUALITY_ROWS,
    )
    assert collect_ids_and_texts(drop_low_quality(documents(spark, []), model)) == []
