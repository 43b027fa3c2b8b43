import random
import re

import numpy as np
import pytest

from creditloom.llm.repeated_spans import remove_repeated_spans
from creditloom.llm.suffix_sort import route_runs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, read_sample_rows


def brute_force_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    rows, min_doc_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), sum(removal_mask), spans, retained_bytes))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 50, **options
) -> None:
    result_rows = remove_repeated_spans(
        documents(spark, rows), window, **options
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert_same_rows(actual, brute_force_repeated_spans(rows, window))


def test_edge_cases_and_window_boundaries_match_brute_force(
    spark, as_on_a_large_corpus
):
    passage = "".join(f"{n:03d}-" for n in range(40))
    texts = [
        passage,
        f"[{passage[:49]}]",
        f"({passage[:50]})",
        passage[100:150] + passage[:50],
    ]
    texts += [
        "x" * 30,
        "x" * 30,
        "x" * 60,
        "z" * 200,
        "ab" * 200,
        "ba" * 26,
        generate_text(7, 30) * 3,
    ]
    texts += [replace_random_words(generate_text(8, 120), n, n % 5) for n in range(20)]
    texts += [
        f"{generate_text(n, 9)} one line that they all have {generate_text(n % 9, 9)}"
        for n in range(400)
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + list(enumerate(texts, start=100)), bucket_bytes=20_000
    )


@pytest.mark.parametrize("window", [1, 13, 21])
def test_custom_window_sizes_match_brute_force(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark, [(n, "".join(rng.choices("aab", k=3 * n))) for n in range(70)], window
    )


def test_sample_corpus_matches_brute_force(spark):
    assert_matches_brute_force(
        spark,
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows("sf0.001", "documents")
        ],
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_identical_windows_share_a_route_when_hot_routes_are_split():
    text = (generate_text(1, 40) + generate_text(2, 9) + generate_text(1, 40)).encode()
    data = np.frombuffer(text, np.uint8)
    offsets = np.array([0, len(text)])
    hot_routes = route_runs(data, offsets, 50, np.empty(0, np.uint64))[2][::2]
    starts, lengths, routes = route_runs(data, offsets, 50, hot_routes)
    assert not set(routes) & set(hot_routes)
    window_starts = [
        start + step for start, length in zip(starts, lengths) for step in range(length)
    ]
    assert window_starts == list(range(len(text) - 49))
    windows = [text[start : start + 50] for start in window_starts]
    assert len(set(zip(windows, np.repeat(routes, lengths)))) == len(set(windows))
