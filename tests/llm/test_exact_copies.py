import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from creditloom.functions.literals import literal_rows
from creditloom.llm.exact_copies import (
    EXACT_DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    run_duckdb_query,
)
from tests.support import assert_same_rows, sample_dir

HOT_KEY_ROWS = [(100 + n, "Hot Text" if n % 2 else "hot text") for n in range(40)] + [
    (139, "Hot Text")
]
ROWS = EDGE_CASE_ROWS + HOT_KEY_ROWS + [(20, "É"), (21, "é")]


def test_misra_gries_has_bounded_size_and_undercount():
    rng = random.Random(0)
    stream = [str(int(rng.paretovariate(0.7))) for _ in range(5000)]
    summary, n_seen = misra_gries(
        (pa.array(stream[n : n + 50]) for n in range(0, 5000, 50)), 9
    )
    weights = {row["text_sha256"]: row["weight"] for row in summary.to_pylist()}
    assert n_seen == 5000 and len(weights) <= 9
    assert all(
        n - 500 <= weights.get(item, 0) <= n for item, n in Counter(stream).items()
    )


def test_heavy_hitters_contain_only_frequent_digests_with_exact_counts(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"rare{n // 3}") for n in range(300)]
    digests = literal_rows(spark, rows, "doc_id bigint, text_sha256 string")
    assert_same_rows(find_heavy_hitters(digests, counters=9), [("hot", 297, 100)])


@pytest.mark.parametrize("counters", [3, 1000])
def test_duplicate_groups_match_brute_force(spark, counters):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            (doc_id, text)
        )
    expected_groups, deduplicated_rows = [], []
    for digest, rows in groups.items():
        keep_id = max(
            (doc_id for doc_id, _ in rows if doc_id is not None), default=None
        )
        expected_groups += [
            (doc_id, keep_id, len(rows), doc_id == keep_id, digest)
            for doc_id, _ in rows
        ]
        deduplicated_rows.append(next(row for row in rows if row[0] == keep_id))
    docs = documents(spark, ROWS)
    assert_same_rows(find_exact_duplicates(docs, counters), expected_groups)
    assert_same_rows(
        collect_ids_and_texts(drop_exact_duplicates(docs, counters)), deduplicated_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark):
    actual = exact_duplicate_groups(spark, sample_dir("sf0.01"))
    assert_same_rows(actual, run_duckdb_query(EXACT_DUPLICATE_GROUPS_SQL, "sf0.01"))
