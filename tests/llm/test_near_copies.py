import re
from fractions import Fraction
from itertools import combinations

import numpy as np

from creditloom.functions.literals import literal_rows
from creditloom.llm import near_copies
from creditloom.llm.count_tree import CountTree
from creditloom.llm.near_copies import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate documents.

    Includes clusters near the similarity threshold, a transitive chain, a pair exactly at the
    threshold, and a passage shared by many documents.
    """
    texts = [
        replace_random_words(generate_text(n % 3 + 10, 150), n, n % 7)
        for n in range(90)
    ]
    texts += [
        " ".join(generate_text(20, 200).split()[4 * n : 4 * n + 100]) for n in range(12)
    ]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (8, 9, 11, 12)]
    texts += [
        f"{generate_text(21, 70)} {generate_text(30 + n, 5 + n)}" for n in range(25)
    ]
    # Two near duplicates whose count vectors differ in length.
    texts += [
        " ".join(generate_text(22, 2100).split()[:length]) for length in (2000, 2100)
    ]
    return EDGE_CASE_ROWS + [(400 - n, text) for n, text in enumerate(texts)]


def shingles(text: str | None, width: int) -> frozenset:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def jaccard_similarity(left: frozenset, right: frozenset) -> Fraction:
    n_shared = len(left & right)
    return Fraction(n_shared, len(left) + len(right) - n_shared or 1)


def min_non_null_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            b not in clusters[a]
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= threshold
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingle_set),
            min_non_null_id(rows[n][0] for n in cluster),
            len(cluster),
        )
        for (doc_id, _), shingle_set, cluster in zip(rows, shingle_sets, clusters)
    ]


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, (700, 5)).astype(np.uint8)
    tiles = rng.integers(0, 4, 700)
    matches = CountTree(counts, tiles).search(
        counts[:99], tiles[:99], Fraction(4, 5), np.not_equal
    )
    overlap = np.minimum(counts[:99, None], counts).sum(axis=2)
    union = np.maximum(counts[:99, None], counts).sum(axis=2)
    is_similar = (5 * overlap >= 4 * union) & (tiles[:99, None] == tiles)
    assert sorted(zip(*matches[:2])) == [
        (a, b) for a, b in np.argwhere(is_similar) if a != b
    ]


def test_components_and_links_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    threshold = Fraction(9, 10)
    join = JaccardJoin(documents(spark, rows), width=3, threshold=0.9)
    assert_same_rows(join.components(), brute_force_clusters(rows, 3, threshold))

    doc_shingles = [(doc_id, shingles(text, 3)) for doc_id, text in rows]
    representative_ids = {
        shingle_set: min_non_null_id(
            n for n, other in doc_shingles if other == shingle_set
        )
        for _, shingle_set in doc_shingles
        if shingle_set
    }
    assert_same_rows(
        join.representatives(),
        [
            (n, representative_ids.get(shingle_set, n))
            for n, shingle_set in doc_shingles
        ],
    )
    similar_pairs = [
        pair
        for pair in combinations(representative_ids, 2)
        if jaccard_similarity(*pair) >= threshold
    ]
    expected = [
        (*sorted(map(representative_ids.get, pair)), float(jaccard_similarity(*pair)))
        for pair in similar_pairs
    ]
    assert 0.9 in {link[2] for link in expected}
    assert_same_rows(join.links(), expected)


def test_components_match_brute_force_with_small_tiles_and_loose_bound(
    spark, as_on_a_large_corpus, monkeypatch
):
    settings = {"_TILE_LOAD": 1000, "_OPENING_TILE_LOAD": 400, "_COMMON_SHINGLES": 0}
    for name, value in settings.items():
        monkeypatch.setattr(near_copies, name, value)
    join = JaccardJoin(documents(spark, make_near_duplicate_corpus()), n_groups=2)
    assert_same_rows(
        join.components(),
        brute_force_clusters(make_near_duplicate_corpus(), 5, Fraction(4, 5)),
    )


def test_cross_component_candidates_are_filtered_by_set_size(spark):
    cluster_nodes = [79, 80, 125, 126]
    external_node = 100
    rows = [(1, size, size) for size in [*cluster_nodes, external_node]] + [
        (2, size, size) for size in cluster_nodes
    ]
    members = literal_rows(spark, rows, "cell bigint, node bigint, n_shingles bigint")
    components = literal_rows(
        spark, [(node, 79) for node in cluster_nodes], "node bigint, component bigint"
    )
    candidates = near_copies._mixed_cells(members, components, Fraction(4, 5))
    expected = [(1, 80, False), (1, 100, True), (1, 125, False)]
    assert_same_rows(candidates.select("cell", "node", "searches"), expected)


def test_large_cluster_near_threshold_does_not_emit_all_pairs(spark, monkeypatch):
    original_search = JaccardJoin._search
    link_counts = []

    def counting_search(*args):
        link_counts.append((links := original_search(*args)).count())
        return links

    monkeypatch.setattr(JaccardJoin, "_search", counting_search)
    rows = [
        (n, replace_random_words(generate_text(0, 140), n, 1 + n % 4))
        for n in range(400)
    ]
    components = JaccardJoin(documents(spark, rows)).components()
    assert_same_rows(components, brute_force_clusters(rows, 5, Fraction(4, 5)))
    assert sum(link_counts) < 10 * len(rows)
