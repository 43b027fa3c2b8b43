import re

from creditloom.functions.literals import literal_rows
from creditloom.llm.decontamination import (
    BENCHMARK_LEAKS_SQL,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    collect_ids_and_texts,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows, sample_dir

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (n, generate_text(500 + n, length))
    for n, length in enumerate([5, 6, 14, 21, 36, 37, 90, 300])
]
EDGE_CASE_ITEMS = [
    (None, "Short, whole item"),
    (20, None),
    (21, "?!"),
    BENCHMARK_ITEMS[2],
    (2, generate_text(4, 30)),
]


def make_contaminated_rows() -> list[tuple]:
    texts = [
        "the short whole item",
        "short whole",
        "a short whole item here, and more to come",
    ]
    for seed, item in BENCHMARK_ITEMS:
        words = item.split()
        variants = [
            item,
            item.upper().replace(" ", " -\n"),
            *(replace_random_words(item, n, n) for n in (1, 2, 4)),
        ]
        variants += [
            " ".join(words[:-n_dropped])
            for n_dropped in (1, 2, 3, len(words) // 5, len(words) // 2)
        ]
        texts += [
            f"{generate_text(seed, 900)} {variant} {generate_text(seed + 1, 9)}"
            for variant in variants
        ] + [item]
    return list(enumerate(texts, start=100))


def brute_force_contamination(rows, items) -> dict:
    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").lower()))

    def get_shingles(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    leaks = {}
    for row in set(rows):
        doc_shingles = {
            width: get_shingles(tokenize(row[1]), width) for width in (3, 5)
        }
        for item_id, item_tokens in {
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        }:
            item_shingles = get_shingles(item_tokens, width := min(5, len(item_tokens)))
            if 5 * (n_shared := len(item_shingles & doc_shingles[width])) >= 4 * len(
                item_shingles
            ):
                leaks[row, item_tokens] = (
                    row[0],
                    item_id,
                    len(item_shingles),
                    n_shared,
                    n_shared / len(item_shingles),
                )
    return leaks


def make_benchmark_df(spark, rows):
    return literal_rows(spark, rows, "item_id bigint, text string")


def test_leaks_match_brute_force(spark, as_on_a_large_corpus):
    rows = EDGE_CASE_ROWS + make_contaminated_rows()
    expected = brute_force_contamination(rows, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    assert {0.8, 1.0} < {leak[-1] for leak in expected.values()}
    docs = documents(spark, rows)
    items = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    assert_same_rows(find_leaks(docs, items), list(expected.values()))
    clean_rows = [
        row
        for row in rows
        if row not in {contaminated_row for contaminated_row, _ in expected}
    ]
    assert_same_rows(collect_ids_and_texts(drop_contaminated(docs, items)), clean_rows)


def test_empty_benchmark_keeps_all_rows(spark):
    clean_docs = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert_same_rows(collect_ids_and_texts(clean_docs), EDGE_CASE_ROWS)


def test_sample_corpus_matches_reference_sql(spark):
    expected = run_duckdb_query(BENCHMARK_LEAKS_SQL, "sf0.01")
    assert expected
    assert_same_rows(benchmark_leaks(spark, sample_dir("sf0.01")), expected)
