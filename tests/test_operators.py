"""Tests comparing skew-aware operators with standard joins and brute-force references."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sign, spark_partition_id

from creditloom.functions.literals import literal_rows
from creditloom.operators import skew
from creditloom.operators.components import connected_components
from creditloom.operators.quantiles import decile_edges, medians, value_counts
from creditloom.operators.ranking import roc_auc
from creditloom.operators.running import with_running_aggregates
from creditloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    fan_out_join,
    lookup_join,
    estimate_salt_counts,
    product_join,
)
from creditloom.operators.spelling import with_typo_patterns
from tests.support import assert_same_rows, pairwise_auc


@pytest.fixture(params=["plain", "spread"])
def either_way(request):
    if request.param == "spread":
        request.getfixturevalue("as_on_a_cluster")


@pytest.fixture
def many(spark):
    """Return a DataFrame skewed on key 1 and the null key, partly due to duplicate rows."""
    rows = (
        [(1, n) for n in range(40)]
        + [(1, 7)] * 20
        + [(None, 1)] * 9
        + [(2, 5), (2, 6), (4, 1)]
    )
    return literal_rows(spark, rows, "key bigint, value bigint")


@pytest.fixture
def few(spark):
    rows = [(1, 0), (1, 38), (1, 99), (2, 5), (2, 99), (3, 0), (None, 0)]
    return literal_rows(spark, rows, "key bigint, bound bigint")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(as_on_a_cluster, many, few, how):
    assert_same_rows(lookup_join(many, few, ["key"], how), many.join(few, "key", how))


def test_fan_out_join_matches_left_join(either_way, many, few):
    assert_same_rows(fan_out_join(few, many, ["key"]), few.join(many, "key", "left"))


def test_fan_out_join_emits_unmatched_rows_once_across_salts(either_way, many, few):
    exceeds_bound = col("value") > col("bound")
    expected_df = few.join(many, (few.key == many.key) & exceeds_bound, "left").drop(
        many.key
    )
    assert_same_rows(
        fan_out_join(few, many, ["key"], exceeds_bound, ["value"]), expected_df
    )


def test_product_join_matches_chained_inner_joins(spark, either_way, many):
    keys_df = literal_rows(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")], "key bigint, name string"
    )
    # Key 1 is a hot key in both many and other_df; key 2 is hot only in other_df.
    rows = (
        [(1, n) for n in range(9)] + [(2, n % 7) for n in range(30)] + [(3, 0), (4, 0)]
    )
    other_df = literal_rows(spark, rows, "key bigint, other int")
    expected_df = keys_df.join(many, "key").join(other_df, "key")
    assert_same_rows(product_join(keys_df, "key", [many, other_df]), expected_df)


def test_only_hot_keys_are_salted(as_on_a_cluster, many, few):
    salt_counts_df = many.select("key", estimate_salt_counts(many, ["key"])).distinct()
    assert dict(salt_counts_df.collect()) == {1: 60, None: 9, 2: 1, 4: 1}
    assert estimate_salt_counts(few, ["key"]) is None


def test_fan_out_join_distributes_hot_key_across_partitions(spark, few):
    skewed_df = spark.range(3_000_000).select(
        sign(col("id") + 1).cast("bigint").alias("key"), "id"
    )
    joined_df = fan_out_join(few.filter("bound = 0"), skewed_df, ["key"])
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("id"), F.max("id")).collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    assert sum(sizes) == 3_000_000
    assert max(sizes) < 1_200_000


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_product_join_distributes_large_output_from_small_inputs(spark):
    df = spark.range(1500).select(sign(col("id") + 1).cast("bigint").alias("key"))
    sizes = count_rows_per_partition(
        product_join(spark.range(3).toDF("key"), "key", [df, df])
    )
    assert sum(sizes) == 1500 * 1500 and max(sizes) < 600_000


def test_fan_out_join_salt_count_scales_with_output_size(spark, as_on_a_cluster):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    df = spark.range(5000).select(greatest(col("id") - 299, lit(0)).alias("key"), "id")
    sizes = count_rows_per_partition(fan_out_join(df, df.toDF("key", "match"), ["key"]))
    assert sum(sizes) == 300 * 300 + 4700 and max(sizes) < 25_000


def test_salt_count_estimates_are_cached(spark, as_on_a_cluster, monkeypatch):
    sketch_calls = []
    monkeypatch.setattr(skew, "for_sketching", lambda df: sketch_calls.append(df) or df)
    for _ in range(2):
        assert (
            estimate_salt_counts(spark.range(77).selectExpr("id % 3 AS key"), ["key"])
            is not None
        )
    assert len(sketch_calls) == 1


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals(spark, either_way, groups):
    rng = random.Random(3)
    keys = [1] * 60 + [None] * 30 + [2, 2, 3]
    rows = [
        (key, position, rng.choice([None, 1, 5, 9]))
        for position, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    expected = []
    for key, position, value in rows:
        preceding = [
            v
            for k, t, v in rows
            if t < position and v is not None and (k == key or not groups)
        ]
        expected.append(
            (key, position, value, sum(preceding), max(preceding, default=None))
        )
    df = literal_rows(spark, rows, "key bigint, at int, value int")
    totals_df = with_running_aggregates(
        df, groups, ["at"], {"total": "value"}, {"highest": "value"}
    )
    assert_same_rows(totals_df, expected)


def test_exact_quantiles(spark, either_way):
    rng = random.Random(5)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(200)],
        "copies": [2.0] * 70 + [rng.uniform(0, 9) for _ in range(31)],
        "one": [-4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        literal_rows(spark, rows, "name string, value double"), "name", "value"
    )
    expected_medians = [
        (name, statistics.median(values)) for name, values in groups.items()
    ]
    assert_same_rows(medians(counts_df, "name", "value"), expected_medians)
    assert dict(decile_edges(counts_df, "name", "value").collect()) == {
        name: [
            sorted(values)[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)
        ]
        for name, values in groups.items()
    }


def test_roc_auc_matches_pairwise_auc(spark):
    rng = random.Random(8)
    samplers = {
        "wide": lambda: rng.uniform(-5, 1000),
        "ties": lambda: float(rng.randrange(4)),
        "one cell": lambda: 500 + rng.random() / 1e6,
        "one fine cell": lambda: 500 + rng.random() / 1e9,
        "around a border": lambda: 500 + rng.uniform(-3e-8, 3e-8),
        "beyond the cells": lambda: rng.uniform(-1e20, 1e20),
    }
    groups = {
        name: [(rng.choice([0, 0, 1, None, 2]), sample_score()) for _ in range(150)]
        for name, sample_score in samplers.items()
    } | {"one class": [(1, 3.0), (1, 4.0)]}
    rows = [
        (name, *pair) for name, pairs in groups.items() for pair in [*pairs, (0, None)]
    ]
    result_df = roc_auc(
        literal_rows(spark, rows, "name string, is_fpd int, score double"), ["name"]
    )
    expected = [(name, pairwise_auc(pairs)) for name, pairs in groups.items()]
    assert_same_rows(result_df.select("name", "roc_auc"), expected)


def test_roc_auc_by_dimensions_matches_pairwise_auc_per_segment(spark):
    rng = random.Random(9)
    scores = [None, -1e20, -2.0, 0.0, 500.0, 500 + 1e-10, 500 + 1e-4, 900.0, 1e20]
    column_values = (["a", "b", "", None], ["a", "c"], [0, 0, 1, None, 2], scores)
    rows = 2 * [tuple(map(rng.choice, column_values)) for _ in range(200)] + [
        ("d", "d", 1, 3.0)
    ]
    scored_df = literal_rows(
        spark, rows, "bank string, state string, is_fpd int, score double"
    )
    options = {
        "sums": {"n_rows": lit(1)},
        "dimensions": ["bank", "state"],
        "pinned": True,
    }
    segments = defaultdict(list)
    for bank, state, label, score in rows:
        segments["bank", bank].append((label, score))
        segments["state", state].append((label, score))
    expected = [
        (
            *segment,
            len(pairs),
            pairwise_auc(pair for pair in pairs if pair[1] is not None),
        )
        for segment, pairs in segments.items()
    ]
    result_df = roc_auc(scored_df, **options).select(
        "dimension", "segment", "n_rows", "roc_auc"
    )
    assert_same_rows(result_df, expected)
    assert roc_auc(scored_df.filter("false"), **options).isEmpty()


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(300)]
    star = [(2000, leaf) for leaf in range(1000, 1150)]
    edges = [*chain, *star, (-5, -6), (-6, -5), (7000, 7000)]
    components_df = connected_components(
        literal_rows(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    members = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        members[component].append(node)
    assert list(members.values()) == [
        [-6, -5],
        list(range(301)),
        [*range(1000, 1150), 2000],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_strings_share_typo_pattern_iff_edit_distance_is_one(spark):
    def generate_single_edits(text: str) -> set[str]:
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return (
            {head + tail[1:] for head, tail in splits}
            | {head + tail[1:2] + tail[:1] + tail[2:] for head, tail in splits}
            | {
                head + char + tail[n:]
                for head, tail in splits
                for char in "ABÉ"
                for n in (0, 1)
            }
        )

    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ABÉ", repeat=length)
    ]
    df = literal_rows(spark, zip(texts, texts), "name string, text string")
    patterns = defaultdict(set)
    for name, pattern in with_typo_patterns(df, "text").collect():
        patterns[name].add(pattern)
    for left, right in combinations(texts, 2):
        assert bool(patterns[left] & patterns[right]) == (
            right in generate_single_edits(left)
        ), (left, right)
