"""Fit preprocessing parameters: fill values, frequent categories and target encodings."""

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from creditloom.model.features import FEATURES, TEXT_FEATURES, known_value
from creditloom.model.preparation import RARE, Preparation, clean_text
from creditloom.operators.quantiles import medians, value_counts
from creditloom.operators.shaping import union_by_name
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize

MISSING = "MISSING"

# A category is frequent if it covers at least 1/20 of the rows, so a feature has at most 20.
_MIN_FREQUENCY_DENOMINATOR = 20


class Categories(NamedTuple):
    """Frequent categories, modes and target encodings, each keyed by text feature."""

    frequent: dict[str, list[str]]
    modes: dict[str, str]
    codes: dict[str, dict[str, float]]


class FeatureCounts(NamedTuple):
    """The ``numeric_value_counts`` and ``category_counts`` of the same dataset."""

    numbers: DataFrame
    categories: DataFrame


def numeric_value_counts(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``(feature, value, n)`` for numeric features, counting missing values under null."""
    numeric_features = [name for name in features if name not in TEXT_FEATURES]
    numeric_df = rows.select(
        *(known_value(name).alias(name) for name in numeric_features)
    )
    return value_counts(
        numeric_df.unpivot([], numeric_features, "feature", "value"), "feature", "value"
    )


def fit_fill_values(counts: DataFrame, features: Sequence[str] = FEATURES) -> dict:
    """Compute fill values: exact medians from ``numeric_value_counts``, or ``MISSING`` for text."""
    feature_medians = dict(medians(counts, "feature", "value").collect())
    return {
        name: MISSING if name in TEXT_FEATURES else feature_medians.get(name)
        for name in features
    }


def category_counts(rows: DataFrame, outcome: Column) -> DataFrame:
    """Return ``(feature, category, n_rows, n_labelled, n_defaults)`` for cleaned text features.

    ``outcome`` is between 0 and 1, or null for unlabelled rows.
    """
    imputed_df = clean_text(rows).select(
        outcome.alias("outcome"),
        *(coalesce(name, lit(MISSING)).alias(name) for name in TEXT_FEATURES),
    )
    return (
        imputed_df.unpivot("outcome", list(TEXT_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(
            count("*").alias("n_rows"),
            count("outcome").alias("n_labelled"),
            F.sum("outcome").alias("n_defaults"),
        )
    )


def is_frequent(total_rows: int) -> Column:
    return col("n_rows") * _MIN_FREQUENCY_DENOMINATOR >= total_rows


def group_rare_counts(counts: DataFrame, total_rows: int) -> DataFrame:
    """Group infrequent ``category_counts`` under 'rare', leaving at most 21 rows per feature."""
    grouped_category = when(is_frequent(total_rows), col("category")).otherwise(RARE)
    return (
        counts.withColumn("largest", struct(-col("n_rows"), "category"))
        .groupBy("feature", grouped_category.alias("category"))
        .agg(
            F.sum("n_labelled").alias("n_labelled"),
            F.sum("n_defaults").alias("n_defaults"),
            bool_or(is_frequent(total_rows)).alias("is_frequent"),
            F.min("largest").alias("largest"),
        )
        .withColumn("encoding", try_divide("n_defaults", "n_labelled"))
    )


def fit_categories(grouped_counts: DataFrame) -> Categories:
    """Collect the small ``group_rare_counts`` result into frequent lists, modes and encodings."""
    sorted_rows = sorted(grouped_counts.collect(), key=lambda row: row.largest)
    fitted = Categories({}, {}, {})
    for name in TEXT_FEATURES:
        rows = [row for row in sorted_rows if row.feature == name]
        fitted.frequent[name] = [row.category for row in rows if row.is_frequent]
        fitted.modes[name] = rows[0].largest.category if rows else MISSING
        fitted.codes[name] = {
            row.category: row.encoding for row in rows if row.n_labelled
        }
    return fitted


def count_features(
    rows: DataFrame, outcome: Column, features: Sequence[str] = FEATURES
) -> FeatureCounts:
    """Compute and materialize value counts for all features."""
    count_jobs = [
        lambda: numeric_value_counts(rows, features),
        lambda: materialize(category_counts(rows, outcome)),
    ]
    return FeatureCounts(
        *run_concurrently(rows.sparkSession, operator.call, count_jobs)
    )


def fit_preparation(
    rows: DataFrame,
    outcome: Column,
    total_rows: int,
    features: Sequence[str] = FEATURES,
    counts: FeatureCounts | None = None,
) -> Preparation:
    """Fit all preprocessing parameters on ``rows``, whose row count is ``total_rows``.

    Pass precomputed ``counts`` to avoid rescanning the data.
    """
    counts = counts or count_features(rows, outcome, features)
    fit_jobs = [
        lambda: fit_fill_values(counts.numbers, features),
        lambda: fit_categories(group_rare_counts(counts.categories, total_rows)),
    ]
    fill_values, categories = run_concurrently(
        rows.sparkSession, operator.call, fit_jobs
    )
    return Preparation(fill_values, *categories)


def prepared_counts(counts: FeatureCounts, preparation: Preparation) -> DataFrame:
    """Return ``(feature, value, n)`` with each value preprocessed; values may repeat."""
    combined_df = union_by_name(
        counts.numbers, counts.categories.withColumnRenamed("n_rows", "n")
    )
    columns = preparation.prepared_columns
    raw_cols = {
        name: col("category" if name in TEXT_FEATURES else "value") for name in columns
    }
    value = coalesce(*(when(col("feature") == name, columns[name]) for name in columns))
    return combined_df.withColumns(raw_cols).select(
        "feature", value.alias("value"), "n"
    )
