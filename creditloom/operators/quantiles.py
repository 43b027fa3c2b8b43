"""Exact quantiles for a small number of arbitrarily large groups, such as features or months."""

import math
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from creditloom.operators.running import with_running_aggregates
from creditloom.operators.skew import lookup_join
from creditloom.sources.scratch import materialize


def value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Materialize the frequency table ``(group_col, value_col, n)`` used to compute quantiles."""
    return materialize(df.groupBy(group_col, value_col).agg(count("*").alias("n")))


def medians(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values when the count is even."""
    lower = _value_at(expr("(total + 1) div 2"), value_col)
    upper = _value_at(expr("total div 2 + 1"), value_col)
    return (
        _ranked(counts, group_col, value_col)
        .groupBy(group_col)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def decile_edges(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's nine decile ``edges``: the values at ranks ceil(k * n / 10)."""
    edges = [
        _value_at(expr(f"({k} * total + 9) div 10"), value_col) for k in range(1, 10)
    ]
    return (
        _ranked(counts, group_col, value_col)
        .groupBy(group_col)
        .agg(array(*edges).alias("edges"))
    )


def bin_edges(
    counts: DataFrame, group_col: str, value_col: str, total: int, n_bins: int
) -> dict[str, list[float]]:
    """Return the lower bound of every bin after the first, per group of ``total`` non-null values.

    Produces at most ``n_bins`` roughly equal-frequency bins, each at least a quarter of the
    target size ``total / n_bins``.
    """
    candidate_bins_df = (
        with_running_aggregates(counts, [group_col], [value_col], sums={"smaller": "n"})
        .groupBy(group_col, expr(f"(2 * smaller + n) * {n_bins} div {2 * total}"))
        .agg(F.min("smaller"), F.min(value_col), F.max(value_col))
    )
    edges, min_bin_size = {}, total / n_bins / 4
    for name, group_bins in groupby(
        sorted(candidate_bins_df.collect()), key=itemgetter(0)
    ):
        edges[name], n_binned = [], 0
        for (*_, prev_max), (*_, n_smaller, bin_min, _) in pairwise(group_bins):
            if min(n_smaller - n_binned, total - n_smaller) >= min_bin_size:
                edges[name].append(
                    min(math.nextafter(prev_max / 2 + bin_min / 2, math.inf), bin_min)
                )
                n_binned = n_smaller
    return edges


def _ranked(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Annotate each non-null value with the count of smaller values and the size of its group."""
    counts = counts.filter(col(value_col).isNotNull()).select(group_col, value_col, "n")
    ranked_df = with_running_aggregates(
        counts, [group_col], [value_col], sums={"smaller": "n"}
    )
    totals_df = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    return lookup_join(ranked_df, totals_df, [group_col], measure=counts)


def _value_at(rank: Column, value_col: str) -> Column:
    return F.max(when(col("smaller") < rank, col(value_col)))
