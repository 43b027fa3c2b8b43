"""Running sums and maxima over ordered groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from creditloom.operators.skew import estimate_salt_counts, row_hash
from creditloom.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, excluding the current row.

    ``sums`` and ``maxima`` map each output column to its source column. For the first row of a
    group, a sum is 0 and a maximum is null. Ties in ``order`` are broken arbitrarily.

    Non-skewed groups use a plain window. A window would process a hot group in a single task, so
    those are range-partitioned. ``df`` is read more than once and should be cheap to compute.
    """
    sums, maxima = sums or {}, maxima or {}
    if not groups:
        return _running_aggregates_by_range(df, groups, order, sums, maxima)
    n_salts = estimate_salt_counts(df, groups)
    if n_salts is None:
        return df.withColumns(_running_aggregate_columns(groups, order, sums, maxima))
    is_hot = n_salts > 1
    non_skewed = df.filter(~is_hot).withColumns(
        _running_aggregate_columns(groups, order, sums, maxima)
    )
    return non_skewed.unionByName(
        _running_aggregates_by_range(df.filter(is_hot), groups, order, sums, maxima)
    )


def _running_aggregate_columns(
    groups: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: coalesce(F.sum(source).over(window), lit(0))
            for name, source in sums.items()
        },
        **{name: F.max(source).over(window) for name, source in maxima.items()},
    }


def _running_aggregates_by_range(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
) -> DataFrame:
    """Run the window per range partition, then merge in group totals from preceding partitions."""
    # Range boundaries are sampled, so materialize the result to keep the partitions stable.
    partitioned = materialize(
        df.withColumn("_spread", row_hash(df))
        .repartitionByRange(*groups, *order, "_spread")
        .select(*df.columns, spark_partition_id().alias("_range"))
    )
    range_keys = [*groups, "_range"]
    totals = partitioned.groupBy(range_keys).agg(
        lit(1).alias("_pieces"),
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(F.max(source).alias(name) for name, source in maxima.items()),
    )
    prefix_cols = {name: f"_carried_{name}" for name in [*sums, *maxima]}
    prefix_exprs = _running_aggregate_columns(
        groups,
        ["_range"],
        {"_earlier_pieces": "_pieces", **{prefix_cols[name]: name for name in sums}},
        {prefix_cols[name]: name for name in maxima},
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per
    # partition.
    prefix_totals = (
        totals.withColumns(prefix_exprs)
        .filter(col("_earlier_pieces") > 0)
        .select(struct(*range_keys).alias("_piece"), *prefix_cols.values())
    )
    return (
        partitioned.withColumns(
            {
                **_running_aggregate_columns(range_keys, order, sums, maxima),
                "_piece": struct(*range_keys),
            }
        )
        .join(broadcast(prefix_totals), "_piece", "left")
        .select(
            *df.columns,
            *((col(name) + zeroifnull(prefix_cols[name])).alias(name) for name in sums),
            *(greatest(name, prefix_cols[name]).alias(name) for name in maxima),
        )
    )
