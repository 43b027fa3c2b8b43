"""Exact ROC AUC without a global sort or pairwise comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from creditloom.functions.lending import flag

# Scores are bucketed into fine and coarse cells. A fine cell holds fewer than a million of a
# model's distinct scores.
_FINE_CELLS_PER_POINT = 1e7
_FINE_CELLS_PER_CELL = 1e6


def roc_auc(
    df: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "is_fpd",
    sums: Mapping[str, Column] | None = None,
    dimensions: Sequence[str] = (),
    pinned: bool = False,
) -> DataFrame:
    """Compute ROC AUC per group: the share of (bad, good) pairs where the bad row scores lower.

    Ties count as half. Returns ``n_bad`` and ``n_good`` (scored rows labelled 1 and 0),
    ``roc_auc``, and the ``sums`` of additional expressions over all rows, computed in the same
    pass. Without groups or dimensions the result always has exactly one row.

    Each column in ``dimensions`` segments the groups independently, giving one row per
    ``dimension`` (its name) and ``segment`` (its value). Rows are exploded by dimension only after
    the first two shuffles. ``pinned`` fixes the sorts at the session's shuffle partition count.
    Use it for rows that are replicated or highly compressible, since adaptive query execution
    (AQE) coalesces partitions by shuffle size.

    Rows are pre-aggregated by score, so duplicate scores cause no skew. Pairs are then counted
    within each fine cell, across the fine cells of a coarse cell, and across coarse cells. Even if
    a saturated model puts all scores in one cell, that task gets at most a million aggregated rows.
    """
    is_scored = col(score).isNotNull()
    sum_inputs = {
        "n_bad": flag(is_scored & (col(label) == 1)),
        "n_good": flag(is_scored & (col(label) == 0)),
        **(sums or {}),
    }
    n_bad = col("n_bad").cast("double")
    n_good = col("n_good").cast("double")
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in [*sum_inputs, "_lead"]
    ]
    n_partitions = (
        [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
        if pinned
        else []
    )

    def aggregate_pairs(
        totals: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        """Roll up totals, adding concordant minus discordant pairs to ``_lead``. Ties cancel."""
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        net_concordant = (
            F.sum("n_bad").over(window) * n_good - F.sum("n_good").over(window) * n_bad
        )
        return (
            totals.withColumn("_lead", col("_lead") + net_concordant)
            .groupBy(*partition_by)
            .agg(*agg_exprs)
        )

    # Repartition by the cell expression before adding it as a column, so it is not shuffled.
    fine_cell = floor(col("_score") * _FINE_CELLS_PER_POINT)
    coarse_cell = floor(col("_fine_cell") / _FINE_CELLS_PER_CELL)
    totals = (
        df.groupBy(*groups, *dimensions, col(score).cast("double").alias("_score"))
        .agg(*(F.sum(value).alias(name) for name, value in sum_inputs.items()))
        .repartition(*n_partitions, *groups, fine_cell)
        .withColumns({"_fine_cell": fine_cell, "_lead": lit(0.0)})
    )
    if dimensions:
        segments = array(
            *(struct(lit(dim), col(dim).alias("segment")) for dim in dimensions)
        )
        totals = totals.select("*", inline(segments).alias("dimension", "segment"))
        groups = [*groups, "dimension", "segment"]
    totals = aggregate_pairs(totals, [*groups, "_fine_cell"], "_score")
    totals = totals.repartition(*n_partitions, *groups, coarse_cell).withColumn(
        "_cell", coarse_cell
    )
    totals = aggregate_pairs(totals, [*groups, "_cell"], "_fine_cell")
    totals = aggregate_pairs(totals, groups, "_cell")
    n_pairs = n_bad * n_good
    auc = try_divide((n_pairs + col("_lead")) / 2, n_pairs)
    return totals.withColumn("roc_auc", auc).drop("_lead")
