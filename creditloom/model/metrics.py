"""Evaluation metrics for scored rows. Default is the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from creditloom.functions.lending import flag
from creditloom.operators.ranking import roc_auc


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, accuracy and exact ROC AUC in one pass."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    indicators = {
        cell: flag((col("predicted") == predicted) & (col("is_fpd") == actual))
        for cell, (predicted, actual) in confusion_cells.items()
    }
    tp, fp, fn, tn = map(col, confusion_cells)
    n_labelled = col("n_bad") + col("n_good")
    return roc_auc(scored_df, group_cols, sums={"n_rows": lit(1), **indicators}).select(
        *group_cols,
        "n_rows",
        n_labelled.alias("n_labelled"),
        *confusion_cells,
        try_divide(tp, tp + fp).alias("precision_rate"),
        try_divide(tp, tp + fn).alias("recall_rate"),
        try_divide(tp + tn, n_labelled).alias("accuracy"),
        "roc_auc",
    )


def compare_with_stored(scored_df: DataFrame) -> DataFrame:
    """Return a classification report per ``model``: the 'new' scores and the 'stored' release."""
    stacked_df = scored_df.selectExpr(
        "is_fpd",
        "stack(2, 'new', score, predicted, 'stored', stored_score, stored_predicted)"
        " AS (model, score, predicted)",
    )
    return classification_report(stacked_df, ["model"])


def compare_auc_with_stored(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_labelled``, ``n_defaults``, ``roc_auc`` and ``stored_roc_auc`` per group."""
    stacked_df = scored_df.unpivot(
        [*group_cols, "is_fpd"], ["score", "stored_score"], "source", "value"
    )
    is_stored = col("source") == "stored_score"
    return (
        roc_auc(stacked_df, [*group_cols, "source"], score="value")
        .groupBy(*group_cols)
        .agg(
            F.max(col("n_bad") + col("n_good")).alias("n_labelled"),
            F.max("n_bad").alias("n_defaults"),
            F.max(when(~is_stored, col("roc_auc"))).alias("roc_auc"),
            F.max(when(is_stored, col("roc_auc"))).alias("stored_roc_auc"),
        )
    )
