"""Evaluate scores against the observed outcomes of funded loans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from creditloom.defaults import AS_OF
from creditloom.functions.lending import sum_amounts, outcome_counts
from creditloom.functions.literals import literal_rows
from creditloom.model.features import is_labelled
from creditloom.model.release import score_band
from creditloom.operators.ranking import roc_auc
from creditloom.plans.extract.delinquency import with_prior_day_summary
from creditloom.plans.extract.model_rows import (
    BUREAU_SCORE_TABLES,
    BUREAU_SCORES,
    MODEL_ROW_TABLES,
    build_model_rows,
    build_model_rows_with_bureau_scores,
)
from creditloom.sources.registry import resolve_release
from creditloom.sources.warehouse import read_tables


def bureau_score_power(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Compute coverage and first-payment default ROC AUC for the bureau and model scores."""
    tables = read_tables(spark, data_dir, *BUREAU_SCORE_TABLES)
    loans = build_model_rows_with_bureau_scores(
        {**tables, "loans": tables["loans"].filter(is_labelled())}
    )
    score_cols = [*BUREAU_SCORES, "model_score"]
    scored = resolve_release(spark, data_dir, release).score(loans, prefix="model_")
    unpivoted_scores = scored.unpivot("is_fpd", score_cols, "score_name", "score")
    n_scored = col("n_bad") + col("n_good")
    metrics = roc_auc(
        unpivoted_scores, ["score_name"], sums={"n_loans": lit(1)}
    ).select(
        "score_name",
        n_scored.alias("n_scored"),
        col("n_bad").alias("n_defaults"),
        (n_scored / col("n_loans")).alias("coverage"),
        "roc_auc",
    )
    score_names_df = literal_rows(spark, zip(score_cols), "score_name string")
    return score_names_df.join(metrics, "score_name", "left").fillna(
        0, ["n_scored", "n_defaults"]
    )


def score_band_outcomes(
    spark: SparkSession, data_dir: str, release: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate defaults, fatal returns, delinquency and payments of new loans by score band."""
    tables = read_tables(spark, data_dir, *MODEL_ROW_TABLES, "delinquency_snapshots")
    loans = with_prior_day_summary(build_model_rows(tables), tables, as_of)
    scored = resolve_release(spark, data_dir, release).score(loans)
    return scored.groupBy(score_band().alias("score_band")).agg(
        *outcome_counts(),
        F.sum("is_late").alias("n_late"),
        sum_amounts("funded_amount").alias("funded_total"),
        sum_amounts("principal_paid").alias("principal_total"),
        sum_amounts("payments_amount").alias("payments_total"),
    )
