"""Training for the zero-payment default model (``is_zpd``: the borrower makes no payments)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.defaults import QA_START
from creditloom.functions.dates import day_of
from creditloom.model.boosting import TreeSettings, train_release
from creditloom.model.features import FEATURES, is_labelled
from creditloom.plans.extract.model_rows import (
    BUREAU_SCORE_TABLES,
    BUREAU_SCORES,
    build_model_rows_with_bureau_scores,
)
from creditloom.sources.registry import save_release
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.warehouse import read_tables

ZERO_PAYMENT_FEATURES = (*FEATURES, "flag_company_name", *BUREAU_SCORES)


def train_zero_payment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = QA_START,
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Train a zero-payment model on loans funded before ``split_date`` and score later loans.

    Uses the employer class and the three bureau scores in addition to the eleven base features.
    Writes the model and its preprocessing artifacts to ``zero_payment_releases``.
    """
    loans = build_model_rows_with_bureau_scores(
        read_tables(spark, data_dir, *BUREAU_SCORE_TABLES)
    )
    loans = materialize(
        loans.select("loan_id", "funding_date", "is_zpd", *ZERO_PAYMENT_FEATURES)
    )
    funding_day = day_of("funding_date")
    release = train_release(
        loans.filter(is_labelled("is_zpd") & (funding_day < split_date)),
        row_id="loan_id",
        label="is_zpd",
        settings=TreeSettings(seed=seed),
        features=ZERO_PAYMENT_FEATURES,
    )
    release_dir = f"{resolve_output_folder(spark, output_dir)}/zero_payment_releases"
    scored = save_release(spark, release_dir, release).score(
        loans.filter(funding_day >= split_date)
    )
    return scored.select(
        "loan_id", "is_zpd", col("prob_default").alias("prob_zero_payment")
    )
