"""Counter-offers: the largest reduced loan amount for which a declined applicant is approved."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from creditloom.model.features import FEATURES, known_value
from creditloom.model.release import (
    Release,
    probability_of_default,
    predicts_default,
    probability_to_score,
)
from creditloom.operators.shaping import union_by_name
from creditloom.plans.scoring.applications import read_applicants
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

OFFER_PERCENTS = range(5, 100, 5)
_RESULT_COLUMNS = ("score", "predicted", "offer_percent", "offer_amount", "offer_score")


def with_offers(applicants: DataFrame, release: Release) -> DataFrame:
    """Score each row and add the largest approvable counter-offer to predicted defaults.

    A smaller loan scales down both the amount and the payment-to-income ratio. The score need not
    be monotonic in the amount, so every percentage is tried. Candidate offers are evaluated as
    column expressions, which avoids a shuffle.
    """
    df = applicants.select(
        struct("*").alias("given"),
        *FEATURES,
        known_value("funded_amount").alias("asked_amount"),
        known_value("pti").alias("asked_pti"),
    )
    scored = release.score_prepared(release.preparation.apply(df))
    requested_amount = col("asked_amount")
    is_eligible = (
        (col("predicted") == 1) & (requested_amount > 0) & (requested_amount < math.inf)
    ).eqNullSafe(True)
    imputed_pti = lit(release.preparation.fill_values["pti"])

    def build_offer_if_approved(percent: int) -> Column:
        amount = requested_amount * percent / 100
        pti = coalesce(col("asked_pti") * percent / 100, imputed_pti)
        prob_default = probability_of_default(
            release.model.margin({"funded_amount": amount, "pti": pti})
        )
        offer = struct(
            lit(percent).alias("offer_percent"),
            amount.alias("offer_amount"),
            probability_to_score(prob_default).alias("offer_score"),
        )
        return when(predicts_default(prob_default) == 0, offer)

    largest_offer = coalesce(*map(build_offer_if_approved, reversed(OFFER_PERCENTS)))
    offers = scored.filter(is_eligible).withColumn("offer", largest_offer)
    df = union_by_name(offers, scored.filter(~is_eligible))
    return df.select("given.*", "score", "predicted", "offer.*")


def score_applicants_with_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    applicants: str | None = None,
) -> DataFrame:
    """Score new applicants and find the largest approvable counter-offer for each decline.

    ``applicants`` is a Parquet path or table name with the eleven features; it defaults to
    ``model_inputs`` without the label. Writes ``applicant_offers`` with all input columns
    unchanged, and returns it without the feature columns.
    """
    if applicants is None:
        applicants_df = read_table(spark, data_dir, "model_inputs").drop("is_fpd")
    else:
        applicants_df = read_applicants(spark, applicants, _RESULT_COLUMNS)
    model_release = resolve_release(spark, data_dir, release)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/applicant_offers"
    )
    return table.replace(
        with_offers(applicants_df, model_release), release_code=model_release.code
    ).drop(*FEATURES)
