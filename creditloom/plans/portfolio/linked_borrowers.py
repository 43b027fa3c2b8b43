"""Entity resolution on customer records to detect repeat defaulters who appear as new."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    instr,
    length,
    lit,
    lower,
    nullif,
    translate,
    trim,
    when,
)

from creditloom.operators.components import connected_components
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.borrowers import with_details
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import Tables, read_tables

# Composite key of an identifier: value, type ("sort") and, for bank accounts, routing number.
_IDENTIFIER_COLUMNS = ["value", "sort", "routing"]


def get_borrower_identifiers(tables: Tables) -> DataFrame:
    """Return the email addresses, bank accounts and SSNs of each known borrower."""
    kinds = ["email", "bank"]
    details = with_details(
        tables["borrower_links"].filter(col("kind").isin(kinds)), tables, kinds
    )
    email = lower(trim("email_address"))
    is_bank = col("kind") == "bank"
    is_valid_email = instr(email, "@").between(2, length(email) - 1)
    detail_identifiers = details.select(
        "customer_id",
        col("kind").alias("sort"),
        when(is_bank, col("account_num")).when(is_valid_email, email).alias("value"),
        when(is_bank, col("routing_num")).otherwise("").alias("routing"),
    )
    ssns = tables["applicants"].select("applicant_id", "social")
    ssn_identifiers = lookup_join(
        tables["loans"], ssns, ["applicant_id"], "inner"
    ).select(
        "customer_id",
        lit("social").alias("sort"),
        nullif(translate("social", "- ", ""), lit("")).alias("value"),
        lit("").alias("routing"),
    )
    customer_id_dfs = [
        tables[name].select("customer_id") for name in ("borrower_links", "loans")
    ]
    return lookup_join(
        union_by_name(detail_identifiers, ssn_identifiers).dropna(),
        tables["borrowers"].select("customer_id"),
        ["customer_id"],
        how="left_semi",
        measure=union_by_name(*customer_id_dfs),
    )


def linked_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group borrowers who are linked, directly or transitively, by shared identifiers.

    Customers sharing an identifier are connected to the one with the lowest id rather than
    pairwise, so the edge count stays linear even when millions share a placeholder value.
    """
    tables = read_tables(
        spark,
        data_dir,
        "borrowers",
        "borrower_links",
        "borrower_details",
        "loans",
        "applicants",
    )
    identifiers = materialize(get_borrower_identifiers(tables))
    shared_identifiers = (
        identifiers.groupBy(_IDENTIFIER_COLUMNS)
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .filter("first < last")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, _IDENTIFIER_COLUMNS, "inner"
    ).select("customer_id", "first")
    components = connected_components(edges.toDF("a", "b")).toDF(
        "customer_id", "component"
    )

    default_counts = (
        tables["loans"].filter(col("is_fpd") == 1).groupBy("customer_id").count()
    )
    group_stats = (
        components.join(default_counts, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("count").alias("group_defaults"),
        )
    )
    return (
        tables["borrowers"]
        .join(
            lookup_join(components, group_stats, ["component"]), "customer_id", "left"
        )
        .join(default_counts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("group_defaults", "count", lit(0)).alias("group_defaults"),
        )
    )
