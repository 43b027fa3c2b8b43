"""Audit the extract's join keys for nulls, orphans, fan-out and skew."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    when,
    zeroifnull,
)

from creditloom.defaults import AS_OF
from creditloom.functions.literals import literal_rows
from creditloom.operators.shaping import for_sketching, union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.borrowers import get_email_links
from creditloom.plans.extract.bureau import get_applicant_ssn_keys, bureau_inquiries
from creditloom.plans.extract.delinquency import with_prior_day_summary
from creditloom.plans.extract.leads import with_lead_count
from creditloom.plans.extract.loans import migration_count, join_new_loans_to_applicants
from creditloom.plans.extract.payments import (
    summarize_first_payments,
    with_payment_summary,
)
from creditloom.sources.warehouse import Tables, read_tables

# Maps each foreign key to the primary key it references.
_FOREIGN_KEYS = {
    "loans.applicant_id": "applicants.applicant_id",
    "leads.applicant_id": "applicants.applicant_id",
    "bureau_responses.entity_id": "applicants.applicant_id",
    "loans.customer_id": "borrowers.customer_id",
    "borrower_links.customer_id": "borrowers.customer_id",
    "delinquency_snapshots.customer_id": "borrowers.customer_id",
    "loan_payments.loan_id": "loans.loan_id",
}

# Maps each registry code column to its code kind.
_CODE_KINDS = {
    "applicants.status_id": "status",
    "borrowers.pay_frequency_type_id": "pay_frequency",
    "borrower_details.state_id": "state",
    "borrower_details.resident_type_id": "resident_type",
}

_DETAIL_KEY = "borrower_links.detail_id"

_FAN_OUT_KEYS = (
    "delinquency_snapshots.customer_id",
    "leads.applicant_id",
    "bureau_responses.entity_id",
    "loan_payments.loan_id",
    "service_inquiries.ssn",
)

# With 4,000 counters the sketch error is below 0.1 percent of the rows, so this threshold keeps
# every key with at least 1 percent and none with under 0.5 percent. At most 200 keys can qualify.
_HOT_KEY_MIN_SHARE = 0.0075
_TOP_KEYS_EXPR = "approx_top_k(key, 200, 4000)"


def _keys(tables: Tables, column: str, *extra_cols: Column) -> DataFrame:
    """Select a 'table.column' as ``key``, with its qualified name in ``key_column``."""
    table, name = column.split(".")
    return tables[table].select(
        lit(column).alias("key_column"), col(name).alias("key"), *extra_cols
    )


def _key_domain(name: str, kind: Column | None = None) -> Column:
    """Build the ``target`` label for the key domain that a column belongs to or references."""
    return (lit(name) if kind is None else concat(lit(f"{name} "), kind)).alias(
        "target"
    )


def warehouse_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys of each id join in the extract.

    All columns are pre-aggregated by key and checked in a single join, so hot keys cause no skew.
    """
    audited_cols = [*_FOREIGN_KEYS, *_CODE_KINDS, _DETAIL_KEY]
    tables = read_tables(
        spark, data_dir, "registry", *{name.split(".")[0] for name in audited_cols}
    )
    addresses = tables["borrower_details"].filter(col("kind") == "address")
    code_tables = {**tables, "borrower_details": addresses}
    foreign_keys = union_by_name(
        *(_keys(tables, name, _key_domain(key)) for name, key in _FOREIGN_KEYS.items()),
        *(
            _keys(code_tables, name, _key_domain("code", lit(kind)))
            for name, kind in _CODE_KINDS.items()
        ),
        _keys(tables, _DETAIL_KEY, _key_domain("detail", col("kind"))),
    )
    primary_keys = union_by_name(
        *(
            _keys(tables, key, _key_domain(key))
            for key in sorted(set(_FOREIGN_KEYS.values()))
        ),
        _keys(tables, "registry.code", _key_domain("code", col("kind"))),
        _keys(tables, "borrower_details.detail_id", _key_domain("detail", col("kind"))),
    ).select("target", "key", lit(True).alias("is_known"))
    key_counts = (
        foreign_keys.groupBy("key_column", "target", "key")
        .count()
        .join(primary_keys, ["key", "target"], "left")
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    orphan_key = when(col("is_known").isNull(), col("key"))
    return (
        union_by_name(
            key_counts, literal_rows(spark, zip(audited_cols), "key_column string")
        )
        .groupBy("key_column")
        .agg(
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(col("key").isNull()).alias("n_null"),
            count_rows_where(orphan_key.isNotNull()).alias("n_orphans"),
            count_distinct(orphan_key).alias("n_orphan_keys"),
        )
    )


def extract_fanout_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each new loan's rows per source and its resulting number of extract rows.

    Sources are aggregated before joining, so the audit stays cheap even when the extract fans out.
    """
    tables = read_tables(
        spark,
        data_dir,
        "loans",
        "applicants",
        "borrowers",
        "borrower_links",
        "leads",
        "loan_payments",
        "delinquency_snapshots",
        "service_inquiries",
    )
    inquiries = bureau_inquiries(tables["service_inquiries"])
    inquiries = inquiries.groupBy("ssn_key").agg(count("*").alias("n_inquiries"))
    emails = (
        get_email_links(tables).groupBy("customer_id").agg(count("*").alias("n_emails"))
    )
    emails = emails.join(tables["borrowers"], "customer_id", "left_semi")

    applicants = lookup_join(
        get_applicant_ssn_keys(tables["applicants"]), inquiries, ["ssn_key"]
    )
    loans = with_lead_count(
        join_new_loans_to_applicants(tables, applicants),
        tables["leads"],
        tables["loans"],
    )
    loans = lookup_join(loans, emails, ["customer_id"], measure=tables["loans"])
    loans = with_prior_day_summary(loans, tables, as_of)
    loans = with_payment_summary(
        loans, summarize_first_payments(tables["loan_payments"])
    )
    counts = loans.select(
        "loan_id",
        migration_count().alias("n_migrations"),
        "n_emails",
        "n_leads",
        "n_first_payments",
        "n_snapshots",
        "n_inquiries",
    ).fillna(0)
    product = " * ".join(f"greatest({name}, 1)" for name in counts.columns[1:])
    return counts.withColumn("extract_rows", expr(product))


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (placeholders, house accounts) with about 1 percent or more of a join's rows.

    Uses one pass with a frequent-items sketch per column; no rows are shuffled.
    """
    tables = dict(
        read_tables(spark, data_dir, *(name.split(".")[0] for name in _FAN_OUT_KEYS))
    )
    inquiries = bureau_inquiries(tables["service_inquiries"])
    tables["service_inquiries"] = inquiries.withColumnRenamed("ssn_key", "ssn")

    def estimate_top_keys(column: str) -> DataFrame:
        keys = for_sketching(_keys(tables, column).filter(col("key").isNotNull()))
        return (
            keys.selectExpr("count(*) AS n_rows", f"{_TOP_KEYS_EXPR} AS heaviest")
            .select("n_rows", inline("heaviest"))
            .select(
                lit(column).alias("key_column"),
                col("item").cast("string").alias("key_text"),
                "n_rows",
                col("count").alias("estimated_rows"),
            )
        )

    is_hot = col("estimated_rows") >= _HOT_KEY_MIN_SHARE * col("n_rows")
    return union_by_name(*map(estimate_top_keys, _FAN_OUT_KEYS)).filter(is_hot)
