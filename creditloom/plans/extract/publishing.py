"""Publish the feature table to a catalog and reconcile it against the source loans."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    lit,
    when,
    zeroifnull,
)

from creditloom.defaults import AS_OF
from creditloom.functions.dates import day_of
from creditloom.functions.lending import exclusion_reason, sum_amounts
from creditloom.functions.text import quoted
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.feature_table import (
    EXTRACT_COLUMNS,
    EXTRACT_TABLES,
    write_extract,
)
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import Tables, read_named_tables, read_tables


def build_extract_waterfall(tables: Tables, published: DataFrame) -> DataFrame:
    """Summarize loans by funding month and outcome: 'extracted' or an exclusion reason."""
    applicants = tables["applicants"].select(
        "applicant_id", lit(True).alias("has_applicant")
    )
    outcome = coalesce(
        exclusion_reason(),
        when(col("has_applicant"), "extracted").otherwise("no_applicant"),
    )
    month = coalesce(
        left(day_of("funding_date").cast("string"), lit(7)), lit("unknown")
    )
    return (
        lookup_join(tables["loans"], applicants, ["applicant_id"])
        .join(published.groupBy("loan_id").count(), "loan_id", "left")
        .groupBy(month.alias("funding_month"), outcome.alias("outcome"))
        .agg(
            count("*").alias("n_loans"),
            count_if(col("is_fpd") == 1).alias("n_defaults"),
            sum_amounts("funded_amount").alias("funded_total"),
            F.sum(zeroifnull("count")).alias("published_rows"),
        )
    )


def publish_feature_table(
    spark: SparkSession,
    table_name: str,
    output_dir: str,
    sources: tuple[str, ...] = (),
    as_of: date = AS_OF,
    temporary: bool = False,
) -> DataFrame:
    """Build the feature table from catalog tables, publish it as a view, and return the waterfall.

    ``sources`` overrides source table names, e.g. ``loans=lending.fact_loans``; other tables use
    their default names. Writes ``loan_features`` and creates ``table_name`` as a view over it, so
    a rerun replaces the data only once it is fully written. A ``temporary`` view is session-scoped.
    """
    source_names = {name: name for name in EXTRACT_TABLES} | dict(
        entry.split("=", 1) for entry in sources
    )
    if unknown := set(source_names) - set(EXTRACT_TABLES):
        raise ValueError(
            f"the extract has no source called {', '.join(sorted(unknown))}"
        )
    if not re.fullmatch(r"\w+(\.\w+)*", table_name):
        raise ValueError(f"{table_name!r} is not a table name")
    tables = read_named_tables(spark, source_names)
    target = StoredTable(spark, f"{output_dir}/loan_features")
    write_extract(target, tables, as_of)
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} VIEW {table_name} AS"
        f" SELECT {', '.join(EXTRACT_COLUMNS)} FROM parquet.{quoted(target.path)}"
    )
    return build_extract_waterfall(tables, spark.table(table_name))


def catalog_extract_waterfall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    table_name: str = "loan_features",
) -> DataFrame:
    """Publish the feature table as a temporary view and return the reconciliation waterfall.

    The tables in ``data_dir`` are registered as temporary views for ``publish_feature_table``.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in EXTRACT_TABLES}
    for name, table in read_tables(spark, data_dir, *EXTRACT_TABLES).items():
        table.createTempView(views[name])
    sources = tuple(map("=".join, views.items()))
    output_path = resolve_output_folder(spark, output_dir)
    try:
        return publish_feature_table(
            spark, table_name, output_path, sources, as_of, temporary=True
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
