"""Export the extract for model training, with PII columns removed."""

from datetime import date
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from creditloom.defaults import AS_OF, QA_END, QA_START
from creditloom.functions.dates import day_of, days_between, month_of
from creditloom.functions.lending import sum_amounts
from creditloom.plans.extract.feature_table import EXTRACT_TABLES, PII_COLUMNS, Extract
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import compute_input_fingerprint, read_tables


def build_export_manifest(exported: DataFrame) -> DataFrame:
    """Return the row count and distinct-loan metrics for each funding month."""
    loans = exported.groupBy(
        "funding_month", "loan_id", "is_fpd", "is_fatal", "funded_amount"
    )
    return (
        loans.count()
        .groupBy("funding_month")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_loans"),
            count_if(col("is_fpd") == 1).alias("n_defaults"),
            count_if(col("is_fatal") == 1).alias("n_fatal"),
            sum_amounts("funded_amount").alias("funded_total"),
        )
    )


def training_window_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = QA_START,
    end: date = QA_END,
    as_of: date = AS_OF,
    months_per_commit: int = 6,
    rewrite: bool = False,
) -> DataFrame:
    """Export the loans funded from ``start`` to ``end`` by month, and return the manifest.

    Writes ``training_export`` partitioned by funding month. Partitions outside the window are left
    untouched. Those already exported from the same input are skipped unless ``rewrite`` is set.
    Each commit reruns the final join, and an interruption loses only the commit in progress.
    """
    tables = read_tables(spark, data_dir, *EXTRACT_TABLES)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/training_export"
    )
    fingerprint = compute_input_fingerprint(spark, data_dir, tables, as_of)
    by_month = groupby(days_between(start, end), key=lambda day: day.replace(day=1))
    fingerprints = {
        month: f"{fingerprint} {max(month, start)} {max(days)}"
        for month, days in by_month
    }

    if pending_months := (
        list(fingerprints) if rewrite else table.stale_partitions(fingerprints)
    ):
        loans_in_window = tables["loans"].filter(
            day_of("funding_date").between(start, end)
        )
        with Extract({**tables, "loans": loans_in_window}, replies=False) as extract:
            df = extract.rows(as_of).drop(*PII_COLUMNS)
            df = df.withColumn("funding_month", month_of("funding_date"))
            for months in batched(pending_months, months_per_commit):
                batch = df.filter(col("funding_month").isin(*months))
                table.replace_partitions(
                    batch, "funding_month", {m: fingerprints[m] for m in months}
                )
    return build_export_manifest(
        table.read().filter(col("funding_month").isin(*fingerprints))
    )
