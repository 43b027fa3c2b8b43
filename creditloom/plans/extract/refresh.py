"""Incrementally refresh the feature table from successive extract runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from creditloom.defaults import AS_OF
from creditloom.functions.dates import day_of
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.feature_table import EXTRACT_TABLES, Extract
from creditloom.sources.scratch import (
    briefly_materialized,
    materialize,
    resolve_output_folder,
)
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import compute_input_fingerprint, read_tables


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``row_hash``, including a null indicator per column because xxhash64 skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return df.withColumn("row_hash", expr(f"xxhash64({hash_args})"))


def detect_loan_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``(loan_id, change_kind)`` for each 'inserted', 'updated' or 'removed' loan.

    Loans are compared by the sum of their ``row_hash`` values, which is order-independent, counts
    duplicates, and is partially aggregated before the shuffle. The wide columns are never read.
    """
    row_hash = col("row_hash").cast("decimal(20,0)")
    hashes = union_by_name(
        existing.select("loan_id", row_hash.alias("old")),
        incoming.select("loan_id", row_hash.alias("new")),
    )
    old_sum, new_sum = F.sum("old"), F.sum("new")
    change_kind = (
        when(old_sum.isNull(), "inserted")
        .when(new_sum.isNull(), "removed")
        .when(old_sum != new_sum, "updated")
    )
    return hashes.groupBy("loan_id").agg(change_kind.alias("change_kind")).dropna()


def merge_run(
    target: StoredTable, incoming: DataFrame, as_of: date, **metadata
) -> None:
    """Sync ``target`` to ``incoming`` in one commit, upserting or deleting only changed loans.

    Each row records how (``change_kind``) and in which run (``changed_as_of``) its loan last
    changed, so that consumers can read the table incrementally.
    """
    metadata["as_of"] = str(as_of)
    incoming = with_row_hash(incoming)
    if not target.exists:
        change_columns = {"change_kind": lit("inserted"), "changed_as_of": lit(as_of)}
        target.replace(incoming.withColumns(change_columns), **metadata)
        return
    with briefly_materialized(incoming) as staged:
        changes = materialize(detect_loan_changes(target.read(), staged))
        upserts = lookup_join(staged, changes, ["loan_id"], "inner")
        upserts = upserts.withColumn("changed_as_of", lit(as_of))
        deletes = changes.filter(col("change_kind") == "removed")
        target.upsert(upserts, ["loan_id"], deletes, **metadata)


def loan_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: tuple[date, ...] = (AS_OF - timedelta(weeks=1), AS_OF),
) -> DataFrame:
    """Merge extract runs into one table and report how each loan changed in the latest run.

    Maintains ``current_loan_features``. A run covers the loans funded before its date. Runs older
    than the last merged run are skipped, as is that run itself if the warehouse is unchanged.
    """
    tables = read_tables(spark, data_dir, *EXTRACT_TABLES)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_loan_features"
    )
    fingerprints = {
        as_of: compute_input_fingerprint(spark, data_dir, tables, as_of)
        for as_of in sorted(run_dates)
    }
    pending_dates = [
        as_of
        for as_of, fingerprint in fingerprints.items()
        if str(as_of) >= table.facts.get("as_of", "")
        and fingerprint != table.facts.get("stamp")
    ]
    if pending_dates:
        with Extract(tables) as extract:
            for as_of in pending_dates:
                incoming = extract.rows(as_of).filter(day_of("funding_date") < as_of)
                merge_run(table, incoming, as_of, stamp=fingerprints[as_of])

    changed_in_latest_run = col("changed_as_of") == date.fromisoformat(
        table.facts["as_of"]
    )
    change_kind = when(changed_in_latest_run, col("change_kind")).otherwise("unchanged")
    return (
        table.read()
        .groupBy("loan_id", change_kind.alias("change_kind"))
        .agg(
            count("*").alias("n_rows"),
            F.max("db_date").alias("db_date"),
            F.max("is_late").alias("is_late"),
        )
    )
