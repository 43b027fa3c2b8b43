"""Warehouse readers. Each table is a Parquet file or directory named ``<name>.parquet``."""

import hashlib
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import run_concurrently
from creditloom.sources import files
from creditloom.sources.schemas import SCHEMAS, schema_ddl

# Warehouse tables by name. The DataFrames may come from Parquet, a catalog or JDBC.
Tables = Mapping[str, DataFrame]


class SchemaError(ValueError):
    """A warehouse table is missing or does not match its declared schema."""


def _location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def check_schema(name: str, df: DataFrame) -> None:
    """Raise ``SchemaError`` listing any declared columns that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    if (
        df.sparkSession.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled")
        == "false"
    ):
        # With NTZ inference disabled, Spark reports timestamp_ntz columns as timestamp.
        actual_types |= {
            column: "timestamp_ntz"
            for column, dtype in df.dtypes
            if dtype == "timestamp"
        }
    errors = [
        (
            f"column {column} is {actual_types[column]}, expected {expected_type}"
            if column in actual_types
            else f"column {column} is missing"
        )
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The stored schema is validated first, because Spark reads a missing Parquet column as all nulls.
    """
    path = _location(data_dir, name)
    if not files.exists(spark, path):
        raise SchemaError(f"table {name} is missing: nothing at {path}")
    check_schema(name, spark.read.parquet(path))
    return spark.read.schema(schema_ddl(name)).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Read and validate several tables concurrently, failing before any processing starts."""
    tables = run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )
    return dict(zip(names, tables))


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as Parquet if it has a slash or ends in .parquet, else as a table or view."""
    is_path = "/" in source or source.endswith(".parquet")
    if not (
        files.exists(spark, source) if is_path else spark.catalog.tableExists(source)
    ):
        raise SchemaError(f"table {source} is missing")
    return spark.read.parquet(source) if is_path else spark.table(source)


def read_named_tables(spark: SparkSession, sources: Mapping[str, str]) -> Tables:
    """Read and validate warehouse tables from a name-to-source mapping (see ``read_source``)."""
    tables = {}
    for name, source in sources.items():
        check_schema(name, df := read_source(spark, source))
        # Keep snapshot_date if present: it may be a partition column, enabling partition pruning.
        columns = [*SCHEMAS[name], *({"snapshot_date"} & set(df.columns))]
        tables[name] = df.select(columns)
    return tables


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str], *job_args
) -> str:
    """Return a SHA-256 digest of the tables' file metadata and the job arguments.

    A resumed job reuses only the stored results with a matching fingerprint.
    """
    paths = [_location(data_dir, name) for name in names]
    payload = [
        {path: files.get_path_signature(spark, path) for path in paths},
        job_args,
    ]
    return hashlib.sha256(json.dumps(payload, default=str).encode()).hexdigest()
