"""Helpers for building small test warehouses and comparing Spark results with DuckDB."""

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.schemas import MONEY, SCHEMAS
from creditloom.sources.store import StoredTable
from creditloom.sql_twins import get_reference_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(19, 4),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

# Predicts a default if and only if the payment-to-income ratio is at least 0.25.
PTI_MODEL = """{"base_margin": 0, "trees": [[
    {"node": 0, "feature": "pti", "threshold": 0.25, "yes": 1, "no": 2, "missing": 1},
    {"node": 1, "leaf": -1}, {"node": 2, "leaf": 1}]]}"""


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def make_dict_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows with the table's schema. Omitted columns are null; dates and decimals may be strings."""
    columns = {}
    for name, dtype in SCHEMAS[table].items():
        values = [row.get(name) for row in rows]
        if dtype in _TEXT_PARSERS:
            values = [
                None if value is None else _TEXT_PARSERS[dtype](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_warehouse(
    data_dir: Path, like: str | None = None, **tables: list[dict]
) -> str:
    """Write the given tables as a Parquet warehouse and return its path.

    Other tables are copied from the sample named by ``like``. Without ``like`` they are empty,
    except for the registry, which is copied from sf0.001.
    """
    for name in SCHEMAS:
        source = like or ("sf0.001" if name == "registry" else None)
        rows = (
            tables[name]
            if name in tables
            else read_sample_rows(source, name) if source else []
        )
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def open_stored_table(spark: SparkSession, base_dir: Path, name: str) -> StoredTable:
    return StoredTable(spark, str(base_dir / name))


def read_raw_parquet_column(table_dir: Path, column: str) -> list:
    """Return a column's sorted values directly from the Parquet files, ignoring commit metadata."""
    return sorted(pq.read_table(table_dir, columns=[column])[column].to_pylist())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(get_reference_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the named reference query."""
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(get_reference_sql(name))
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in reference.types
        ]
        assert result_df.dtypes == list(
            zip(reference.columns, types)
        ), f"{result_df.dtypes} {reference.types}"
        assert_same_rows(result_df, reference.fetchall())


def pairwise_auc(labelled_scores) -> float | None:
    """Compute ROC AUC of ``(label, score)`` pairs by brute force; lower scores mean higher risk."""
    labelled_scores = list(labelled_scores)
    positives = [score for label, score in labelled_scores if label == 1]
    negatives = [score for label, score in labelled_scores if label == 0]
    if not positives or not negatives:
        return None
    return sum((p < n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
