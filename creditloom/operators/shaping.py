"""Small DataFrame transformations shared by the jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_MAX_SKETCHES = 4_000


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot inline
    through a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges all per-partition sketches."""
    return df.coalesce(_MAX_SKETCHES)
