"""Fuzzy matching of strings within one edit of each other, without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)


def with_typo_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col``, which must be alphanumeric, into one row per typo ``pattern``.

    Two distinct strings share a pattern if and only if they differ by one substitution, deletion,
    insertion or adjacent transposition. Patterns are hashed to keep rows small for long strings.
    """
    value = col(text_col)
    position = col("_position")
    prefix = left(value, position - 1)
    char = substring(value, position, 1)
    next_char = substring(value, position + 1, 1)
    sorted_pair = concat(
        lit("<"), least(char, next_char), greatest(char, next_char), lit(">")
    )
    patterns = [
        concat(prefix, lit("?"), substr(value, position)),
        concat(prefix, lit("?"), substr(value, position + 1)),
        concat(prefix, sorted_pair, substr(value, position + 2)),
    ]
    return (
        df.withColumn("_position", explode(sequence(lit(1), length(value) + 1)))
        .withColumn("pattern", explode(array(*map(xxhash64, patterns))))
        .drop("_position", text_col)
    )
