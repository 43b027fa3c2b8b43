"""Salted joins that distribute the rows of hot keys across many tasks.

Spark's adaptive query execution (AQE) splits a skewed join only when both sides come directly from
a shuffle, and never on the right side of a left join. That is where house accounts, test applicants
and placeholder numbers cause skew. These joins measure key frequencies first and assign each hot
key several salt values: the large side is salted, and the small side is replicated for every salt.
The statistics affect only where rows are processed, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from creditloom.functions.literals import literal_map
from creditloom.functions.text import all_of
from creditloom.operators.shaping import for_sketching, union_by_name

# Session config key and default for the row count above which a key is hot.
HOT_KEY_ROWS_SETTING = "spark.creditloom.hotKeyRows"
_HOT_KEY_ROWS = 100_000

# Salt buckets are hash-partitioned, so smaller buckets balance better across tasks.
_SALTS_PER_HOT_KEY_ROWS = 4

_SALT_COLUMN = "_lane"
_SENTINEL_SALT = -1
_MAX_SALTS = 10_000
_MIN_HOT_KEYS, _MAX_HOT_KEYS = 1_000, 100_000
_COUNTERS_PER_HOT_KEY = 6
_BYTES_PER_KEY = 4
_SKEW_STATS_CACHE_SIZE = 64

# Session config key and default for the maximum number of narrow rows to broadcast.
BROADCAST_ROWS_SETTING = "spark.creditloom.broadcastRows"
_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit.

    Triggers a count unless ``n_rows`` gives an upper bound.
    """
    limit = int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS)))
    return broadcast(df) if (df.count() if n_rows is None else n_rows) <= limit else df


@dataclass
class _SkewStats:
    lock: Lock = field(default_factory=Lock)
    lanes: dict[int, int] | None = None


@lru_cache(_SKEW_STATS_CACHE_SIZE)
def _get_skew_stats(
    plan_hash: int, n_bytes: int, hot_rows: int, n_keys: int
) -> _SkewStats:
    """Return the cache entry for a plan and its settings, shared across joins and threads."""
    return _SkewStats()


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if no key is hot.

    A key, including null, is hot if its row count exceeds the configured threshold and either
    0.1 percent of all rows or one shuffle partition's share. A single pass with a frequent-items
    sketch finds those keys without shuffling any rows. The pass is skipped if statistics for the
    same keys are cached, or if the input is too small to contain a hot key.
    """
    hot_rows = _hot_key_threshold(df)
    n_keys = _max_hot_keys(df)
    hashes = _key_hashes(df, keys)
    if (n_bytes := _estimated_bytes(hashes)) < _BYTES_PER_KEY * hot_rows:
        return None
    stats = _get_skew_stats(hashes.semanticHash(), n_bytes, hot_rows, n_keys)
    with stats.lock:
        if stats.lanes is None:
            top_keys = expr(
                f"approx_top_k(hash, {n_keys}, {_COUNTERS_PER_HOT_KEY * n_keys})"
            )
            total, counts = for_sketching(hashes).agg(count("*"), top_keys).first()
            threshold = max(hot_rows, total / n_keys)
            stats.lanes = {
                key: _salt_count(n, hot_rows) for key, n in counts if n > threshold
            }
    return _lookup_by_key(keys, stats.lanes) if stats.lanes else None


def _largest_join_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> dict[int, list[int]]:
    """Return per-input row counts for the key hashes that produce the most joined rows."""
    tagged = (
        _key_hashes(df, keys).withColumn("part", lit(i)) for i, df in enumerate(dfs)
    )
    counts = [f"greatest(count_if(part = {i}), 1)" for i in range(len(dfs))]
    sizes = (
        union_by_name(*tagged)
        .groupBy("hash")
        .agg(
            expr(f"array({', '.join(counts)})"),
            expr(f"1D * {' * '.join(counts)} AS product"),
        )
        .filter(col("product") > _hot_key_threshold(dfs[0]))
        .orderBy(desc("product"))
        .limit(_max_hot_keys(dfs[0]))
    )
    return {key: counts for key, counts, _ in sizes.collect()}


def _hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _max_hot_keys(df: DataFrame) -> int:
    return min(max(_MIN_HOT_KEYS, _shuffle_partitions(df)), _MAX_HOT_KEYS)


def _key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("hash"))


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt_count(n_rows: int, hot_rows: int) -> int:
    return min(math.ceil(_SALTS_PER_HOT_KEY_ROWS * n_rows / hot_rows), _MAX_SALTS)


def _lookup_by_key(keys: Sequence[str], values_by_hash: Mapping[int, int]) -> Column:
    """Look up the value for each row's key hash, defaulting to 1."""
    key_hash = xxhash64(*keys)
    return when(
        key_hash.isin(*values_by_hash),
        literal_map(values_by_hash, "int")[key_hash.cast("string")],
    ).otherwise(1)


def row_hash(df: DataFrame) -> Column:
    """Return a per-row hash that is stable across task retries.

    Hashes the id (bigint) and timestamp columns. The partition id separates exact duplicates; the
    position within a partition is excluded because it may change when a shuffle is refetched.
    """
    hash_cols = [
        name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp_ntz")
    ]
    return xxhash64(spark_partition_id(), *hash_cols)


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    """Assign each row one of its key's salt values."""
    return df.withColumn(_SALT_COLUMN, pmod(row_hash(df), n_salts).cast("int"))


def _replicate_across_salts(
    df: DataFrame, n_salts: Column, first: Column | int = 0
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return df.withColumn(_SALT_COLUMN, explode(sequence(lit(first), n_salts - 1)))


def _pin_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fix a join's partition count, since AQE would coalesce salt buckets with few bytes."""
    return df.repartition(_shuffle_partitions(df), *keys, _SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. If ``df`` is expensive to compute, set
    ``measure`` to a cheap DataFrame with a similar key distribution to estimate skew from.
    """
    n_salts = estimate_salt_counts(df if measure is None else measure, keys)
    if n_salts is None:
        return df.join(lookup, list(keys), how)
    return (
        _add_salt(df, n_salts)
        .join(_replicate_across_salts(lookup, n_salts), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    condition_reads: Sequence[str] = (),
    measure: DataFrame | None = None,
) -> DataFrame:
    """Left-join to a DataFrame that may have very many rows per join key.

    ``condition`` is an additional join predicate, and ``condition_reads`` lists the columns of
    ``right`` that it references. ``measure`` is a cheaper DataFrame with a key distribution similar
    to ``right``. A key's salt count scales with the product of its left and right row counts.
    Salting is skipped if the right side is small.

    No single salt bucket of a hot key can determine that a left row is unmatched. The row is
    therefore also replicated to a sentinel bucket, which holds the key's distinct
    ``condition_reads`` values. The null-padded row is emitted if and only if nothing matches there.
    """
    has_key = all_of(col(key).isNotNull() for key in keys)
    right = right.filter(has_key)
    sides = [
        left.filter(has_key),
        right if measure is None else measure.filter(has_key),
    ]
    hot_rows = _hot_key_threshold(left)
    is_small = _estimated_bytes(_key_hashes(sides[1], keys)) < _BYTES_PER_KEY * hot_rows
    salt_counts = {
        key: min(_salt_count(n_left * n_right, hot_rows), n_right)
        for key, (n_left, n_right) in (
            {} if is_small else _largest_join_keys(sides, keys)
        ).items()
        if n_right > 1
    }
    if not salt_counts:
        return _left_join(left, right, keys, condition)

    n_salts = _lookup_by_key(keys, salt_counts)
    is_hot = n_salts > 1
    sentinels = right.filter(is_hot).select(*keys, *condition_reads).distinct()
    salted_right = _add_salt(right, n_salts).unionByName(
        sentinels.withColumn(_SALT_COLUMN, lit(_SENTINEL_SALT)),
        allowMissingColumns=True,
    )
    salted_left = _replicate_across_salts(
        left, n_salts, first=when(is_hot, _SENTINEL_SALT).otherwise(0)
    )
    null_key_salt = pmod(row_hash(left), lit(_MAX_SALTS)).cast("int")
    salted_left = salted_left.withColumn(
        _SALT_COLUMN, when(has_key, col(_SALT_COLUMN)).otherwise(null_key_salt)
    )
    # Force a sort-merge join: a broadcast join would keep all replicas of a row in the same task.
    joined = _left_join(
        _pin_partitions(salted_left, keys),
        salted_right.withColumn("_found", lit(True)).hint("merge"),
        [*keys, _SALT_COLUMN],
        condition,
    )
    should_keep = ~is_hot | (
        col("_found").isNull() == (col(_SALT_COLUMN) == _SENTINEL_SALT)
    )
    return joined.filter(should_keep).drop(_SALT_COLUMN, "_found")


def product_join(df: DataFrame, key: str, tables: Sequence[DataFrame]) -> DataFrame:
    """Inner-join a DataFrame with a unique key to several tables that may have many rows per key.

    All joins share one partitioning, so the fanned-out rows are never shuffled. Hot keys are
    detected from the product of their row counts in the tables. Each is salted in the table where
    it has the most rows and replicated everywhere else. The tables must be materialized: they are
    read twice, and their salts are derived from row position.
    """
    hot_key_counts = _largest_join_keys(tables, [key])
    hot_rows = _hot_key_threshold(df)
    if not hot_key_counts:
        return reduce(lambda joined, table: joined.join(table, key), tables, df)

    n_salts = _lookup_by_key(
        [key],
        {
            k: min(_salt_count(math.prod(counts), hot_rows), max(counts))
            for k, counts in hot_key_counts.items()
        },
    )
    largest_index = _lookup_by_key(
        [key], {k: counts.index(max(counts)) for k, counts in hot_key_counts.items()}
    )
    joined = _pin_partitions(_replicate_across_salts(df, n_salts), [key])
    for index, table in enumerate(tables):
        single_salt = array(pmod(_SALT_COLUMN, n_salts).cast("int"))
        salts = when(largest_index == index, single_salt).otherwise(
            sequence(lit(0), n_salts - 1)
        )
        salted = table.withColumn(_SALT_COLUMN, xxhash64(monotonically_increasing_id()))
        salted = salted.withColumn(_SALT_COLUMN, explode(salts))
        joined = joined.join(salted.hint("merge"), [key, _SALT_COLUMN])
    return joined.drop(_SALT_COLUMN)


def _left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column | None
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), "left")
    key_aliases = {key: f"_matched_{key}" for key in keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in key_aliases.items())
    joined = left.join(
        right.withColumnsRenamed(key_aliases), keys_match & condition, "left"
    )
    return joined.drop(*key_aliases.values())
