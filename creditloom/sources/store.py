"""Parquet tables with atomic commits, used for job outputs."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from creditloom.functions.text import quoted
from creditloom.operators.skew import broadcast_if_small, lookup_join
from creditloom.sources import files
from creditloom.sources.scratch import briefly_materialized

_WRITE_ID_COLUMN = "write_id"
_BUCKET_COLUMN = "key_bucket"
_STAGING_DIR = "_staged"
_RETIRED_DIR = "_retired"
_NUM_KEY_BUCKETS = 16
_APPENDS_BETWEEN_MERGES = 256


class StoredTable:
    """A Parquet table whose active data directories are tracked in a versioned JSON commit log.

    New data is written to ``_staged`` and takes effect only once its commit file exists. Superseded
    directories then move to ``_retired`` before the staged ones move into place. Parquet readers
    skip both locations, so they never see a row twice. An interrupted job leaves the previous
    version readable, and no files are ever overwritten or deleted. Each commit also stores JSON
    metadata, ``facts``. An instance sees the snapshot it opened, plus its own commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        latest_commit = files.find_last_glob_match(spark, f"{path}/_commits/*.json")
        empty_state = {"number": 0, "folders": [], "facts": {}}
        self._state = (
            files.read_json(spark, latest_commit) if latest_commit else empty_state
        )
        if self._state.get("key"):
            raise ValueError(
                f"{path} holds unmerged upserts in an older format; build it anew"
            )
        self._finish_moves()

    @property
    def exists(self) -> bool:
        return self._state["number"] > 0

    @property
    def facts(self) -> dict:
        return self._state["facts"]

    @property
    def folders(self) -> list[str]:
        """Full paths of the active data directories."""
        return [f"{self.path}/{folder}" for folder in self._state["folders"]]

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by ``filter_fn``."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return filter_fn(self._scan(self.folders)).select(
            *map(quoted, self._schema().names)
        )

    def replace(self, df: DataFrame, **facts) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored result."""
        self._commit(df.schema, [self._write(df)], facts)
        return self.read()

    def build_once(self, stamp: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first unless its stored fingerprint matches ``stamp``."""
        if self.facts.get("stamp") == stamp:
            return self.read()
        return self.replace(build_fn(), stamp=stamp)

    def append(self, df: DataFrame, **facts) -> None:
        """Append rows, periodically compacting recent writes to limit small files from streams."""
        folders = self._state["folders"]
        compact_from = -_APPENDS_BETWEEN_MERGES
        if self.exists and self._state["number"] % _APPENDS_BETWEEN_MERGES == 0:
            compacted = self._write(
                self._scan(self.folders[compact_from:]).select(df.columns)
            )
            folders = [*folders[:compact_from], compacted]
        self._commit(df.schema, [*folders, self._write(df)], facts)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        **facts,
    ) -> None:
        """Replace all stored rows for each non-null key in ``df`` and delete the ``removed`` keys.

        Rows are hash-bucketed by key, and only the affected buckets are rewritten.
        """
        if {_WRITE_ID_COLUMN, _BUCKET_COLUMN} & set(map(str.lower, df.columns)):
            raise ValueError(
                f"upserted rows cannot have a column {_WRITE_ID_COLUMN} or {_BUCKET_COLUMN}"
            )
        bucket = pmod(xxhash64(*key), lit(_NUM_KEY_BUCKETS))
        with briefly_materialized(df) as updates:
            keys = updates.select(*key)
            if removed is not None:
                keys = keys.union(removed.select(*key).to(keys.schema))
            bucket_counts = dict(keys.groupBy(bucket).count().collect())
            layout = f"{_NUM_KEY_BUCKETS} buckets by {keys.schema.simpleString()}"
            unchanged = (
                self._outside(_BUCKET_COLUMN, bucket_counts)
                if self._state.get("layout") == layout
                else []
            )
            affected = [
                f"{self.path}/{folder}"
                for folder in self._state["folders"]
                if folder not in unchanged
            ]
            merged = updates.withColumn(_BUCKET_COLUMN, bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            if affected:
                reader = self.spark.read.schema(df.schema).option(
                    "recursiveFileLookup", True
                )
                keys = broadcast_if_small(keys.distinct(), sum(bucket_counts.values()))
                unmatched = lookup_join(
                    reader.parquet(*affected), keys, key, "left_anti"
                )
                merged = merged.unionByName(
                    unmatched.withColumn(_BUCKET_COLUMN, bucket)
                )
            written = self._write_partitions(
                merged, _BUCKET_COLUMN, range(_NUM_KEY_BUCKETS)
            )
        self._commit(df.schema, unchanged + written, facts, layout)

    def stale_partitions(self, fingerprints: dict[date, str]) -> list[date]:
        """Return the partition dates that are missing or stored with a different fingerprint."""
        return [
            day
            for day, fingerprint in fingerprints.items()
            if self.facts.get(str(day)) != fingerprint
        ]

    def replace_partitions(
        self, df: DataFrame, column: str, fingerprints: dict[date, str]
    ) -> None:
        """Replace the partition for each date in ``fingerprints``, leaving the rest unchanged."""
        unchanged = self._outside(column, fingerprints)
        written = self._write_partitions(df, column, fingerprints)
        facts = self.facts | {
            str(day): fingerprint for day, fingerprint in fingerprints.items()
        }
        self._commit(df.schema, unchanged + written, facts)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        if _WRITE_ID_COLUMN in map(str.lower, schema.names):
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        schema = schema.add(_WRITE_ID_COLUMN, "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _outside(self, column: str, values: Iterable) -> list[str]:
        """Return the active data directories, excluding the partitions for ``values``."""
        excluded = {f"{column}={value}" for value in values}
        return [
            folder
            for folder in self._state["folders"]
            if folder.split("/")[0] not in excluded
        ]

    def _next_write_id(self) -> str:
        return f"{self._state['number'] + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame) -> str:
        folder = f"{_WRITE_ID_COLUMN}={self._next_write_id()}"
        df.write.parquet(f"{self.path}/{_STAGING_DIR}/{folder}")
        return folder

    def _write_partitions(
        self, df: DataFrame, column: str, values: Iterable
    ) -> list[str]:
        write_id = self._next_write_id()
        with_write_id = df.withColumn(_WRITE_ID_COLUMN, lit(write_id))
        staging_dir = f"{self.path}/{_STAGING_DIR}"
        with_write_id.write.mode("append").partitionBy(
            column, _WRITE_ID_COLUMN
        ).parquet(staging_dir)
        candidates = [
            f"{column}={value}/{_WRITE_ID_COLUMN}={write_id}" for value in values
        ]
        return [
            folder
            for folder in candidates
            if files.exists(self.spark, f"{staging_dir}/{folder}")
        ]

    def _commit(
        self,
        schema: StructType,
        folders: list[str],
        facts: dict,
        layout: str | None = None,
    ) -> None:
        version = self._state["number"] + 1
        old_folders = set(self._state["folders"])
        moves = [
            (folder, f"{_RETIRED_DIR}/{folder}")
            for folder in sorted(old_folders - set(folders))
        ]
        moves += [
            (f"{_STAGING_DIR}/{folder}", folder)
            for folder in folders
            if folder not in old_folders
        ]
        state = {
            "number": version,
            "folders": folders,
            "moves": moves,
            "layout": layout,
            "facts": facts,
            "schema": schema.jsonValue(),
        }
        files.create_json(self.spark, f"{self.path}/_commits/{version:08d}.json", state)
        self._state = state
        self._finish_moves()

    def _finish_moves(self) -> None:
        """Apply the latest commit's pending moves. Also runs on open to recover from a crash."""
        pending = []
        for move in reversed(self._state.get("moves", [])):
            source, target = (f"{self.path}/{folder}" for folder in move)
            if not files.exists(self.spark, source):
                break
            pending.append((source, target))
        for source, target in reversed(pending):
            try:
                files.move(self.spark, source, target)
            except (OSError, Py4JJavaError):
                # Another instance opened concurrently may have already completed this move.
                if files.exists(self.spark, source):
                    raise
