"""Training shards that can be resized with minimal data movement.

A shard is an ordered list of Parquet files, tracked in a versioned manifest. A row's *size* is the
UTF-8 byte length of its text plus one, and its *slot* is its row index in the shard. Resharding
solves a minimum-cost flow from the old sizes to the new capacities to decide how many bytes move
between shards. Rows are taken from the end of a shard, so only its last files are rewritten.

Rows with the same text are stored contiguously as a *block*. Transfers move whole blocks, so
duplicates stay in one shard unless there are enough of them to cause skew.
"""

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from creditloom.functions.literals import literal_rows
from creditloom.llm import tables
from creditloom.llm.transport import min_cost_flow
from creditloom.operators.skew import broadcast_if_small
from creditloom.sources import files

# A block may be split if it exceeds this fraction of the mean capacity.
_LARGEST_WHOLE_BLOCK = 0.05
_ROW_ORDER = ("shard", "text_hash", "document.doc_id")


class ShardFile(NamedTuple):
    shard: int
    folder: str
    name: str
    first_slot: int
    n_rows: int
    first_byte: int
    n_bytes: int


class Transfer(NamedTuple):
    """A move of slots ``[first_slot, stop_slot)`` from the old shard ``source`` to ``target``."""

    source: int
    target: int
    first_slot: int
    stop_slot: int
    n_bytes: int


class ShardSet:
    """The shards in a directory, as listed in its latest manifest.

    Updates write new files before the new manifest, so an interrupted job leaves the previous version
    intact. Replaced files are not deleted: the caller must clean up those that ``paths`` omits.
    All rows and columns are preserved, including duplicate rows and rows with a null id.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest_path = files.find_last_glob_match(spark, f"{path}/_manifests/*.json")
        if manifest_path is None:
            raise FileNotFoundError(f"no shards have been written at {path}")
        manifest = files.read_json(spark, manifest_path)
        self.spark, self.path = spark, path
        self.version = manifest["version"]
        self.n_shards = manifest["n_shards"]
        self.files = [ShardFile(*file) for file in manifest["files"]]
        self._schema = StructType.fromJson(manifest["schema"])

    @classmethod
    def create(
        cls, docs: DataFrame, path: str, n_shards: int, file_bytes: int = 256 << 20
    ) -> "ShardSet":
        """Hash-partition documents into shards by text. Large shards span multiple files."""
        spark = docs.sparkSession
        rows = docs.select(
            struct("*").alias("document"),
            (octet_length(tables.text_as_bytes()).cast("bigint") + 1).alias("size"),
            xxhash64(tables.text_as_bytes()).alias("text_hash"),
        ).withColumn("shard", pmod("text_hash", lit(n_shards)).cast("int"))
        n_partitions = tables.choose_partition_count(
            spark, tables.total_text_bytes(docs), file_bytes
        )
        shard_files = _append_files(
            [], rows.repartitionByRange(n_partitions, *_ROW_ORDER), path
        )
        return _publish(spark, path, 1, n_shards, shard_files, rows.schema)

    def sizes(self) -> list[int]:
        sizes = [0] * self.n_shards
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def paths(self, shard: int) -> list[str]:
        """Return a shard's file paths in slot order, for a training worker to read."""
        return [self._path_of(file) for file in self.files if file.shard == shard]

    def read(self) -> DataFrame:
        """Return ``(shard, slot, size, document)``; ``document`` is a struct of the input columns."""
        return self._rows_of(self.files).select("shard", "slot", "size", "document")

    def equal_capacities(self, n_shards: int) -> list[int]:
        return [math.ceil(sum(self.sizes()) / n_shards)] * n_shards

    def plan(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> list[Transfer]:
        """Return the minimum-cost transfers that fit the shards to the new capacities in bytes.

        By default every moved byte costs the same; ``costs[old, new]`` sets the cost per shard pair.
        Each transfer boundary is rounded to the nearest block, so a capacity may be exceeded by half
        a block per boundary.
        """
        if costs is None:
            costs = 1 - np.eye(self.n_shards, len(capacities), dtype=np.int64)
        remaining = self.sizes()
        flow = min_cost_flow(remaining, capacities, costs)
        byte_ranges = []
        for source, target in np.argwhere(flow).tolist():
            if source != target:
                stop = remaining[source]
                remaining[source] -= int(flow[source, target])
                byte_ranges.append((source, target, remaining[source], stop))
        boundaries = {
            (source, byte) for source, _, *bounds in byte_ranges for byte in bounds
        }
        splits = self._nearest_cuts(
            boundaries, _LARGEST_WHOLE_BLOCK * float(np.mean(capacities))
        )
        transfers = []
        for source, target, *bounds in byte_ranges:
            (first_slot, start), (stop_slot, stop) = (
                splits[source, bound] for bound in bounds
            )
            transfers.append(
                Transfer(source, target, first_slot, stop_slot, stop - start)
            )
        return [transfer for transfer in transfers if transfer.n_bytes]

    def reshard(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> "ShardSet":
        """Execute ``plan`` without a shuffle. Rows in unchanged files keep their slots."""
        transfers = self.plan(capacities, costs)
        slot_cutoffs = [math.inf] * self.n_shards
        for transfer in transfers:
            slot_cutoffs[transfer.source] = min(
                slot_cutoffs[transfer.source], transfer.first_slot
            )
        unchanged, affected = [], []
        for file in self.files:
            needs_rewrite = file.first_slot + file.n_rows > slot_cutoffs[file.shard]
            (affected if needs_rewrite else unchanged).append(file)

        transfers_df = self._small_table(
            transfers,
            "source int, target int, first_slot long, stop_slot long, n_bytes long",
        )
        join_condition = expr(
            "shard = source AND slot >= first_slot AND slot < stop_slot"
        )
        rewritten = (
            self._rows_of(affected)
            .join(transfers_df, join_condition, "left")
            .withColumn("shard", coalesce("target", "shard"))
            .select(self._schema.names)
        )
        shard_files = (
            _append_files(unchanged, rewritten, self.path) if affected else unchanged
        )
        return _publish(
            self.spark,
            self.path,
            self.version + 1,
            len(capacities),
            shard_files,
            self._schema,
        )

    def _nearest_cuts(
        self, boundaries: set[tuple[int, int]], max_block_bytes: float
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each ``(shard, byte)`` to the ``(slot, byte)`` of the nearest split point."""
        offsets_by_shard: dict[int, list[int]] = {}
        for shard, byte in boundaries:
            offsets_by_shard.setdefault(shard, []).append(byte)

        def is_near_boundary(file: ShardFile) -> bool:
            start = file.first_byte
            stop = file.first_byte + file.n_bytes
            offsets = offsets_by_shard.get(file.shard, [])
            return any(
                start - max_block_bytes <= byte <= stop + max_block_bytes
                for byte in offsets
            )

        block_offset = col("byte") - col("start")
        n_bytes = col("n_bytes")
        step = when(n_bytes > max_block_bytes, col("size")).otherwise(n_bytes)
        rounded_offset = F.round(block_offset / step).cast("bigint") * step
        slot = col("slot") + (rounded_offset / col("size")).cast("bigint")
        splits_df = (
            self._blocks_of(list(filter(is_near_boundary, self.files)))
            .join(self._small_table(list(boundaries), "shard int, byte long"), "shard")
            .filter((block_offset > 0) & (block_offset <= n_bytes))
            .select("shard", "byte", slot, col("start") + rounded_offset)
        )
        splits = {
            (shard, byte): (slot, offset)
            for shard, byte, slot, offset in splits_df.collect()
        }
        return {(shard, 0): (0, 0) for shard in offsets_by_shard} | splits

    def _blocks_of(self, shard_files: Sequence[ShardFile]) -> DataFrame:
        """Return each block's shard, first slot and byte, row size and total size. Reads no text."""
        running_total = F.sum("n_bytes").over(
            Window.partitionBy("shard", "name").orderBy("slot")
        )
        # This value is the same for all parts of a block that spans multiple files.
        alignment = col("start") - col("slot") * col("size")
        return (
            self._rows_of(shard_files)
            .groupBy("shard", "name", "first_byte", "text_hash", "size")
            .agg(F.min("slot").alias("slot"), F.sum("size").alias("n_bytes"))
            .withColumn("start", col("first_byte") + running_total - col("n_bytes"))
            .groupBy("shard", "text_hash", "size", alignment)
            .agg(
                F.min("slot").alias("slot"),
                F.min("start").alias("start"),
                F.sum("n_bytes").alias("n_bytes"),
            )
        )

    def _path_of(self, file: ShardFile) -> str:
        return f"{self.path}/{file.folder}/shard={file.shard}/{file.name}"

    def _rows_of(self, shard_files: Sequence[ShardFile]) -> DataFrame:
        file_offsets = self._small_table(
            [
                (file.shard, file.name, file.first_slot, file.first_byte)
                for file in shard_files
            ],
            "shard int, name string, file_slot long, first_byte long",
        )
        df = _scan(
            self.spark, self.path, self._schema, [self._path_of(f) for f in shard_files]
        )
        slot = col("file_slot") + col("row_index")
        return df.join(file_offsets, ["shard", "name"]).withColumn("slot", slot)

    def _small_table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        return broadcast_if_small(literal_rows(self.spark, rows, schema), len(rows))


def _scan(
    spark: SparkSession, root: str, schema: StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        output_schema = (
            StructType(list(schema)).add("name", "string").add("row_index", "long")
        )
        return spark.createDataFrame([], output_schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    name = col("_metadata.file_name").alias("name")
    return df.select(*schema.names, name, "_metadata.row_index")


def _append_files(
    existing_files: list[ShardFile], df: DataFrame, root: str
) -> list[ShardFile]:
    """Write rows to a new directory, and return the existing files followed by the new ones."""
    folder = f"write={uuid.uuid4().hex}-files"
    sorted_df = df.sortWithinPartitions(*_ROW_ORDER)
    with tables.frugally(df.sparkSession):
        sorted_df.write.parquet(f"{root}/{folder}", partitionBy="shard")
    written_df = _scan(df.sparkSession, root, df.schema, [f"{root}/{folder}"])
    file_stats = written_df.groupBy("shard", "name").agg(count("*"), F.sum("size"))
    offsets = {
        f.shard: (f.first_slot + f.n_rows, f.first_byte + f.n_bytes)
        for f in existing_files
    }
    new_files = []
    for shard, name, n_rows, n_bytes in sorted(file_stats.collect()):
        slot, byte = offsets.get(shard, (0, 0))
        new_files.append(ShardFile(shard, folder, name, slot, n_rows, byte, n_bytes))
        offsets[shard] = slot + n_rows, byte + n_bytes
    return existing_files + new_files


def _publish(
    spark: SparkSession,
    root: str,
    version: int,
    n_shards: int,
    shard_files: list[ShardFile],
    schema: StructType,
) -> ShardSet:
    manifest = {
        "version": version,
        "n_shards": n_shards,
        "files": shard_files,
        "schema": schema.jsonValue(),
    }
    files.create_json(spark, f"{root}/_manifests/{version:08d}.json", manifest)
    return ShardSet(spark, root)
