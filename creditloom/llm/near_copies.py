"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

Each distinct shingle set becomes a point: a vector of shingle counts per hash bucket. A single tree
over the corpus would not fit in one task, and would prune poorly in so many dimensions. Points are
therefore partitioned into *cells*, large cells are split into *tiles* of bounded size, and
``tile_search`` searches one tree per tile. The join runs in two stages:

1. Candidate generation, with one cell for each of a set's rarest shingles (prefix filtering). Sets
   that meet the threshold always share a cell. Pairs that pass the count filter connect the sets
   into *families*, the connected components of the candidate graph.
2. Verification, with one cell per family. Only this stage shuffles the full shingle sets.

Connected components need no edges between sets that are already connected. An initial search of
neighbouring tiles connects most of a large cell, and only the remaining sets are replicated to all
tiles. The edge count for a large group of near duplicates is thus roughly its number of members.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm import tables
from creditloom.llm.arrays import rebatch_by_bytes, run_offsets
from creditloom.llm.shingles import shingle_keys
from creditloom.llm.tile_search import pack_counts, search_tiles
from creditloom.operators.components import connected_components
from creditloom.operators.skew import broadcast_if_small, lookup_join
from creditloom.sources.scratch import briefly_materialized

# These settings affect performance only, never which pairs match.
_COMMON_SHINGLES = 500_000
_COUNTING_BYTES = 16 << 20
_INITIAL_CELLS = 3
# With more shingles per hash bucket, unrelated sets would have similar count vectors.
_SHINGLES_PER_GROUP = 8
# A point's load is this base cost plus any shingles shuffled with it. Tiles target a fixed load.
_POINT_LOAD = 128
_OPENING_TILE_LOAD = 1 << 15
_TILE_LOAD = 1 << 20

_SET = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "cells": pa.list_(pa.int64()),
        "counts": pa.binary(),
    }
)


class JaccardJoin:
    """A self-join matching documents whose shingle sets meet a Jaccard similarity threshold.

    ``threshold`` is inclusive. A text without words matches nothing. Rows with the same id and text
    count as one document and get the same result. Rows with a null id are matched like any other.
    Shingles are compared by 64-bit keys. ``n_groups`` is the base length of the count vectors,
    which is doubled as needed for large sets. Longer vectors prune more pairs before verification.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        n_groups: int = 256,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._width, self._n_groups = width, n_groups
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._texts = docs.select(
            tables.document_key().alias("document"), tables.text_as_bytes()
        )
        self._scratch = ExitStack()
        sets = self._stored(
            _describe_sets(self._texts, width, self._threshold, n_groups)
        )

        # Deduplicate identical shingle sets: the first row represents them all as one graph node.
        by_digest = sets.where("n_shingles > 0").groupBy("digest")
        node_ids = by_digest.agg(min_by("row", _dedup_order()).alias("node"))
        rows = sets.select("row", "document", "n_shingles", "digest")
        node = coalesce("node", "row").alias("node")
        self._rows = tables.settle(
            lookup_join(rows, node_ids, ["digest"]).select(
                "row", "document", "n_shingles", node
            )
        )
        duplicates = broadcast_if_small(self._rows.where("row != node").select("row"))
        self._nodes = sets.join(duplicates, "row", "left_anti").withColumnRenamed(
            "row", "node"
        )
        self._members, self._points = self._with_shingles(self._families())

    def __enter__(self) -> "JaccardJoin":
        return self

    def __exit__(self, *_) -> None:
        """Remove the large scratch tables now, instead of when the application ends."""
        self._scratch.close()

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

        ``component_id`` is the smallest id in the connected component, or null if all are null.
        """
        return self._grouped().select(
            "document.doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def later_members(self) -> DataFrame:
        """Return all document keys except the one with the smallest id in each component."""
        return self._grouped().where(col("document") != col("first")).select("document")

    def representatives(self) -> DataFrame:
        """Return ``(doc_id, representative_id)`` per row: the smallest id with the same set."""
        node_docs = self._nodes.select(
            "node", col("document.doc_id").alias("representative_id")
        )
        joined = lookup_join(self._rows, node_docs, ["node"])
        return joined.select("document.doc_id", "representative_id")

    def links(self) -> DataFrame:
        """Return ``(doc_id, other_id, similarity)`` for every matching pair of representatives.

        Output can be quadratic in the group size. Prefer ``components`` if only groups are needed.
        """
        tiles = _assign_all_tiles(_with_singleton_groups(self._members))
        edges = self._search(tiles, self._points, every_link=True)
        for end in "ab":
            docs = self._rows.select(
                col("row").alias(end), col("document").alias(f"at_{end}")
            )
            edges = lookup_join(edges, docs, [end], "inner")
        return edges.select(
            least("at_a", "at_b").doc_id.alias("doc_id"),
            greatest("at_a", "at_b").doc_id.alias("other_id"),
            "similarity",
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        with tables.frugally(df.sparkSession):
            return self._scratch.enter_context(briefly_materialized(df))

    def _grouped(self) -> DataFrame:
        rows = tables.settle(_with_groups(self._rows, self._groups()))
        groups = rows.groupBy("group").agg(
            min_by("document", _dedup_order()).alias("first"),
            count("*").alias("component_size"),
        )
        return lookup_join(rows, groups, ["group"])

    def _families(self) -> DataFrame:
        """Return ``(node, component)`` for the graph of pairs that pass the count filter."""
        members = tables.settle(_shared_cells(self._nodes))
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("load"), "cell")
        )
        top_cell_members = members.withColumn("place", rank).where(
            col("place") <= _INITIAL_CELLS
        )
        initial_tiles = _assign_neighbouring_tiles(top_cell_members, _OPENING_TILE_LOAD)
        return self._connect(
            initial_tiles, members, self._nodes.select("node", "counts")
        )

    def _with_shingles(self, families: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return cell memberships (one cell per family) and their points with all shingle keys."""
        width = self._width

        @arrow_udf("binary")
        def compute_keys(texts: pa.Array) -> pa.Array:
            keys = [shingle_keys(text.as_py(), width).tobytes() for text in texts]
            return pa.array(keys, pa.binary())

        candidates = self._nodes.join(families.toDF("node", "cell"), "node")
        candidates = candidates.select(
            "document", "cell", "node", "n_shingles", "counts"
        )
        points = self._stored(
            self._texts.join(
                broadcast_if_small(candidates, families.count()), "document"
            )
            .select(
                "cell",
                "node",
                "n_shingles",
                "counts",
                compute_keys("text").alias("keys"),
            )
            .dropDuplicates(["node"])
        )
        loads = points.groupBy("cell").agg(
            F.sum(col("n_shingles") + _POINT_LOAD).alias("load")
        )
        members = lookup_join(
            points.select("cell", "node", "n_shingles"), loads, ["cell"]
        )
        return tables.settle(members), points.select("node", "counts", "keys")

    def _groups(self) -> DataFrame:
        """Return ``(node, component)`` for nodes with at least one verified edge."""
        tiles = _assign_neighbouring_tiles(self._members, _TILE_LOAD)
        return self._connect(
            tiles, self._members.where(col("load") > _TILE_LOAD), self._points
        )

    def _connect(
        self, initial_tiles: DataFrame, pending: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Search the initial tiles, then any pending cells that still span several components."""
        edges = self._search(initial_tiles, points)
        groups = connected_components(edges)
        if pending.isEmpty():
            return groups
        new_edges = self._search(
            _assign_all_tiles(_mixed_cells(pending, groups, self._threshold)), points
        )
        return (
            groups
            if new_edges.isEmpty()
            else connected_components(edges.unionByName(new_edges))
        )

    def _search(
        self, tiles: DataFrame, points: DataFrame, every_link: bool = False
    ) -> DataFrame:
        threshold = self._threshold
        n_groups = self._n_groups
        sort_columns = ["cell", "tile", "visits", "searches", "node"]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return search_tiles(batches, threshold, n_groups, every_link)

        return tables.settle(
            tiles.select(*sort_columns, "group")
            .join(points, "node")
            .repartition("cell", "tile")
            .sortWithinPartitions(sort_columns)
            .mapInArrow(search_partition, "a bigint, b bigint, similarity double")
        )


def _dedup_order() -> Column:
    return struct(col("document.doc_id").isNull(), "document", "row")


def _common_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of the most frequent shingles and their log2 counts, rounded up."""

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _COUNTING_BYTES):
            distinct_texts = batch["text"].unique().to_pylist()
            keys = np.sort(
                np.concatenate([shingle_keys(text, width) for text in distinct_texts])
            )
            offsets = run_offsets(keys)
            keys = keys[offsets[:-1]].view(np.int64)
            counts = np.diff(offsets)
            yield pa.record_batch({"key": keys[counts > 2], "n": counts[counts > 2]})

    frequencies = tables.settle(
        texts.select("text")
        .mapInArrow(count_frequent, "key bigint, n bigint")
        .groupBy("key")
        .agg(ceil(log2(F.sum("n"))).cast("tinyint").alias("level"))
    )
    remaining, levels = _COMMON_SHINGLES, []
    for level, n_shingles in sorted(
        frequencies.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - n_shingles) >= 0:
            levels.append(level)
    common = frequencies.where(col("level").isin(levels)).toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    return np.sort(keys), common["level"].to_numpy()[np.argsort(keys)]


def _describe_sets(
    texts: DataFrame, width: int, threshold: Fraction, n_groups: int
) -> DataFrame:
    """Assign row ids and compute each shingle set's size, digest, cells and count vector."""
    common, levels = _common_shingles(texts, width)
    common, levels = np.append(common, ~np.uint64(0)), np.append(levels, np.int8(0))

    def describe_set(text: bytes) -> dict:
        keys = shingle_keys(text, width)
        indices = np.searchsorted(common, keys)
        rarest_first = np.argsort(
            levels[indices] * (common[indices] == keys), kind="stable"
        )
        # Prefix filter: a match lacks fewer shingles than this, so the prefix has the first shared one.
        n_cells = len(keys) - math.ceil(threshold * len(keys)) + 1
        length = (
            n_groups << (len(keys) // (_SHINGLES_PER_GROUP * n_groups)).bit_length()
        )
        counts = np.bincount((keys % length).astype(np.intp), minlength=length)
        return {
            "n_shingles": len(keys),
            "digest": xxhash.xxh3_128_digest(keys),
            "cells": keys[rarest_first[:n_cells]].view(np.int64),
            "counts": pack_counts(counts),
        }

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(
                [describe_set(text.as_py()) for text in batch["text"]], _SET
            )
            yield pa.record_batch({"document": batch["document"], "set": sets})

    schema = texts.select("document").schema.add("set", from_arrow_type(_SET))
    summaries = texts.mapInArrow(describe_batches, schema)
    return summaries.select(
        monotonically_increasing_id().alias("row"), "document", "set.*"
    )


def _shared_cells(nodes: DataFrame) -> DataFrame:
    """Return ``(cell, node, n_shingles, load)`` for multi-node cells, deduplicated by members."""
    members = nodes.select("node", "n_shingles", explode("cells").alias("cell"))
    cells = tables.settle(
        members.groupBy("cell")
        .agg(
            count("*").alias("n_members"),
            F.min("node").alias("first"),
            bit_xor(xxhash64("node")).alias("fingerprint"),
        )
        .where("n_members > 1")
        .groupBy("n_members", "first", "fingerprint")
        .agg(F.min("cell").alias("cell"))
        .select("cell", (col("n_members") * _POINT_LOAD).alias("load"))
    )
    return members.join(broadcast_if_small(cells), "cell")


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lookup_join(df, groups, ["node"])
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _mixed_cells(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return members of multi-group cells, marking those outside the largest group as queries.

    A length filter drops sets in the largest group that are too small or large to match any query.
    """
    members = tables.settle(_with_groups(members, groups))
    size = col("n_shingles")
    is_query = col("group") != col("largest")
    stats = members.groupBy("cell", "group").agg(
        count("*").alias("count"),
        F.min(size).alias("fewest"),
        F.max(size).alias("most"),
    )
    largest = stats.groupBy("cell").agg(
        F.max(struct("count", "group")).group.alias("largest")
    )
    query_bounds = (
        lookup_join(stats, largest, ["cell"], "inner", measure=members)
        .where(is_query)
        .groupBy("cell", "largest")
        .agg(F.min("fewest").alias("fewest"), F.max("most").alias("most"))
    )
    numer, denom = threshold.as_integer_ratio()
    return (
        lookup_join(members, query_bounds, ["cell"], "inner")
        .where(
            (size * denom >= col("fewest") * numer)
            & (size * numer <= col("most") * denom)
        )
        .select(*members.columns, is_query.alias("searches"))
    )


def _with_singleton_groups(members: DataFrame) -> DataFrame:
    return members.withColumns({"group": col("node"), "searches": lit(True)})


def _assign_tiles(members: DataFrame, tile_load: int, tiles: Column) -> DataFrame:
    """Hash each member to a ``home`` tile in its cell, and emit one row per tile in ``tiles``."""
    return (
        members.withColumn("n_tiles", ceil(col("load") / tile_load))
        .withColumn("home", pmod(xxhash64("node"), "n_tiles"))
        .withColumn("tile", explode(tiles))
        .withColumn("visits", col("tile") != col("home"))
    )


def _assign_neighbouring_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign each member to query its home tile and the next, linking a cell's tiles in a ring."""
    home_and_next = array_distinct(array("home", (col("home") + 1) % col("n_tiles")))
    return _assign_tiles(_with_singleton_groups(members), tile_load, home_and_next)


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its home tile, and replicate queries to the cell's other tiles."""
    all_tiles = when(col("searches"), sequence(lit(0), col("n_tiles") - 1))
    return _assign_tiles(members, _TILE_LOAD, all_tiles.otherwise(array("home")))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near duplicates.

    Texts without words are always kept. Rows with the same id and text are all kept or all dropped.
    """
    with JaccardJoin(docs, width, threshold) as join:
        return tables.exclude_documents(docs, join.later_members())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    with JaccardJoin(
        tables.read_corpus(spark, data_dir), width=3, threshold=0.9
    ) as join:
        return join.components()
