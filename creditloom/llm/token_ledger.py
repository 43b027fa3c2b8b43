"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch appends signed deltas to a *journal*: a positive entry for a document's new count, and a
negative entry for a count retracted by an update or delete. Only the batch's texts are tokenized,
and its deltas are added to the previous totals.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from creditloom.functions.literals import literal_rows
from creditloom.llm import tables
from creditloom.llm.arrays import list_array, rebatch_by_bytes
from creditloom.llm.tokenizing import BATCH_BYTES, TextEncoder
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import broadcast_if_small
from creditloom.sources.scratch import briefly_materialized
from creditloom.sources.store import StoredTable

_KEYS = ("source", "lang", "tokenizer")
_MEASURES = ("n_documents", "n_tokens", "n_bytes")
_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, lang string"


class TokenLedger:
    """Journal and totals tables stored in one directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._journal = StoredTable(spark, f"{path}/journal")
        self._totals = StoredTable(spark, f"{path}/totals")

    @property
    def batches(self) -> list[str]:
        """The ids of the committed batches, oldest first."""
        return self._journal.facts.get("batches", [])

    def commit(
        self,
        batch_id: str,
        encoders: Sequence[TextEncoder] = (),
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently by ``batch_id``, and return whether it was new.

        ``upserts`` has ``(doc_id, text, source, lang)``. Each row is tokenized by every encoder and
        replaces that encoder's previous count for its id. Duplicate ids resolve to the longest
        text. Rows with a null id are all counted and can never be retracted. A null source or
        language forms its own group, and an empty text counts as a document with zero tokens.

        ``deletes`` has ``doc_id`` and retracts the previous counts of all encoders. Unknown ids
        are ignored, and an id that is also in ``upserts`` gets its new count.

        The journal append is the commit point. To recover from an interruption, retry the batch.
        """
        if upserts is not None and not encoders:
            raise ValueError("counting documents needs an encoder")
        is_new = batch_id not in self.batches
        if is_new:
            empty_df = literal_rows(self.spark, [], _DOCUMENT_SCHEMA)
            deleted_ids = (empty_df if deletes is None else deletes).select(
                tables.doc_id()
            )
            doc_counts = _count_tokens(
                empty_df if upserts is None else upserts, list(dict.fromkeys(encoders))
            )
            with tables.frugally(self.spark), briefly_materialized(
                doc_counts
            ) as additions:
                entries = union_by_name(
                    additions, *self._retractions(additions, deleted_ids)
                )
                batch_entries = entries.withColumn("batch", lit(len(self.batches) + 1))
                self._journal.append(batch_entries, batches=[*self.batches, batch_id])
        self._roll_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_documents, n_tokens, n_bytes)`` per group.

        Groups with no documents are omitted.
        """
        return self._totals.read()

    def document_counts(self) -> DataFrame:
        """Return the same columns as ``totals``, broken down by ``doc_id``."""
        return _net_totals(self._journal.read(), ["doc_id", *_KEYS])

    def _retractions(
        self, additions: DataFrame, deleted_ids: DataFrame
    ) -> list[DataFrame]:
        if not self._journal.exists:
            return []
        changed_keys = union_by_name(
            additions.select("doc_id", "tokenizer"), deleted_ids
        ).toDF("id", "counter")
        n_keys, min_id, max_id = changed_keys.agg(
            F.count("*"), F.min("id"), F.max("id")
        ).first()
        # The range filter lets the scan skip older batches when ids increase monotonically.
        history = self._journal.read().filter(col("doc_id").between(min_id, max_id))
        condition = expr("doc_id = id AND coalesce(tokenizer = counter, true)")
        outdated = history.join(
            broadcast_if_small(changed_keys, n_keys), condition, "left_semi"
        )
        net_counts = _net_totals(outdated, ["doc_id", *_KEYS])
        return [
            net_counts.withColumns({measure: -col(measure) for measure in _MEASURES})
        ]

    def _roll_up(self) -> None:
        """Apply all pending batches to the totals. Several may be pending after an interruption."""
        n_applied = self._totals.facts.get("n_batches", 0)
        if n_applied < len(self.batches):
            deltas = [self._journal.read().filter(col("batch") > n_applied)]
            previous_totals = [self._totals.read()] if self._totals.exists else []
            totals = _net_totals(union_by_name(*deltas, *previous_totals), _KEYS)
            self._totals.replace(totals, n_batches=len(self.batches))


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )
    return sums.filter("n_documents != 0")


def _count_tokens(docs: DataFrame, encoders: list[TextEncoder]) -> DataFrame:
    """Return one positive journal entry per document and encoder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_fns = [encoder.start() for encoder in encoders]
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            counts = np.column_stack(
                [np.diff(fn(batch["text"]).offsets) for fn in encode_fns]
            )
            offsets = len(encode_fns) * np.arange(len(batch) + 1)
            counts = list_array(counts.ravel().astype(np.int64), offsets)
            yield batch.drop_columns("text").append_column("counts", counts)

    dimensions = [col(name).cast("string") for name in ("source", "lang")]
    n_bytes = octet_length(tables.text_as_bytes()).cast("bigint").alias("n_bytes")
    doc_counts = docs.select(
        tables.doc_id(), n_bytes, *dimensions, tables.valid_text()
    ).mapInArrow(
        count,
        "doc_id bigint, n_bytes bigint, source string, lang string, counts array<bigint>",
    )
    record = struct("n_bytes", "counts", "source", "lang")
    has_null_id = col("doc_id").isNull()
    n_documents = when(has_null_id, col("n_rows")).otherwise(1)
    tokenizer_versions = lit([encoder.version for encoder in encoders]).cast(
        "array<string>"
    )
    return (
        doc_counts.groupBy("doc_id", when(has_null_id, record))
        .agg(F.max(record).alias("version"), F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "version.*")
        .select("*", posexplode("counts").alias("by", "count"))
        .select(
            "doc_id",
            "source",
            "lang",
            get(tokenizer_versions, "by").alias("tokenizer"),
            n_documents.alias("n_documents"),
            (n_documents * col("count")).alias("n_tokens"),
            (n_documents * col("n_bytes")).alias("n_bytes"),
        )
    )
