"""Detect benchmark contamination in documents using only built-in Spark functions.

An item is *contained* in a document if enough of its distinct word shingles occur there. Comparing
two MinHash signatures would estimate their Jaccard similarity, which is near zero for a short item
in a long document. Instead, only the items are sketched, using their smallest shingle hashes
(bottom-k), and documents are scanned for those hashes.

Items are partitioned by size. Each partition's sketches are slightly longer than the number of
missing shingles allowed for its largest item, so a document that contains an item must match its
sketch and there are no false negatives. Candidates are then verified against the actual shingles.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from creditloom.llm import tables
from creditloom.operators.skew import broadcast_if_small

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Sketch hits guaranteed for a contained item, so one common phrase does not produce a candidate.
_MIN_SKETCH_HITS = 3

BENCHMARK_LEAKS_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM words JOIN widths ON NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
)
SELECT shingles.id AS doc_id, items.id AS item_id, n_shingles, count(*) AS n_shared,
       count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY shingles.id, items.id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shingles, n_shared, containment)`` per document-item match.

    Text is tokenised into lowercase sequences of letters and digits, ignoring punctuation and
    whitespace. Items with fewer than ``width`` words must match in full, and items with no words
    never match. ``threshold`` is inclusive. Both tables are deduplicated by id and text, and null
    ids are reported like any other id.
    """
    return _compute_leaks(docs, benchmark, width, threshold).select(
        "document.doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        (col("n_shared") / col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows whose text is flagged by ``find_leaks``. Uncontaminated duplicates are kept."""
    leaks = _compute_leaks(docs, benchmark, width, threshold)
    return tables.exclude_documents(docs, leaks.select("document").distinct())


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    items = tables.settle(_sketch_items(benchmark, width, threshold))
    partitions = (
        items.groupBy("width", "size_limit")
        .agg(
            F.min("n_needed").alias("fewest_needed"),
            F.max(array_max("sketch")).alias("highest_hash"),
            F.sum(F.size("sketch")).alias("n_hashes"),
            F.sum("n_shingles").alias("n_shingles"),
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [width]
    texts = docs.select(tables.document_key().alias("document"), "text")
    candidates = tables.settle(_find_candidates(texts, items, partitions, widths))

    candidate_docs = broadcast_if_small(candidates.select("document"))
    item_shingles = broadcast_if_small(
        items.select(explode("shingles").alias("shingle")).distinct(),
        sum(partition.n_shingles for partition in partitions),
    )
    matched_shingles = (
        _shingles(
            texts.join(candidate_docs, "document", "left_semi"), widths, _join_words
        )
        .join(item_shingles, "shingle", "left_semi")
        .select("document", "shingle")
        .distinct()
    )
    group_cols = ["document", "item", "item_id", "n_shingles", "n_needed"]
    return (
        candidates.join(items, "item")
        .select(*group_cols, explode("shingles").alias("shingle"))
        .join(matched_shingles, ["document", "shingle"])
        .groupBy(group_cols)
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") >= col("n_needed"))
    )


def _sketch_items(benchmark: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each item's shingles, partition key ``(width, size_limit)`` and MinHash sketch."""
    max_missing_ratio = 1 - Fraction(threshold).limit_denominator(10_000)

    def max_missing(size: Column) -> Column:
        return floor(size * max_missing_ratio.numerator / max_missing_ratio.denominator)

    starts = sequence(lit(1), F.size("words") - col("width") + 1)
    ngrams = array_distinct(
        transform(starts, lambda start: F.slice("words", start, "width"))
    )
    n_shingles = F.size("runs").cast("bigint")
    size_limit = F.pow(2, ceil(log2(n_shingles))).cast("bigint")
    # Hashing an array equals hashing its elements as separate arguments, as is done for documents.
    hashes = array_sort(transform("runs", lambda ngram: xxhash64(ngram)))
    sketch = F.slice(
        hashes, 1, (max_missing(size_limit) + _MIN_SKETCH_HITS).cast("int")
    )
    return (
        benchmark.select("item_id", _words())
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("width", least(F.size("words"), lit(width)))
        .withColumn("runs", ngrams)
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "width",
            size_limit.alias("size_limit"),
            n_shingles.alias("n_shingles"),
            (n_shingles - max_missing(n_shingles)).alias("n_needed"),
            transform("runs", lambda ngram: _join_words(ngram)).alias("shingles"),
            sketch.alias("sketch"),
            (F.size(sketch) - max_missing(n_shingles)).alias("hits_needed"),
        )
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, partitions: Sequence[Row], widths: Sequence[int]
) -> DataFrame:
    """Return ``(document, item)`` pairs where the document matches enough of the item's sketch."""
    # Prune hashes above the maximum of all partitions whose items could fit in the document.
    max_hash = lit(None).cast("bigint")
    for partition in partitions:
        is_long_enough = col("n_words") >= partition.fewest_needed + partition.width - 1
        max_hash = greatest(max_hash, when(is_long_enough, partition.highest_hash))
    n_hashes = sum(partition.n_hashes for partition in partitions)
    index = items.select("item", "hits_needed", explode("sketch").alias("shingle"))
    sketch_hashes = broadcast_if_small(index.select("shingle").distinct(), n_hashes)
    return (
        _shingles(texts, widths, xxhash64)
        .filter(col("shingle") <= max_hash)
        .join(sketch_hashes, "shingle", "left_semi")
        .select("document", "shingle")
        .distinct()
        .join(broadcast_if_small(index, n_hashes), "shingle")
        .groupBy("document", "item", "hits_needed")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= col("hits_needed"))
        .select("document", "item")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingles(
    texts: DataFrame, widths: Sequence[int], encode: Callable[..., Column]
) -> DataFrame:
    """Return ``(document, n_words, shingle)`` for every position and width.

    Positions are exploded to stay in whole-stage codegen, which higher-order array functions do not
    support. Shingles near the end of a text may be truncated, but still occur in that text.
    """
    words = [get("words", col("start") + offset) for offset in range(max(widths))]
    shingle_cols = [encode(*words[:width]) for width in widths]
    shingle = (
        shingle_cols[0] if len(shingle_cols) == 1 else explode(array(*shingle_cols))
    )
    starts = sequence(lit(0), greatest(F.size("words") - min(widths), lit(0)))
    return (
        texts.select("document", _words())
        .withColumn("start", explode(starts))
        .select("document", F.size("words").alias("n_words"), shingle.alias("shingle"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and containment score."""
    benchmark = tables.read_corpus(spark, data_dir, "benchmark")
    return find_leaks(tables.read_corpus(spark, data_dir), benchmark)
