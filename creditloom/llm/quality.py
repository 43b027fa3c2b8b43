"""A boosted-tree quality classifier that uses only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

from creditloom.llm import tables
from creditloom.llm.arrays import list_array
from creditloom.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from creditloom.llm.text_statistics import STATISTICS, text_statistics

MIN_QUALITY_SCORE = 0.5


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the evaluation set. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a model to predict ``labels.quality`` from the texts, joined on ``doc_id``.

    At most ``max_training_rows`` labels are used, sampled by a hash of their id so that the model
    does not depend on partitioning. Features are computed on the executors, so no text is collected.
    Null ids and labels other than 0 and 1 are ignored. Ids are deduplicated, keeping the lower
    label on conflict. If there are no usable labels, every score is 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = len(STATISTICS) * np.arange(len(texts) + 1)
        return list_array(text_statistics(texts).ravel(), offsets)

    sample = (
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(tables.doc_id())
        .agg(F.min("quality").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        docs.select(tables.doc_id(), tables.text_as_bytes())
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
    )
    with tables.frugally(docs.sparkSession):
        examples = examples.toArrow().sort_by("doc_id")
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), settings
    )


def quality_score(model: Forest) -> Column:
    """Return the probability of high quality. Identical texts, even empty ones, score the same."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.chances(text_statistics(texts)))

    return score(tables.text_as_bytes())


def drop_low_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Keep rows that score at least 0.5. Each row is scored independently, regardless of its id."""
    return docs.filter(quality_score(model) >= MIN_QUALITY_SCORE)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = tables.read_corpus(spark, data_dir)
    score = quality_score(fit_quality_model(docs, training_labels(spark, data_dir)))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
