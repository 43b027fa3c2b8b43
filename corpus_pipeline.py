"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.bpe import encode_and_decode
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.exact_copies import drop_exact_duplicates
from creditloom.llm.near_copies import drop_near_duplicates
from creditloom.llm.quality import drop_low_quality, fit_quality_model, training_labels
from creditloom.llm.tables import frugally, read_corpus
from creditloom.session import start_session
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import compute_input_fingerprint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all rows."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of any ``benchmark`` item."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for an empty text) and a digest of the decoded bytes."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet.

    A rerun into the same folder skips stages already completed for the same input files.
    """
    folder = resolve_output_folder(spark, output_dir)
    fingerprint = compute_input_fingerprint(
        spark, sf_dir, ["documents", "labels", "benchmark"]
    )
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{folder}/{name}")
        if stage_table.facts.get("stamp") != fingerprint:
            stage_df = stage(spark, docs, sf_dir)
            with frugally(spark):
                stage_table.replace(stage_df, stamp=fingerprint)
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(start_session(), options.data_dir, options.output_dir)
