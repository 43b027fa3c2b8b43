"""Jobs that fit the three preprocessing artifacts individually and report their statistics.

Each job stores its artifact as a registry row under ``code``. Together with a model of the same
code, the three rows form a release that any scoring job can load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from creditloom.functions.literals import literal_map, literal_rows
from creditloom.model import fitting, release
from creditloom.model.features import FEATURES, TEXT_FEATURES, is_labelled, known_value
from creditloom.sources.registry import build_artifact_rows
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table


def _save_artifact(
    spark: SparkSession, output_dir: str | None, code: int, payload: dict[str, str]
) -> None:
    table = StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/artifacts")
    table.upsert(build_artifact_rows(spark, code, payload), ["kind", "code"])


def _category_counts(applications: DataFrame) -> DataFrame:
    return fitting.category_counts(applications, when(is_labelled(), col("is_fpd")))


def fit_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, code: int = 1
) -> DataFrame:
    """Fit imputation values: the exact median for numeric features and 'MISSING' for text."""
    applications = read_table(spark, data_dir, "model_inputs")
    fill_values = fitting.fit_fill_values(fitting.numeric_value_counts(applications))
    _save_artifact(
        spark, output_dir, code, release.missing_imputer_payload(fill_values)
    )
    missing_counts = applications.agg(
        *(count_if(known_value(name).isNull()) for name in FEATURES)
    ).first()
    rows = [
        (name, n_missing, *((None, value) if name in TEXT_FEATURES else (value, None)))
        for (name, value), n_missing in zip(fill_values.items(), missing_counts)
    ]
    schema = "feature string, n_missing bigint, num_value double, str_value string"
    return literal_rows(spark, rows, schema)


def fit_rare_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, code: int = 1
) -> DataFrame:
    """Fit each text feature's mode and frequent categories (at least 5% of rows)."""
    applications = read_table(spark, data_dir, "model_inputs")
    total_rows = applications.count()
    counts = materialize(_category_counts(applications))
    fitted = fitting.fit_categories(fitting.group_rare_counts(counts, total_rows))
    _save_artifact(
        spark,
        output_dir,
        code,
        release.rare_imputer_payload(fitted.frequent, fitted.modes),
    )
    mode = literal_map(fitted.modes, "string")[col("feature")]
    return counts.select(
        "feature",
        "category",
        "n_rows",
        (col("n_rows") / total_rows).alias("share"),
        fitting.is_frequent(total_rows).alias("is_frequent"),
        (col("category") == mode).alias("is_mode"),
    )


def fit_target_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, code: int = 1
) -> DataFrame:
    """Fit target encodings: the first-payment default rate per category, with rare ones grouped."""
    applications = read_table(spark, data_dir, "model_inputs")
    counts = _category_counts(applications)
    grouped_counts = materialize(
        fitting.group_rare_counts(counts, applications.count())
    )
    encodings = fitting.fit_categories(grouped_counts).codes
    _save_artifact(spark, output_dir, code, release.target_encoder_payload(encodings))
    return grouped_counts.filter(col("n_labelled") > 0).select(
        "feature", "category", "n_labelled", "n_defaults", "encoding"
    )
