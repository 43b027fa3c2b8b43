"""Feature distributions and each feature's predictive power for default."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    ln,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from creditloom.model.features import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    is_labelled,
    known_value,
)
from creditloom.model.fitting import numeric_value_counts
from creditloom.model.preparation import Preparation, clean_text
from creditloom.operators.quantiles import decile_edges
from creditloom.operators.shaping import for_sketching
from creditloom.sources.registry import resolve_release
from creditloom.sources.warehouse import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The reciprocal of the quantile sketch's rank error.
_SKETCH_ACCURACY = 5_000


class FeatureBins:
    """Bin numeric features by baseline deciles and text features by a release's categories."""

    def __init__(self, baseline_df: DataFrame, preparation: Preparation):
        value_counts = numeric_value_counts(baseline_df)
        self._edges = dict(decile_edges(value_counts, "feature", "value").collect())
        self._preparation = preparation

    def assign(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Bin raw features and unpivot to ``(*id_cols, feature, bin)``, one row per feature value."""
        binned = clean_text(df).select(
            *id_cols, *(self._bin(name).alias(name) for name in FEATURES)
        )
        return binned.unpivot(list(id_cols), list(FEATURES), "feature", "bin")

    def _bin(self, feature: str) -> Column:
        if feature in TEXT_FEATURES:
            return self._preparation.category(feature)
        edges = self._edges.get(feature, [])
        bin_label = when(known_value(feature).isNull(), "missing")
        for bin_index, edge in enumerate(edges):
            bin_label = bin_label.when(col(feature) <= edge, str(bin_index))
        return bin_label.otherwise(str(len(edges)))


def feature_information_value(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Compute weight of evidence (WoE) per bin and information value (IV) per feature."""
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    bins = FeatureBins(labelled, resolve_release(spark, data_dir, release).preparation)
    bin_counts = (
        bins.assign(labelled, "is_fpd")
        .groupBy("feature", "bin")
        .agg(F.sum(1 - col("is_fpd")).alias("n_good"), F.sum("is_fpd").alias("n_bad"))
    )
    feature_window = Window.partitionBy("feature")
    good_share = try_divide(col("n_good") + 0.5, F.sum("n_good").over(feature_window))
    bad_share = try_divide(col("n_bad") + 0.5, F.sum("n_bad").over(feature_window))
    return (
        bin_counts.withColumns(
            {"woe": ln(good_share / bad_share), "gap": good_share - bad_share}
        )
        .withColumn(
            "information_value", F.sum(col("gap") * col("woe")).over(feature_window)
        )
        .drop("gap")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric features with at most 0.1 percent rank error."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(known_value(name)).alias("n_values"),
            percentile_approx(known_value(name), probabilities, _SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in NUMERIC_FEATURES
    ]
    return (
        for_sketching(read_table(spark, data_dir, "model_inputs"))
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(PERCENTILES))).alias("position", "percent"))
        .select(
            "feature",
            "percent",
            "n_values",
            get("estimates", "position").alias("estimate"),
        )
    )
