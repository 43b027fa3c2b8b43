"""Model performance metrics for a release: overall, by score and by segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from creditloom.functions.dates import day_of
from creditloom.functions.lending import flag
from creditloom.functions.literals import literal_rows
from creditloom.model.features import FEATURES, TEXT_FEATURES, is_labelled
from creditloom.model.metrics import classification_report
from creditloom.model.preparation import clean_text
from creditloom.model.release import (
    MAX_SCORE,
    probability_of_default,
    predicts_default,
    probability_to_score,
)
from creditloom.operators.ranking import roc_auc
from creditloom.operators.running import with_running_aggregates
from creditloom.operators.shaping import union_by_name
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

_CUTOFF_STEP = 10


def model_qa_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Report a release's confusion matrix, precision, recall, accuracy and exact ROC AUC.

    Writes ``qa_report``.
    """
    model_release = resolve_release(spark, data_dir, release)
    report = classification_report(
        model_release.score(read_table(spark, data_dir, "model_inputs"))
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/qa_report")
    return table.replace(report.select(model_release.code_column(), "*"))


def score_cutoff_table(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Compute approvals, default rate and ROC point for candidate cutoffs ten points apart."""
    model_release = resolve_release(spark, data_dir, release)
    scored = model_release.score(read_table(spark, data_dir, "model_inputs"))
    floored_score = floor("score")
    binned = scored.withColumn("cutoff", floored_score - floored_score % _CUTOFF_STEP)
    cutoffs = spark.range(0, MAX_SCORE + 1, _CUTOFF_STEP, numPartitions=1).toDF(
        "cutoff"
    )
    counts = (
        union_by_name(binned, cutoffs)
        .groupBy("cutoff")
        .agg(
            count("score").alias("rows"),
            count_if(col("is_fpd") == 1).alias("bad"),
            count_if(col("is_fpd") == 0).alias("good"),
        )
    )
    # Unpartitioned windows are safe here: there are only 101 cutoffs.
    cumulative_window = Window.orderBy(desc("cutoff"))
    global_window = Window.partitionBy()
    approved = {
        name: F.sum(name).over(cumulative_window) for name in ("rows", "bad", "good")
    }
    total = {name: F.sum(name).over(global_window) for name in approved}
    declined = {name: total[name] - approved[name] for name in approved}
    default_rate = try_divide(approved["bad"], approved["bad"] + approved["good"])
    return counts.select(
        col("cutoff").cast("int"),
        approved["rows"].alias("n_approved"),
        try_divide(approved["rows"], total["rows"]).alias("approval_rate"),
        default_rate.alias("approved_default_rate"),
        try_divide(declined["bad"], total["bad"]).alias("true_positive_rate"),
        try_divide(declined["good"], total["good"]).alias("false_positive_rate"),
    )


def score_deciles(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Build the gains and calibration table by score decile, where decile 1 is the riskiest."""
    model_release = resolve_release(spark, data_dir, release)
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    scored = materialize(
        model_release.score(labelled).select("input_id", "is_fpd", "score")
    )
    ranked = with_running_aggregates(
        scored.withColumn("one", lit(1)),
        [],
        ["score", "input_id"],
        sums={"n_before": "one"},
    )
    decile = expr(
        f"cast(n_before * 10 div {max(scored.count(), 1)} + 1 as int) AS decile"
    )
    decile_stats = ranked.groupBy(decile).agg(
        count("*").alias("n_rows"),
        F.sum("is_fpd").alias("n_defaults"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        avg("is_fpd").alias("default_rate"),
        avg(1 - col("score") / MAX_SCORE).alias("expected_rate"),
    )
    # Unpartitioned windows are safe here: there are only ten deciles.
    cumulative_window = Window.orderBy("decile")
    global_window = Window.partitionBy()
    total_defaults = F.sum("n_defaults").over(global_window)
    overall_rate = total_defaults / F.sum("n_rows").over(global_window)
    return decile_stats.withColumns(
        {
            "captured_share": try_divide(
                F.sum("n_defaults").over(cumulative_window), total_defaults
            ),
            "lift": try_divide("default_rate", overall_rate),
        }
    )


def segment_model_quality(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Report ROC AUC and calibration by bank, domain, pay frequency, state, affiliate and month."""
    model_release = resolve_release(spark, data_dir, release)
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    preparation = model_release.preparation
    month = coalesce(date_format(day_of("received_at"), "yyyy-MM"), lit("unknown"))
    segments = struct(
        *(preparation.category(name).alias(name) for name in TEXT_FEATURES),
        month.alias("month"),
    )
    prepared = clean_text(labelled).withColumns(
        {"segments": segments, **preparation.prepared_columns}
    )
    result_cols = ["is_fpd", "prob_default", "score", "predicted"]
    scored = model_release.score_prepared(prepared).select(*result_cols, "segments.*")
    sums = {
        "expected": col("prob_default"),
        "right": flag(col("predicted") == col("is_fpd")),
    }
    n_rows = col("n_bad") + col("n_good")
    return roc_auc(
        scored, sums=sums, dimensions=[*TEXT_FEATURES, "month"], pinned=True
    ).select(
        "dimension",
        "segment",
        n_rows.alias("n_rows"),
        col("n_bad").alias("n_defaults"),
        (col("expected") / n_rows).alias("expected_rate"),
        (col("right") / n_rows).alias("accuracy"),
        "roc_auc",
    )


def feature_outage_impact(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Measure the impact on scores and ROC AUC when each feature in turn is missing and imputed."""
    model_release = resolve_release(spark, data_dir, release)
    preparation = model_release.preparation
    model = model_release.model
    margins = preparation.apply(read_table(spark, data_dir, "model_inputs")).select(
        "is_fpd",
        model.margin().alias("ordinary"),
        *(
            model.margin({name: preparation.prepared_when_missing(name)}).alias(name)
            for name in FEATURES
        ),
    )
    # Outage index 0 is the baseline. Each scenario emits one row for ranking and one for the sums.
    # The latter have a null score, so map-side aggregation combines them before the shuffle.
    scenarios = margins.select(
        "is_fpd",
        "ordinary",
        posexplode(array("ordinary", *FEATURES)).alias("outage", "changed"),
    ).withColumn("to_rank", explode(lit([True, False])))
    baseline_prob = probability_of_default(col("ordinary"))
    outage_prob = probability_of_default(col("changed"))
    is_rank_row = col("to_rank")
    scored = scenarios.withColumn(
        "score", when(is_rank_row & is_labelled(), probability_to_score(outage_prob))
    )
    sums = {
        "n_rows": flag(~is_rank_row),
        "n_flipped": flag(
            ~is_rank_row
            & (predicts_default(baseline_prob) != predicts_default(outage_prob))
        ),
        "change": when(
            ~is_rank_row,
            F.abs(
                probability_to_score(outage_prob) - probability_to_score(baseline_prob)
            ),
        ).otherwise(0),
    }
    # An unpartitioned window is safe here: there are only twelve result rows.
    baseline_auc = expr("max(if(outage = 0, roc_auc, NULL)) OVER ()")
    impact = roc_auc(scored, ["outage"], sums=sums, pinned=True).select(
        "outage",
        "n_flipped",
        (col("change") / col("n_rows")).alias("mean_abs_change"),
        "roc_auc",
        baseline_auc.alias("full_roc_auc"),
    )
    features = literal_rows(spark, enumerate(FEATURES, 1), "outage int, feature string")
    return (
        features.join(impact, "outage", "left").drop("outage").fillna({"n_flipped": 0})
    )
