"""Release promotion, gated on a statistically significant improvement in ROC AUC."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from creditloom.functions.literals import literal_rows
from creditloom.model.features import is_labelled
from creditloom.operators.running import with_running_aggregates
from creditloom.operators.skew import lookup_join
from creditloom.sources.registry import (
    build_artifact_rows,
    resolve_release,
    read_release_registry,
)
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

# Standard normal critical value for a two-sided test at the 5% significance level.
_Z_CRITICAL = 1.96
_DECISION_SCHEMA = (
    "latest_code bigint, previous_code bigint, n_labelled bigint, n_defaults bigint,"
    " latest_auc double, previous_auc double, gain_se double, live_code bigint"
)


class AucComparison(NamedTuple):
    """Two ROC AUCs on the same rows, and the standard error of their difference."""

    n_labelled: int
    n_defaults: int
    latest_auc: float | None = None
    previous_auc: float | None = None
    gain_se: float | None = None

    def favours_latest(self) -> bool:
        if self.gain_se is None:
            return False
        return self.latest_auc - self.previous_auc > _Z_CRITICAL * self.gain_se


def compare_scores(scored: DataFrame) -> AucComparison:
    """Run DeLong's paired test on labelled rows of ``(is_fpd, latest_score, previous_score)``.

    A row's *placement value* is the fraction of the opposite class it is ranked correctly against.
    Deriving it from cumulative counts per score avoids pairwise comparisons and skew from ties.
    """
    counts = materialize(
        scored.groupBy("is_fpd", "latest_score", "previous_score").count()
    )
    class_counts = dict(counts.groupBy("is_fpd").agg(F.sum("count")).collect())
    n_good = class_counts.get(0, 0)
    n_bad = class_counts.get(1, 0)
    if not (n_good and n_bad):
        return AucComparison(n_good + n_bad, n_bad)

    placements = counts
    n = col("count")
    is_bad = col("is_fpd") == 1
    for name in ("latest", "previous"):
        score_col = f"{name}_score"
        score_counts = counts.groupBy(score_col).agg(
            F.sum(n * col("is_fpd")).alias("bad"),
            F.sum(n * (1 - col("is_fpd"))).alias("good"),
        )
        ranks = with_running_aggregates(
            score_counts,
            [],
            [score_col],
            sums={"bad_below": "bad", "good_below": "good"},
        )
        placement = when(is_bad, 1 - expr("good_below + good / 2") / n_good).otherwise(
            expr("bad_below + bad / 2") / n_bad
        )
        joined = lookup_join(placements, ranks, [score_col], measure=counts)
        placements = joined.select(*placements.columns, placement.alias(name))

    gain = col("latest") - col("previous")
    good_stats, bad_stats = sorted(
        placements.groupBy("is_fpd")
        .agg(
            F.sum(n).alias("size"),
            *(
                (F.sum(n * col(name)) / F.sum(n)).alias(name)
                for name in ("latest", "previous")
            ),
            (F.sum(n * gain * gain) - F.sum(n * gain) ** 2 / F.sum(n)).alias("squares"),
        )
        .collect()
    )
    std_error = None
    if min(n_good, n_bad) >= 2:
        std_error = math.sqrt(
            sum(
                max(row.squares, 0) / (row.size - 1) / row.size
                for row in (good_stats, bad_stats)
            )
        )
    return AucComparison(
        n_good + n_bad, n_bad, bad_stats.latest, bad_stats.previous, std_error
    )


def release_promotion_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Promote the latest release only if it significantly improves AUC on labelled applications.

    ``release`` and ``previous`` are codes or folders, defaulting to the registry's two newest.
    Writes ``promotion_decision``, then atomically writes the selected release's four artifacts to
    ``live_release``, which any scoring job accepts as its release.
    """
    challenger = resolve_release(spark, data_dir, release)
    if previous is None:
        champion = read_release_registry(spark, data_dir).previous()
    else:
        champion = resolve_release(spark, data_dir, previous)
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    comparison = compare_scores(
        champion.score(challenger.score(labelled, "latest_"), "previous_")
    )
    live_release = challenger if comparison.favours_latest() else champion

    output_dir = resolve_output_folder(spark, output_dir)
    row = literal_rows(
        spark,
        [(challenger.code, champion.code, *comparison, live_release.code)],
        _DECISION_SCHEMA,
    )
    decision = StoredTable(spark, f"{output_dir}/promotion_decision").replace(row)
    artifacts = build_artifact_rows(
        spark, live_release.code, live_release.to_payloads()
    )
    StoredTable(spark, f"{output_dir}/live_release").replace(
        artifacts, code=live_release.code
    )
    return decision
