"""Tests that large training sets are packed into blocks and produce the same trees as Spark ML."""

import pytest
from pyspark.sql.functions import col, expr

from creditloom.model import boosting
from creditloom.model.boosting import TreeSettings, train_release, training_set
from creditloom.model.features import FEATURES
from creditloom.model.fitting import count_features, fit_preparation, prepared_counts
from creditloom.sources.scratch import materialize
from tests.support import assert_same_rows


def make_applications_df(spark, n_rows: int):
    """Generate synthetic applications with nulls, NaN, infinity and a constant feature."""

    def hash_bucket_sql(salt: int, n_buckets: int) -> str:
        return f"pmod(xxhash64(id, {salt}), {n_buckets})"

    df = spark.range(0, n_rows, numPartitions=2).selectExpr(
        "id",
        f"double(nullif(18 + {hash_bucket_sql(1, 60)}, 30)) age_of_customer",
        f"if({hash_bucket_sql(2, 3)} = 0, 'Chase Bank', 'bank ' || {hash_bucket_sql(3, 90)}) bank_name",
        f"if(id % 50 = 0, double('inf'), {hash_bucket_sql(4, 9000)}) salary",
        f"nullif({hash_bucket_sql(5, 6)}, 0) || '.example' email_domain",
        f"if(id % 9 = 0, double('nan'), {hash_bucket_sql(6, 200)}) months_on_job",
        f"string({hash_bucket_sql(7, 4)}) pay_frequency",
        "300D funded_amount",
        "double(null) acc_len",
        f"string({hash_bucket_sql(8, 12)}) state_code",
        f"if(id % 4 = 0, 'rare', string({hash_bucket_sql(9, 15)})) affiliate",
        f"{hash_bucket_sql(10, 1000)} / 2000 pti",
    )
    probability_sql = "pti + if(salary < 2000 and months_on_job < 90, 0.3, 0) + int(pay_frequency) / 20"
    return materialize(
        df.withColumn(
            "is_fpd",
            expr(f"int({hash_bucket_sql(11, 1000)} / 1000 < {probability_sql})"),
        ).withColumn(
            "outcome",
            expr(
                f"case when id % 3 = 0 then {probability_sql} when id % 7 > 0 then is_fpd end"
            ),
        )
    )


def test_large_training_set_is_packed_compactly_without_sampling(spark, monkeypatch):
    monkeypatch.setattr(
        boosting, "GBTClassifier", lambda **_: pytest.fail("objects for each row")
    )
    df = make_applications_df(spark, 120_000)
    with training_set(df, "id") as prepared:
        trained = prepared.train(TreeSettings(n_trees=1))
        assert prepared.examples.map(lambda block: len(block[1])).sum() == 120_000
        n_bytes = prepared.examples.map(
            lambda block: block[0].nbytes + block[1].nbytes
        ).sum()
    assert n_bytes < 20 * 120_000 and not prepared.examples.is_cached
    assert trained.model.trees[0][0]["feature"] == "pti"


@pytest.mark.parametrize(
    ("label", "settings"),
    [
        ("is_fpd", TreeSettings(n_trees=12)),
        ("outcome", TreeSettings(3, 5, learning_rate=0.1)),
    ],
)
def test_packed_training_matches_spark_ml_scores(spark, monkeypatch, label, settings):
    df = make_applications_df(spark, 9_000)
    expected = train_release(df, "id", label, settings)
    monkeypatch.setattr(boosting, "_MIN_ROWS_TO_PACK", 1)
    monkeypatch.setattr(boosting, "_MIN_PACKED_ROWS_PER_TASK", 3_000)
    packed = train_release(df, "id", label, settings)
    assert [leaf.spans for leaf in packed.model.leaves] == [
        leaf.spans for leaf in expected.model.leaves
    ]
    assert packed.from_payloads(None, packed.to_payloads()) == packed
    scored_df = expected.score(packed.score(df), prefix="expected_")
    assert scored_df.selectExpr("max(abs(score - expected_score))").first()[0] < 1e-9


def test_prepared_counts_match_value_counts_after_preprocessing(spark):
    df = make_applications_df(spark, 500)
    outcome = col("outcome")
    counts_df = count_features(df, outcome)
    preparation = fit_preparation(df, outcome, 500, counts=counts_df)
    unpivoted_df = preparation.apply(df).unpivot([], list(FEATURES), "feature", "value")
    assert_same_rows(
        prepared_counts(counts_df, preparation).groupBy("feature", "value").sum("n"),
        unpivoted_df.groupBy("feature", "value").count(),
    )
