"""Test model monitoring reports on six synthetic applications against hand-calculated results."""

import json
from datetime import date
from math import e, log, nan

import pytest

from creditloom.model.features import (
    FEATURES,
    NUMERIC_FEATURES,
    REQUEST_KEYS,
    TEXT_FEATURES,
)
from creditloom.operators.ranking import roc_auc
from creditloom.plans.monitoring.drift import (
    request_feature_drift,
    score_drift_by_month,
)
from creditloom.plans.monitoring.feature_profiles import feature_information_value
from creditloom.plans.monitoring.quality import feature_outage_impact
from creditloom.plans.monitoring.releases import release_coverage
from creditloom.plans.scoring.applications import rare_to_mode
from creditloom.plans.training.recalibration import score_recalibration
from tests.support import (
    PTI_MODEL,
    assert_same_rows,
    make_dict_rows,
    open_stored_table,
    write_warehouse,
)

# The only two scores the test model can produce.
SAFE, RISKY = 1000 * e / (1 + e), 1000 / (1 + e)

# Chase is the only frequent bank, and rare banks have no target encoding.
# A missing pti is imputed with a low-risk value.
ARTIFACTS = {
    "missing_imputer": dict.fromkeys(FEATURES, 0.1)
    | dict.fromkeys(TEXT_FEATURES, "MISSING"),
    "rare_imputer": dict.fromkeys(
        TEXT_FEATURES, {"frequent": ["MISSING"], "mode": "MISSING"}
    )
    | {"bank_name": {"frequent": ["CHASE"], "mode": "CHASE"}},
    "target_encoder": dict.fromkeys(TEXT_FEATURES, {"MISSING": 0.3, "CHASE": 0.2}),
}
REGISTRY = make_dict_rows(
    "kind code payload",
    ("model", 7, PTI_MODEL),
    *((kind, 7, json.dumps(artifact)) for kind, artifact in ARTIFACTS.items()),
)
APPLICATIONS = make_dict_rows(
    "input_id received_at bank_name pti is_fpd",
    (1, "2021-08-01 00:00", "jp chase", 0.1, 0),
    (2, "2021-09-19 23:59", "Chase", 0.2, 0),
    (3, "2021-08-31 23:59", "Oak", 0.3, 1),
    (4, "2021-09-20 00:00", None, 0.4, 0),
    (5, None, "", nan, 1),
    (6, "2021-10-01 00:00", "CHASE", 0.3, None),
)
MISSING_FEATURES = [name for name in FEATURES if name not in APPLICATIONS[0]]

REQUEST_BODY = json.dumps(
    [
        dict.fromkeys(REQUEST_KEYS.values()) | {"BankName": bank, "PTI": pti}
        for bank, pti in [("chase", 0.25), ("Chase", 0.3), ("Elm", 0.3)]
    ]
)
# Only the first request is counted. The rest are a duplicate, a null timestamp and malformed JSON.
REQUESTS = make_dict_rows(
    "inquiry_id service_id date_requested xml_in",
    (1, 52, "2021-10-31 23:59", REQUEST_BODY),
    (1, 52, "2021-10-31 23:59", REQUEST_BODY),
    (2, 52, None, REQUEST_BODY),
    (3, 52, "2021-11-01 00:00", REQUEST_BODY[:-1]),
)


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    tables = {
        "registry": REGISTRY,
        "model_inputs": APPLICATIONS,
        "service_inquiries": REQUESTS,
    }
    return write_warehouse(tmp_path_factory.mktemp("monitored"), **tables)


def empty_bin_psi(baseline_share: float) -> float:
    """Return the population stability index (PSI) contribution of a bin that is now empty."""
    return (baseline_share - 0.0001) * log(baseline_share / 0.0001)


def test_replaces_rare_null_and_empty_bank_names_with_mode(spark, warehouse):
    result_df = rare_to_mode(spark, warehouse).select(
        "input_id", "bank_name", "n_replaced"
    )
    assert_same_rows(
        result_df, [(n, "CHASE", int(n in (3, 4, 5))) for n in range(1, 7)]
    )


def test_same_value_can_count_as_imputed_rare_and_unencoded(spark, warehouse):
    expected = [(7, "bank_name", 6, 1, 3, 3), (7, "pti", 6, 1, 0, 0)]
    expected += [(7, name, 6, 6, 0, 0) for name in MISSING_FEATURES]
    assert_same_rows(release_coverage(spark, warehouse), expected)


def test_information_value_of_three_good_and_two_bad_loans(spark, warehouse):
    bank_iv = 7 / 12 * log(10 / 3) + 3 / 4 * log(5 / 2)
    pti_iv = 3 / 4 * log(2) + 7 / 6 * log(9 / 2)
    # The pti bin edges are 0.1 twice, 0.2 three times, 0.3 twice and 0.4 twice.
    expected = [
        ("bank_name", "CHASE", 2, 0, log(10 / 3), bank_iv),
        ("bank_name", "rare", 1, 2, log(2 / 5), bank_iv),
        *(("pti", good_bin, 1, 0, log(2), pti_iv) for good_bin in ("0", "2", "7")),
        *(("pti", bad_bin, 0, 1, log(2 / 9), pti_iv) for bad_bin in ("5", "missing")),
    ]
    for name in MISSING_FEATURES:
        missing_bin = "missing" if name in NUMERIC_FEATURES else "MISSING"
        expected.append((name, missing_bin, 3, 2, log(14 / 15), log(15 / 14) / 12))
    assert_same_rows(feature_information_value(spark, warehouse), expected)


def test_request_drift_excludes_duplicate_undated_and_malformed_requests(
    spark, warehouse
):
    # Chase's share rises from 1/2 to 2/3, and one pti bin's share rises from 1/3 to 1.
    feature_psi = {
        "bank_name": log(2) / 6,
        "pti": 2 / 3 * log(3) + 4 * empty_bin_psi(1 / 6),
    }
    expected = [
        (date(2021, 10, 1), name, 3, feature_psi.get(name, 0.0)) for name in FEATURES
    ]
    assert_same_rows(request_feature_drift(spark, warehouse), expected)


def test_score_drift_uses_pre_split_applications_as_baseline(spark, warehouse):
    expected = [
        *((date(2021, month, 1), 2, 500.0, 500.0, 0.5, log(2) / 6) for month in (8, 9)),
        (
            date(2021, 10, 1),
            1,
            RISKY,
            RISKY,
            1.0,
            2 / 3 * log(3) + empty_bin_psi(2 / 3),
        ),
    ]
    assert_same_rows(score_drift_by_month(spark, warehouse), expected)


def test_outage_changes_scores_only_for_features_used_by_trees(spark, warehouse):
    expected = [(name, 0, 0.0, 7 / 12, 7 / 12) for name in FEATURES if name != "pti"]
    expected.append(("pti", 3, (SAFE - RISKY) / 2, 0.5, 7 / 12))
    assert_same_rows(feature_outage_impact(spark, warehouse), expected)


def test_outage_counts_duplicate_and_null_rows_but_excludes_unlabelled_from_auc(
    spark, tmp_path
):
    inputs = [
        *2 * APPLICATIONS,
        {"input_id": 7},
        {"input_id": 8, "pti": 0.9, "is_fpd": 2},
    ]
    data_dir = write_warehouse(tmp_path / "odd", registry=REGISTRY, model_inputs=inputs)
    expected = [(name, 0, 0.0, 7 / 12, 7 / 12) for name in FEATURES if name != "pti"]
    expected.append(("pti", 7, (SAFE - RISKY) / 2, 0.5, 7 / 12))
    assert_same_rows(feature_outage_impact(spark, data_dir), expected)

    result_df = feature_outage_impact(
        spark, write_warehouse(tmp_path / "empty", registry=REGISTRY)
    )
    assert_same_rows(result_df, [(name, 0, None, None, None) for name in FEATURES])


def test_outage_sums_are_not_shuffled_with_each_score(spark, warehouse, monkeypatch):
    captured_rows = []

    def spy_roc_auc(df, groups, sums, **kwargs):
        captured_rows.extend(
            df.filter("score IS NOT NULL").select(*sums.values()).collect()
        )
        return roc_auc(df, groups, sums=sums, **kwargs)

    monkeypatch.setattr("creditloom.plans.monitoring.quality.roc_auc", spy_roc_auc)
    feature_outage_impact(spark, warehouse)
    assert captured_rows == [(0, 0, 0.0)] * 5 * (len(FEATURES) + 1)


@pytest.mark.parametrize(
    ("safe_labels", "expected"),
    [
        ((0, 0, 1), [(268, 2, 1, 1 / 2), (731, 3, 1, 1 / 3)]),
        ((0, 1, 1), [(268, 2, 1, 3 / 5), (731, 3, 2, 3 / 5)]),
    ],
)
def test_recalibration_pools_only_increasing_default_rates(
    spark, tmp_path, safe_labels, expected
):
    loans = [(0.3, 0), (0.3, 1), (0.3, None), *((0.1, label) for label in safe_labels)]
    inputs = make_dict_rows(
        "input_id pti is_fpd", *((n, *loan) for n, loan in enumerate(loans))
    )
    data_dir = write_warehouse(tmp_path / "in", registry=REGISTRY, model_inputs=inputs)
    assert_same_rows(score_recalibration(spark, data_dir, str(tmp_path)), expected)
    saved_df = open_stored_table(spark, tmp_path, "score_calibration").read()
    assert_same_rows(saved_df, [(7, *row) for row in expected])
