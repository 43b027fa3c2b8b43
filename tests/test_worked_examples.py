"""Test jobs on a small synthetic warehouse against hand-calculated results."""

from datetime import date, datetime
from functools import partial

import pytest

from creditloom.catalog import BATCH_JOBS
from creditloom.model.features import FEATURES
from creditloom.operators.components import connected_components
from creditloom.plans.portfolio import linked_borrowers
from tests.odd_rows import make_bureau_inquiry, loan, make_snapshot
from tests.support import PTI_MODEL, assert_same_rows, read_sample_rows, write_warehouse
from tests.support import make_dict_rows as rows

JOBS = {job.__name__: job for job in BATCH_JOBS}


def october(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2021, 10, day, hour, minute)


CODE_NAMES = [
    ("status", 1, "Approved"),
    ("pay_frequency", 1, "Monthly"),
    ("state", 1, "TX"),
]

# All loans are funded at noon on 20 October. Only loans 1 and 2 qualify as new.
TABLES = {
    "loans": [
        loan(1),
        loan(2, loan_type="NEW LOAN "),
        loan(3, loan_status="cancelled", applicant_id=2),
        loan(4),
    ],
    "applicants": rows(
        "applicant_id status_id social migration_types",
        (1, 1, "900-00-0001", ["Store", None]),
        (2, 9, None, []),
    ),
    "borrowers": rows(
        "customer_id pay_frequency_type_id dob", (1, 1, "1990-12-31"), (3, 9, None)
    ),
    "borrower_links": rows(
        "customer_id kind detail_id is_enabled",
        *((1, "email", n, None) for n in (1, 2)),
        *((1, "employer", n, enabled) for n, enabled in [(1, 1), (2, 1), (3, 0)]),
        (1, "address", 1, 1),
        (1, "bank", 1, 1),
        (2, "email", 1, None),
        *((3, "bank", n, 1) for n in (1, 7)),
    ),
    "borrower_details": [
        *rows(
            "kind detail_id email_address",
            ("email", 1, "a@b@One.test "),
            ("email", 2, "plain"),
        ),
        *rows(
            "kind detail_id salary place_of_employ years_on_job employer_months_on_job",
            ("employer", 1, 900, "N/a ", 1, None),
            ("employer", 2, 1000, "Retired, self", 2, 3),
            ("employer", 3, 5000, "Myself", 0, 0),
            ("employer", 4, None, " SSI Ltd", 0, 0),
        ),
        *rows("kind detail_id state_id", ("address", 1, 1)),
        *rows(
            "kind detail_id acc_len_year routing_num account_num",
            ("bank", 1, 2, "r", "a"),
        ),
        *rows(
            "kind detail_id bank_name",
            ("bank", 2, "chase"),
            ("bank", 3, "JP Chase"),
            ("bank", 4, "JP Chase"),
            ("bank", 5, "Oak Bank"),
        ),
    ],
    "leads": rows(
        "applicant_id lead_date credit_risk_score",
        (1, "2021-10-04 23:59", 1),
        (1, "2021-10-05 00:00", 2),
        (1, "2021-10-25 23:59", 3),
        (1, "2021-10-26 00:00", 4),
    ),
    "loan_payments": rows(
        "loan_id period_number return_code schedule_payment",
        (1, 1, "r01 ", 200),
        (1, 1, "R02", 300),
        (2, 2, "R02", 50),
        (3, 1, "", 10),
    ),
    "delinquency_snapshots": [
        make_snapshot(1, 1, "2021-11-20", 3, "1-15"),
        make_snapshot(1, 1, "2021-11-25", 0, "Current"),
        make_snapshot(1, 8, "2021-11-25", None, "Current"),
        make_snapshot(1, 8, "2021-11-28", 2, "1-15"),
        make_snapshot(1, 1, "2021-12-02 23:59", 5, "1-15"),
        make_snapshot(2, 2, "2021-12-03", 0, "Current"),
    ],
    "bureau_responses": rows(
        "response_id entity_id store_id risk_score",
        (5, 1, "0001 ", 640),
        (4, 1, "0001", 700),
        (6, 1, "1", 800),
    ),
    "service_inquiries": [
        make_bureau_inquiry(
            1, "900000001", "2021-10-20 12:00", service_response_detail="a{address} b"
        ),
        make_bureau_inquiry(2, 900000001, "2021-10-21 12:00"),
        make_bureau_inquiry(3, "900-00-0001"),
        make_bureau_inquiry(4, "900000001", service_id=12),
        make_bureau_inquiry(5, ["900000001"]),
        make_bureau_inquiry(6, None, xml_in="{"),
    ],
    "model_inputs": rows(
        "input_id pti is_fpd",
        (1, 0.3, 1),
        (2, 0.3, 0),
        (3, 0.1, 0),
        (4, 0.1, 0),
        (5, 0.3, None),
    ),
}

# Expected output per job: a subset of its columns, followed by all of its rows.
EXPECTED = {
    "new_loans": (
        "loan_id migration_type app_status ssn",
        (1, "Store", "Approved", "900000001"),
        (1, "NL", "Approved", "900000001"),
        (2, "NL", None, None),
    ),
    "loan_borrower_emails": (
        "loan_id pay_frequency age_of_customer email_domain",
        (1, "Monthly", 31, "b@One.test"),
        (1, "Monthly", 31, "plain"),
        *((n, None, None, None) for n in (2, 3, 4)),
    ),
    "loan_leads_window": (
        "loan_id credit_risk_score",
        (1, 2),
        (1, 3),
        *zip((2, 3, 4), [None] * 3),
    ),
    "loan_first_payments": (
        "loan_id return_code fatal_returns is_fatal",
        (1, "r01 ", 1, 1),
        (1, "R02", 1, 1),
        (2, None, 0, 0),
        (3, "", 1, 1),
        (4, None, 0, 0),
    ),
    "loan_prior_day_delinquency": (
        "loan_id days_since_due_date is_late",
        (1, 5, 1),
        *((n, None, 0) for n in (2, 3, 4)),
    ),
    "latest_risk_score": (
        "applicant_id response_id risk_score",
        (1, 5, 640),
        (2, None, None),
    ),
    "borrower_profile": (
        "customer_id salary months_on_job state_code acc_len",
        (1, 1000, 27, "TX", 24),
        (3, None, None, None, 0),
    ),
    "employer_income_class": (
        "detail_id flag_company_name",
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 4),
    ),
    "loan_bureau_inquiries": (
        "loan_id inquiry_id service_response_detail",
        (1, 1, "a b"),
        (1, 2, None),
        *((n, None, None) for n in (2, 3, 4)),
    ),
    "loan_model_rows": (
        "loan_id email_domain pti flag_company_name",
        (1, "plain", 0.2, 1),
        (2, None, None, 4),
    ),
    "bureau_facts_at_funding": (
        "loan_id credit_risk_score n_prior_inquiries last_inquiry_at n_later_inquiries",
        (1, 2, 1, october(20, 12), 1),
        (2, None, 0, None, 0),
    ),
    # Loan 1 has two each of migrations, emails, leads, first payments and inquiries.
    "extract_fanout_audit": ("loan_id extract_rows", (1, 32), (2, 1)),
    "loan_score_spread": ("loan_id n_rows is_disputed", (1, 32, True), (2, 1, False)),
    "inquiry_velocity": (
        "inquiry_id prior_1d previous_at",
        (1, 0, None),
        (2, 1, october(20, 12)),
        (3, 0, None),
    ),
    "inquiry_match_audit": (
        "outcome n_rows",
        ("matched", 2),
        ("other_punctuation", 1),
        ("no_number", 1),
        ("invalid_json", 1),
    ),
    "borrower_late_spells": (
        "customer_id first_day n_days max_days_late n_late_loans cured",
        (1, date(2021, 11, 20), 1, 3, 1, True),
        (1, date(2021, 11, 28), 2, 5, 2, False),
    ),
    "delinquency_roll_rates": (
        "from_day from_bucket to_bucket n_loans roll_rate",
        (date(2021, 11, 25), "Current", "1-15", 1, 0.5),
        (date(2021, 11, 25), "Current", "(gone)", 1, 0.5),
    ),
    "linked_borrower_groups": (
        "customer_id group_id group_size group_defaults",
        (1, 1, 2, 2),
        (3, 1, 2, 2),
    ),
    "model_qa_report": (
        "n_rows tp fp fn tn precision_rate recall_rate accuracy roc_auc",
        (5, 1, 1, 0, 2, 0.5, 1.0, 0.75, 2.5 / 3),
    ),
    # Applications 1, 2 and 5 score 269, and the other two 731.
    "score_cutoff_table": (
        "cutoff n_approved approved_default_rate true_positive_rate false_positive_rate",
        *((cutoff, 5, 0.25, 0.0, 0.0) for cutoff in range(0, 270, 10)),
        *((cutoff, 2, 0.0, 1.0, 1 / 3) for cutoff in range(270, 740, 10)),
        *((cutoff, 0, None, 1.0, 1.0) for cutoff in range(740, 1010, 10)),
    ),
    "score_deciles": (
        "decile n_rows n_defaults captured_share lift",
        (1, 1, 1, 1.0, 4.0),
        *((decile, 1, 0, 1.0, 0.0) for decile in (3, 6, 8)),
    ),
    "decline_reasons": (
        "input_id feature contribution",
        *(
            (n, name, 2.0 if name == "pti" else 0.0)
            for n in (1, 2, 5)
            for name in FEATURES
        ),
    ),
    "bureau_score_power": (
        "score_name n_scored n_defaults coverage roc_auc",
        ("risk_score", 1, 1, 0.5, None),
        ("bank_behavior_score", 0, 0, 0.0, None),
        ("credit_risk_score", 1, 1, 0.5, None),
        ("model_score", 2, 1, 1.0, 0.5),
    ),
    "score_band_outcomes": (
        "score_band n_loans n_labelled n_fpd n_zpd n_fatal n_late funded_total payments_total",
        (7, 2, 2, 1, 0, 1, 1, 1000, 0),
    ),
    "default_rate_by_channel": (
        "lead_source affiliate advertisement n_loans n_fatal fpd_rate",
        ("(none)", "(none)", "(none)", 2, 1, 0.5),
        ("(none)", "(none)", "(all)", 2, 1, 0.5),
        ("(none)", "(all)", "(all)", 2, 1, 0.5),
        ("(all)", "(all)", "(all)", 2, 1, 0.5),
    ),
    "vintage_return_curves": (
        "funding_month period_number n_loans n_billed n_first_returns cumulative_rate",
        (date(2021, 10, 1), 1, 2, 1, 1, 0.5),
        (date(2021, 10, 1), 2, 2, 1, 1, 1.0),
    ),
    "default_label_reconciliation": (
        "loan_id is_fpd evidence disagrees",
        (1, 1, "fatal", False),
        (2, 0, "no_payment", False),
    ),
    "ambiguous_profiles": (
        "customer_id kind n_details n_variants pick_matters",
        (1, "employer", 2, 2, True),
        (3, "bank", 2, 2, True),
    ),
    "bank_name_spellings": (
        "spelling canonical_name rule_matched n_accounts share_of_canonical",
        ("chase", "CHASE", True, 1, 1 / 3),
        ("JP Chase", "CHASE", True, 2, 2 / 3),
        ("Oak Bank", "OAK BANK", False, 1, 1.0),
    ),
    "warehouse_orphan_audit": (
        "key_column n_rows n_null n_orphans n_orphan_keys",
        ("loans.applicant_id", 4, 0, 1, 1),
        ("loans.customer_id", 4, 0, 2, 2),
        ("applicants.status_id", 2, 0, 1, 1),
        ("borrowers.pay_frequency_type_id", 2, 0, 1, 1),
        ("borrower_links.customer_id", 10, 0, 1, 1),
        ("borrower_links.detail_id", 10, 0, 1, 1),
        ("borrower_details.state_id", 1, 0, 0, 0),
        ("borrower_details.resident_type_id", 1, 1, 0, 0),
        ("leads.applicant_id", 4, 0, 0, 0),
        ("loan_payments.loan_id", 4, 0, 0, 0),
        ("delinquency_snapshots.customer_id", 6, 0, 1, 1),
        ("bureau_responses.entity_id", 3, 0, 0, 0),
    ),
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    sample_rows = read_sample_rows("sf0.001", "registry")
    preprocessors = [
        row for row in sample_rows if row["kind"].endswith(("imputer", "encoder"))
    ]
    registry = preprocessors + rows(
        "kind code payload", *CODE_NAMES, ("model", 2, PTI_MODEL)
    )
    return write_warehouse(
        tmp_path_factory.mktemp("worked"), registry=registry, **TABLES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, warehouse, name):
    columns, *expected = EXPECTED[name]
    assert_same_rows(JOBS[name](spark, warehouse).select(columns.split()), expected)


def test_links_borrower_chain_over_multiple_iterations(spark, tmp_path, monkeypatch):
    small_task_components = partial(connected_components, edges_per_task=6)
    monkeypatch.setattr(linked_borrowers, "connected_components", small_task_components)
    links = [
        (n, "email", email_id) for n in range(20) if n != 12 for email_id in (n, n + 1)
    ]
    emails = [("email", n, f"{n}@chain.test") for n in range(21)]
    data_dir = write_warehouse(
        tmp_path,
        borrowers=[{"customer_id": n} for n in range(20)],
        borrower_links=rows("customer_id kind detail_id", *links),
        borrower_details=rows("kind detail_id email_address", *emails),
    )
    groups_df = linked_borrowers.linked_borrower_groups(spark, data_dir)
    expected = [(0, 12)] * 12 + [(12, 1)] + [(13, 7)] * 7
    assert_same_rows(groups_df.select("group_id", "group_size"), expected)
