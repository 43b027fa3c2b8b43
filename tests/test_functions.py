"""Unit tests for business rules. All names, addresses and numbers are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, upper

from creditloom.functions import lending
from creditloom.functions.banks import normalize_bank_name
from creditloom.functions.dates import days_between
from creditloom.functions.literals import literal_rows
from creditloom.functions.strict_json import is_json, extract_json_scalar


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (*inputs, expected) tuples."""

    def assert_cases(expression, schema: str, cases: list[tuple]) -> None:
        df = literal_rows(spark, [case[:-1] for case in cases], schema)
        for case, (actual,) in zip(cases, df.select(expression).collect(), strict=True):
            assert actual == pytest.approx(case[-1]), case

    return assert_cases


def test_new_loan_ignores_case_and_trailing_spaces_only(check):
    cases = [
        ("New Loan", "Active", True),
        ("NEW loan  ", "Canceled", True),
        (" New Loan", "Active", False),
        ("New Loan", "CANCELLED ", False),
        ("New Loan", " Cancelled", True),
        ("New Loan", None, None),
    ]
    check(lending.is_new_loan(), "loan_type string, loan_status string", cases)


def test_fatal_return(check):
    cases = [("R01", False), ("r99 ", False), ("R09", False), ("R02", True), ("", True)]
    check(
        lending.is_fatal_return(),
        "return_code string",
        [*cases, (" R01", True), (None, None)],
    )


def test_social_number_strips_only_dashes(check):
    cases = [
        ("900-11-2222", "900112222"),
        ("900 11 2222 ", "900 11 2222 "),
        (None, None),
    ]
    check(lending.social_number(), "social string", cases)


def test_email_domain(check):
    cases = [
        ("a@B.example", "B.example"),
        ("a@b.example  ", "b.example"),
        (" no-at ", " no-at"),
        ("a@b@c", "b@c"),
        ("@", ""),
        ("", ""),
        (None, None),
    ]
    check(lending.email_domain(), "email_address string", cases)


def test_age_counts_calendar_years(check):
    funded_at = datetime(2021, 1, 1)
    cases = [
        (funded_at, date(2020, 12, 31), 1),
        (funded_at, date(2030, 1, 1), -9),
        (funded_at, None, None),
    ]
    check(lending.age_at_funding(), "funding_date timestamp_ntz, dob date", cases)


def test_tenure_propagates_nulls_and_account_age_treats_them_as_zero(check):
    tenure_cases = [(2, 3, 27), (None, 3, None), (2, None, None), (2**31 - 1, 1, None)]
    check(
        lending.months_on_job(),
        "years_on_job int, employer_months_on_job int",
        tenure_cases,
    )
    account_age_cases = [(2, 3, 27), (None, 3, 3), (2, None, 24), (None, None, 0)]
    check(
        lending.account_age_months(),
        "acc_len_year int, acc_len_month int",
        account_age_cases,
    )


def test_payment_to_income(check):
    cases = [
        (120, 2600, "Biweekly", 0.1),
        (120, 2600, "WEEKLY ", 0.2),
        (130, 2600, "monthly", 0.05),
        (130, 2600, "Twice a month", 0.1),
        (130, -2600, "Monthly", -0.05),
        (130, 0, None, 130),
        (130, 2600, "Irregular", None),
        (130, None, "Monthly", None),
        (None, 0, "Monthly", None),
    ]
    schema = "schedule_payment int, salary int, pay_frequency string"
    check(lending.payment_to_income(), schema, cases)


def test_income_class(check):
    employers = {
        1: [
            "ssi check",
            "Rossi  ",
            "Social Security",
            "on disability",
            "self, retired",
        ],
        2: ["has NO income", "unemployed myself", "", "   ", "na", "N/A "],
        3: ["Self employed"],
        4: [" SSI office", " na", "Antisocial Ltd", "Rétiree", None],
    }
    departments = {
        1: ["SSI", "socialwork", "Diabetes", "Retirement"],
        4: ["disabled", "ex retiree"],
    }
    cases = [
        (name, None, income_class)
        for income_class, names in employers.items()
        for name in names
    ]
    cases += [
        (None, name, income_class)
        for income_class, names in departments.items()
        for name in names
    ]
    check(
        lending.income_class(), "place_of_employ string, work_department string", cases
    )


def test_normalize_bank_name_applies_first_matching_rule(check):
    cases = [
        ("Citilune Chaswick", "CHASE"),
        ("mossbank of americana", "BANK OF AMERICA"),
        ("MossBankOfAmericana", "BANK OF AMERICA"),
        ("Mossbankof Americana", "BANK OF AMERICA"),
        ("Stillwells Fargoe", "WELLS FARGO"),
        ("zpnc", "PNC"),
        ("Wachovian", "WACHOVIA"),
        ("Quillwoodforest", "WOODFOREST NATIONAL BANK"),
        ("Felicities", "CITI"),
        (" Peñalúa ", " PEÑALÚA "),
        (None, None),
    ]
    check(normalize_bank_name(upper("name")), "name string", cases)


def test_is_json_requires_single_well_formed_value(check):
    valid = ["{}", " [1, {}] ", "3", '"x"', "\nnull ", '{"a": 1, "a": 2}']
    # Synthetic inputs that are intentionally malformed.
    malformed = [
        None,
        "",
        "{",
        "{} x",
        "{}{}",
        "1, 2",
        "{}]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
    ]
    cases = [(text, text in valid) for text in valid + malformed]
    check(is_json(col("text")), "text string", cases)


def test_extract_json_scalar(check):
    cases = [
        ('{"ssn": "900-1"}', "900-1"),
        ('{"ssn": 900112222}', "900112222"),
        ('{"ssn": "[quoted]"}', "[quoted]"),
        ('{"ssn": ""}', ""),
        ('{"ssn": true}', "true"),
        ('{"ssn": null}', None),
        ('{"ssn": ["1"]}', None),
        ('{"ssn": {"value": "1"}}', None),
        ('{"SSN": "1"}', None),
        ('[{"ssn": "1"}]', None),
        ('{"ssn": "1", "cut', None),
        ('{"ssn": "1"} and more', None),
    ]
    check(extract_json_scalar(col("text"), "ssn"), "text string", cases)


def test_days_between_is_inclusive_and_rejects_reversed_range():
    start, end = date(2021, 2, 28), date(2021, 3, 1)
    assert days_between(start, end) == [start, end]
    with pytest.raises(ValueError, match="ends before"):
        days_between(end, start)
