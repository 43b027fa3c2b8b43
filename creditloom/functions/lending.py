"""The lender's business rules, as expressions over warehouse columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    instr,
    lit,
    replace,
    rtrim,
    substr,
    try_add,
    try_multiply,
    when,
    year,
    zeroifnull,
)

from creditloom.functions.dates import day_of
from creditloom.functions.literals import literal_map
from creditloom.functions.text import any_of, normalize_text
from creditloom.sources.schemas import MONEY_TOTAL

# Bank return codes that do not count as fatal.
BENIGN_RETURN_CODES = ("R01", "R99", "R09")

# Pay checks per year for each pay frequency.
PAY_CHECKS_PER_YEAR = {"BIWEEKLY": 26, "WEEKLY": 52, "MONTHLY": 12, "TWICE A MONTH": 24}

# Income classes and their LIKE patterns for each employer column. The first matching class wins.
# DIAB is intentional: the existing classification uses this spelling for departments.
BENEFITS = 1
NO_INCOME = 2
SELF_EMPLOYED = 3
OTHER_INCOME = 4
INCOME_PATTERNS = {
    BENEFITS: {
        "place_of_employ": ("SSI%", "%SSI", "SOCIAL%", "%DISAB%", "%RETIRE%"),
        "work_department": ("SSI%", "SOCIAL%", "%DIAB%", "RETIRE%"),
    },
    NO_INCOME: {"place_of_employ": ("%NO INCOME%", "%UNEMPLOY%", "", "NA", "N/A")},
    SELF_EMPLOYED: {"place_of_employ": ("%SELF%",)},
}


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_amounts(amount: Column | str) -> Column:
    """Sum monetary amounts, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def outcome_counts() -> list[Column]:
    """Count all loans, labelled loans and each bad outcome. Expects one row per loan."""
    return [
        expr("count(*) AS n_loans"),
        expr("count_if(is_fpd IN (0, 1)) AS n_labelled"),
        expr("count_if(is_fpd = 1) AS n_fpd"),
        expr("count_if(is_zpd = 1) AS n_zpd"),
        expr("count_if(is_fatal = 1) AS n_fatal"),
    ]


def is_new_loan() -> Column:
    """Check for a first-time loan that was not cancelled. A null status does not qualify."""
    return (normalize_text("loan_type") == "NEW LOAN") & (
        normalize_text("loan_status") != "CANCELLED"
    )


def exclusion_reason() -> Column:
    """Return why a loan fails ``is_new_loan`` ('not_new', 'no_status', 'cancelled'), or null."""
    return (
        when(~normalize_text("loan_type").eqNullSafe("NEW LOAN"), "not_new")
        .when(col("loan_status").isNull(), "no_status")
        .when(~is_new_loan(), "cancelled")
    )


def is_fatal_return() -> Column:
    """Check whether a debit was returned with a non-benign code; null if it was not returned."""
    return ~normalize_text("return_code").isin(*BENIGN_RETURN_CODES)


def social_number() -> Column:
    """Return the applicant's Social Security number without dashes."""
    return replace("social", lit("-"), lit(""))


def email_domain() -> Column:
    """Extract the text after the first '@', or the whole address if there is none."""
    address = rtrim("email_address")
    return substr(address, instr(address, "@") + 1)


def age_at_funding() -> Column:
    """Return the funding year minus the birth year, whether or not the birthday has passed."""
    return year(day_of("funding_date")) - year("dob")


def _total_months(years: Column, months: Column) -> Column:
    return try_add(try_multiply(years, lit(12)), months)


def months_on_job() -> Column:
    """Return job tenure in months, or null if either the years or the months are null."""
    return _total_months(col("years_on_job"), col("employer_months_on_job"))


def account_age_months() -> Column:
    """Return the bank account's age in months, treating null years or months as 0."""
    return _total_months(zeroifnull("acc_len_year"), zeroifnull("acc_len_month"))


def payment_to_income(amount_col: str = "schedule_payment") -> Column:
    """Return the ratio of a payment to one pay check, or the payment itself if salary is zero."""
    payment = col(amount_col).cast("double")
    monthly_salary = col("salary").cast("double")
    pay_checks = literal_map(PAY_CHECKS_PER_YEAR, "int")[
        normalize_text("pay_frequency")
    ]
    return payment / when(monthly_salary == 0, 1.0).otherwise(
        monthly_salary * 12 / pay_checks
    )


def income_class() -> Column:
    """Classify the income source from the free-text employer and department columns."""

    def matches_any(patterns_by_column: dict[str, tuple[str, ...]]) -> Column:
        normalized = {column: normalize_text(column) for column in patterns_by_column}
        return any_of(
            normalized[column].like(pattern)
            for column, patterns in patterns_by_column.items()
            for pattern in patterns
        )

    classes = [
        when(matches_any(patterns), code) for code, patterns in INCOME_PATTERNS.items()
    ]
    return coalesce(*classes, lit(OTHER_INCOME))
