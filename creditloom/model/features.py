"""The model's inputs and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# The eleven features in model order, each with its key in a scoring request.
REQUEST_KEYS = {
    "age_of_customer": "AgeOfCustomer",
    "bank_name": "BankName",
    "salary": "Salary",
    "email_domain": "Email_Domain",
    "months_on_job": "Monthsonjob",
    "pay_frequency": "PayFrequency",
    "funded_amount": "FundedAmount",
    "acc_len": "AccLen",
    "state_code": "State",
    "affiliate": "Affiliate",
    "pti": "PTI",
}
FEATURES = tuple(REQUEST_KEYS)
TEXT_FEATURES = (
    "bank_name",
    "email_domain",
    "pay_frequency",
    "state_code",
    "affiliate",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)


def feature_type(feature: str) -> str:
    """The type of a feature before preparation."""
    return "string" if feature in TEXT_FEATURES else "double"


def known_value(feature: str) -> Column:
    """A feature's value, or null if it is missing. NaN is missing; empty text is not."""
    if feature in TEXT_FEATURES:
        return col(feature)
    return expr(f"nanvl(cast({feature} as double), cast(null as double))")


def is_labelled(label: str = "is_fpd") -> Column:
    """Whether a row's outcome is known."""
    return col(label).isin(0, 1)
