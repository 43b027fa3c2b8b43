"""Required schemas for the warehouse tables.

Except for a table's primary key, any column may be null and any foreign key may be unmatched.
"""

from collections.abc import Iterable

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"

SCHEMAS = {
    # One row per loan. Labels: is_fpd (first-payment default) and is_zpd (zero-payment default).
    "loans": {
        "loan_id": "bigint",
        "customer_id": "bigint",
        "applicant_id": "bigint",
        "funded_amount": MONEY,
        "funding_date": "timestamp_ntz",
        "is_cycled": "int",
        "is_fpd": "int",
        "is_zpd": "int",
        "loan_type": "string",
        "lead_source": "string",
        "advertisement": "string",
        "affiliate": "string",
        "principal_paid": MONEY,
        "payments_amount": MONEY,
        "loan_status": "string",
    },
    # One row per application, with one element of migration_types per migration record.
    "applicants": {
        "applicant_id": "bigint",
        "status_id": "bigint",
        "social": "string",
        "migration_types": "array<string>",
    },
    # One row per customer.
    "borrowers": {
        "customer_id": "bigint",
        "pay_frequency_type_id": "bigint",
        "dob": "date",
    },
    # Bridge table from customers to details of kind 'email', 'employer', 'address' or 'bank'.
    "borrower_links": {
        "customer_id": "bigint",
        "kind": "string",
        "detail_id": "bigint",
        "is_enabled": "int",
    },
    # One row per kind and detail_id; a higher id is newer. Each kind uses its own columns.
    "borrower_details": {
        "detail_id": "bigint",
        "kind": "string",
        "email_address": "string",
        "salary": MONEY,
        "years_on_job": "int",
        "employer_months_on_job": "int",
        "place_of_employ": "string",
        "work_department": "string",
        "state_id": "bigint",
        "resident_type_id": "bigint",
        "city": "string",
        "zip_code": "string",
        "account_num": "string",
        "routing_num": "string",
        "acc_len_year": "int",
        "acc_len_month": "int",
        "bank_name": "string",
    },
    # Purchased leads with two bureau scores; higher scores mean lower risk.
    "leads": {
        "applicant_id": "bigint",
        "lead_date": "timestamp_ntz",
        "bank_behavior_score": "int",
        "credit_risk_score": "int",
    },
    # Scheduled and retried debits. return_code is null unless the bank returned the debit.
    "loan_payments": {
        "loan_id": "bigint",
        "period_number": "int",
        "return_code": "string",
        "schedule_payment": MONEY,
    },
    # Daily snapshot of each open loan. Rerunning a day adds more rows for that day.
    "delinquency_snapshots": {
        "customer_id": "bigint",
        "snapshot_at": "timestamp_ntz",
        "loan_id": "bigint",
        "due_date_days_late": "int",
        "current_period": "int",
        "last_balance": MONEY,
        "loan_status": "string",
        "bucket_name": "string",
        "pay_frequency": "string",
        "payment_amount": MONEY,
        "interest_since_last_payment": MONEY,
        "total_funded": MONEY,
        "total_principal_paid": MONEY,
        "total_paid": MONEY,
        "funding_date": "timestamp_ntz",
    },
    # One row per risk bureau response. entity_id is the applicant; a higher response_id is newer.
    "bureau_responses": {
        "response_id": "bigint",
        "entity_id": "bigint",
        "store_id": "string",
        "risk_score": "int",
        "response": "string",
    },
    # Service call log, which may contain duplicate rows. Despite its name, xml_in holds JSON.
    "service_inquiries": {
        "inquiry_id": "bigint",
        "service_id": "int",
        "date_requested": "timestamp_ntz",
        "xml_in": "string",
        "service_response_detail": "string",
    },
    # One row per application submitted for training or scoring. pti is the payment-to-income ratio.
    "model_inputs": {
        "input_id": "bigint",
        "received_at": "timestamp_ntz",
        "age_of_customer": "double",
        "bank_name": "string",
        "salary": "double",
        "email_domain": "string",
        "months_on_job": "double",
        "pay_frequency": "string",
        "funded_amount": "double",
        "acc_len": "double",
        "state_code": "string",
        "affiliate": "string",
        "pti": "double",
        "is_fpd": "int",
    },
    # At most one row per application: whether it was approved, declined or is pending.
    "application_decisions": {
        "input_id": "bigint",
        "decision": "string",
        "decided_at": "timestamp_ntz",
    },
    # One row per kind and code. payload is the code's name or a JSON artifact of a model release.
    "registry": {
        "kind": "string",
        "code": "bigint",
        "payload": "string",
    },
}


def schema_ddl(table_name: str, columns: Iterable[str] | None = None) -> str:
    """Return a table's declared schema as a DDL string, optionally limited to ``columns``."""
    column_types = SCHEMAS[table_name]
    return ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )
