"""Edge-case warehouse data with nulls, duplicates, skewed keys and boundary values.

All people, Social Security numbers, addresses and malformed requests are synthetic test data.
"""

import json
import random

from creditloom.sources.schemas import SCHEMAS
from tests.support import read_sample_rows

# Non-nullable columns, and tables that may contain duplicate rows.
_NON_NULL_COLUMNS = {
    "loans": {"loan_id"},
    "applicants": {"applicant_id"},
    "borrowers": {"customer_id"},
    "borrower_links": {"kind"},
    "borrower_details": {"detail_id", "kind"},
    "bureau_responses": {"response_id"},
    "service_inquiries": {"inquiry_id"},
    "model_inputs": {"input_id"},
}
_TABLES_WITH_DUPLICATES = {
    "borrower_links",
    "leads",
    "loan_payments",
    "delinquency_snapshots",
    "service_inquiries",
}

VALID_RECORD = {
    "AgeOfCustomer": 31,
    "BankName": "Chaswick Bank",
    "Salary": 2100.5,
    "Email_Domain": "inkdrop.example",
    "Monthsonjob": 14,
    "PayFrequency": "Weekly",
    "FundedAmount": 400,
    "AccLen": 9,
    "State": "TX",
    "Affiliate": "Direct",
    "PTI": 0.12,
}


def loan(loan_id: int, **columns) -> dict:
    """Build a "New Loan" row whose customer and applicant IDs default to ``loan_id``."""
    return {
        "loan_id": loan_id,
        "customer_id": loan_id,
        "applicant_id": loan_id,
        "loan_type": "New Loan",
        "loan_status": "Active",
        "funding_date": "2021-10-20 12:00",
        "funded_amount": 500,
        "is_fpd": loan_id % 2,
        **columns,
    }


def make_scoring_request(
    inquiry_id: int, body, at: str | None = "2021-10-01 09:00"
) -> dict:
    """Build a scoring request log row, serializing ``body`` to JSON unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "inquiry_id": inquiry_id,
        "service_id": 52,
        "date_requested": at,
        "xml_in": payload,
    }


def make_bureau_inquiry(
    inquiry_id: int, ssn, at: str | None = "2021-10-20 12:00", **columns
) -> dict:
    body = json.dumps({"DynamicRequestObject": {"ssn": ssn}})
    row = {
        "inquiry_id": inquiry_id,
        "service_id": 30,
        "date_requested": at,
        "xml_in": body,
    }
    return row | columns


def make_snapshot(
    customer_id, loan_id, at: str | None, days_late, bucket: str | None = "1-15"
) -> dict:
    return {
        "customer_id": customer_id,
        "loan_id": loan_id,
        "snapshot_at": at,
        "due_date_days_late": days_late,
        "bucket_name": bucket,
    }


def _make_boundary_rows() -> dict[str, list[dict]]:
    ids = range(9001, 9007)
    lead_times = [
        "10-04 23:59",
        "10-05 00:00",
        "10-20 12:00",
        "10-25 23:59",
        "10-26 00:00",
    ]
    # The first two are 24 wall-clock hours apart and span the start of daylight saving time.
    inquiry_times = [
        "03-13 02:30",
        "03-14 02:30",
        "03-14 02:30",
        "04-12 02:30",
        "10-20 12:00",
    ]
    return {
        "loans": [
            *map(loan, ids),
            loan(9007, applicant_id=9001, funding_date=None, is_fpd=7),
        ],
        "applicants": [
            {
                "applicant_id": i,
                "social": f"x-{i} ",
                "migration_types": [None, "", "A"][: i % 4],
            }
            for i in ids
        ],
        "borrowers": [{"customer_id": i, "pay_frequency_type_id": i % 8} for i in ids],
        "borrower_links": [
            {
                "customer_id": 9001,
                "kind": "employer",
                "detail_id": detail_id,
                "is_enabled": is_enabled,
            }
            for detail_id, is_enabled in [(9001, 1), (None, 1), (9002, 0)]
        ],
        "borrower_details": [
            {
                "detail_id": 9001,
                "kind": "employer",
                "salary": 0,
                "bank_name": "wrong kind",
            },
            {
                "detail_id": 9002,
                "kind": "employer",
                "salary": 900,
                "place_of_employ": "  ",
            },
        ],
        "leads": [
            {
                "applicant_id": 9001,
                "lead_date": f"2021-{ts}",
                "bank_behavior_score": score,
            }
            for ts in lead_times
            for score in (None, 600)
        ],
        "loan_payments": [
            {
                "loan_id": 9001,
                "period_number": 1,
                "return_code": code,
                "schedule_payment": 80,
            }
            for code in ("r01 ", " R01", "")
        ],
        "delinquency_snapshots": [
            make_snapshot(9001, 9001, "2021-12-02 23:59:59.997", 3),
            make_snapshot(9001, 9001, "2021-12-02 23:59:59.997", 0, "Current"),
            make_snapshot(9001, None, "2021-12-03 00:00", None),
        ],
        "service_inquiries": [
            make_bureau_inquiry(
                9001 + i, "X9001", f"2021-{ts}", service_response_detail="{{address}}"
            )
            for i, ts in enumerate(inquiry_times)
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Add nulls, duplicates and boundary rows to sf0.001; skew a third of each fact table to one key."""
    rng = random.Random(11)
    tables = {
        name: read_sample_rows("sf0.001", name)
        for name in SCHEMAS
        if name != "registry"
    }
    duplicated_features = dict(list(tables["model_inputs"][0].items())[2:-1])
    hot_key_values = {
        "loans": {"customer_id": 9006, "applicant_id": 9006},
        "leads": {"applicant_id": 9002},
        "bureau_responses": {"entity_id": 9002},
        "loan_payments": {"loan_id": 9003},
        "delinquency_snapshots": {"customer_id": 9004},
        "borrower_links": {"customer_id": 9005},
        "model_inputs": duplicated_features,
    }
    for name, values in hot_key_values.items():
        for row in tables[name][::3]:
            row.update(values)
    for name, rows in tables.items():
        nullable = [
            column
            for column in SCHEMAS[name]
            if column not in _NON_NULL_COLUMNS.get(name, ())
        ]
        for row in rows:
            row.update({column: None for column in nullable if rng.random() < 0.03})
        if name in _TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rows += _make_boundary_rows().get(name, [])
        rng.shuffle(rows)
    return tables
