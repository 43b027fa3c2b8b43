"""Tests for scoring requests. All bodies, including intentionally malformed ones, are synthetic."""

import json
import random

from creditloom.functions.literals import literal_rows
from creditloom.functions.strict_json import extract_json_scalar
from creditloom.plans.scoring.request_bodies import decode_requests
from creditloom.plans.scoring.requests import score_requests, validate_score_requests
from tests.odd_rows import VALID_RECORD, make_scoring_request
from tests.support import assert_same_rows, open_stored_table, write_warehouse


def to_columnar(*records: dict) -> dict:
    return {
        key: [record.get(key) for record in records] for key in reversed(VALID_RECORD)
    }


def drop_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}


def corrupt_text(text: str, rng: random.Random) -> str:
    """Randomly insert, delete or replace up to two characters in the text."""
    for _ in range(rng.choice([1, 2])):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *'{}[],:"\\\t 0x'])
            + text[index + rng.randrange(2) :]
        )
    return text


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def to_json_with_duplicate_key(body) -> str:
    """Serialize the body to JSON, replacing each "REPEATED" with an object with a duplicate key."""
    return json.dumps(body).replace('"REPEATED"', '{"a": 1, "a": 2}')


BODIES_BY_OUTCOME = {
    ("ok", 1): [
        [VALID_RECORD],
        to_columnar(VALID_RECORD) | {"Channel": "web", "Tags": [1, 2, 3]},
        [VALID_RECORD | {"PTI": "-0.25", "Extra": {"deep": []}}],
        [dict.fromkeys(VALID_RECORD)],
        to_json_with_duplicate_key([VALID_RECORD | {"Extra": "REPEATED"}]),
        to_columnar({}),
        f"\n {json.dumps([VALID_RECORD])} ",
        json.dumps([VALID_RECORD]).replace("{", '{"Salary": 1, '),
    ],
    ("ok", 2): [
        [VALID_RECORD, {}],
        [drop_key(VALID_RECORD, "PTI"), {"PTI": 1e-3}],
        to_columnar(VALID_RECORD, VALID_RECORD),
    ],
    ("bad_json", None): [
        None,
        "",
        "<Request/>",
        json.dumps([VALID_RECORD])[:-1],
        json.dumps([VALID_RECORD]) + "]",
        json.dumps([VALID_RECORD]) + ", 1",
        json.dumps([VALID_RECORD | {"PTI": float("nan")}]),
    ],
    ("bad_shape", None): [
        [],
        VALID_RECORD,
        [VALID_RECORD, None],
        [VALID_RECORD, 3],
        [[VALID_RECORD]],
        to_columnar(),
        to_columnar(VALID_RECORD) | {"PTI": [0.1, 0.2]},
        to_columnar(VALID_RECORD) | {"PTI": None},
        to_columnar(VALID_RECORD) | {"PTI": "[0.1]"},
        {"PTI": 0.1},
        to_json_with_duplicate_key(to_columnar(VALID_RECORD) | {"Salary": "REPEATED"}),
        to_json_with_duplicate_key(
            to_columnar(VALID_RECORD) | {"Salary": ["REPEATED", 1]}
        ),
        to_json_with_duplicate_key([VALID_RECORD | {"Salary": "REPEATED"}, None]),
        "null",
        7,
    ],
    ("missing_feature", None): [
        {},
        [{}],
        to_json_with_duplicate_key([{"Salary": "REPEATED"}]),
        [drop_key(VALID_RECORD, "PTI") | {"pti": 0.1, "Salary": "lots"}],
        drop_key(to_columnar(VALID_RECORD), "State"),
    ],
    ("bad_value", None): [
        [VALID_RECORD, VALID_RECORD | {"Salary": "2100"}],
        [VALID_RECORD | {"PTI": "unknown"}],
        [VALID_RECORD | {"PTI": "NaN"}],
        [VALID_RECORD | {"PTI": [0.1]}],
        [VALID_RECORD | {"AccLen": True}],
        [VALID_RECORD, {}, {"State": 48}],
        to_json_with_duplicate_key([VALID_RECORD | {"Salary": "REPEATED"}]),
        to_json_with_duplicate_key(
            [VALID_RECORD, VALID_RECORD | {"Salary": "REPEATED"}]
        ),
        to_json_with_duplicate_key(
            [
                VALID_RECORD | {"State": {"deep": ["REPEATED"], "State": "TX"}},
                VALID_RECORD,
            ]
        ),
        to_json_with_duplicate_key(
            to_columnar(VALID_RECORD | {"Salary": "REPEATED"}, VALID_RECORD)
        ),
        to_columnar(VALID_RECORD, VALID_RECORD | {"State": 48}),
    ],
}


def test_validation_returns_first_matching_verdict(spark, tmp_path):
    cases = [
        (body, outcome)
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    ]
    requests = [
        make_scoring_request(request_id, body)
        for request_id, (body, _) in enumerate(cases)
    ]
    data_dir = write_warehouse(tmp_path, service_inquiries=requests + requests[:3])
    verdicts = sorted(validate_score_requests(spark, data_dir).collect())
    for (body, outcome), row in zip(cases, verdicts, strict=True):
        assert (row.verdict, row.n_records) == outcome, body


def test_edge_case_values_decode_identically_from_flat_nested_and_columnar_bodies(
    spark,
):
    edge_cases = {
        "PTI": [None, "+.5", "1.", 1e-7, 10**30, 1e300, -1e300],
        "Salary": [None, 2**53 + 1, 0.1 + 0.2, 1e300],
        "BankName": [None, "", "53", '"quoted"', "Bänk\n漢"],
    }
    records = [
        VALID_RECORD | {key: value}
        for key, values in edge_cases.items()
        for value in values
    ] + [{}]
    payloads = [
        records,
        [record | {"Extra": {}} for record in records],
        to_columnar(*records),
    ]
    bodies = [json.dumps(payload).replace("e+300", "e999") for payload in payloads]
    expected = [
        tuple(
            (
                value
                if value is None or isinstance(VALID_RECORD[key], str)
                else float(value)
            )
            for key, value in (dict.fromkeys(VALID_RECORD) | record).items()
        )
        for record in json.loads(bodies[0])
    ]
    decoded_df = decode_requests(
        literal_rows(spark, zip([*bodies, None, ""]), "xml_in string")
    )
    assert [row.records for row in decoded_df.collect()] == [expected] * 3 + [None] * 2


def test_bad_json_verdict_matches_python_parser_on_fuzzed_bodies(spark, tmp_path):
    rng = random.Random(6)
    nested_record = VALID_RECORD | {"Extra": {"list": [1, "x", None]}}
    valid_bodies = [
        json.dumps([nested_record, VALID_RECORD]),
        json.dumps(to_columnar(VALID_RECORD, VALID_RECORD)),
    ]
    bodies = [corrupt_text(rng.choice(valid_bodies), rng) for _ in range(20_000)]
    requests = [
        make_scoring_request(request_id, body) for request_id, body in enumerate(bodies)
    ]
    verdicts_df = validate_score_requests(
        spark, write_warehouse(tmp_path, service_inquiries=requests)
    )
    for request_id, verdict, _ in verdicts_df.collect():
        assert (verdict == "bad_json") == (
            try_parse_json(bodies[request_id]) is None
        ), bodies[request_id]


def test_ssn_extraction_matches_python_parser_on_fuzzed_bodies(spark):
    rng = random.Random(7)
    valid_body = json.dumps(
        {"a": [1], "person": {"b": "x", "ssn": "900112222", "c": {}}, "d": "y"}
    )
    bodies_df = literal_rows(
        spark, [[corrupt_text(valid_body, rng)] for _ in range(20_000)], "body string"
    )
    for body, ssn in bodies_df.select(
        "body", extract_json_scalar(bodies_df.body, "person", "ssn")
    ).collect():
        assert ssn == (try_parse_json(body) or {}).get("person", {}).get("ssn"), body


def test_score_requests_preserves_record_order_and_is_idempotent(spark, tmp_path):
    records = [
        VALID_RECORD | {"PTI": n / 40, "AgeOfCustomer": 60 - 3 * n} for n in range(12)
    ]
    requests = [
        make_scoring_request(1, records),
        make_scoring_request(1, records),
        make_scoring_request(2, to_columnar(*records)),
        make_scoring_request(3, "[{"),
    ]
    data_dir = write_warehouse(tmp_path / "in", service_inquiries=requests)
    score_requests(spark, data_dir, str(tmp_path))
    scores = sorted(score_requests(spark, data_dir, str(tmp_path)).collect())

    assert [row[:2] for row in scores] == [
        (n, position) for n in (1, 2) for position in range(12)
    ]
    assert scores[0].score > scores[11].score
    expected = [[[row.prob_good, row.prob_default] for row in scores[:12]]]
    expected.append([row.score for row in scores[:12]])
    replies = sorted(open_stored_table(spark, tmp_path, "replies").read().collect())
    assert [(request_id, json.loads(body)) for request_id, body in replies] == [
        (1, expected),
        (2, expected),
    ]
    rejected_df = (
        open_stored_table(spark, tmp_path, "rejected_requests")
        .read()
        .drop("date_requested")
    )
    assert_same_rows(rejected_df, [(3, 2, "bad_json", "[{")])
