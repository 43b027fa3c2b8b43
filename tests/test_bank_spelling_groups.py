"""Tests for grouping misspelled bank names. All banks and routing numbers are synthetic."""

from collections import Counter, defaultdict

from creditloom.functions.literals import literal_rows
from creditloom.plans.audits.bank_names import (
    bank_spelling_groups,
    group_bank_spellings,
)
from tests.support import read_sample_rows, write_warehouse


def test_groups_typos_without_merging_similarly_named_banks(spark):
    long_name = "Long Harbour " * 150 + "Bank"
    cases = [
        ("Chaswick Bank", "1", 60, "CHASE"),
        ("Chswick Bank", None, 1, "CHASE"),
        ("Z.P.N.C. Thrift", "2", 5, "PNC"),
        ("Birch Associates", "3", 5, "BIRCH ASSOCIATES"),
        ("Tovezar FCU", "4", 90, "TOVEZAR FCU"),
        (" tovezar  fcu ", None, 3, "TOVEZAR FCU"),
        ("Tovzear FCU", None, 2, "TOVEZAR FCU"),
        ("Tovezr FCU", "4", 30, "TOVEZAR FCU"),
        ("Tvezr FCU", None, 1, "TOVEZAR FCU"),
        ("Tovazar FCU", "5", 1, "TOVAZAR FCU"),
        ("Tovezan FCU", None, 20, "TOVEZAN FCU"),
        ("Crédit Vélorive", "6", 4, "CRÉDIT VÉLORIVE"),
        ("Credit Velorive", None, 3, "CRÉDIT VÉLORIVE"),
        ("Chase", "7", 200, "CHASE"),
        ("Chsae", "7", 1, "CHASE"),
        ("Chse", "7", 1, "CHASE"),
        ("Chhase", "7", 1, "CHASE"),
        ("Citi", "8", 40, "CITI"),
        ("Ctii", None, 1, "CITI"),
        ("Cito", "9", 1, "CITO"),
        ("PNC", "10", 30, "PNC"),
        ("PCN", "10", 1, "PNC"),
        ("PNB", "11", 1, "PNB"),
        ("ABC", None, 50, "ABC"),
        ("ABD", None, 1, "ABD"),
        ("", None, 2, ""),
        (long_name, None, 9, long_name.upper()),
        (long_name[:-1], None, 1, long_name.upper()),
    ]
    rows = [(name, routing_num) for name, routing_num, n, _ in cases for _ in range(n)]
    accounts_df = literal_rows(
        spark, [*rows, (None, "1")], "bank_name string, routing_num string"
    )
    groups = {row.spelling: row for row in group_bank_spellings(accounts_df).collect()}
    assert {name: (row.n_rows, row.proposed_name) for name, row in groups.items()} == {
        name: (n, proposed_name) for name, _, n, proposed_name in cases
    }
    assert (
        groups["Chswick Bank"].missed_by_rules
        and not groups["Chaswick Bank"].missed_by_rules
    )
    assert (groups["Tvezr FCU"].group_spellings, groups["Tvezr FCU"].group_rows) == (
        5,
        126,
    )


def test_groups_match_held_out_routing_numbers(spark, tmp_path):
    accounts = [
        row for row in read_sample_rows("sf0.1", "borrower_details") if row["bank_name"]
    ]
    masked_accounts = [row | {"routing_num": None} for row in accounts]
    groups_df = bank_spelling_groups(
        spark, write_warehouse(tmp_path, borrower_details=masked_accounts)
    )
    group_names = dict(groups_df.select("spelling", "group_name").collect())

    def normalize_name(name: str) -> str:
        return " ".join(name.upper().split())

    name_counts_by_routing = defaultdict(Counter)
    for row in accounts:
        name_counts_by_routing[row["routing_num"]][
            normalize_name(row["bank_name"])
        ] += 1
    misspelled = {
        row["bank_name"]: row["routing_num"]
        for row in accounts
        if row["routing_num"]
        and normalize_name(row["bank_name"])
        != name_counts_by_routing[row["routing_num"]].most_common(1)[0][0]
    }
    remapped = {
        name for name, group in group_names.items() if group != normalize_name(name)
    }
    corrected = {
        name
        for name in remapped & set(misspelled)
        if group_names[name] in name_counts_by_routing[misspelled[name]]
    }
    assert len(corrected) > 0.85 * len(misspelled) > 100
    assert len(remapped & set(misspelled)) > 0.85 * len(remapped)
