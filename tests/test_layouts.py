"""Test that layout inference recovers known sheet layouts."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from leasewatch.plans.layout_evidence import find_role_candidates
from leasewatch.plans.layouts import (
    infer_layouts,
    extract_leases_with_inferred_layouts,
    realign_sheets,
)
from leasewatch.plans.tenants import get_leases_with_own_tenants
from leasewatch.queries import inference
from leasewatch.rules import CORRECTED_RULES
from leasewatch.sources.sheets import Sheets, read_stored_sheets
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import make_df, sheet_rows
from tests.support.sessions import get_query_plan

LEASE_COLUMNS = [
    "portfolio_id",
    "row_no",
    "mandate_id",
    "tenant",
    "type_code",
    "end_date",
    "address",
]


@pytest.fixture(scope="module")
def leases(spark, data_dir):
    return set(
        collect_rows(
            inference.sheet_layout_inference(spark, data_dir).select(LEASE_COLUMNS)
        )
    )


def test_inferred_positions_match_drift_check(spark, data_dir):
    layouts_df = inference.sheet_layouts(spark, data_dir).where(
        "end_date_cell IS NOT NULL"
    )
    inferred_positions = set(
        collect_rows(layouts_df.select("portfolio_id", "type_cell", "end_date_cell"))
    )
    drift_check_rows = collect_rows(run_sql(data_dir, "layout_drift_check"))
    assert any(drifted for *_, drifted in drift_check_rows)
    assert {
        row[:3] for row in drift_check_rows if None not in row
    } <= inferred_positions
    assert_same_rows(
        layouts_df.select("status_key_cell", "tenant_cell").distinct(), [(0, 3)]
    )


def test_default_layout_sheets_yield_reference_leases(data_dir, leases):
    drifted_ids = {
        row[0]
        for row in collect_rows(run_sql(data_dir, "layout_drift_check"))
        if row[-1]
    }
    query = "SELECT portfolio_id, row_no, mandate_id, end_date, address FROM result"
    reference_leases = collect_rows(
        run_sql(data_dir, "addressed_leases_corrected", query)
    )
    assert {row for row in reference_leases if row[0] not in drifted_ids} <= {
        row[:3] + row[5:] for row in leases
    }
    assert drifted_ids <= {row[0] for row in leases}


def test_inference_is_robust_to_column_permutation(spark, data_dir, leases):
    def permute_columns(df):
        permuted_rows = []
        for portfolio_id, row_no, cells in collect_rows(df):
            padded = [*cells, *[None] * (25 - len(cells))]
            random.Random(portfolio_id).shuffle(padded)
            permuted_rows.append((portfolio_id, row_no, padded))
        return make_df(spark, "status_rows", permuted_rows)

    sheets = read_stored_sheets(spark, data_dir)
    permuted_sheets = Sheets(
        permute_columns(sheets.status_rows),
        permute_columns(sheets.address_rows),
        CORRECTED_RULES,
    )
    actual = set(
        collect_rows(
            extract_leases_with_inferred_layouts(permuted_sheets).select(LEASE_COLUMNS)
        )
    )
    assert len(actual ^ leases) < 0.01 * len(leases)


def test_unknown_headers_are_detected_and_removed(spark):
    header = ["Until", "Renter", "Kind", "Since", "Ref"]
    status_sheet = [
        ["Rent roll"],
        header,
        ["31/12/2025", None, "B", "01/01/2023", "K-1"],
        header,
        [None, "Anna Roux"],
        ["30/06/2031", "Renter & Sons", "4", "01/07/2022", "K-2"],
    ]
    address_sheet = [
        ["Listed on", "Ref", "Sheet 1"],
        ["1 High Street", "K-1"],
        ["Listed on", "Ref", "Sheet 2"],
        ["66000 Perpignan"],
        ["Listed on 01/02/2020"],
        ["2 Low Road", "K-2"],
    ]
    sheets = Sheets(
        make_df(spark, "status_rows", sheet_rows({1: status_sheet, 2: [[], [None]]})),
        make_df(
            spark, "address_rows", sheet_rows({1: address_sheet, 3: [["nothing"]]})
        ),
        CORRECTED_RULES,
    )
    leases_df = extract_leases_with_inferred_layouts(sheets)
    assert_same_rows(
        leases_df.select(
            "mandate_id", "tenant", F.year("end_date"), "address", "problem"
        ),
        [
            ("K-1", "Anna Roux", 2025, "1 High Street 66000 Perpignan", None),
            ("K-2", "Renter & Sons", 2031, "2 Low Road", None),
            (None, None, None, None, "no_dated_lines"),
            (None, None, None, None, "no_status"),
        ],
    )


def make_status_only_sheets(spark, status_sheets):
    status_df = make_df(spark, "status_rows", sheet_rows(status_sheets))
    return Sheets(status_df, make_df(spark, "address_rows", []), CORRECTED_RULES)


def make_person_name(number):
    """Return a synthetic name that is unique to the given number."""
    return "DUPONT A" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_distinguishes_tenant_from_owner_column_regardless_of_sheet_length(spark):
    def make_sheet(num_rows):
        return [
            [f"K{n}", make_person_name(n // 5), make_person_name(n), "B", "01/01/2030"]
            for n in range(num_rows)
        ]

    layouts_df = infer_layouts(
        make_status_only_sheets(spark, {50: make_sheet(50), 5000: make_sheet(5000)})
    )
    assert_same_rows(
        layouts_df.select("portfolio_id", "tenant_cell"), [(50, 2), (5000, 2)]
    )


def test_counting_cells_does_not_shuffle_by_cell_text(spark):
    sheet = [
        [f"K{n}", make_person_name(n), "B", "01/01/2030", "flat"] for n in range(40)
    ]
    candidates_df = find_role_candidates(
        make_status_only_sheets(spark, {1: sheet, 2: sheet[:3]})
    )
    assert not re.search(
        r"Exchange hashpartitioning\(.*cell_text", get_query_plan(candidates_df)
    )
    roles = ["status_key_cell", "tenant_cell", "type_cell", "end_date_cell"]
    assert_same_rows(
        candidates_df.select([F.get(role, 0) for role in roles]), [(0, 1, 2, 3)] * 2
    )


def test_tenant_lookup_does_not_reshuffle_realigned_rows(spark):
    sheet = [["Rent roll"]]
    for n in range(20):
        sheet += [["01/01/2030", "B", f"K{n}"], [None, None, None, make_person_name(n)]]
    sheets = make_status_only_sheets(spark, {1: sheet})
    aligned_sheets = realign_sheets(sheets, infer_layouts(sheets))
    register_df = get_leases_with_own_tenants(
        aligned_sheets.status_rows, aligned_sheets.rules
    )
    sort_inputs = re.findall(r"Sort \[.*row_no.*\n(.*)", get_query_plan(register_df))
    assert sort_inputs and not any("Exchange" in line for line in sort_inputs)
    expected = [(f"K{n}", make_person_name(n)) for n in range(20)]
    assert_same_rows(register_df.select("mandate_id", "tenant"), expected)


def test_majority_vote_resolves_only_ambiguous_positions(spark):
    header = ["Ref", "Renter", "Kind", "Since", "Until"]
    dates = ["01/01/2020", "01/01/2030"]
    standard = [
        header,
        *([f"K{n}", make_person_name(n), "B", *dates] for n in range(2)),
    ]
    shifted = [
        header,
        *([f"K{n}", make_person_name(n), None, "B", *dates] for n in range(500)),
    ]
    missing_type = [header, ["K1", make_person_name(1), None, *dates]]
    shifted_missing_type = [header, ["K1", make_person_name(1), "remark", None, *dates]]
    status_sheets = dict(
        enumerate(
            [standard, standard, standard, shifted, missing_type, shifted_missing_type]
        )
    )
    layouts_df = infer_layouts(make_status_only_sheets(spark, status_sheets)).where(
        "portfolio_id > 1"
    )
    assert_same_rows(
        layouts_df.select("portfolio_id", "type_cell", "end_date_cell"),
        [(2, 2, 4), (3, 3, 5), (4, 2, 4), (5, None, 5)],
    )


def test_parses_iso_dates_keeps_tenants_within_records_and_reports_problems(spark):
    status_sheets = {
        1: [
            ["2030-01-31", "K1", "B"],
            ["2031-02-28", "K2", "B"],
            [None, None, None, make_person_name(2)],
            ["soon", "K3", "B", make_person_name(3)],
        ],
        2: [["Nothing to report"]],
        3: [["2030-01-31", make_person_name(1), "flat"]],
        4: [[], [None]],
    }
    sheets = Sheets(
        make_df(spark, "status_rows", sheet_rows(status_sheets)),
        make_df(spark, "address_rows", sheet_rows({5: [["K1", "1 High Street"]]})),
        CORRECTED_RULES,
    )
    assert_same_rows(
        extract_leases_with_inferred_layouts(sheets).select(
            "portfolio_id", "tenant", "end_date", "problem"
        ),
        [
            (1, None, date(2030, 1, 31), None),
            (1, make_person_name(2), date(2031, 2, 28), None),
            (1, make_person_name(3), None, "bad_end_date"),
            (2, None, None, "no_dated_lines"),
            (3, None, None, "no_key_column"),
            (4, None, None, "no_dated_lines"),
            (5, None, None, "no_status"),
        ],
    )


def test_third_party_sheets_yield_complete_leases(spark, data_dir):
    layouts_df = inference.foreign_layouts(spark, data_dir)
    leases_pdf = inference.foreign_leases(spark, data_dir).toPandas()
    assert leases_pdf.portfolio_id.nunique() == layouts_df.count()
    valid_pdf = leases_pdf[leases_pdf.problem.isna()]
    assert len(valid_pdf) > 0.98 * len(leases_pdf)
    assert valid_pdf.type_code.isin(CORRECTED_RULES.type_codes).mean() > 0.9
    assert (
        valid_pdf.address.notna().mean() > 0.9 and valid_pdf.tenant.notna().mean() > 0.8
    )
