"""Tests for rendering reminder message bodies."""

import re
from collections import defaultdict

import pytest

from leasewatch.plans.backlog import leases_with_address
from leasewatch.plans.messages import compose_messages, build_envelopes_from_sheets
from leasewatch.plans.rendering import HEADINGS
from leasewatch.queries import steps
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES
from leasewatch.sources.sheets import Sheets
from tests.support.compare import collect_rows, run_sql
from tests.support.golden import ADDRESS_SHEET, AS_OF, STATUS_SHEET
from tests.support.rows import make_df, sheet_rows, status_cells, utc


def assemble_bodies(parts_df):
    html_parts = defaultdict(list)
    rows = sorted(
        collect_rows(parts_df.select("portfolio_id", "part_no", "part_count", "html"))
    )
    for portfolio_id, part_no, _, html in rows:
        html_parts[portfolio_id].append(html)
        assert part_no == len(html_parts[portfolio_id])
    assert all(
        part_count == len(html_parts[portfolio_id])
        for portfolio_id, _, part_count, _ in rows
    )
    return {
        portfolio_id: "".join(html_parts[portfolio_id]) for portfolio_id in html_parts
    }


def parse_html_tables(body):
    def find_inner_html(tag, html):
        return re.findall(f"(?s)<{tag}(?: [^>]*)?>(.*?)</{tag}>", html)

    tables = find_inner_html("table", body)
    return [
        [tuple(find_inner_html("t[dh]", row)) for row in find_inner_html("tr", table)]
        for table in tables
    ]


def compose_sample_messages(spark, rules=DEFAULT_RULES, **options):
    """Compose bodies for portfolios 1 (alerts and backlog), 2 (backlog only) and 3 (neither)."""
    status_sheets = {
        1: STATUS_SHEET,
        2: [
            status_cells("M02", f"T{number}", "B", "01/01/2020") for number in range(5)
        ],
        3: [status_cells("M02", "T", "B", "01/01/2050")],
    }
    sheets = Sheets(
        make_df(spark, "status_rows", sheet_rows(status_sheets)),
        make_df(
            spark,
            "address_rows",
            sheet_rows(dict.fromkeys(status_sheets, ADDRESS_SHEET)),
        ),
        rules,
    )
    files_df = make_df(
        spark, "folder_files", [("/a&b/situation.xlsx", 1, 0, utc("2024-06-03 23:30"))]
    )
    envelopes_df = build_envelopes_from_sheets(
        sheets, make_df(spark, "portfolios", []), files_df
    )
    return assemble_bodies(
        compose_messages(
            leases_with_address(sheets), envelopes_df, AS_OF, rules, **options
        )
    )


@pytest.fixture(scope="module")
def bodies(spark):
    return compose_sample_messages(spark)


def test_body_contains_both_tables_followed_by_source_file(bodies):
    due, backlog = parse_html_tables(bodies[1])
    assert [row[-1] for row in due] == ["Fin Bail", "2025-02-13", "2024-06-15"]
    assert backlog[2:4] == [
        ("M10", "nan", "NaN", "4 rue Basse", "06-07-2024"),
        ("M09", "Z", "TENANT I", "Bât &lt;A&gt; &amp; B", "02-07-2024"),
    ]
    assert re.search(
        "/a&amp;b/situation.xlsx.*03/06/2024", bodies[1].rpartition("</table>")[2]
    )


def test_portfolio_with_nothing_to_report_renders_two_empty_tables(bodies):
    assert parse_html_tables(bodies[3]) == [[tuple(HEADINGS)]] * 2


@pytest.mark.parametrize("lines_per_part", [1, 2, 3])
def test_assembled_body_is_independent_of_part_size(spark, bodies, lines_per_part):
    assert compose_sample_messages(spark, lines_per_part=lines_per_part) == bodies


def test_corrected_rules_skip_portfolios_without_alerts_and_use_one_date_format(spark):
    bodies = compose_sample_messages(spark, CORRECTED_RULES)
    assert list(bodies) == [1]
    due, backlog = parse_html_tables(bodies[1])
    assert [row[-1] for row in due[1:]] == [
        "13-02-2025",
        "15-06-2024",
        "15-06-2024",
        "15-12-2021",
    ]
    assert backlog[2][:2] == ("M10", "NaN")


def test_bodies_contain_all_table_rows_in_order(spark, any_dir):
    expected = defaultdict(lambda: [[], []])
    for portfolio_id, section, _, cells, _ in sorted(
        collect_rows(run_sql(any_dir, "html_table"))
    ):
        expected[portfolio_id][section == "backlog"].append(cells)
    bodies = assemble_bodies(steps.compose_digest(spark, any_dir))
    assert {
        portfolio_id: parse_html_tables(body) for portfolio_id, body in bodies.items()
    } == expected
