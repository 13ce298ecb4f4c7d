"""Test that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from leasewatch.queries import analytics, audits
from leasewatch.sources.discovery import KINDS
from leasewatch.sources.tables import read_table
from tests.support.compare import collect_rows, run_sql


def group_sql_results(data_dir, query_name, key_expr, value_expr):
    groups = defaultdict(list)
    rows = collect_rows(
        run_sql(data_dir, query_name, f"SELECT {key_expr}, {value_expr} FROM result")
    )
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups


def test_tenant_counts(spark, any_dir):
    names_by_year = group_sql_results(
        any_dir, "named_leases", "year(end_date)", "name_key"
    )
    rows = sorted(collect_rows(analytics.approx_tenant_counts(spark, any_dir)))
    assert [row[:2] for row in rows] == [
        (year, len(names_by_year[year])) for year in names_by_year
    ]
    seen_names = set()
    for year, _, yearly_count, cumulative_count in rows:
        seen_names.update(names_by_year[year])
        for estimate, exact in (
            (yearly_count, len(set(names_by_year[year]))),
            (cumulative_count, len(seen_names)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_backlog_age_quantiles(spark, any_dir):
    ages_by_label = group_sql_results(any_dir, "backlog_ages", "type_label", "age")
    rows = collect_rows(analytics.approx_backlog_age_quantiles(spark, any_dir))
    assert sorted(row[0] for row in rows) == list(ages_by_label)
    for label, lease_count, *estimates, max_age in rows:
        ages = ages_by_label[label]
        assert (lease_count, max_age) == (len(ages), ages[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages
            assert bisect_left(ages, estimate) / lease_count <= quantile + 0.005
            assert bisect_right(ages, estimate) / lease_count >= quantile - 0.005


def test_frequent_cell_texts(spark, any_dir):
    count_sql = (
        "SELECT kind, cell_no, cell_text, count(cell_text) FROM result GROUP BY ALL"
    )
    exact_counts = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(any_dir, "sheet_cells", count_sql))
    }
    row_counts = {
        kind: read_table(spark, any_dir, f"{kind}_rows").count() for kind in KINDS
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(audits.frequent_cell_texts(spark, any_dir))
    }
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.01 * row_counts[key[0]]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.008 * row_counts[key[0]]
        assert abs(estimate - exact_counts[key]) <= 0.002 * row_counts[key[0]]
