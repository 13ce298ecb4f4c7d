"""Helpers for comparing Spark results with DuckDB reference results."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from leasewatch.queries import sql
from leasewatch.sources.tables import SCHEMAS


def run_sql(
    data_dir: str, query_name: str, select_sql: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the named query on the tables in ``data_dir``, then run ``select_sql`` on its result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(
            connection.sql(
                f"WITH result AS ({sql.build_statement(query_name)}) {select_sql}"
            )
        )


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as hashable tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame | list
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, query_name)
    assert expected.num_rows, "these tables do not exercise the query"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of one column."""
    return sorted(value for (value,) in collect_rows(df.select(name)))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value
