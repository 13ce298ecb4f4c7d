"""Helpers for building small input tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasewatch.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_cells(values: Mapping[int, object]) -> list:
    """Build a sheet row from values keyed by column position, omitting trailing nulls."""
    non_null_positions = [
        position for position, value in values.items() if value is not None
    ]
    width = max(non_null_positions, default=-1) + 1
    return [values.get(position) for position in range(width)]


def status_cells(mandate_id=None, tenant=None, type_code=None, end=None) -> list:
    return make_cells({0: mandate_id, 3: tenant, 17: type_code, 19: end})


def address_cells(mandate_id=None, line=None) -> list:
    return make_cells({1: mandate_id, 6: line})


def sheet_rows(sheets: Mapping[int, Sequence[list]]) -> list[tuple]:
    """Flatten each portfolio's sheet into ``(portfolio_id, row_no, cells)`` tuples."""
    return [
        (portfolio_id, row_no, cells)
        for portfolio_id in sheets
        for row_no, cells in enumerate(sheets[portfolio_id])
    ]


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
