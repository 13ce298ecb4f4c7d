"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

_SHEET_ROWS_SCHEMA = "portfolio_id bigint, row_no bigint, cells array<string>"

SCHEMAS = {
    "portfolios": "portfolio_id bigint, folder string, sender string, recipient string",
    "folder_files": "path string, portfolio_id bigint, size_bytes bigint, modified_at timestamp",
    "inbox_files": "path string, portfolio_id bigint, modified_at timestamp, content binary",
    "status_rows": _SHEET_ROWS_SCHEMA,
    "address_rows": _SHEET_ROWS_SCHEMA,
    "foreign_status_rows": _SHEET_ROWS_SCHEMA,
    "foreign_address_rows": _SHEET_ROWS_SCHEMA,
    "export_rows": (
        "portfolio_id bigint, exported_at timestamp, row_no bigint, "
        "c0 string, c3 string, c17 string, c19 string, landed_at timestamp"
    ),
    "scheduler_runs": (
        "run_id bigint, portfolio_id bigint, started_at timestamp, logged_at timestamp, "
        "outcome string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)
