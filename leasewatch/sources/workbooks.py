"""Decode each portfolio's two selected workbooks into sheet rows, in parallel."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasewatch.operators.partitioning import hash_repartition
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources import xlsx
from leasewatch.sources.discovery import select_report_files, match_report_kinds
from leasewatch.sources.folders import read_file
from leasewatch.sources.sheets import Sheets

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

DECODED_SCHEMA = (
    "portfolio_id bigint, kind string, path string, modified_at timestamp, error string, "
    "row_no bigint, cells array<string>"
)

# Approximate cell limit for each of a task's sheet and output buffers, and the per-row overhead.
_CELLS_IN_MEMORY = 500_000
_CELLS_PER_ROW = 10


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Select and decode the reports in ``files``, either ``inbox_files`` or a folder listing.

    Each selected workbook produces one file metadata row with a null ``row_no`` (and an ``error``
    if it is unreadable), followed by one row per non-empty row of its first worksheet.

    Selection uses file names only. Files are partitioned by path to avoid skew by portfolio.
    For a folder listing, only paths are shuffled and the decoding task reads each file.
    Task memory does not grow with the length or width of a sheet.
    """
    selected = select_report_files(files).select(
        "path", "portfolio_id", "kind", "modified_at"
    )
    if "content" not in files.columns:
        return _decode_files(hash_repartition(selected, "path"))
    candidates = files.where(F.size(match_report_kinds()) > 0).select("path", "content")
    # Without the hint, Spark would sort the binary content or broadcast it as the smaller side.
    return _decode_files(
        hash_repartition(candidates, "path").join(selected.hint("shuffle_hash"), "path")
    )


def decode_candidates(files: DataFrame) -> DataFrame:
    """Decode every file whose name matches a report, for streams that select reports later.

    Other files produce only a metadata row, with a null ``kind``.
    """
    classified = files.withColumn("kind", F.explode_outer(match_report_kinds()))
    content = F.when(F.col("kind").isNotNull(), F.col("content"))
    return _decode_files(
        hash_repartition(classified.withColumn("content", content), "path")
    )


def get_decoded_files(decoded: DataFrame) -> DataFrame:
    """Return one metadata row per file, including unreadable files."""
    return decoded.where(F.col("row_no").isNull()).drop("row_no", "cells")


def get_decoded_rows(decoded: DataFrame) -> DataFrame:
    """Return the sheet rows of all readable workbooks."""
    rows = decoded.where(F.col("row_no").isNotNull())
    return rows.select("portfolio_id", "kind", "path", "row_no", "cells")


def get_decoded_sheets(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> Sheets:
    """Split decoded rows into status and address sheets, in the same format as stored sheets."""
    rows = get_decoded_rows(decoded)
    status_rows, address_rows = (
        rows.where(F.col("kind") == kind).drop("kind", "path")
        for kind in ("status", "address")
    )
    return Sheets(status_rows, address_rows, rules)


def _decode_files(files: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            file.as_py() for batch in batches for file in batch.to_struct_array()
        )
        buffer, cell_count = [], 0
        for row in (row for file in file_records for row in decode_file(file)):
            buffer.append(row)
            cell_count += len(row.get("cells", ())) + _CELLS_PER_ROW
            if cell_count >= _CELLS_IN_MEMORY:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, cell_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    content_columns = ["content"] if "content" in files.columns else []
    input_df = files.select(
        "portfolio_id", "kind", "path", "modified_at", *content_columns
    )
    return input_df.mapInArrow(decode_batches, schema)


def decode_file(file: dict) -> Iterator[dict]:
    """Yield a file's metadata and sheet rows, from ``content`` if present or else from ``path``."""
    read_from_path = "content" not in file
    content = file.pop("content", None)
    rows = ()
    error = None
    try:
        if file["kind"] is not None:
            rows = _read_validated_rows(
                read_file(file["path"]) if read_from_path else content
            )
    except MemoryError:
        raise
    except Exception as exc:
        # A corrupt file can raise almost any exception from the zip, zlib and XML readers.
        error = f"{type(exc).__name__}: {exc}"
    yield {**file, "error": error}
    for row_no, sparse_row in rows:
        yield {**file, "row_no": row_no, "cells": xlsx.to_dense_row(sparse_row)}


def _read_validated_rows(content: bytes) -> Iterable[tuple[int, dict[int, str]]]:
    """Parse the whole sheet before returning any rows. Re-read it if it is too large to buffer."""
    buffer, cell_count = [], 0
    for row_no, sparse_row in xlsx.iter_sparse_rows(content):
        cell_count += len(sparse_row) + _CELLS_PER_ROW
        if cell_count <= _CELLS_IN_MEMORY:
            buffer.append((row_no, sparse_row))
    return buffer if cell_count <= _CELLS_IN_MEMORY else xlsx.iter_sparse_rows(content)
