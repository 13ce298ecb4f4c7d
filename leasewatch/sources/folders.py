"""List portfolio folders on shared storage as a DataFrame of files.

Listing and reading run on the executors. Spark's built-in file source would collect the full
listing on the driver, and it skips names with a leading underscore, which are valid report names.
"""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasewatch.operators.partitioning import hash_repartition
from leasewatch.sources.tables import SCHEMAS
from leasewatch.storage.scratch import checkpoint

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = (
    f"{SCHEMAS['folder_files']}, folder_problem string, folder_error string"
)


class UnreachableFile(Exception):
    """An I/O error prevented reading a listed file. Its content may still be valid."""


def read_folders(portfolios: DataFrame) -> DataFrame:
    """List each portfolio's ``folder`` non-recursively, with the ``folder_files`` columns.

    A folder must be a path mounted on every executor or a URI supported by Arrow. A folder with no
    files produces a single row with a null ``path``. Its ``folder_problem`` is empty, missing or
    unreadable, and ``folder_error`` holds the file system's error message, if any.

    The listing is checkpointed so that all steps of a job see the same files.
    """
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [
                {"portfolio_id": portfolio["portfolio_id"], **file}
                for portfolio in batch.to_pylist()
                for file in _list_folder(portfolio["folder"])
            ]
            yield pa.RecordBatch.from_pylist(files, arrow_schema)

    folders = hash_repartition(
        portfolios.select("portfolio_id", "folder"), "portfolio_id"
    )
    return checkpoint(folders.mapInArrow(list_batches, schema))


def read_file(path: str) -> bytes:
    """Read a listed file as bytes."""
    try:
        file_system, location = _resolve_filesystem(path)
        with file_system.open_input_file(location) as stream:
            return stream.read()
    except OSError as exc:
        raise UnreachableFile(str(exc)) from exc


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.LocalFileSystem(), path


def _list_folder(folder: str | None) -> list[dict]:
    if folder is None:
        return [{"folder_problem": "missing"}]
    try:
        file_system, location = _resolve_filesystem(folder)
        entries = file_system.get_file_info(fs.FileSelector(location))
    except (OSError, pa.ArrowException) as exc:
        problem = "missing" if isinstance(exc, FileNotFoundError) else "unreadable"
        return [{"folder_problem": problem, "folder_error": str(exc)}]
    files = [
        {
            "path": f"{folder.rstrip('/')}/{entry.base_name}",
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
        }
        for entry in entries
        if entry.is_file
    ]
    return files or [{"folder_problem": "empty"}]
