"""Ingestion jobs for delivered workbooks."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.operators.joins import lookup_join
from leasewatch.plans.backlog import expiry_backlog
from leasewatch.plans.validation import (
    NO_FILES,
    filter_valid_portfolios,
    validate_workbooks,
)
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.folders import UnreachableFile
from leasewatch.sources.sheets import Sheets
from leasewatch.sources.workbooks import (
    decode_workbooks,
    get_decoded_files,
    get_decoded_rows,
    get_decoded_sheets,
)
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import overwrite_table


class Delivery(NamedTuple):
    """The selected workbooks, their sheets and each portfolio's validation verdict."""

    workbooks: DataFrame
    sheets: Sheets
    verdicts: DataFrame

    def unreached(self) -> DataFrame:
        """Return the ids of portfolios with no files or whose selected file could not be fetched."""
        missing = self.verdicts.filter(F.col("verdict") == NO_FILES)
        unreachable = self.workbooks.filter(
            F.col("error").startswith(UnreachableFile.__name__)
        )
        return missing.select("portfolio_id").union(unreachable.select("portfolio_id"))


def load_delivery(
    files: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> Delivery:
    """Decode and validate the reports in ``files``.

    Each workbook is decoded once and materialized in ``last_delivery`` for downstream steps.
    """
    decoded = overwrite_table(decode_workbooks(files), f"{output}/last_delivery")
    verdicts = validate_workbooks(files, decoded, rules)
    return Delivery(
        get_decoded_files(decoded), get_decoded_sheets(decoded, rules), verdicts
    )


def ingest_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Write decoded reports to ``sheet_rows``, and record failures in ``unreadable_files``."""
    decoded = checkpoint(decode_workbooks(files))
    overwrite_table(
        get_decoded_files(decoded).filter(F.col("error").isNotNull()),
        f"{output}/unreadable_files",
    )
    return overwrite_table(get_decoded_rows(decoded), f"{output}/sheet_rows")


def write_workbook_backlog(
    files: DataFrame, as_of: date, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``verdicts`` for all portfolios and the expiry ``backlog`` for the valid ones."""
    delivery = load_delivery(files, output, rules)
    verdicts = overwrite_table(
        delivery.verdicts, f"{output}/verdicts/{as_of.isoformat()}"
    )
    backlog = expiry_backlog(delivery.sheets, as_of)
    return overwrite_table(
        lookup_join(
            backlog, filter_valid_portfolios(verdicts), ["portfolio_id"], "semi"
        ),
        f"{output}/backlog",
    )
