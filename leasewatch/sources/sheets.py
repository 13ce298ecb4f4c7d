"""The status and address reports used as input by most plans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.tables import read_table


@dataclass(frozen=True)
class Sheets:
    """Status and address sheets for multiple portfolios, with their parsing rules.

    Both DataFrames have one row per sheet row: ``portfolio_id``, ``row_no`` and ``cells``.
    """

    status_rows: DataFrame
    address_rows: DataFrame
    rules: Rules = DEFAULT_RULES

    def all_rows(self) -> DataFrame:
        """Union both reports, adding a ``kind`` column that identifies the source."""
        status_rows = self.status_rows.withColumn("kind", F.lit("status"))
        return status_rows.unionByName(
            self.address_rows.withColumn("kind", F.lit("address"))
        )


def read_stored_sheets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> Sheets:
    """Read the status and address sheets from the tables in ``data_dir``."""
    status_rows = read_table(spark, data_dir, "status_rows")
    return Sheets(status_rows, read_table(spark, data_dir, "address_rows"), rules)


def read_foreign_sheets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> Sheets:
    """Read the sheets exported by other programs, each with its own layout."""
    status_rows = read_table(spark, data_dir, "foreign_status_rows")
    return Sheets(
        status_rows, read_table(spark, data_dir, "foreign_address_rows"), rules
    )
