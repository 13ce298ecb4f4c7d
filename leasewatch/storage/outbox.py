"""The outbox that stores each day's messages for a mailer to send."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasewatch.storage.tables import load_table, overwrite_table

PARTS_SCHEMA = (
    "portfolio_id bigint, as_of date, sender string, recipient string, subject string, "
    "source_path string, source_date string, due_count bigint, backlog_count bigint, "
    "part_no bigint, part_count bigint, html string"
)


class Outbox:
    """Messages partitioned by run date. Each write atomically overwrites a single date.

    A message is stored as ``part_count`` rows, nearly always one. Concatenate their ``html`` in
    ``part_no`` order to get the complete body.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def replace_day(
        self, as_of: date, parts: DataFrame, sparing: DataFrame | None = None
    ) -> None:
        """Overwrite a day's messages, preserving existing ones for portfolios in ``sparing``."""
        parts = parts.select(StructType.fromDDL(PARTS_SCHEMA).names)
        if sparing is not None and (existing_parts := self.parts(as_of)).inputFiles():
            parts = parts.union(existing_parts.join(sparing, "portfolio_id", "semi"))
        overwrite_table(parts, self._folder_of(as_of))

    def parts(self, *days: date) -> DataFrame:
        """Return the messages for the given days with their bodies, one row per part."""
        tables = [
            load_table(self._spark, self._folder_of(day), PARTS_SCHEMA)
            for day in sorted({*days})
        ]
        return reduce(lambda acc, df: acc.unionByName(df), tables)

    def messages(self, *days: date) -> DataFrame:
        """Return one row per message for the given days, without the body."""
        return (
            self.parts(*days)
            .filter(F.col("part_no") == 1)
            .drop("part_no", "part_count", "html")
        )

    def _folder_of(self, as_of: date) -> str:
        return f"{self._folder}/{as_of.isoformat()}"
