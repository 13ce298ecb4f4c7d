"""Emit one alert per mandate and end date when an export first shows it in its notice period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import utc_date
from leasewatch.functions.notice import in_notice, notice_date
from leasewatch.plans.exports import export_lines
from leasewatch.streaming.base import StreamingJob


class FirstNotices(StreamingJob):
    """Evaluates rows independently and takes minimums, so duplicates and order have no effect."""

    source = "export_rows"
    schema = (
        "portfolio_id bigint, mandate_id string, end_date date, notice_date date, "
        "first_exported_at timestamp"
    )
    keys = ("portfolio_id", "mandate_id", "end_date")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            export_lines(stream, self.rules)
            .filter(F.col("is_lease") & in_notice(utc_date("exported_at"), self.rules))
            .groupBy(*self.keys)
            .agg(
                F.min(notice_date(self.rules)).alias("notice_date"),
                F.min("exported_at").alias("first_exported_at"),
            )
        )
