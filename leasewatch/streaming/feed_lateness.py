"""Track the export feed's volume, duplicate rows and late rows by export date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import SECONDS_PER_DAY, utc_date
from leasewatch.plans.exports import EXPORT_KEY
from leasewatch.streaming.base import StreamingJob


class FeedLateness(StreamingJob):
    """Counts distinct sheet rows exactly with a bitmap, regardless of how late duplicates arrive.

    The state has one entry per 64 row numbers of an export instead of one per row.
    """

    source = "export_rows"
    schema = (
        "portfolio_id bigint, exported_at timestamp, word bigint, arrivals bigint, "
        "seen_bits bigint, late_bits bigint, max_delay bigint"
    )
    keys = (*EXPORT_KEY, "word")
    late_after_seconds = SECONDS_PER_DAY

    def transform(self, stream: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("landed_at") - F.unix_micros("exported_at")
        delay = F.floor(delay_micros / 1_000_000)
        mask = F.expr("shiftleft(1L, cast(row_no & 63 AS int))")
        return stream.groupBy(*EXPORT_KEY, F.shiftright("row_no", 6).alias("word")).agg(
            F.count("*").alias("arrivals"),
            F.bit_or(mask).alias("seen_bits"),
            F.bit_or(F.when(delay > self.late_after_seconds, mask).otherwise(0)).alias(
                "late_bits"
            ),
            F.max(delay).alias("max_delay"),
        )

    def result(self) -> DataFrame:
        distinct_row_count = F.sum(F.bit_count("seen_bits"))
        grouped_by_day = self.table.read().groupBy(
            utc_date("exported_at").alias("export_day")
        )
        return grouped_by_day.agg(
            F.count_distinct(*EXPORT_KEY).alias("exports"),
            distinct_row_count.alias("sheet_rows"),
            (F.sum("arrivals") - distinct_row_count).alias("extra_copies"),
            F.sum(F.bit_count("late_bits")).alias("late_rows"),
            F.max("max_delay").alias("max_delay_seconds"),
        )
