"""Maintain one reminder entry per portfolio and day, regardless of the number of scheduler runs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.functions.dates import utc_date
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.forecasts import build_reminder_timeline
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.scratch import checkpoint
from leasewatch.streaming.base import StreamingJob


class RunAlerts(StreamingJob):
    """Builds a reminder timeline from the sheets once and looks up each run date in it."""

    source = "scheduler_runs"
    schema = (
        "portfolio_id bigint, as_of date, runs bigint, first_started_at timestamp, "
        "due_count bigint, backlog_count bigint"
    )
    keys = ("portfolio_id", "as_of")

    def __init__(self, spark: SparkSession, output: str, sheets: Sheets) -> None:
        super().__init__(spark, output, sheets.rules)
        self._sheets = sheets

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropDuplicates(["run_id"])
            .groupBy("portfolio_id", utc_date("started_at").alias("as_of"))
            .agg(
                F.count("*").alias("runs"),
                F.min("started_at").alias("first_started_at"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_runs = checkpoint(batch_df)
        min_date, max_date = daily_runs.agg(F.min("as_of"), F.max("as_of")).first()
        as_of = F.col("as_of")
        first_day = F.col("first_day")
        last_day = F.col("last_day")
        periods = self._timeline.filter(
            (first_day <= max_date) & (last_day >= min_date)
        )
        entries = (
            lookup_join(daily_runs, periods, ["portfolio_id"])
            .filter(as_of.between(first_day, last_day))
            .withColumn(
                "due_count", F.when(as_of == first_day, F.col("due_count")).otherwise(0)
            )
        )
        self.table.upsert(entries, version=batch_id)

    @cached_property
    def _timeline(self) -> DataFrame:
        return checkpoint(build_reminder_timeline(self._sheets))
