"""Incrementally update each portfolio's verdict and reminder counts as workbooks arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.operators.joins import lookup_join
from leasewatch.plans.backlog import reminder_counts
from leasewatch.plans.validation import OK, with_workbook_verdicts
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.discovery import KINDS, match_report_kinds
from leasewatch.sources.workbooks import (
    DECODED_SCHEMA,
    decode_candidates,
    get_decoded_files,
    get_decoded_sheets,
)
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import BatchLog, HashPartitioner
from leasewatch.streaming.base import PORTFOLIO_BUCKETS, StreamingJob

_FILE_STRUCT_TYPE = "struct<path: string, modified_at: timestamp, batch_id: bigint>"
_LOG_SCHEMA = f"{DECODED_SCHEMA}, batch_id bigint"


class WorkbookIntake(StreamingJob):
    """Streaming job that decodes each workbook once on arrival and appends its rows to a log.

    Each portfolio's stored row tracks its two selected files and their batch IDs. A micro-batch
    revalidates only the portfolios it contains files for, and reads only their ``buckets`` from
    the result table and the referenced batches. A newer file at the same path replaces the old one.
    """

    source = "inbox_files"
    schema = (
        "portfolio_id bigint, files_seen bigint, verdict string, due_count bigint, "
        f"backlog_count bigint, address {_FILE_STRUCT_TYPE}, status {_FILE_STRUCT_TYPE}"
    )
    keys = ("portfolio_id",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
        buckets: HashPartitioner = PORTFOLIO_BUCKETS,
    ) -> None:
        super().__init__(spark, output, rules, buckets)
        self._as_of = as_of
        self._buckets = buckets
        self._log = BatchLog(spark, f"{output}/sheet_rows", _LOG_SCHEMA, buckets)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_candidates(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        files_df = get_decoded_files(self._log.read([batch_id]))
        partitions = self._buckets.touched_by(files_df)
        portfolios_df = checkpoint(self._updated_choices(files_df, partitions))
        decoded_df = checkpoint(self._chosen_workbooks(portfolios_df, partitions))

        counts_df = reminder_counts(
            get_decoded_sheets(decoded_df, self.rules), self._as_of
        )
        validated_df = with_workbook_verdicts(portfolios_df, decoded_df, self.rules)
        counts_if_ok = {
            name: F.when(F.col("verdict") == OK, F.zeroifnull(name))
            for name in ("due_count", "backlog_count")
        }
        updates_df = validated_df.join(counts_df, "portfolio_id", "left").withColumns(
            counts_if_ok
        )
        self.table.upsert(updates_df, version=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(*KINDS)

    def _updated_choices(self, files_df: DataFrame, partitions: set[str]) -> DataFrame:
        """Return each affected portfolio's file count and selected files over all batches so far."""
        file_struct = F.struct("path", "modified_at", "batch_id")
        # A file whose name matches both report kinds has two rows; count only the first.
        is_counted = F.col("kind").eqNullSafe(F.get(match_report_kinds(), 0))
        incoming_df = files_df.select(
            "portfolio_id",
            is_counted.cast("bigint").alias("files_seen"),
            *(F.when(F.col("kind") == kind, file_struct).alias(kind) for kind in KINDS),
        )
        affected_ids_df = files_df.select("portfolio_id").distinct()
        existing_df = self.table.read(partitions).join(
            affected_ids_df, "portfolio_id", "semi"
        )
        return (
            incoming_df.union(existing_df.select(incoming_df.columns))
            .groupBy("portfolio_id")
            .agg(F.sum("files_seen").alias("files_seen"), *map(_preferred_file, KINDS))
        )

    def _chosen_workbooks(
        self, portfolios_df: DataFrame, partitions: set[str]
    ) -> DataFrame:
        selected_df = portfolios_df.unpivot("portfolio_id", list(KINDS), "kind", "file")
        selected_df = selected_df.select("portfolio_id", "kind", "file.*")
        log_df = self._log.read_named_in(selected_df.select("batch_id"), partitions)
        return lookup_join(log_df, selected_df, selected_df.columns, "semi")


def _preferred_file(kind: str) -> Column:
    file = F.col(kind)
    sort_key = F.struct(
        file["path"], -F.unix_micros(file["modified_at"]), -file["batch_id"]
    )
    return F.min_by(file, F.when(file.isNotNull(), sort_key)).alias(kind)
