"""Base class for streaming jobs."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.tables import stream_table
from leasewatch.storage.tables import HashPartitioner, KeyedTable

# Scale the count with data volume to keep buckets small. It cannot change after a job's first run.
PORTFOLIO_BUCKETS = HashPartitioner("portfolio_id", 16)


class StreamingJob:
    """Streams files from a landing folder and maintains a result table in ``output``.

    The streaming checkpoint is also stored in ``output``, and each write is versioned by batch ID.
    A job restarted on the same folder resumes from its checkpoint, and a batch replayed after a
    crash is not applied twice. Jobs use no watermark, so late rows are never dropped.
    """

    source: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Rules = DEFAULT_RULES,
        buckets: HashPartitioner | None = None,
    ) -> None:
        self.spark = spark
        self.output = output
        self.rules = rules
        self.table = KeyedTable(
            spark, f"{output}/result", self.schema, self.keys, buckets=buckets
        )

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process available files and stop, or trigger at interval ``every`` (e.g. "5 minutes")."""
        stream = stream_table(self.spark, landing_dir, self.source, max_files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Its new and updated rows are passed to ``apply_batch``."""
        return stream

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the result table."""
        self.table.upsert(batch_df, version=batch_id)

    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""
        return self.table.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_version(batch_id + 1):
            # Spark only replays the last batch. Continuing would silently skip new rows.
            raise RuntimeError(
                f"The result in {self.output} is ahead of the stream's progress."
            )
        if self.table.has_version(batch_id):
            # Spark commits a batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply_batch(batch_df, batch_id)
