"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.session import SHUFFLE_PARTITIONS_KEY, configured
from leasewatch.streaming.base import StreamingJob

_ROWS_PER_PARTITION = 250_000


def replay(
    job: StreamingJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` through a new job in roughly equal batches, by ``arrival_col`` timestamp.

    Each batch is written to the job's landing folder. The job then runs until it has caught up,
    so each subsequent batch resumes from the job's checkpoint. Returns the job's result.
    """
    landing_dir = f"{job.output}/landing"
    arrival = F.unix_seconds(arrival_col)
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, quantiles = df.agg(
        F.count("*"), F.percentile_approx(arrival, fractions)
    ).first()
    boundaries = sorted(set(quantiles or []))[:-1]
    for lower, upper in zip([float("-inf"), *boundaries], [*boundaries, float("inf")]):
        df.filter((arrival > lower) & (arrival <= upper)).write.mode("append").parquet(
            landing_dir
        )
        with configured(
            job.spark,
            {
                SHUFFLE_PARTITIONS_KEY: str(
                    _choose_partition_count(job.spark, row_count)
                )
            },
        ):
            query = job.start(landing_dir)
        query.awaitTermination()
    return job.result()


def _choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose the shuffle partition count, which is fixed at first start and adds per-batch cost."""
    target_count = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    return min(target_count, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
