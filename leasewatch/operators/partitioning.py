"""Partitioning for stages that are expensive relative to their input size."""

from pyspark.sql import DataFrame

from leasewatch.session import SHUFFLE_PARTITIONS_KEY


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into the session's full number of shuffle partitions.

    Adaptive query execution (AQE) sizes partitions by bytes, which would leave most cores idle on
    rows that are small but slow to process. An explicit partition count prevents coalescing.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), *keys)


def repartition_by_load(
    df: DataFrame, work_units: int, max_per_task: int, *keys: str
) -> DataFrame:
    """Hash-partition ``df`` into the session's shuffle partitions, or as many as ``work_units`` needs.

    The load per task stays bounded as the input grows, so tasks that fit in memory do not spill.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return df.repartition(
        max(1, min(num_partitions, work_units), work_units // max_per_task), *keys
    )
