"""Skew-tolerant row numbering and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.operators.blocks import get_block_size
from leasewatch.operators.joins import lookup_join
from leasewatch.storage.scratch import checkpoint

# Maximum number of large-group keys to broadcast.
_MAX_BROADCAST_GROUPS = 1_000_000


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    **counts: Column,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. ``order_by`` must have no ties.

    Each entry in ``counts`` adds a conditional row count per group at no extra cost.

    The input is computed once. Groups that fit in a block then need a single shuffle; only larger
    groups require a range sort, which distributes them across tasks.
    """
    df = checkpoint(df)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups = group_sizes.filter(F.col("_rows") > get_block_size(df)).drop("_rows")
    num_large_groups = large_groups.count()
    if not num_large_groups:
        return _number_by_window(df, keys, order_by, output_col, counts)
    if num_large_groups <= _MAX_BROADCAST_GROUPS:
        large_groups = F.broadcast(large_groups)
    small_df = _number_by_window(
        lookup_join(df, large_groups, keys, "anti"), keys, order_by, output_col, counts
    )
    large_df = _number_by_slice(
        lookup_join(df, large_groups, keys, "semi"), keys, order_by, output_col, counts
    )
    return small_df.union(large_df)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their row numbers.

    Spark applies a small limit on the map side, so skewed groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def with_unique_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add an arbitrary unique integer ID to each row, checkpointed to keep it stable."""
    return checkpoint(df.withColumn(output_col, F.monotonically_increasing_id()))


def page_number(row_number_col: str, page_size: int) -> Column:
    """Return the 1-based page number for a row number."""
    return F.ceil(F.col(row_number_col) / page_size)


def _number_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    output_col: str,
    counts: dict[str, Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.row_number().over(ordered_window).cast("bigint").alias(output_col),
        *(
            F.count_if(condition).over(full_window).alias(name)
            for name, condition in counts.items()
        ),
    )


def _number_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    output_col: str,
    counts: dict[str, Column],
) -> DataFrame:
    """Number rows by position in their range partition, offset by the group's earlier partitions.

    The sorted rows are checkpointed so that all consumers and retries see the same partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"),
        F.max("_place").alias("_last_place"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    window = Window.partitionBy(*keys)
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(window.orderBy("_slice")) - F.col("_last_place")).alias(
            "_shift"
        ),
        *(F.sum(name).over(window).alias(name) for name in counts),
    )
    return lookup_join(sorted_df, offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col), *counts
    )
