"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.operators.blocks import with_previous_values

_MICROSECONDS_PER_MINUTE = 60_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits skewed keys across tasks. Splitting requires both sides to come directly from a shuffle,
    which is not the case when a regular join reuses the partitioning of an aggregation on the same
    keys. The null-safe condition forces the join to use its own shuffles.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    by: Sequence[str],
    event_time: str,
    change_time: str,
) -> DataFrame:
    """Join each event to its group's latest change at or before it, with nulls if there is none.

    Both inputs are unioned into one timeline and forward-filled in one-minute blocks, so the cost
    is linear in their sizes, whereas a range join would pair every event with every change.
    """
    value_cols = [name for name in changes.columns if name not in (*by, change_time)]
    # Double the timestamps so that a change can sort just before an event at the same instant.
    timeline = events.withColumn(
        "_tick", F.unix_micros(event_time) * 2 + 1
    ).unionByName(
        changes.select(
            *by,
            (F.unix_micros(change_time) * 2).alias("_tick"),
            F.struct(*value_cols).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    filled_df = with_previous_values(
        timeline,
        {"_latest": F.col("_change")},
        by,
        "_tick",
        2 * _MICROSECONDS_PER_MINUTE,
    )
    return filled_df.filter(F.col("_change").isNull()).select(
        *events.columns, "_latest.*"
    )
