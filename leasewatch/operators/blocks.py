"""Fill, filter and concatenate ordered rows in groups of any size.

A window over a whole group would put the longest sheet into one task. Instead, each group is split
into blocks of consecutive positions. The first pass works within each block, and the second uses
one summary row per block to handle dependencies across block boundaries.

``order`` always names an integer column. Neither it nor the columns in ``by`` may be null. The
fill functions add ``BLOCK_COLUMN`` and leave the rows partitioned by group and block. The
concatenation functions expect this partitioning, so their first pass needs no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leasewatch.functions.aggregates import concat_ordered

BLOCK_COLUMN = "_block"
BLOCK_SIZE_CONF_KEY = "spark.leasewatch.blockSize"
DEFAULT_BLOCK_SIZE = 16_384

# Small enough that broadcasting every bucket ID takes only a few megabytes.
_GROUP_BUCKETS = 2**18


def fill_forward(
    rows: DataFrame, column: str, by: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Fill nulls in ``column`` with the group's previous non-null value, at any distance."""
    with_fill = with_previous_values(rows, {"_fill": F.col(column)}, by, order)
    return with_fill.withColumn(column, F.coalesce(column, "_fill")).drop("_fill")


def fill_backward(
    rows: DataFrame,
    column: str,
    by: Sequence[str],
    order: str = "row_no",
    drop_groups_where: Column | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` with the group's next non-null value, at any distance.

    If ``drop_groups_where`` is set, also filter as ``drop_groups`` does, without an extra scan.
    """
    with_fill = with_next_values(
        rows, {"_fill": F.col(column)}, by, order, drop_groups_where
    )
    return with_fill.withColumn(column, F.coalesce(column, "_fill")).drop("_fill")


def with_previous_values(
    rows: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    order: str = "row_no",
    block_size: int | None = None,
) -> DataFrame:
    """Add a column for each entry in ``values`` holding its nearest preceding non-null value."""
    block_rows = _with_block_id(rows, order, block_size or get_block_size(rows))
    boundaries = block_rows.groupBy(*by, BLOCK_COLUMN).agg(
        *_boundary_values(values, order, F.max_by)
    )
    asc_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    next_block = F.lead(BLOCK_COLUMN).over(asc_window).alias(BLOCK_COLUMN)
    carryover = boundaries.select(*by, next_block, _latest(values, asc_window))
    return _fill_within_blocks(block_rows, values, by, F.asc(order), carryover)


def with_next_values(
    rows: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    order: str = "row_no",
    drop_groups_where: Column | None = None,
) -> DataFrame:
    """Add a column for each entry in ``values`` holding its nearest following non-null value.

    Uses a lookback window in descending order: Spark evaluates an unbounded preceding frame in
    linear time, but an unbounded following frame in quadratic time.
    """
    block_size = get_block_size(rows)
    block_rows = _with_block_id(rows, order, block_size)
    drop_condition = F.lit(False) if drop_groups_where is None else drop_groups_where

    # Block 0 has no earlier block to fill, so this pass filters out short groups at the scan.
    boundaries = (
        block_rows.filter((F.col(order) >= block_size) | drop_condition)
        .groupBy(*by, BLOCK_COLUMN)
        .agg(
            *_boundary_values(values, order, F.min_by),
            F.bool_or(drop_condition).alias("_hit"),
        )
    )
    desc_window = Window.partitionBy(*by).orderBy(F.desc(BLOCK_COLUMN))
    prev_block = F.lead(BLOCK_COLUMN, default=0).over(desc_window).alias(BLOCK_COLUMN)
    carryover_cols = [*by, prev_block, _latest(values, desc_window)]
    if drop_groups_where is None:
        return _fill_within_blocks(
            block_rows, values, by, F.desc(order), boundaries.select(carryover_cols)
        )

    # Propagate the drop flag to every block of the group, even the last, which gets no carryover.
    target_blocks = F.when(F.col("_hit"), F.array(BLOCK_COLUMN, "_giver")).otherwise(
        F.array(BLOCK_COLUMN)
    )
    carryover = (
        boundaries.select(
            *carryover_cols, F.col(BLOCK_COLUMN).alias("_giver"), _any_hit_in_group(by)
        )
        .withColumn(BLOCK_COLUMN, F.explode(target_blocks))
        .drop("_giver")
    )
    filled_df = _fill_within_blocks(block_rows, values, by, F.desc(order), carryover)
    return filled_df.filter(~F.col("_hit").eqNullSafe(True)).drop("_hit")


def drop_groups(
    rows: DataFrame, condition: Column, by: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Drop every group in which any row matches ``condition``, using a per-block anti join."""
    block_rows = _with_block_id(rows, order, get_block_size(rows))
    # Block 0 is emitted for every matching group, so short groups need not be aggregated in full.
    blocks_to_drop = (
        block_rows.filter((F.col(BLOCK_COLUMN) > 0) | condition)
        .groupBy(*by, BLOCK_COLUMN)
        .agg(F.bool_or(condition).alias("_hit"))
        .select(*by, BLOCK_COLUMN, _any_hit_in_group(by))
        .filter("_hit")
        .select(*by, F.explode(F.array(BLOCK_COLUMN, F.lit(0))).alias(BLOCK_COLUMN))
        .distinct()
    )
    return block_rows.join(blocks_to_drop, [*by, BLOCK_COLUMN], "anti").select(
        rows.columns
    )


def anti_join_by_block(
    rows: DataFrame,
    excluded_groups: DataFrame,
    by: Sequence[str],
    order: str = "row_no",
) -> DataFrame:
    """Drop the groups listed in ``excluded_groups``, using a per-block anti join.

    The join uses the same partitioning as the fill functions, so a later fill reuses its shuffle.
    """
    block_size = get_block_size(rows)
    block = _block_id(order, block_size)
    later_blocks = (
        rows.filter(F.col(order) >= block_size)
        .select(*by, block.alias(BLOCK_COLUMN))
        .distinct()
    )
    first_blocks = excluded_groups.select(*by, F.lit(0).alias(BLOCK_COLUMN))
    blocks_to_drop = first_blocks.unionByName(
        later_blocks.join(excluded_groups, list(by), "semi")
    )
    aliases = {key: f"_matched_{key}" for key in (*by, BLOCK_COLUMN)}
    condition = [
        *(F.col(key) == F.col(aliases[key]) for key in by),
        block == F.col(aliases[BLOCK_COLUMN]),
    ]
    return rows.join(
        blocks_to_drop.withColumnsRenamed(aliases).hint("shuffle_hash"),
        condition,
        "anti",
    )


def join_by_block(
    rows: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    order: str = "row_no",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per group, replicated to each of its blocks.

    The join uses the same partitioning as the fill functions, so it shares a shuffle with a fill
    before or after it. If ``rows`` is expensive to compute, pass a ``source`` containing all of its
    positions to derive the block IDs from instead.
    """
    block_size = get_block_size(rows)
    block = _block_id(order, block_size)
    long_groups = (rows if source is None else source).filter(
        F.col(order) >= block_size
    )
    later_blocks = long_groups.groupBy(*by).agg(
        F.collect_set(block).alias(BLOCK_COLUMN)
    )
    all_blocks = F.array_append(
        F.coalesce(BLOCK_COLUMN, F.array()), F.lit(0).cast("bigint")
    )
    replicated_df = lookup_df.join(later_blocks, list(by), "left").withColumn(
        BLOCK_COLUMN, F.explode(all_blocks)
    )
    aliases = {key: f"_matched_{key}" for key in (*by, BLOCK_COLUMN)}
    condition = [
        *(F.col(key) == F.col(aliases[key]) for key in by),
        block == F.col(aliases[BLOCK_COLUMN]),
    ]
    build_side = replicated_df.withColumnsRenamed(aliases).hint("shuffle_hash")
    return rows.join(build_side, condition).drop(*aliases.values())


def split_short_groups(
    rows: DataFrame, by: Sequence[str], order: str = "row_no"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into groups guaranteed to end in block 0 and the rest, shuffling neither.

    Long groups are identified by hash bucket, which bounds the broadcast size regardless of their
    number. A short group that shares a bucket with a long one goes into the second DataFrame.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(_GROUP_BUCKETS))
    long_groups = rows.filter(F.col(order) >= get_block_size(rows))
    long_buckets = F.broadcast(long_groups.select(bucket.alias("_bucket")).distinct())
    condition = bucket == F.col("_bucket")
    return rows.join(long_buckets, condition, "anti"), rows.join(
        long_buckets, condition, "semi"
    )


def concat_lines(
    filled_df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    separator: str,
    order: str = "row_no",
) -> DataFrame:
    """Return one row per key, with its ``column`` values concatenated in order as ``name``.

    Lines are pre-aggregated within each block, so the final aggregation gets one string per block.
    """
    block_text = concat_ordered(F.col(column), order, separator).alias(name)
    partials = filled_df.groupBy(*keys, BLOCK_COLUMN).agg(block_text)
    return partials.groupBy(*keys).agg(
        concat_ordered(F.col(name), BLOCK_COLUMN, separator).alias(name)
    )


def group_concat_over(
    filled_df: DataFrame,
    keys: Sequence[str],
    column: str,
    separator: str,
    order: str = "row_no",
    single_block: bool = False,
) -> DataFrame:
    """Add each row's ``line_no`` within its key, plus the key's ``line_count`` and ``all_lines``.

    Rows with a null key are dropped. Set ``single_block`` if each key is known to lie in one block,
    to reuse the fill's partitioning and avoid a shuffle.
    """
    if single_block:
        return _concat_inside_blocks(filled_df, keys, column, separator, order)
    partials = filled_df.groupBy(*keys, BLOCK_COLUMN).agg(
        F.count("*").alias("_lines"),
        concat_ordered(F.col(column), order, separator).alias("_piece"),
    )
    running_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = partials.select(
        *keys,
        BLOCK_COLUMN,
        (F.sum("_lines").over(running_window) - F.col("_lines")).alias("_lines_before"),
        F.sum("_lines").over(full_window).alias("line_count"),
        F.array_join(F.collect_list("_piece").over(full_window), separator).alias(
            "all_lines"
        ),
    )
    block_line_no = F.row_number().over(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order)
    )
    line_no = (F.col("_lines_before") + F.col("_place")).alias("line_no")
    return (
        filled_df.withColumn("_place", block_line_no)
        .join(totals, [*keys, BLOCK_COLUMN])
        .select(*filled_df.columns, line_no, "line_count", "all_lines")
        .drop(BLOCK_COLUMN)
    )


def get_block_size(rows: DataFrame) -> int:
    """Return the configured block size: the maximum number of a group's rows in one block."""
    return int(rows.sparkSession.conf.get(BLOCK_SIZE_CONF_KEY, str(DEFAULT_BLOCK_SIZE)))


def _concat_inside_blocks(
    filled_df: DataFrame, keys: Sequence[str], column: str, separator: str, order: str
) -> DataFrame:
    """Compute ``group_concat_over`` for keys whose rows all lie in one block."""
    running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order, column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for key in keys:
        filled_df = filled_df.filter(F.col(key).isNotNull())
    return filled_df.select(
        "*",
        F.row_number().over(running_window).cast("bigint").alias("line_no"),
        F.count("*").over(full_window).alias("line_count"),
        F.array_join(F.collect_list(column).over(full_window), separator).alias(
            "all_lines"
        ),
    ).drop(BLOCK_COLUMN)


def _boundary_values(
    values: Mapping[str, Column], order: str, agg_fn: Callable
) -> list[Column]:
    """Build aggregates for the first or last non-null value of each expression in a block."""
    return [
        agg_fn(value, F.when(value.isNotNull(), F.col(order))).alias(name)
        for name, value in values.items()
    ]


def _latest(values: Mapping[str, Column], window: WindowSpec) -> Column:
    last_values = (
        F.last(name, ignorenulls=True).over(window).alias(name) for name in values
    )
    return F.struct(*last_values).alias("_handed")


def _any_hit_in_group(by: Sequence[str]) -> Column:
    return F.bool_or("_hit").over(Window.partitionBy(*by)).alias("_hit")


def _fill_within_blocks(
    block_rows: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    sort_order: Column,
    carryover: DataFrame,
) -> DataFrame:
    """Add each expression's previous non-null value in the block, falling back to ``carryover``."""
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(sort_order)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    filled_df = block_rows.withColumns(
        {
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in values.items()
        }
    )
    return (
        filled_df.join(carryover, [*by, BLOCK_COLUMN], "left")
        .withColumns({name: F.coalesce(name, f"_handed.{name}") for name in values})
        .drop("_handed")
    )


def _with_block_id(rows: DataFrame, order: str, block_size: int) -> DataFrame:
    return rows.withColumn(BLOCK_COLUMN, _block_id(order, block_size))


def _block_id(order: str, block_size: int) -> Column:
    return F.expr(f"greatest(`{order}` div {block_size}, 0)")
