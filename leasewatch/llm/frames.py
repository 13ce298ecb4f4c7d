"""Helpers for applying block-wise text functions to DataFrames, and other shared operator utilities."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leasewatch.llm.arrays import compress_ints, decompress_ints
from leasewatch.llm.text import TextBlock, iter_blocks
from leasewatch.session import SHUFFLE_PARTITIONS_KEY
from leasewatch.storage.scratch import new_scratch_path

_NUM_STRIPES = 64


def clean_text(text: Column | str = "text") -> Column:
    """Prepare text for Python workers: convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text")


def cast_to_bigint(name: str = "doc_id") -> Column:
    """Cast an integer column of any width to ``bigint``, preserving its name."""
    return F.col(name).cast("bigint").alias(name)


def apply_text_udf(
    func: Callable[[TextBlock], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one ``return_type`` value per text in a block."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        chunks = [pa.array(func(block), arrow_type) for _, block in iter_blocks(texts)]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply_to_blocks(clean_text(text))


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield a task's rows in small batches, each with the ``TextBlock`` of its ``text`` column."""
    for batch in batches:
        for rows, block in iter_blocks(batch["text"]):
            yield batch[rows], block


def aggregate_table(
    texts: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch, TextBlock], None],
) -> np.ndarray:
    """Build an integer table of fixed ``shape`` by calling ``accumulate`` on every block of ``texts``.

    Each task builds a partial table. The partial tables are summed by stripe on the executors, so
    the driver collects only one table.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int64)
        for rows, block in iter_text_blocks(batches):
            accumulate(table, rows, block)
        for stripe, cells in enumerate(np.array_split(table.ravel(), _NUM_STRIPES)):
            if cells.any():
                yield pa.record_batch(
                    {"stripe": [stripe], "cells": [compress_ints(cells)]}
                )

    def sum_stripe(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = sum(
            decompress_ints(packed.as_py())
            for batch in batches
            for packed in batch["cells"]
        )
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "cells": [compress_ints(cells)]}
        )

    schema = "stripe bigint, cells binary"
    partial_sums = texts.coalesce(get_shuffle_partitions(texts)).mapInArrow(
        aggregate_partition, schema
    )
    totals = np.zeros(shape, np.int64)
    stripes = np.array_split(totals.ravel(), _NUM_STRIPES)
    for stripe, cells in (
        partial_sums.groupBy("stripe").applyInArrow(sum_stripe, schema).collect()
    ):
        stripes[stripe][:] = decompress_ints(cells)
    return totals


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the output is compact and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is independent of partitioning.

    Rows are prefiltered; otherwise each task would send ``max_rows`` rows to the final limit.
    """
    key_hash = F.xxhash64(*keys)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )
