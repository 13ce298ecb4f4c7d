"""Exact substring deduplication across a corpus using sharded suffix arrays.

Each window of the target length has an anchor (minimizer): its substring with the minimum hash.
Equal windows have equal anchors, so sharding by anchor co-locates all occurrences of a string.

1. Split texts into pieces: runs of windows with the same anchor. Pieces whose anchor occurs only
   once cannot contain a duplicate, so their bytes are never fetched.
2. Deduplicate the remaining pieces and send each to its anchor's shard, where a suffix array and
   the longest common prefixes (LCP) of adjacent suffixes identify duplicate windows.
3. Split skewed anchors with many distinct pieces across shards. These shards exchange the digests
   of their distinct windows, in packets partitioned by digest, to find cross-shard duplicates.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.anchored_pieces import (
    DOC_KEY_TYPE,
    PACKETS_SCHEMA,
    PIECES_SCHEMA,
    REPEATED_SCHEMA,
    extract_pieces,
    split_batches,
    repeated_windows,
    search_shard,
)
from leasewatch.llm.arrays import owners
from leasewatch.llm.frames import get_shuffle_partitions, materialize
from leasewatch.llm.suffix_array import SYMBOL_BYTES
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition

_REMOVAL_RESULT_TYPE = (
    "struct<removed array<struct<start bigint, end bigint>>, kept binary>"
)


def remove_repeats(
    docs: DataFrame, window_size: int = 400, shard_pieces: int = 512
) -> DataFrame:
    """Remove all bytes covered by a substring of ``window_size`` bytes that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the
    ``kept`` bytes. Removal may split a multi-byte character. All occurrences are removed, including
    the first. They may overlap or be in the same document, but never cross document boundaries.
    Duplicate rows count as separate occurrences, and IDs may be null. ``shard_pieces`` sets the
    approximate number of pieces per suffix array and does not affect the result.
    """
    if window_size < SYMBOL_BYTES:
        raise ValueError(f"Repeats must be at least {SYMBOL_BYTES} bytes long.")
    # The text hash distinguishes rows with the same ID. Cast to the key type of the materialized
    # pieces, or the join would cast the key implicitly and shuffle the texts again.
    doc_key = F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")
    texts = docs.select(
        doc_key, F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    pieces = _find_shared_pieces(texts, window_size)

    # Both joins with the texts reuse this shuffle.
    texts = hash_repartition(texts, "doc")
    sharded = _with_bytes(_deduplicate_pieces(pieces, shard_pieces), texts)
    by_shard = hash_repartition(sharded, "shard").groupBy("shard")
    packets = by_shard.applyInArrow(
        lambda shard: search_shard(shard, window_size), PACKETS_SCHEMA
    )
    duplicate_windows = packets.groupBy("anchor", "part").applyInArrow(
        repeated_windows, REPEATED_SCHEMA
    )

    removal_result = F.arrow_udf(_remove_runs, _REMOVAL_RESULT_TYPE)(
        F.when(F.col("runs").isNotNull(), F.col("data")), "runs"
    )
    return (
        texts.join(_covered_runs(pieces, duplicate_windows, window_size), "doc", "left")
        .withColumn("cut", removal_result)
        .select(
            "doc.doc_id",
            F.octet_length("data").cast("bigint").alias("n_bytes"),
            "cut.removed",
            F.coalesce("cut.kept", "data").alias("kept"),
        )
    )


def _find_shared_pieces(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the locations of all pieces whose anchor occurs more than once."""
    pieces = materialize(
        texts.mapInArrow(
            lambda batches: extract_pieces(batches, window_size), PIECES_SCHEMA
        ),
        "pieces",
    )
    shared_anchors = (
        pieces.groupBy("anchor").agg(F.sum("times").alias("uses")).filter("uses > 1")
    )
    return materialize(
        lookup_join(pieces, shared_anchors.drop("uses"), ["anchor"]), "shared-pieces"
    )


def _deduplicate_pieces(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Return one row per distinct piece, with its occurrence count (``copies``) and ``shard``."""
    variants = pieces.groupBy("anchor", "digest").agg(
        F.sum("times").alias("copies"),
        F.min(F.struct("doc", "start", "size", "lead")).alias("one"),
    )
    variants = materialize(variants, "distinct-pieces")
    num_shards = max(get_shuffle_partitions(pieces), variants.count() // shard_pieces)
    anchor_splits = variants.groupBy("anchor").agg(
        F.ceil(F.count("*") / shard_pieces).alias("parts")
    )
    shard_id = F.pmod(
        F.xxhash64("anchor", F.pmod("digest", "parts")), F.lit(num_shards)
    )
    return lookup_join(
        variants, anchor_splits.filter("parts > 1"), ["anchor"], "left"
    ).select(
        "one.*",
        "anchor",
        "digest",
        "copies",
        F.coalesce("parts", F.lit(1)).alias("parts"),
        shard_id.alias("shard"),
    )


def _with_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each piece's document key with its bytes (``data``), ignoring duplicate text rows.

    Spark's ``substring`` would copy the whole text for each piece, which is quadratic in text length.
    """
    piece_metadata = variants.drop("doc")

    def extract_piece_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pieces, doc_bytes = batch["wanted"].flatten(), batch["data"].to_pylist()
            starts, sizes = (
                pieces.field(name).to_numpy() for name in ("start", "size")
            )
            byte_ranges = zip(
                owners(batch["wanted"].value_lengths()), starts, starts + sizes
            )
            piece_bytes = pa.array(
                [doc_bytes[row][start:end] for row, start, end in byte_ranges]
            )
            yield pa.RecordBatch.from_struct_array(pieces).append_column(
                "data", piece_bytes
            )

    pieces_agg = F.collect_list(F.struct(*piece_metadata.columns)).alias("wanted")
    joined = texts.join(variants.groupBy("doc").agg(pieces_agg), "doc").dropDuplicates(
        ["doc"]
    )
    return joined.drop("doc").mapInArrow(
        extract_piece_bytes, piece_metadata.withColumn("data", F.lit(b"")).schema
    )


def _covered_runs(
    pieces: DataFrame, duplicate_windows: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's byte ranges (``runs``) in duplicate windows, sorted but not merged.

    A piece has fewer than ``window_size`` windows, so its duplicate windows form one contiguous range.
    """
    duplicate_bounds = duplicate_windows.groupBy("anchor", "digest").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    last_start = F.col("start") + (F.col("times") - 1) * (
        F.col("size") - window_size + 1
    )
    byte_range = F.array(
        F.col("start") + F.col("first"), last_start + F.col("last") + window_size
    )
    matched_pieces = lookup_join(pieces, duplicate_bounds, ["anchor", "digest"])
    return matched_pieces.groupBy("doc").agg(
        F.sort_array(F.collect_set(byte_range)).alias("runs")
    )


def _remove_runs(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge and remove each text's sorted byte ranges. ``kept`` is null if there are no ranges."""
    results = []
    for data, byte_ranges in zip(texts, covered.to_pylist()):
        data = data.as_py()
        removed_ranges = []
        kept_segments = []
        position = 0
        for start, end in byte_ranges or ():
            if removed_ranges and start <= position:
                start = removed_ranges.pop()[0]
            else:
                kept_segments.append(data[position:start])
            position = max(position, end)
            removed_ranges.append((start, position))
        results.append(
            (
                removed_ranges,
                b"".join([*kept_segments, data[position:]]) if removed_ranges else None,
            )
        )
    range_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"removed": pa.list_(range_type), "kept": pa.binary()})
    )
