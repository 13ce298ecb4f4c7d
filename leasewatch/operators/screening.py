"""Prefilter MinHash postings that have no candidate match in their bucket.

For nearly every set, most buckets are singletons or contain only clearly dissimilar sets. One row
per posting would dominate the shuffle of a similarity search. Instead, postings are shuffled as
compressed packets to shards whose size is independent of the input size, and only candidates are
expanded into rows. False positives are always safe, so uncertain postings are retained.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.operators.partitioning import repartition_by_load

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHARD_POSTINGS = 500_000
_SHARDS_PER_TASK = 4
_BATCHES_PER_CHUNK = 10

# Bucket IDs are truncated to 24 bits within a shard. Colliding buckets are screened together.
_BUCKET_BITS = 24

# A size of 0 is a sentinel for postings that are retained without comparison.
_POSTING_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("size", "<i4"),
        ("bucket", "<u4"),
        ("low_bits", "<u8"),
        ("high_bits", "<u8"),
    ]
)


def find_candidate_bands(
    sketches: DataFrame,
    num_sets: int,
    bands: int,
    max_diff_ratio: float,
    oversized_buckets: Sequence[int],
) -> DataFrame:
    """Return each ``id`` with candidate matches, and the ``bands`` that cover those candidates.

    If the same group of sets shares a bucket in many bands, only the first and last are returned.
    The second band guards against rare bucket ID collisions within a shard.

    Args:
        sketches: The ``id`` and ``size`` of each set, and the fields of its ``minhash_sketch``.
        num_sets: Approximate number of sets, used to choose the number of shards.
        bands: Number of buckets per set.
        max_diff_ratio: Maximum symmetric difference of two similar sets, as a fraction of the sum
            of their sizes.
        oversized_buckets: Buckets too large for one task. Their postings are distributed
            round-robin and all retained.
    """
    num_slices = max(1, ceil(num_sets / _SHARD_POSTINGS))
    oversized_ids = np.array(oversized_buckets, np.int64).view(np.uint64)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield from _packets(
                pa.Table.from_batches(chunk), bands, num_slices, oversized_ids
            )

    def screen_shard(packets: pa.Table) -> pa.Table:
        decoded = map(
            _decode_postings,
            packets["packet"].to_pylist(),
            packets["postings"].to_pylist(),
        )
        candidates = _filter_candidate_postings(
            np.concatenate(list(decoded)), max_diff_ratio
        )
        band = packets["band"][0]
        fingerprints = np.where(
            candidates["size"] > 0, _bucket_fingerprints(candidates), band.as_py()
        )
        return pa.table(
            {
                "id": candidates["id"],
                "band": pa.repeat(band, len(candidates)),
                "company": fingerprints,
            }
        )

    projected_df = sketches.select("id", "size", "low_bits", "high_bits", "buckets")
    packets_df = projected_df.mapInArrow(
        encode_batches, "band bigint, slice bigint, postings bigint, packet binary"
    )
    return (
        repartition_by_load(
            packets_df, bands * num_slices, _SHARDS_PER_TASK, "band", "slice"
        )
        .groupBy("band", "slice")
        .applyInArrow(screen_shard, "id bigint, band bigint, company bigint")
        .repartition("id")
        .groupBy("id", "company")
        .agg(F.array(F.min("band"), F.max("band")).cast("array<int>").alias("bands"))
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_list("bands"))).alias("bands"))
    )


def _packets(
    sketches: pa.Table, bands: int, num_slices: int, oversized_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per band, with a compressed packet of postings for each non-empty slice."""
    postings = np.empty(len(sketches), _POSTING_DTYPE)
    for name in ("id", "low_bits", "high_bits"):
        postings[name] = sketches[name].to_numpy()
    all_buckets = (
        sketches["buckets"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    for band, buckets in enumerate(all_buckets.reshape(-1, bands).T):
        is_oversized = np.isin(buckets, oversized_ids)
        postings["size"] = np.where(is_oversized, 0, sketches["size"].to_numpy())
        postings["bucket"] = buckets & ((1 << _BUCKET_BITS) - 1)
        slice_ids = (buckets >> _BUCKET_BITS).astype(np.int64)
        slice_ids = (
            np.where(is_oversized, np.arange(len(slice_ids)), slice_ids) % num_slices
        )
        unique_slices, counts = np.unique(slice_ids, return_counts=True)
        parts = np.split(
            postings.take(np.argsort(slice_ids, kind="stable")), counts.cumsum()
        )[:-1]
        packets = pa.array(map(_encode_postings, parts), pa.binary())
        columns = [np.full(len(unique_slices), band), unique_slices, counts, packets]
        yield pa.record_batch(columns, names=["band", "slice", "postings", "packet"])


def _encode_postings(postings: np.ndarray) -> bytes:
    """Compress postings. Delta-encoding the IDs and byte-shuffling halve the compressed size."""
    delta_encoded = postings.copy()
    delta_encoded["id"] = np.diff(postings["id"], prepend=0)
    byte_planes = delta_encoded.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decode_postings(packet: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packet, count * _POSTING_DTYPE.itemsize, "zstd"), np.uint8
    )
    postings = byte_planes.reshape(-1, count).T.copy().view(_POSTING_DTYPE).ravel()
    postings["id"] = postings["id"].cumsum()
    return postings


def _filter_candidate_postings(
    postings: np.ndarray, max_diff_ratio: float
) -> np.ndarray:
    """Return a superset of the postings whose bitmap is close to another in the same bucket."""
    unscreened = postings.compress(postings["size"] == 0)
    postings = postings.compress(postings["size"] > 0)
    bucket_order = np.argsort(postings["bucket"])
    counts = np.unique(postings["bucket"], return_counts=True)[1]
    postings = postings.take(bucket_order[np.repeat(counts > 1, counts)])
    counts = counts[counts > 1]

    # If most postings are close to an adjacent one, treat the bucket as a cluster and keep it all.
    bucket_idx = np.repeat(np.arange(len(counts)), counts)
    has_adjacent_match = _find_close_bitmaps(postings, [len(postings)], max_diff_ratio)
    in_cluster = (
        2 * np.bincount(bucket_idx[has_adjacent_match], minlength=len(counts)) > counts
    )[bucket_idx]

    # Sort by descending bucket size so that buckets larger than any given offset form a prefix.
    bucket_sizes = counts[bucket_idx[~in_cluster]]
    remaining = postings.compress(~in_cluster).take(
        np.argsort(-bucket_sizes, kind="stable")
    )
    prefix_ends = len(bucket_sizes) - np.bincount(bucket_sizes).cumsum()[1:-1]
    has_match = _find_close_bitmaps(remaining, prefix_ends, max_diff_ratio)
    return np.concatenate(
        [unscreened, postings.compress(in_cluster), remaining.compress(has_match)]
    )


def _bucket_fingerprints(postings: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint of the screened IDs in each posting's bucket."""
    buckets, bucket_idx = np.unique(postings["bucket"], return_inverse=True)
    hash_sums = np.zeros(len(buckets), np.uint64)
    np.add.at(
        hash_sums,
        bucket_idx,
        (hash_array(postings["id"].copy()) | 1) * (postings["size"] > 0),
    )
    return hash_sums.view(np.int64)[bucket_idx]


def _find_close_bitmaps(
    postings: np.ndarray, prefix_ends: Sequence[int], max_diff_ratio: float
) -> np.ndarray:
    """Return a mask of postings within the Hamming distance bound of another in their bucket.

    Postings at offset n from each other are compared within the first ``prefix_ends[n - 1]``.
    """
    low, high, buckets = (
        postings[name].copy() for name in ("low_bits", "high_bits", "bucket")
    )
    tolerance = postings["size"] * max_diff_ratio
    has_match = np.zeros(len(postings), bool)
    for offset, end in enumerate(prefix_ends, 1):
        a = slice(0, max(end - offset, 0))
        b = slice(offset, end)
        hamming_distance = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
            high[a] ^ high[b]
        )
        matches = np.flatnonzero(hamming_distance <= tolerance[a] + tolerance[b])
        matches = matches[buckets[matches] == buckets[matches + offset]]
        has_match[matches] = has_match[matches + offset] = True
    return has_match
