"""Trigram sets and MinHash sketches, vectorized with NumPy over Arrow batches.

Spark's array functions are interpreted element by element, which is too slow for the
hundreds of hashes that each set needs.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def trigram_set(ascii_text: Column) -> Column:
    """Return the distinct character trigrams of non-null ASCII text, each packed into an int."""
    return F.arrow_udf(_trigram_sets, "array<int>")(ascii_text)


def minhash_sketch(tokens: Column, num_bands: int, hashes_per_band: int) -> Column:
    """Compute a MinHash sketch struct for a non-empty set of ints.

    ``buckets`` holds the set's LSH bucket for each band. ``low_bits`` and ``high_bits`` are the
    halves of a bitmap in which each token flips one bit.
    """
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        0, 2**32, (num_bands, hashes_per_band), np.uint32
    ) | np.uint32(1)

    @F.arrow_udf("buckets array<bigint>, low_bits bigint, high_bits bigint")
    def compute_sketch(token_sets: pa.Array) -> pa.Array:
        hashes = _hash_tokens(token_sets.flatten().to_numpy())
        offsets = token_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        fields = [_buckets(hashes, starts, multipliers), *_build_bitmap(hashes, starts)]
        return pa.StructArray.from_arrays(
            fields, names=["buckets", "low_bits", "high_bits"]
        )

    return compute_sketch(tokens)


def _trigram_sets(texts: pa.Array) -> pa.Array:
    text_bytes = "".join(texts.to_pylist()).encode("ascii")
    char_codes = np.frombuffer(text_bytes, np.uint8).astype(np.int64)
    row_ids = np.repeat(np.arange(len(texts)), pc.binary_length(texts).to_numpy())
    # Pack the row index above the 24 trigram bits so one sort can order and deduplicate all sets.
    keys = (
        row_ids[2:] << 24
        | char_codes[:-2] << 16
        | char_codes[1:-1] << 8
        | char_codes[2:]
    )
    keys = np.sort(keys[row_ids[:-2] == row_ids[2:]])
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys >> 24, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys & 0xFFFFFF).astype(np.int32)
    )


def _hash_tokens(tokens: np.ndarray) -> np.ndarray:
    mixed = tokens.astype(np.uint64) + _HASH_MULTIPLIER
    for _ in range(3):
        mixed = (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER
    return (mixed >> 32).astype(np.uint32)


def _buckets(
    hashes: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> pa.Array:
    buckets = np.empty((len(starts), len(multipliers)), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        bucket = np.full(len(starts), band, np.uint64)
        for multiplier in band_multipliers:
            bucket = bucket * _HASH_MULTIPLIER + np.minimum.reduceat(
                hashes * multiplier, starts
            )
        buckets[:, band] = bucket
    bucket_lists = pa.FixedSizeListArray.from_arrays(
        buckets.view(np.int64).ravel(), len(multipliers)
    )
    return bucket_lists.cast(pa.list_(pa.int64()))


def _build_bitmap(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    masks = np.int64(1) << (hashes % 64)
    word_indices = hashes // 64 % 2
    return [
        np.bitwise_xor.reduceat(masks * (word_indices == word), starts)
        for word in (0, 1)
    ]
