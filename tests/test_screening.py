"""Tests for candidate screening of sketch buckets against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from leasewatch.operators import screening
from tests.support.compare import collect_rows
from tests.support.rows import make_df

SKETCH_SCHEMA = (
    "id bigint, size int, low_bits bigint, high_bits bigint, buckets array<bigint>"
)
NUM_BANDS = 6


@pytest.mark.parametrize(
    ("shard_postings", "unscreened"), [(500_000, 0), (70, 0), (70, 1)]
)
def test_similar_bitmaps_remain_candidates_in_first_shared_bucket(
    spark, monkeypatch, shard_postings, unscreened
):
    monkeypatch.setattr(screening, "_SHARD_POSTINGS", shard_postings)
    rng = random.Random(0)
    buckets = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    bitmaps = [rng.getrandbits(63) for _ in range(300)]
    bitmaps += [bits ^ rng.getrandbits(4) for bits in bitmaps[:40] + bitmaps[:1] * 20]
    rows = [
        ((index - 20) << 33, 20, bits, -1, rng.choices(buckets, weights, k=NUM_BANDS))
        for index, bits in enumerate(bitmaps)
    ]
    rng.shuffle(rows)
    sketches_df = make_df(spark, SKETCH_SCHEMA, rows)
    candidates_df = screening.find_candidate_bands(
        sketches_df, len(rows), NUM_BANDS, 0.1, buckets[:unscreened]
    )
    bands_by_id = dict(collect_rows(candidates_df))

    similar_pairs = [
        (a, b) for a, b in combinations(rows, 2) if (a[2] ^ b[2]).bit_count() <= 4
    ]
    for a, b in similar_pairs:
        for band in [band for band in range(NUM_BANDS) if a[4][band] == b[4][band]][:1]:
            assert band in bands_by_id[a[0]] and band in bands_by_id[b[0]]
    assert similar_pairs and len(bands_by_id) < (
        len(rows) if unscreened else len(rows) / 2
    )
